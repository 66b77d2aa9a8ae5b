"""Exact Jaccard similarity join of documents on word shingles.

The distance 1 - Jaccard is a metric, but documents with nothing in common all lie at
distance 1 from each other, so documents as pivots cannot part them.  The first regions
therefore come from pivots in shingle space: a document's shingles are dealt by hash into
more blocks than two linked documents can differ in, so linked documents agree on a whole
block at least.  Documents that only share a passage may agree on one too and would chain
the corpus together.  Bitmaps part them: each shingle flips one bit, so two bitmaps differ in
no more bits than their sets in shingles.  What is left is joined into regions.  Documents
alone in their regions, nearly all of them, are done.

Regions that are still large are split around pivot documents.  Each document belongs to
its nearest pivot, and by the triangle inequality it can only have links into the region of
another pivot that is at most twice the threshold farther away; it is copied there.  Where
that gains nothing, since all documents lie about equally far apart, a region is dealt into
tiles and pairs of tiles are joined.  No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyboard.llm.components import components
from tallyboard.llm.dealing import bucket_count, dealt, gathered
from tallyboard.llm.staging import staged
from tallyboard.llm.words import mix, ragged_take, slices, split_words, window_hashes, word_hashes

#: Documents that one task compares with each other.
REGION = 1000
#: Shingles whose blocks share a bucket.
BUCKET_SHINGLES = 4_000_000
PIVOTS = 8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin,
    with the total.  A text of fewer words is one shingle, one without words has none."""
    words = split_words(texts, lower=True)
    hashes, count = word_hashes(words), np.diff(words.first)
    found, at = window_hashes(hashes, words.first, size)
    text = words.text_of_word()[at]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        for i in short:
            whole = hashes[words.first[i] : words.first[i + 1]]
            found = np.append(found, window_hashes(whole, np.array([0, len(whole)]), len(whole))[0])
        text = np.append(text, short)
        order = np.argsort(text, kind="stable")
        found, text = found[order], text[order]
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    for i, j in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        found[i:j].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_ids(sets: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(77)), dtype=np.uint64)])
    return mix(total[edges[1:]] - total[edges[:-1]] + np.diff(edges).astype(np.uint64))


def bitmaps(sets: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A bitmap for each set in which every shingle flips a bit.  It has at least as many
    bits as the set has shingles, 64 times a power of two."""
    size = np.diff(edges)
    width = 64 << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(width)])
    bit = (sets & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(start[:-1], size)
    flat = np.packbits((np.bincount(bit, minlength=start[-1]) & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(flat)])


def _folded(bits: bytes, width: int) -> np.ndarray:
    """The bitmap as it would be with so many bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 8), axis=0)


class Blocks:
    """Block signatures for a threshold of percent / 100.

    Sizes fall into levels, each 100 / percent times the last, so that linked sets lie in
    the same level or in neighbouring ones; every set signs for its own level and the next.
    Sets of one level and the one below differ in at most ``differ`` shingles.
    """

    def __init__(self, percent: int):
        self._tops = [0]
        while self._tops[-1] < 1 << 40:
            self._tops.append(self._tops[-1] * 100 // percent + 1)
        self._tops = np.array(self._tops)
        self._differ = 2 * self._tops * (100 - percent) // (100 + percent)
        self._blocks = self._differ + 3 + self._differ // 100

    def signatures(self, sets: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of all sets, and the set of each.  Sets so small that only equal ones
        are linked have none."""
        size = np.diff(edges)
        owner = np.repeat(np.arange(len(size)), size)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets), dtype=np.uint64)])
        out, of = [], []
        for up in (0, 1):
            level = np.searchsorted(self._tops, size) + up
            blocks = self._blocks[level]
            block = ((sets >> np.uint64(32)) * blocks[owner].astype(np.uint64)) >> np.uint64(32)
            first = np.ones(len(sets), bool)
            first[1:] = (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(first)
            inside = total[np.append(at[1:], len(sets))] - total[at]
            who, which = owner[at], block[at]
            # Blocks without shingles agree too.  They only matter for a set with so few
            # other blocks that all of those may differ.
            filled = np.bincount(who, minlength=len(size))
            for i in np.flatnonzero((filled <= self._differ[level]) & (size > 0)).tolist():
                empty = np.setdiff1d(np.arange(blocks[i]), which[who == i].astype(np.int64))
                inside = np.append(inside, np.zeros(len(empty), np.uint64))
                who, which = np.append(who, np.full(len(empty), i)), np.append(which, empty.astype(np.uint64))
            signs = self._differ[level[who]] > 0
            key = mix(which + np.uint64(1)) + level[who].astype(np.uint64)
            out.append(mix(inside ^ key)[signs])
            of.append(who[signs])
        return np.concatenate(out), np.concatenate(of)


def _meetings(table: pa.Table, most: int) -> pa.Table:
    """Sets that agree on a block, for all blocks in a bucket.  The same sets often agree on
    several blocks; their meeting then has the same name.  many: it has over ``most`` sets."""
    sign, who = gathered(table, "sign", np.uint64), gathered(table, "who", np.int64)
    order = np.lexsort((who, sign))
    sign, who = sign[order], who[order]
    new = np.ones(len(sign), bool)
    new[1:] = (sign[1:] != sign[:-1]) | (who[1:] != who[:-1])
    sign, who = sign[new], who[new]
    first = np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]]))
    count = np.diff(np.append(first, len(sign)))
    name = np.repeat(np.add.reduceat(mix(who.view(np.uint64)), first).view(np.int64), count)
    count = np.repeat(count, count)
    rows = np.unique(np.stack([name, who, count > most], axis=1)[count > 1], axis=0)
    return pa.table({"meeting": rows[:, 0], "set_id": rows[:, 1], "many": rows[:, 2].astype(bool)})


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the number of bits in which a set differs from the first of its meeting."""
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("bits", "head_bits", "width")), strict=True)
        gap = [int(np.bitwise_count(_folded(b, w) ^ _folded(h, w)).sum()) for b, h, w in rows]
        kept = batch.select(["meeting", "set_id", "n_shingles", "bits", "head", "head_size"])
        yield kept.append_column("gap", pa.array(gap, pa.int64()))


def _close(ids: np.ndarray, size: np.ndarray, bits: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Ties between sets of a meeting whose bitmaps allow a link, as few as connect them."""
    width = min(map(len, bits))
    maps, left = np.stack([_folded(b, width) for b in bits]), np.arange(len(ids))
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            i = todo.pop()
            gap = np.bitwise_count(maps[left] ^ maps[i]).sum(axis=1, dtype=np.int64)
            near = gap * (100 + percent) <= (size[left] + size[i]) * (100 - percent)
            if near.any():
                yield from ((ids[i], other) for other in ids[left[near]])
                todo.extend(left[near].tolist())
                left = left[~near]


def _close_in_order(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """``_close`` for meetings whose rows follow each other."""

    def ties(rows: pa.Table) -> pa.RecordBatch:
        meeting, ids, size = (rows[c].to_numpy() for c in ("meeting", "set_id", "n_shingles"))
        bits = rows["bits"].to_pylist()
        edges = np.concatenate([[0], np.flatnonzero(meeting[1:] != meeting[:-1]) + 1, [len(ids)]]).tolist()
        found = [t for i, j in zip(edges[:-1], edges[1:], strict=True) for t in _close(ids[i:j], size[i:j], bits[i:j], percent)]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if kept is None else pa.concat_tables([kept, rows])
        meeting = rows["meeting"].to_numpy()
        last = int(np.flatnonzero(meeting != meeting[-1])[-1]) + 1 if len(meeting) and meeting[0] != meeting[-1] else 0
        if last:
            yield ties(rows.slice(0, last))
        kept = rows.slice(last)
    if kept is not None and len(kept):
        yield ties(kept)


def _ties(meetings: DataFrame, measured: DataFrame, percent: int) -> DataFrame:
    """Ties (a, b) that connect all sets of a meeting (meeting, set_id, many) that may be linked.

    Sets of a meeting are compared with each other.  Where they are many, each is compared
    with the first one instead.  Among near copies that is all.  The others are compared with
    each other and with those that, by the triangle inequality, may be linked with one of them.
    """
    bits = measured.select("set_id", "n_shingles", "bits").dropDuplicates(["set_id"])
    meetings = staged(meetings.distinct(), "meetings")
    few = meetings.where("NOT many").join(bits, "set_id").select("meeting", "set_id", "n_shingles", "bits")
    members = staged(meetings.where("many").join(bits, "set_id").drop("many"), "large-meetings")
    heads = members.groupBy("meeting").agg(
        F.min("set_id").alias("head"),
        F.min_by("n_shingles", "set_id").alias("head_size"),
        F.min_by("bits", "set_id").alias("head_bits"),
        F.min(F.length("bits")).alias("width"),
    )
    types = "meeting long, set_id long, n_shingles long, bits binary, head long, head_size long, gap long"
    seen = staged(members.join(heads, "meeting").mapInArrow(_gaps, types), "gaps")
    tied = F.col("gap") * (100 + percent) <= (F.col("n_shingles") + F.col("head_size")) * (100 - percent)
    far = seen.where(~tied).groupBy("meeting").agg(F.min("gap").alias("least"))
    reach = F.col("gap") * percent + F.col("n_shingles") * (100 - percent) >= F.col("least") * percent
    rest = seen.join(far, "meeting").where(~tied | reach).select("meeting", "set_id", "n_shingles", "bits")
    parts = rest.groupBy("meeting").agg(F.ceil(F.count("*") / REGION).cast("int").alias("parts"))
    compared = few.unionByName(_tiles(rest.join(parts, "meeting"), "meeting")).repartition("meeting")
    close = compared.sortWithinPartitions("meeting").mapInArrow(lambda t: _close_in_order(t, percent), "a long, b long")
    return seen.where(tied).select(F.col("head").alias("a"), F.col("set_id").alias("b")).unionByName(close)


def _tiles(members: DataFrame, region: str) -> DataFrame:
    """Regions dealt into parts, and a region for each pair of parts: a set of part i goes to
    all pairs that contain i."""
    rest = [c for c in members.columns if c not in (region, "parts")]
    dealt_out = members.withColumn("i", F.expr("pmod(set_id, parts)").cast("int"))
    return dealt_out.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j")).select(
        F.xxhash64(region, F.least("i", "j"), F.greatest("i", "j")).alias(region), *rest
    )


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links within a region, as few pairs as keep its linked sets connected."""
    own = np.unique(np.array(table["set_id"].to_pylist(), np.int64), return_index=True)
    ids, rows = own
    sets = [np.frombuffer(b, np.uint64) for b in table["shingles"].take(pa.array(rows)).to_pylist()]
    size = np.array([len(s) for s in sets])
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(flat, kind="stable")
    flat, row = flat[order], row[order]
    new = np.concatenate([[True], flat[1:] != flat[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], column[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    _, column = np.unique(column, return_inverse=True)
    for low in range(0, (column[-1] + 1) if len(column) else 0, 2048):
        i, j = np.searchsorted(column, (low, low + 2048))
        part = np.zeros((len(sets), 2048), np.float32)
        part[row[i:j], column[i:j] - low] = 1
        common += part @ part.T
    near = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    a, b, seen = [], [], np.zeros(len(sets), bool)
    for start in range(len(sets)):
        todo = [] if seen[start] else [start]
        seen[start] = True
        while todo:
            new = np.flatnonzero(near[todo.pop()] & ~seen)
            seen[new] = True
            todo.extend(new.tolist())
            a.extend([ids[start]] * len(new))
            b.extend(ids[new].tolist())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _nearest(members: pa.Table, pivots: pa.Table, reach: float) -> pa.Table:
    """Members with the pivots whose regions they belong to or may have links into.  Pivots go
    by their number (centre), since they may come in another order to each part of a region."""
    number = pivots["centre"].to_numpy()
    centres = [np.frombuffer(b, np.uint64) for b in pivots["shingles"].to_pylist()]
    cells = []
    for raw in members["shingles"].to_pylist():
        own = np.frombuffer(raw, np.uint64)
        common = np.array([np.isin(own, c, assume_unique=True).sum() for c in centres])
        distance = 1 - common / (len(own) + np.array([len(c) for c in centres]) - common)
        cells.append(number[distance <= distance.min() + reach + 1e-9].tolist())
    return members.select(["region", "set_id", "shingles"]).append_column("cells", pa.array(cells, pa.list_(pa.int32())))


def _split_regions(members: DataFrame, percent: int) -> DataFrame:
    """members (region, set_id, shingles) with regions of at most about 2 * REGION sets."""
    sizes = members.groupBy("region").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > REGION)
    if large.isEmpty():
        return members
    parts = F.ceil(F.col("n") / REGION).cast("int")
    inside = members.join(large.withColumn("parts", parts), "region").withColumn("part", F.expr("pmod(set_id, parts)").cast("int"))
    centre = F.expr(f"pmod(xxhash64(set_id), {PIVOTS})").cast("int")
    pivots = (
        inside.groupBy("region", "parts", centre.alias("centre"))
        .agg(F.min_by("shingles", "set_id").alias("shingles"))
        .select(F.col("region").alias("around"), "centre", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"))
    )
    reach = 2 * (100 - percent) / 100
    near = staged(
        inside.select("region", "part", "set_id", "shingles").groupBy("region", "part")
        .cogroup(pivots.groupBy("around", "of_part"))
        .applyInArrow(lambda m, p: _nearest(m, p, reach), "region long, set_id long, shingles binary, cells array<int>"),
        "regions",
    )
    cells = near.select("region", F.explode("cells").alias("cell")).groupBy("region", "cell").count()
    gain = cells.groupBy("region").agg(F.sum(F.col("count") * F.col("count")).alias("work")).join(sizes, "region")
    near = near.join(gain.select("region", "n", (F.col("work") * 2 < F.col("n") * F.col("n")).alias("split")), "region")
    split = near.where("split").select(F.explode("cells").alias("cell"), "*").select(
        F.xxhash64("region", "cell").alias("region"), "set_id", "shingles"
    )
    tiles = _tiles(near.where("NOT split").select("region", "set_id", "shingles", parts.alias("parts")), "region")
    small = members.join(large, "region", "left_anti")
    return small.unionByName(tiles).unionByName(_split_regions(staged(split, "regions"), percent))


def with_set_ids(docs: DataFrame, size: int = 5) -> DataFrame:
    """docs (text and any other columns) with set_id, which texts with the same shingles share.
    A column of docs with this name is replaced."""
    docs = docs.drop("set_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            ids = set_ids(*shingle_sets(part["text"], size)).view(np.int64)
            yield part.append_column("set_id", pa.array(ids))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("set_id", LongType())]))


def similar_documents(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Groups of documents (doc_id, text) linked by similar word shingles.

    Two documents are linked when 100 * |common shingles| >= percent * |all their shingles|.
    A-Z count as a-z.  A text with fewer than ``size`` words is a single shingle; a null text
    or one without words has none and is linked with nothing.  Rows that repeat a doc_id each
    count.  Other columns are left out.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to; and,
    since a doc_id may have several texts, set_id (see ``with_set_ids``) and component_set, the
    set_id of the text that component_id stands for.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            sets, edges = shingle_sets(part["text"], size)
            columns = [part["doc_id"], pa.array(np.diff(edges)), pa.array(set_ids(sets, edges).view(np.int64))]
            columns.append(bitmaps(sets, edges))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bits"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(percent)
        for part in (s for b in batches for s in slices(b, "text")):
            sets, edges = shingle_sets(part["text"], size)
            ids = set_ids(sets, edges).view(np.int64)
            _, once = np.unique(ids, return_index=True)  # equal sets sign once
            count = np.diff(edges)[once]
            signs, who = blocks.signatures(ragged_take(sets, edges[once], count), np.concatenate([[0], np.cumsum(count)]))
            yield dealt(buckets, signs, sign=signs, who=ids[once][who])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            sets, edges = shingle_sets(part["text"], size)
            binary = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer((edges * 8).astype(np.int32)), pa.py_buffer(sets)])
            found = pa.RecordBatch.from_arrays([part["region"], part["set_id"], binary], ["region", "set_id", "shingles"])
            # Another text may have the same doc_id.
            yield found.filter(pa.array(set_ids(sets, edges).view(np.int64) == part["set_id"].to_numpy()))

    measured = staged(rows.mapInArrow(measure, "doc_id long, n_shingles long, set_id long, bits binary"), "sets")
    total = measured.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).head()[0]
    buckets = bucket_count(docs.sparkSession, total, BUCKET_SHINGLES)
    signed = rows.select("text").mapInArrow(sign, "bucket int, sign binary, who binary")
    most = REGION
    meetings = signed.groupBy("bucket").applyInArrow(
        lambda t: _meetings(t, most), "meeting long, set_id long, many boolean"
    )
    regions = components(_ties(meetings, measured, percent))
    first = measured.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    chosen = first.join(regions.withColumnsRenamed({"node": "set_id", "component": "region"}), "set_id")
    texts = rows.join(chosen, "doc_id").select("region", "set_id", "text")
    members = staged(texts.mapInArrow(shingles, "region long, set_id long, shingles binary"), "regions")
    linked = _split_regions(members, percent).groupBy("region").applyInArrow(
        lambda t: _linked(t, percent), "a long, b long"
    )
    groups = components(linked).withColumnRenamed("node", "set_id")
    group = F.coalesce("component", "set_id")
    first = first.join(groups, "set_id", "left").select("set_id", "doc_id", group.alias("group"))
    least = first.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min_by("set_id", F.struct(F.isnull("doc_id"), "doc_id", "set_id")).alias("component_set"),
    )
    of_set = first.join(least, "group").select("set_id", "component_id", "component_set")
    return measured.join(of_set, "set_id").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "set_id",
        "component_set",
    )


def near_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its group of near copies: 90 percent of three-word shingles."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return similar_documents(docs, percent=90, size=3).select("doc_id", "n_shingles", "component_id")
