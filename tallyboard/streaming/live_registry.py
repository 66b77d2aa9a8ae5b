"""Publishing dashboards continuously from the deploy-request stream.

Records of one title depend only on that title's events.  So the registry and the events are
kept in partitions by a hash of the title, and a batch replays just the titles that it can
change, from the initial registry and all their events so far, and rewrites only their
partitions.  A state of the registry is a small table that names the version of each partition.

The replay is a function of the set of events, applied in request_id order.  So events that
arrive out of order, or a batch that runs again after a failure, give the same registry, and no
event is ever applied twice.

Events are landed as they came.  When a run finds other dashboard files than the last one did,
it resolves all events so far anew, also those of folders that had no usable files before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.titles import deletion_branches
from tallyboard.operators.registry import (
    deletion_events,
    folder_payloads,
    publishable_deploys,
    replay_events,
)
from tallyboard.sources import schemas
from tallyboard.streaming.snapshots import SnapshotLog

COLUMNS = schemas.REGISTRY_RECORD_COLUMNS
PARTITIONS = 32
EVENTS = "request_id bigint, kind string, folder string, branch string, batch_id bigint"
DEPLOYS = "title string, request_id bigint, folder string, batch_id bigint, bucket int"


def title_bucket(title: Column, partitions: int = PARTITIONS) -> Column:
    return F.pmod(F.xxhash64(title), F.lit(partitions)).cast("int")


def touched_titles(titles: DataFrame, new_deploys: DataFrame, new_deletions: DataFrame) -> DataFrame:
    """Titles whose records a batch can change: titles its deploys publish under, and
    titles currently holding records that one of its deleted branches removes.

    A title holding no records cannot be changed by a deletion alone (there is
    nothing to remove and nothing is created), so earlier titles need no re-check.
    """
    hit = (
        titles.distinct()
        .select("title", F.explode(deletion_branches(F.col("title"))).alias("branch"))
        .join(new_deletions.select("branch").distinct(), "branch", "left_semi")
        .select("title")
    )
    return new_deploys.select("title").unionByName(hit).distinct()


class PartitionedRegistry:
    """Registry states under a folder.  A state maps each bucket of titles that holds records to
    the version that last wrote it.  It also names the dashboard files that it was made with."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.parts = spark, f"{base}/parts"
        self.states = SnapshotLog(spark, f"{base}/states")
        record = ", ".join(f"{c} {schemas.REGISTRY[c].dataType.simpleString()}" for c in COLUMNS)
        self._schema = f"{record}, version string, bucket int"

    def state(self, before: int | None = None) -> tuple[dict[int, str], int]:
        """(versions, number of the files) of the latest state, or of the last one before a number."""
        rows = self.states.latest() if before is None else self.states.previous(before)
        versions = {r.bucket: r.version for r in rows.collect()}
        return versions, int(versions.pop(-1))

    def commit(self, number: int, versions: dict[int, str], files: int) -> None:
        rows = [(-1, str(files)), *versions.items()]
        self.states.commit(number, self.spark.createDataFrame(rows, "bucket int, version string").coalesce(1))

    def read(self, versions: dict[int, str], buckets: list[int] | None = None) -> DataFrame:
        """Records of all buckets, or of some."""
        paths = [
            f"{self.parts}/version={version}/bucket={bucket}"
            for bucket, version in versions.items()
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return self.spark.createDataFrame([], self._schema).select(*COLUMNS)
        reader = self.spark.read.schema(self._schema).option("basePath", self.parts)
        return reader.parquet(*paths).select(*COLUMNS)

    def write(self, records: DataFrame, version: str) -> dict[int, str]:
        """Write records as a version; returns it for each bucket that holds any."""
        path = f"{self.parts}/version={version}"
        by_bucket = records.select(*COLUMNS, title_bucket(F.col("title")).alias("bucket"))
        # a rebalance splits a large bucket into several files
        by_bucket.hint("rebalance", "bucket").write.partitionBy("bucket").mode("overwrite").parquet(path)
        written = self.spark.read.schema(self._schema).parquet(path).select("bucket").distinct()
        return {r.bucket: version for r in written.collect()}


class RegistryStream:
    """One run of the publisher over the current dashboard files.

    Batch n gives state 2n + 2.  State 0 is the initial registry, and a run that finds other
    files than the state before it gives the odd number in between.
    """

    def __init__(
        self, spark: SparkSession, registry: DataFrame, manifest_files: DataFrame, component_files: DataFrame, base: str
    ):
        self.spark, self.base = spark, base
        self.store = PartitionedRegistry(spark, f"{base}/registry")
        self.files = self._take_files(folder_payloads(manifest_files, component_files))
        self.payloads = SnapshotLog(spark, f"{base}/files").read(self.files)
        last = self.store.states.last_committed()
        if last is None:
            self.store.commit(0, self.store.write(registry, "initial"), self.files)
        elif self.store.state()[1] != self.files:
            self._apply_new_files(last)
        self.initial = self.store.state(before=1)[0]

    def _take_files(self, payloads: DataFrame) -> int:
        """Keep what each folder publishes now, unless the last run did; returns its number."""
        log = SnapshotLog(self.spark, f"{self.base}/files")
        last = log.last_committed()

        def digest(df: DataFrame):
            return df.select(F.xxhash64(*sorted(df.columns)).alias("h")).agg(F.count("h"), F.bit_xor("h")).head()

        if last is not None and digest(payloads) == digest(log.read(last)):
            return last
        number = 0 if last is None else last + 1
        log.commit(number, payloads)
        return number

    def _apply_new_files(self, last: int) -> None:
        """Replay all events so far with the current files."""
        batch = last // 2 - 1
        versions = self.store.state(before=1)[0]
        if batch >= 0:
            events = self._events(batch)
            self._land_deploys(events, -1)
            replayed = replay_events(
                self.store.read(versions), self._deploys(batch), deletion_events(events), self.payloads
            )
            versions = self.store.write(replayed, f"files-{self.files}")
        self.store.commit(last + 1 - last % 2, versions, self.files)

    def _events(self, batch: int) -> DataFrame:
        return self.spark.read.schema(EVENTS).parquet(f"{self.base}/events").where(F.col("batch_id") <= batch)

    def _land_deploys(self, events: DataFrame, batch: int) -> None:
        deploys = publishable_deploys(events, self.payloads).withColumn("bucket", title_bucket(F.col("title")))
        path = f"{self.base}/deploys/{self.files}/batch_id={batch}"
        deploys.write.partitionBy("bucket").mode("overwrite").parquet(path)

    def _deploys(self, batch: int) -> DataFrame:
        landed = self.spark.read.schema(DEPLOYS).parquet(f"{self.base}/deploys/{self.files}")
        return landed.where(F.col("batch_id") <= batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.select("request_id", "kind", "folder", "branch")
        events.write.mode("overwrite").parquet(f"{self.base}/events/batch_id={batch_id}")
        new_events = self._events(batch_id).where(F.col("batch_id") == batch_id)
        self._land_deploys(new_events, batch_id)
        new_deploys = self._deploys(batch_id).where(F.col("batch_id") == batch_id)

        versions, _ = self.store.state(before=2 * batch_id + 2)
        titles = self.store.read(versions).select("title")
        path = f"{self.base}/touched/batch_id={batch_id}"
        touched_titles(titles, new_deploys, deletion_events(new_events)).write.mode("overwrite").parquet(path)
        touched = self.spark.read.parquet(path)
        buckets = [r.bucket for r in touched.select(title_bucket(F.col("title")).alias("bucket")).distinct().collect()]
        if buckets:
            replayed = replay_events(
                self.store.read(self.initial, buckets).join(touched, "title", "left_semi"),
                self._deploys(batch_id).where(F.col("bucket").isin(buckets)).join(touched, "title", "left_semi"),
                deletion_events(self._events(batch_id)),
                self.payloads,
            )
            kept = self.store.read(versions, buckets).join(touched, "title", "left_anti")
            written = self.store.write(kept.unionByName(replayed), f"batch-{batch_id}")
            versions = {b: v for b, v in versions.items() if b not in buckets} | written
        self.store.commit(2 * batch_id + 2, versions, self.files)

    def start(self, events: DataFrame):
        return (
            events.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def current_registry(self) -> DataFrame:
        """The records of the last committed state."""
        return self.store.read(self.store.state()[0])
