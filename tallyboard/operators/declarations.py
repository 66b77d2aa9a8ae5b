"""What dashboards read, what they declare, and where the two disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import DECLARATION_MARKER, literal_pattern, strip_marked_runs
from tallyboard.operators.publishing import dashboard_folders
from tallyboard.operators.registry import (
    COMPONENT_PATH,
    load_components,
    load_manifests,
    resolve_data_aliases,
)

# "alias"."schema"."table"
_REFERENCE = '"[^"\\n]++"' + '\\."[^"\\n]++"' * 2
# path: "P", alias: "A"
_ENTRY = r'path\s*:\s*"([^"]*)"\s*,\s*alias\s*:\s*"([^"]*)"'


def table_references(component_files: DataFrame) -> DataFrame:
    """How often each component names each table, its own declarations left out: (folder, alias,
    schema_name, table_name, n_references).  Names are compared exactly."""
    found = F.regexp_extract_all("content", F.lit(_REFERENCE), F.lit(0))
    each = load_components(component_files).select("folder", F.explode(found).alias("reference"))
    counted = each.groupBy("folder", "reference").agg(F.count(F.lit(1)).alias("n_references"))
    # a name holds no quotes, so only the quotes between two names have a dot between them
    names = F.split(F.expr("substring(reference, 2, length(reference) - 2)"), r'"\."')
    parts = [names[i].alias(c) for i, c in enumerate(("alias", "schema_name", "table_name"))]
    return counted.select("folder", *parts, "n_references")


def table_lineage(component_files: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Each table that a dashboard reads, with the share that its manifest gives for the alias
    (NULL if it declares none)."""
    declared = resolve_data_aliases(manifest_files).select("folder", "alias", "url")
    return (
        table_references(component_files)
        .join(declared, ["folder", "alias"], "left")
        .select("folder", "alias", "schema_name", "table_name", "url", "n_references")
    )


def undeclared_aliases(component_files: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Aliases that a dashboard reads through without declaring them, how often, and those that
    it does declare."""
    declared = resolve_data_aliases(manifest_files).select("folder", "alias")
    used = table_references(component_files).groupBy("folder", "alias").agg(F.sum("n_references").alias("n_references"))
    all_declared = declared.groupBy("folder").agg(F.array_sort(F.collect_list("alias")).alias("declared"))
    none = F.array().cast("array<string>")
    return (
        used.join(declared, ["folder", "alias"], "left_anti")
        .join(all_declared, "folder", "left")
        .select("folder", "alias", "n_references", F.coalesce("declared", none).alias("declared"))
    )


def component_size_report(component_files: DataFrame) -> DataFrame:
    """Per component: its size in UTF-8 bytes as stored and without its declarations, and how
    many data queries it runs."""
    components = component_files.where(F.col("path").rlike(COMPONENT_PATH))
    stripped = strip_marked_runs(F.col("content"))
    return components.select(
        F.regexp_extract("path", COMPONENT_PATH, 1).alias("folder"),
        F.octet_length("content").cast("bigint").alias("bytes_before"),
        F.octet_length(stripped).cast("bigint").alias("bytes_after"),
        F.regexp_count(stripped, F.lit(r"useQuery\(")).cast("bigint").alias("queries"),
    )


def declared_in_source(content: Column) -> Column:
    """The distinct (url, alias) pairs of all declarations in a component's source.  A
    declaration runs from its marker through the next closing bracket, or to the end."""
    declarations = F.regexp_extract_all(content, F.lit(literal_pattern(DECLARATION_MARKER) + r"[^\]]*+"), F.lit(0))
    entries = F.flatten(F.transform(declarations, lambda d: F.regexp_extract_all(d, F.lit(_ENTRY), F.lit(0))))
    pair = lambda e: F.struct(F.regexp_extract(e, _ENTRY, 1).alias("url"), F.regexp_extract(e, _ENTRY, 2).alias("alias"))
    return F.array_distinct(F.transform(entries, pair))


def declaration_mismatches(component_files: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Pairs of url and alias that only the component or only the valid manifest of a folder
    declares."""
    sources = component_files.where(F.col("path").rlike(COMPONENT_PATH)).select(
        F.regexp_extract("path", COMPONENT_PATH, 1).alias("folder"), declared_in_source(F.col("content")).alias("component")
    )
    manifests = load_manifests(manifest_files).where("is_valid").select("folder", F.col("resources").alias("manifest"))
    both = sources.join(manifests, "folder")

    def only(side: str, other: str) -> DataFrame:
        pairs = both.select("folder", F.inline(F.array_except(side, other)))
        return pairs.withColumn("declared_in", F.lit(side))

    return only("component", "manifest").unionByName(only("manifest", "component"))


def check_dashboards(manifest_files: DataFrame, component_files: DataFrame, registry: DataFrame) -> DataFrame:
    """What would stop each dashboard folder from publishing or running: (folder, ready,
    problems).  Problems come in this order:

    missing_manifest; the manifest's error (malformed, no_resources, bad_resource, no_title);
    missing_component; no_default_export; undeclared_alias; title_conflict, where another valid
    manifest or several registry records have the title
    """
    files = manifest_files.select("path").unionByName(component_files.select("path"))
    folders = dashboard_folders(files).select("folder").distinct()
    direct = manifest_files.where(F.col("path").rlike(r"^boards/[^/]+/manifest\.json$"))
    manifests = load_manifests(direct).select("folder", "is_valid", "error", "title")
    components = component_files.where(F.col("path").rlike(COMPONENT_PATH)).select(
        F.regexp_extract("path", COMPONENT_PATH, 1).alias("folder"),
        F.contains("content", F.lit("export default")).alias("has_export"),
    )
    undeclared = undeclared_aliases(component_files, direct).select("folder").distinct()
    titles = load_manifests(manifest_files).where("is_valid").select("title", F.lit(1).alias("m"), F.lit(0).alias("r"))
    stored = registry.select("title", F.lit(0).alias("m"), F.lit(1).alias("r"))
    conflicts = titles.unionByName(stored).groupBy("title").agg(F.sum("m").alias("m"), F.sum("r").alias("r"))
    taken = conflicts.where("m > 1 OR r > 1").select("title", F.lit(True).alias("taken"))
    joined = (
        folders.join(manifests, "folder", "left")
        .join(components, "folder", "left")
        .join(undeclared.withColumn("undeclared", F.lit(True)), "folder", "left")
        .join(taken, "title", "left")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("is_valid").isNull(), "missing_manifest"),
            F.col("error"),
            F.when(F.col("has_export").isNull(), "missing_component"),
            F.when(~F.col("has_export"), "no_default_export"),
            F.when(F.col("undeclared"), "undeclared_alias"),
            F.when(F.col("taken"), "title_conflict"),
        )
    )
    return joined.select("folder", (F.size(problems) == 0).alias("ready"), problems.alias("problems"))
