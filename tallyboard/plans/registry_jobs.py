"""Registry jobs: manifest and component ingest, batch publishing, preview clean-up,
log replay, reports and export.

Jobs that change the registry never overwrite their input: they write a new snapshot
folder and return it read back from storage, so a failed run leaves the old snapshot
intact and a rerun starts from a clean state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyboard.operators import declarations
from tallyboard.operators import publishing as P
from tallyboard.operators import registry as R
from tallyboard.session import new_output_path
from tallyboard.sources.csv_export import read_headerless_csv, write_headerless_csv
from tallyboard.sources.tables import read_table


class RegistryTables:
    """The registry and the dashboard sources it is published from."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.registry = read_table(spark, location, "registry")
        self.deploy_requests = read_table(spark, location, "deploy_requests")
        self.manifest_files = read_table(spark, location, "manifest_files")
        self.component_files = read_table(spark, location, "component_files")

    def plan(self) -> DataFrame:
        """What publishing every requested target does."""
        targets = P.requested_targets(self.deploy_requests)
        return P.publish_plan(targets, self.manifest_files, self.component_files, self.registry)

    def published(self, action: str) -> DataFrame:
        return P.published_records(self.plan(), self.manifest_files, self.component_files, action)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a registry snapshot to a new folder and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --------------------------------------------------------------- manifests, files


def load_manifests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validate every manifest; write valid ones and quarantined ones as tables."""
    t = RegistryTables(spark, location)
    out = out or new_output_path(spark, "manifests")
    # Parse once; the valid table and the quarantine are cut from the written copy.
    R.load_manifests(t.manifest_files).write.mode("errorifexists").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("is_valid").write.mode("errorifexists").parquet(f"{out}/valid")
    checked.where("not is_valid").select("folder", "error").write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    return checked


def load_components(spark: SparkSession, location: str) -> DataFrame:
    return R.load_components(RegistryTables(spark, location).component_files)


def strip_declaration_lines(spark: SparkSession, location: str) -> DataFrame:
    return R.strip_declaration_lines(RegistryTables(spark, location).component_files)


def manifest_resources(spark: SparkSession, location: str) -> DataFrame:
    return R.manifest_resources(RegistryTables(spark, location).manifest_files)


def dashboards_per_resource(spark: SparkSession, location: str) -> DataFrame:
    return R.dashboards_per_resource(RegistryTables(spark, location).manifest_files)


def resolve_data_aliases(spark: SparkSession, location: str) -> DataFrame:
    return R.resolve_data_aliases(RegistryTables(spark, location).manifest_files)


# ------------------------------------------------------------------ deploy requests


def variant_titles(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return R.variant_titles(t.deploy_requests, t.manifest_files)


def latest_deploy_per_target(spark: SparkSession, location: str) -> DataFrame:
    return R.latest_deploy_per_target(RegistryTables(spark, location).deploy_requests)


def lookup_registry_ids(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return R.lookup_registry_ids(t.deploy_requests, t.manifest_files, t.registry)


# --------------------------------------------------------------------- publishing


def publish_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return P.publish_outcomes(RegistryTables(spark, location).plan())


def key_match_count(spark: SparkSession, location: str) -> DataFrame:
    return P.key_match_count(RegistryTables(spark, location).plan())


def registry_inserts(spark: SparkSession, location: str) -> DataFrame:
    return RegistryTables(spark, location).published("create")


def registry_updates(spark: SparkSession, location: str) -> DataFrame:
    return RegistryTables(spark, location).published("update")


def registry_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return P.registry_conflicts(RegistryTables(spark, location).plan())


def publish_batch(
    registry: DataFrame,
    targets: DataFrame,
    manifest_files: DataFrame,
    component_files: DataFrame,
    out: str,
) -> DataFrame:
    """Publish one batch of targets (folder, branch): write what happens to each (conflicts and
    skipped ones included) and the new registry snapshot (full registry table) under ``out``;
    return the snapshot's published columns."""
    plan = P.publish_plan(targets, manifest_files, component_files, registry)
    # The plan is small and read several times: for the report, updates and inserts.
    plan.write.mode("errorifexists").parquet(f"{out}/plan")
    plan = registry.sparkSession.read.parquet(f"{out}/plan")
    updates, inserts = (
        P.published_records(plan, manifest_files, component_files, action) for action in ("update", "create")
    )
    snapshot = write_snapshot(P.apply_publish(registry, updates, inserts), f"{out}/registry")
    return snapshot.select(*R.RECORD_COLUMNS)


def publish_dashboards(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    t = RegistryTables(spark, location)
    out = out or new_output_path(spark, "publish")
    targets = P.requested_targets(t.deploy_requests)
    snapshot = publish_batch(t.registry, targets, t.manifest_files, t.component_files, out)
    P.publish_outcomes(spark.read.parquet(f"{out}/plan")).write.mode("errorifexists").parquet(f"{out}/outcomes")
    return snapshot


def publish_changed_dashboards(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Publish to main every dashboard whose files changed since its last deploy there, and
    report what happened to each; writes the registry as a new snapshot."""
    t = RegistryTables(spark, location)
    out = out or new_output_path(spark, "publish-changed")
    changed = P.changed_dashboards(t.manifest_files, t.component_files, t.deploy_requests)
    publish_batch(t.registry, P.chosen_targets(changed), t.manifest_files, t.component_files, out)
    return spark.read.parquet(f"{out}/plan").select("folder", "last_changed_at", "last_deployed_at", "action")


def publish_selected_dashboards(
    spark: SparkSession,
    location: str,
    folders: list[str] | None = None,
    branch: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish the named folders (default: all that have a manifest) to main, or as previews of
    a branch.  Writes the registry as a new snapshot, which is returned, and the folders that
    were not published with their reason."""
    t = RegistryTables(spark, location)
    out = out or new_output_path(spark, "publish-selected")
    if folders is None:
        named = R.load_manifests(t.manifest_files).select("folder")
    else:
        named = spark.createDataFrame([(f,) for f in folders], "folder string")
    snapshot = publish_batch(
        t.registry, P.chosen_targets(named.distinct(), branch), t.manifest_files, t.component_files, out
    )
    refused = spark.read.parquet(f"{out}/plan").where("action NOT IN ('update', 'create')")
    refused.select("folder", F.col("action").alias("reason")).write.parquet(f"{out}/not_published")
    return snapshot


def cleanup_preview_records(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Remove deleted branches' previews; writes the registry as a new snapshot."""
    t = RegistryTables(spark, location)
    out = out or new_output_path(spark, "cleanup")
    kept = R.cleanup_preview_records(t.registry, t.deploy_requests)
    return write_snapshot(kept, f"{out}/registry").select("id", "title")


def registry_changes(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """One publish + clean-up cycle; writes the new registry, the per-record audit
    and the counts per change kind."""
    t = RegistryTables(spark, location)
    out = out or new_output_path(spark, "cycle")
    targets = P.requested_targets(t.deploy_requests)
    publish_batch(t.registry, targets, t.manifest_files, t.component_files, f"{out}/publish")
    published = spark.read.parquet(f"{out}/publish/registry")
    after = write_snapshot(
        R.cleanup_preview_records(published, t.deploy_requests), f"{out}/registry"
    )
    updated = spark.read.parquet(f"{out}/publish/plan").where("action = 'update'")
    audit = R.registry_changes(t.registry, after, updated.select(F.col("record_id").alias("id")))
    audit.write.mode("errorifexists").parquet(f"{out}/changes")
    audit = spark.read.parquet(f"{out}/changes")
    audit.groupBy("change").agg(F.count(F.lit(1)).alias("records")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/change_counts")
    return audit


def replay_deploy_log(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return R.replay_deploy_log(
        t.registry, t.deploy_requests, t.manifest_files, t.component_files
    )


# ------------------------------------------------------------------ registry views


def registry_title_collisions(spark: SparkSession, location: str) -> DataFrame:
    return R.registry_title_collisions(RegistryTables(spark, location).registry)


def preview_inventory(spark: SparkSession, location: str) -> DataFrame:
    return R.preview_inventory(RegistryTables(spark, location).registry)


def stale_previews(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return R.stale_previews(t.registry, t.deploy_requests)


def unmatched_registry_records(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return R.unmatched_registry_records(t.registry, t.manifest_files)


def registry_resources(spark: SparkSession, location: str) -> DataFrame:
    return R.registry_resources(RegistryTables(spark, location).registry)


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("api_version", T.IntegerType()),
    ]
)


def export_registry_csv(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the registry listing as headerless CSV and return it read back."""
    reg = RegistryTables(spark, location).registry
    out = out or new_output_path(spark, "registry-csv")
    write_headerless_csv(reg.select(*LISTING_SCHEMA.fieldNames()), out)
    return read_headerless_csv(spark, out, LISTING_SCHEMA)


RECORD_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("api_version", T.IntegerType()),
    ]
)


def sink_csv(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Export whole registry records, component source included (multi-line text with
    quotes), as headerless CSV; return them read back."""
    reg = RegistryTables(spark, location).registry
    out = out or new_output_path(spark, "records-csv")
    write_headerless_csv(reg.select(*RECORD_LISTING_SCHEMA.fieldNames()), out)
    return read_headerless_csv(spark, out, RECORD_LISTING_SCHEMA)


def deploy_activity_by_month(spark: SparkSession, location: str) -> DataFrame:
    return R.deploy_activity_by_month(RegistryTables(spark, location).deploy_requests)


def registry_owner_inventory(spark: SparkSession, location: str) -> DataFrame:
    return R.registry_owner_inventory(RegistryTables(spark, location).registry)


def resource_drift(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return R.resource_drift(t.registry, t.manifest_files)


def preview_age_by_branch(spark: SparkSession, location: str) -> DataFrame:
    return R.preview_age_by_branch(RegistryTables(spark, location).registry)


# ------------------------------------------------------ declarations and version control


def table_lineage(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return declarations.table_lineage(t.component_files, t.manifest_files)


def undeclared_aliases(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return declarations.undeclared_aliases(t.component_files, t.manifest_files)


def declaration_mismatches(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return declarations.declaration_mismatches(t.component_files, t.manifest_files)


def component_size_report(spark: SparkSession, location: str) -> DataFrame:
    return declarations.component_size_report(RegistryTables(spark, location).component_files)


def check_dashboards(spark: SparkSession, location: str) -> DataFrame:
    t = RegistryTables(spark, location)
    return declarations.check_dashboards(t.manifest_files, t.component_files, t.registry)
