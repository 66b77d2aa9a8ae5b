"""Publishing a batch of dashboards into the registry.

A batch is decided on narrow rows: which record each target creates or updates, or why it is
refused.  Descriptions, resources and component sources join only the targets that are
published.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.titles import normalized_branch, variant_title
from tallyboard.operators.registry import deploys, load_components, load_manifests, valid_manifests
from tallyboard.sources import schemas

_VALUES = ["title", "description", "content", "api_version", "required_resources"]


def requested_targets(deploy_requests: DataFrame) -> DataFrame:
    """The distinct (folder, branch) of all deploys, with how many requests named each."""
    return deploys(deploy_requests).groupBy("folder", "branch").agg(F.count(F.lit(1)).alias("requests"))


def _id_family(title: Column) -> Column:
    """24 hex digits that ids created for a title begin with."""
    return F.left(F.sha2(F.concat_ws("\u0000", F.lit("tallyboard-record"), title), 256), F.lit(24))


def _numbered_id(family: Column, number: Column) -> Column:
    digits = F.concat(family, F.lpad(F.lower(F.hex(number)), 8, "0"))
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def _with_new_ids(plan: DataFrame, registry: DataFrame) -> DataFrame:
    """Give each record to create an id: its title's family and the next free number.  A record
    that was created under the title and renamed since keeps its number, so no id is used twice,
    and a repeated batch gives the same ids."""
    digits = F.lower(F.replace("id", F.lit("-"), F.lit("")))
    taken = registry.groupBy(F.left(digits, F.lit(24)).alias("family")).agg(
        F.max(F.conv(F.right(digits, F.lit(8)), 16, 10).cast("bigint")).alias("number")
    )
    creates = F.col("action") == "create"
    family = F.when(creates, _id_family(F.col("deploy_title")))
    number = F.coalesce(F.col("number") + 1, F.lit(0))
    return (
        plan.withColumn("family", family)
        .join(taken, "family", "left")
        .withColumn("record_id", F.when(creates, _numbered_id(F.col("family"), number)).otherwise(F.col("record_id")))
        .drop("family", "number")
    )


def publish_plan(
    targets: DataFrame, manifest_files: DataFrame, component_files: DataFrame, registry: DataFrame
) -> DataFrame:
    """What publishing does with each target (folder, branch, and other columns, which stay).

    Adds action, deploy_title, n_matches, n_incoming and record_id.  ``action`` is the first that
    applies of 'invalid_manifest', 'missing_component', 'conflict', 'update', 'create'.
    ``record_id`` is the record to update or the new one's id.
    """
    manifests = load_manifests(manifest_files).where("is_valid").select("folder", "title")
    components = load_components(component_files).select("folder", F.lit(True).alias("has_component"))
    t = targets.join(manifests, "folder", "left").join(components, "folder", "left")
    valid = F.col("title").isNotNull()
    publishable = valid & F.col("has_component").isNotNull()
    t = t.withColumn("deploy_title", F.when(publishable, variant_title(F.col("title"), F.col("branch"))))

    named = t.where(F.col("deploy_title").isNotNull())
    incoming = named.groupBy("deploy_title").agg(F.count(F.lit(1)).alias("n_incoming"))
    held = registry.groupBy(F.col("title").alias("deploy_title")).agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("id").alias("record_id")
    )
    t = t.join(incoming, "deploy_title", "left").join(held, "deploy_title", "left")
    n_matches = F.when(publishable, F.coalesce("n_matches", F.lit(0).cast("bigint")))
    action = (
        F.when(~valid, "invalid_manifest")
        .when(~publishable, "missing_component")
        .when((F.col("n_incoming") > 1) | (n_matches > 1), "conflict")
        .when(n_matches == 1, "update")
        .otherwise("create")
    )
    decided = t.select(
        *targets.columns,
        action.alias("action"),
        "deploy_title",
        n_matches.alias("n_matches"),
        "n_incoming",
        F.when(action == "update", F.col("record_id")).alias("record_id"),
    )
    return _with_new_ids(decided, registry)


def publish_outcomes(plan: DataFrame) -> DataFrame:
    """Per requested (folder, branch): action, deploy title, matches, matched id."""
    return plan.select(
        "folder",
        "branch",
        "action",
        "deploy_title",
        "n_matches",
        F.when(F.col("action") == "update", F.col("record_id")).alias("record_id"),
        "requests",
    )


def key_match_count(plan: DataFrame) -> DataFrame:
    """Per distinct incoming deploy title: publishable targets giving it, registry
    records holding it, and the resulting action."""
    return (
        plan.where(F.col("deploy_title").isNotNull())
        .groupBy(F.col("deploy_title").alias("title"))
        .agg(*(F.first(c).alias(c) for c in ("n_incoming", "n_matches", "action")))
    )


def registry_conflicts(plan: DataFrame) -> DataFrame:
    """Titles the batch refuses to write, with both counts and the folders giving them."""
    return (
        plan.where(F.col("action") == "conflict")
        .groupBy(F.col("deploy_title").alias("title"))
        .agg(
            F.first("n_matches").alias("n_matches"),
            F.first("n_incoming").alias("n_incoming"),
            F.array_sort(F.collect_set("folder")).alias("folders"),
        )
    )


def published_records(
    plan: DataFrame, manifest_files: DataFrame, component_files: DataFrame, action: str
) -> DataFrame:
    """The records that the batch creates or updates, as ``action`` says, with their new values.
    An update keeps the record's id."""
    chosen = plan.where(F.col("action") == action).select("folder", "record_id", "deploy_title")
    manifests = valid_manifests(manifest_files).select("folder", "description", "resources")
    components = load_components(component_files).select("folder", "content")
    return chosen.join(manifests, "folder").join(components, "folder").select(
        F.col("record_id").alias("id"),
        F.col("deploy_title").alias("title"),
        "description",
        "content",
        F.lit(1).cast("int").alias("api_version"),
        F.col("resources").cast(schemas.RESOURCES).alias("required_resources"),
    )


def apply_publish(
    registry: DataFrame, updates: DataFrame, inserts: DataFrame, published_at: Column | None = None
) -> DataFrame:
    """The full registry table after the batch, for writing as the next snapshot.

    Columns the input lacks are added as NULL.  Updated records keep their id, owner and
    created_at.  Their updated_at becomes ``published_at`` if a value differs, so that a batch
    published again changes nothing.  Created records have no owner and ``published_at`` as both
    timestamps.  It defaults to the batch's local time (one value for the whole job).
    """
    stamp = (F.localtimestamp() if published_at is None else published_at).cast("timestamp_ntz")
    full = registry.select(
        *[
            F.col(f.name) if f.name in registry.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.REGISTRY.fields
        ]
    )
    new = updates.select(F.col("id").alias("new_id"), F.struct(*_VALUES).alias("new"))
    both = full.join(new, F.col("id") == F.col("new_id"), "left")
    updated = F.col("new").isNotNull()
    differs = functools.reduce(Column.__or__, (~F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in _VALUES))
    values = {c: F.when(updated, F.col(f"new.{c}")).otherwise(F.col(c)) for c in _VALUES}
    values["updated_at"] = F.when(updated & differs, stamp).otherwise(F.col("updated_at"))
    kept = both.select(*(values.get(f.name, F.col(f.name)).alias(f.name) for f in schemas.REGISTRY.fields))
    created = inserts.select(
        "*",
        F.lit(None).cast("string").alias("owner"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    return kept.unionByName(created)


# -------------------------------------------------------------------- changed dashboards


def changed_dashboards(
    manifest_files: DataFrame, component_files: DataFrame, deploy_requests: DataFrame
) -> DataFrame:
    """Folders with a file that is newer than their last deploy to main, or never deployed
    there: (folder, last_changed_at, last_deployed_at).  Any file of the folder counts."""
    files = manifest_files.select("path", "modified_at").unionByName(component_files.select("path", "modified_at"))
    changes = dashboard_folders(files).groupBy("folder").agg(F.max("modified_at").alias("last_changed_at"))
    to_main = deploys(deploy_requests).where(F.col("branch").isNull())
    last = to_main.groupBy("folder").agg(F.max("requested_at").alias("last_deployed_at"))
    deployed = F.col("last_deployed_at")
    return changes.join(last, "folder", "left").where(deployed.isNull() | (deployed < F.col("last_changed_at")))


def dashboard_folders(files: DataFrame) -> DataFrame:
    """files (with a path) that lie in a dashboard's folder, with its name as ``folder``."""
    inside = r"^boards/([^/]+)/"
    return files.where(F.col("path").rlike(inside)).withColumn("folder", F.regexp_extract("path", inside, 1))


def chosen_targets(folders: DataFrame, branch: str | None = None) -> DataFrame:
    """Targets for each given folder: main, or a preview of one branch."""
    return folders.withColumn("branch", normalized_branch(F.lit(branch).cast("string")))
