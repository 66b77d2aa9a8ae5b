"""Publishing dashboards into the registry, as whole-table operations.

A dashboard folder holds a manifest (title, description, data resources) and a
component source file.  Deploy requests name a folder and optionally a branch; a
branch deploy publishes a preview titled '<title>:<branch> (Preview)'.  Records are
matched by exact title: no match creates a record, one match updates it in place
(its id is kept), several matches are a conflict and nothing is written.

Everything here is joins and aggregations keyed by folder or title, so a batch of
any size is one distributed job; no record passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import DECLARATION_MARKER, count_marked_runs, strip_marked_runs
from tallyboard.functions.titles import (
    deletion_branches,
    is_preview,
    normalized_branch,
    preview_base_title,
    preview_branch,
    variant_title,
)
from tallyboard.sources import schemas
from tallyboard.sources.manifests import declared_aliases, parse_manifests

RECORD_COLUMNS = schemas.REGISTRY_RECORD_COLUMNS
COMPONENT_PATH = r"^boards/([^/]+)/\1\.tsx$"


def new_record_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from the given values.

    Deterministic, so a retried or repeated batch creates the same ids, and a
    256-bit hash, so distinct inputs never share an id in practice.
    """
    digest = F.sha2(F.concat_ws("\u0000", F.lit("tallyboard-record"), *parts), 256)
    return F.regexp_replace(
        F.substring(digest, 1, 32),
        r"^(.{8})(.{4})(.{4})(.{4})(.{12})$",
        "$1-$2-$3-$4-$5",
    )


# ---------------------------------------------------------------- manifests, files


def load_manifests(manifest_files: DataFrame) -> DataFrame:
    """Every manifest validated; invalid ones carry their error (see parse_manifests)."""
    return parse_manifests(manifest_files)


def valid_manifests(manifest_files: DataFrame) -> DataFrame:
    return load_manifests(manifest_files).where("is_valid").select(
        "folder", "title", "description", "resources"
    )


def manifest_resources(manifest_files: DataFrame) -> DataFrame:
    """One row per resource of each valid manifest, 1-based position, declared order."""
    return valid_manifests(manifest_files).select(
        "folder", F.posexplode("resources").alias("pos", "r")
    ).select(
        "folder",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r")["url"].alias("url"),
        F.col("r")["alias"].alias("alias"),
    )


def dashboards_per_resource(manifest_files: DataFrame) -> DataFrame:
    """Per data share url: distinct dashboards, distinct aliases, declarations."""
    return (
        manifest_resources(manifest_files)
        .groupBy("url")
        .agg(
            F.count_distinct("folder").alias("dashboards"),
            F.count_distinct("alias").alias("aliases"),
            F.count(F.lit(1)).alias("declarations"),
        )
        .orderBy(F.desc("dashboards"), F.asc("url"))
    )


def resolve_data_aliases(manifest_files: DataFrame) -> DataFrame:
    """Per (folder, alias): the share url of its first declaration, and how many
    entries declared the alias."""
    return (
        declared_aliases(manifest_files)
        .groupBy("folder", "alias")
        .agg(
            F.min_by("url", "pos").alias("url"),
            F.count(F.lit(1)).alias("n_declared"),
        )
    )


def strip_declaration_lines(
    component_files: DataFrame, marker: str = DECLARATION_MARKER
) -> DataFrame:
    """Every source file with its marked declaration runs removed."""
    return component_files.select(
        "path",
        strip_marked_runs(F.col("content"), marker).alias("content"),
        (count_marked_runs(F.col("content"), marker) > 0).alias("changed"),
    )


def load_components(component_files: DataFrame) -> DataFrame:
    """Per folder F with a file 'boards/F/F.tsx': its text without the
    REQUIRED_DATABASES declaration runs (the runtime supplies them) and how many runs
    were removed."""
    comp = component_files.where(F.col("path").rlike(COMPONENT_PATH))
    return comp.select(
        F.regexp_extract("path", r"^boards/([^/]+)/", 1).alias("folder"),
        strip_marked_runs(F.col("content")).alias("content"),
        count_marked_runs(F.col("content")).cast("int").alias("removed"),
    )


# ----------------------------------------------------------------- deploy requests


def deploys(deploy_requests: DataFrame) -> DataFrame:
    """Deploy events with the branch normalised (NULL and empty mean no branch)."""
    return deploy_requests.where(F.col("kind") == "deploy").withColumn(
        "branch", normalized_branch(F.col("branch"))
    )


def deleted_branches(deploy_requests: DataFrame) -> DataFrame:
    """Distinct branch texts of branch-deletion events (NULL and empty ignored)."""
    return (
        deploy_requests.where((F.col("kind") == "branch_deleted") & (F.length("branch") > 0))
        .select("branch")
        .distinct()
    )


def latest_deploy_per_target(deploy_requests: DataFrame) -> DataFrame:
    """Repeated deploys collapsed per (folder, branch): the highest request id, its
    commit, the latest request time (possibly of another row) and the count.

    A single aggregation with map-side partial aggregates, so a folder deployed far
    more often than others costs no more than the rest.
    """
    return deploys(deploy_requests).groupBy("folder", "branch").agg(
        F.max("request_id").alias("last_request_id"),
        F.max_by("commit_sha", "request_id").alias("last_commit"),
        F.max("requested_at").alias("last_requested_at"),
        F.count(F.lit(1)).alias("requests"),
    )


def variant_titles(deploy_requests: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Per deploy request: the title it publishes under (NULL without a valid
    manifest)."""
    d = deploy_requests.where(F.col("kind") == "deploy").select("request_id", "folder", "branch")
    m = valid_manifests(manifest_files).select("folder", "title")
    return d.join(m, "folder", "left").select(
        "request_id", variant_title(F.col("title"), F.col("branch")).alias("deploy_title")
    )


def lookup_registry_ids(
    deploy_requests: DataFrame, manifest_files: DataFrame, registry: DataFrame
) -> DataFrame:
    """(requested title, registry id) for every record whose title equals a requested
    deploy title exactly."""
    titles = (
        variant_titles(deploy_requests, manifest_files)
        .where(F.col("deploy_title").isNotNull())
        .select(F.col("deploy_title").alias("title"))
        .distinct()
    )
    return titles.join(registry.select("title", "id"), "title")


# ------------------------------------------------------------------ registry views


def registry_title_collisions(registry: DataFrame) -> DataFrame:
    """Titles held by more than one record (exact text), with their sorted ids."""
    return (
        registry.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_records"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_records") > 1)
    )


def preview_inventory(registry: DataFrame) -> DataFrame:
    """Preview records with their dashboard title and branch."""
    return registry.where(is_preview(F.col("title"))).select(
        "id",
        preview_base_title(F.col("title")).alias("base_title"),
        preview_branch(F.col("title")).alias("branch"),
        "updated_at",
    )


def stale_previews(registry: DataFrame, deploy_requests: DataFrame) -> DataFrame:
    """Preview records whose branch never appears in the deploy log."""
    log_branches = (
        deploy_requests.where(F.length("branch") > 0).select("branch").distinct()
    )
    return (
        preview_inventory(registry)
        .join(log_branches, "branch", "left_anti")
        .select("id", "base_title", "branch")
    )


def unmatched_registry_records(registry: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Main (non-preview) records whose title no valid manifest carries."""
    current = valid_manifests(manifest_files).select("title").distinct()
    main = registry.where(~F.col("title").endswith(" (Preview)"))
    return main.join(current, "title", "left_anti").select("id", "title", "updated_at")


def registry_resources(registry: DataFrame) -> DataFrame:
    """One row per required resource of each record, 1-based position."""
    return registry.select("id", F.posexplode("required_resources").alias("pos", "r")).select(
        "id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r")["url"].alias("url"),
        F.col("r")["alias"].alias("alias"),
    )


def records_of_deleted_branches(registry: DataFrame, branches: DataFrame) -> DataFrame:
    """Ids of records whose title ends with ':' + B + ' (Preview)' for a branch B in
    ``branches``; an equi-join on each title's candidate branches."""
    candidates = registry.select(
        "id", F.explode(deletion_branches(F.col("title"))).alias("branch")
    )
    return candidates.join(branches, "branch", "left_semi").select("id").distinct()


def cleanup_preview_records(registry: DataFrame, deploy_requests: DataFrame) -> DataFrame:
    """The registry without the previews of deleted branches."""
    gone = records_of_deleted_branches(registry, deleted_branches(deploy_requests))
    return registry.join(gone, "id", "left_anti")


def registry_changes(before: DataFrame, after: DataFrame, updated_ids: DataFrame) -> DataFrame:
    """Per record id before or after a cycle: created, deleted, updated or unchanged."""
    b = before.select("id", F.col("title").alias("before_title"), F.lit(True).alias("was"))
    a = after.select("id", F.col("title").alias("after_title"), F.lit(True).alias("is"))
    u = updated_ids.select("id", F.lit(True).alias("was_updated")).distinct()
    j = b.join(a, "id", "full").join(u, "id", "left")
    change = (
        F.when(F.col("was").isNull(), "created")
        .when(F.col("is").isNull(), "deleted")
        .when(F.col("was_updated").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return j.select(
        "id",
        F.when(F.col("is").isNull(), F.col("before_title"))
        .otherwise(F.col("after_title"))
        .alias("title"),
        change.alias("change"),
    )


# ------------------------------------------------------------------ log replay


def folder_payloads(manifest_files: DataFrame, component_files: DataFrame) -> DataFrame:
    """What a deploy of each publishable folder writes: title, description,
    resources (valid manifest) and the stripped component."""
    return valid_manifests(manifest_files).join(
        load_components(component_files).select("folder", "content"), "folder"
    )


def publishable_deploys(deploy_requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Deploy events of publishable folders with the title they publish under:
    (request_id, folder, title)."""
    return (
        deploys(deploy_requests)
        .select("request_id", "folder", "branch")
        .join(payloads.select("folder", F.col("title").alias("base")), "folder")
        .select(
            "request_id", "folder", variant_title(F.col("base"), F.col("branch")).alias("title")
        )
    )


def deletion_events(deploy_requests: DataFrame) -> DataFrame:
    """Branch-deletion events with a usable branch: (request_id, branch)."""
    return deploy_requests.where(
        (F.col("kind") == "branch_deleted") & (F.length("branch") > 0)
    ).select("request_id", "branch")


def replay_deploy_log(
    registry: DataFrame,
    deploy_requests: DataFrame,
    manifest_files: DataFrame,
    component_files: DataFrame,
) -> DataFrame:
    """The registry after applying every deploy and branch deletion one at a time in
    request_id order (see ``replay_events``)."""
    payloads = folder_payloads(manifest_files, component_files)
    return replay_events(
        registry,
        publishable_deploys(deploy_requests, payloads),
        deletion_events(deploy_requests),
        payloads,
    )


def replay_events(
    registry: DataFrame, dep: DataFrame, deletions: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Apply publishable deploys ``dep`` (request_id, folder, title) and branch
    deletions (request_id, branch) to ``registry``, one at a time in request_id
    order, and return the resulting records.

    Applied in order, the events touching one title T leave a state that depends
    only on: how many records held T at the start, the last deletion that removes T
    (a branch B with T ending in ':' + B + ' (Preview)'), and the publishable deploys
    of T after that deletion.  A deletion empties T; afterwards the first deploy
    creates a record and later ones update it.  Without a deletion, one stored record
    is updated by the deploys, none is created by the first deploy, and several make
    every deploy a skipped conflict.  So the whole replay is one aggregation per
    title - exact, independent of arrival order, with map-side partial aggregates (a
    title deployed far more often than others costs no more) and no per-event loop.

    Events carry only their folder through the shuffles; the folder's payload
    (description, resources, stripped component) is joined once, to the records
    that change.  A created record's id derives from its title and the request that
    created it.
    """
    last_by_branch = deletions.groupBy("branch").agg(F.max("request_id").alias("del_id"))
    events = dep.select("title", "request_id", "folder", F.lit(False).alias("stored")).unionByName(
        registry.select(
            "title",
            F.lit(None).cast("bigint").alias("request_id"),
            F.lit(None).cast("string").alias("folder"),
            F.lit(True).alias("stored"),
        )
    )
    titles = events.select("title").distinct()
    last_del = (
        titles.select("title", F.explode(deletion_branches(F.col("title"))).alias("branch"))
        .join(last_by_branch, "branch")
        .groupBy("title")
        .agg(F.max("del_id").alias("last_del"))
    )
    live = F.col("request_id").isNotNull() & (
        F.col("last_del").isNull() | (F.col("request_id") > F.col("last_del"))
    )
    plan = (
        events.join(last_del, "title", "left")
        .groupBy("title")
        .agg(
            F.count_if("stored").alias("n0"),
            F.max("last_del").alias("last_del"),
            F.min(F.when(live, F.col("request_id"))).alias("first_id"),
            F.max_by(F.when(live, F.col("folder")), F.when(live, F.col("request_id"))).alias(
                "folder"
            ),
        )
    )
    deployed = F.col("first_id").isNotNull()
    # Stored records: removed after a deletion, updated when alone and deployed.
    stored = (
        registry.select(*RECORD_COLUMNS)
        .join(plan, "title", "left")
        .where(F.col("last_del").isNull())
        .select(
            *RECORD_COLUMNS,
            F.when((F.col("n0") == 1) & deployed, F.col("folder")).alias("new_folder"),
        )
    )
    created = plan.where(deployed & (F.col("last_del").isNotNull() | (F.col("n0") == 0))).select(
        new_record_id(F.col("title"), F.col("first_id").cast("string")).alias("id"),
        "title",
        *[F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in RECORD_COLUMNS[2:]],
        F.col("folder").alias("new_folder"),
    )
    p = payloads.select(
        F.col("folder").alias("new_folder"),
        F.col("description").alias("new_description"),
        F.col("resources").cast(schemas.RESOURCES).alias("new_resources"),
        F.col("content").alias("new_content"),
    )
    changes = F.col("new_folder").isNotNull()
    # Records that stay as they are have no folder.  A key of their own, which is no folder's
    # name, spreads them evenly over the join's tasks.
    records = stored.unionByName(created).withColumn("key", F.coalesce("new_folder", F.concat(F.lit("/"), "id")))
    return records.join(p.withColumnRenamed("new_folder", "key"), "key", "left").select(
        "id",
        "title",
        F.when(changes, F.col("new_description")).otherwise(F.col("description")).alias("description"),
        F.when(changes, F.col("new_content")).otherwise(F.col("content")).alias("content"),
        F.when(changes, F.lit(1)).otherwise(F.col("api_version")).cast("int").alias("api_version"),
        F.when(changes, F.col("new_resources"))
        .otherwise(F.col("required_resources"))
        .alias("required_resources"),
    )


def deploy_activity_by_month(deploy_requests: DataFrame) -> DataFrame:
    """Per month of requested_at: deploy requests, of which main and preview
    deploys, branch deletions, and distinct folders deployed."""
    month = F.date_format(F.col("requested_at"), "yyyy-MM")
    is_deploy = F.col("kind") == "deploy"
    preview = is_deploy & (F.length("branch") > 0)
    return (
        deploy_requests.groupBy(month.alias("month"))
        .agg(
            F.count_if(is_deploy).alias("deploys"),
            F.count_if(is_deploy & ~F.coalesce(preview, F.lit(False))).alias("main_deploys"),
            F.count_if(F.coalesce(preview, F.lit(False))).alias("preview_deploys"),
            F.count_if(F.col("kind") == "branch_deleted").alias("branch_deletions"),
            F.count_distinct(F.when(is_deploy, F.col("folder"))).alias("folders"),
        )
        .orderBy("month")
    )


def registry_owner_inventory(registry: DataFrame) -> DataFrame:
    """Per owner (NULL its own row): records, main and preview records, and the
    latest update."""
    preview = is_preview(F.col("title"))
    return registry.groupBy("owner").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~preview).alias("main_records"),
        F.count_if(preview).alias("preview_records"),
        F.max("updated_at").alias("last_updated_at"),
    )


def resource_drift(registry: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Main records whose stored resources differ from the current valid manifest
    carrying the same title: one row per (record, folder) pair that disagrees, with
    both resource lists, so the dashboards needing a redeploy stand out."""
    main = registry.where(~is_preview(F.col("title"))).select(
        "id", "title", F.col("required_resources").alias("stored_resources")
    )
    current = valid_manifests(manifest_files).select(
        "folder", "title", F.col("resources").cast(schemas.RESOURCES).alias("manifest_resources")
    )
    return main.join(current, "title").where(
        ~F.col("stored_resources").eqNullSafe(F.col("manifest_resources"))
    ).select("id", "title", "folder", "stored_resources", "manifest_resources")


def preview_age_by_branch(registry: DataFrame) -> DataFrame:
    """Per preview branch: how many preview records it has and their oldest and newest
    update, to find abandoned previews before the branch is deleted."""
    return (
        preview_inventory(registry)
        .groupBy("branch")
        .agg(
            F.count(F.lit(1)).alias("previews"),
            F.min("updated_at").alias("oldest_update"),
            F.max("updated_at").alias("newest_update"),
        )
    )
