import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tallyboard.functions.text import strip_marked_runs
from tallyboard.operators import publishing as P
from tallyboard.operators import registry as R
from tallyboard.plans import registry_jobs
from tallyboard.sources import schemas
from tallyboard.sources.csv_export import read_headerless_csv, write_headerless_csv
from tallyboard.sources.tables import read_table
from tallyboard.sources.text_files import read_whole_text

T0 = dt.datetime(2025, 1, 1)


def files(spark, rows):
    return spark.createDataFrame([(p, c, T0) for p, c in rows], schemas.TEXT_FILES)


def registry(spark, rows):
    res = [{"url": "u", "alias": "a"}]
    return spark.createDataFrame(
        [(i, t, "d", "c", 1, res, "o", T0, T0) for i, t in rows], schemas.REGISTRY
    )


def deploy_log(spark, rows):
    """rows: (request_id, kind, folder, branch)."""
    return spark.createDataFrame(
        [(i, k, f, b, None if k != "deploy" else "sha", T0) for i, k, f, b in rows],
        schemas.DEPLOY_REQUESTS,
    )


MANIFEST_CASES = [
    ("ok", '{"title": "A", "requiredResources": [{"url": "u", "alias": "a"}]}', None),
    (
        "two",
        '{"title": "Joe\'s", "description": "x", "requiredResources": '
        '[{"url": "o\'neil", "alias": "a", "extra": 1}, {"url": "v", "alias": "b"}]}',
        None,
    ),
    ("empty", '{"title": "A", "requiredResources": []}', "no_resources"),
    ("missing", '{"title": "A"}', "no_resources"),
    ("object", '{"title": "A", "requiredResources": {"url": "u", "alias": "a"}}', "no_resources"),
    ("noalias", '{"title": "A", "requiredResources": [{"url": "u"}]}', "bad_resource"),
    ("nullalias", '{"title": "A", "requiredResources": [{"url": "u", "alias": null}]}', "bad_resource"),
    ("malformed", '{"title": "A", "requiredResources": [', "malformed"),
    ("array", "[1, 2]", "malformed"),
    ("notitle", '{"requiredResources": [{"url": "u", "alias": "a"}]}', "no_title"),
    ("numtitle", '{"title": 5, "requiredResources": [{"url": "u", "alias": "a"}]}', "no_title"),
]


def test_manifest_rules(spark):
    df = files(spark, [(f"boards/{n}/manifest.json", c) for n, c, _ in MANIFEST_CASES])
    got = {r["folder"]: r for r in R.load_manifests(df).collect()}
    for name, _, error in MANIFEST_CASES:
        assert got[name]["error"] == error, name
        assert got[name]["is_valid"] == (error is None)
    two = got["two"]
    assert two["title"] == "Joe's"
    assert [tuple(r) for r in two["resources"]] == [("o'neil", "a"), ("v", "b")]
    assert got["noalias"]["title"] is None


def _python_manifest(content):
    """Plain-Python statement of the manifest rules, used as a brute-force check."""
    try:
        doc = json.loads(content)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    res = doc.get("requiredResources")
    if not isinstance(res, list) or not res:
        return "no_resources", None
    for e in res:
        if not isinstance(e, dict) or e.get("url") is None or e.get("alias") is None:
            return "bad_resource", None
    if not isinstance(doc.get("title"), str):
        return "no_title", None
    return None, (doc["title"], doc.get("description"), [(e["url"], e["alias"]) for e in res])


def test_manifests_match_python_rules(spark, data_dir):
    mf = read_table(spark, os.path.join(data_dir, "odd"), "manifest_files")
    got = {r["folder"]: r for r in R.load_manifests(mf).collect()}
    for path, content in mf.select("path", "content").collect():
        folder = re.match(r"^boards/(.+)/manifest\.json$", path).group(1)
        error, parsed = _python_manifest(content)
        assert got[folder]["error"] == error, folder
        if parsed:
            r = got[folder]
            assert (r["title"], r["description"], [tuple(x) for x in r["resources"]]) == (
                parsed[0],
                parsed[1],
                [(str(u), str(a)) for u, a in parsed[2]],
            )


@pytest.mark.parametrize(
    "text,out",
    [
        ("a\nMARK x\nb\n", "a\nb\n"),
        ("MARK 1\nMARK 2\nb", "b"),
        ("a\nMARK x", "a\nMARK x"),
        ("a MARK x\nb", "a b"),
        ("MARK [\n1]\nb", "1]\nb"),
        ("MARK x\r\nb", "b"),
        (None, None),
    ],
)
def test_strip_marked_runs(spark, text, out):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip_marked_runs(F.col("t"), "MARK")).first()[0] == out


def test_components_only_for_own_file(spark):
    df = files(
        spark,
        [
            ("boards/a/a.tsx", "x\nexport const REQUIRED_DATABASES = [];\ny"),
            ("boards/a/helpers.ts", "export const REQUIRED_DATABASES = [];\n"),
            ("boards/b/c.tsx", "z"),
        ],
    )
    assert [tuple(r) for r in R.load_components(df).collect()] == [("a", "x\ny", 1)]


def _plan(spark, reg, requests):
    mf = files(
        spark,
        [
            ("boards/fa/manifest.json", '{"title": "A", "requiredResources": [{"url": "u", "alias": "x"}]}'),
            ("boards/fa2/manifest.json", '{"title": "a", "requiredResources": [{"url": "u", "alias": "x"}]}'),
            ("boards/fb/manifest.json", '{"title": "B", "requiredResources": [{"url": "u", "alias": "x"}]}'),
            ("boards/fc/manifest.json", '{"title": "C", "requiredResources": [{"url": "u", "alias": "x"}]}'),
            ("boards/fc2/manifest.json", '{"title": "C", "requiredResources": [{"url": "u", "alias": "x"}]}'),
        ],
    )
    cf = files(spark, [(f"boards/{f}/{f}.tsx", "src") for f in ["fa", "fa2", "fb", "fc", "fc2"]])
    return P.publish_plan(P.requested_targets(deploy_log(spark, requests)), mf, cf, reg), mf, cf


BASE = [("1", "A"), ("2", "B"), ("3", "B"), ("4", "A:feat/x (Preview)"), ("5", "A:feat/xy (Preview)")]


@pytest.mark.parametrize(
    "requests,expect",
    [
        ([(1, "deploy", "fa", None)], {"A": ("update", "1")}),
        ([(1, "deploy", "fa", "")], {"A": ("update", "1")}),
        ([(1, "deploy", "fa", "feat/x")], {"A:feat/x (Preview)": ("update", "4")}),
        ([(1, "deploy", "fa2", None)], {"a": ("create", None)}),
        ([(1, "deploy", "fb", None)], {"B": ("conflict", None)}),
        ([(1, "deploy", "fc", None), (2, "deploy", "fc2", None)], {"C": ("conflict", None)}),
    ],
)
def test_publish_actions(spark, requests, expect):
    reg = registry(spark, BASE)
    plan, mf, cf = _plan(spark, reg, requests)
    got = {r["deploy_title"]: (r["action"], r["record_id"]) for r in P.publish_outcomes(plan).collect()}
    assert got == expect
    after = P.apply_publish(reg, *(P.published_records(plan, mf, cf, a) for a in ("update", "create")))
    ids = sorted(r["id"] for r in after.collect())
    created = [t for t, (a, _) in expect.items() if a == "create"]
    assert len(ids) == len(BASE) + len(created)
    assert len(set(ids)) == len(ids)


def _publish(spark, reg, log, mf, cf, out):
    """One published batch: the whole new registry table."""
    registry_jobs.publish_batch(reg, P.requested_targets(log), mf, cf, out)
    return spark.read.parquet(f"{out}/registry")


def test_publish_twice_changes_nothing(spark, scratch):
    reg = registry(spark, BASE)
    log = deploy_log(spark, [(1, "deploy", "fa2", None), (2, "deploy", "fa", "feat/x")])
    _, mf, cf = _plan(spark, reg, [])
    once = _publish(spark, reg, log, mf, cf, f"{scratch}/one")
    twice = _publish(spark, once, log, mf, cf, f"{scratch}/two")
    assert once.where(F.col("updated_at") > F.lit(T0)).count() == 2
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_ids_stay_unique_when_records_are_renamed(spark, scratch):
    reg = registry(spark, [])
    log = deploy_log(spark, [(1, "deploy", "fa", None)])
    _, mf, cf = _plan(spark, reg, [])
    for n in range(3):
        reg = _publish(spark, reg, log, mf, cf, f"{scratch}/{n}").withColumn(
            "title", F.when(F.col("title") == "A", f"renamed {n}").otherwise(F.col("title"))
        )
    ids = [r.id for r in reg.collect()]
    assert len(set(ids)) == 3 and all(re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", i) for i in ids)


def test_only_changed_dashboards_are_published(spark, scratch):
    day = lambda n: T0 + dt.timedelta(days=n)
    manifest = '{"title": "%s", "requiredResources": [{"url": "u", "alias": "x"}]}'
    rows = [  # folder, day its manifest, component and notes changed
        ("never", 1, 1, None), ("notes", 1, 1, 9), ("same", 5, 5, None), ("older", 1, 2, 3), ("preview", 7, 7, None),
        ("bare", None, None, 4), ("twin", 1, 1, None), ("invalid", 9, 9, None),
    ]
    mf = [(f"boards/{f}/manifest.json", "[]" if f == "invalid" else manifest % f.replace("twin", "same"), day(m)) for f, m, _, _ in rows if m]
    cf = [(f"boards/{f}/{f}.tsx", "src", day(c)) for f, _, c, _ in rows if c]
    cf += [(f"boards/{f}/notes.md", "text", day(n)) for f, _, _, n in rows if n] + [("readme.md", "text", day(99))]
    deploys = [("notes", None, 8), ("notes", "", 2), ("same", None, 5), ("older", "", 4), ("preview", None, 6), ("preview", "b", 8)]
    log = [(i, "deploy", f, b, "sha", day(d)) for i, (f, b, d) in enumerate(deploys)] + [(9, "branch_deleted", None, "b", None, day(50))]
    for name, data, schema in (
        ("manifest_files", mf, schemas.TEXT_FILES),
        ("component_files", cf, schemas.TEXT_FILES),
        ("deploy_requests", log, schemas.DEPLOY_REQUESTS),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    registry(spark, [("1", "notes"), ("2", "preview"), ("3", "preview"), ("4", "same"), ("5", "other")]).write.parquet(f"{scratch}/in/registry.parquet")
    found = registry_jobs.publish_changed_dashboards(spark, f"{scratch}/in", f"{scratch}/out").collect()
    # "same" did not change, so its twin updates the record of that title
    want = {"never": "create", "notes": "update", "preview": "conflict", "bare": "invalid_manifest", "twin": "update", "invalid": "invalid_manifest"}
    assert {r.folder: r.action for r in found} == want
    times = {r.folder: (r.last_changed_at, r.last_deployed_at) for r in found}
    assert times["notes"] == (day(9), day(8)) and times["preview"] == (day(7), day(6)) and times["never"] == (day(1), None)
    after = {r.id: r.content for r in spark.read.parquet(f"{scratch}/out/registry").collect()}
    assert len(after) == 6 and {i for i, content in after.items() if content == "src"} >= {"1", "4"}
    assert after["2"] == after["3"] == after["5"] == "c"


def test_selected_dashboards_are_published_to_one_branch(spark, scratch):
    _, mf, cf = _plan(spark, registry(spark, BASE), [])
    for name, table in (("manifest_files", mf), ("component_files", cf), ("registry", registry(spark, BASE))):
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    deploy_log(spark, []).write.parquet(f"{scratch}/in/deploy_requests.parquet")
    publish = registry_jobs.publish_selected_dashboards
    after = publish(spark, f"{scratch}/in", ["fa", "fa", "fc", "gone"], "feat/x", f"{scratch}/out")
    assert sorted(r.title for r in after.where("content = 'src'").collect()) == ["A:feat/x (Preview)", "C:feat/x (Preview)"]
    refused = spark.read.parquet(f"{scratch}/out/not_published")
    assert [tuple(r) for r in refused.collect()] == [("gone", "invalid_manifest")]
    assert publish(spark, f"{scratch}/in", []).count() == len(BASE)
    everything = publish(spark, f"{scratch}/in", None, "")  # "C" is the title of two folders
    assert sorted(r.title for r in everything.where("content = 'src'").collect()) == ["A", "a"]


def test_counts_conflicts_and_lookups_of_a_batch(spark):
    requests = [(1, "deploy", "fa", None), (2, "deploy", "fa", "feat/x"), (3, "deploy", "fb", ""), (4, "deploy", "fc", None)]
    requests += [(5, "deploy", "fc2", None), (6, "deploy", "fa2", None), (7, "deploy", "gone", None), (8, "deploy", "fa", None)]
    reg = registry(spark, BASE)
    plan, mf, _ = _plan(spark, reg, requests)
    counts = {r.title: (r.n_incoming, r.n_matches, r.action) for r in P.key_match_count(plan).collect()}
    assert counts == {
        "A": (1, 1, "update"), "A:feat/x (Preview)": (1, 1, "update"), "B": (1, 2, "conflict"), "C": (2, 0, "conflict"), "a": (1, 0, "create"),
    }
    conflicts = {r.title: (r.n_matches, r.n_incoming, r.folders) for r in P.registry_conflicts(plan).collect()}
    assert conflicts == {"B": (2, 1, ["fb"]), "C": (0, 2, ["fc", "fc2"])}
    found = R.lookup_registry_ids(deploy_log(spark, requests), mf, reg).collect()
    assert sorted(map(tuple, found)) == [("A", "1"), ("A:feat/x (Preview)", "4"), ("B", "2"), ("B", "3")]


def test_delete_branch_removes_only_its_preview(spark):
    reg = registry(spark, BASE + [("6", "A:team:feat/x (Preview)")])
    log = deploy_log(spark, [(1, "branch_deleted", None, "feat/x"), (2, "branch_deleted", None, "never")])
    kept = sorted(r["id"] for r in R.cleanup_preview_records(reg, log).collect())
    assert kept == ["1", "2", "3", "5"]


def _python_replay(registry_rows, events, payloads):
    """Apply events one at a time, in request_id order, to a list of records."""
    recs = [dict(r) for r in registry_rows]
    for ev in sorted(events, key=lambda e: e["request_id"]):
        if ev["kind"] == "branch_deleted":
            b = ev["branch"]
            if b:
                suffix = f":{b} (Preview)"
                recs = [r for r in recs if not r["title"].endswith(suffix)]
        elif ev["kind"] == "deploy" and ev["folder"] in payloads:
            p = payloads[ev["folder"]]
            title = p["title"] + (f":{ev['branch']} (Preview)" if ev["branch"] else "")
            held = [r for r in recs if r["title"] == title]
            values = {
                "title": title,
                "description": p["description"],
                "content": p["content"],
                "api_version": 1,
                "required_resources": p["resources"],
            }
            if not held:
                recs.append({"id": None, **values})
            elif len(held) == 1:
                held[0].update(values)
    return recs


def _canon(r):
    res = r["required_resources"]
    res = None if res is None else tuple(tuple(x) for x in res)
    return (r["title"], r["description"], r["content"], r["api_version"], res)


def test_replay_matches_sequential_application(spark, data_dir):
    loc = os.path.join(data_dir, "odd")
    reg = read_table(spark, loc, "registry")
    log = read_table(spark, loc, "deploy_requests")
    mf = read_table(spark, loc, "manifest_files")
    cf = read_table(spark, loc, "component_files")
    got = R.replay_deploy_log(reg, log, mf, cf).collect()
    payloads = {r["folder"]: r.asDict() for r in R.folder_payloads(mf, cf).collect()}
    want = _python_replay(
        [r.asDict() for r in reg.select(*schemas.REGISTRY_RECORD_COLUMNS).collect()],
        [r.asDict() for r in log.collect()],
        payloads,
    )
    assert sorted(map(_canon, got)) == sorted(map(_canon, want))
    kept_ids = sorted(r["id"] for r in want if r["id"] is not None)
    assert sorted(r["id"] for r in got if r["id"] in set(kept_ids)) == kept_ids
    assert len({r["id"] for r in got}) == len(got)


def test_csv_round_trip(spark, scratch):
    # Made-up listing rows with awkward text.
    data = [
        ("1", "Joe's, \"quoted\"", "line one\nline two", 1),
        ("2", "  padded  ", None, 1),
        ("3", "Ünïcode ✓", "", 2),
    ]
    df = spark.createDataFrame(data, registry_jobs.LISTING_SCHEMA)
    write_headerless_csv(df, f"{scratch}/csv")
    back = read_headerless_csv(spark, f"{scratch}/csv", registry_jobs.LISTING_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(data)


def test_whole_text_files(spark, scratch):
    os.makedirs(f"{scratch}/src/a")
    with open(f"{scratch}/src/a/a.tsx", "w") as f:
        f.write("one\r\ntwo\nno newline")
    got = read_whole_text(spark, f"{scratch}/src").collect()
    assert [r["content"] for r in got] == ["one\r\ntwo\nno newline"]
    assert got[0]["path"].endswith("/src/a/a.tsx")


def _python_publish(records, deploy_rows, payloads):
    """One publish batch in plain Python: returns (records after, updated ids)."""
    targets = {}
    for ev in deploy_rows:
        if ev["kind"] == "deploy":
            targets.setdefault((ev["folder"], ev["branch"] or None), 0)
    titled = []
    for folder, branch in targets:
        p = payloads.get(folder)
        if p is not None:
            titled.append((p["title"] + (f":{branch} (Preview)" if branch else ""), p))
    by_title = {}
    for title, p in titled:
        by_title.setdefault(title, []).append(p)
    out = [dict(r) for r in records]
    updated = []
    for title, ps in by_title.items():
        held = [r for r in out if r["title"] == title]
        if len(ps) > 1 or len(held) > 1:
            continue
        values = {
            "title": title,
            "description": ps[0]["description"],
            "content": ps[0]["content"],
            "api_version": 1,
            "required_resources": ps[0]["resources"],
        }
        if held:
            held[0].update(values)
            updated.append(held[0]["id"])
        else:
            out.append({"id": None, **values})
    return out, updated


def test_publish_and_cycle_match_plain_python(spark, data_dir, scratch):
    loc = os.path.join(data_dir, "odd")
    reg = read_table(spark, loc, "registry")
    log = read_table(spark, loc, "deploy_requests")
    mf = read_table(spark, loc, "manifest_files")
    cf = read_table(spark, loc, "component_files")
    payloads = {r["folder"]: r.asDict() for r in R.folder_payloads(mf, cf).collect()}
    before = [r.asDict() for r in reg.select(*schemas.REGISTRY_RECORD_COLUMNS).collect()]
    rows = [r.asDict() for r in log.collect()]
    want, updated = _python_publish(before, rows, payloads)

    got = _publish(spark, reg, log, mf, cf, f"{scratch}/pub").collect()
    assert sorted(map(_canon, got)) == sorted(map(_canon, want))
    assert len({r["id"] for r in got}) == len(got)

    deleted = {r["branch"] for r in rows if r["kind"] == "branch_deleted" and r["branch"]}
    after = [
        r for r in want if not any(r["title"].endswith(f":{b} (Preview)") for b in deleted)
    ]
    audit = registry_jobs.registry_changes(spark, loc, out=f"{scratch}/cycle").collect()
    counts = {}
    for r in audit:
        counts[r["change"]] = counts.get(r["change"], 0) + 1
    before_ids = {r["id"] for r in before}
    after_known = {r["id"] for r in after if r["id"] is not None}
    expect = {
        "created": sum(1 for r in after if r["id"] is None),
        "deleted": len(before_ids - after_known),
        "updated": len(set(updated) & after_known),
        "unchanged": len((before_ids & after_known) - set(updated)),
    }
    assert counts == {k: v for k, v in expect.items() if v}


def test_publish_snapshot_keeps_registry_columns(spark, scratch):
    reg = registry(spark, BASE)
    log = deploy_log(spark, [(1, "deploy", "fa2", None), (2, "deploy", "fa", None)])
    _, mf, cf = _plan(spark, reg, [])
    _publish(spark, reg, log, mf, cf, f"{scratch}/pub")
    snap = {r["id"]: r for r in spark.read.parquet(f"{scratch}/pub/registry").collect()}
    assert spark.read.parquet(f"{scratch}/pub/registry").columns == schemas.REGISTRY.fieldNames()
    assert snap["1"]["owner"] == "o" and snap["1"]["created_at"] == T0 and snap["1"]["updated_at"] > T0
    assert snap["2"]["updated_at"] == T0
    created = [r for r in snap.values() if r["title"] == "a"]
    assert len(created) == 1 and created[0]["owner"] is None
    assert created[0]["created_at"] == created[0]["updated_at"]


def test_dashboard_tree_reads_like_the_file_tables(spark, scratch):
    from tallyboard.sources.text_files import read_dashboard_files

    root = f"{scratch}/repo"
    # A made-up checked-out dashboards tree.
    texts = {
        "boards/a/manifest.json": '{"title": "A", "requiredResources": [{"url": "u", "alias": "x"}]}',
        "boards/a/a.tsx": "import x;\r\nexport const REQUIRED_DATABASES = [];\r\nrest",
        "boards/a/notes.md": "no newline at the end",
        "boards/my board+50%/ü%20é.md": "odd names",
    }
    for rel, text in texts.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    files = read_dashboard_files(spark, root)
    assert {r["path"]: r["content"] for r in files.collect()} == texts
    assert [tuple(r) for r in R.load_components(files).collect()] == [("a", "import x;\r\nrest", 1)]
    assert R.load_manifests(files.where("path LIKE '%manifest.json'")).first()["title"] == "A"
