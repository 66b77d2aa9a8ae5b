"""Lineage, declarations, checks and pulled files of dashboards: hand-made files, and the given
tables against plain Python."""

import collections
import datetime as dt
import json
import os
import re

import pytest

from tallyboard.operators import declarations
from tallyboard.operators import registry as R
from tallyboard.sources import schemas
from tallyboard.sources.tables import read_table

T0 = dt.datetime(2025, 1, 1)
MARKER = "export const REQUIRED_DATABASES"


def _files(spark, rows):
    return spark.createDataFrame([(p, c, T0) for p, c in rows], schemas.TEXT_FILES)


def _manifest(title="T", *pairs):
    return json.dumps({"title": title, "requiredResources": [{"url": u, "alias": a} for u, a in pairs]})


def _tables(spark, location):
    return [read_table(spark, location, name) for name in ("manifest_files", "component_files", "registry")]


# ------------------------------------------------------------------ lineage, undeclared


def test_references_are_found_left_to_right_and_looked_up_exactly(spark):
    source = (
        f'{MARKER} = ["a"."b"."c"];\n'  # stripped before the search
        'FROM "sales"."main"."orders" JOIN "sales"."main"."orders" o, "Sales"."main"."x y"'
        ' "a"."b"."c"."d"."e"."f" "one"."two" "split\n"."main"."t" """."q"."r" \'"new"."s"."t"\''
    )
    components = _files(spark, [("boards/f/f.tsx", source), ("boards/f/helpers.ts", '"h"."h"."h"'), ("boards/g/g.tsx", "none")])
    manifests = _files(spark, [("boards/f/manifest.json", _manifest("T", ("u1", "sales"), ("u2", "sales"), ("u3", "new"), ("u4", "unused")))])
    found = {tuple(r) for r in declarations.table_lineage(components, manifests).collect()}
    want = collections.Counter(re.findall(r'"([^"\n]+)"\."([^"\n]+)"\."([^"\n]+)"', source.split("\n", 1)[1]))
    url = {"sales": "u1", "new": "u3"}
    assert found == {("f", *names, url.get(names[0]), n) for names, n in want.items()}
    assert ("f", "sales", "main", "orders", "u1", 2) in found and ("f", "d", "e", "f", None, 1) in found
    undeclared = {(r.alias, r.n_references) for r in declarations.undeclared_aliases(components, manifests).collect()}
    assert undeclared == {(a, sum(n for names, n in want.items() if names[0] == a)) for a in {names[0] for names in want} - set(url)}


def test_a_folder_without_a_usable_manifest_declares_nothing(spark):
    components = _files(spark, [(f"boards/{f}/{f}.tsx", '"x"."y"."z"') for f in ("none", "broken", "odd", "fine")])
    manifests = _files(
        spark,
        [
            ("boards/broken/manifest.json", _manifest("T", ("u", "x"))[:-1]),
            ("boards/odd/manifest.json", '{"requiredResources": [7, {"url": "u", "alias": "b"}, {"url": "u", "alias": "a"}, {"url": 1, "alias": "x"}]}'),
            ("boards/fine/manifest.json", _manifest("T", ("u", "x"))),
        ],
    )
    found = {r.folder: (r.n_references, r.declared) for r in declarations.undeclared_aliases(components, manifests).collect()}
    assert found == {"none": (1, []), "broken": (1, []), "odd": (1, ["a", "b"])}


# ------------------------------------------------------------------------- mismatches


def _declared(source):
    pairs = set()
    for declaration in re.findall(re.escape(MARKER) + r"[^\]]*", source):
        pairs.update(re.findall(r'path\s*:\s*"([^"]*)"\s*,\s*alias\s*:\s*"([^"]*)"', declaration))
    return pairs


def test_declarations_may_span_lines_repeat_and_stay_open(spark):
    sources = {
        "same": MARKER + ' = [{ path: "u", alias: "a" }, { path: "u", alias: "a" }];\n',
        "split": "text " + MARKER + ' = [\r\n  { path :\n"v" ,\n alias:"b" },\n];\nconst other = [{ path: "no", alias: "no" }]',
        "twice": f'{MARKER} = [{{path:"u",alias:"a"}}]; {MARKER} = [{{path:"w",alias:"c"}}]',
        "open": MARKER + ' = { path: "x", alias: "d" } and more\n{ path: "y", alias: "A" }',
        "silent": 'no declaration, path: "u", alias: "a"',
        "invalid": MARKER + '[path: "u", alias: "z"]',
    }
    components = _files(spark, [(f"boards/{f}/{f}.tsx", s) for f, s in sources.items()] + [("boards/same/x.ts", sources["open"])])
    manifests = _files(
        spark,
        [(f"boards/{f}/manifest.json", "{}" if f == "invalid" else _manifest("T", ("u", "a"))) for f in sources]
        + [("boards/bare/manifest.json", _manifest("T", ("u", "a")))],
    )
    found = {tuple(r) for r in declarations.declaration_mismatches(components, manifests).collect()}
    manifest = {("split", "u", "a", "manifest"), ("open", "u", "a", "manifest"), ("silent", "u", "a", "manifest")}
    component = {("split", "v", "b"), ("twice", "w", "c"), ("open", "x", "d"), ("open", "y", "A")}
    assert found == manifest | {(*row, "component") for row in component}


# -------------------------------------------------------------------- all checks at once


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_reports_on_given_tables_equal_plain_python(spark, data_dir, tables):
    manifest_files, component_files, registry = _tables(spark, os.path.join(data_dir, tables))
    manifests = {r.folder: r for r in R.load_manifests(manifest_files).collect()}
    sources = {r.path: r.content for r in component_files.select("path", "content").collect()}
    paths = {r.path for r in manifest_files.select("path").collect()} | set(sources)
    folders = {p.split("/")[1] for p in paths if re.match("boards/[^/]+/", p)}
    undeclared = {r.folder for r in declarations.undeclared_aliases(component_files, manifest_files).collect()}
    valid = collections.Counter(m.title for m in manifests.values() if m.is_valid)
    held = collections.Counter(r.title for r in registry.select("title").collect())
    want = {}
    for f in folders:
        m, source = manifests.get(f), sources.get(f"boards/{f}/{f}.tsx")
        want[f] = ["missing_manifest"] if m is None else [m.error] if m.error else []
        if source is None:
            want[f].append("missing_component")
        elif "export default" not in source:
            want[f].append("no_default_export")
        if f in undeclared:
            want[f].append("undeclared_alias")
        if m is not None and m.is_valid and (valid[m.title] > 1 or held[m.title] > 1):
            want[f].append("title_conflict")
    found = declarations.check_dashboards(manifest_files, component_files, registry).collect()
    assert {r.folder: r.problems for r in found} == want and len(found) == len(want)
    assert all(r.ready == (not r.problems) for r in found) and len({tuple(p) for p in want.values()}) > 3

    pairs = {
        (f, *pair, side)
        for f, m in manifests.items()
        if m.is_valid and f"boards/{f}/{f}.tsx" in sources
        for own, other, side in [(_declared(sources[f"boards/{f}/{f}.tsx"]), {tuple(r) for r in m.resources}, "component")]
        for pair, side in [(p, side) for p in own - other] + [(p, "manifest") for p in other - own]
    }
    found = declarations.declaration_mismatches(component_files, manifest_files).collect()
    assert {tuple(r) for r in found} == pairs and len(found) == len(pairs)


# ------------------------------------------------------------------------- pulled files


def _record(i, title, description="d", resources=(("u", "a"),)):
    resources = None if resources is None else [{"url": u, "alias": a} for u, a in resources]
    return (i, title, description, f"source of {i}\r\n", 1, resources, "o", T0, T0)
