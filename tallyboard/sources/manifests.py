"""Dashboard manifests: JSON text parsed and validated without schema inference.

A manifest is ``{"id", "title", "description", "requiredResources": [{"url",
"alias"}, ...]}``.  Its fields are read as VARIANT values, so every field's JSON type can
be checked exactly - a title that is a number is not a title - before it is used.  A key
that an object repeats counts with its last value, and text after the object makes the
manifest malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.sources import schemas

MANIFEST_PATH = r"^boards/(.+)/manifest\.json$"


def manifest_folder(path: Column) -> Column:
    """The folder of a manifest path: the text between 'boards/' and '/manifest.json'."""
    return F.regexp_extract(path, MANIFEST_PATH, 1)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_json_type(v).startswith("OBJECT"), F.lit(False))


def _present(v: Column) -> Column:
    """A field exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _field(v: Column, name: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{name}", type_)


# JSON as its standard has it
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(content: Column) -> Column:
    """The text is one JSON object and nothing else.

    The parser stops at the end of a value.  So the text is read as the first of two elements
    of an array; the second is a digest of the text, which the text cannot hold itself.
    """
    digest = F.sha2(content.cast("binary"), 256)
    pair = F.from_json(F.concat(F.lit("["), content, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    alone = (F.size(pair) == 2) & (pair[1] == digest)
    return F.coalesce(alone & F.ltrim(content, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def manifest_fields(content: Column) -> Column:
    """(title, description, entries) of a manifest object.  title is NULL unless it is a JSON
    string, and entries, VARIANT values, unless requiredResources is an array."""
    names = "title", "description", "requiredResources"
    text = F.from_json(content, ", ".join(f"{n} string" for n in names), _STRICT)
    typed = F.from_json(content, ", ".join(f"{n} variant" for n in names), _STRICT)

    def is_text(name: str) -> Column:
        # as text, "[]" and [] are the same
        value = F.try_variant_get(typed[name], "$", "string")
        return F.coalesce((_json_type(typed[name]) == "STRING") & (value == text[name]), F.lit(False))

    array = F.when(~is_text("requiredResources"), text["requiredResources"])
    # a VARIANT cannot hold an object that repeats a key, so such entries are read by field
    by_field = F.transform(
        F.from_json(array, "array<string>", _STRICT),
        lambda entry: F.to_variant_object(F.from_json(entry, "url variant, alias variant", _STRICT)),
    )
    entries = F.coalesce(F.from_json(array, "array<variant>", _STRICT), by_field)
    return F.struct(
        F.when(is_text("title"), text["title"]).alias("title"),
        text["description"].alias("description"),
        F.when(F.ltrim(array, F.lit(" \t\r\n")).startswith("["), entries).alias("entries"),
    )


def entry_is_resource(entry: Column) -> Column:
    """An entry is an object whose url and alias are both present and not null."""
    return (
        _is_object(entry)
        & _present(_field(entry, "url"))
        & _present(_field(entry, "alias"))
    )


def entry_as_resource(entry: Column) -> Column:
    """The entry as a {url, alias} struct (other fields dropped)."""
    return F.struct(
        _field(entry, "url", "string").alias("url"),
        _field(entry, "alias", "string").alias("alias"),
    )


def parse_manifests(files: DataFrame) -> DataFrame:
    """Validate every manifest file; one row per file.

    Columns: folder, is_valid, error, title, description, resources.  ``error`` is
    the first failing rule: 'malformed' (not a JSON object), 'no_resources'
    (requiredResources missing, not an array or empty), 'bad_resource' (an entry is
    not an object with non-null url and alias), 'no_title' (title missing, null or
    not a string).  Invalid manifests keep their row (quarantined, with the reason)
    and have NULL title, description and resources.  The manifest's own id is
    ignored.
    """
    staged = files.select(
        manifest_folder(F.col("path")).alias("folder"),
        is_json_object(F.col("content")).alias("is_object"),
        manifest_fields(F.col("content")).alias("m"),
    ).select("folder", "is_object", "m.*")
    entries = F.col("entries")
    error = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(entries.isNull() | (F.size(entries) == 0), F.lit("no_resources"))
        .when(~F.forall(entries, entry_is_resource), F.lit("bad_resource"))
        .when(F.col("title").isNull(), F.lit("no_title"))
    )
    checked = staged.withColumn("error", error)
    valid = F.col("error").isNull()
    return checked.select(
        "folder",
        valid.alias("is_valid"),
        "error",
        F.when(valid, F.col("title")).alias("title"),
        F.when(valid, F.col("description")).alias("description"),
        F.when(valid, F.transform(entries, entry_as_resource))
        .cast(schemas.RESOURCES)
        .alias("resources"),
    )


def declared_aliases(files: DataFrame) -> DataFrame:
    """Every (folder, position, alias, url) entry with a JSON-string url and alias,
    from manifests that are objects with an array requiredResources (other rules are
    not applied)."""
    staged = (
        files.where(is_json_object(F.col("content")))
        .select(manifest_folder(F.col("path")).alias("folder"), manifest_fields(F.col("content"))["entries"].alias("entries"))
        .where(F.col("entries").isNotNull())
    )
    exploded = staged.select("folder", F.posexplode("entries").alias("pos", "entry"))
    url = _field(F.col("entry"), "url")
    alias = _field(F.col("entry"), "alias")
    def is_text(v: Column) -> Column:
        return F.coalesce(_json_type(v) == "STRING", F.lit(False))

    return exploded.where(is_text(url) & is_text(alias)).select(
        "folder",
        "pos",
        F.variant_get(alias, "$", "string").alias("alias"),
        F.variant_get(url, "$", "string").alias("url"),
    )
