"""Reading tables through a dashboard's declared data aliases.

A dashboard declares the data it needs as a list of resources, each a ``url`` (the
share location) and an ``alias`` it refers to that share by.  Jobs never hard-code a
location: they name ``(alias, table)`` and the alias map resolves it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources import schemas


class DataAliases:
    """Alias -> share location map, built from declared resources.

    If an alias is declared more than once, the first declaration wins, matching how
    manifests are resolved (see ``operators.registry.resolve_data_aliases``).
    """

    def __init__(self, resources: Iterable[Mapping[str, str]]):
        self._locations: dict[str, str] = {}
        for res in resources:
            self._locations.setdefault(res["alias"], res["url"])

    def location(self, alias: str) -> str:
        try:
            return self._locations[alias].rstrip("/")
        except KeyError:
            raise KeyError(f"data alias {alias!r} is not declared") from None

    def table(self, spark: SparkSession, alias: str, name: str) -> DataFrame:
        """Read ``name`` from the share behind ``alias`` with its declared schema."""
        return read_table(spark, self.location(alias), name)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{location.rstrip('/')}/{name}.parquet")


def sales_aliases(location: str, alias: str = "sales") -> DataAliases:
    """The sales dashboard's declaration: one share holding the four sales tables."""
    return DataAliases([{"url": location, "alias": alias}])
