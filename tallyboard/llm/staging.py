"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyboard.session import new_output_path


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write df to the cluster's shared folder and read it back.  Later steps then start
    from complete files, also after an executor is lost."""
    path = new_output_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
