"""Landing arriving order lines into the warehouse table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.keys import parse_key


def with_parsed_keys(lines: DataFrame) -> DataFrame:
    """The six line columns unchanged plus order_key and product_key parsed."""
    return lines.select(
        "*",
        parse_key(F.col("order_id"), "order_id").alias("order_key"),
        parse_key(F.col("product_id"), "product_id").alias("product_key"),
    )


def land_order_lines(lines_stream: DataFrame, table_path: str, checkpoint: str):
    """Append the stream to a Parquet table and return the running query.

    The file sink records every committed batch in the table's own metadata log and
    the source offsets in the checkpoint, so a stopped and restarted job resumes
    where it left off and readers never see a batch twice.  It processes what is
    available and stops; call it again (or on a schedule) to continue.
    """
    return (
        with_parsed_keys(lines_stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
