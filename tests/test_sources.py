import os

import pytest
from pyspark.errors import AnalysisException

from tallyboard.sources.tables import DataAliases, read_table, sales_aliases


def test_alias_first_declaration_wins(data_dir):
    aliases = DataAliases(
        [
            {"url": os.path.join(data_dir, "sf0.001"), "alias": "sales"},
            {"url": "/nowhere", "alias": "sales"},
        ]
    )
    assert aliases.location("sales") == os.path.join(data_dir, "sf0.001")
    with pytest.raises(KeyError, match="not declared"):
        aliases.location("other")


def test_tables_read_through_alias_with_declared_schema(spark, data_dir):
    df = sales_aliases(os.path.join(data_dir, "sf0.001")).table(spark, "sales", "order_details")
    assert df.schema.simpleString() == (
        "struct<order_id:string,product_id:string,unit_price:decimal(12,2),quantity:int,"
        "discount:decimal(4,3),loaded_at:timestamp_ntz>"
    )
    assert df.count() > 0


def test_declared_schema_rejects_changed_types(spark, scratch):
    # A made-up order_details file whose unit_price arrives as text.
    spark.createDataFrame([("1", "2", "9.99", 1, None, None)],
                          "order_id string, product_id string, unit_price string, quantity int, "
                          "discount decimal(4,3), loaded_at timestamp_ntz").write.parquet(
        f"{scratch}/order_details.parquet"
    )
    with pytest.raises(Exception):
        read_table(spark, scratch, "order_details").collect()


def test_missing_table_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        read_table(spark, scratch, "order_headers").collect()
