"""Tests for the lookup join, which broadcasts a small lookup table and otherwise salts hot keys."""

import pytest
from pyspark.sql import functions as F

from riskframe.operators.lookup import lookup_join
from tests.support import assert_same_rows, collect_column


@pytest.fixture
def table(spark):
    return spark.range(40).selectExpr("id AS key", "id * 2 AS value")


def make_skewed_df(spark, hot_key):
    return spark.range(6_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, nullif(id % 101, 3)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_lookup_join_matches_plain_join(spark, table, how, broadcast_bytes):
    skewed_df = make_skewed_df(spark, 7)
    joined_df = lookup_join(
        skewed_df, table, "key", how, broadcast_bytes=broadcast_bytes, rows_per_salt=100
    )
    assert_same_rows(joined_df, skewed_df.join(table, "key", how))


@pytest.mark.parametrize("hot_key", [7, "NULL"])
def test_salting_spreads_hot_key_across_partitions(spark, configure, table, hot_key):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = lookup_join(
        make_skewed_df(spark, hot_key),
        table,
        "key",
        "left",
        broadcast_bytes=0,
        rows_per_salt=50,
    )
    assert (
        max(
            collect_column(
                joined_df.groupBy(F.spark_partition_id()).agg(
                    F.count("id").alias("rows")
                ),
                "rows",
            )
        )
        < 1_500
    )
