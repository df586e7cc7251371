import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from formguide.operators.joins import is_small, join_lookup
from formguide.settings import BROADCAST_BYTES, SHUFFLE_ROWS
from tests.support import assert_same_rows, make_df, session_settings

FACT_ROW_COUNT = 600_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 7, and a third have a null key."""
    return spark.range(FACT_ROW_COUNT, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(900).selectExpr("int(id) AS key", "id * 2 AS doubled")


def test_broadcast_size_check_counts_string_bytes(spark):
    with session_settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert is_small(make_df(spark, [("short",), (None,)], "name string"))
        assert not is_small(make_df(spark, [("é" * 500,)], "name string"))
        assert not is_small(spark.range(1_000))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = join_lookup(facts, lookup, ["key"], how)
    unsalted_df = facts.join(lookup, "key", how)
    assert_same_rows(
        salted_df.groupBy(salted_df.columns).count(),
        unsalted_df.groupBy(unsalted_df.columns).count(),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, facts, lookup):
    settings = {
        BROADCAST_BYTES.key: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        partition_sizes_df = (
            join_lookup(facts, lookup, ["key"]).groupBy(spark_partition_id()).count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < FACT_ROW_COUNT / 8


def test_large_join_adds_partitions_to_limit_partition_size(spark):
    facts_df = spark.range(FACT_ROW_COUNT).selectExpr("id % 30000 AS key")
    settings = {
        BROADCAST_BYTES.key: "-1",
        SHUFFLE_ROWS.key: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        partition_sizes_df = (
            join_lookup(facts_df, spark.range(30_000).toDF("key"), ["key"])
            .groupBy(spark_partition_id())
            .count()
        )
        total_rows, max_partition_rows = partition_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_rows == FACT_ROW_COUNT and max_partition_rows < 30_000


def test_rejects_join_types_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        join_lookup(facts, lookup, ["key"], "full")
