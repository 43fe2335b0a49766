"""Tests that the skew-safe operators match a plain window or join and that hot keys are split."""

import pytest

from skyledger.operators.skew import (
    salted_join,
    skew_safe_except_all,
    with_preceding_aggregate,
    with_lag,
    with_rank,
)
from skyledger.session import temporary_settings
from tests.support import assert_rows_equal, get_executed_plan

parametrize_order = pytest.mark.parametrize("order", ["id", "id DESC"])
parametrize_slice_by = pytest.mark.parametrize("slice_by", ["id div 17", "id", "0"])


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key and some values are null."""
    return spark.range(600).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 41) AS key", "nullif(hash(id) % 9, 3) AS value"
    )


@parametrize_order
@parametrize_slice_by
def test_with_lag_matches_window_lag(rows, order, slice_by):
    result_df = with_lag(
        rows, "result", "value", key=["key"], order=order, slice_by=slice_by
    )
    assert_rows_equal(
        result_df,
        rows.selectExpr(
            "*", f"lag(value) OVER (PARTITION BY key ORDER BY {order}) AS result"
        ),
    )


@parametrize_order
@parametrize_slice_by
@pytest.mark.parametrize(("function", "at_first"), [("sum", "0"), ("min", "NULL")])
def test_with_preceding_aggregate_matches_running_aggregate(
    rows, order, slice_by, function, at_first
):
    result_df = with_preceding_aggregate(
        rows, "result", function, "value", key=["key"], order=order, slice_by=slice_by
    )
    window = f"PARTITION BY key ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert_rows_equal(
        result_df,
        rows.selectExpr(
            "*", f"coalesce({function}(value) OVER ({window}), {at_first}) AS result"
        ),
    )


def test_with_rank_matches_window_rank_with_ties(rows):
    scored_df = rows.selectExpr("id", "key", "coalesce(value, 0) / 4 AS score")
    expected_df = scored_df.selectExpr(
        "*", "bigint(rank() OVER (PARTITION BY key ORDER BY score DESC)) AS place"
    )
    assert_rows_equal(
        with_rank(scored_df, "place", "score", key=["key"], spread_by="id"), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(20).selectExpr("id AS key", "-id AS found")
    assert "_salt" not in get_executed_plan(
        salted_join(rows, lookup_df, ["key"], "id", how)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        salted_df = salted_join(rows, lookup_df, ["key"], "id", how)
        assert "_salt" in get_executed_plan(salted_df)
        assert_rows_equal(salted_df, rows.join(lookup_df, "key", how))


def test_skew_safe_except_all_matches_except_all(spark, rows):
    duplicates_df = spark.range(25_000).selectExpr("0L AS key", "int(NULL) AS value")
    left_df = rows.drop("id").union(duplicates_df)
    right_df = rows.filter("id % 3 = 0").drop("id")
    assert_rows_equal(
        skew_safe_except_all(left_df, right_df), left_df.exceptAll(right_df)
    )
    assert skew_safe_except_all(right_df, left_df).isEmpty()


def test_aqe_splits_duplicates_with_same_salt(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 999, 0) AS key"
    )
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, small_partition_conf):
        joined_df = salted_join(
            skewed_df.selectExpr("*", "rand(1) AS payload"),
            skewed_df.groupBy("key").count(),
            ["key"],
            "key",
        )
        assert "skew=true" in get_executed_plan(
            joined_df.selectExpr("sum(payload * count)")
        )
