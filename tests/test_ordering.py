"""Tests that bucketed operators match a single window partitioned only by key."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.functions.epochs import floor_div
from marketlake.operators import joins, ordering
from marketlake.session import setting
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of


def make_unbucketed_window():
    return Window.partitionBy("key").orderBy("at")


def make_skewed_df(spark, seed):
    """Build a DataFrame with a dense hot key, a sparse key and a single-row key."""
    rng = random.Random(seed)
    rows = [
        {"key": key, "at": timestamp, "value": rng.randrange(3)}
        for key, row_count in {"hot": 300, "sparse": 15, "single": 1}.items()
        for timestamp in rng.sample(range(-200, 300), row_count)
    ]
    return make_df(spark, {"key": "string", "at": "bigint", "value": "bigint"}, rows)


@pytest.mark.parametrize("widths", [(1,), (7,), (4, 32), (1000,)])
def test_consecutive_rows_are_paired_across_buckets(spark, widths):
    df = make_skewed_df(spark, 1)
    is_gap = F.col("next") - F.col("at") > 1
    buckets = [floor_div("at", width) for width in widths]
    expected_df = df.withColumn(
        "next", F.lead("at").over(make_unbucketed_window())
    ).where(is_gap)
    assert rows_of(
        ordering.pair_consecutive_rows(df, ["key"], "at", buckets, is_gap)
    ) == rows_of(expected_df)


@pytest.mark.parametrize("block", [3, 50])
def test_bounded_windows_span_buckets(spark, block):
    def rolling_sum(window):
        return {"total": F.sum("value").over(window.rangeBetween(-10, 2))}

    df = make_skewed_df(spark, 2)
    result_df = ordering.with_bounded_window_columns(
        df, ["key"], "at", rolling_sum, block=block, before=10, after=2
    )
    assert rows_of(result_df) == rows_of(
        df.withColumns(rolling_sum(make_unbucketed_window()))
    )


@pytest.mark.parametrize("tolerance", [0, 2, 40])
def test_asof_join_matches_latest_row_within_tolerance(spark, tolerance):
    left_df = make_skewed_df(spark, 3).drop("value")
    right_df = make_skewed_df(spark, 4)
    right_rows = rows_of(right_df)

    def get_latest_value(key, timestamp):
        matches = [
            row
            for row in right_rows
            if row[0] == key and 0 <= timestamp - row[1] <= tolerance
        ]
        return max(matches)[2] if matches else None

    joined_rows = rows_of(
        ordering.asof_join(left_df, right_df, ["key"], "at", tolerance)
    )
    assert_same_rows(
        joined_rows, [(*row, get_latest_value(*row)) for row in rows_of(left_df)]
    )


@pytest.mark.parametrize("width", [1, 3, 20])
def test_runs_are_merged_across_buckets(spark, width):
    df = make_skewed_df(spark, 5)
    spans_df = df.selectExpr("key", "value", "at AS first", "at AS last", "1 AS count")
    runs_df = ordering.merge_runs(
        spans_df,
        ["key"],
        floor_div("first", width),
        lambda previous: previous["value"] != F.col("value"),
        state=["value"],
    )
    groups = groupby(rows_of(df), key=lambda row: (row[0], row[2]))
    run_timestamps = [(state, [row[1] for row in run]) for state, run in groups]
    assert rows_of(runs_df) == sorted(
        (*state, run[0], run[-1], len(run)) for state, run in run_timestamps
    )


def test_add_row_numbers_handles_ties_across_range_partitions(spark):
    df = make_skewed_df(spark, 6).drop("at")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    numbered_df = ordering.add_row_numbers(df, ["key"], ["value"])
    assert rows_of(numbered_df) == rows_of(df.withColumn("position", row_number))


def test_add_row_numbers_avoids_hash_shuffle_and_window(spark):
    numbered_df = ordering.add_row_numbers(make_skewed_df(spark, 6), ["key"], ["at"])
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_add_row_numbers_keeps_duplicates_and_null_values_but_drops_null_keys(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    edge_case_rows = [
        {"key": "hot"},
        {"key": "hot"},
        {"value": 1},
        {},
        *[{"key": "copies", "value": 1}] * 200,
    ]
    df = (
        make_skewed_df(spark, 6)
        .drop("at")
        .union(make_df(spark, {"key": "string", "value": "long"}, edge_case_rows))
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = ordering.add_row_numbers(df, ["key"], ["value"])
    assert rows_of(numbered_df) == rows_of(
        df.dropna(subset="key").withColumn("position", row_number)
    )
    assert ordering.add_row_numbers(df.limit(0), ["key"], ["value"]).isEmpty()


def test_first_per_key_reduces_before_shuffle(spark):
    first_rows_df = ordering.first_per_key(
        make_skewed_df(spark, 7).repartition(3), ["key"], ["at"]
    )
    plan = first_rows_df._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_skewed_df(spark, 8).repartition(5)
    key_counts_df = df.where("key != 'single'").groupBy("key").count()
    joined_df = joins.salted_join(df, key_counts_df, ["key"], how, rows_per_task=20)
    assert rows_of(joined_df) == rows_of(df.join(key_counts_df, "key", how))


@pytest.mark.parametrize("limit, salted", [(3, False), (2, True)])
def test_adaptive_join_broadcasts_only_up_to_row_threshold(
    spark, monkeypatch, limit, salted
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    df = make_skewed_df(spark, 9)
    joined_df = joins.adaptive_join(df, df.groupBy("key").count(), ["key"])
    assert ("_salt" in joined_df._jdf.queryExecution().analyzed().toString()) == salted
    assert joined_df.count() == df.count()
