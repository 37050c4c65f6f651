"""Test sketch estimates against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.functions.epochs import DAY, micros
from marketlake.models import tiers, trade_side, volatility
from marketlake.operators import trades
from marketlake.queries import analytics
from marketlake.queries.analytics import RANGE_FORECAST_TRAIN_UNTIL, TRADE_SIDE_CUTOFF
from marketlake.queries.snapshot import read_table
from tests.builders import klines
from tests.comparing import rows_of, run_sql


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_quantiles_are_within_rank_error(spark, folder):
    sql = """
        SELECT trade_type, symbol, data_type, list_sort(list(price * size))
        FROM lake_trades WHERE price > 0 AND size > 0 GROUP BY ALL
    """
    values_by_key = {row[:3]: row[3] for row in run_sql(sql, folder)[1]}
    estimates = analytics.trade_size_quantiles(spark, folder).collect()
    assert len(estimates) == len(values_by_key)
    for row in estimates:
        values = values_by_key[row[:3]]
        assert (row.trade_count, row.max_value) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    unique_df = spark.range(200_000).selectExpr(
        "'spot' AS trade_type",
        "'trades' AS data_type",
        "string(id % 7) AS symbol",
        "id AS trade_id",
        "date_from_unix_date(int(id % 2)) AS ts_date",
    )
    duplicated_df = unique_df.union(unique_df.where("trade_id % 3 = 0")).repartition(5)
    columns = ("period", "distinct_trades", "distinct_symbols")
    estimates, estimates_with_duplicates = (
        rows_of(trades.estimate_distinct_counts(df), *columns)
        for df in (unique_df, duplicated_df)
    )
    assert estimates == estimates_with_duplicates
    exact_counts = {"1970-01-01": 100_000, "1970-01-02": 100_000, "all": 200_000}
    assert estimates == [
        (period, pytest.approx(count, rel=0.05), 7)
        for period, count in exact_counts.items()
    ]


def test_forecasts_beat_naive_baseline_without_lookahead_bias(spark, folder):
    forecasts_df = analytics.volatility_forecast(spark, folder)
    mae_exprs = (
        F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("predicted", "previous")
    )
    model_mae, naive_mae = forecasts_df.agg(*mae_exprs).first()
    assert model_mae <= 0.95 * naive_mae

    shock_ts = micros(RANGE_FORECAST_TRAIN_UNTIL) + DAY
    shocked_high = F.col("high") * F.when(F.col("ts_event") >= shock_ts, 2).otherwise(1)
    shocked_df = (
        read_table(spark, folder, "lake_klines")
        .withColumn("high", shocked_high)
        .repartition(3)
    )
    original_rows, shocked_rows = (
        rows_of(df.where(F.col("ts_event") <= shock_ts).drop("actual"))
        for df in (
            forecasts_df,
            volatility.forecast_ranges(shocked_df, RANGE_FORECAST_TRAIN_UNTIL),
        )
    )
    assert original_rows == shocked_rows


def test_infers_trade_side_without_label_leakage(spark, folder):
    inferred_df = analytics.infer_trade_side(spark, folder)
    is_correct = (F.col("predicted_side") == F.col("known_side")).cast("int")
    assert inferred_df.agg(F.avg(is_correct)).first()[0] >= 0.8

    masked_side = F.when(F.col("ts_event") < micros(TRADE_SIDE_CUTOFF), F.col("side"))
    masked_df = (
        read_table(spark, folder, "lake_trades")
        .withColumn("side", masked_side)
        .repartition(3)
    )
    masked_inferred_df = trade_side.infer_sides(
        masked_df.drop("is_buyer_maker"), TRADE_SIDE_CUTOFF
    )
    assert rows_of(masked_inferred_df.drop("known_side")) == rows_of(
        inferred_df.drop("known_side")
    )

    sparse_id_columns = {"trade_id": F.col("trade_id") * 10_000}
    sparse_df = read_table(spark, folder, "lake_trades").withColumns(sparse_id_columns)
    sparse_inferred_df = trade_side.infer_sides(sparse_df, TRADE_SIDE_CUTOFF)
    assert rows_of(sparse_inferred_df) == rows_of(
        inferred_df.withColumns(sparse_id_columns)
    )


def test_assigns_symbols_to_nearest_centroid_regardless_of_partitioning(spark, folder):
    clustered_rows = rows_of(analytics.cluster_symbols(spark, folder))
    points, labels = np.array([row[2:4] for row in clustered_rows]), np.array(
        [row[4] for row in clustered_rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == tier].mean(axis=0) for tier in range(3)])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.98
    repartitioned_df = read_table(spark, folder, "lake_klines").repartition(5)
    assert [row[4] for row in rows_of(tiers.cluster_symbols(repartitioned_df))] == list(
        labels
    )


@pytest.mark.parametrize(
    "trade_counts, used",
    [([5, 5], 1), ([5, 5, 9], 2), ([1000] * 30 + [1001, 10**9], 3)],
)
def test_cluster_count_matches_distinct_points_up_to_three(spark, trade_counts, used):
    rows = [
        {"symbol": str(index), "trade_count": n} for index, n in enumerate(trade_counts)
    ]
    clustered_df = tiers.cluster_symbols(
        klines(spark, rows * 5, bar_interval="1d", high=2.0)
    )
    assert {row.cluster for row in clustered_df.collect()} == set(range(used))
