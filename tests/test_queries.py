"""Compare each built-in query with its SQL or brute-force reference on a fuzzed snapshot."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from marketlake.queries.catalog import QUERIES
from marketlake.queries.statements import render_sql
from tests import brute_force, brute_force_jobs
from tests.comparing import assert_same_rows, run_sql
from tests.snapshots import write_empty_snapshot, write_fuzzed_snapshot

BRUTE_FORCE_REFERENCES = (
    brute_force.REFERENCE_IMPLEMENTATIONS | brute_force_jobs.BRUTE_FORCE
)

# These queries have no single correct result, so other tests check their properties instead.
OPEN_ENDED_QUERIES = {
    "cluster_symbols",
    "depth_file_audit",
    "distinct_trades_estimate",
    "infer_trade_side",
    "order_book_liquidity",
    "order_book_price_levels",
    "trade_size_quantiles",
    "volatility_forecast",
}

# Queries that must return rows on empty input, iterate, train a model, or read back their output.
EMPTY_INPUT_QUERIES = """
    archive_storage_report asset_conversion_routes clipped_price_bands cluster_symbols
    export_lineage export_partitioned historical_backfill lineage_stats metadata_freshness
    refresh_venues stream_klines stream_trade_bars validate_custom_contract volatility_forecast
    build_lake_all_sources complete_partial_days export_event_tape live_feature_store
    order_book_depth_features plan_api_requests replay_dead_letters track_health_changes
""".split()

CASES = [("odd", name) for name in QUERIES] + [
    ("empty", name) for name in EMPTY_INPUT_QUERIES
]

# Identifies the test case a plan belongs to, including in sessions cloned by streaming queries.
CASE_CONFIG_KEY = "tests.case"


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list
    plan: str


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "odd": write_fuzzed_snapshot(
            data_dir / "sf0.01", tmp_path_factory.mktemp("odd")
        ),
        "empty": write_empty_snapshot(
            data_dir / "sf0.001", tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Cases run concurrently, as small jobs leave most cores idle."""
    df_class = type(spark.range(0))
    plans = defaultdict(list)
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df):
        case = df.sparkSession.conf.get(CASE_CONFIG_KEY, None)
        plans[case].append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    def run_case(snapshot, name):
        session = spark.newSession()
        case = f"{snapshot} {name}"
        session.conf.set(CASE_CONFIG_KEY, case)
        result_df = record_plan(
            QUERIES[name](session, str(folders[snapshot])).drop("error")
        )
        return QueryResult(
            result_df.columns, result_df.collect(), "\n".join(plans.pop(case))
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = dict.fromkeys(
        (params["snapshot"], params["name"]) for params in selected_params
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "snapshot, name", [case for case in CASES if case[1] not in OPEN_ENDED_QUERIES]
)
def test_result_matches_reference(results, folders, snapshot, name):
    result = results[snapshot, name].result()
    if name in BRUTE_FORCE_REFERENCES:
        expected = list(BRUTE_FORCE_REFERENCES[name](folders[snapshot]))
    else:
        columns, expected = run_sql(render_sql(name), folders[snapshot])
        assert result.columns == columns
    assert expected or snapshot == "empty"
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("snapshot, name", CASES)
def test_plan_has_no_cartesian_product_nested_loop_join_or_scalar_python_udf(
    results, snapshot, name
):
    plan = results[snapshot, name].result().plan
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
