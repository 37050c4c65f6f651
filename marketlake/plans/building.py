"""Build a lake from all three sources: archive files, the API and the live feed."""

import hashlib
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import micros
from marketlake.markets import SELECT_ALL, Selection
from marketlake.plans import filling, loader, serving, updating
from marketlake.plans.reporting import aggregate_by_key
from marketlake.schemas import LAKE_SERIES_KEY, columns_of_type
from marketlake.sources.api import Api
from marketlake.storage.lake import Lake
from marketlake.storage.logs import AppendOnlyLog, compute_batch_name
from marketlake.storage.mirror import Mirror
from marketlake.streaming import live_tables

_API_ROWS_SCHEMA = {**columns_of_type("string", *LAKE_SERIES_KEY), "api_rows": "bigint"}


@dataclass(frozen=True)
class Sources:
    """Build inputs: the exchange's `bucket` files, its `api` and a stream of landed `messages`."""

    bucket: DataFrame
    api: Api
    messages: DataFrame


def build_lake(
    sources: Sources,
    mirror: Mirror,
    lake: Lake,
    as_of: datetime,
    selection: Selection = SELECT_ALL,
    raw_trade_sides: bool | None = None,
) -> DataFrame:
    """Load the mirror, fill gaps from the API, stream the messages, then update the files.

    Each event is served from its highest-priority source: files, then the API, then the stream.
    Returns one row per series with `file_rows`, `api_rows`, `streamed_rows`, the number of API rows
    replaced by the update, `latest_ts` and `total_volume`. Completed stages are marked in the lake,
    so rerunning with the same selection and `as_of` resumes an interrupted build.
    """
    selection_hash = _hash_selection(selection)
    tables = loader.get_target_tables(selection)
    fill_log = AppendOnlyLog(
        lake.spark,
        f"{lake.root}/builds/{selection_hash}/{micros(as_of)}",
        _API_ROWS_SCHEMA,
    )

    def fill_gaps() -> None:
        filling.fill_lake_gaps(sources.api, lake, as_of, selection)
        fill_log.append(_count_api_rows(lake, selection), "fill")

    def stream_messages() -> None:
        # The live feed carries aggregate trades but not raw trades.
        if live_table_names := [
            f"live_{name}"
            for name, data_types in tables.items()
            if data_types != ["trades"]
        ]:
            messages = selection.apply(sources.messages)
            live_tables.keep_tables(
                messages, lake, f"build_{selection_hash}", live_table_names
            ).awaitTermination()

    stages = {
        "load": lambda: updating.load_changes(
            mirror, lake, as_of, selection, raw_trade_sides
        ),
        "fill": fill_gaps,
        "stream": stream_messages,
        "update": lambda: updating.update(
            sources.bucket, mirror, lake, as_of, selection
        ),
    }
    for name, run_stage in stages.items():
        if not (success_marker := fill_log.location / f"_{name}").exists():
            run_stage()
            success_marker.touch()
    return _build_report(
        lake, selection, fill_log.read().withColumnRenamed("api_rows", "api_fetched")
    )


def _hash_selection(selection: Selection) -> str:
    among_hash = (
        None
        if selection.among is None
        else compute_batch_name("among", selection.among)
    )
    symbols = None if selection.symbols is None else sorted(selection.symbols)
    selection_key = (
        selection.market,
        selection.data_type,
        selection.interval,
        symbols,
        among_hash,
    )
    return hashlib.sha256(repr(selection_key).encode()).hexdigest()[:16]


def _count_api_rows(lake: Lake, selection: Selection) -> DataFrame:
    """Count the stored rows per series that were loaded directly from the API, not from a file."""
    stored_dfs = (
        lake.table(name).entries(selection)
        for name in loader.get_target_tables(selection)
    )
    api_dfs = (
        df.where("file_id IS NULL AND source = 'api_filled'") for df in stored_dfs
    )
    series_keys_df = reduce(
        DataFrame.union, (df.select(LAKE_SERIES_KEY) for df in api_dfs)
    )
    return aggregate_by_key(series_keys_df, LAKE_SERIES_KEY, {"api_rows": F.count("*")})


def _build_report(
    lake: Lake, selection: Selection, fetched_counts_df: DataFrame
) -> DataFrame:
    aggregations = {
        "stored_rows": F.count_if(~F.col("is_streamed")),
        "streamed_rows": F.count_if("is_streamed"),
        "latest_ts": F.max("ts_event"),
        "total_volume": F.sum("volume"),
    }
    return (
        aggregate_by_key(
            serving.union_all_series(lake, selection), LAKE_SERIES_KEY, aggregations
        )
        .join(_count_api_rows(lake, selection), LAKE_SERIES_KEY, "left")
        .join(fetched_counts_df, LAKE_SERIES_KEY, "left")
        .fillna(0, ["api_rows", "api_fetched"])
        .selectExpr(
            *LAKE_SERIES_KEY,
            "stored_rows - api_rows AS file_rows",
            "api_rows",
            "streamed_rows",
            "api_fetched - api_rows AS api_replaced",
            "latest_ts",
            "total_volume",
        )
    )
