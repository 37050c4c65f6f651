"""Run incremental table health checks and report how a load changed the results."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.epochs import DAY, day_of, parse_epoch
from marketlake.markets import SELECT_ALL, Selection, require_one_of
from marketlake.operators import anomalies, lineage, live_rows, summaries
from marketlake.operators.anomalies import CHECKS, OUTLIER_Z_THRESHOLD
from marketlake.operators.joins import semi_join
from marketlake.plans import candle_loads
from marketlake.plans.checks import SERIES_KEYS_BY_TABLE
from marketlake.plans.reporting import (
    count_by_value,
    checkpoint_and_log,
    combine_stage_counts,
    aggregate_by_key,
)
from marketlake.schemas import CANDLE_SERIES_KEY, columns_of_type
from marketlake.session import BoundedDataFrame, checkpoint, checkpoint_and_count
from marketlake.storage.lake import Lake
from marketlake.storage.layouts import PARTITION_KEY
from marketlake.storage.logs import KeyedLog, compute_batch_name
from marketlake.storage.summary_index import SummaryIndex

STATUSES = ("new", "resolved", "worse", "better", "same")

_FINDING_KEY = [*CANDLE_SERIES_KEY, "check_name"]


def check_incrementally(
    lake: Lake,
    table: str,
    selection: Selection = SELECT_ALL,
    outlier_limit: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Build the same report as `checks.check_table` from the stored series-day summaries.

    Rows are read only for days that were written since the last check, may overlap streamed rows,
    or have close prices beyond the outlier threshold computed over the current full history.
    """
    require_one_of("table", table, SERIES_KEYS_BY_TABLE)
    keys = SERIES_KEYS_BY_TABLE[table]
    id_column = live_rows.IDENTITY_COLUMNS[table]
    index = SummaryIndex(lake.table(table), id_column, selection)
    live_table = lake.table(f"live_{table}")
    daily_summaries, merged_rows = index.read(), None
    if live_table.is_written():
        bounds = live_rows.SeriesBounds(live_table.entries(selection), id_column)
        overlapping_rows = index.rows_of(index.overlapping(bounds))
        merged_rows = checkpoint(
            live_rows.merge_streamed_rows(
                overlapping_rows, live_table.read(selection), id_column
            )
        )
        live_summaries = summaries.summarise(merged_rows, id_column, DAY)
        daily_summaries = index.overlapping(bounds, "left_anti").unionByName(
            live_summaries, allowMissingColumns=True
        )

    flagged, summary_count = checkpoint_and_count(
        summaries.flag_suspect_summaries(daily_summaries, keys, outlier_limit)
    )
    suspect_days = flagged.where("is_doubtful")
    is_stored = F.col(PARTITION_KEY).isNotNull()
    rows = index.rows_of(suspect_days.where(is_stored))
    if merged_rows is not None:
        live_days = BoundedDataFrame(suspect_days.where(~is_stored), summary_count)
        suspect_live_rows = semi_join(
            summaries.with_period(merged_rows, DAY), live_days, summaries.SUMMARY_KEY
        )
        rows = rows.union(suspect_live_rows.select(rows.columns))
    totals = BoundedDataFrame(
        summaries.aggregate_anomaly_totals(flagged, keys, rows.columns), summary_count
    )
    return anomalies.build_report_from_totals(totals, rows, keys, outlier_limit)


class HealthTracker:
    """Compares each candle table health check with the previous one at the same outlier limit."""

    def __init__(self, lake: Lake, outlier_limit: float = OUTLIER_Z_THRESHOLD):
        self._lake = lake
        self._limit = float(outlier_limit)
        schema = {**columns_of_type("string", *_FINDING_KEY), "count_after": "bigint"}
        self._findings = KeyedLog(
            lake.spark, f"{lake.root}/health/{self._limit}", schema, _FINDING_KEY
        )

    def check(self, as_of: datetime, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return `count_before`, `count_after` and `status` per selected series and `check_name`.

        Checks with no findings in either run are omitted. Each 'new' or 'worse' finding is logged
        once as an 'anomaly_detected' event. The first run only establishes the baseline.
        """
        report = check_incrementally(self._lake, "klines", selection, self._limit)
        current = report.unpivot(
            CANDLE_SERIES_KEY, list(CHECKS), "check_name", "count_after"
        )
        previous = self._findings.latest().withColumnRenamed(
            "count_after", "count_before"
        )
        before = F.col("count_before")
        after = F.col("count_after")
        conditions = (
            before == 0,
            after == 0,
            after > before,
            after < before,
            after == before,
        )
        status = F.coalesce(*map(F.when, conditions, STATUSES))
        counts = combine_stage_counts(
            [selection.apply(previous), current], _FINDING_KEY
        ).where(before + after > 0)
        classified = counts.withColumn("status", status)
        changes = checkpoint_and_log(
            "health changes", classified, count_by_value("status", STATUSES)
        )

        baseline_marker = self._findings.location / "_BASELINE"
        if baseline_marker.exists():
            # A retry before the counts are stored reuses this batch name and overwrites the events.
            batch_name = f"health-{self._limit}-{len(self._findings.batches())}"
            self._lake.log_own_events(
                _create_alert_events(changes, as_of), as_of, batch_name, amend=True
            )
        self._findings.put(changes.where(before != after))
        baseline_marker.touch()
        return changes

    def load(
        self, raw_candles: DataFrame, as_of: datetime, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        """Run `check`, overwrite the batch's series-days, and return the result of a second `check`.

        The result shows which findings the load introduced, worsened or resolved, including on days
        outside the batch. `days_loaded` is the number of days in the batch for each series. A
        restarted load skips the pre-load check if it already completed.
        """
        batch = selection.apply(raw_candles)
        precheck_marker = (
            self._findings.location / f"_{compute_batch_name('before', batch)}"
        )
        if not precheck_marker.exists():
            self.check(as_of, selection)
            precheck_marker.touch()
        candle_loads.replace_days(batch, self._lake)
        aggregations = {
            "days_loaded": F.count_distinct(day_of(parse_epoch("open_time")))
        }
        day_counts = aggregate_by_key(batch, CANDLE_SERIES_KEY, aggregations)
        changes = self.check(as_of, selection)
        return changes.join(day_counts, CANDLE_SERIES_KEY, "left").fillna(
            {"days_loaded": 0}
        )


def _create_alert_events(changes: DataFrame, as_of: datetime) -> DataFrame:
    message = F.format_string(
        "%s rose from %d to %d", "check_name", "count_before", "count_after"
    )
    details = ["bar_interval", "check_name", "count_before", "count_after", "status"]
    regressions = changes.where("count_after > count_before")
    return lineage.create_events(
        regressions, "anomaly_detected", as_of, message, details
    )
