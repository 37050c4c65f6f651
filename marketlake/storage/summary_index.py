"""A data-skipping index of table summaries, used to find the rows that a job needs to read."""

from functools import partial

from pyspark.sql import DataFrame

from marketlake.functions.epochs import DAY
from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators import summaries
from marketlake.operators.joins import semi_join
from marketlake.operators.live_rows import SeriesBounds
from marketlake.session import BoundedDataFrame, checkpoint
from marketlake.storage.layouts import PARTITION_KEY, Partitions
from marketlake.storage.notes import PartitionMetadata
from marketlake.storage.tables import Table


class SummaryIndex:
    """Summaries of a table's selected series, per period of `width` microseconds.

    Summaries are stored with the table and refreshed incrementally: only partitions modified since
    they were last summarised are read, regardless of which writer modified them.
    """

    def __init__(
        self,
        table: Table,
        identity: str,
        selection: Selection = SELECT_ALL,
        width: int = DAY,
    ):
        self.width = width
        self._table = table
        self._identity = identity
        self._selection = selection
        self._notes = PartitionMetadata(
            table, f"summaries_{width}", summaries.SUMMARY_SCHEMA
        )
        self._summaries, self._as_written = None, None

    def read(self) -> DataFrame:
        """Return the up-to-date summaries, including their `PARTITION_KEY` column."""
        self._table.adopt()
        if (
            last_write_ms := self._table.written_ms()
        ) != self._as_written or self._summaries is None:
            options = {
                "identity": self._identity,
                "width": self.width,
                "by": [PARTITION_KEY],
            }
            metadata_df = self._notes.up_to_date(
                partial(summaries.summarise, **options), self._selection
            )
            self._summaries = checkpoint(
                self._selection.apply(metadata_df.where("row_count > 0"))
            )
            self._as_written = last_write_ms
        return self._summaries

    def overlapping(self, bounds: SeriesBounds, how: str = "left_semi") -> DataFrame:
        """Return summaries whose id range overlaps their series' bounds (anti join: the rest)."""
        return bounds.filter(self.read(), how, "first_id", "last_id")

    def rows_of(self, summaries_df: DataFrame) -> DataFrame:
        """Return the stored rows covered by the given summaries, scanning only their partitions."""
        partitions = Partitions.of(
            summaries_df.select(PARTITION_KEY, *summaries.SUMMARY_KEY)
        )
        stored_df = summaries.with_period(
            self._table.entries_in(partitions), self.width
        )
        matched_df = semi_join(
            stored_df,
            BoundedDataFrame(partitions.rows, partitions.count),
            summaries.SUMMARY_KEY,
        )
        return matched_df.select(*self._table.layout.schema)
