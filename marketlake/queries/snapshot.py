"""Read snapshot tables and create working copies of the mirror and lake from them."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.markets import SELECT_ALL, Selection
from marketlake.operators.inventory import build_series_inventory
from marketlake.session import make_scratch_path
from marketlake.sources.api import RecordedApi
from marketlake.storage.lake import Lake
from marketlake.storage.mirror import Mirror
from marketlake.streaming.runner import replay_messages

# Snapshot timestamp, which the queries use as the current time.
AS_OF = datetime(2024, 2, 2, 12, tzinfo=UTC)

TABLES = {
    "api_responses": schemas.API_RESPONSES,
    "depth_files": schemas.PACKED_FILES,
    "external_ticks": schemas.VENDOR_TICKS,
    "lake_funding": schemas.FUNDING,
    "lake_klines": schemas.KLINES,
    "lake_trades": schemas.TRADES,
    "lineage_events": schemas.LINEAGE_EVENTS,
    "listing_pages": schemas.LISTING_PAGES,
    "local_files": schemas.PACKED_FILES,
    "raw_klines": schemas.RAW_KLINES,
    "remote_files": schemas.PACKED_FILES,
    "stream_messages": schemas.STREAM_MESSAGES,
    "symbol_catalog": schemas.SYMBOLS,
}

_LAKE_TABLES = {
    "klines": "lake_klines",
    "trades": "lake_trades",
    "funding": "lake_funding",
    "symbols": "symbol_catalog",
}


@dataclass(frozen=True)
class Snapshot:
    """A set of tables in `folder`, each stored as `{name}.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        reader = self.spark.read.schema(schemas.to_ddl(TABLES[name]))
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def inventory(self, name: str) -> DataFrame:
        """Return the files in `local_files` or `remote_files` that belong to a series."""
        return build_series_inventory(self.table(name))

    def api(self) -> RecordedApi:
        """Return an exchange API backed by the snapshot's recorded responses."""
        return RecordedApi(self.table("api_responses"))

    def lake(self, *table_names: str) -> Lake:
        """Create a lake with the named tables seeded from the snapshot and all others empty."""
        initial_tables = {name: self.table(_LAKE_TABLES[name]) for name in table_names}
        return Lake(self.spark, make_scratch_path(self.spark, "lake"), initial_tables)

    def mirror(self, selection: Selection = SELECT_ALL) -> Mirror:
        """Create a mirror containing the snapshot's local files for the selected series."""
        mirror = Mirror(self.spark, make_scratch_path(self.spark, "mirror"))
        mirror.restore(
            selection.apply(build_series_inventory(self.table("local_files")))
        )
        return mirror

    def feed(self, *channels: str) -> DataFrame:
        """Replay recorded messages from `channels` (default: all) as a multi-batch stream."""
        messages_df = self.table("stream_messages")
        if channels:
            messages_df = messages_df.where(F.col("channel").isin(*channels))
        return replay_messages(messages_df, make_scratch_path(self.spark, "feed"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the snapshot in `folder`."""
    return Snapshot(spark, folder).table(name)
