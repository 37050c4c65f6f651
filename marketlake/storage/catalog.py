"""Register tables in the session catalog so that readers see subsequent writes.

Reading a directory directly takes a fixed snapshot of its file listing. A catalog table is listed
at query planning time, with partition pruning. The tables are external, so dropping one from the
catalog does not delete its files.
"""

import hashlib
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import Schema, to_ddl
from marketlake.session import setting
from marketlake.storage.locations import Location

# If left enabled, partition recovery launches a Spark job to list every file in every partition.
_GATHER_STATS_CONF = "spark.sql.hive.gatherFastStats"
_CONF_LOCK = Lock()

# Set once a session has registered a table, so other sessions can skip initializing the catalog.
_CATALOG_IN_USE_CONF = "spark.marketlake.catalogInUse"


def register(
    spark: SparkSession, location: Location, schema: Schema, partition_by: Sequence[str]
) -> DataFrame:
    """Register `location` as a table and return a DataFrame that reflects its latest `refresh`."""
    table, view = _names(location)
    if not spark.catalog.tableExists(view):
        spark.conf.set(_CATALOG_IN_USE_CONF, "true")
        escaped_path = str(location).replace("\\", r"\\").replace("'", r"\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(schema)}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{escaped_path}'"
        )
        # All readers share this view's file listing cache, so one refresh updates them all.
        spark.table(table).createOrReplaceTempView(view)
    refresh(spark, location)
    return spark.table(view)


def refresh(spark: SparkSession, location: Location) -> None:
    """Discover new partitions and files at `location`, if it is registered in this session."""
    table, view = _names(location)
    if (
        spark.conf.get(_CATALOG_IN_USE_CONF, None)
        and spark.catalog.tableExists(view)
        and location.exists()
    ):
        with _CONF_LOCK, setting(spark, _GATHER_STATS_CONF, "false"):
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(view)


def _names(location: Location) -> tuple[str, str]:
    name = f"marketlake_{hashlib.sha256(str(location).encode()).hexdigest()[:16]}"
    return f"spark_catalog.default.{name}", f"{name}_rows"
