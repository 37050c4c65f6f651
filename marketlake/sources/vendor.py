"""Read and write vendor tick files: CSV with a header row, with all fields read as strings."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import VENDOR_TICKS, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TICKS_PER_FILE = 1_000_000


def read_ticks(
    spark: SparkSession, path: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read tick files. Enabling `quoted_line_breaks` prevents Spark from splitting large files."""
    reader = spark.read.schema(to_ddl(VENDOR_TICKS)).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=quoted_line_breaks)


def write_ticks(ticks: DataFrame, path: str) -> None:
    """Write ticks unchanged to a new directory in the vendor's format, capping rows per file."""
    writer = ticks.select(*VENDOR_TICKS).write.options(**_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", TICKS_PER_FILE).csv(path, quoteAll=True)
