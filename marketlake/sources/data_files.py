"""Read rows from the archive's data files: zipped CSVs and plain CSV backfills.

Python only decompresses each file and splits its text into blocks at line boundaries. Spark parses
the blocks into lines and fields, so that this more expensive step can be distributed.
"""

import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from re import fullmatch

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import INTEGER_PATTERN
from marketlake.operators.joins import adaptive_join
from marketlake.session import (
    BoundedDataFrame,
    checkpoint,
    observe_row_count,
    get_task_count,
)
from marketlake.sources.files import File, map_files
from marketlake.sources.folders import CHUNK_BYTES

# Ordered field names of the ZIP files for each data type.
ZIP_FIELDS = {
    "klines": (
        "open_time open high low close volume close_time quote_volume count "
        "taker_buy_volume taker_buy_quote_volume ignore"
    ).split(),
    "aggTrades": (
        "agg_trade_id price quantity first_trade_id last_trade_id transact_time "
        "is_buyer_maker is_best_match"
    ).split(),
    "trades": "trade_id price qty quote_qty time is_buyer_maker is_best_match".split(),
    "fundingRate": "calc_time funding_interval_hours last_funding_rate".split(),
}

# ZIP files are not splittable. Text blocks from files above this size are repartitioned, so that
# a single large file is parsed by many tasks.
LARGE_FILE_BYTES = 8 << 20

# Exceptions raised by `zipfile` and its codecs for corrupt, encrypted or unsupported content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_INSPECTION_SCHEMA = pa.schema({"row_count": pa.int64(), "error": pa.string()})
_BLOCK_SCHEMA = pa.schema(
    {"header": pa.string(), "text": pa.string(), "verdict": pa.string()}
)


def inspect_files(files: DataFrame) -> DataFrame:
    """Read each data file in full and add its `row_count` and, if it is corrupt, an `error`.

    A file is corrupt if its text is not valid UTF-8 or its ZIP cannot be fully read.
    """
    return map_files(files, lambda file: [_inspect_file(file)], _INSPECTION_SCHEMA)


def scan_rows(
    files: DataFrame, fields: Sequence[str], zip_fields: Sequence[str] | None = None
) -> DataFrame:
    """Return each file's readable rows, followed by a status row with its `verdict`.

    `verdict` is '' for a valid file, the error message for a corrupt one, and null in data rows,
    which otherwise match `read_rows`. Corruption may only be detected at a file's last byte, so
    materialize the result and check a file's status before passing its rows downstream.
    """
    return _split(_read_blocks(files, zip_fields, LARGE_FILE_BYTES), fields)


def read_rows(
    files: DataFrame,
    fields: Sequence[str],
    zip_fields: Sequence[str] | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
    on_broken: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return one row per non-empty line of each valid file, with file columns and string `fields`.

    Plain CSV fields are resolved by header. ZIP fields are resolved by position in `zip_fields`,
    or by header if that is None. Missing fields are null. Each file is read once, eagerly. If any
    files are corrupt, they are passed to `on_broken`, each with its `error`.
    """
    is_corrupt = F.col("verdict") != ""
    raw_blocks_df = _read_blocks(files, zip_fields, large_file_bytes)
    raw_blocks_df, observation = observe_row_count(
        raw_blocks_df, F.count_if(is_corrupt).alias("broken")
    )
    blocks_df = checkpoint(raw_blocks_df)
    valid_df = blocks_df.where(F.col("verdict").isNull())
    if corrupt_count := observation.get["broken"]:
        corrupt_df = blocks_df.where(is_corrupt).withColumnRenamed("verdict", "error")
        valid_df = adaptive_join(
            valid_df,
            BoundedDataFrame(corrupt_df.select("path"), corrupt_count),
            ["path"],
            "left_anti",
        )
        if on_broken:
            on_broken(corrupt_df)
    return _split(valid_df, fields).drop("verdict")


def _read_blocks(
    files: DataFrame, zip_fields: Sequence[str] | None, large_file_bytes: int
) -> DataFrame:
    """Read each file as `text` blocks with their `header`, plus a final `verdict` status row."""

    def read_file(file: File) -> Iterator[tuple]:
        is_positional = zip_fields is not None and file.path.endswith(".zip")
        try:
            for header, text in _iter_row_blocks(file):
                yield ",".join(zip_fields) if is_positional else header, text, None
            yield None, None, ""
        except _CORRUPT_FILE_ERRORS as error:
            # On a transient storage error, fail the task so that Spark retries it.
            if isinstance(error, OSError) and _inspect_file(file)[1] is None:
                raise
            yield None, None, str(error) or type(error).__name__

    is_large = (F.col("size") > large_file_bytes).eqNullSafe(True)
    large_blocks_df = map_files(files.where(is_large), read_file, _BLOCK_SCHEMA)
    repartitioned_df = large_blocks_df.repartition(
        get_task_count(files.sparkSession), F.xxhash64("path", "text")
    )
    return map_files(files.where(~is_large), read_file, _BLOCK_SCHEMA).unionByName(
        repartitioned_df
    )


def _split(blocks_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split blocks into one row per line with string `fields`. Null text yields one row of nulls."""
    excluded_columns = ("root", "size", "header", "text", *fields)
    passthrough_columns = [
        name for name in blocks_df.columns if name not in excluded_columns
    ]
    header_names = F.split("header", ",")
    field_positions = F.array(
        *(F.array_position(header_names, field).cast("int") for field in fields)
    )
    lines_df = (
        blocks_df.withColumn("places", field_positions)
        .select(
            *passthrough_columns,
            "places",
            F.explode_outer(F.split("text", "\n")).alias("line"),
        )
        .where(~F.col("line").eqNullSafe(""))
        .withColumn("cells", F.split("line", ","))
    )
    field_exprs = (
        f"get(cells, places[{index}] - 1) AS `{name}`"
        for index, name in enumerate(fields)
    )
    return lines_df.selectExpr(*passthrough_columns, *field_exprs)


def _inspect_file(file: File, retries: int = 1) -> tuple[int, str | None]:
    try:
        return sum(_count_lines(block) for _, block in _iter_row_blocks(file)), None
    except _CORRUPT_FILE_ERRORS as error:
        if isinstance(error, OSError) and not isinstance(error, FileNotFoundError):
            _require_readable(file)
            if retries:
                return _inspect_file(file, retries - 1)
        return 0, str(error) or type(error).__name__


def _require_readable(file: File) -> None:
    """Fail the task if the raw bytes cannot be read, which is a storage error, not corruption."""
    with file.open() as stream:
        while stream.read(CHUNK_BYTES):
            pass


def _count_lines(block: bytes) -> int:
    """Count non-empty lines. Splitting is slow, so only split if the block has empty lines."""
    if block[:1] in (b"", b"\n") or b"\n\n" in block:
        return sum(map(bool, block.split(b"\n")))
    return block.count(b"\n") + (not block.endswith(b"\n"))


def _iter_row_blocks(file: File) -> Iterator[tuple[str, bytes]]:
    """Yield (header, block) for each block of data lines. The header is '' if the file has none."""
    header = None
    for block in _iter_text_blocks(file):
        if header is None:
            first_line, _, rest = block.lstrip(b"\n").partition(b"\n")
            if not first_line:
                continue
            is_data_row = file.path.endswith(".zip") and fullmatch(
                INTEGER_PATTERN, first_line.decode().split(",")[0]
            )
            header, block = ("", block) if is_data_row else (first_line.decode(), rest)
        yield header, block


def _require_utf8(block: bytes) -> None:
    if not block.isascii():
        block.decode("utf-8", errors="strict")


def _iter_text_blocks(file: File) -> Iterator[bytes]:
    """Yield valid UTF-8 blocks of whole, LF-delimited lines from a CSV or a ZIP's first CSV member."""
    with file.open() as stream:
        if file.path.endswith(".zip"):
            archive = zipfile.ZipFile(stream)
            members = [
                member
                for member in archive.infolist()
                if member.filename.endswith(".csv")
            ]
            if not members:
                return
            stream = archive.open(members[0])
        while block := stream.read(CHUNK_BYTES) + stream.readline():
            _require_utf8(block)
            yield block.replace(b"\r\n", b"\n") if b"\r" in block else block
