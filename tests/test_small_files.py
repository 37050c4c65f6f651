import pytest

from marketlake import cli
from marketlake.plans.small_files import merge_small_files
from marketlake.session import setting
from tests.builders import klines, unreadable, january_micros
from tests.comparing import rows_of

FILE_COUNT_COLUMNS = ("files_before", "files_after")


@pytest.fixture
def table(spark, lake):
    """Return a klines table with two files in the first day's partition and one in the second."""
    table = lake.table("klines")
    for file_id, timestamps in enumerate(
        [
            [january_micros(1), january_micros(2)],
            [january_micros(1), january_micros(1, 1)],
        ]
    ):
        df = klines(spark, [{"ts_event": ts} for ts in timestamps])
        table.append(df.selectExpr("*", f"{file_id} AS file_id"))
    return table


def test_merge_reads_only_fragmented_partitions_and_preserves_rows(table, tmp_path):
    rows_before = rows_of(table.entries())
    assert merge_small_files(table, small_bytes=1).isEmpty()
    with unreadable(tmp_path, "lake/klines/ts_date=2024-01-02/*/*.parquet"):
        ((partition, *file_counts),) = rows_of(
            merge_small_files(table), "partition", *FILE_COUNT_COLUMNS
        )
    assert partition.startswith("2024-01-01/") and file_counts == [2, 1]
    assert rows_of(table.entries()) == rows_before


def test_files_still_small_after_merge_are_not_rewritten(spark, table):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        assert rows_of(merge_small_files(table), *FILE_COUNT_COLUMNS) == [(2, 2)]
    assert merge_small_files(table).isEmpty()
    table.append(klines(spark, [{"ts_event": january_micros(1, 2)}]))
    assert rows_of(merge_small_files(table), *FILE_COUNT_COLUMNS) == [(3, 1)]


def test_merge_is_noop_for_missing_table(lake, capsys):
    assert cli.main(["merge-files", "--lake", lake.root, "--of", "live_trades"]) == 0
    assert capsys.readouterr().out.splitlines()[1:] == []
