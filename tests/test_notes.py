from marketlake.storage import logs
from marketlake.storage.layouts import PARTITION_KEY
from marketlake.storage.notes import PartitionMetadata
from tests.builders import klines, unreadable, january_micros
from tests.comparing import rows_of


def row_counts(rows):
    return rows.groupBy(PARTITION_KEY).count()


def make_count_metadata(table):
    return PartitionMetadata(table, "counts", {"count": "bigint"})


def test_compaction_drops_stale_metadata_and_keeps_valid_entries(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "BATCHES_PER_COMPACTION", 2)
    table = lake.table("klines")
    metadata = make_count_metadata(table)
    for days in ([1, 2], [2], [2]):
        table.append(klines(spark, [{"ts_event": january_micros(day)} for day in days]))
        counts_df = metadata.up_to_date(row_counts)
    assert rows_of(counts_df, "count") == [(1,), (3,)]

    table.append(klines(spark, [{"ts_event": january_micros(2)}]))
    with (
        unreadable(
            tmp_path, "lake/klines/_notes/counts/batch=000000000[012]-*/*.parquet"
        ),
        unreadable(tmp_path, "lake/klines/ts_date=2024-01-01/*/*.parquet"),
    ):
        assert rows_of(metadata.earlier(metadata.dirty()), "count") == [(3,)]
        assert rows_of(metadata.up_to_date(row_counts), "count") == [(1,), (4,)]


def test_concurrent_metadata_writes_for_same_partition_version_are_deduplicated(
    spark, lake
):
    table = lake.table("klines")
    table.append(klines(spark, [{"ts_event": january_micros(1)}]))
    writers = [make_count_metadata(table), make_count_metadata(table)]
    for writer, dirty_partitions in [(writer, writer.dirty()) for writer in writers]:
        writer.describe(dirty_partitions, row_counts)
    assert rows_of(writers[0].up_to_date(row_counts), "count") == [(1,)]
