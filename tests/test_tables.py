import pytest
from pyspark.errors import PySparkException

from marketlake.markets import Selection
from marketlake.plans.serving import run_sql
from marketlake.storage.lake import Lake
from marketlake.storage.logs import AppendOnlyLog
from marketlake.storage.tables import Table
from tests.builders import NOW, make_df, klines, trades, unreadable, january_micros
from tests.comparing import rows_of

DAY_KEY_COLUMNS = ["trade_type", "symbol", "ts_date"]


def stored(table):
    return rows_of(table.read(), "symbol", "ts_event", "close")


def test_replace_preserves_other_keys_and_partitions(spark, lake, tmp_path):
    table = lake.table("klines")
    initial_rows = [
        {"ts_event": january_micros(1)},
        {"ts_event": january_micros(1), "symbol": "B"},
        {"ts_event": january_micros(2)},
        {},
    ]
    assert table.replace(klines(spark, initial_rows), DAY_KEY_COLUMNS) == 4
    untouched_paths = set((tmp_path / "lake/klines/ts_date=2024-01-02").rglob("*"))

    assert (
        table.replace(
            klines(spark, [{"ts_event": january_micros(1, 5)}, {}], close=9.0),
            DAY_KEY_COLUMNS,
        )
        == 2
    )
    assert stored(table) == [
        ("AAUSDT", january_micros(1, 5), 9.0),
        ("AAUSDT", january_micros(2), 1.0),
        ("B", january_micros(1), 1.0),
        ("AAUSDT", None, 9.0),
    ]
    assert (
        set((tmp_path / "lake/klines/ts_date=2024-01-02").rglob("*")) == untouched_paths
    )


def test_loading_one_symbol_writes_only_its_bucket_once(
    spark, lake, tmp_path, monkeypatch
):
    table = lake.table("klines")
    writes = []
    original_write = Table._write
    table.append(
        klines(
            spark,
            [{"ts_event": january_micros(1), "symbol": f"S{n}"} for n in range(40)],
        )
    )
    files_before = set(tmp_path.rglob("*.parquet"))

    def record_write(self, df, mode):
        writes.append((mode, self.partitions_of(df).count))
        return original_write(self, df, mode)

    monkeypatch.setattr(Table, "_write", record_write)
    table.replace(
        klines(spark, [{"ts_event": january_micros(1), "symbol": "NEW"}]),
        DAY_KEY_COLUMNS,
    )
    assert files_before < set(tmp_path.rglob("*.parquet"))
    table.replace(
        klines(spark, [{"ts_event": january_micros(1), "symbol": "S7"}], close=2.0),
        DAY_KEY_COLUMNS,
    )
    assert len(files_before - set(tmp_path.rglob("*.parquet"))) == 1 < len(files_before)
    assert writes == [("append", 1), ("overwrite", 1)]
    assert sum(close for _, _, close in stored(table)) == 42


def test_lake_persists_initial_bucket_count(spark, tmp_path):
    assert Lake(spark, tmp_path, symbol_buckets=3).table("klines").layout.buckets == 3
    assert Lake(spark, tmp_path).table("trades").layout.buckets == 3


def test_rejects_lake_with_legacy_bucket_layout(spark, tmp_path):
    (tmp_path / "_SYMBOL_BUCKETS_16").touch()
    with pytest.raises(ValueError, match="old layout"):
        Lake(spark, tmp_path).table("klines")


def test_initial_rows_are_persisted_exactly_once(spark, tmp_path):
    lake = Lake(
        spark, tmp_path, {"klines": klines(spark, [{"ts_event": january_micros(1)}])}
    )
    for day in (2, 3):
        lake.table("klines").append(klines(spark, [{"ts_event": january_micros(day)}]))
    reopened_table = Lake(spark, tmp_path).table("klines")
    assert [row[1] for row in stored(reopened_table)] == [
        january_micros(1),
        january_micros(2),
        january_micros(3),
    ]


def test_replace_between_can_empty_a_partition(spark, lake):
    table = lake.table("klines")
    table.append(
        klines(spark, [{"ts_event": january_micros(day, 6)} for day in (1, 2, 3)])
    )
    table.replace_between(
        klines(spark, [{"ts_event": january_micros(3, 1)}]),
        january_micros(1, 12),
        january_micros(3, 6),
    )
    assert [row[1] for row in stored(table)] == [
        january_micros(1, 6),
        january_micros(3, 1),
        january_micros(3, 6),
    ]
    assert spark.read.parquet(str(table.location)).count() == 3


def test_replace_between_can_empty_many_partitions(spark, lake):
    table = lake.table("klines")
    table.append(
        klines(spark, [{"ts_event": january_micros(day)} for day in range(1, 21)])
    )
    table.replace_between(klines(spark, []), january_micros(1), january_micros(20))
    assert [row[1] for row in stored(table)] == [january_micros(20)]


def test_consolidate_compacts_to_one_file_and_preserves_rows(spark, lake):
    table = lake.table("klines")
    for hour in range(2):
        table.append(klines(spark, [{"ts_event": january_micros(1, hour)}]))
    rows_before = stored(table)
    table.consolidate()
    assert (stored(table), len(table.read().inputFiles())) == (rows_before, 1)


def test_overwrite_rejects_rows_outside_slice_partitions(spark, lake):
    table = lake.table("klines")
    table.append(
        klines(
            spark, [{"ts_event": january_micros(1)}, {"ts_event": january_micros(2)}]
        )
    )
    table_slice = table.slice(klines(spark, [{"ts_event": january_micros(1)}]))
    with pytest.raises(PySparkException, match="2024-01-02"):
        table.overwrite(
            table_slice, klines(spark, [{"ts_event": january_micros(2, 1)}])
        )
    table.recover()
    assert [row[1] for row in stored(table)] == [january_micros(1), january_micros(2)]


def test_interrupted_commit_loses_no_data(spark, lake, tmp_path):
    table = lake.table("klines")
    rows = [
        {"ts_event": january_micros(1), "close": 2.0},
        {"ts_event": january_micros(1), "symbol": "B"},
    ]
    table.append(klines(spark, rows))

    # Simulate the worst-case crash: the old partition is deleted and the new one is still staged.
    staging_dir = tmp_path / "lake/klines/.spark-staging-stopped"
    staging_dir.mkdir()
    (tmp_path / "lake/klines/ts_date=2024-01-01").rename(
        staging_dir / "ts_date=2024-01-01"
    )
    (staging_dir / "_SUCCESS").touch()

    # Readers must not recover staged data, because the writer may still be running.
    assert (
        table.versions().isEmpty() and table.entries_in(klines(spark, rows)).isEmpty()
    )

    table.append(klines(spark, [{"ts_event": january_micros(1), "symbol": "C"}]))
    table.recover()
    assert stored(table) == [
        ("AAUSDT", january_micros(1), 2.0),
        ("B", january_micros(1), 1.0),
        ("C", january_micros(1), 1.0),
    ]


def test_reads_use_partition_pruning_and_predicate_pushdown(spark, lake, capsys):
    table = lake.table("trades")
    table.append(
        trades(spark, [{"ts_event": january_micros(day)} for day in (1, 2, 3)])
    )
    filtered_df = (
        table.read_between(january_micros(2), january_micros(3))
        .where("symbol = 'AAUSDT'")
        .select("ts_event")
    )
    assert rows_of(filtered_df) == [(january_micros(2),)]
    filtered_df.explain("formatted")
    plan_details = dict(
        line.partition(": ")[::2] for line in capsys.readouterr().out.splitlines()
    )
    assert "2024-01-02" in plan_details["PartitionFilters"]
    assert "EqualTo(symbol,AAUSDT)" in plan_details["PushedFilters"]
    assert "price" not in plan_details["ReadSchema"]


@pytest.mark.parametrize("how", ["named", "listed", "filtered", "in_sql"])
def test_single_symbol_read_prunes_other_buckets(spark, lake, tmp_path, capsys, how):
    table = lake.table("klines")
    table.append(
        klines(
            spark,
            [{"ts_event": january_micros(1), "symbol": f"S{n}"} for n in range(8)],
        )
    )
    stored_df = spark.read.parquet(str(table.location))
    bucket_id = stored_df.where("symbol = 'S1'").first().symbol_bucket
    filtered_df = {
        "named": lambda: table.read(Selection(symbols=["S1"])),
        "listed": lambda: table.read(
            Selection(among=spark.sql("SELECT 'S1' AS symbol"))
        ),
        "filtered": lambda: table.read().where("symbol = 'S1'"),
        "in_sql": lambda: run_sql(
            lake, "SELECT * FROM latest_klines WHERE symbol = 'S1'", NOW
        ),
    }[how]()
    with unreadable(tmp_path, f"lake/klines/*/symbol_bucket=[!{bucket_id}]/*.parquet"):
        assert rows_of(filtered_df, "symbol") == [("S1",)]
    filtered_df.explain("formatted")
    assert (
        "symbol_bucket"
        in capsys.readouterr().out.split("PartitionFilters")[1].splitlines()[0]
    )


def test_multi_symbol_sql_prunes_other_buckets(spark, lake, tmp_path):
    table = lake.table("klines")
    selected_symbols = ["S1", "S2"]
    table.append(
        klines(
            spark,
            [{"ts_event": january_micros(1), "symbol": f"S{n}"} for n in range(20)],
        )
    )
    lake.table("venues").append(
        spark.sql("SELECT 'spot' AS trade_type, 'exch' AS venue")
    )
    stored_rows = spark.read.parquet(str(table.location)).collect()
    bucket_ids = "".join(
        str(row.symbol_bucket) for row in stored_rows if row.symbol in selected_symbols
    )
    sql = "SELECT symbol, venue FROM latest_klines JOIN venues USING (trade_type)"
    with unreadable(tmp_path, f"lake/klines/*/symbol_bucket=[!{bucket_ids}]/*.parquet"):
        assert rows_of(run_sql(lake, sql, NOW, symbols=selected_symbols)) == [
            ("S1", "exch"),
            ("S2", "exch"),
        ]


def test_slice_skips_partitions_between_requested_ones(spark, lake, tmp_path):
    table = lake.table("klines")
    table.append(
        klines(spark, [{"ts_event": january_micros(day)} for day in (1, 2, 3)])
    )
    with unreadable(tmp_path, "lake/klines/ts_date=2024-01-02/*/*.parquet"):
        table.replace(
            klines(
                spark,
                [{"ts_event": january_micros(1)}, {"ts_event": january_micros(3)}],
                close=2,
            ),
            DAY_KEY_COLUMNS,
        )
    assert [close for _, _, close in stored(table)] == [2, 1, 2]


def test_orphaned_files_from_killed_append_are_never_committed(spark, lake, tmp_path):
    table = lake.table("klines")
    table_dir = tmp_path / "lake/klines"
    table.append(klines(spark, [{"ts_event": january_micros(1)}]))
    finished_task_dir = table_dir / "_temporary/0/task_202401010000_0001_m_000000"
    finished_task_dir.mkdir(parents=True)
    (table_dir / "ts_date=2024-01-01").rename(finished_task_dir / "ts_date=2024-01-01")
    table.append(klines(spark, [{"ts_event": january_micros(1)}]))
    assert len(stored(table)) == 1


def test_log_appends_rows_and_keeps_latest_write_of_named_batch(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path), {"number": "bigint"})
    log.append(make_df(spark, log.schema, []))
    assert not list(tmp_path.rglob("*.parquet"))
    for number, batch_name in [(1, None), (1, None), (2, "named"), (3, "named")]:
        log.append(make_df(spark, log.schema, [{"number": number}]), batch_name)
    assert rows_of(log.read()) == [(1,), (1,), (3,)]
