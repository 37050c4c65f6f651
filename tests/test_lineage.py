import csv
import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import lineage
from marketlake.session import setting
from marketlake.storage import exports
from tests.builders import EARLIER_TIME, NOW, make_df
from tests.comparing import rows_of

SPECIAL_CHARS_TEXT = ' a,"b"\r\nc\\'


@pytest.fixture
def events(spark):
    rows = [
        {
            "event_time": NOW,
            "metadata": '{"size":1,"Size":[],"source":"x"}',
            "message": SPECIAL_CHARS_TEXT,
        },
        {"event_time": NOW, "metadata": '{"hash": null}', "data_date": "2024-01-01"},
        {
            "event_time": EARLIER_TIME + timedelta(microseconds=7),
            "metadata": "[1]",
            "symbol": "B",
        },
    ]
    sequenced_rows = [{"event_seq": seq, **row} for seq, row in enumerate(rows)]
    defaults = {
        "source": "exch_spot",
        "symbol": "A",
        "event_type": "downloaded",
        "message": "",
    }
    return make_df(spark, schemas.LINEAGE_EVENTS, sequenced_rows, **defaults)


def test_search_ignores_blank_filters_and_uses_inclusive_time_range(events):
    assert lineage.search(events, source="", symbol="A").count() == 2
    assert lineage.search(events, symbol="A", data_date="2024-01-01").count() == 1
    assert lineage.search(events, between=(NOW, NOW)).count() == 2
    assert lineage.search(events, between=(EARLIER_TIME, EARLIER_TIME)).count() == 0


def test_latest_breaks_ties_by_lowest_event_seq(events):
    assert rows_of(lineage.latest(events), "event_seq") == [(0,), (2,)]
    assert rows_of(lineage.latest(events, keys=()), "event_seq") == [(0,)]


def test_event_log_round_trips_regardless_of_batching(events, lake):
    for predicate in ("event_seq < 1", "event_seq >= 1", "false"):
        lake.log_events(events.where(predicate), NOW)
    assert rows_of(lake.events()) == rows_of(events.fillna({"data_date": ""}))


def test_csv_export_writes_header_per_file_and_preserves_special_characters(
    events, tmp_path
):
    columns = exports.export_lineage(
        events.repartition(3), str(tmp_path / "out"), "csv"
    )
    assert columns[6:] == ["Size", "hash", "size"]
    records = []
    for file in tmp_path.glob("out/part-*"):
        with file.open(newline="") as stream:
            records += csv.DictReader(stream)
    assert len(records) == 3
    (first,) = [record for record in records if record["size"]]
    assert (first["message"], first["Size"], first["source"]) == (
        SPECIAL_CHARS_TEXT,
        "[]",
        "exch_spot",
    )


def read_part_files(output_dir):
    return "".join(file.read_text() for file in sorted(output_dir.glob("part-*")))


def test_json_export_writes_single_ordered_array_across_part_files(
    spark, events, tmp_path
):
    replicated_df = events.crossJoin(spark.range(50)).withColumn(
        "event_seq", -F.col("id")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        exports.export_lineage(
            replicated_df.withColumn("message", F.col("id")),
            str(tmp_path / "a"),
            "json",
        )
    assert len(list(tmp_path.glob("a/part-*"))) > 1
    messages = [
        event["message"] for event in json.loads(read_part_files(tmp_path / "a"))
    ]
    assert messages == sorted([*range(50)] * 3, reverse=True)
    exports.export_lineage(events.limit(0), str(tmp_path / "none"), "json")
    assert read_part_files(tmp_path / "none") == "[]\n"


def test_json_and_jsonl_exports_nest_metadata(events, tmp_path):
    for file_format in ("json", "jsonl"):
        exports.export_lineage(events, str(tmp_path / file_format), file_format)
    json_records = json.loads(read_part_files(tmp_path / "json"))
    jsonl_lines = read_part_files(tmp_path / "jsonl").splitlines()
    assert sorted(map(json.loads, jsonl_lines), key=str) == sorted(
        json_records, key=str
    )
    expected_metadata = [{"size": 1, "Size": [], "source": "x"}, {"hash": None}, {}]
    assert [event["metadata"] for event in json_records] == expected_metadata


def test_export_rejects_unsupported_format(events, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        exports.export_lineage(events, str(tmp_path), "xml")
