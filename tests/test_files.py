import hashlib
import io
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlake.sources import files, web
from marketlake.sources.data_files import inspect_files, read_rows
from marketlake.sources.folders import Folder
from tests.builders import make_files_df, make_zip
from tests.comparing import rows_of


def test_maps_zip_columns_by_position_and_csv_columns_by_name(spark):
    contents = {
        "plain.zip": make_zip("\r\n1,x,surplus\r\n\n2\n"),
        "headed.zip": make_zip("second,first\n3,y"),
        "turned.csv": 'second,other,first\n"z",0,4\n',
        "header_only.csv": "first,second\n",
        "no_member.zip": make_zip("5,w\n", name="notes.txt"),
    }
    df = read_rows(
        make_files_df(spark, contents), ["first", "second"], ["first", "second"]
    )
    assert rows_of(df, "first", "second") == [
        ("1", "x"),
        ("3", "y"),
        ("4", '"z"'),
        ("2", None),
    ]


def test_corrupt_file_reports_error_and_yields_no_rows(spark):
    csv_bytes = b"1,2\n" * 600_000
    # The corruption is synthetic and located past the first block read.
    contents = {
        "whole.zip": make_zip("1,2\n"),
        "cut.zip": make_zip(csv_bytes)[:-30],
        "bad_crc.zip": make_zip(
            csv_bytes + b"7,7\n", method=zipfile.ZIP_STORED
        ).replace(b"7,7", b"8,8"),
        "not_utf8.csv": csv_bytes + b"\xff\n",
    }
    inspected_df = inspect_files(make_files_df(spark, contents))
    assert rows_of(inspected_df.where("error IS NULL"), "path", "row_count") == [
        ("whole.zip", 1)
    ]
    assert read_rows(make_files_df(spark, contents), ["a"], ["a"]).count() == 1


def test_storage_error_fails_job_instead_of_marking_file_corrupt(spark, tmp_path):
    (tmp_path / "a.zip").mkdir()
    files_df = spark.createDataFrame(
        [("a.zip", tmp_path.as_uri())], "path string, root string"
    )
    with pytest.raises(PySparkException, match="a.zip"):
        inspect_files(files_df).collect()


def test_large_file_is_fully_parsed_across_multiple_partitions(spark):
    row_count = 600_000
    files_df = make_files_df(
        spark, {"large.zip": make_zip("".join(f"{n},é\r\n" for n in range(row_count)))}
    )
    df = read_rows(
        files_df, ["number", "text"], ["number", "text"], large_file_bytes=1000
    )
    totals_df = df.withColumn("task", F.spark_partition_id()).agg(
        F.sum(F.col("number").cast("bigint")),
        F.count_if(F.col("text") == "é"),
        F.count_distinct("task"),
    )
    total, intact_line_count, partition_count = totals_df.first()
    assert (total, intact_line_count) == (sum(range(row_count)), row_count)
    assert partition_count > 1


def test_copy_and_list_preserve_paths_sizes_and_digests(spark, tmp_path):
    contents = {
        "data/top.zip": b"1",
        "data/futures/um/daily/klines/沅 %41#/1h/_filled/deep.csv.gz": b"22",
        "data/spot/daily/trades/A/empty.verified": b"",
        "data/spot/.hidden": b"333",
        "data/../escaped": b"4444",
    }
    root = (tmp_path / "a b").as_uri()
    assert (
        rows_of(files.copy_files(make_files_df(spark, contents), root), "error")
        == [(None,)] * 5
    )
    digests_df = files.with_digests(files.list_files(spark, root))
    expected = [
        (path, len(c), hashlib.sha256(c).hexdigest()) for path, c in contents.items()
    ]
    assert rows_of(digests_df, "path", "size", "digest") == sorted(expected)


def test_folder_prevents_path_traversal(tmp_path):
    folder = Folder((tmp_path / "inside").as_uri())
    with folder.create("../outside") as stream:
        stream.write(b"kept in")
    assert [child.name for child in tmp_path.iterdir()] == ["inside"]
    assert folder.open("../outside").read() == b"kept in"


def test_truncated_copy_fails_and_preserves_existing_file(spark, tmp_path):
    for name, content in {"source": b"cut", "target": b"old"}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.zip").write_bytes(content)
    files_df = make_files_df(spark, {"a.zip": b"the full content"}).drop("content")
    source_df = files_df.withColumn("root", F.lit((tmp_path / "source").as_uri()))
    result_df = files.copy_files(source_df, (tmp_path / "target").as_uri())
    assert rows_of(result_df, "error") == [("received 3 of 16 bytes",)]
    assert [file.read_bytes() for file in (tmp_path / "target").iterdir()] == [b"old"]


@pytest.mark.parametrize("failures, arrives", [(2, True), (3, False)])
def test_copy_is_attempted_up_to_three_times(tmp_path, failures, arrives):
    payloads = iter([b"c"] * failures + [b"complete"])
    row = {"root": "anywhere", "size": len(b"complete")}
    file = files.File("a.zip", row, lambda: io.BytesIO(next(payloads)))
    error = files.copy_file(file, Folder(tmp_path.as_uri()))
    assert (error is None) == (tmp_path / "a.zip").exists() == arrives


@pytest.mark.parametrize(
    "statuses, final", [([None, 429, 200], 200), ([404], 404), ([503, 503, 503], 503)]
)
def test_retries_only_transient_errors(statuses, final):
    status_iter = iter(statuses)
    get = web.with_retries(
        lambda url, query: (next(status_iter), ""), attempts=3, first_pause=0
    )
    assert get("https://example.invalid", {}) == (final, "")
    assert list(status_iter) == []


def test_urls_are_percent_encoded_and_failed_requests_do_not_raise(tmp_path):
    (tmp_path / "沅 #1").write_text("body")
    assert web.WebFolder(tmp_path.as_uri()).open("沅 #1").read() == b"body"
    assert web.get_once((tmp_path / "沅 #1").as_uri(), {})[1] == "body"
    assert web.get_once((tmp_path / "absent").as_uri(), {}) == (None, None)
