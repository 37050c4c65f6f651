from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.markets import Selection
from marketlake.operators.inventory import build_series_inventory
from marketlake.operators.verification import plan_verification
from marketlake.plans import mirroring
from marketlake.storage.mirror import Mirror
from tests.builders import (
    EARLIER_TIME,
    NOW,
    make_candle_files,
    candle_path,
    make_files_df,
    populate_mirror,
)
from tests.comparing import rows_of

LATER_TIME = EARLIER_TIME + timedelta(microseconds=1)
NOW_EPOCH_SECONDS = int(NOW.timestamp())


def get_zip_outcomes(result_df):
    return dict(rows_of(result_df.where("endswith(path, '.zip')"), "path", "outcome"))


def get_mirror_paths(mirror):
    return {row.path for row in mirror.files().collect()}


def test_download_copies_new_and_changed_files_and_rerun_retries_only_failures(
    spark, mirror, tmp_path
):
    old_path, changed_path, failing_path, new_path = map(candle_path, (1, 7, 8, 9))
    populate_mirror(
        mirror,
        {
            changed_path: "before",
            failing_path: "before",
            f"{failing_path}.{NOW_EPOCH_SECONDS}.verified": "",
        },
    )
    bucket_df = make_files_df(
        spark,
        {old_path: "x", changed_path: "after", failing_path: None, new_path: "x"},
        LATER_TIME,
    )

    first_outcomes = get_zip_outcomes(
        mirroring.download(bucket_df, mirror, NOW, lookback_days=5)
    )
    assert first_outcomes == {
        old_path: "skipped",
        changed_path: "updated",
        failing_path: "failed",
        new_path: "new",
    }
    assert (tmp_path / "mirror" / changed_path).read_text() == "after"
    assert (tmp_path / "mirror" / failing_path).read_text() == "before"
    assert get_mirror_paths(mirror) == {changed_path, failing_path, new_path}

    rerun_outcomes = get_zip_outcomes(
        mirroring.download(bucket_df, mirror, NOW, lookback_days=5)
    )
    assert rerun_outcomes == {
        **dict.fromkeys(first_outcomes, "skipped"),
        failing_path: "failed",
    }


def test_interrupted_download_does_not_refetch_completed_files(
    spark, mirror, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    bucket_df = make_files_df(spark, {candle_path(9): ""})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Mirror, "record", interrupt)
        mirroring.download(bucket_df, mirror, NOW)

    unreachable_df = make_files_df(spark, {candle_path(9): None})
    assert get_zip_outcomes(mirroring.download(unreachable_df, mirror, NOW)) == {
        candle_path(9): "new"
    }


def test_verify_marks_valid_files_and_discards_corrupt_files(mirror, tmp_path):
    valid_path, corrupt_path, orphan_zip, orphan_sidecar = map(
        candle_path, (1, 2, 3, 4)
    )
    # The corrupt content is synthetic.
    contents = (
        make_candle_files(1)
        | make_candle_files(2)
        | {corrupt_path: "damaged", orphan_zip: "x"}
    )
    populate_mirror(
        mirror,
        contents | {f"{orphan_sidecar}.CHECKSUM": "x", f"{valid_path}.5.verified": ""},
    )

    assert get_zip_outcomes(mirroring.verify(mirror, NOW)) == {
        valid_path: "verified",
        corrupt_path: "failed",
        orphan_zip: "orphan_zip",
        orphan_sidecar: "orphan_checksum",
    }
    assert get_mirror_paths(mirror) == {
        *make_candle_files(1),
        f"{valid_path}.{NOW_EPOCH_SECONDS}.verified",
        orphan_zip,
    }
    assert (corrupt_path,) in rows_of(mirror.discarded())

    (tmp_path / "mirror" / valid_path).write_text("a rerun must not read this")
    assert get_zip_outcomes(mirroring.verify(mirror, NOW)) == {
        valid_path: "skipped",
        orphan_zip: "orphan_zip",
    }


def test_corrupt_file_is_redownloaded_unless_keep_failed_is_set(spark, mirror):
    path = candle_path(9)
    bucket_df = make_files_df(spark, make_candle_files(9))
    populate_mirror(mirror, make_candle_files(9) | {path: "damaged"})
    mirroring.verify(mirror, NOW, keep_failed=True)
    assert get_zip_outcomes(
        mirroring.download(bucket_df, mirror, NOW, dry_run=True)
    ) == {path: "skipped"}
    mirroring.verify(mirror, NOW)
    assert get_zip_outcomes(mirroring.download(bucket_df, mirror, NOW)) == {path: "new"}
    assert get_zip_outcomes(mirroring.verify(mirror, NOW)) == {path: "verified"}


@pytest.mark.parametrize(
    "modified, state", [(1000.0, "skipped"), (1000.9, "to_verify")]
)
def test_verification_marker_older_than_file_is_stale(spark, modified, state):
    contents = make_candle_files(1) | {f"{candle_path(1)}.1000.verified": ""}
    inventory_df = build_series_inventory(
        make_files_df(spark, contents, datetime.fromtimestamp(modified, UTC))
    )
    assert rows_of(plan_verification(inventory_df), "state") == [(state,)]


def test_mirror_universe_ignores_other_series_and_dry_run_changes_nothing(
    spark, mirror
):
    other_series_files = {
        candle_path(1, "AABTC"): "x",
        f"{candle_path(1, 'AABTC')}.CHECKSUM": "wrong",
    }
    populate_mirror(mirror, other_series_files)
    bucket_df = make_files_df(
        spark,
        make_candle_files(2)
        | make_candle_files(2, "AABTC")
        | make_candle_files(2, "AUPUSDT"),
    )

    dry_run_df = mirroring.mirror_universe(bucket_df, mirror, NOW, dry_run=True)
    assert rows_of(dry_run_df, "symbol", "downloaded") == [("AAUSDT", 2)]
    assert get_mirror_paths(mirror) == set(other_series_files)

    mirroring.mirror_universe(bucket_df, mirror, NOW)
    assert get_mirror_paths(mirror) == {
        *other_series_files,
        *make_candle_files(2),
        f"{candle_path(2)}.{NOW_EPOCH_SECONDS}.verified",
    }


def test_adopt_registers_existing_files_in_manifest(mirror, tmp_path):
    for path in (candle_path(1), candle_path(1, "BBUSDT"), "data/stray.zip"):
        (tmp_path / "mirror" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "mirror" / path).write_text("abc")
    mirror.adopt()
    selected_df = mirror.files(Selection(symbols=["AAUSDT"]))
    assert rows_of(selected_df, "path", "size") == [(candle_path(1), 3)]


def test_repair_rehashes_changed_zip_and_redownloads_missing_zip(
    spark, mirror, tmp_path
):
    unchanged_path, changed_path, missing_path = map(candle_path, (1, 2, 3))
    contents = make_candle_files(1) | make_candle_files(2) | make_candle_files(3)
    populate_mirror(mirror, contents)
    mirroring.verify(mirror, NOW)
    # Simulate one corrupt file and one missing file.
    (tmp_path / "mirror" / changed_path).write_text("damaged")
    (tmp_path / "mirror" / missing_path).unlink()

    bucket_df = make_files_df(spark, contents)
    dry_run_df = mirroring.repair(bucket_df, mirror, NOW, dry_run=True)
    assert [row[1] for row in rows_of(dry_run_df)] == ["same", "changed", "lost"]
    assert rows_of(mirroring.repair(bucket_df, mirror, NOW)) == [
        (unchanged_path, "same", "same", 0, "skipped", 0),
        (changed_path, "changed", "same", 0, "failed", 2),
        (missing_path, "lost", "same", 1, "verified", 0),
    ]
    assert rows_of(mirror.discarded()) == [
        (changed_path,),
        (f"{changed_path}.CHECKSUM",),
    ]
    assert mirror.adopt().isEmpty()


def test_file_with_null_size_is_downloaded(spark, mirror):
    bucket_df = make_files_df(spark, {candle_path(9): "x"}).withColumn(
        "size", F.lit(None).cast("bigint")
    )
    assert get_zip_outcomes(mirroring.download(bucket_df, mirror, NOW)) == {
        candle_path(9): "new"
    }


def test_manifest_is_read_from_latest_compacted_snapshot(mirror, monkeypatch):
    monkeypatch.setattr("marketlake.storage.logs.BATCHES_PER_COMPACTION", 2)
    for day in range(1, 5):
        populate_mirror(mirror, {candle_path(day): "x"})
    assert get_mirror_paths(mirror) == set(map(candle_path, range(1, 5)))
    assert len(mirror.files().inputFiles()) == 2
