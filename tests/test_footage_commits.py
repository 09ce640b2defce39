"""Check that stage 1 reads and decodes each frame once, and that a resumed run repeats only unfinished work."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewatch.plans import footage
from lanewatch.plans.footage import detect_objects, extract_tracks
from lanewatch.vision.detectors import Perception
from lanewatch.vision.images import decode_pgm
from tests.support import assert_same_rows, read_csv_records, run_sql

NUM_FILES = 4
VALID_FRAME_FILTER = "fps > 0 AND frame_width > 0 AND frame_idx BETWEEN 1 AND frame_count AND image IS NOT NULL"


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted mid-run."""


@pytest.fixture
def inputs(small_dir, folder):
    """Write the deduplicated sample frames round-robin so each video spans all files, and return the input paths."""
    frames = run_sql(small_dir, "SELECT DISTINCT * FROM frames ORDER BY ALL")
    Path(folder, "mixed frames").mkdir()
    for file_idx in range(NUM_FILES):
        pq.write_table(
            frames[file_idx::NUM_FILES],
            f"{folder}/mixed frames/[{file_idx}] 100%.parquet",
        )
    return f"{folder}/mixed frames", f"{small_dir}/videos.parquet"


def spy_on_step(monkeypatch, step_name: str, summarize_call, stop_at: int) -> list:
    """Patch a job step to record truthy call summaries and raise on recorded call ``stop_at`` (0 never raises)."""
    calls = []
    original_step = getattr(footage, step_name)

    def spy(*arguments):
        if summary := summarize_call(*arguments):
            calls.append(summary)
            if len(calls) == stop_at:
                raise SimulatedInterruption
        return original_step(*arguments)

    monkeypatch.setattr(footage, step_name, spy)
    return calls


def opened_files(*arguments) -> int:
    """Return the number of files read when scanning the DataFrame passed as the last argument."""
    scan_df = arguments[-1].select("frame_idx")
    metrics = (
        scan_df.collect()
        and scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
    )
    return metrics and metrics.apply("numFiles").value()


def test_reads_each_file_and_decodes_each_frame_once_despite_interruption(
    spark, small_dir, folder, inputs, monkeypatch
):
    decode_counter = spark.sparkContext.accumulator(0)

    def decode(image: bytes):
        decode_counter.add(1)
        return decode_pgm(image)

    expected_df = detect_objects(spark, *inputs, f"{folder}/at once")
    files_per_commit = spy_on_step(monkeypatch, "_findings", opened_files, stop_at=3)
    run = partial(
        detect_objects,
        spark,
        *inputs,
        f"{folder}/out",
        Perception(decode=decode),
        bytes_per_commit=1,
    )
    with pytest.raises(SimulatedInterruption):
        run()
    assert_same_rows(run(), expected_df, tolerance=0)
    assert files_per_commit == [1] * (NUM_FILES + 1)
    valid_frames_sql = f"SELECT DISTINCT video_path, frame_idx FROM frames JOIN videos USING (video_path) WHERE {VALID_FRAME_FILTER}"
    assert decode_counter.value == run_sql(small_dir, valid_frames_sql).num_rows
    for report in ("unreadable_frames", "unreadable_videos"):
        assert_same_rows(
            *(
                read_csv_records(Path(folder, output, report))
                for output in ("out", "at once")
            )
        )


def test_resume_reprocesses_files_changed_since_interruption(
    spark, folder, inputs, monkeypatch
):
    spy_on_step(monkeypatch, "unreadable_frames", lambda _: True, stop_at=1)
    run = partial(detect_objects, spark, *inputs, f"{folder}/out", bytes_per_commit=1)
    with pytest.raises(SimulatedInterruption):
        run()
    truncated_file, deleted_file, *_ = Path(inputs[0]).iterdir()
    pq.write_table(pq.read_table(truncated_file)[:20], truncated_file)
    deleted_file.unlink()
    expected_df = detect_objects(spark, *inputs, f"{folder}/at once")
    files_per_commit = spy_on_step(monkeypatch, "_findings", opened_files, stop_at=0)
    assert_same_rows(run(), expected_df, tolerance=0)
    assert files_per_commit == [1]


def test_resumed_tracking_reprocesses_only_unfinished_videos(
    spark, sample_dir, folder, monkeypatch
):
    inputs = f"{sample_dir}/frames.parquet", f"{sample_dir}/videos.parquet"
    expected_df = extract_tracks(spark, *inputs, f"{folder}/at once")
    total_bytes = sum(
        file.stat().st_size
        for file in Path(folder, "at once", "detections").glob("part-*")
    )
    files_per_commit = spy_on_step(monkeypatch, "_findings", opened_files, stop_at=0)
    video_batches = spy_on_step(
        monkeypatch,
        "associate_tracks",
        lambda df, _: set(df.select("video_path").collect()),
        2,
    )
    spy_on_step(monkeypatch, "write_by_camera", lambda *_: True, stop_at=1)
    run = partial(
        extract_tracks,
        spark,
        *inputs,
        f"{folder}/out",
        bytes_per_commit=total_bytes // 3 + 1,
    )
    for _ in range(2):
        with pytest.raises(SimulatedInterruption):
            run()
    assert_same_rows(run(), expected_df, tolerance=0)
    first, interrupted, retried, last = video_batches
    assert (
        files_per_commit == [1]
        and interrupted == retried
        and not first & retried
        and not last & (first | retried)
    )
    detect_objects(spark, *inputs, f"{folder}/out", class_ids=footage.VEHICLE_CLASSES)
    assert files_per_commit == [1, 1]


def test_empty_frames_directory_yields_no_tracks(spark, small_dir, tmp_path):
    (tmp_path / "frames").mkdir()
    assert (
        extract_tracks(
            spark,
            f"{tmp_path}/frames",
            f"{small_dir}/videos.parquet",
            f"{tmp_path}/out",
        ).count()
        == 0
    )
