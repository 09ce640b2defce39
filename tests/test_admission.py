import threading
import time

import pytest

from lanewatch.ml.admission import FitTask, default_budget_mb, run_within_budget


class AdmissionRecorder:
    """Creates fake fit tasks and records the memory reservations of all running tasks whenever one starts."""

    def __init__(self):
        self.running = []
        self.at_start = []
        self._lock = threading.Lock()

    def fit(self, memory_mb: int, fails: bool = False) -> FitTask:
        def run() -> None:
            with self._lock:
                self.running.append(memory_mb)
                self.at_start.append(sorted(self.running))
            time.sleep(0.3)
            with self._lock:
                self.running.remove(memory_mb)
            if fails:
                raise RuntimeError("made-up failure")

        return FitTask(memory_mb, run)


def test_small_tasks_share_budget_and_oversized_task_runs_alone(spark):
    recorder = AdmissionRecorder()
    run_within_budget(
        spark, map(recorder.fit, [500, 70, 70, 30, 30, 30, 30]), budget_mb=100
    )
    first_snapshot, *later_snapshots = recorder.at_start
    assert (
        first_snapshot == [500]
        and len(later_snapshots) == 6
        and max(map(sum, later_snapshots)) == 100
    )
    assert default_budget_mb(spark) > 100


def test_failure_stops_scheduling_and_leaves_remaining_tasks_unconsumed(spark):
    recorder = AdmissionRecorder()
    tasks = (recorder.fit(60, fails=i == 1) for i in range(1_000))
    with pytest.raises(RuntimeError, match="made-up failure"):
        run_within_budget(spark, tasks, budget_mb=100)
    assert (len(recorder.at_start), len(list(tasks))) == (2, 997)
