"""Admission control for concurrent MLlib fits, so the driver that holds their trees does not run out of memory."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A fit alternates between a single Spark task and driver-side work, so oversubscribe the cores to keep them busy.
MAX_FITS_PER_CORE = 2


class FitTask(NamedTuple):
    """A fit to run and its estimated driver memory usage."""

    megabytes: float
    run: Callable[[], object]


def default_budget_mb(spark: SparkSession) -> int:
    """Return half of the driver's maximum heap size, in MB."""
    return spark.sparkContext._jvm.Runtime.getRuntime().maxMemory() // 2**21


def run_within_budget(
    spark: SparkSession, tasks: Iterable[FitTask], budget_mb: float | None = None
) -> None:
    """Run fit tasks concurrently, submitting each in order as soon as the memory budget allows.

    A task that exceeds the whole budget runs alone. ``tasks`` is consumed lazily, so it can be arbitrarily long. No
    further tasks are submitted once a failure is detected.
    """
    budget_mb = budget_mb or default_budget_mb(spark)
    max_workers = MAX_FITS_PER_CORE * spark.sparkContext.defaultParallelism
    running: dict[Future, float] = {}

    def wait_for_any() -> None:
        for future in wait(running, return_when=FIRST_COMPLETED).done:
            del running[future]
            future.result()

    with ThreadPoolExecutor(max_workers) as pool:
        for task in tasks:
            while running and (
                len(running) == max_workers
                or sum(running.values()) + task.megabytes > budget_mb
            ):
                wait_for_any()
            running[pool.submit(inheritable_thread_target(spark)(task.run))] = (
                task.megabytes
            )
        while running:
            wait_for_any()
