"""Scale shuffle partition counts with input size to limit memory use per task."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from crewtally.sources.files import file_size

#: On-disk input size per task: up to 200,000 tickets, which fill about 150 MB of hash tables.
INPUT_BYTES_PER_TASK = 4 * 2**20
#: Input size per task for lightweight steps that hold only sums or a few rows. Smaller tasks would
#: save little memory there, and a shuffle creates a block for every pair of map and reduce tasks.
INPUT_BYTES_PER_LIGHT_TASK = 16 * 2**20
#: Above this task count, scheduling overhead outweighs the reduction in spill.
MAX_TASKS = 2**15
_FILE_SAMPLE_SIZE = 32


def estimate_input_bytes(*tables: DataFrame) -> float:
    """Return the total size of the tables' input files, sampling them if there are many."""
    files = sorted({file for table in tables for file in table.inputFiles()})
    if not files:
        return 0
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    return len(files) * fmean(
        file_size(tables[0].sparkSession, file) for file in sampled_files
    )


def deal(rows: DataFrame, key: Sequence[str], size: float) -> DataFrame:
    """Repartition ``rows`` by ``key``, sizing the partition count for ``size`` bytes of input.

    Spark sizes partitions by compressed bytes, but rows of small numbers use twenty times that in
    a task that groups them more than once. For small inputs, Spark chooses the partition count.
    """
    num_partitions = min(int(size // INPUT_BYTES_PER_TASK), MAX_TASKS)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)


def is_large_input(spark: SparkSession, size: float) -> bool:
    """Return whether an input of ``size`` bytes needs more than one lightweight task per core."""
    return _count_light_tasks(size) > spark.sparkContext.defaultParallelism


def deal_if_large(rows: DataFrame, key: Sequence[str], size: float) -> DataFrame:
    """Repartition a large input like :func:`deal`, before a lightweight step that shuffles anyway.

    AQE coalesces the session's shuffle partitions but never adds any, so their size grows with the
    input. A small input is returned unchanged, so Spark can still broadcast or pre-aggregate it.
    """
    return (
        rows.repartition(_count_light_tasks(size), *key)
        if is_large_input(rows.sparkSession, size)
        else rows
    )


def _count_light_tasks(size: float) -> int:
    return min(int(size // INPUT_BYTES_PER_LIGHT_TASK), MAX_TASKS)
