"""Size thresholds for selecting execution strategies. They do not affect results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden per session, for example with ``--conf``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = IntSetting("spark.formguide.broadcastBytes", 32 * 1024 * 1024)

# Minimum rows per chunk when splitting a long series.
MIN_CHUNK_ROWS = IntSetting("spark.formguide.minStretchRows", 2_000)

# Maximum rows of team totals that a single task may rank or fit ratings on.
TASK_ROWS = IntSetting("spark.formguide.taskRows", 250_000)

# Target rows per task when joining, grouping or sorting a large table.
SHUFFLE_ROWS = IntSetting("spark.formguide.shuffleRows", 1_000_000)


def get_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count that bounds the rows per task, or None to defer to Spark for small inputs."""
    min_tasks = math.ceil(row_count / SHUFFLE_ROWS.of(spark))
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else None
    )


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
