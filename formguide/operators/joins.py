"""Many-to-one joins that broadcast a lookup if its measured size allows, and salt hot keys otherwise."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from formguide.runtime import materialize_with_metrics
from formguide.settings import BROADCAST_BYTES, parallelism, get_task_count

_BYTES_PER_FIELD = 8

# Hot keys are detected from a sample. Sampling affects only partitioning; every row is still joined.
_PROBE_SHARE = 0.01
_MIN_ROWS_PER_SALT = 5_000
_SALTS_PER_TASK = 4

SALT = "_salt"


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` has only atomic columns and its size, including strings, fits the broadcast threshold."""
    row_bytes = lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            return False
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Larger tables use a shuffle join."""
    return broadcast(df) if is_small(df) else df


def text_join_condition(left: Column, right: Column) -> Column:
    """Build an exact string join condition keyed on a hash, which Spark probes several times faster than a string.

    The strings are compared with ``between``, because ``==`` would make them part of the join key again.
    """
    return (xxhash64(left) == xxhash64(right)) & left.between(right, right)


def spread(
    rows: DataFrame, count: int, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated row ``count``.

    Spark sizes tasks by compressed bytes, and rows of small numbers take many times that in memory.
    ``in_ranges`` selects range partitioning, which costs an extra pass over ``rows`` to find the boundaries.
    """
    num_partitions = get_task_count(rows.sparkSession, count)
    if in_ranges:
        return (
            rows.repartitionByRange(num_partitions, *keys)
            if num_partitions
            else rows.repartitionByRange(*keys)
        )
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


class HotKeys:
    """Detect skewed keys that have too many rows for one task, and assign each a number of salts.

    A key is hot if it exceeds a fixed fraction of the average rows per task. This limits hot keys to a few
    per task regardless of table size, so their hashes are always small enough to broadcast.
    ``found`` indicates whether there are any, and ``table_rows`` is the table's estimated row count.

    To avoid rescanning a table, pass existing per-key counts as ``rows`` and the count column's name as ``counted``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counted: str | None = None
    ):
        self._hash = xxhash64(
            *[col(key).cast(rows.schema[key].dataType) for key in keys]
        )
        key_hash = self._hash.alias("_hot_key")
        sample_fraction = 1 if counted else _PROBE_SHARE
        if counted:
            counts = rows.groupBy(key_hash).agg(F.sum(counted).alias("count"))
        else:
            counts = (
                rows.select(*keys)
                .sample(sample_fraction, seed=0)
                .groupBy(key_hash)
                .count()
            )
        counts, metrics = materialize_with_metrics(
            counts, rows=F.sum("count"), most=F.max("count")
        )
        balanced_size = (metrics["rows"] or 0) / (
            _SALTS_PER_TASK * parallelism(rows.sparkSession)
        )
        rows_per_salt = max(balanced_size, sample_fraction * _MIN_ROWS_PER_SALT)
        num_salts = ceil(col("count") / rows_per_salt).cast("int")
        self._table = broadcast(
            counts.select("_hot_key", num_salts.alias("_salts")).filter(
                col("_salts") > 1
            )
        )
        self.found = (metrics["most"] or 0) > rows_per_salt
        self.table_rows = round((metrics["rows"] or 0) / sample_fraction)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and all remaining rows."""
        is_hot = self._hash == col("_hot_key")
        return rows.join(self._table, is_hot, "semi"), rows.join(
            self._table, is_hot, "anti"
        )

    def condense(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate only the hot-key rows with ``aggregate``, so that ``spread`` creates no oversized partition."""
        if not self.found:
            return rows
        hot_df, regular_df = self.split(rows)
        aggregated = aggregate(hot_df)
        return aggregated.unionByName(regular_df.select(aggregated.columns))

    def deal(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Add ``SALT``: the integer ``salt_source`` modulo the salt count for hot keys, and 0 for other keys."""
        return self._salted(
            rows, lambda num_salts: pmod(salt_source, num_salts).cast("int")
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``SALT`` value of its key."""
        return self._salted(
            lookup, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        joined = rows.join(self._table, self._hash == col("_hot_key"), "left")
        return joined.withColumn(SALT, salt_fn(coalesce("_salts", lit(1)))).drop(
            "_hot_key", "_salts"
        )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` many-to-one to ``lookup``, using a ``left``, ``inner``, ``semi`` or ``anti`` join.

    A small lookup is broadcast. Otherwise hot keys, including null, are salted across several tasks, and only
    those keys' lookup rows are replicated. Each task builds a hash table from its bounded lookup partition and
    streams the facts. Both inputs are read more than once, so materialize any that is expensive to compute.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    if is_small(lookup):
        return _join_broadcast(facts, broadcast(lookup), keys, how)

    # Salt by input partition ID, which can separate even exact duplicates and is stable across task retries.
    hot = HotKeys(facts, keys)
    count = max(hot.table_rows, lookup.count())
    join_keys = [*keys, SALT]
    salted = spread(hot.deal(facts, spark_partition_id()), count, *join_keys)
    return salted.join(
        spread(hot.repeat(lookup), count, *join_keys).hint("shuffle_hash"),
        join_keys,
        how,
    ).drop(SALT)


def _join_broadcast(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key, *other_keys = keys
    if other_keys or facts.schema[key].dataType != StringType():
        return facts.join(lookup, list(keys), how)
    joined = facts.join(
        lookup.withColumnRenamed(key, "_key"),
        text_join_condition(col(key), col("_key")),
        how,
    )
    return joined.select(key, *joined.drop(key, "_key").columns)
