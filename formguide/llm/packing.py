"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Each step range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest first.
Assignment then reduces to bracket matching: a gap opens a bracket and a piece closes one, so each piece gets
the most recent unmatched gap, which is the smallest that fits. Pieces competing for a gap are assigned by rank,
and the rest fall back to its successors. Matches are derived from the running bracket depth, which each task
computes for its own range. The gaps are then updated, and unmatched pieces are retried in the next step.

Only per-size counts are collected to the driver, and sizes are bounded by the sequence capacity.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from formguide.llm.tokens import Encoding, document_pieces
from formguide.operators.joins import join_lookup
from formguide.runtime import materialize

# The first steps open only half of the sequences still needed. Mixing empty and partially filled sequences
# keeps gaps of every size available, so more pieces fit exactly.
_GRADUAL_STEPS = 3


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = 2048
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``document_pieces``; see that function for edge cases."""
    return pack_best_fit(document_pieces(docs, encoding, capacity), capacity)


def assemble_sequences(
    docs: DataFrame, plan: DataFrame, encoding: Encoding, capacity: int = 2048
) -> DataFrame:
    """Join token ids to a ``plan`` from ``pack_documents``, so they are shuffled only after packing is final.

    Returns one row per ``sequence_id`` with its unpadded ``input_ids``, the piece boundaries in ``cu_seqlens``,
    and the corresponding ``doc_ids`` and ``pieces``. Duplicate pieces in the plan are each filled, documents not
    in the plan are ignored, and an empty plan returns an empty result. The job fails if a planned piece is missing
    from ``docs`` or its checksum has changed.
    """
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    tokens = (
        document_pieces(docs, encoding, capacity, with_ids=True)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    joined = join_lookup(
        materialize(plan.select(*join_keys, "sequence_id", "offset")), tokens, join_keys
    )
    stale_plan_error = raise_error(
        format_string("Document %s differs from the one that was planned.", "doc_id")
    )
    part = struct(
        "offset", "doc_id", "piece", coalesce("ids", stale_plan_error).alias("ids")
    )
    input_ids = flatten("parts.ids")
    return (
        joined.groupBy("sequence_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .select(
            "sequence_id",
            input_ids.alias("input_ids"),
            array_append(
                col("parts.offset").cast("array<int>"), F.size(input_ids)
            ).alias("cu_seqlens"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.piece").alias("pieces"),
        )
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Pieces are contiguous from offset 0. Ties on length are broken by the other columns, which must be sortable,
    and duplicate rows are each packed. Rows whose length is null or outside 1..capacity get nulls. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(
        pieces.select(
            col("length").cast("long").alias("size"), struct("*").alias("item")
        )
    )
    size = col("size")

    # Pieces that fill a whole sequence skip matching. Negative ids avoid collisions with the other sequences.
    full = rows.filter(size == capacity).select(
        "item", (-1 - monotonically_increasing_id()).alias("sequence_id")
    )
    assignments = [full]
    state = rows.filter(size.between(1, capacity - 1)).withColumn(
        "sequence_id", lit(None).cast("long")
    )
    next_id = 0
    while True:
        piece_counts, gap_counts = _counts_by_size(state, capacity)
        if not piece_counts.any():
            break
        n_needed = _min_sequences_needed(piece_counts, gap_counts, capacity)
        n_new = -(-n_needed // 2) if len(assignments) <= _GRADUAL_STEPS else n_needed
        state = state.unionByName(
            _empty_sequences(rows.sparkSession, next_id, n_new, capacity), True
        )
        next_id += n_new
        matched = materialize(
            _match_successors(_split_gaps(state, int(np.flatnonzero(piece_counts)[-1])))
        )
        assignments.append(matched.select("item", "sequence_id").dropna())
        state = _remaining(matched)

    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("item.length").over(preceding_rows), lit(0))
    packed = reduce(DataFrame.unionByName, assignments).select(
        "item.*", "sequence_id", offset.alias("offset")
    )
    invalid_rows = rows.filter(size.isNull() | ~size.between(1, capacity)).select(
        "item.*"
    )
    return packed.unionByName(invalid_rows, allowMissingColumns=True)


def _counts_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pending pieces and open gaps by size."""
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for size, *counts in (
        state.groupBy("size").agg(F.count("item"), F.count("sequence_id")).collect()
    ):
        piece_counts[size], gap_counts[size] = counts
    return piece_counts, gap_counts


def _min_sequences_needed(
    piece_counts: np.ndarray, gap_counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on new sequences needed, from the volume and count of pieces at or above each size."""

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    sizes = np.arange(capacity + 1)
    piece_sizes = np.flatnonzero(piece_counts)
    volume_bounds = -(-suffix_sum((piece_counts - gap_counts) * sizes) // capacity)
    gap_suffix_sums = suffix_sum(gap_counts)
    free_slots = np.array([gap_suffix_sums[size::size].sum() for size in piece_sizes])
    count_bounds = -(
        -(suffix_sum(piece_counts)[piece_sizes] - free_slots)
        // (capacity // piece_sizes)
    )
    return int(max(0, volume_bounds.max(), count_bounds.max()))


def _empty_sequences(
    spark: SparkSession, first_id: int, count: int, capacity: int
) -> DataFrame:
    ids = spark.range(first_id, first_id + count)
    return ids.select(
        lit(capacity).cast("long").alias("size"), col("id").alias("sequence_id")
    )


def _split_gaps(state: DataFrame, max_size: int) -> DataFrame:
    """Split each gap into as many parts as can each fit the largest pending piece, so small pieces need few steps."""
    size = col("size")
    n_parts = greatest(floor(size / max_size), lit(1)).cast("int")
    sizes = array_append(
        array_repeat(lit(max_size).cast("long"), n_parts - 1),
        size - (n_parts - 1) * max_size,
    )
    return state.withColumn("size", explode(sizes))


def _match_successors(state: DataFrame) -> DataFrame:
    """Return every gap with its assigned piece, if any, plus all unmatched pieces."""
    is_piece = col("item").isNotNull()
    sort_keys = [col("size").desc(), is_piece, col("sequence_id"), col("item")]
    range_sorted = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "part": spark_partition_id(),
        "rank": monotonically_increasing_id(),
    }
    ranked = materialize(
        range_sorted.withColumns({"is_piece": is_piece, **position_cols})
    )
    run_offset = col("rank") - col("first_rank")
    level = col("depth") + when(col("is_piece"), -run_offset).otherwise(run_offset + 1)
    with_level = ranked.join(
        broadcast(_run_depths(ranked)), ["part", "size", "is_piece"]
    ).withColumn("level", level)

    # Each level is crossed at most twice per size, so window partitions do not grow with the input.
    # Gaps and pieces alternate within a level.
    window = Window.partitionBy("level").orderBy("rank")
    paired = with_level.withColumns(
        {"taker": lead("item").over(window), "taken": lag("sequence_id").over(window)}
    )
    return paired.filter(isnull("taken")).select(
        "size", coalesce("item", "taker").alias("item"), "sequence_id"
    )


def _run_depths(ranked: DataFrame) -> DataFrame:
    """Compute the bracket depth before each run of same-size gaps or pieces.

    There are at most two runs per size, plus one per partition.
    """
    runs = ranked.groupBy("part", "size", "is_piece").agg(
        F.min("rank").alias("first_rank"),
        F.sum(when(col("is_piece"), -1).otherwise(1)).alias("change"),
    )
    table = runs.toArrow().sort_by("first_rank")
    deltas = table["change"].to_numpy()
    depths = table.drop_columns("change").append_column(
        "depth", pa.array(np.cumsum(deltas) - deltas)
    )
    return ranked.sparkSession.createDataFrame(depths)


def _remaining(matched: DataFrame) -> DataFrame:
    """Return the unmatched pieces and the remaining gap of each open sequence."""
    in_sequence = col("sequence_id").isNotNull()
    free_space = F.sum(col("size") - coalesce("item.length", lit(0))).alias("size")
    gaps = (
        matched.filter(in_sequence)
        .groupBy("sequence_id")
        .agg(free_space)
        .filter(col("size") > 0)
    )
    return matched.filter(~in_sequence).unionByName(gaps, allowMissingColumns=True)
