"""Ridge regression solvers for two-way additive effects, such as batter and pitcher effects.

Each observation is modelled as ``effect[first] + effect[second]`` and fitted by weighted least squares with
an L2 ``penalty`` on the effects. The input has one row per pairing, with the columns ``first``,
``second``, ``weight`` (the sum of weights) and ``excess`` (the weighted sum of the target
variable). The result has one row per party: ``is_first``, ``party``, ``weight`` and ``effect``.

Both solvers use conjugate gradients with a diagonal preconditioner and never build a dense matrix.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from formguide.runtime import checkpoint_state, materialize_as_parquet
from formguide.settings import SHUFFLE_ROWS, TASK_ROWS

_MAX_STEPS = 1_000
_STEPS_PER_CHECKPOINT = 10

# Approximate number of array-packed pairings that fit in the memory of one row.
_PAIRINGS_PER_ROW = 4


def fit_effects(
    pairings: DataFrame,
    penalty: float,
    keys: Sequence[str] = (),
    tolerance: float = 1e-8,
) -> DataFrame:
    """Fit effects with a distributed solver, treating each group of ``keys`` as an independent problem.

    The parties on each side are hash-partitioned into blocks, and the pairings between two blocks form a tile of
    bounded size. Tiles are cached and never reshuffled. In each iteration, a block sends each of its tiles one array
    of preconditioned residuals and receives one array of partial matrix-vector products. Iteration stops when no
    party's residual per unit of weight exceeds ``tolerance``, so the criterion does not tighten as weights grow.
    """
    spark = pairings.sparkSession
    min_tiles = pairings.count() / (_PAIRINGS_PER_ROW * SHUFFLE_ROWS.of(spark))
    width = max(
        math.ceil(math.sqrt(min_tiles)),
        math.isqrt(spark.sparkContext.defaultParallelism),
    )

    # Nested so that they are serialized by value and executors do not need this package installed.
    def precondition(block: dict) -> np.ndarray:
        return block["residual"] / (block["weight"] + penalty)

    def scatter_residuals(keyed_block: tuple[int, dict]) -> Iterator[tuple[int, dict]]:
        block_id, block = keyed_block
        preconditioned = precondition(block)
        field = "first_guess" if block_id < width else "second_guess"
        return (
            (tile_id, {field: preconditioned[indices]})
            for tile_id, indices in block["places"].items()
        )

    def multiply_tile(keyed_tile: tuple[int, dict]) -> Iterator[tuple[int, dict]]:
        tile_id, tile = keyed_tile
        for block_id, side, other in (
            (tile_id // width, "first", "second"),
            (width + tile_id % width, "second", "first"),
        ):
            yield block_id, {
                tile_id: np.bincount(
                    tile[side], tile["weight"] * tile[f"{other}_guess"][tile[other]]
                )
            }

    def sum_products(block: dict) -> dict:
        product = block["residual"].copy()
        for tile_id, indices in block["places"].items():
            product[indices] += block.pop(tile_id)
        return block | {"product": product}

    def compute_stats(block: dict) -> tuple[float, float, float]:
        preconditioned = precondition(block)
        return (
            (block["residual"] * preconditioned).sum(),
            (block["product"] * preconditioned).sum(),
            np.abs(preconditioned).max(),
        )

    def update_block(beta: float, alpha: float, block: dict) -> dict:
        direction = precondition(block) + beta * block["direction"]
        matvec = block["product"] + beta * block["image"]
        updates = {
            "effect": block["effect"] + alpha * direction,
            "residual": block["residual"] - alpha * matvec,
        }
        return block | {"direction": direction, "image": matvec, **updates}

    def to_rows(keyed_block: tuple[int, dict]) -> Iterator[tuple]:
        block_id, block = keyed_block
        parties = block["parties"].itertuples(index=False)
        for (*key, party), weight, effect in zip(
            parties, block["weight"].tolist(), block["effect"].tolist()
        ):
            yield *key, block_id < width, party, weight, effect

    # Use the Chronopoulos and Gear (1989) variant, which needs only one inner-product reduction per iteration.
    tiles, blocks = _tiles_and_blocks(pairings, keys, width)
    cached = [
        tiles.persist(StorageLevel.MEMORY_AND_DISK),
        blocks.persist(StorageLevel.MEMORY_AND_DISK),
    ]
    try:
        previous_gamma, alpha = math.inf, 1.0
        for iteration in range(1, _MAX_STEPS + 1):
            products = _merge_messages_into_blocks(
                blocks.flatMap(scatter_residuals), tiles
            ).flatMap(multiply_tile)
            blocks = (
                _merge_messages_into_blocks(products, blocks)
                .mapValues(sum_products)
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            cached.append(blocks)
            if iteration % _STEPS_PER_CHECKPOINT == 0:
                checkpoint_state(spark, blocks)
            gammas, deltas, max_residuals = np.reshape(
                blocks.values().map(compute_stats).collect(), (-1, 3)
            ).T
            cached.pop(1).unpersist()
            if max_residuals.max(initial=0.0) <= tolerance:
                return materialize_as_parquet(
                    spark.createDataFrame(
                        blocks.flatMap(to_rows), _result_schema(pairings, keys)
                    )
                )

            gamma = gammas.sum()
            beta, previous_gamma = gamma / previous_gamma, gamma
            alpha = gamma / (deltas.sum() - beta * gamma / alpha)
            blocks = blocks.mapValues(partial(update_block, beta, alpha))
    finally:
        for rdd in cached:
            rdd.unpersist()
    raise RuntimeError(f"The effects did not settle within {_MAX_STEPS} steps.")


def _merge_messages_into_blocks(messages: RDD, targets: RDD) -> RDD:
    """Merge each message into the block or tile with the same key. Only the messages are shuffled."""
    num_partitions = targets.getNumPartitions()
    return targets.union(messages.partitionBy(num_partitions)).reduceByKey(
        or_, num_partitions
    )


def _tiles_and_blocks(
    pairings: DataFrame, keys: Sequence[str], width: int
) -> tuple[RDD, RDD]:
    """Partition pairings into a ``width`` x ``width`` grid and return its tiles and blocks, keyed by ID.

    Row blocks are numbered before column blocks. Each tile indexes its parties from 0, and a block's
    ``places`` entry maps those tile-local indices to indices within the block.
    """

    def factorize(parties: pd.DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
        codes = (
            parties.groupby(list(parties), sort=False, dropna=False)
            .ngroup()
            .to_numpy(np.int32)
        )
        unique_indices = np.empty(codes.max() + 1, np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return codes, parties.iloc[unique_indices].reset_index(drop=True)

    def pack_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            pdf = pa.Table.from_batches(batches).to_pandas(integer_object_nulls=True)
            links = {"weight": pdf["weight"].to_numpy()}
            sides = []
            for side in ("first", "second"):
                links[side], parties = factorize(pdf[[*keys, side]])
                sides.append(
                    (
                        parties,
                        *(
                            np.bincount(links[side], pdf[name])
                            for name in ("weight", "excess")
                        ),
                    )
                )
            packed = {"links": [pickle.dumps(links)], "sides": [pickle.dumps(sides)]}
            yield pa.record_batch({"tile": batches[0]["tile"][:1], **packed})

    def scatter_totals(keyed_tile: tuple[int, tuple]) -> Iterator[tuple[int, dict]]:
        tile_id, (_, sides) = keyed_tile
        return zip(
            (tile_id // width, width + tile_id % width),
            ({tile_id: side} for side in pickle.loads(sides)),
        )

    def init_block(totals_by_tile: dict[int, tuple]) -> dict:
        tile_ids = sorted(totals_by_tile)
        tile_parties, weights, excesses = zip(*map(totals_by_tile.get, tile_ids))
        codes, parties = factorize(pd.concat(tile_parties, ignore_index=True))
        weight, residual = (
            np.bincount(codes, np.concatenate(parts)) for parts in (weights, excesses)
        )
        indices_by_tile = dict(
            zip(
                tile_ids,
                np.split(codes, np.cumsum([len(part) for part in tile_parties])),
            )
        )
        initial_state = dict.fromkeys(
            ("effect", "direction", "image"), np.zeros(len(parties))
        )
        return {
            "parties": parties,
            "places": indices_by_tile,
            "weight": weight,
            "residual": residual,
            **initial_state,
        }

    row, column = (
        pmod(xxhash64(*keys, side), lit(width)) for side in ("first", "second")
    )
    value_columns = [
        coalesce(col(name).cast("double"), lit(0.0)).alias(name)
        for name in ("weight", "excess")
    ]
    tiled = pairings.select(
        *keys,
        "first",
        "second",
        *value_columns,
        (row * width + column).cast("int").alias("tile"),
    )
    packed = tiled.repartitionById(width**2, "tile").mapInArrow(
        pack_tile, "tile int, links binary, sides binary"
    )
    partitioned = packed.rdd.map(
        lambda record: (record.tile, (record.links, record.sides))
    ).partitionBy(width**2)
    tiles = partitioned.mapValues(lambda parts: pickle.loads(parts[0]))
    return tiles, partitioned.flatMap(scatter_totals).reduceByKey(
        or_, 2 * width
    ).mapValues(init_block)


def fit_effects_per_group(
    pairings: DataFrame, penalty: float, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Fit each group within a single task, falling back to ``fit_effects`` if any group exceeds ``TASK_ROWS``."""
    max_group_size = pairings.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size > TASK_ROWS.of(pairings.sparkSession):
        return fit_effects(pairings, penalty, keys, tolerance)

    # Nested so that it is serialized by value and executors do not need this package installed.
    def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first_codes, first_parties = pd.factorize(group["first"], sort=True)
        second_codes, second_parties = pd.factorize(group["second"], sort=True)
        second_codes = second_codes + len(first_parties)
        party = np.concatenate([first_codes, second_codes])
        opponent = np.concatenate([second_codes, first_codes])
        weight, excess = (
            np.tile(group[name].to_numpy(float), 2) for name in ("weight", "excess")
        )

        total_weight = np.bincount(party, weight)
        residual = np.bincount(party, excess)
        diagonal = total_weight + penalty
        effect = np.zeros_like(residual)
        direction = residual / diagonal
        for _ in range(_MAX_STEPS):
            if np.abs(residual).max() <= tolerance * penalty:
                break
            gamma = residual @ (residual / diagonal)
            matvec = diagonal * direction + np.bincount(
                party, weight * direction[opponent]
            )
            alpha = gamma / (direction @ matvec)
            effect = effect + alpha * direction
            residual = residual - alpha * matvec
            direction = (
                residual / diagonal
                + direction * (residual @ (residual / diagonal)) / gamma
            )
        else:
            raise RuntimeError(
                f"The effects of {key} did not settle within {_MAX_STEPS} steps."
            )

        solution = {
            "is_first": np.arange(len(effect)) < len(first_parties),
            "party": first_parties.append(second_parties),
            "weight": total_weight,
            "effect": effect,
        }
        return pd.DataFrame(dict(zip(keys, key)) | solution)

    return pairings.groupBy(*keys).applyInPandas(
        fit_group, _result_schema(pairings, keys)
    )


def _result_schema(pairings: DataFrame, keys: Sequence[str]) -> StructType:
    party = lit(True).alias("is_first"), coalesce("first", "second").alias("party")
    return pairings.select(
        *keys, *party, lit(0.0).alias("weight"), lit(0.0).alias("effect")
    ).schema.toNullable()
