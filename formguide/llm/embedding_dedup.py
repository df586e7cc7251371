"""Find near-duplicate vectors with a subspace pigeonhole join; see ``subspaces`` for why no pair is missed.

Exact duplicates are collapsed first. For each block of dimensions, the remaining vectors are range-joined on a
grid, and skewed cells are split into tiles of bounded size. Each tile verifies its candidates by exact cosine
similarity and returns per-vector link counts and a spanning forest instead of the pairs. Links within a dense
cluster of near-identical vectors are derived from its size (see ``bunches``), so its members are compared only
with vectors outside the cluster.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from formguide.llm.bunches import NO_CLUSTER, find_dense_clusters, to_unit_matrix
from formguide.llm.components import connected_components, with_components
from formguide.llm.subspaces import Subspaces
from formguide.llm.workers import Batches, map_batches, lengths_to_offsets
from formguide.operators.joins import broadcast_if_small, join_lookup
from formguide.runtime import materialize, materialize_with_metrics

_SHARD_VALUES = 2**21


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    *,
    block_size: int = 8,
    cell_rows: int = 8_192,
) -> DataFrame:
    """Group near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``.
    ``component_id`` is the smallest ID in the connected component. Vectors that are null, empty, all zero or
    contain a null or non-finite value have no links, and vectors of different lengths are never linked.

    Duplicate rows count as separate copies, rows with a null ``vec_id`` are dropped, and other columns are
    ignored. Empty input produces an empty result. ``block_size`` and ``cell_rows`` affect only performance.
    """
    valid_vector = when(_is_finite_nonzero(col("embedding")), col("embedding"))
    rows = vectors.select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    ).dropna(subset="vec_id")
    vector_counts = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    distinct_vectors, metrics = materialize_with_metrics(
        vector_counts, vectors=count("*"), longest=F.max(size("vector"))
    )
    grid_bits = (max(metrics["vectors"] - 1, 0) // cell_rows).bit_length()
    geometry = partial(
        Subspaces, min_cosine=min_cosine, block_size=block_size, grid_bits=grid_bits
    )
    clusters = vectors.sparkSession.sparkContext.broadcast(
        find_dense_clusters(distinct_vectors, min_cosine, metrics["longest"] or 0)
    )
    assignments = _assign_cells(distinct_vectors, geometry, clusters)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(geometry, tile)

    tiles = _tiles(assignments).groupBy("dimensions", "block", "cell", "low", "high")
    tile_links = materialize(
        tiles.applyInArrow(find_tile_links, "id long, root long, n_links long")
    )
    all_links = tile_links.unionByName(_known_links(assignments))
    link_counts = all_links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = materialize(
        with_components(
            link_counts, connected_components(all_links.select("id", "root"))
        )
    )

    linked_vectors = distinct_vectors.join(components, "id").select(
        "vector", "n_links", "component"
    )
    component_id = coalesce("component", "vec_id")
    return join_lookup(rows, linked_vectors, ["vector"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _assign_cells(
    distinct_vectors: DataFrame,
    geometry: Callable[[int], Subspaces],
    bunches: Broadcast,
) -> DataFrame:
    """Add each vector's ``dimensions``, dense cluster ID (``bunch``) and grid cell assignments (``places``)."""
    new_columns = {
        "bunch": "int",
        "places": "array<struct<block: int, cell: long, resident: boolean>>",
    }
    schema = distinct_vectors.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in new_columns.items()}
    ).schema
    assignments = materialize(
        map_batches(distinct_vectors, partial(_place, geometry, bunches), schema)
    )
    return assignments.withColumn("dimensions", size("vector"))


def _known_links(placed: DataFrame) -> DataFrame:
    """Count links that need no comparison: within a vector's dense cluster, or else among its exact duplicates."""
    cluster_keys = ["dimensions", "bunch"]
    members = placed.filter(col("bunch") != NO_CLUSTER)
    cluster_sizes = members.groupBy(cluster_keys).agg(
        F.min("id").alias("root"), F.sum("copies").alias("members")
    )
    link_counts = placed.join(broadcast(cluster_sizes), cluster_keys, "left").select(
        "id",
        coalesce("root", "id").alias("root"),
        (coalesce("members", "copies") - 1).alias("n_links"),
    )
    return link_counts.filter(col("n_links") > 0)


def _tiles(placed: DataFrame) -> DataFrame:
    """Replicate each vector to every tile (shard pair) that includes its shard, in each of its assigned cells.

    In a skewed cell, the largest dense cluster gets dedicated shards, which are paired with the remaining shards
    but not with each other.
    """
    members = placed.select(
        "id", "copies", "vector", "dimensions", "bunch", inline("places")
    )
    cell_keys = ["dimensions", "block", "cell"]
    cluster_id = col("bunch")
    sizes = members.groupBy(*cell_keys, cluster_id).agg(
        F.sum("dimensions").alias("size")
    )
    cluster_size = when(cluster_id != NO_CLUSTER, col("size"))
    total_size = F.sum("size")
    main_cluster_size = coalesce(F.max(cluster_size), lit(0))
    shard_plans = sizes.groupBy(cell_keys).agg(
        (total_size > _SHARD_VALUES).alias("is_crowded"),
        max_by(cluster_id, cluster_size).alias("main"),
        ceil(main_cluster_size / _SHARD_VALUES).alias("main_shards"),
        ceil((total_size - main_cluster_size) / _SHARD_VALUES).alias("other_shards"),
    )
    skewed_cells = broadcast_if_small(
        materialize(shard_plans.filter("is_crowded").drop("is_crowded"))
    )

    in_main_cluster = cluster_id == col("main")
    main_shards = col("main_shards")
    other_shards = col("other_shards")
    id_hash = xxhash64("id")
    shard = when(in_main_cluster, other_shards + pmod(id_hash, main_shards)).otherwise(
        pmod(id_hash, other_shards)
    )
    n_paired_shards = when(in_main_cluster, other_shards).otherwise(
        other_shards + main_shards
    )
    return (
        members.join(skewed_cells, cell_keys, "left")
        .fillna({"main_shards": 0, "other_shards": 1})
        .filter(other_shards > 0)
        .select(
            *members.columns,
            shard.alias("shard"),
            explode(sequence(lit(0), n_paired_shards - 1)).alias("met"),
        )
        .withColumns({"low": least("shard", "met"), "high": greatest("shard", "met")})
        .drop("met")
    )


def _place(
    geometry: Callable[[int], Subspaces], bunches: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimensions in lengths.unique().to_pylist():
            rows, subspaces = batch.filter(pc.equal(lengths, dimensions)), geometry(
                dimensions
            )
            unit_vectors = to_unit_matrix(rows["vector"])
            codes = subspaces.codes(unit_vectors)
            block_cells = [subspaces.cells(codes, block) for block in subspaces.blocks]
            block = np.repeat(
                np.arange(len(block_cells), dtype=np.int32),
                [len(row_idx) for row_idx, _, _ in block_cells],
            )
            row_idx, cell_ids, is_home_cell = map(np.concatenate, zip(*block_cells))
            cells = pa.StructArray.from_arrays(
                [block, cell_ids, is_home_cell], ["block", "cell", "resident"]
            )
            row_cells = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_idx)),
                cells.take(np.argsort(row_idx, kind="stable")),
            )
            yield rows.append_column(
                "bunch", pa.array(bunches.value.of(unit_vectors))
            ).append_column("places", row_cells)


def _find_links_in_tile(
    geometry: Callable[[int], Subspaces], tile: pa.Table
) -> pa.Table:
    """Return the link count and spanning forest root of each linked vector in a tile.

    Vectors in their home cell (``resident``) are compared in chunks with each other and with the vectors
    replicated from neighboring cells.
    """
    ids, copies, shard_ids, cluster_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "shard", "bunch")
    )
    subspaces = geometry(tile["dimensions"][0].as_py())
    block_idx = tile["block"][0].as_py()
    unit_vectors = to_unit_matrix(tile["vector"])
    codes = subspaces.codes(unit_vectors)
    is_home_cell = tile["resident"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()

    for chunk, candidates in subspaces.sweep(
        codes, is_home_cell, subspaces.blocks[block_idx]
    ):
        links = (chunk[:, None] < candidates) | ~is_home_cell[candidates]
        links &= (cluster_ids[chunk, None] != cluster_ids[candidates]) | (
            cluster_ids[candidates] == NO_CLUSTER
        )
        if tile["low"][0] != tile["high"][0]:
            links &= shard_ids[chunk, None] != shard_ids[candidates]
        is_candidate = links.any(axis=0)
        links = links[:, is_candidate]
        candidates = candidates[is_candidate]
        links &= subspaces.are_close(
            codes[chunk], codes[candidates], subspaces.blocks[block_idx]
        )
        links &= (
            unit_vectors[chunk] @ unit_vectors[candidates].T >= subspaces.min_cosine
        )
        for earlier_block in subspaces.blocks[:block_idx]:
            if links.any():
                links &= ~subspaces.are_close(
                    codes[chunk], codes[candidates], earlier_block
                )
        for i in np.flatnonzero(links.any(axis=1)):
            row_idx = chunk[i]
            neighbors = candidates[links[i]]
            link_counts[row_idx] += copies[neighbors].sum()
            link_counts[neighbors] += copies[row_idx]
            roots_to_merge = np.append(roots[neighbors], roots[row_idx])
            if roots_to_merge.min() != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"id": ids, "root": roots, "n_links": link_counts}).filter(
        link_counts > 0
    )
