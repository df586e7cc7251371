"""Find near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with the smallest ids that share its exact chunks. This takes linear
   work, and merges even a very large group of near duplicates into one connected component.
3. Every chunk is indexed under each combination of allowed mismatch positions, so by the pigeonhole principle
   all pairs within the distance threshold share a bucket. Only pairs from different components are compared,
   in tiles of bounded size, and no bucket is capped.

The distance threshold is loose, so each tile first prunes pairs that are provably below the similarity threshold.
Every edge is then verified against the two full shingle sets.
"""

from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from formguide.llm.components import connected_components, with_components
from formguide.llm.expressions import text_or_empty
from formguide.llm.minhash import MinHash, parity_bitmaps, symbol_distances
from formguide.llm.workers import (
    Batches,
    split_by_weight,
    expand_runs,
    map_batches,
    text_slices,
    rebatch_by_key,
)
from formguide.operators.joins import broadcast_if_small
from formguide.runtime import materialize, materialize_with_metrics
from formguide.settings import parallelism

_WHOLE_CHUNK = -1
_SHARD_SIGNATURES = 512
_TILE_SHINGLES = 4_000_000
_PAIR_BATCH_SIZE = 4_096


def near_duplicate_classes(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` per input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a shingle forms
    one shingle; a null or blank text has none and matches nothing. Long texts are never truncated.
    Duplicate rows produce duplicate results, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    Different texts with the same id are connected through that id. Empty input returns an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    ).dropna()
    sketch_schema = "id long, n_shingles long, fingerprint binary, signature array<long>, parity array<long>"
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, minhash), sketch_schema)
    )
    min_ids = materialize(
        sketches.groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    representative_id = when(col("n_shingles") > 0, col("first")).otherwise(col("id"))
    is_representative = (representative_id == col("id")) & (col("n_shingles") > 0)
    members = materialize(
        sketches.join(min_ids, "fingerprint").select(
            col("id").alias("doc_id"),
            representative_id.alias("id"),
            "n_shingles",
            *[
                when(is_representative, col(name)).alias(name)
                for name in ("signature", "parity")
            ],
        )
    )
    deduped = members.dropna(subset="signature").drop("doc_id")

    initial_components = connected_components(
        _verify_candidates(_leader_pairs(deduped), texts, minhash)
    )

    # Repartition explicitly: each row explodes into over 100 index keys, so sizing by input bytes is too coarse.
    labelled = materialize(
        with_components(
            deduped.repartition(parallelism(docs.sparkSession), "id"),
            initial_components,
        )
    )
    final_components = connected_components(
        _verify_candidates(_hamming_pairs(labelled, minhash), texts, minhash)
    )

    merged = with_components(members, initial_components).select(
        "doc_id", "n_shingles", col("component").alias("id")
    )
    component = col("component")
    return with_components(merged, final_components).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    clusters = near_duplicate_classes(docs, minhash)
    doc_stats = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates, metrics = materialize_with_metrics(
        doc_stats.filter("NOT kept OR rows > 1"), repeated=count_if("kept")
    )
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if metrics["repeated"]:
        repeated_docs = docs.join(
            broadcast_if_small(duplicates.filter("kept").select("doc_id")),
            "doc_id",
            "semi",
        )
        deduped = deduped.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))
    return deduped.to(docs.schema)


def _compute_sketches(minhash: MinHash, batches: Batches) -> Batches:
    for batch in text_slices(batches):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "signature": _to_list_array(minhash.signatures(shingles, offsets)),
                "parity": _to_list_array(parity_bitmaps(shingles, offsets)),
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _assign_buckets(sketches: DataFrame, masks: list[int]) -> DataFrame:
    """Explode to one row per chunk and mask, adding their combined index (``slot``) and masked hash (``bucket``)."""
    slot = col("chunk") * len(masks) + col("variant")
    return (
        sketches.select("*", posexplode("signature").alias("chunk", "symbols"))
        .select(
            "*",
            posexplode(array(*[lit(mask).cast("long") for mask in masks])).alias(
                "variant", "mask"
            ),
        )
        .withColumns(
            {
                "slot": slot,
                "bucket": xxhash64(slot, col("symbols").bitwiseAND(col("mask"))),
            }
        )
        .drop("chunk", "symbols", "variant", "mask")
    )


def _leader_pairs(sketches: DataFrame) -> DataFrame:
    """Pair each document with any other that is the leader (smallest id) of at least two of its exact-chunk buckets."""
    bucketed = _assign_buckets(sketches, [_WHOLE_CHUNK])
    leaders = bucketed.groupBy("bucket").agg(
        F.min("id").alias("partner"), count("*").alias("members")
    )
    shared_buckets = materialize(leaders.filter(col("members") > 1).drop("members"))
    with_leaders = bucketed.join(broadcast_if_small(shared_buckets), "bucket").filter(
        col("id") != col("partner")
    )
    pairs = (
        with_leaders.groupBy("id", "partner", "n_shingles")
        .count()
        .filter(col("count") > 1)
    )
    return pairs.withColumns(
        {"component": col("id"), "partner_component": col("partner")}
    )


def _hamming_pairs(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return distinct cross-component pairs that are within the distance threshold and pass the prefilter."""
    component = col("component")
    keys = _assign_buckets(sketches, minhash.masks).select(
        "bucket", "slot", "id", component
    )
    bucket_flags = keys.groupBy("bucket").agg(
        (F.min(component) != F.max(component)).alias("mixed")
    )
    mixed_buckets = broadcast_if_small(
        materialize(bucket_flags.filter("mixed").select("bucket"))
    )
    members = materialize(keys.join(mixed_buckets, "bucket", "semi"))
    component_sizes = members.groupBy("bucket", "component").count()

    # Shard large buckets. The largest component gets its own shards, which need no comparison with each other.
    bucket_size = F.sum("count")
    main_size = F.max("count")
    is_sharded = bucket_size > _SHARD_SIGNATURES
    shard_plans = component_sizes.groupBy("bucket").agg(
        when(is_sharded, max_by(component, "count")).alias("main"),
        when(is_sharded, ceil(main_size / _SHARD_SIGNATURES))
        .otherwise(0)
        .alias("main_shards"),
        ceil((bucket_size - main_size) / _SHARD_SIGNATURES).alias("other_shards"),
    )
    in_main = component == col("main")
    main_shards = col("main_shards")
    other_shards = col("other_shards")
    id_hash = xxhash64("id")
    shard = when(in_main, other_shards + pmod(id_hash, main_shards)).otherwise(
        pmod(id_hash, other_shards)
    )
    n_replicas = when(in_main, other_shards).otherwise(other_shards + main_shards)
    replicated = members.join(materialize(shard_plans), "bucket").select(
        "*",
        shard.alias("shard"),
        explode(sequence(lit(0), n_replicas - 1)).alias("met"),
    )
    tiles = (
        replicated.drop("component")
        .join(sketches, "id")
        .select(
            xxhash64("bucket", least("shard", "met"), greatest("shard", "met")).alias(
                "tile"
            ),
            when(col("shard") == col("met"), component)
            .otherwise(col("shard"))
            .alias("side"),
            "slot",
            *sketches.columns,
        )
    )
    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile", "side"),
        partial(_compare_signatures, minhash),
        "id long, component long, n_shingles long, partner long, partner_component long",
    )


def _compare_signatures(minhash: MinHash, batches: Batches) -> Batches:
    """Yield candidate pairs by comparing each row with the rows in its tile that have a greater ``side``."""
    for batch in rebatch_by_key(batches, "tile"):
        tile, side, slot, ids, component, sizes = (
            batch[name].to_numpy()
            for name in ("tile", "side", "slot", "id", "component", "n_shingles")
        )
        signatures = _to_matrix(batch["signature"])
        parity = _to_matrix(batch["parity"])
        run_ids = np.cumsum((tile != np.roll(tile, 1)) | (side != np.roll(side, 1)))
        next_side = np.searchsorted(run_ids, run_ids, "right")
        pair_counts = np.searchsorted(tile, tile, "right") - next_side
        _, component_idx, component_sizes = np.unique(
            component, return_inverse=True, return_counts=True
        )
        candidates = []
        for start, end in split_by_weight(pair_counts, _PAIR_BATCH_SIZE):
            row, offset = expand_runs(pair_counts[start:end])
            left = start + row
            right = next_side[start + row] + offset
            differences = signatures[left] ^ signatures[right]
            is_close = (symbol_distances(differences) <= minhash.max_distance) & (
                component[left] != component[right]
            )
            pairs = np.stack([left, right])[:, is_close]
            passes_prefilter = minhash.may_be_similar(sizes[pairs], parity[pairs])
            pairs = pairs[:, passes_prefilter]
            differences = differences[is_close][passes_prefilter]

            # A pair can share many buckets, so emit it only from the first to avoid duplicates.
            slot_matches = (differences[:, :, None] & minhash.masks) == 0
            first_slot = slot_matches.reshape(
                -1, minhash.chunks * len(minhash.masks)
            ).argmax(axis=1)
            candidates.append(pairs[:, first_slot == slot[pairs[0]]])
        pairs = np.concatenate(candidates, axis=1)

        # Put the larger component's document on the build side, whose texts are each sent to only one tile.
        build, probe = np.where(
            np.greater_equal(*component_sizes[component_idx[pairs]]), pairs, pairs[::-1]
        )
        yield pa.record_batch(
            [ids[build], component[build], sizes[build], ids[probe], component[probe]],
            ["id", "component", "n_shingles", "partner", "partner_component"],
        )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between the components of candidate pairs whose exact Jaccard similarity meets the threshold.

    The build side (``id``) is partitioned into tiles that fit in memory. Each probe document (``partner``) is
    streamed through a tile once, regardless of how many pairs it has there, so texts are never copied per pair.
    """
    pairs = materialize(candidates)
    build_side = pairs.select("id", "component", "n_shingles").distinct()
    build_side, metrics = materialize_with_metrics(
        build_side, shingles=F.sum("n_shingles")
    )
    n_tiles = max(
        parallelism(texts.sparkSession),
        (metrics["shingles"] or 0) // _TILE_SHINGLES + 1,
    )
    tile = pmod(xxhash64("id"), lit(n_tiles)).alias("tile")
    probe_side = pairs.groupBy(tile, "partner", "partner_component").agg(
        collect_list("id")
    )
    tile_rows = build_side.select(
        tile, "id", "component", lit(None).alias("against")
    ).union(probe_side)
    candidate_ids = materialize(
        pairs.select(explode(array("id", "partner")).alias("id")).distinct()
    )
    with_texts = tile_rows.join(
        texts.join(broadcast_if_small(candidate_ids), "id", "semi").hint("merge"), "id"
    )
    ordered = with_texts.repartition("tile").sortWithinPartitions(
        "tile", col("against").isNotNull()
    )
    return map_batches(
        ordered,
        partial(_compare_sets, minhash),
        "component long, partner_component long",
    )


def _compare_sets(minhash: MinHash, batches: Batches) -> Batches:
    current_tile, build_sets, seen_edges = None, defaultdict(list), set()
    for batch in text_slices(batches):
        shingles, offsets = minhash.shingle_sets(batch["text"])
        edges = []
        columns = (
            batch[name].to_pylist() for name in ("tile", "id", "component", "against")
        )
        for tile, doc_id, component, build_ids, doc_set in zip(
            *columns, np.split(shingles, offsets[1:-1])
        ):
            if tile != current_tile:
                current_tile, build_sets, seen_edges = tile, defaultdict(list), set()
            if build_ids is None and len(doc_set):
                build_sets[doc_id].append((component, doc_set.copy()))
            for build_component, build_set in (
                entry for build_id in build_ids or () for entry in build_sets[build_id]
            ):
                if (
                    edge := (build_component, component)
                ) not in seen_edges and minhash.are_similar(build_set, doc_set):
                    seen_edges.add(edge)
                    edges.append(edge)
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T),
            ["component", "partner_component"],
        )
