import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formguide.llm import minhash_dedup
from formguide.llm.components import connected_components
from formguide.llm.minhash import MinHash, parity_bitmaps
from formguide.llm.minhash_dedup import drop_near_duplicates, near_duplicate_classes
from formguide.llm.queries import document_classes
from formguide.llm.sql import DOCUMENT_CLASSES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    reference_connected_components,
)
from tests.support import assert_matches_sql, assert_same_rows, make_df


def clusters_by_brute_force(rows):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles_by_doc = {doc_id: extract_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles_by_doc.items(), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    ]
    components = reference_connected_components(shingles_by_doc, edges)
    return [
        (
            doc_id,
            len(shingles_by_doc[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id, _ in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_SHARD_SIGNATURES", 16)
    monkeypatch.setattr(minhash_dedup, "_TILE_SHINGLES", 1_000)
    edit_chain = [generate_text(1, 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "One",
            "É",
            "é",
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d",
            "b a c d",
            "a " * 5,
            "a " * 50,
            "a " * 4,
        ],
        *edit_chain,
        *[generate_text(2, 60)] * 40,
        *(
            apply_random_edits(generate_text(3, 100), seed, 1 + seed % 4)
            for seed in range(120)
        ),
        *(
            f"{generate_text(4, 50)} {generate_text(seed, 6 + seed % 9)}"
            for seed in range(10, 50)
        ),
        *(apply_random_edits(generate_text(5, 20_000), seed, 50) for seed in range(2)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    rows += rows[:15]
    assert_same_rows(
        near_duplicate_classes(make_documents(spark, [*rows, (None, "one")])),
        clusters_by_brute_force(rows),
    )


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(chunks=6, chunk_errors=2)])
def test_hamming_join_emits_each_pair_within_threshold_once(
    spark, monkeypatch, minhash
):
    monkeypatch.setattr(minhash_dedup, "_SHARD_SIGNATURES", 8)
    rng = np.random.default_rng(0)
    symbols = np.tile(rng.integers(1, 4096, (minhash.chunks, 5)), (90, 1, 1))
    mutation_mask = rng.random(symbols.shape) < np.linspace(0, 0.6, 90)[:, None, None]
    symbols[mutation_mask] = rng.integers(1, 4096, mutation_mask.sum())

    # Worst case for the pigeonhole principle: every chunk except the last exceeds the mismatch limit by one.
    symbols[1] = symbols[0]
    symbols[1, :-1, : minhash.chunk_errors + 1] = symbols[
        1, -1, : minhash.chunk_errors
    ] = 0

    components = [2 if i % 3 == 2 else i for i in range(90)]
    signatures = (symbols << np.arange(0, 60, 12)).sum(axis=2).tolist()
    rows = [(i, components[i], 10, signatures[i], [0]) for i in range(90)]
    sketches_df = make_df(
        spark,
        rows,
        "id long, component long, n_shingles long, signature array<long>, parity array<long>",
    )
    pairs_df = minhash_dedup._hamming_pairs(sketches_df, minhash).select(
        "id", "partner"
    )
    actual_pairs = sorted(tuple(sorted(pair)) for pair in pairs_df.collect())
    assert (0, 1) in actual_pairs and actual_pairs == [
        (a, b)
        for a, b in combinations(range(90), 2)
        if components[a] != components[b]
        and (symbols[a] != symbols[b]).sum() <= minhash.max_distance
    ]


def test_parity_filter_prunes_most_dissimilar_pairs_without_false_negatives():
    minhash = MinHash()
    shingles, offsets = minhash.shingle_sets(
        pa.array(
            [
                apply_random_edits(generate_text(1, 200), seed, seed % 7)
                for seed in range(100)
            ]
        )
    )
    shingle_sets = np.split(shingles, offsets[1:-1])
    pairs = np.array(list(combinations(range(100), 2))).T
    is_similar = np.array(
        [minhash.are_similar(shingle_sets[a], shingle_sets[b]) for a, b in pairs.T]
    )
    is_candidate = minhash.may_be_similar(
        np.diff(offsets)[pairs], parity_bitmaps(shingles, offsets)[pairs]
    )
    assert (
        0.3 < is_similar.mean() < 0.7
        and is_candidate[is_similar].all()
        and is_candidate[~is_similar].mean() < 0.1
    )


def test_rejects_threshold_too_low_for_signature():
    with pytest.raises(ValueError, match="would miss"):
        MinHash(min_percent=60)
    assert MinHash(min_percent=60, chunk_errors=2).max_distance == 77


def test_document_classes_matches_sql(spark, sample):
    source = {"documents": spark.read.parquet(f"{sample}/documents.parquet")}
    assert_matches_sql(document_classes(spark, sample), DOCUMENT_CLASSES_SQL, source)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    docs = make_documents(
        spark,
        [
            (5, text),
            (3, apply_random_edits(text, 1, 1)),
            (4, None),
            (6, None),
            (7, "alone"),
            (7, "alone"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [3, 4, 6, 7]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (500, 100),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(make_df(spark, edges, "one long, other long"))
    assert_same_rows(
        components_df,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )
