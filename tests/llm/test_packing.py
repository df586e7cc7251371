import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from formguide.llm import tokens
from formguide.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from formguide.llm.token_matrices import (
    best_fit_decreasing,
    load_matrix,
    stored_pieces,
    write_token_matrices,
)
from formguide.llm.tokens import Encoding, _Encoder, _encoder, document_pieces, word_bpe
from formguide.llm.workers import map_batches
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows, make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> ΣΑΣ e\u0301 \u0301x\u2003y",
    "a " * 63,
    "a " * 64,
    generate_text(1, 900),
]
ROWS = [
    *enumerate(TEXTS + [generate_text(seed, seed) for seed in range(25)]),
    (3, "one"),
]


def expected_token_ids(encoding):
    tokenizer = Tokenizer.from_file(encoding.path)
    return [
        (
            doc_id,
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                encoding.end_id,
            ],
        )
        for doc_id, text in ROWS
    ]


def expected_chunks(encoding, capacity):
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
        )
        for doc_id, token_ids in expected_token_ids(encoding)
        for start in range(0, len(token_ids), capacity)
        for chunk in [token_ids[start : start + capacity]]
    ]


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_pack_documents_preserves_all_tokens(spark):
    packed_rows = pack_documents(
        make_documents(spark, [*ROWS, (None, "no id")]), word_bpe(0), 64
    ).collect()
    expected = expected_chunks(word_bpe(0), 64)
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_valid_sequences(packed_rows, 64)
        <= len(best_fit_decreasing([chunk[3] for chunk in expected], 64)) + 1
    )


def test_assemble_sequences_preserves_chunks_and_rejects_modified_documents(spark):
    docs = make_documents(spark, ROWS)
    encoding = word_bpe(0)
    packing_plan = pack_documents(docs, encoding, 512)
    sequences = assemble_sequences(docs, packing_plan, encoding, 512).collect()
    assert all(
        row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == len(row.input_ids) <= 512
        for row in sequences
    )
    assert sorted(
        (doc_id, chunk_index, row.input_ids[start:end])
        for row in sequences
        for doc_id, chunk_index, (start, end) in zip(
            row.doc_ids, row.pieces, pairwise(row.cu_seqlens), strict=True
        )
    ) == sorted(
        (doc_id, start // 512, token_ids[start : start + 512])
        for doc_id, token_ids in expected_token_ids(encoding)
        for start in range(0, len(token_ids), 512)
    )
    assert (
        assemble_sequences(docs, packing_plan.limit(0), encoding, 512).collect() == []
    )
    with pytest.raises(SparkRuntimeException, match="Document 0 differs"):
        assemble_sequences(
            make_documents(spark, [(0, "changed"), *ROWS[1:]]),
            packing_plan,
            encoding,
            512,
        ).collect()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.one_of(st.sampled_from("aZ's.,! \n"), st.characters(max_codepoint=0x3FF))
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = _encoder(Path(word_bpe(0).path).read_text(encoding="utf-8"))
    for actual, expected in zip(
        encoder.word_by_word(pa.array(texts)), encoder.whole_texts(pa.array(texts))
    ):
        assert actual.tolist() == expected.tolist()


def test_workers_clear_tokenizer_cache_before_other_tasks(spark):
    def count_encoders(batches):
        for _ in batches:
            yield pa.record_batch({"encoders": [_encoder.cache_info().currsize]})

    docs = spark.range(32, numPartitions=32).selectExpr("id AS doc_id", "'one' AS text")
    assert len(document_pieces(docs, word_bpe(0), 64).collect()) == 32
    assert map_batches(docs, count_encoders, "encoders long").collect() == [(0,)] * 32


def test_word_cache_has_low_memory_overhead():
    encoder = _Encoder(Path(word_bpe(0).path).read_text(encoding="utf-8"))
    texts = pa.array([generate_text(1, 30_000, "abcdefghijklmnopqrstuvwxyz")])
    encoder.word_by_word(pa.array(["one"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.word_by_word(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 50 * len(set(texts[0].as_py().split()))


def test_token_ids_are_unchanged_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = _Encoder(Path(word_bpe(0).path).read_text(encoding="utf-8"))
    for seed in (1, 2, 3, 1):
        texts = pa.array(
            [
                generate_text(seed, 60, ("ka", "Lö", "mi", ".", "?!", "'s", "7")),
                "",
                "long" * 20,
            ]
        )
        for actual, expected in zip(
            encoder.word_by_word(texts), encoder.whole_texts(texts)
        ):
            assert actual.tolist() == expected.tolist()
    assert len(encoder.known_words) == 50


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    encoding = Encoding(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    assert_same_rows(
        document_pieces(make_documents(spark, ROWS), encoding, 100),
        expected_chunks(encoding, 100),
    )


def test_empty_texts_encode_to_eos_token(spark):
    chunks_df = document_pieces(
        make_documents(spark, [(1, None), (2, " ")]), word_bpe(0), 8
    )
    assert_same_rows(
        chunks_df, [(doc_id, 0, 0, 1, zlib.crc32(bytes(4))) for doc_id in (1, 2)]
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [random.Random(seed).randint(1, 2048) for seed in range(4_000)] + [700] * 2_000,
        [1] * 5_000 + [*range(1, 90)],
    ],
    ids=["one length holds a third", "tiny pieces"],
)
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, lengths):
    chunks_df = make_df(
        spark,
        [(length, "extra", -1) for length in lengths],
        "length long, size string, offset long",
    )
    packed_rows = pack_best_fit(chunks_df, 2048).collect()
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    assert count_valid_sequences(packed_rows, 2048) <= 1.01 * len(
        best_fit_decreasing(lengths, 2048)
    )


def test_rows_with_invalid_lengths_get_null_sequence_id(spark):
    packed_df = pack_best_fit(make_df(spark, [(None,), (0,), (9,)], "length long"), 8)
    assert_same_rows(packed_df, [(None, None, None), (0, None, None), (9, None, None)])


def test_handles_empty_input(spark, folder):
    assert pack_documents(make_documents(spark, []), word_bpe(0)).collect() == []
    assert (
        stored_pieces(
            write_token_matrices(make_documents(spark, []), word_bpe(0), folder)
        ).collect()
        == []
    )


@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    sequences = best_fit_decreasing(lengths, capacity)
    assert sorted(
        capacity - sum(lengths[i] for i in chunk_indices) for chunk_indices in sequences
    ) == sorted(remaining_capacities)


@pytest.mark.parametrize("end_id", [49407, 70_000])
def test_token_matrices_round_trip(spark, folder, end_id):
    encoding = word_bpe(end_id)
    matrices_df = write_token_matrices(
        make_documents(spark, ROWS), encoding, folder, capacity=64, matrix_rows=5
    )

    actual = []
    for matrix in pq.read_table(folder).to_pylist():
        input_ids = load_matrix(matrix["input_ids"])
        position_ids = load_matrix(matrix["position_ids"])
        assert (
            input_ids.shape == position_ids.shape == (len(matrix["cu_seqlens"]), 64)
            and len(input_ids) <= 5
        )
        for row_index, cu_seqlens in enumerate(matrix["cu_seqlens"]):
            assert (
                set(input_ids[row_index, cu_seqlens[-1] :]) <= {end_id}
                and not position_ids[row_index, cu_seqlens[-1] :].any()
            )
            for (start, end), doc_id, chunk_index in zip(
                pairwise(cu_seqlens),
                matrix["doc_ids"][row_index],
                matrix["pieces"][row_index],
            ):
                assert position_ids[row_index, start:end].tolist() == list(
                    range(end - start)
                )
                actual.append(
                    (doc_id, chunk_index, input_ids[row_index, start:end].tolist())
                )
    expected = [
        (doc_id, i // 64, token_ids[i : i + 64])
        for doc_id, token_ids in expected_token_ids(encoding)
        for i in range(0, len(token_ids), 64)
    ]
    assert sorted(actual) == sorted(expected)

    stored_chunks = stored_pieces(matrices_df).collect()
    assert_same_rows([row[:5] for row in stored_chunks], expected_chunks(encoding, 64))
    assert all(row.positions_reset for row in stored_chunks)
