import math
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import regex

from formguide.llm.language_id import (
    _score_batches,
    identify_languages,
    filter_by_language_score,
    learn_languages,
)
from formguide.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu"),
    "bb": ("sch", "ü", "mi", "ter"),
    "cc": ("ção", "é", "lo", "ter"),
}
TRAINING = [
    (seed, generate_text(seed, 60 + 10 * rank, syllables), language)
    for rank, (language, syllables) in enumerate(SYLLABLES.items())
    for seed in (1, 2, 2)
]


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_languages(
        make_documents(
            spark, [*TRAINING, (7, None, "dd"), (8, "123", "dd"), (9, "zzz", None)]
        )
    )


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def backoff_by_brute_force(text, counts):
    words = regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
    totals = dict.fromkeys(reversed(SYLLABLES), 0.0)
    for word in words:
        for ngram_size in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, ngram_size)
                if any(counts[language, ngram_size][feature] for language in totals)
            ]:
                for language in totals:
                    feature_counts = counts[language, ngram_size]
                    feature_scores = [
                        6.5
                        + math.log10(feature_counts[feature] / feature_counts.total())
                        for feature in known_features
                        if feature_counts[feature]
                    ]
                    totals[language] += sum(feature_scores) / len(known_features)
                break
    best_language = max(totals, key=totals.get)
    return best_language, 1 / sum(
        10 ** ((total - totals[best_language]) * min(1, 10 / len(words)))
        for total in totals.values()
    )


def test_predictions_match_reference_backoff(spark, profiles):
    counts = defaultdict(Counter)
    for _, text, language in TRAINING:
        for ngram_size in range(6):
            counts[language, ngram_size].update(
                feature
                for word in text.split()
                for feature in features(word, ngram_size)
            )
    mixed_syllables = ["ka", "lo", "MI", "ter", "Ü", "é", "q", "-", "s", "7"]
    texts = [
        f"{generate_text(seed, seed % 14, mixed_syllables)} lo" for seed in range(150)
    ]
    for row in identify_languages(
        make_documents(spark, enumerate(texts)), profiles
    ).collect():
        language, score = backoff_by_brute_force(texts[row.doc_id], counts)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))


def test_word_seen_once_in_large_corpus_identifies_language(spark):
    # Nearly all n-grams of "kalomi" occur in bb, but the whole word occurs only in aa.
    training_rows = [
        (1, "nu " * 4_000_000 + "kalomi", "aa"),
        (2, "kalomika mikalomi " * 50, "bb"),
    ]
    trained_profiles = learn_languages(make_documents(spark, training_rows))
    docs = make_documents(spark, [(1, "kalomi")])
    assert identify_languages(docs, trained_profiles).collect() == [
        (1, "aa", pytest.approx(1 / (1 + 10**-1.5)))
    ]
    assert [
        filter_by_language_score(docs, trained_profiles, min_score).count()
        for min_score in (0.9, 0.99)
    ] == [1, 0]


def test_results_do_not_depend_on_which_words_are_broadcast(spark, profiles):
    syllables = [
        syllable
        for language_syllables in SYLLABLES.values()
        for syllable in language_syllables
    ]
    docs = make_documents(
        spark,
        [(seed, generate_text(seed, seed % 14, syllables)) for seed in range(150)],
    )
    expected = [
        (*row[:2], pytest.approx(row.score))
        for row in sorted(identify_languages(docs, profiles).collect())
    ]
    join_profiles = learn_languages(make_documents(spark, TRAINING), min_share=0.05)
    assert [
        tuple(row) for row in sorted(identify_languages(docs, join_profiles).collect())
    ] == expected


def test_repeated_rare_word_is_looked_up_once_and_scored_per_occurrence(
    spark, profiles
):
    word = TRAINING[0][1].split()[0]
    texts = [
        f"{word} " * 300 + generate_text(5, 300, SYLLABLES["bb"]),
        "",
        f"{word} ter",
    ]
    join_profiles = learn_languages(make_documents(spark, TRAINING), min_share=2.0)
    (scored_batch,) = _score_batches(
        join_profiles.backoff, 3, [pa.record_batch({"id": [0, 1, 2], "text": texts})]
    )
    lookup_keys = np.frombuffer(
        b"".join(
            request["keys"]
            for request in scored_batch["requests"].flatten().to_pylist()
        ),
        "<i8",
    )
    assert len(lookup_keys) == len(set(" ".join(texts).split()))

    docs = make_documents(spark, enumerate(texts)).coalesce(1)
    expected = [
        (*row[:2], pytest.approx(row.score))
        for row in sorted(identify_languages(docs, profiles).collect())
    ]
    for num_shards in (1, 13):
        predictions_df = identify_languages(
            docs, replace(join_profiles, shards=num_shards)
        )
        assert [tuple(row) for row in sorted(predictions_df.collect())] == expected


def test_scores_many_unseen_words_in_bounded_memory(profiles):
    syllables = [
        syllable
        for language_syllables in SYLLABLES.values()
        for syllable in language_syllables
    ]
    words = [generate_text(seed, 8, syllables).replace(" ", "") for seed in range(100)]
    backoff = profiles.backoff.value
    vocabulary = pa.array(words * 500)
    tracemalloc.start()
    try:
        word_scores = backoff.word_savings(vocabulary)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * 2**20
    assert np.array_equal(
        word_scores, np.tile(backoff.word_savings(pa.array(words)), (500, 1))
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301\u0301 1\u0301",
        "日本語",
        f"{'1 ' * 50_000}{generate_text(5, 9, SYLLABLES['bb'])}",
    ]
    docs = make_documents(spark, [*enumerate(texts), (9, texts[9])])
    predictions = sorted(identify_languages(docs, profiles).collect())
    assert profiles.languages == ["cc", "bb", "aa"]
    assert [row.doc_id for row in predictions if row[1:] == ("und", 0)] == [
        0,
        1,
        2,
        4,
        7,
    ]
    assert (
        predictions[8][1:] == ("cc", 0)
        and predictions[9] == predictions[10]
        and predictions[9].lang_pred == "bb"
    )
    filtered_df = filter_by_language_score(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row.doc_id for row in predictions if row.score >= 0.5
    ]


def test_handles_empty_training_and_scoring_inputs(spark, profiles):
    empty_profiles = learn_languages(make_documents(spark, []))
    assert identify_languages(
        make_documents(spark, [(1, "kalo")]), empty_profiles
    ).collect() == [(1, "und", 0.0)]
    assert [
        row.doc_id
        for row in filter_by_language_score(
            make_documents(spark, [(1, "ka"), (2, "2")]), empty_profiles
        ).collect()
    ] == [1]
    assert identify_languages(make_documents(spark, []), profiles).collect() == []


def test_held_out_accuracy(spark, sample):
    predictions_df = document_languages(spark, sample).join(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
    )
    held_out_rows = (
        predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    )
    assert len(held_out_rows) > 200 and sum(
        label == prediction for label, prediction in held_out_rows
    ) >= 0.98 * len(held_out_rows)
