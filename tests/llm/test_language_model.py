import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formguide.llm.language_model import score_documents, train_language_model
from formguide.llm.log_bilinear import END, ModelSettings
from formguide.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = ModelSettings(output_words=40, dimensions=8)
TRAINING = [*EDGE_CASE_TEXTS, *(generate_text(seed % 25, 200) for seed in range(30))]


def tokens(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        "",
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(spark, enumerate(TRAINING)),
        SMALL_MODEL_SETTINGS,
        lexicon_words=100,
    )


def test_unigram_counts_include_out_of_lexicon_words(spark, model):
    counts = Counter(token for text in TRAINING for token in tokens(text))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "KA Ka unseen", generate_text(99, 30_000)]),
        (3, "one"),
    ]

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), score

    assert (model.tokens, model.types) == (counts.total(), len(counts)) and len(
        model.lexicon.value.keys
    ) <= 102
    assert_same_rows(
        score_documents(make_documents(spark, rows), model).drop("score"),
        [build_expected_row(*row) for row in rows],
    )


def test_probabilities_sum_to_one_over_vocabulary(spark, model):
    network = model.network()
    output_ids = np.arange(SMALL_MODEL_SETTINGS.output_words)

    def predict_next_probs(*context):
        return np.exp(
            network.log_probabilities(
                np.tile(context, (len(output_ids), 1)), output_ids
            )
        )

    contexts = [(END, END), (7, 1), (7, model.contexts - 1)]
    assert [
        predict_next_probs(*context).sum() for context in contexts
    ] == pytest.approx([1, 1, 1], abs=1e-5)

    # The probability of a single-word text is P(word) * P(END | word).
    words = sorted(
        {token for text in TRAINING for token in tokens(text) if token} | {"unseen"}
    )
    scored_rows = sorted(
        score_documents(make_documents(spark, enumerate(words)), model).collect()
    )
    context_ids = model.lexicon.value.encode(pa.array(words))[1][::2]
    end_probs = [predict_next_probs(END, context_id)[END] for context_id in context_ids]
    total_first_word_prob = sum(
        10**row.score / end_prob for row, end_prob in zip(scored_rows, end_probs)
    )
    assert total_first_word_prob + predict_next_probs(END, END)[END] == pytest.approx(
        1, abs=1e-5
    )


def test_model_learns_word_order(spark):
    cycle = [f"w{i}" for i in range(12)]
    training_rows = [
        (seed, " ".join(cycle[(seed + i) % 12] for i in range(2_000)))
        for seed in range(100)
    ]
    model = train_language_model(
        make_documents(spark, training_rows), ModelSettings(epochs=2)
    )
    shuffled_words = random.Random(0).sample(cycle * 5, 60)
    docs = make_documents(spark, enumerate(map(" ".join, [cycle * 5, shuffled_words])))
    ordered_row, shuffled_row = sorted(score_documents(docs, model).collect())
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score


@pytest.mark.parametrize("lexicon_words", [1_000_000, 1_102])
def test_rare_context_words_predict_next_word(spark, lexicon_words):
    # 1,102 words are more frequent than "north" and "south", so both also fall outside the smaller lexicon.
    frequent_text = " ".join(f"w{i}" for i in range(1_100))
    training_texts = [
        *[frequent_text] * 201,
        "pole",
        "wind",
        *["north pole", "south wind"] * 200,
    ]
    docs = make_documents(spark, enumerate(training_texts)).coalesce(2)
    model = train_language_model(docs, ModelSettings(epochs=2), lexicon_words)
    phrases_df = make_documents(
        spark, enumerate(["north pole", "south wind", "north wind", "south pole"])
    )
    scores = [row.score for row in sorted(score_documents(phrases_df, model).collect())]
    assert sum(scores[:2]) > sum(scores[2:]) + 1


def test_frequent_words_get_unique_context_ids(model):
    counts = Counter(token for text in TRAINING for token in tokens(text) if token)
    context_ids = model.lexicon.value.encode(pa.array(list(counts)))[1][::2]
    is_frequent = (
        np.array(list(counts.values())) >= SMALL_MODEL_SETTINGS.min_context_count
    )
    dedicated_ids = set(context_ids[is_frequent])
    hashed_ids = set(context_ids[~is_frequent])
    assert (
        len(dedicated_ids) == is_frequent.sum()
        and dedicated_ids.isdisjoint(hashed_ids)
        and END not in dedicated_ids | hashed_ids
    )
    assert len(hashed_ids) > 0.9 * (~is_frequent).sum()


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample):
    held_out_df = language_model_scores(spark, sample).filter("held_out")
    model_score, unigram_score, max_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score"), F.max("score")
    ).first()
    assert unigram_score < model_score and max_score < 0


def test_handles_empty_inputs(spark, model):
    assert score_documents(make_documents(spark, []), model).collect() == []
    (row,) = score_documents(
        make_documents(spark, [(1, "ka lo")]),
        train_language_model(make_documents(spark, [])),
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(3 * math.log10(0.5))
