"""Train a log-bilinear language model on a full corpus and score documents with it.

Words are counted by their 64-bit hash. Each task then trains a model replica on its partition, and the replicas
are averaged. The network predicts the most frequent words plus a single class for all others, within which
probability is proportional to add-one smoothed counts. Only a bounded lexicon of counts is broadcast; the
remaining counts are fetched with a join, so scores use the full vocabulary. The context vectors are not bounded
in this way: the driver and every worker hold all of them in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    when,
)

from formguide.llm.expressions import text_or_empty
from formguide.llm.log_bilinear import END, RARE, LogBilinear, ModelSettings
from formguide.llm.words import split_words, word_hashes
from formguide.llm.workers import (
    Batches,
    map_batches,
    lengths_to_offsets,
    run_sums,
    text_slices,
)
from formguide.runtime import materialize, materialize_with_metrics

# Words are never empty, so the empty string's hash is safe to use as the end-of-text key.
_END_KEY = int(word_hashes(pa.array([""])).view(np.int64)[0])
_BLOCK_ROWS = 2_048
_WEIGHT_SCHEMA = (
    "part long, block long, rows array<short>, tokens array<long>, weights array<float>"
)


@dataclass(frozen=True)
class Lexicon:
    """Keys and counts by token ID: END, RARE for out-of-vocabulary (OOV) words, then words by descending count.

    Context IDs are numbered separately: END, the sorted ``context_keys``, then hash buckets for all other words.
    """

    keys: np.ndarray
    counts: np.ndarray
    context_keys: np.ndarray
    context_buckets: int

    @property
    def contexts(self) -> int:
        return 1 + len(self.context_keys) + self.context_buckets

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token IDs and context IDs, each text's offset into them, and the OOV token keys."""
        words = split_words(pc.ascii_lower(texts))
        keys = word_hashes(words.vocabulary).view(np.int64)
        token_ids = (self._index.get_indexer(keys) + RARE + 1).astype(np.int32)[
            words.codes
        ]
        context_ids = np.insert(
            self._context_ids(keys)[words.codes], words.offsets[1:], END
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        return (
            np.insert(token_ids, words.offsets[1:], END),
            context_ids,
            offsets,
            keys[words.codes[token_ids == RARE]],
        )

    def _context_ids(self, keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.context_keys, keys)
        is_context_key = positions < len(self.context_keys)
        is_context_key[is_context_key] = (
            self.context_keys[positions[is_context_key]] == keys[is_context_key]
        )
        return 1 + np.where(
            is_context_key,
            positions,
            len(self.context_keys) + keys % self.context_buckets,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys[RARE + 1 :])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with corpus statistics: ``counts`` (``key``, ``n``), total ``tokens`` and distinct ``types``."""

    settings: ModelSettings
    unigram: np.ndarray
    contexts: int
    weights: list[np.ndarray]
    lexicon: Broadcast
    counts: DataFrame
    tokens: int
    types: int
    rare_mass: int

    def network(self) -> LogBilinear:
        return LogBilinear(self.settings, self.unigram, self.contexts, self.weights)


def train_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    lexicon_words: int = 1_000_000,
) -> LanguageModel:
    """Train a model on every ``text``, tokenized into ASCII-lowercased words followed by an end token.

    Null text is treated as empty, duplicate rows are counted each time, and empty input produces a model with an
    empty vocabulary. ``lexicon_words`` limits the number of broadcast counts, not the number of context vectors.
    """
    texts = docs.select(text_or_empty().alias("text"))
    counts, metrics = materialize_with_metrics(
        map_batches(texts, _count_tokens, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n")),
        tokens=F.sum("n"),
        types=count("*"),
        ends=F.sum(when(col("key") == _END_KEY, col("n"))),
    )
    n_tokens, n_types, n_end_tokens = (
        metrics[name] or 0 for name in ("tokens", "types", "ends")
    )
    word_counts = counts.where(col("key") != _END_KEY)
    context_keys = (
        word_counts.where(col("n") >= settings.min_context_count)
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )
    lexicon = Lexicon(
        *_most_frequent_words(word_counts, lexicon_words, n_end_tokens),
        np.sort(context_keys),
        settings.context_buckets,
    )

    smoothed_counts = lexicon.counts[: settings.output_words] + 1
    smoothed_counts[RARE] += max(0, n_tokens + n_types + 1 - smoothed_counts.sum())
    network = LogBilinear(
        settings, smoothed_counts / smoothed_counts.sum(), lexicon.contexts
    )
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    for epoch in range(settings.epochs if n_tokens else 0):
        network = _train_epoch(texts, broadcast_lexicon, network, epoch)
    network_args = (settings, network.unigram, lexicon.contexts, network.weights)
    return LanguageModel(
        *network_args,
        broadcast_lexicon,
        counts,
        n_tokens,
        n_types,
        int(smoothed_counts[RARE]),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row, including duplicates.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the log10 probability under an
    add-one smoothed unigram model that maps all unseen words to one token. Null or empty text is scored as a
    single end token. Other columns are ignored, and empty input produces an empty result.
    """
    network = docs.sparkSession.sparkContext.broadcast(
        (model.settings, model.unigram, model.contexts, model.weights)
    )
    scored = map_batches(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        partial(_score_batches, model.lexicon, network, model.rare_mass),
        "doc_id long, n_tokens long, n_known long, log_counts double, score double, unlisted array<long>",
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    oov_adjustments = (
        scored.select("row", explode("unlisted").alias("key"))
        .join(model.counts, "key")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(log10(col("n") + 1)).alias("more_logs"),
        )
    )
    combined = scored.join(oov_adjustments, "row", "left").fillna(
        0, ["more_known", "more_logs"]
    )
    log_total = math.log10(model.tokens + model.types + 1)
    return combined.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("more_known")).alias("n_known"),
        (col("log_counts") + col("more_logs") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("score") + col("more_logs")).alias("score"),
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in text_slices(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        keys = np.append(word_hashes(words.vocabulary).view(np.int64), _END_KEY)
        yield pa.record_batch({"key": keys, "n": np.append(words.counts(), len(batch))})


def _most_frequent_words(
    counts: DataFrame, limit: int, n_end_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts for END, RARE and up to ``limit`` most frequent words, without splitting ties.

    The count histogram is safe to collect because N tokens have fewer than sqrt(2N) distinct counts.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    top_words = counts.where(col("n") > int(excluded_counts.max(initial=0))).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("key", "ascending")])
    return np.append([_END_KEY, 0], top_words["key"].to_numpy()), np.append(
        [n_end_tokens, 0], top_words["n"].to_numpy()
    )


def _train_epoch(
    texts: DataFrame, lexicon: Broadcast, network: LogBilinear, epoch: int
) -> LogBilinear:
    """Train one replica per task, then take their token-weighted average, partitioned by weight block.

    Each context vector is weighted by its own word's token count. Tasks therefore shuffle only the vectors they
    used, and tasks that never saw a word do not dilute the updates from those that did.
    """
    network_config = (network.settings, network.unigram, len(network.contexts))
    shapes = [matrix.shape for matrix in network.weights]
    initial_state = texts.sparkSession.sparkContext.broadcast(
        (network_config, network.weights if epoch else None)
    )

    def train_partition(batches: Batches) -> Batches:
        network_args, weights = initial_state.value
        replica = LogBilinear(
            *network_args, weights and [matrix.copy() for matrix in weights]
        )
        rng = np.random.default_rng([epoch, TaskContext.get().partitionId()])
        context_counts = np.zeros(len(replica.contexts), np.int64)
        for batch in text_slices(batches):
            token_ids, context_ids, _, _ = lexicon.value.encode(batch["text"])
            replica.train(
                replica.histories(context_ids),
                np.where(token_ids < len(replica.unigram), token_ids, RARE),
                rng,
            )
            np.add.at(context_counts, context_ids, 1)
        for matrix_idx, matrix in enumerate(replica.weights):
            token_counts = (
                context_counts
                if matrix is replica.contexts
                else np.full(len(matrix), context_counts.sum())
            )
            for block, start in enumerate(range(0, len(matrix), _BLOCK_ROWS)):
                if len(
                    rows := np.flatnonzero(token_counts[start : start + _BLOCK_ROWS])
                ):
                    yield _weight_row(
                        matrix_idx,
                        block,
                        rows,
                        token_counts[start + rows],
                        matrix[start + rows],
                    )

    def average_weights(batches: Batches) -> Batches:
        for (matrix_idx, block), replica_blocks in groupby(
            _weight_blocks(batches), itemgetter(0, 1)
        ):
            total_counts = np.zeros(_BLOCK_ROWS, np.int64)
            weighted_sums = np.zeros((_BLOCK_ROWS, shapes[matrix_idx][1]))
            for _, _, rows, token_counts, weights in replica_blocks:
                total_counts[rows] += token_counts
                weighted_sums[rows] += weights * token_counts[:, None]
            rows = np.flatnonzero(total_counts)
            yield _weight_row(
                matrix_idx,
                block,
                rows,
                total_counts[rows],
                weighted_sums[rows] / total_counts[rows, None],
            )

    trained_weights = map_batches(texts, train_partition, _WEIGHT_SCHEMA).repartition(
        "part", "block"
    )
    mean_weights = map_batches(
        trained_weights.sortWithinPartitions("part", "block"),
        average_weights,
        _WEIGHT_SCHEMA,
    ).toArrow()
    for matrix_idx, block, rows, _, weights in _weight_blocks(
        mean_weights.to_batches()
    ):
        network.weights[matrix_idx][block * _BLOCK_ROWS :][rows] = weights
    return network


def _weight_row(
    matrix_idx: int,
    block: int,
    rows: np.ndarray,
    token_counts: np.ndarray,
    weights: np.ndarray,
) -> pa.RecordBatch:
    arrays = {
        "rows": rows.astype(np.int16),
        "tokens": token_counts,
        "weights": weights.astype(np.float32).ravel(),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch({"part": [matrix_idx], "block": [block], **list_columns})


def _weight_blocks(
    batches: Batches,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for matrix_idx, block, *list_fields in zip(*batch.columns):
            rows, token_counts, weights = (
                field.values.to_numpy() for field in list_fields
            )
            yield matrix_idx.as_py(), block.as_py(), rows, token_counts, weights.reshape(
                len(rows), -1
            )


def _score_batches(
    lexicon: Broadcast, shared_network: Broadcast, rare_mass: int, batches: Batches
) -> Batches:
    """Score texts, treating words outside the broadcast lexicon as unseen, and emit their keys for a later lookup."""
    network = LogBilinear(*shared_network.value)
    log_counts = np.log10(lexicon.value.counts + 1)
    for batch in text_slices(batches):
        token_ids, context_ids, offsets, oov_keys = lexicon.value.encode(batch["text"])
        target_ids = np.where(token_ids < len(network.unigram), token_ids, RARE)
        token_log_counts = log_counts[token_ids]
        scores = network.log_probabilities(
            network.histories(context_ids), target_ids
        ) / math.log(10)
        scores += np.where(
            target_ids == RARE, token_log_counts - math.log10(rare_mass), 0
        )
        oov_offsets = lengths_to_offsets(
            run_sums(token_ids == RARE, offsets).astype(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": run_sums(token_log_counts > 0, offsets).astype(np.int64),
                "log_counts": run_sums(token_log_counts, offsets),
                "score": run_sums(scores, offsets),
                "unlisted": pa.ListArray.from_arrays(oov_offsets, oov_keys),
            }
        )
