"""Language identification with word-to-n-gram backoff, based on Jauhiainen, Lindén and Jauhiainen (2016).

A word seen in any training language is scored by its negative log frequency in each language. Out-of-vocabulary
words back off to their longest character n-grams seen in training. The language with the lowest cost is predicted.

Counts are never pruned. All n-grams and common words are broadcast, and rare words are hash-partitioned into
shards. Each batch of texts sends at most one packed lookup request per shard, with its words deduplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    zip_with,
)

from formguide.errors import DataError
from formguide.llm.expressions import text_or_empty
from formguide.llm.words import Words, split_words, word_hashes
from formguide.llm.workers import (
    Batches,
    split_by_weight,
    expand_runs,
    map_batches,
    lengths_to_offsets,
    run_sums,
    text_slices,
)
from formguide.operators.joins import broadcast_if_small
from formguide.runtime import materialize, materialize_with_metrics

UNDETERMINED = "und"

_WORD = 0
_MAX_LANGUAGES = 1_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of rare-word keys and gains held in memory per task.
_VALUES_PER_SHARD = 4_000_000

# Number of (n-gram, language) pairs per lookup. Each needs about 100 bytes of temporary memory.
_LOOKUP_BATCH_SIZE = 250_000

# Distinct word keys, their occurrence counts, and each occurrence's row offset in the batch, grouped by word.
_REQUEST_SCHEMA = "shard int, keys binary, repeats binary, places binary"
_SLICE_ROWS = 2**16

# Penalty for a feature unseen in a language, added to the cost of the rarest possible feature.
_UNSEEN_PENALTY = 1.5

# The rarest possible feature occurs once in the largest language, whose total per feature type has this floor.
_MIN_TOTAL_COUNT = 100_000

# Cap on the effective word count in the confidence score, so long mixed-language texts keep a low confidence.
_EVIDENCE_WORDS = 10


@dataclass(frozen=True)
class Features:
    """Sorted hashes of words, or of n-grams of one length, with per-language scores.

    ``saving`` is the log-likelihood gain relative to an unseen feature.
    """

    keys: np.ndarray
    language: np.ndarray
    saving: np.ndarray

    def savings(
        self, keys: np.ndarray, word_idx: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known keys, and a mask of words with any known key."""
        key_index, starts, sizes = self._index
        matches = key_index.get_indexer(keys)
        word_idx = word_idx[matches >= 0]
        matches = matches[matches >= 0]
        match_idx, offsets = expand_runs(sizes[matches])
        entries = starts[matches][match_idx] + offsets
        gain_sums = np.bincount(
            word_idx[match_idx] * shape[1] + self.language[entries],
            self.saving[entries],
            shape[0] * shape[1],
        )
        n_known = np.bincount(word_idx, minlength=shape[0])
        return gain_sums.reshape(shape) / np.maximum(n_known, 1)[:, None], n_known > 0

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        return self._index[0].get_indexer(keys) < 0

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        unique_keys, starts, sizes = np.unique(
            self.keys, return_index=True, return_counts=True
        )
        return pd.Index(unique_keys), starts, sizes


@dataclass(frozen=True)
class Backoff:
    """Broadcast model: the language count and features, with common words at index 0, then n-grams by length."""

    languages: int
    features: list[Features]

    def word_savings(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's gain per language, treating words outside the broadcast vocabulary as unseen."""
        gains = np.empty((len(vocabulary), self.languages))
        lookup_counts = (
            pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 1
        ) * self.languages
        for start, end in split_by_weight(lookup_counts, _LOOKUP_BATCH_SIZE):
            gains[start:end] = self._back_off(vocabulary[start:end])
        return gains

    def _back_off(self, vocabulary: pa.Array) -> np.ndarray:
        gains = np.zeros((len(vocabulary), self.languages))
        unscored = np.arange(len(vocabulary))
        for size in (_WORD, *range(len(self.features) - 1, 0, -1)):
            keys, word_idx = _feature_keys(vocabulary.take(unscored), size)
            gains[unscored], is_known = self.features[size].savings(
                keys, word_idx, (len(unscored), gains.shape[1])
            )
            unscored = unscored[~is_known]
        return gains


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained languages in descending order of word count, their ``Backoff`` model and the rare-word table.

    ``rare_words`` holds the ``key`` and per-language ``gain`` of each word that is not broadcast: its word-level
    gain minus its n-gram gain. Lookups are split across ``shards`` partitions to bound the size of each.
    """

    languages: list[str]
    backoff: Broadcast
    rare_words: DataFrame
    shards: int


def learn_languages(
    labelled_docs: DataFrame, longest_ngram: int = 5, min_share: float = 1e-5
) -> LanguageProfiles:
    """Train language profiles by counting the words and n-grams in ``text`` for each ``lang``.

    Words with a relative frequency of at least ``min_share`` in any language are broadcast; this affects only
    performance. Rows with a null label or no letters are ignored, duplicate rows are counted each time, and empty
    input produces profiles with no languages.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = map_batches(
        texts, _count_words, "lang string, text string, n long"
    )
    word_counts = partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))
    word_counts, metrics = materialize_with_metrics(word_counts, rows=count("*"))
    totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .limit(_MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(totals) > _MAX_LANGUAGES:
        raise DataError(
            f"The column lang holds more than {_MAX_LANGUAGES} different labels."
        )
    totals = totals.sort_by([("total", "descending"), ("lang", "ascending")])
    spark = labelled_docs.sparkSession
    word_totals = totals["total"].to_numpy()
    language_ids = broadcast(
        spark.createDataFrame(
            totals.append_column("language", [np.arange(len(totals), dtype="i2")])
        )
    )

    ngrams = map_batches(
        word_counts,
        partial(_count_ngrams, longest_ngram),
        "lang string, size long, key long, n long",
    )
    ngrams = (
        ngrams.join(language_ids, "lang")
        .groupBy("language", "size", "key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    indexed_counts = word_counts.join(language_ids, "lang")
    common_words = broadcast(
        indexed_counts.where(col("n") / col("total") >= min_share).select("text")
    )
    common_counts = indexed_counts.join(common_words, "text", "semi").toArrow()
    common_counts = common_counts.append_column(
        "key", [word_hashes(common_counts["text"].combine_chunks()).view(np.int64)]
    )
    features = [_build_features(common_counts, word_totals)]
    for size in range(1, longest_ngram + 1):
        rows = ngrams.filter(pc.field("size") == size)
        features.append(
            _build_features(
                rows, np.bincount(rows["language"].to_numpy(), rows["n"].to_numpy())
            )
        )
    backoff = spark.sparkContext.broadcast(Backoff(len(totals), features))

    language_counts = collect_list(struct("language", "n")).alias("counts")
    rare_words = (
        indexed_counts.join(common_words, "text", "anti")
        .groupBy("text")
        .agg(language_counts)
    )
    gains = map_batches(
        rare_words,
        partial(_compute_word_gains, backoff, word_totals),
        "key long, gain array<double>",
    )
    shards = max(
        spark.sparkContext.defaultParallelism,
        1 + metrics["rows"] * (len(totals) + 1) // _VALUES_PER_SHARD,
    )
    return LanguageProfiles(totals["lang"].to_pylist(), backoff, gains, shards)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row, including duplicates.

    Each ``text`` is classified as a whole. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the profiles have no languages. Ties resolve to the most frequent language, with score 0 if none
    of the letters were seen in training. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    return _predict(texts, profiles).withColumnRenamed("id", "doc_id")


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Keep rows identified as a trained language with a score of at least ``min_score``, preserving all columns.

    If the profiles have no languages, texts cannot be scored, so only those with no letters are dropped.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    digest = unhex(sha2(text_or_empty(), 256))
    predictions = _predict(
        docs.select(digest.alias("id"), text_or_empty().alias("text")), profiles
    )
    is_low_confidence = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    rejected = materialize(predictions.where(is_low_confidence).select("id").distinct())
    return docs.join(broadcast_if_small(rejected), digest == rejected["id"], "anti")


def _predict(texts: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``id``, predicted language (``lang_pred``) and confidence ``score``."""
    if not profiles.languages:
        return texts.select(
            "id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, words long, savings array<double>, requests array<struct<{_REQUEST_SCHEMA}>>"
    scored = map_batches(
        texts, partial(_score_batches, profiles.backoff, profiles.shards), schema
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    language_ids = range(len(profiles.languages))
    words_then_requests = (
        profiles.rare_words.withColumn(
            "shard", pmod("key", lit(profiles.shards)).cast("int")
        )
        .unionByName(scored.select("row", inline("requests")), allowMissingColumns=True)
        .repartitionById(profiles.shards, "shard")
        .sortWithinPartitions(asc_nulls_first("row"))
    )
    rare_word_gains = (
        map_batches(
            words_then_requests,
            _process_lookup_requests,
            "row long, gain array<double>",
        )
        .groupBy("row")
        .agg(array(*[F.sum(col("gain")[i]) for i in language_ids]).alias("gains"))
    )

    # Round so that floating-point summation order does not affect tie-breaking.
    total_gains = zip_with(
        "savings",
        coalesce("gains", lit([0.0] * len(language_ids))),
        lambda a, b: F.round(a + b, 9),
    )
    combined = (
        scored.drop("requests")
        .join(rare_word_gains, "row", "left")
        .withColumn("totals", total_gains)
    )
    n_words, best_gain = col("words"), col("best")
    weight = _EVIDENCE_WORDS / greatest(n_words, lit(_EVIDENCE_WORDS))
    normalizer = aggregate(
        "totals",
        lit(0.0),
        lambda acc, total: acc + F.pow(10.0, (total - best_gain) * weight),
    )
    best_language = element_at(
        lit(profiles.languages), array_position("totals", best_gain).cast("int")
    )
    return combined.withColumn("best", array_max("totals")).select(
        "id",
        when(n_words > 0, best_language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(best_gain > 0, 1 / normalizer).otherwise(0.0).alias("score"),
    )


def _log_likelihood_gain(
    language_ids: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    return (
        np.log10(counts / totals[language_ids] * totals.max(initial=_MIN_TOTAL_COUNT))
        + _UNSEEN_PENALTY
    )


def _build_features(counts: pa.Table, totals: np.ndarray) -> Features:
    rows = counts.sort_by("key")
    language_ids = rows["language"].to_numpy()
    return Features(
        rows["key"].to_numpy(),
        language_ids,
        _log_likelihood_gain(language_ids, rows["n"].to_numpy(), totals),
    )


def _compute_word_gains(
    backoff: Broadcast, totals: np.ndarray, batches: Batches
) -> Batches:
    for batch in text_slices(batches):
        gains = -backoff.value.word_savings(batch["text"])
        word_idx, _ = expand_runs(batch["counts"].value_lengths().to_numpy())
        language_ids, counts = (
            field.to_numpy() for field in batch["counts"].flatten().flatten()
        )
        gains[word_idx, language_ids] += _log_likelihood_gain(
            language_ids, counts, totals
        )
        yield pa.record_batch(
            {
                "key": word_hashes(batch["text"]).view(np.int64),
                "gain": _to_list_array(gains),
            }
        )


def _score_batches(backoff: Broadcast, shards: int, batches: Batches) -> Batches:
    """Score texts, treating rare words as unseen. The first row of each output batch holds their lookup requests."""
    for batch in text_slices(
        b.slice(start, _SLICE_ROWS)
        for b in batches
        for start in range(0, len(b), _SLICE_ROWS)
    ):
        words = _extract_alphabetic_words(batch["text"])
        gains, keys = backoff.value.word_savings(words.vocabulary), word_hashes(
            words.vocabulary
        ).view(np.int64)
        totals = np.stack(
            [run_sums(column[words.codes], words.offsets) for column in gains.T.copy()],
            axis=1,
        )
        requests = _build_lookup_requests(
            words, keys, backoff.value.features[_WORD].lacks(keys), shards
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "words": np.diff(words.offsets),
                "savings": _to_list_array(totals),
                "requests": pa.ListArray.from_arrays(
                    [0, *[len(requests)] * len(batch)], requests
                ),
            }
        )


def _build_lookup_requests(
    words: Words, keys: np.ndarray, needs_lookup: np.ndarray, shards: int
) -> pa.StructArray:
    """Group words missing from the broadcast vocabulary by shard and build one request per group."""
    token_idx = np.flatnonzero(needs_lookup[words.codes])
    lookup_keys = keys[words.codes[token_idx]]
    row_offsets = np.searchsorted(words.offsets, token_idx, "right") - 1
    order = np.lexsort((lookup_keys, lookup_keys % shards))
    shard_ids, starts = np.unique(lookup_keys[order] % shards, return_index=True)
    fields = {"keys": [], "repeats": [], "places": []}
    for indices in np.split(order, starts)[1:]:
        unique_keys, counts = np.unique(lookup_keys[indices], return_counts=True)
        fields["keys"].append(unique_keys.astype("<i8").tobytes())
        fields["repeats"].append(
            counts.astype(f"<u{np.min_scalar_type(counts.max()).itemsize}").tobytes()
        )
        fields["places"].append(row_offsets[indices].astype("<u2").tobytes())
    packed = [pa.array(values, pa.binary()) for values in fields.values()]
    return pa.StructArray.from_arrays(
        [pa.array(shard_ids, pa.int32()), *packed], ["shard", *fields]
    )


def _process_lookup_requests(batches: Batches) -> Batches:
    """Load a shard's rare words, then sum their gains per text for each request. Words must precede requests."""
    word_chunks, key_index = [], None
    for batch in batches:
        if n_words := batch["row"].null_count:
            word_chunks.append(
                (
                    batch["key"][:n_words].to_numpy().copy(),
                    batch["gain"][:n_words].flatten().to_numpy().copy(),
                )
            )
        if n_words == len(batch) or not word_chunks:
            continue
        if key_index is None:
            word_chunks = [tuple(map(np.concatenate, zip(*word_chunks)))]
            key_index = pd.Index(word_chunks[0][0])
        gains = word_chunks[0][1].reshape(len(key_index), -1)
        for request in batch.slice(n_words).to_pylist():
            keys = np.frombuffer(request["keys"], "<i8")
            counts = np.frombuffer(
                request["repeats"], f"<u{len(request['repeats']) // len(keys)}"
            )
            matches = np.repeat(key_index.get_indexer(keys), counts)
            row_offsets, text_idx = np.unique(
                np.frombuffer(request["places"], "<u2")[matches >= 0],
                return_inverse=True,
            )
            if len(row_offsets):
                sums = np.stack(
                    [
                        np.bincount(text_idx, column)
                        for column in gains[matches[matches >= 0]].T
                    ],
                    axis=1,
                )
                yield pa.record_batch(
                    {
                        "row": row_offsets.astype(np.int64) + request["row"],
                        "gain": _to_list_array(sums),
                    }
                )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters and their combining marks. The regex runs only on distinct tokens."""
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"^\pM+|[^\pL\pM]\PL*", " "
    )
    subtokens = split_words(normalized)
    sizes = np.diff(subtokens.offsets)[tokens.codes]
    token_idx, offsets = expand_runs(sizes)
    codes = subtokens.codes[subtokens.offsets[tokens.codes][token_idx] + offsets]
    return Words(subtokens.vocabulary, codes, lengths_to_offsets(sizes)[tokens.offsets])


def _feature_keys(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words, or of the n-grams of the space-padded words, with each hash's word index."""
    if size == _WORD:
        return word_hashes(words).view(np.int64), np.arange(len(words))
    code_points = np.frombuffer(
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} ".encode("utf-32-le"),
        "<u4",
    )
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    word_idx, offsets = expand_runs(
        np.maximum(padded_lengths - size + 1, 0) if size > 1 else padded_lengths - 2
    )
    starts = lengths_to_offsets(padded_lengths)[word_idx] + offsets + (size == 1)
    keys = np.zeros(len(starts), np.uint64)
    for i in range(size):
        keys = (keys + code_points[starts + i]) * _HASH_MULTIPLIER
    return keys.view(np.int64), word_idx


def _split_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            for rows in text_slices([batch.filter(pc.equal(batch["lang"], language))]):
                yield language, rows


def _count_words(batches: Batches) -> Batches:
    for language, rows in _split_by_language(batches):
        words = _extract_alphabetic_words(rows["text"])
        counts = words.counts()
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(counts)),
                "text": words.vocabulary,
                "n": counts,
            }
        )


def _count_ngrams(longest_ngram: int, batches: Batches) -> Batches:
    for language, rows in _split_by_language(batches):
        for size in range(1, longest_ngram + 1):
            keys, word_idx = _feature_keys(rows["text"], size)
            counts = (
                pa.table({"key": keys, "n": rows["n"].take(word_idx)})
                .group_by("key", False)
                .aggregate([("n", "sum")])
            )
            labels = {
                "lang": pa.repeat(language, len(counts)),
                "size": pa.repeat(size, len(counts)),
            }
            yield from pa.table(
                {**labels, "key": counts["key"], "n": counts["n_sum"]}
            ).to_batches()
