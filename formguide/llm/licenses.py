"""Detect license notices by diagonal voting, using only built-in Spark functions.

Every word n-gram of a document is hashed and joined to its positions in the templates. A hit at document
position ``p`` and template position ``t`` votes for the diagonal ``p - t``. An exact copy puts all its votes
on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals
are therefore merged, and the span they cover is verified against the template.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from formguide.llm.expressions import ascii_lower, text_or_empty
from formguide.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_NGRAM_SIZE = 3
_MAX_DRIFT = 8
_MAX_TEMPLATE_BYTES = 64 * 1024 * 1024


def license_words(text: Column) -> Column:
    """Lowercase ASCII letters and split the text into words on non-alphanumeric ASCII characters."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.75
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_words`` and its license ``matches``, sorted by position.

    A match has ``first_word`` and ``last_word`` (zero-based, inclusive), the index of its ``template``, a
    ``label`` and a ``score``: the number of aligned template words divided by the template or span length,
    whichever is greater. Overlapping matches of different templates are all kept.

    Null or empty text has no words or matches, and long texts are never truncated. Rows with the same
    ``doc_id``, including null, are treated as one document. Other columns are ignored, and empty input returns
    an empty result.
    """
    spark = docs.sparkSession
    ngrams, rules = _build_template_tables(templates)
    if ngrams.nbytes > _MAX_TEMPLATE_BYTES:
        raise ValueError(
            "The templates are too large to broadcast; scan for them in several parts."
        )
    widths = sorted(set(ngrams["width"].to_pylist()))
    hits = _find_ngram_hits(docs, broadcast(spark.createDataFrame(ngrams)), widths)

    # The first aggregation deduplicates rows. All later steps reuse the partitioning by doc_id.
    diagonals = (
        hits.groupBy("doc_id", "template", "diagonal")
        .agg(
            F.max("n_words").alias("n_words"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            collect_set("confirmed").alias("confirmed"),
        )
        .repartition("doc_id")
        .join(broadcast(spark.createDataFrame(rules)), "template", "left")
    )
    spans = _merge_nearby_diagonals(diagonals)
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(collect_list(_verify_match(min_score))).alias("matches"),
    )


def _build_template_tables(templates: Sequence[Template]) -> tuple[pa.Table, pa.Table]:
    """Build a table of template n-grams with their positions, and a table of match rules per template."""
    ngrams, rules = [], []
    for template_id, template in enumerate(templates):
        words, bracketed = [], []
        for i, part in enumerate(
            re.split(r"[\[\]]", template.text.encode().lower().decode())
        ):
            part_words = re.findall(WORD_PATTERN, part)
            if i % 2:
                bracketed.append((len(words), len(words) + len(part_words)))
            words += part_words
        if not words:
            raise ValueError(f"The template of {template.label} has no words.")
        width = min(_NGRAM_SIZE, len(words))
        ngrams += [
            {
                "template": template_id,
                "place": pos,
                "width": width,
                "gram": " ".join(words[pos : pos + width]),
            }
            for pos in range(len(words) - width + 1)
        ]
        required_positions = [
            min(pos, len(words) - width)
            for start, end in bracketed
            for pos in range(start, max(start, end - width) + 1)
        ]
        drift = min(
            _MAX_DRIFT, (len(words) - sum(end - start for start, end in bracketed)) // 3
        )
        rules.append(
            (template_id, template.label, len(words), width, drift, required_positions)
        )
    if not rules:
        raise ValueError("A licence scan needs at least one template.")
    names = ["template", "label", "size", "width", "drift", "required"]
    types = [
        pa.int64(),
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.int64(),
        pa.list_(pa.int64()),
    ]
    return pa.Table.from_pylist(ngrams), pa.table(
        list(zip(*rules)), pa.schema(zip(names, types))
    )


def _find_ngram_hits(
    docs: DataFrame, ngrams: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram hit, always keeping each document's first position to preserve its word count."""

    def hash_ngram(words: Column, start: Column, width: int) -> Column:
        return xxhash64(
            lit(width), *[get(words, start + shift) for shift in range(width)]
        )

    words = col("words")
    pos = col("at")
    width = col("width")
    template_words = split("gram", " ")
    template_hash = coalesce(
        *[when(width == n, hash_ngram(template_words, lit(0), n)) for n in widths]
    )
    hashed = (
        docs.select("doc_id", license_words(text_or_empty()).alias("words"))
        .select(
            "*",
            explode(sequence(lit(0), greatest(size(words) - 1, lit(0)))).alias("at"),
        )
        .select(
            "*",
            explode(array(*[hash_ngram(words, pos, n) for n in widths])).alias("hash"),
        )
    )
    hits = hashed.join(ngrams.withColumn("hash", template_hash), "hash", "left").filter(
        width.isNotNull() | (pos == 0)
    )
    is_exact_match = array_join(F.slice(words, pos + 1, width.cast("int")), " ") == col(
        "gram"
    )
    return hits.select(
        "doc_id",
        "template",
        size(words).alias("n_words"),
        (pos - col("place")).alias("diagonal"),
        pos.alias("first_word"),
        (pos + width - 1).alias("last_word"),
        when(is_exact_match, col("place")).alias("confirmed"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals into spans when they are within the template's drift tolerance."""
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_span = col("diagonal") - lag("diagonal").over(window) > col("drift")
    with_span_ids = diagonals.withColumn("apart", starts_span).withColumn(
        "span", count_if("apart").over(window)
    )
    return with_span_ids.groupBy(
        "doc_id", "template", "span", "label", "size", "width", "required"
    ).agg(
        F.max("n_words").alias("n_words"),
        F.min("first_word").cast("long").alias("first_word"),
        F.max("last_word").alias("last_word"),
        flatten(collect_list("confirmed")).alias("confirmed"),
    )


def _verify_match(min_score: float) -> Column:
    """Return a match struct if a span's exact n-grams cover all required phrases and reach ``min_score``, else null."""
    covered = array_distinct(
        flatten(transform("confirmed", lambda i: sequence(i, i + col("width") - 1)))
    )
    score = size(covered) / greatest("size", col("last_word") - col("first_word") + 1)
    has_required = size(array_except("required", "confirmed")) == 0
    match = struct("first_word", "last_word", "template", "label", score.alias("score"))
    return when(has_required & (score >= min_score), match)
