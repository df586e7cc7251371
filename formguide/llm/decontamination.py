"""Detect benchmark contamination in long documents using only built-in Spark functions.

Similarity is uninformative when sizes differ by orders of magnitude, so matching uses containment: the fraction
of an item's shingles that appear in a document. Items and documents are partitioned by size. An item's MinHash
sketch is its k smallest shingle hashes, with k chosen per pair of size partitions. To avoid false negatives, k
exceeds the number of missing shingles allowed for the partition's largest item. It also grows with the
document's partition, because long documents match more hashes by chance. Documents are joined to the sketches,
and candidates with enough matches are verified against the exact shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    split,
    when,
    xxhash64,
)

from formguide.llm.expressions import text_or_empty
from formguide.operators.joins import broadcast_if_small, join_lookup
from formguide.runtime import materialize, materialize_with_metrics

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Sizes within one partition differ by at most these factors.
_ITEM_SIZE_LOG_BASE = 2.0
_DOCUMENT_SIZE_LOG_BASE = 8.0


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs with at least ``min_percent`` percent containment.

    ``containment`` is the fraction of the item's distinct shingles found in the document. Words are lowercased
    runs of letters and digits, so matching ignores case and punctuation. An item shorter than ``shingle_words``
    is a single shingle and matches wherever its words appear consecutively. Texts are never truncated.

    Rows with the same ``doc_id`` are treated as one document, and duplicate items count once. Rows with a null
    ``doc_id``, null text or no words never match. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    tokenized_docs = docs.select("doc_id", _words().alias("words"))
    item_shingles, widths = _item_shingles(benchmark, shingle_words, min_percent)
    candidates = materialize(
        _find_candidate_pairs(tokenized_docs, item_shingles, widths, min_percent)
    )

    candidate_docs = tokenized_docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
    )
    doc_shingles = _shingles(candidate_docs, widths).select("doc_id", "shingle")
    item_lookup = item_shingles.select(
        "shingle", "item", "item_id", "item_size", "rank"
    )
    matches = join_lookup(doc_shingles, item_lookup, ["shingle"], "inner").groupBy(
        "doc_id", "item", "item_id", "item_size"
    )
    overlaps = matches.agg(F.size(collect_set("rank")).alias("shared"))
    return overlaps.filter(
        100 * col("shared") >= min_percent * col("item_size")
    ).select(
        "doc_id", "item_id", (col("shared") / col("item_size")).alias("containment")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return each input row's ``contaminated`` flag, matched item count and maximum ``containment``."""
    matches_by_doc = find_contained_items(docs, benchmark, **settings).groupBy("doc_id")
    summary = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    report = (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input schema."""
    contaminated_ids = materialize(
        find_contained_items(docs, benchmark, **settings).select("doc_id").distinct()
    )
    return docs.join(broadcast_if_small(contaminated_ids), "doc_id", "anti").to(
        docs.schema
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into one ``shingle`` and ``hash`` per width and position.

    ``places`` is the number of shingle positions in the text at that width.
    """
    words, position, width = col("words"), col("at"), lit(widths[0])
    tokens = [get(words, position + offset) for offset in range(max(widths))]
    if len(widths) > 1:
        df, width = df.withColumn("width", explode(lit(widths))), col("width")
        tokens = [when(width > offset, token) for offset, token in enumerate(tokens)]
    n_positions = greatest(F.size(words) - width + 1, lit(1))
    return df.withColumn("at", explode(sequence(lit(0), n_positions - 1))).withColumns(
        {
            "places": n_positions,
            "hash": xxhash64(*tokens),
            "shingle": concat_ws(" ", *tokens),
        }
    )


def _item_shingles(
    benchmark: DataFrame, width: int, min_percent: int
) -> tuple[DataFrame, list[int]]:
    """Return each item's distinct shingles ranked by hash, and the shingle widths that occur.

    ``partition_slack`` is the number of missing shingles allowed for the largest item in the size partition.
    Documents must be shingled at every returned width.
    """
    item_key = xxhash64("item_id", text_or_empty()).alias("item")
    shingles = _shingles(
        benchmark.select(item_key, "item_id", _words().alias("words")), [width]
    )
    distinct_shingles = (
        shingles.select("item", "item_id", "hash", "shingle")
        .filter(col("shingle") != "")
        .distinct()
    )
    item_window = Window.partitionBy("item")
    ranked = distinct_shingles.withColumns(
        {
            "item_size": count("*").over(item_window),
            "rank": row_number().over(item_window.orderBy("hash", "shingle")),
        }
    )
    max_size = greatest(
        "item_size",
        F.pow(
            _ITEM_SIZE_LOG_BASE, _size_partition(col("item_size"), _ITEM_SIZE_LOG_BASE)
        ),
    )
    item_shingles, width_flags = materialize_with_metrics(
        ranked.withColumn(
            "partition_slack", _max_missing_shingles(max_size, min_percent)
        ),
        **{
            str(size): F.max(F.size(split("shingle", " ")) == size)
            for size in range(1, width + 1)
        },
    )
    return item_shingles, [
        int(size) for size, is_present in width_flags.items() if is_present
    ] or [width]


def _find_candidate_pairs(
    docs: DataFrame, item_shingles: DataFrame, widths: list[int], min_percent: int
) -> DataFrame:
    """Return document-item pairs where the missing sketch hashes do not exceed the limit for the whole item."""
    max_document_size = lit(2**31)
    sketches = item_shingles.filter(
        col("rank") <= _sketch_size(max_document_size)
    ).drop("shingle", "item_id")
    matches = join_lookup(
        _shingles(docs, widths).select("doc_id", "places", "hash"),
        sketches,
        ["hash"],
        "inner",
    )
    max_missing = _max_missing_shingles(col("item_size"), min_percent)
    sized = matches.withColumn("sketch_size", _sketch_size(col("places")))
    eligible = sized.filter(
        (col("rank") <= col("sketch_size"))
        & (col("places") >= col("item_size") - max_missing)
    )
    matched_ranks = eligible.groupBy("doc_id", "item", "item_size", "sketch_size").agg(
        collect_set("rank").alias("ranks")
    )
    return matched_ranks.filter(
        F.size("ranks") >= col("sketch_size") - max_missing
    ).select("doc_id", "item")


def _sketch_size(document_size: Column) -> Column:
    return least(
        "item_size",
        col("partition_slack")
        + 1
        + _size_partition(document_size, _DOCUMENT_SIZE_LOG_BASE),
    )


def _size_partition(size: Column, log_base: float) -> Column:
    return ceil(log(log_base, size))


def _max_missing_shingles(size: Column, min_percent: int) -> Column:
    return floor(size * (100 - min_percent) / 100)
