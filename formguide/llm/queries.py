"""Queries that apply each operator to a full source table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from formguide.llm.chat import format_chats, collect_turns
from formguide.llm.decontamination import contamination_report
from formguide.llm.embedding_dedup import near_duplicate_vectors
from formguide.llm.language_id import identify_languages, learn_languages
from formguide.llm.language_model import score_documents, train_language_model
from formguide.llm.license_templates import NAME_PHRASES
from formguide.llm.licenses import scan_licenses
from formguide.llm.minhash_dedup import near_duplicate_classes
from formguide.llm.packing import assemble_sequences, pack_documents
from formguide.llm.pii import CONTACT_AND_CARD_RECOGNIZERS, find_pii
from formguide.llm.token_matrices import stored_pieces, write_token_matrices
from formguide.llm.tokens import word_bpe
from formguide.sources import SourceLike, open_source

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
END_OF_TEXT_ID = 49407


def packed_sequences(
    spark: SparkSession, source: SourceLike, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a packed sequence of at most 2048 tokens."""
    return pack_documents(
        _documents(spark, source), word_bpe(SEPARATOR_ID, tokenizers), SEQUENCE_TOKENS
    )


def training_sequences(
    spark: SparkSession, source: SourceLike, tokenizers: str | None = None
) -> DataFrame:
    """Return each packed sequence with its token ids and document start offsets."""
    plan = packed_sequences(spark, source, tokenizers)
    return assemble_sequences(
        _documents(spark, source),
        plan,
        word_bpe(SEPARATOR_ID, tokenizers),
        SEQUENCE_TOKENS,
    )


def formatted_chats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Format each conversation as one training text, with the spans that contribute to the loss."""
    return format_chats(collect_turns(open_source(spark, source).raw("conversations")))


def license_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the positions of the three common license names, all detected licenses and the top score per document."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    name_matches = F.filter(
        matches, lambda match: match["template"] < len(NAME_PHRASES)
    )
    return scan_licenses(_documents(spark, source)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["first_word"]).alias("first_word"),
        array_max(name_matches["first_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each document's log10 probability under models trained with one of seven folds held out."""
    docs = _documents(spark, source)
    held_out = _held_out(7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each vector's neighbor count and connected component at cosine similarity >= 0.95."""
    return near_duplicate_vectors(open_source(spark, source).raw("embeddings"))


def document_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 over five-word shingles."""
    return near_duplicate_classes(_documents(spark, source))


def benchmark_contamination(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Flag whether each document contains at least 75% of any benchmark item's five-word shingles."""
    return contamination_report(
        _documents(spark, source), open_source(spark, source).raw("benchmark")
    )


def document_languages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict each document's language, training on the document labels with one of four folds held out."""
    docs = _documents(spark, source)
    held_out = _held_out(4)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [recognizer.kind for recognizer in CONTACT_AND_CARD_RECOGNIZERS]
    return find_pii(_documents(spark, source)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exported_token_pieces(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as packed token matrices, then read the files back and return one row per piece."""
    encoding = word_bpe(END_OF_TEXT_ID, tokenizers)
    return stored_pieces(
        write_token_matrices(
            _documents(spark, source), encoding, output, capacity=SEQUENCE_TOKENS
        )
    )


def _documents(spark: SparkSession, source: SourceLike) -> DataFrame:
    return open_source(spark, source).raw("documents")


def _held_out(num_folds: int) -> Column:
    """Check whether a document hashes to the one fold out of ``num_folds`` that is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 2
