"""From raw documents to packed training sequences: identify, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, including extra columns of any name. Texts are never truncated, and empty
input produces empty output.

Run it as ``spark-submit corpus_pipeline.py --source FOLDER --output FOLDER [--resume]``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from formguide.llm.decontamination import drop_contaminated
from formguide.llm.language_id import filter_by_language_score, learn_languages
from formguide.llm.minhash_dedup import drop_near_duplicates
from formguide.llm.packing import pack_documents
from formguide.llm.pii import redact_pii
from formguide.llm.queries import SEPARATOR_ID, SEQUENCE_TOKENS
from formguide.llm.tokens import word_bpe
from formguide.runtime import resolve_output_dir, session_builder
from formguide.sources import open_source
from formguide.sources.stored import find_paths


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in any language listed in ``lang``. Drop null texts and texts with no letters.

    The filter depends only on the text, so duplicate rows and nulls in other columns (even ``lang``) do not affect it.
    """
    return filter_by_language_score(docs, learn_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster. Texts with no words never match.

    Identical rows are deduplicated. Rows with a null ``doc_id`` are excluded from comparison and kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept.

    Rows sharing a ``doc_id`` are kept or dropped together. Rows with a null ``doc_id`` are kept.
    """
    return drop_contaminated(docs, open_source(spark, sf_dir).raw("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    Null text stays null and has a null length. Overlapping matches are merged into one placeholder.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty.

    Duplicate rows are each packed and rows with a null ``doc_id`` are skipped. Chunks of equal length are
    ordered by ``doc_id``.
    """
    return pack_documents(docs, word_bpe(SEPARATOR_ID), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``<output>/<stage>`` and reading it back.

    With ``resume``, leading stages completed by a previous run on the same input are read instead of recomputed.
    Output is never overwritten, so the directory of a partially written stage must be deleted manually.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = open_source(spark, sf_dir).raw("documents")
    for name, stage in STAGES:
        resume = resume and bool(find_paths(spark, f"{output_dir}/{name}", "_SUCCESS"))
        if not resume:
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder in which every stage gets a new folder",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    run(
        session_builder("corpus pipeline").getOrCreate(),
        args.source,
        args.output,
        args.resume,
    )


if __name__ == "__main__":
    main()
