"""CLI for the corpus operators: ``python -m formguide.llm JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from formguide.errors import DataError, SourceError
from formguide.llm import queries
from formguide.runtime import session_builder

JOBS = (
    queries.document_languages,
    queries.document_classes,
    queries.embedding_classes,
    queries.benchmark_contamination,
    queries.personal_data_report,
    queries.license_report,
    queries.language_model_scores,
    queries.formatted_chats,
    queries.packed_sequences,
    queries.training_sequences,
    queries.exported_token_pieces,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and write its result to a new ``<output>/<job>`` directory. Return exit code 1 on invalid input."""
    options = vars(_parser().parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    if "output" in inspect.signature(job).parameters:
        options["output"] = f"{output}/token_matrices"
    spark = session_builder(f"formguide {job.__name__}").getOrCreate()
    try:
        job(spark, source, **options).write.parquet(f"{output}/{job.__name__}")
    except (SourceError, DataError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formguide.llm",
        description="Prepare a text corpus for training, on Spark.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            required=True,
            help="the folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder in which the result gets a new folder",
        )
        if "tokenizers" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizers",
                help="the folder with word_bpe_49k.json; default: TOKENIZER_DIR",
            )
    return parser
