"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id words at hash size item score component count n key row spans length sequence_id kept rank turns".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "12 + 34",
    "É\u0301 İ \u212a \u00a0 \U0001f600 \ufeff\x00 \x1c",
    "x" * 30_000,
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang``, plus conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: node for node in node_ids}
    for edge in edges:
        low, high = sorted(components[endpoint] for endpoint in edge)
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
