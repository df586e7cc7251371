import pytest
import regex

from formguide.llm.decontamination import (
    find_contained_items,
    contamination_report,
    drop_contaminated,
)
from formguide.llm.queries import benchmark_contamination
from formguide.llm.sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, make_df


def make_benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def shingles(text, width=5):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


@pytest.mark.parametrize("large", [False, True])
def test_contained_items_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    passages = [
        generate_text(100 + size, size)
        for size in (5, 6, 8, 12, 20, 21, 36, 37, 68, 300)
    ]
    items = list(enumerate([*passages, passages[3], None, "", "one"]))
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        f"{generate_text(1, 30_000)} {passages[0]}",
        passages[4].upper().replace(" ", "!!\n"),
    ]
    for seed, passage in enumerate(passages * 6):
        words = passage.split()
        prefix = " ".join(words[: 4 + (3 * (len(words) - 4)) // 4 + seed // 10 % 3 - 1])
        texts += [
            f"{generate_text(seed, seed * 20)} {prefix}",
            f"{apply_random_edits(passage, seed, seed // 20)} {generate_text(seed, seed)}",
        ]
    rows = list(enumerate(texts))
    shingles_by_doc = {
        doc_id: {shingle for width in range(1, 6) for shingle in shingles(text, width)}
        for doc_id, text in rows
    }
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, text in items
        if (item_shingles := shingles(text))
        for doc_id, doc_shingles in shingles_by_doc.items()
        if 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
    ]
    assert any(containment == 0.75 for *_, containment in expected)
    matches_df = find_contained_items(
        make_documents(spark, rows + rows[9:20]),
        make_benchmark(spark, items + items[:2]),
    )
    assert_same_rows(matches_df, expected)


def test_finds_items_shorter_than_shingle_width_in_longer_documents(spark):
    items = [
        "Alpha",
        "beta gamma",
        "one, two, three",
        "red green blue black",
        generate_text(7, 9),
    ]
    contaminated_texts = [
        f"alpha {generate_text(1, 50)}",
        f"{generate_text(2, 50)} BETA gamma",
        "zero one two three",
        f"ka {items[3]} {items[4]}",
    ]
    clean_texts = ["alphabet", "gamma beta", "one two ka three", "red green blue"]
    source = {
        "documents": make_documents(spark, enumerate(contaminated_texts + clean_texts)),
        "benchmark": make_benchmark(spark, enumerate(items)),
    }
    assert_same_rows(
        find_contained_items(*source.values()),
        [*((i, i, 1.0) for i in range(4)), (3, 4, 1.0)],
    )
    assert_matches_sql(
        contamination_report(*source.values()), BENCHMARK_CONTAMINATION_SQL, source
    )


def test_benchmark_contamination_matches_sql(spark, sample):
    source = {
        name: spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    report_df = benchmark_contamination(spark, sample)
    assert_matches_sql(report_df, BENCHMARK_CONTAMINATION_SQL, source)
    assert_native_plan(report_df)


def test_drops_only_contaminated_rows(spark):
    docs = make_documents(
        spark,
        [
            (1, f"{generate_text(1, 99)} {generate_text(2, 15)}"),
            (2, generate_text(3, 99)),
            (3, None),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, [(1, generate_text(2, 15))])
    )
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3, 3]


def test_handles_empty_inputs(spark):
    assert (
        contamination_report(
            make_documents(spark, []), make_benchmark(spark, [(1, "one")])
        ).collect()
        == []
    )
    assert contamination_report(
        make_documents(spark, [(1, "one")]), make_benchmark(spark, [])
    ).collect() == [(1, False, 0, 0.0)]
