from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit, timestamp_seconds, when

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support import make_df


def test_pipeline_applies_all_stages(spark, folder):
    clean_rows = [(doc_id, generate_text(doc_id, 150), "aa") for doc_id in range(10)]
    passage = generate_text(50, 30)
    rows = [
        *clean_rows,
        clean_rows[0],
        (10, None, "aa"),
        (11, "", None),
        (12, "12 34 !!", "aa"),
        (13, clean_rows[1][1].upper(), "aa"),
        (14, apply_random_edits(clean_rows[2][1], 1, 2), None),
        (15, f"{generate_text(15, 5_000)} {passage}", "aa"),
        # The email address is synthetic test data.
        (16, f"{generate_text(16, 40)} someone@example.com", "aa"),
    ]
    docs = make_documents(spark, rows)
    source = {
        "documents": docs,
        "benchmark": make_df(spark, [(1, passage)], "item_id long, text string"),
    }
    packed_df = corpus_pipeline.run(spark, source, folder)

    stage_outputs = {
        name: spark.read.parquet(f"{folder}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.columns == docs.columns for df in stage_outputs.values())
    assert {
        name: sorted(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    } == {
        "language_id": [0, *range(10), 13, 14, 15, 16],
        "near_dedup": [*range(10), 15, 16],
        "decontamination": [*range(10), 16],
        "pii": [*range(10), 16],
    }
    expected = [text for _, text, _ in clean_rows] + [
        f"{generate_text(16, 40)} <EMAIL>"
    ]
    redacted_rows = sorted(stage_outputs["pii"].collect())
    assert [(row.text, row.n_chars) for row in redacted_rows] == [
        (text, len(text)) for text in expected
    ]
    assert sorted(row.doc_id for row in packed_df.collect()) == [*range(10), 16]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample, name, stage):
    assert stage(spark, make_documents(spark, []), sample).collect() == []


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 5, 6, 20, 20, 21, 22, None]),
        ("near_dedup", [*range(7), 20, 22, None, None]),
        ("decontamination", [*range(7), 20, 20, 21, 22, None, None]),
        ("pii", [*range(7), 20, 20, 21, 22, None, None]),
        ("packing", [*range(7), 20, 20, 21, 22]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, sample, folder, name, expected
):
    text = generate_text(1, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, text, "aa")] * 2,
        (21, text),
        (22, generate_text(2, 30_000)),
        (None, text),
        (None,),
    ]
    extra_columns = {
        "a.b": lit(1),
        "tags": create_map(lit("k"), lit(1)),
        "seen": timestamp_seconds(lit(0)),
    }
    make_documents(spark, rows).withColumns(
        extra_columns | {"lang": when(col("doc_id") < 21, "aa")}
    ).write.parquet(folder)
    docs = spark.read.parquet(folder)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)


def test_resume_skips_completed_stages(spark, sample, folder, monkeypatch):
    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise OSError("The cluster is gone.")
            return docs.select("doc_id")

        return name, stage

    started_stages = []
    argv = ["--source", sample, "--output", folder, "--resume"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stub_stage(name) for name in ("first", "second", "third")],
    )
    with pytest.raises(OSError, match="gone"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert started_stages == ["first", "second", "second", "third"]
    assert (
        spark.read.parquet(f"{folder}/third").count()
        == spark.read.parquet(f"{sample}/documents.parquet").count()
    )
