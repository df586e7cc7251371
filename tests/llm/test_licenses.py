import re

import pytest

from formguide.llm.license_templates import TEMPLATES, Template
from formguide.llm.licenses import scan_licenses
from formguide.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents,
    generate_text,
)
from tests.support import assert_same_rows

NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
MIT_NOTICE = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def names_by_brute_force(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    positions = range(len(words))
    matches = [
        (start, label)
        for label, name in NAMES.items()
        for start in positions
        if words[start : start + len(name)] == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_license_name_occurrences(spark, sample):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License",
        "mit_LICENSE-mit.license apache\nlicense",
        "submit license, MİT license, mit licenses, mit\u00a0license, general public",
        "general general public license mit mit license",
        "apache license " * 3_000,
        f"{generate_text(1, 40_000)} GNU General Public License",
    ]
    sample_rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = [*((-1 - i, text) for i, text in enumerate(texts)), *map(tuple, sample_rows)]
    report_df = license_report(
        spark, {"documents": make_documents(spark, rows + rows[7:9])}
    )
    report_rows = report_df.collect()
    assert_same_rows(
        [row[:6] for row in report_rows], [names_by_brute_force(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in report_rows
    )
    assert_native_plan(report_df)


def test_merges_nearby_alignment_diagonals_into_one_verified_span(spark):
    # Deliberately alter the notice to exercise fuzzy matching.
    modified_notice = MIT_NOTICE.replace("free of charge, ", "").replace(
        "to deal", "as they please to deal"
    )
    texts = [
        f"{generate_text(1, 50)} {modified_notice} {generate_text(2, 50)}",
        MIT_NOTICE[:150],
        f"{MIT_NOTICE} {MIT_NOTICE}",
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(make_documents(spark, enumerate(texts))).collect()
    }
    (match,) = matches_by_doc[0]
    assert (match.label, match.first_word, match.last_word) == (
        "mit",
        50,
        49 + len(re.findall(r"\w+", modified_notice)),
    )
    assert 0.9 < match.score < 1
    assert matches_by_doc[1] == []
    assert [match.score for match in matches_by_doc[2]] == [1.0, 1.0]


def test_templates_match_themselves_and_keywords_distinguish_similar_licenses(spark):
    texts = [re.sub(r"[\[\]]", "", template.text) for template in TEMPLATES]
    gpl_notice = next(text for text in texts if text.startswith("This program"))
    docs = make_documents(
        spark,
        [
            *enumerate(texts),
            (-1, gpl_notice.replace("GNU General", "GNU Lesser General")),
        ],
    )
    matches_by_doc = {row.doc_id: row.matches for row in scan_licenses(docs).collect()}
    assert all(
        any(match.template == i and match.score == 1 for match in matches_by_doc[i])
        for i in range(len(texts))
    )
    assert [
        (match.label, match.last_word - match.first_word + 1)
        for match in matches_by_doc[-1]
    ] == [("lgpl", 4), ("gpl", 3)]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents(spark, []), [Template("none", "...")])
