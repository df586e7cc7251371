import hashlib
import random
import re

from formguide.llm.pii import find_pii, redact_pii
from formguide.llm.queries import personal_data_report
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_native_plan, make_documents
from tests.support import assert_same_rows

# All addresses, numbers and credentials in this file are synthetic test data.
FRAGMENTS = [
    "a@b.co",
    "@",
    ".",
    "-",
    " ",
    "+",
    "1",
    "255",
    "256",
    "00",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]
FRAGMENTS += [
    "10.0.0.1",
    "é",
    "\U0001f600",
    "\ufeff",
    "_",
    "x",
    "\n",
    "(",
    "12345678901234567890",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_brute_force(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, validator)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1_500)),
    ]
    rows = [*enumerate(texts), (20, texts[20])]
    report_df = personal_data_report(spark, {"documents": make_documents(spark, rows)})
    report_rows = report_df.collect()

    def build_expected_row(doc_id, text):
        spans = spans_by_brute_force(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in RULES]
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    assert_same_rows(
        [row[:6] for row in report_rows], [build_expected_row(*row) for row in rows]
    )
    assert all(
        set(spans_by_brute_force(texts[row.doc_id])) <= set(row.spans.split(","))
        for row in report_rows
    )
    assert_native_plan(report_df)


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "x" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.co " * 10_000,
    ]
    docs = make_documents(spark, enumerate(texts))
    assert [len(row.spans) for row in sorted(find_pii(docs).collect())] == [
        0,
        0,
        0,
        1,
        10_000,
    ]
    assert [row.text for row in sorted(redact_pii(docs).collect())] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 10_000,
    ]


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.7)],
        "GB83 WEST 1234 5698 7654 32": [],
        "my card 4111111111111111": [("card", 1.0)],
        "4111111111111111 is a dummy": [("card", 0.6)],
        "my card 4111111111111112": [],
        "4111111111111112 4111111111111111": [("listed_card", 0.6)],
        "+1 (555) 010-0199 4111111111111111": [
            ("listed_phone", 0.6),
            ("listed_card", 0.6),
        ],
        "SSN: 219-09-9999": [("ssn", 0.7)],
        "part 219-09-9999": [],
        "ssn 000-09-9999": [],
        "call (555) 010-0199 today": [("local_phone", 0.6)],
        "call +1 (555) 010-0199": [("phone", 0.9)],
        'token = "0123456789abcdef0123"': [("secret", 0.9)],
        "the key: internationalisation": [],
    }
    pii_rows = sorted(find_pii(make_documents(spark, enumerate(cases))).collect())
    assert [
        [(span.kind, span.score) for span in row.spans] for row in pii_rows
    ] == list(cases.values())


def test_redaction_modifies_only_pii_spans(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "\U0001f600 a@b.co\ufeff 10.0.0.1.": "\U0001f600 <EMAIL>\ufeff <IP>.",
        "to x@10.0.0.1.org or +1 555 010 0199": "to <EMAIL> or <PHONE>",
    }
    docs = make_documents(spark, enumerate(cases))
    redacted_df = redact_pii(docs)
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())
    assert_same_rows(redacted_df.drop("text"), docs.drop("text"))


def test_handles_empty_input(spark):
    assert (
        find_pii(make_documents(spark, [])).collect()
        == redact_pii(make_documents(spark, [])).collect()
        == []
    )
