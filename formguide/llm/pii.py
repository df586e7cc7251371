"""PII detection and redaction using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context words
raise or lower their score. Each text is processed within its own row, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from formguide.llm.expressions import extract_spans, let, prefix_scan, text_or_empty

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.1
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|placeholder|version|isbn|invoice|order|serial"
)
_CARD_WORDS = "card|visa|credit|debit|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|call|mobile|fax|telefon"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and expect 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), F.left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return length(_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(10, 15)


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``score`` is the base score of a validated span, and ``context`` lists the ``|``-separated words that boost it.
    ``clue`` is a cheap prefilter regex that must match every text that ``pattern`` matches; other texts are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] | None = None
    clue: str = ""


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
CONTACT_AND_CARD_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "e-?mail|mailto|contact|write|correo|courriel",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        "ip|host|server|address",
        _is_ip_address,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_WORDS, _is_card_number),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, _PHONE_WORDS, _is_phone_number
    ),
)

# The greedy card and phone patterns above consume adjacent numbers, invalidating the match. These are length-bounded.
ADJACENT_NUMBER_RECOGNIZERS = (
    Recognizer(
        "listed_card",
        r"(?<=[0-9] )[0-9]{15,16}\b|\b[0-9]{15,16}(?= [0-9])",
        0.6,
        _CARD_WORDS,
        passes_luhn,
        clue="[0-9]{15}",
    ),
    Recognizer(
        "listed_phone",
        r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ -]?[0-9]{3}[ -]?[0-9]{4}(?=[ .]+[0-9])",
        0.6,
        _PHONE_WORDS,
    ),
)
ACCOUNT_AND_SECRET_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.7,
        "iban|account|bank|transfer|konto|compte|cuenta",
        passes_mod97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social security",
        _is_issuable_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        _PHONE_WORDS,
        clue="[0-9]",
    ),
    Recognizer(
        "secret",
        r"(?<=(?i:token|secret|password|key)[\"']? ?[=:] ?[\"']?)(?=[\w/+-]{0,40}[0-9])[\w/+-]{16,}+",
        0.6,
        "token|secret|password|api",
        clue=r"[=:] ?[\"']?[\w/+-]{16}",
    ),
    Recognizer("access_key", r"AKIA[A-Z0-9]{16}\b", 0.7, "access|key|credentials"),
)
RECOGNIZERS = (
    CONTACT_AND_CARD_RECOGNIZERS
    + ADJACENT_NUMBER_RECOGNIZERS
    + ACCOUNT_AND_SECRET_RECOGNIZERS
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (see ``pii_spans``) for each input row, including duplicates.

    Null or empty texts have no spans, and long texts are never truncated. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", pii_spans(text_or_empty(), recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder named after the first span's kind. Null texts stay null.
    """
    text = col("text")
    spans = pii_spans(text_or_empty(), recognizers, min_score)
    masked = let(
        spans,
        lambda detected: when(
            size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return docs.withColumn("text", masked)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return validated spans scoring at least ``min_score``, with ``kind``, ``start``, ``end`` and ``score`` fields.

    Matches of each kind are leftmost and non-overlapping; a match that fails validation is dropped entirely.
    Offsets are in code points. Spans are sorted by start offset, then by recognizer order.
    """
    candidates = concat(
        *[
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    return transform(accepted, lambda span: span.dropFields("rank"))


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's spans. Spark does not expose match offsets, so derive them from match and gap lengths."""

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            match = get(matches, index)
            span = struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_span(recognizer, get(gaps, index), get(gaps, index + 1)).alias(
                    "score"
                ),
            )
            return when(recognizer.confirm(match), span) if recognizer.confirm else span

        lengths = transform(
            matches, lambda match, index: length(get(gaps, index)) + length(match)
        )
        return array_compact(
            transform(
                prefix_scan(lengths, lambda left, right: left + right), build_span
            )
        )

    parts = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches"),
        split(text, recognizer.pattern).alias("gaps"),
    )
    passes_prefilter = text.rlike(recognizer.clue or recognizer.pattern)
    return when(passes_prefilter, let(parts, locate_matches)).otherwise(
        array().cast(_SPANS_TYPE)
    )


def _score_span(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", F.right(before, lit(_CONTEXT_CHARS)), F.left(after, lit(_CONTEXT_CHARS))
    )

    def has_any(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    delta = _CONTEXT_BONUS * has_any(
        recognizer.context
    ) - _NEGATIVE_CONTEXT_PENALTY * has_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + delta, lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Concatenate the text between spans, inserting a placeholder for each span that overlaps no earlier span."""

    def build_gap(masked_end: Column, index: Column) -> Column:
        span = get(spans, index)
        end = greatest(masked_end, coalesce(span["start"], length(text)))
        placeholder = when(
            span["start"] >= masked_end, concat(lit("<"), upper(span["kind"]), lit(">"))
        )
        return struct(
            masked_end.alias("start"), end.alias("end"), placeholder.alias("mark")
        )

    def concat_gaps(gaps: Column) -> Column:
        parts = zip_with(
            extract_spans(text, gaps),
            gaps,
            lambda part, gap: concat_ws("", part, gap["mark"]),
        )
        return array_join(parts, "")

    return let(
        transform(prefix_scan(array_prepend(spans["end"], 0), greatest), build_gap),
        concat_gaps,
    )
