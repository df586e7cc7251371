"""Column expressions that process long strings and arrays in near-linear time."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    substring,
    transform,
    translate,
    when,
)

_UTF32_MARK = b"\x00\x00\xfe\xff"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    is_ascii = F.length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log2(size) passes. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))
        return aggregate(
            transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring for each span (``start``, ``end``: zero-based code point offsets, end exclusive).

    ``substring`` would rescan the text from the start for every span; fixed-width UTF-32 can be sliced directly.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        start = (4 * span["start"] + 1).cast("int")
        length = (4 * (span["end"] - span["start"])).cast("int")
        return decode(
            concat(lit(_UTF32_MARK), substring(utf32, start, length)), "UTF-32"
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
    )
