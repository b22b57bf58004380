"""Column expressions for arrays and spans that scale near-linearly to very long texts."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the inclusive prefix scan of an array (the cumulative sum by default).

    The stride doubles on each pass. Appending to an accumulator array instead would copy it once
    per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(x, F.get(acc, i - stride))
            ),
        )

    max_exponent = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), max_exponent), values, scan_step)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span (zero-based `start`, exclusive `end`, in code points).

    Slices a fixed-width encoding because UTF-8 would require a scan from the start for every span.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )
