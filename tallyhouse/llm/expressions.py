"""Column expression helpers for operators implemented in native Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def let_both(
    first: Column, second: Column, body: Callable[[Column, Column], Column]
) -> Column:
    return let(first, lambda a: let(second, lambda b: body(a, b)))


def evaluate_once(value: Column, name: str) -> Column:
    """Alias ``value`` so that predicate pushdown cannot re-evaluate it in downstream filters."""
    return F.explode(F.array(value)).alias(name)


def find_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches. A single-character split is twice as fast as a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over a non-empty array of non-negative integers.

    Appending to an array copies it, so a plain fold is quadratic. Doubling the stride avoids that.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v)).cast("int")), v, scan_step
        ),
    )
