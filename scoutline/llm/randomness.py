"""Tests of whether a token is a random string of its encoding, as built-in column functions.

Every test gives a p-value: the chance that a truly random token of the same length and alphabet
looks at least as orderly. Words, names and paths get small ones.
"""

from __future__ import annotations

import math
import string
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.llm.spans import let

_LETTERS = string.ascii_uppercase + string.ascii_lowercase

# The alphabets that keys are written in, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower_base32": string.ascii_lowercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + _LETTERS,
    "base64": _LETTERS + string.digits + "+/",
    "base64url": _LETTERS + string.digits + "-_",
}
CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[0-9]", "[^A-Za-z0-9]")

_EPSILON = 1e-300


def infer_encoding(token: Column) -> Column:
    """The ``name`` and ``alphabet`` of the smallest encoding that can write the token, or null."""
    return F.coalesce(
        *(
            F.when(
                F.btrim(token, F.lit(alphabet)) == "",
                F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
            )
            for name, alphabet in ENCODINGS.items()
        )
    )


def normal_tail(z: Column) -> Column:
    """The chance of a standard normal value above z, within 0.3% (Borjesson and Sundberg, 1979)."""

    def tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        beyond = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, beyond).otherwise(1 - beyond)

    return let(z, tail)


def chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The chance of a larger chi-squared statistic, by the cube root of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return normal_tail((F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    """A z that is undefined, because nothing varies, counts as certain order."""
    return F.coalesce(2 * normal_tail(F.abs(z)), F.lit(0.0))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Chi-squared test that all symbols of the alphabet are equally likely."""
    n, k = F.length(token), F.length(alphabet)
    symbols = F.split(alphabet, "")
    squares = F.transform(
        symbols, lambda symbol: (n - F.length(F.replace(token, symbol))) ** 2
    )
    return chi_squared_tail(_array_sum(squares) * k / n - n, k - 1)


def class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """The same with capitals, small letters, digits and signs pooled, which suits short tokens."""

    def term(pattern: str) -> Column:
        share = F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        expected = share * F.length(token)
        return F.try_divide(
            (F.regexp_count(token, F.lit(pattern)) - expected) ** 2, expected
        )

    terms = F.filter(F.array(*map(term, CHARACTER_CLASSES)), lambda it: it.isNotNull())
    return let(terms, lambda it: chi_squared_tail(_array_sum(it), F.size(it) - 1))


def runs_test(values: Column, alphabet: Column) -> Column:
    """Test of the number of runs within the lower and the upper half of the alphabet."""
    middle = F.length(alphabet) / 2
    steps = F.size(values) - 1
    switches = F.filter(
        values, lambda value, i: (value < middle) != (F.get(values, i + 1) < middle)
    )
    return _two_sided_p_value(F.try_divide(2 * F.size(switches) - steps, F.sqrt(steps)))


def serial_correlation_test(values: Column) -> Column:
    """Test that a symbol's value says nothing about the next one's, taken round in a circle."""
    n = F.size(values)

    def z_score(centred: Column) -> Column:
        products = F.transform(centred, lambda value, i: value * centred[(i + 1) % n])
        squares = F.transform(centred, lambda value: value * value)
        correlation = F.try_divide(_array_sum(products), _array_sum(squares))
        return (correlation + F.try_divide(F.lit(1), n - 1)) * F.sqrt(n + 2)

    centred = let(
        _array_sum(values) / n, lambda mean: F.transform(values, lambda it: it - mean)
    )
    return _two_sided_p_value(let(centred, z_score))


def combined_p_value(token: Column, alphabet: Column) -> Column:
    """The four tests' p-values combined into one, by Fisher's method."""

    def evidence(values: Column) -> Column:
        p_values = (
            symbol_uniformity_test(token, alphabet),
            class_uniformity_test(token, alphabet),
            runs_test(values, alphabet),
            serial_correlation_test(values),
        )
        return reduce(add, (-F.log(F.greatest(p, F.lit(_EPSILON))) for p in p_values))

    values = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
    )
    return let(
        let(values, evidence), lambda x: F.exp(-x) * (1 + x + x**2 / 2 + x**3 / 6)
    )


def drop_nonrandom_spans(tested: Column, rate: float) -> Column:
    """Of spans with a ``p_value``, those left once the demonstrably orderly ones are dismissed.

    This is the step-up rule of Benjamini and Hochberg with weights in proportion to length, since
    the tests have more power on longer tokens (Genovese, Roeder and Wasserman, 2006). On average
    at most ``rate`` of the dismissed spans are really random.
    """

    def length(span: Column) -> Column:
        return span["end"] - span["start"]

    def weighted(span: Column) -> Column:
        return span["p_value"] / length(span)

    def survivors(spans: Column) -> Column:
        def cutoff(all_lengths: Column) -> Column:
            ascending = F.sort_array(F.transform(spans, weighted))
            below_line = F.filter(
                ascending, lambda p, i: p <= (i + 1) * rate / all_lengths
            )
            return F.coalesce(F.array_max(below_line), F.lit(-1.0))

        last_dismissed = let(_array_sum(F.transform(spans, length)), cutoff)
        return let(
            last_dismissed, lambda last: F.filter(spans, lambda it: weighted(it) > last)
        )

    return let(tested, survivors)
