"""Detect passwords, tokens and keys in text using built-in functions, without a shuffle.

Three base regexes match known secret formats. In addition, each long token goes through randomness
tests for its inferred encoding. Identifiers, paths and padding are rejected as non-random, and the
remaining tokens are reported as keys. A token that matches no encoding, such as a URL path with
both slashes and hyphens, is split and each part is tested separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.llm.batches import text_or_empty
from scoutline.llm.randomness import (
    combined_p_value,
    infer_encoding,
    drop_nonrandom_spans,
)
from scoutline.llm.spans import let, mask_spans, find_spans, prefix_scan, with_text

BASE_KINDS = ("assign", "access", "hex")
ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
ASSIGNMENT = ASSIGNED_NAME + "[A-Za-z0-9+/_.=-]++"
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}+"
HEX_KEY = "[0-9a-f]{24,}+"

# Tokens that skip the randomness tests: words, compounds and numbers, which are plain text in any
# encoding, and tokens that a base pattern already matches in full.
SKIP_TEST_PATTERN = (
    f"^(?:[A-Z]?[a-z_/-]++|[A-Z_/-]++|[0-9+_/-]++|{ACCESS_KEY}|{HEX_KEY})=*$"
)

# Path segments before and after a key, as in "keys/v1/<key>/revoke".
PATH_WORDS = "(?:v[0-9]|[a-z]{3,}+)(?:[+/_-](?:v[0-9]|[a-z]++)(?![A-Za-z0-9]))*+"
PATH_PREFIX = f"^/*+{PATH_WORDS}[+/_-]"
PATH_SUFFIX = f"(?:[+/_-]{PATH_WORDS})?/?$"

MASK = "[REDACTED]"


def secret_spans(text: Column, min_length: int = 20, fdr: float = 0.01) -> Column:
    """Return the spans of all secrets in a text of any length. Null is treated as empty text.

    Each span has a ``kind`` and a ``value_start``, the offset of the secret itself (after the name,
    in an assignment). The kind is one of ``BASE_KINDS``, or ``random_<encoding>`` for a token of at
    least ``min_length`` characters that passes the randomness tests; only those have a ``p_value``.
    The tokens of a text are tested jointly at false discovery rate ``fdr``. Spans of different
    kinds may overlap. They are sorted by start, with ties broken by kind in the order above.
    """

    def tag_spans(
        spans: Column, rank: int, get_value_start=lambda span: span["start"]
    ) -> Column:
        is_base = rank < len(BASE_KINDS)
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(rank).alias("rank"),
                span["end"].alias("end"),
                (F.lit(BASE_KINDS[rank]) if is_base else span["kind"]).alias("kind"),
                get_value_start(span).alias("value_start"),
                (F.lit(None).cast("double") if is_base else span["p_value"]).alias(
                    "p_value"
                ),
            ),
        )

    def skip_name(span: Column) -> Column:
        return span["start"] + F.length(
            F.regexp_extract(span["value"], ASSIGNED_NAME, 0)
        )

    def scan(text: Column, tokens: Column) -> Column:
        assignments = tag_spans(
            find_spans(text, ASSIGNMENT, _contains_either(text, ":", "=")), 0, skip_name
        )
        long_tokens = find_spans(text, pattern, F.exists(tokens, _is_testable))
        spans = F.concat(
            F.filter(
                assignments, lambda x: x["end"] - x["value_start"] >= MIN_ASSIGNED_CHARS
            ),
            tag_spans(find_spans(text, ACCESS_KEY, F.size(tokens) > 0), 1),
            tag_spans(
                find_spans(text, HEX_KEY, F.exists(tokens, lambda x: x.rlike(HEX_KEY))),
                2,
            ),
            tag_spans(_find_random_tokens(long_tokens, min_length, fdr), 3),
        )
        return F.transform(F.sort_array(spans), lambda span: span.dropFields("rank"))

    if not 2 <= min_length <= 20:
        raise ValueError("The least length of a tested token must be from 2 to 20")
    # Access and hex keys only occur inside these tokens, so most texts need just one regex scan.
    pattern = _token_pattern("+/_-", min_length)
    return let(
        text_or_empty(text),
        lambda x: let(
            F.regexp_extract_all(x, F.lit(pattern), 0), lambda tokens: scan(x, tokens)
        ),
    )


def redact_secrets(
    docs: DataFrame, min_length: int = 20, fdr: float = 0.01
) -> DataFrame:
    """Replace each secret value in ``text`` with ``MASK`` and update ``n_chars``.

    All rows are preserved, including duplicates, and other columns are unchanged. Null text stays
    null, and empty input returns an empty DataFrame.
    """
    value_spans = F.transform(
        secret_spans(F.col("text"), min_length, fdr),
        lambda span: span.withField("start", span["value_start"]).withField(
            "mask", F.lit(MASK)
        ),
    )
    return with_text(docs, mask_spans(F.col("text").cast("string"), value_spans))


def _contains_either(text: Column, first: str, second: str) -> Column:
    return text.contains(first) | text.contains(second)


def _is_testable(token: Column) -> Column:
    return ~token.rlike(SKIP_TEST_PATTERN)


def _token_pattern(symbols: str, min_length: int) -> str:
    return f"[A-Za-z0-9{symbols}]{{{min_length},}}+={{0,2}}"


def _split_by_encoding(span: Column, min_length: int) -> Column:
    """Split a token mixing base64 and base64url symbols into its long parts; keep others whole.

    A key may use the symbols of either encoding, so the token is split on each pair of symbols
    separately as well as on all four.
    """
    token = span["value"]

    def shift_span(part: Column, offset: Column | int) -> Column:
        bounds = ((part[name] + offset).alias(name) for name in ("start", "end"))
        return F.struct(*bounds, part["value"].alias("value"))

    def find_parts(symbols: str) -> Column:
        matches = find_spans(token, _token_pattern(symbols, min_length))
        return F.transform(matches, lambda part: shift_span(part, span["start"]))

    def find_parts_containing(symbols: str) -> Column:
        return F.filter(
            find_parts(symbols), lambda part: _contains_either(part["value"], *symbols)
        )

    is_mixed = _contains_either(token, "+", "/") & _contains_either(token, "_", "-")
    parts = F.concat(
        find_parts(""), find_parts_containing("+/"), find_parts_containing("_-")
    )
    return F.when(is_mixed, parts).otherwise(F.array(shift_span(span, 0)))


def _drop_redundant_spans(spans: Column) -> Column:
    """Drop spans contained in another span, ignoring leading and trailing path segments."""

    def with_sort_key(span: Column) -> Column:
        prefix_len, suffix_len = (
            F.length(F.regexp_extract(span["value"], pattern, 0))
            for pattern in (PATH_PREFIX, PATH_SUFFIX)
        )
        start = span["start"] + prefix_len
        end = F.greatest(span["end"] - suffix_len, start)
        return F.struct(
            start, -end, prefix_len + suffix_len, end.alias("end"), span.alias("span")
        )

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda x, i: (i == 0) | (x["end"] > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_by_end)

    return let(F.sort_array(F.transform(spans, with_sort_key)), drop_contained)["span"]


def _find_random_tokens(tokens: Column, min_length: int, fdr: float) -> Column:
    def score_span(span: Column, token: Column) -> Column:
        def score_with_encoding(encoding: Column) -> Column:
            return F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                span["value"].alias("value"),
                F.concat(F.lit("random_"), encoding["name"]).alias("kind"),
                combined_p_value(token, encoding["alphabet"]).alias("p_value"),
            )

        return let(infer_encoding(token), score_with_encoding)

    def score_unpadded(span: Column) -> Column:
        return let(
            F.btrim(span["value"], F.lit("=")), lambda token: score_span(span, token)
        )

    parts = F.flatten(
        F.transform(tokens, lambda span: _split_by_encoding(span, min_length))
    )
    candidates = F.filter(parts, lambda part: _is_testable(part["value"]))
    return _drop_redundant_spans(
        drop_nonrandom_spans(F.transform(candidates, score_unpadded), fdr)
    )
