"""Find and mask text spans using only built-in Spark functions.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
The cost per text scales with its length, never with its length times its number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark re-evaluates each reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(initial: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(steps, initial, scan_step)

    return let(values, scan)


def find_spans(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches as spans with ``value`` and ``before`` context.

    ``prefilter`` is a cheap predicate used to skip the regex search on texts that cannot match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, lambda x, y: x + y),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def build_spans_if_any(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    search_text = text if prefilter is None else F.when(prefilter, text).otherwise("")
    return let(F.regexp_extract_all(search_text, F.lit(pattern), 0), build_spans_if_any)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    labels = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(labels, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``mask``. Overlapping spans are merged and use the first mask."""
    # UTF-32 is fixed-width, so slicing does not scan the preceding text. The decoder strips one
    # leading byte order mark (BOM), so prepend one to preserve any BOM in the text itself.
    bom = F.lit("\ufeff".encode("utf-32-be"))

    def apply_masks(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(bom, byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), span["mask"])
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_if_any(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"), max_ends.alias("ends")
        )
        masked = let(
            inputs, lambda args: apply_masks(args["wide"], sorted_spans, args["ends"])
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    fields = ("start", "end", "mask")
    projected = F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return let(F.sort_array(projected), mask_if_any)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))
