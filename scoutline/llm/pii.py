"""PII detection with weak supervision, using built-in Spark functions on the executors.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts the distinct combinations of pattern, votes and features across the corpus, whose cardinality
is bounded. Expectation-maximisation estimates each labeler's reliability from those counts, and a
span classifier is trained on the resulting soft labels. Its weights are embedded in the query plan
as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.arrays import constant_array, dot
from scoutline.llm.batches import flatten_lists, text_or_empty
from scoutline.llm.pii_labelers import (
    PREFILTER_PATTERN,
    LABELERS,
    PATTERNS,
    FEATURES,
    span_features,
    labeler_votes,
)
from scoutline.llm.spans import let, mask_spans, find_spans, prefix_scan, with_text
from scoutline.llm.weak_supervision import estimate_reliabilities, train_on_soft_labels
from scoutline.sources.scratch import materialize

KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))
BASE_KINDS = tuple(pattern.kind for pattern in PATTERNS if pattern.is_base)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights, along with the estimated labeler reliabilities."""

    reliability: dict[str, float]
    vote_weights: np.ndarray
    pattern_weights: np.ndarray
    trait_weights: np.ndarray

    def chance(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        logit = (
            dot(candidate["votes"], constant_array(self.vote_weights))
            + constant_array(self.pattern_weights)[candidate["pattern"]]
            + dot(candidate["traits"], constant_array(self.trait_weights))
        )
        return 1 / (1 + F.exp(-logit))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found in its full text.

    Each span has a ``kind``, a probability (``chance``) and ``is_base``. Valid matches of the base
    patterns are always reported. Other candidates are reported if their probability is strictly
    greater than ``threshold`` and they overlap no base span; those that fail their checksum also
    need a preceding context keyword. Spans are sorted by kind in ``KINDS`` order, then by start.
    Null and empty texts have no spans, and other columns are ignored. Duplicate rows each count
    towards training and each get a result. Empty input returns an empty result.
    """
    candidates_df = docs.select(
        "doc_id", candidate_spans(F.col("text")).alias("candidates")
    )
    candidates_df = materialize(candidates_df, "span-candidates")
    spans = accepted_spans(
        F.col("candidates"), fit_span_classifier(candidates_df), threshold
    )
    return candidates_df.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, keeping all rows."""
    candidates = candidate_spans(F.col("text"))
    classifier = fit_span_classifier(docs.select(candidates.alias("candidates")))
    spans = F.transform(
        accepted_spans(candidates, classifier, threshold),
        lambda span: span.withField(
            "mask", F.upper(F.format_string("[%s]", span["kind"]))
        ),
    )
    return with_text(docs, mask_spans(F.col("text").cast("string"), spans))


def candidate_spans(text: Column) -> Column:
    """Return all matches, each with its ``pattern`` index, ``votes`` and features (``traits``)."""

    def match_pattern(index: int, text: Column, prefiltered: Column) -> Column:
        pattern = PATTERNS[index]
        return F.transform(
            find_spans(
                text,
                pattern.regex,
                prefiltered.rlike(pattern.needs) if pattern.needs else None,
            ),
            lambda span: F.struct(
                span.alias("span"),
                F.lit(index).alias("index"),
                labeler_votes(pattern, span).alias("votes"),
            ),
        )

    def to_candidate(match: Column) -> Column:
        return F.struct(
            match["span"]["start"].alias("start"),
            match["span"]["end"].alias("end"),
            match["index"].alias("pattern"),
            match["votes"].alias("votes"),
            span_features(match["span"]).alias("traits"),
        )

    def match_all_patterns(text: Column) -> Column:
        return let(
            F.array_join(F.regexp_extract_all(text, F.lit(PREFILTER_PATTERN), 0), "\n"),
            lambda prefiltered: F.concat(
                *(match_pattern(i, text, prefiltered) for i in range(len(PATTERNS)))
            ),
        )

    return F.transform(let(text_or_empty(text), match_all_patterns), to_candidate)


def fit_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Fit a span classifier on the ``candidates`` of all rows.

    The driver collects one count per combination of pattern, votes and features, which is fewer
    than 100,000 rows.
    """
    group_keys = ["pattern", "votes", "traits"]
    counts_df = (
        candidates_df.select(F.inline("candidates")).groupBy(*group_keys).count()
    )
    max_rows = len(PATTERNS) * 3 ** len(LABELERS) * 2 ** len(FEATURES)
    table = counts_df.orderBy(*group_keys).limit(max_rows).toArrow()
    votes = flatten_lists(table["votes"])[0].reshape(-1, len(LABELERS))
    features = flatten_lists(table["traits"])[0].reshape(-1, len(FEATURES))
    patterns = np.eye(len(PATTERNS))[table["pattern"].to_numpy()]
    counts = table["count"].to_numpy()

    reliability, base_rate = estimate_reliabilities(votes, patterns, counts)
    weights = train_on_soft_labels(
        votes, patterns, features, counts, reliability, base_rate
    )
    weight_groups = np.split(weights, np.cumsum([len(LABELERS), len(PATTERNS)]))
    return SpanClassifier(dict(zip(LABELERS, reliability.tolist())), *weight_groups)


def accepted_spans(
    candidates: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    """Return the candidates classified as PII, in the format of ``find_personal_data``."""

    def score_candidate(candidate: Column) -> Column:
        is_base_pattern = F.lit([pattern.is_base for pattern in PATTERNS])[
            candidate["pattern"]
        ]
        is_valid = candidate["votes"][LABELERS.index("validity")] >= 0
        has_context = candidate["votes"][LABELERS.index("context")] > 0
        probability = F.when(
            is_valid | has_context, classifier.chance(candidate)
        ).otherwise(0.0)
        ranks = F.lit([KINDS.index(pattern.kind) for pattern in PATTERNS])
        return F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            ranks[candidate["pattern"]].alias("rank"),
            (is_base_pattern & is_valid).alias("is_base"),
            probability.alias("chance"),
        )

    def key_by_kind(span: Column) -> Column:
        fields = [
            span[name].alias(name) for name in ("start", "end", "is_base", "chance")
        ]
        kind = F.lit(list(KINDS))[span["rank"]]
        return F.struct(span["rank"].alias("rank"), kind.alias("kind"), *fields)

    scored = F.transform(candidates, score_candidate)
    likely = F.filter(
        scored, lambda span: span["is_base"] | (span["chance"] > threshold)
    )
    accepted = F.sort_array(
        F.transform(let(F.sort_array(likely), _drop_base_span_overlaps), key_by_kind)
    )
    return F.transform(accepted, lambda span: span.dropFields("rank"))


def _drop_base_span_overlaps(spans: Column) -> Column:
    """Drop non-base spans that overlap a base span. ``spans`` must be sorted by start."""
    max_int = 2**31 - 1
    ends = F.transform(spans, lambda x: F.when(x["is_base"], x["end"]).otherwise(0))
    inverted_starts = F.transform(
        spans, lambda x: F.when(x["is_base"], max_int - x["start"]).otherwise(0)
    )
    base_bounds = F.struct(
        prefix_scan(ends, F.greatest).alias("last_end"),
        F.reverse(prefix_scan(F.reverse(inverted_starts), F.greatest)).alias("to_far"),
    )

    def is_disjoint(span: Column, i: Column, base: Column) -> Column:
        return (base["last_end"][i] <= span["start"]) & (
            span["end"] <= max_int - base["to_far"][i]
        )

    return let(
        base_bounds,
        lambda base: F.filter(
            spans, lambda x, i: x["is_base"] | is_disjoint(x, i, base)
        ),
    )
