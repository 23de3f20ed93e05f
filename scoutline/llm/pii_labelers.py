"""Candidate PII patterns and the labelers that vote on their matches.

A labeler votes 1 for PII, -1 for not PII, or 0 to abstain. No labeler is trusted on its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoutline.llm import gazetteers as lists

Test = Callable[[Column], Column]

LABELERS = ("usual_form", "validity", "gazetteer", "family_name", "context")
FEATURES = (
    "is_long",
    "has_separators",
    "repeats_a_character",
    "follows_a_label",
    "is_glued_on",
)


@dataclass(frozen=True)
class Pattern:
    """A regex that finds candidates for one kind of PII, with its labeler settings.

    Valid matches of a base pattern count as PII regardless of the votes. ``needs`` is a prefilter:
    only texts that match it are searched. The gazetteer votes 1 if the value matches ``listed``,
    and otherwise -1 if it matches ``listed_against``.
    """

    kind: str
    regex: str
    needs: str | None = None
    usual_form: str | None = None
    is_valid: Test | None = None
    listed: str | None = None
    listed_against: str | None = None
    is_base: bool = False


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, words))})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_between(min_digits: int, max_digits: int) -> Test:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _matches_regex(regex: str) -> Test:
    return lambda value: value.rlike(regex)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return product - 9 * (product > 9).cast("int")

    terms = F.transform(F.reverse(F.split(_extract_digits(value), "")), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(_digit_count_between(13, 19)(value), total % 10 == 0).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_MAIL_DOMAIN = rf"\b{_regex_alternation(lists.MAIL_DOMAINS)}$"
_PROPER_NOUN = r"\p{Lu}\p{Ll}++"
_DIGIT = "[0-9]"
_ANY_CHAR = "."

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        usual_form=r"[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,24}",
        listed=_MAIL_DOMAIN,
        listed_against=rf"\.{_regex_alternation(lists.FILE_TYPES)}$",
        is_base=True,
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=r"[0-9]\.",
        usual_form=r"(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}",
        is_valid=_has_valid_octets,
        listed_against=f"^{_regex_alternation(lists.NON_PII_IP_PREFIXES)}",
        is_base=True,
    ),
    Pattern(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        needs=_DIGIT,
        usual_form=r"\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})",
        is_valid=_passes_luhn,
        listed=f"^{_regex_alternation(lists.CARD_PREFIXES)}",
        listed_against=_ANY_CHAR,
        is_base=True,
    ),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+[0-9]",
        usual_form=r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        is_valid=_digit_count_between(9, 15),
        listed=rf"^\+{_regex_alternation(lists.CALLING_CODES)}",
        is_base=True,
    ),
    Pattern(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at",
        usual_form=r".*\b[A-Za-z]{2,6}",
        listed=_MAIL_DOMAIN,
    ),
    Pattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        needs=r":\p{XDigit}",
        usual_form=r"\p{XDigit}{4}:.*",
        is_valid=_matches_regex(r"^(?:\w+:){7}\w+$|^(?!.*::.*::).*::"),
    ),
    Pattern(
        "phone",
        r"(?<![\w+.-])(?:(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
        r"|0\d{1,4}(?:[ ./-]\d{2,8}){1,4})(?![.-]?\w)",
        needs=_DIGIT,
        usual_form=r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
        listed=r"^\(?[2-9]\d\d(?:\) ?|[.-])[2-9]|^0[1-9](?:[ .]\d\d){4}$",
        listed_against=r"^(?:\D*+\d){0,8}$",
    ),
    Pattern(
        "ssn",
        r"(?<![\w-])\d{3}([ -])\d\d\1\d{4}(?!-?\w)",
        needs=r"\d[ -]\d\d[ -]\d",
        usual_form=r"\d{3}-\d\d-\d{4}",
        is_valid=_matches_regex(r"^(?!000|666|9)\d{3}.(?!00)\d\d.(?!0000)"),
    ),
    Pattern(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGIT,
        usual_form=r".{8}[\d ]{7}.*",
        is_valid=_passes_mod_97,
    ),
    Pattern(
        "birth_date",
        r"\b(?:\d\d?([./-])\d\d?\1(?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)\b",
        needs=r"\d[./-]\d\d?[./-]\d",
    ),
    Pattern(
        "address",
        rf"\b\d{{1,5}}+(?: {_PROPER_NOUN}){{2,3}}",
        needs=r"\d ",
        listed=rf" \p{{L}}+ {_regex_alternation(lists.STREET_TYPES)}\b",
        listed_against=_ANY_CHAR,
    ),
    Pattern(
        "name",
        # Match the last two of consecutive capitalised words, to exclude "Dear" and "Mister".
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++ (?:\p{{Lu}}\. )?{_PROPER_NOUN}(?! {_PROPER_NOUN})",
        listed=f"^{_regex_alternation(lists.GIVEN_NAMES)} ",
        listed_against=_ANY_CHAR,
    ),
)

# Extracts the substrings in which any ``needs`` regex can match. This one scan avoids most others.
PREFILTER_PATTERN = r"[0-9@+:\[(][0-9@+:\[( ./-]*+[A-Za-z]{0,2}"


def labeler_votes(pattern: Pattern, span: Column) -> Column:
    """Return each labeler's vote on a match, in ``LABELERS`` order."""
    value, abstain = span["value"], F.lit(0)

    def matches(regex: str | None) -> Column:
        return F.lit(False) if regex is None else value.rlike(regex)

    def to_vote(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(-1)

    def is_preceded_by(keywords: str) -> Column:
        return span["before"].rlike(
            rf"(?U)\b{_regex_alternation(keywords.split())}\b(?:\W+\w+){{0,3}}\W*$"
        )

    # A date is PII only when its context identifies it as a birth date.
    no_context_vote = -1 if pattern.kind == "birth_date" else 0
    family_name_regex = (
        f" {_regex_alternation(lists.FAMILY_NAMES)}$"
        if pattern.kind == "name"
        else None
    )
    return F.array(
        (
            to_vote(matches(f"^(?:{pattern.usual_form})$"))
            if pattern.usual_form
            else abstain
        ),
        to_vote(pattern.is_valid(value)) if pattern.is_valid else abstain,
        F.when(matches(pattern.listed), 1)
        .when(matches(pattern.listed_against), -1)
        .otherwise(0),
        matches(family_name_regex).cast("int"),
        F.when(is_preceded_by(lists.CONTEXT_KEYWORDS[pattern.kind]), 1)
        .when(is_preceded_by(lists.NEGATIVE_CONTEXT_KEYWORDS), -1)
        .otherwise(no_context_vote),
    )


def span_features(span: Column) -> Column:
    """Return a match's ``FEATURES`` as 0 or 1. They are classifier inputs, not labeler votes."""
    conditions = (
        F.length(span["value"]) > 24,
        span["value"].rlike("[ .-]"),
        span["value"].rlike(r"(.)\1{4}"),
        span["before"].rlike(r"[:=]\s*$"),
        span["before"].rlike(r"\w\z"),
    )
    return F.array(*(condition.cast("int") for condition in conditions))
