"""Shuffle-free licence notice detection using a word-level suffix automaton.

Each text is streamed through the automaton, which reports the longest template substring ending at
each word. Long matches that appear in the same order in the text and a template are chained, so
detection tolerates changed names, numbering and omissions. A chain is reported as a notice if it
covers enough of its template.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scoutline.llm.batches import Words, split_words, make_text_udf
from scoutline.llm.license_templates import BASE_PHRASES, TEMPLATES
from scoutline.llm.suffix_automaton import SuffixAutomaton

# Words are runs of digits, letters and non-ASCII bytes.
WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

MIN_MATCH = 3
MAX_GAP = 12

# Templates up to this length are licence names. Every word is significant, so all must match.
NAME_WORDS = 10

_SPAN = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_SPANS = pa.list_(_SPAN)
FINDINGS = pa.struct({"n_words": pa.int64(), "phrases": _SPANS, "notices": _SPANS})


class MatchChain(NamedTuple):
    """Chained matches over words ``[start, end)``; ``cover`` counts the matched template words."""

    cover: int
    start: int
    end: int
    template_end: int

    def reaches(self, position: int) -> bool:
        return position - self.end <= MAX_GAP


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and the ``phrases`` and ``notices`` in its text.

    Both are sorted lists of spans with ``label``, zero-based ``start`` and ``end`` word offsets,
    and ``coverage``. Each text is scanned independently and in full, so duplicate rows give
    duplicate results. Null and empty texts have no words. When notices overlap, the one matching
    more words is kept, with ties going to the earlier template. Other columns are ignored, and
    empty input gives empty output.
    """
    findings = (scanner or LicenseScanner()).findings(F.col("text"))
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), WORD_BYTES)


class LicenseScanner:
    """Finds all phrase occurrences, and template matches with at least ``min_coverage``."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Mapping[str, str] = BASE_PHRASES,
        min_coverage: float = 0.6,
    ):
        self.n_phrases = len(phrases)
        self.min_coverage = min_coverage
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        words = _tokenize(
            pa.array([*phrases, *(template for _, template in templates)], pa.string())
        )
        self.lengths = words.counts.tolist()
        if min(self.lengths, default=0) < 2:
            raise ValueError(
                "Give at least one phrase or template, each of two words or more"
            )

        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:stop] for start, stop in pairwise(words.borders)]
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)
        bigrams = {a << 32 | b for sequence in sequences for a, b in pairwise(sequence)}
        self.known_pairs = pa.array(sorted(bigrams), pa.int64())
        self.ending_at = self._wordings_by_state(sequences)

    def findings(self, text: Column) -> Column:
        """Scan a text column and return a struct column with the ``FINDINGS`` schema."""
        return make_text_udf(self.scan_batch, from_arrow_type(FINDINGS).simpleString())(
            text
        )

    def scan_batch(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``FINDINGS`` struct for each text in an Arrow array."""
        words = _tokenize(texts)
        phrases = defaultdict(list)
        matches = defaultdict(list)
        for text_index, offset, tokens in self._known_stretches(words):
            statistics = [*self.automaton.matching_statistics(tokens), (0, 0)]
            for end, ((state, length), (_, next_length)) in enumerate(
                pairwise(statistics), offset + 1
            ):
                full_matches = [
                    i for i in self.ending_at[state] if self.lengths[i] <= length
                ]
                for index in full_matches:
                    if index < self.n_phrases:
                        start = end - self.lengths[index]
                        phrases[text_index].append(
                            (start, end, self.labels[index], 1.0)
                        )
                if full_matches or length >= max(next_length, MIN_MATCH):
                    matches[text_index].append((state, length, end))
        results = [
            (n_words, sorted(phrases[text_index]), self._notices(matches[text_index]))
            for text_index, n_words in enumerate(words.counts.tolist())
        ]
        return pa.array(results, FINDINGS)

    def _known_stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, offset and tokens of each run whose bigrams all occur in templates.

        Outside these runs the match length is 0 or 1, so the automaton can skip most words.
        """
        tokens = np.asarray(
            pc.index_in(words.values, self.vocabulary).fill_null(-1), np.int64
        )
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[1:-1] = pc.is_in(tokens[:-1] << 32 | tokens[1:], self.known_pairs)
        continues_run[words.borders] = False
        run_starts, run_ends = (
            np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(-1, 2).T
        )
        text_indices = np.searchsorted(words.borders, run_starts, side="right") - 1
        columns = (
            text_indices,
            run_starts - words.borders[text_indices],
            run_starts,
            run_ends + 1,
        )
        for text_index, offset, start, stop in zip(
            *(column.tolist() for column in columns)
        ):
            yield text_index, offset, tokens[start:stop].tolist()

    def _wordings_by_state(self, sequences: Sequence[Sequence[int]]) -> list[list[int]]:
        """List the phrases and templates that are suffixes of each state's longest string."""
        automaton = self.automaton
        patterns_by_state: list[list[int]] = [[] for _ in automaton.link]
        for index, sequence in enumerate(sequences):
            *_, (state, _) = automaton.matching_statistics(sequence)
            patterns_by_state[state].append(index)
        for state in sorted(
            range(1, len(patterns_by_state)), key=automaton.longest.__getitem__
        ):
            patterns_by_state[state] += patterns_by_state[automaton.link[state]]
        return patterns_by_state

    def _occurrences(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Map (template, end position) to match length for a match and its long enough suffixes."""
        occurrences = dict.fromkeys(self.automaton.places[state], length)
        while length >= MIN_MATCH:
            occurrences = (
                dict.fromkeys(self.automaton.places[state], length) | occurrences
            )
            state = self.automaton.link[state]
            length = self.automaton.longest[state]
        return occurrences

    def _chains(
        self, matches: list[tuple[int, int, int]]
    ) -> Iterator[tuple[int, MatchChain]]:
        """Yield the template index and the best chain ending at each occurrence of a match."""
        active_chains: dict[int, list[MatchChain]] = defaultdict(list)
        for state, max_length, end in matches:
            for (index, template_end), length in self._occurrences(
                state, max_length
            ).items():
                best = MatchChain(length, end - length, end, template_end)
                if self.lengths[index] > NAME_WORDS:
                    active_chains[index] = [
                        c for c in active_chains[index] if c.reaches(end - max_length)
                    ]
                    for chain in active_chains[index]:
                        gain = min(
                            length, end - chain.end, template_end - chain.template_end
                        )
                        if gain > 0 and chain.reaches(end - length):
                            extended = MatchChain(
                                chain.cover + gain, chain.start, end, template_end
                            )
                            best = max(best, extended)
                    active_chains[index].append(best)
                yield index, best

    def _notices(self, matches: list[tuple[int, int, int]]) -> list[tuple]:
        """Return spans that meet the coverage threshold, keeping the best of any that overlap."""
        candidates = []
        for index, chain in self._chains(matches):
            coverage = chain.cover / self.lengths[index]
            threshold = self.min_coverage if self.lengths[index] > NAME_WORDS else 1
            if index >= self.n_phrases and coverage >= threshold:
                candidates.append(
                    (-chain.cover, -coverage, index, chain.start, chain.end)
                )
        notices, covered_positions = [], set()
        for _, negative_coverage, index, start, end in sorted(candidates):
            if covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                notices.append((start, end, self.labels[index], -negative_coverage))
        return sorted(notices)
