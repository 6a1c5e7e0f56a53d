"""Detect license names and notices in texts, including modified notices.

Texts are streamed through a single suffix automaton built from all templates. Its matching
statistics yield long matches, which are chained in order into spans covering most of a template.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.llm.batches import map_texts, share
from cohortlake.llm.suffix_automaton import SuffixAutomaton
from cohortlake.llm.words import ALPHANUMERIC_WORD, split_words, find_true_runs

# License names to match as exact word sequences, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Minimum match length in words. Shorter templates must match in full.
MIN_MATCH = 4
# Maximum words skipped between chained matches, in each of the text and the template.
MAX_GAP = 20
MIN_COVERAGE = 0.8
# Limit on the total word count of all templates, because the automaton is broadcast.
MAX_TEMPLATE_WORDS = 500_000

_SCHEMA = """
    n_words bigint,
    phrases array<struct<label: string, first_word: bigint>>,
    spans array<struct<label: string, first_word: bigint, last_word: bigint, coverage: double>>,
    score double
"""


class _MatchChain(NamedTuple):
    """A chain of matches against one template. End offsets are exclusive."""

    end: int
    template_end: int
    covered: int
    start: int


def load_standard_templates() -> list[tuple[str, str]]:
    """Load the bundled license notices as `(label, text)` pairs."""
    content = (
        Path(__file__).with_name("license_templates.txt").read_text(encoding="utf-8")
    )
    return re.findall(r"^\[(.+?)\] ([^\[]+)", content, re.MULTILINE)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    phrases: Mapping[str, str] = PHRASES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `n_words`, matched `phrases`, template `spans` and a `score` for each `text`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, indexed from
    0. A span covers over 80% of a template. When spans overlap, the best match is kept, with ties
    going to the earlier template. `score` is the highest coverage of any template, even below
    80%, or 1 if a phrase matches. A null or empty text scores 0.

    Runs as a single scan without a shuffle; each row is processed independently.
    """
    templates = load_standard_templates() if templates is None else templates
    matcher = share(documents.sparkSession, _LicenseMatcher(templates, phrases))
    return map_texts(documents, lambda texts: matcher.value.scan(texts), _SCHEMA, keep)


class _LicenseMatcher:
    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ):
        self.word_numbers: dict[bytes, int] = {}
        encoded_phrases = [
            (self._number(phrase), label) for phrase, label in phrases.items()
        ]
        sequences = [self._number(text) for _, text in templates]
        self.labels = [label for label, _ in templates]
        self.sizes = list(map(len, sequences))
        sequences += [tokens for tokens, _ in encoded_phrases]
        if sum(map(len, sequences)) > MAX_TEMPLATE_WORDS or not all(sequences):
            raise ValueError(
                f"templates need a word each and {MAX_TEMPLATE_WORDS} in all at most"
            )
        self.automaton = SuffixAutomaton(sequences)
        self.shortest_match = min([MIN_MATCH, *self.sizes])
        self.shortest_run = min([MIN_MATCH, *map(len, sequences)])
        self.phrase_labels = {
            list(self.automaton.matching_statistics(tokens))[-1]: label
            for tokens, label in encoded_phrases
        }

    def _number(self, text: str) -> list[int]:
        words = re.findall(ALPHANUMERIC_WORD.encode(), text.encode().lower())
        return [
            self.word_numbers.setdefault(word, len(self.word_numbers) + 1)
            for word in words
        ]

    def scan(self, texts: pa.Array) -> tuple:
        words = split_words(texts, ALPHANUMERIC_WORD)
        word_ids = words.look_up(self.word_numbers)
        # Out-of-vocabulary words reset the automaton, so only scan the runs between them.
        starts, ends = find_true_runs(word_ids > 0, words.bounds)
        starts, ends = (
            bounds[ends - starts >= self.shortest_run] for bounds in (starts, ends)
        )
        text_indices = words.text_of(starts)
        runs = (
            column.tolist()
            for column in (
                text_indices,
                starts - words.bounds[text_indices],
                starts,
                ends,
            )
        )

        phrases = [[] for _ in texts]
        matches = [defaultdict(dict) for _ in texts]
        for text_index, offset, start, end in zip(*runs, strict=True):
            self._stream(
                word_ids[start:end].tolist(),
                offset,
                phrases[text_index],
                matches[text_index],
            )
        spans, coverages = zip(*map(self._best_spans, matches), strict=True)
        scores = [
            1.0 if hits else coverage
            for hits, coverage in zip(phrases, coverages, strict=True)
        ]
        return words.counts, phrases, spans, scores

    def _stream(
        self, tokens: list[int], offset: int, phrases: list, matches: dict
    ) -> None:
        """Record phrase hits, and match lengths by template and (text start, template start)."""
        for end, longest in enumerate(
            self.automaton.matching_statistics(tokens), offset + 1
        ):
            if longest[1] < self.shortest_run:
                continue
            seen = set()
            for state, length in self.automaton.suffixes(*longest):
                if (state, length) in self.phrase_labels:
                    phrases.append((self.phrase_labels[state, length], end - length))
                if length >= self.shortest_match:
                    for template_id, template_end in (
                        set(self.automaton.ends[state]) - seen
                    ):
                        matches[template_id][
                            end - length, template_end - length
                        ] = length
                    seen.update(self.automaton.ends[state])

    def _best_spans(self, matches: Mapping[int, dict]) -> tuple[list[tuple], float]:
        candidates, best_coverage = [], 0.0
        for template_id in matches.keys() & range(len(self.sizes)):
            size = self.sizes[template_id]
            for chain in _find_match_chains(matches[template_id], min(MIN_MATCH, size)):
                best_coverage = max(best_coverage, chain.covered / size)
                unmatched = size + chain.end - chain.start - 2 * chain.covered
                if chain.covered / size > MIN_COVERAGE:
                    candidates.append((unmatched - chain.covered, template_id, chain))
        spans, used_positions = [], set()
        for _, template_id, chain in sorted(candidates):
            if used_positions.isdisjoint(range(chain.start, chain.end)):
                used_positions.update(range(chain.start, chain.end))
                coverage = chain.covered / self.sizes[template_id]
                spans.append(
                    (self.labels[template_id], chain.start, chain.end - 1, coverage)
                )
        return sorted(spans, key=lambda span: span[1]), best_coverage


def _find_match_chains(
    matches: Mapping[tuple[int, int], int], min_length: int
) -> Iterator[_MatchChain]:
    """Yield the highest-coverage chain ending at each match of at least `min_length` words."""
    single_matches = [
        _MatchChain(start + length, template_start + length, length, start)
        for (start, template_start), length in matches.items()
        if length >= min_length
    ]
    chains: list[_MatchChain] = []
    for match in sorted(single_matches):
        best = match
        for previous in reversed(chains):
            if match.start - previous.end > MAX_GAP:
                break
            template_advance = match.template_end - previous.template_end
            gain = min(match.covered, match.end - previous.end, template_advance)
            if gain > 0 and template_advance <= match.covered + MAX_GAP:
                extended = match._replace(
                    covered=previous.covered + gain, start=previous.start
                )
                best = max(best, extended)
        chains.append(best)
        yield best
