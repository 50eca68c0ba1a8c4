"""Detect licence names and licence texts in documents, including modified texts.

All names and templates are tokenised and indexed in one suffix automaton. Streaming a document through it gives the
longest match ending at each word. Long matches that appear in the same order in the document and a template are
chained, and chains with sufficient template coverage are reported. No shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.arrays import distinct, counts_to_offsets, lookup_indices
from airledger.llm.batches import add_computed_columns, sanitize_text
from airledger.llm.license_texts import LICENSE_NAMES, TEMPLATES
from airledger.llm.suffix_automaton import SuffixAutomaton
from airledger.llm.tables import read_corpus_table
from airledger.llm.words import ALPHANUMERIC, split_ascii_words

_FIELDS = """
    n_words bigint,
    license_names array<struct<label: string, word: bigint>>,
    license_spans array<struct<
        label: string, start: bigint, end: bigint, template_start: int, template_end: int, coverage: double
    >>"""
_UNKNOWN_TOKEN_ID = -1
# Shorter notices must match in full, because any single word may distinguish two licences.
_SHORT_NOTICE_WORDS = 12


class Chain(NamedTuple):
    """An alignment of document words ``start`` to ``end`` with a template span, with ``covered`` matching words."""

    start: int
    end: int
    template: int
    template_start: int
    template_end: int
    covered: int

    def followed_by(self, match: "Chain", max_gap: int) -> "Chain | None":
        """Return this chain extended by ``match``, counting overlapping words once.

        Return None if the match doesn't advance in both document and template, or a gap exceeds ``max_gap``.
        """
        gaps = match.start - self.end, match.template_start - self.template_end
        gain = match.covered + min(0, *gaps)
        if gain <= 0 or max(gaps) > max_gap:
            return None
        return self._replace(
            end=match.end, template_end=match.template_end, covered=self.covered + gain
        )


class LicenseMatcher:
    """Matches texts against licence ``names`` (phrase to label) and ``templates`` (label to licence texts).

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. A chain is reported if
    it covers at least ``min_coverage`` of its template. Names, and notices under 12 words, must match in full.
    """

    def __init__(
        self,
        names: Mapping[str, str] = LICENSE_NAMES,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.5,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.n_names = len(names)
        patterns = [
            *names.items(),
            *((text, label) for label, texts in templates.items() for text in texts),
        ]
        words = split_ascii_words(
            pa.array([text for text, _ in patterns], pa.string()), ALPHANUMERIC
        )
        if not len(patterns) or not words.counts.all():
            raise ValueError(
                "There must be a name or a template, and each must have a word."
            )
        self.labels = [label for _, label in patterns]
        self.sizes = words.counts.tolist()
        self.vocabulary = distinct(words.hashes())
        tokens = lookup_indices(words.hashes(), self.vocabulary)
        offsets = counts_to_offsets(words.counts)
        self.word_pairs = distinct(_bigram_keys(tokens))
        self.lone_words = tokens[offsets[:-1][words.counts == 1]]
        self.automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(tokens, offsets[1:-1])]
        )
        self.completed = [
            self._completed_in(state) for state in range(len(self.automaton.moves))
        ]
        self.completes_any = np.array(
            [bool(pattern_ids) for pattern_ids in self.completed]
        )

    def _completed_in(self, state: int) -> list[int]:
        """Return the ids of the names and templates that are suffixes of the state's longest substring."""
        return [
            pattern_id
            for suffix in self.automaton.suffixes(state)
            for pattern_id, end in self.automaton.ends[suffix]
            if end == self.sizes[pattern_id] == self.automaton.length[suffix]
        ]

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, licence name matches and template spans for each text."""
        words = split_ascii_words(texts, ALPHANUMERIC)
        # Insert an unknown token before each text so that matches can't cross text boundaries.
        tokens = np.insert(
            lookup_indices(words.hashes(), self.vocabulary),
            counts_to_offsets(words.counts)[:-1],
            _UNKNOWN_TOKEN_ID,
        )
        text_starts = counts_to_offsets(words.counts + 1) + 1
        names = defaultdict(list)
        matches = defaultdict(list)
        for position, length, pattern_id, pattern_end in self._matches(tokens):
            text_id = int(np.searchsorted(text_starts, position, "right")) - 1
            end = position + 1 - int(text_starts[text_id])
            if pattern_id < self.n_names:
                names[text_id].append((self.labels[pattern_id], end - length))
            else:
                matches[text_id].append(
                    Chain(
                        end - length,
                        end,
                        pattern_id,
                        pattern_end - length,
                        pattern_end,
                        length,
                    )
                )
        spans = {
            text_id: self._covered_spans(text_matches, words.counts[text_id])
            for text_id, text_matches in matches.items()
        }
        return [
            (count, names.get(text_id, []), spans.get(text_id, []))
            for text_id, count in enumerate(words.counts.tolist())
        ]

    def _matches(self, tokens: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield full matches and long maximal matches as (last position, length, pattern id, end offset in pattern).

        Most tokens aren't part of a known bigram, so each run of them is collapsed to one unknown token first.
        """
        is_known_bigram = lookup_indices(_bigram_keys(tokens), self.word_pairs) >= 0
        is_candidate = np.isin(tokens, self.lone_words)
        is_candidate[1:] |= is_known_bigram
        is_candidate[:-1] |= is_known_bigram
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        filtered_tokens = np.where(
            is_candidate[positions], tokens[positions], _UNKNOWN_TOKEN_ID
        ).tolist()
        states, lengths = np.fromiter(
            self.automaton.matching_statistics(filtered_tokens),
            (np.int64, 2),
            len(filtered_tokens),
        ).T
        is_long_match = (lengths >= self.min_match) & (
            np.append(lengths[1:], 0) <= lengths
        )
        for i in np.flatnonzero(is_long_match | self.completes_any[states]):
            position = int(positions[i])
            state = states[i]
            length = int(lengths[i])
            for pattern_id in self.completed[state]:
                if self.sizes[pattern_id] <= length:
                    yield position, self.sizes[pattern_id], pattern_id, self.sizes[
                        pattern_id
                    ]
            for pattern_id, end in (
                self.automaton.ends[state] if is_long_match[i] else ()
            ):
                if (
                    pattern_id >= self.n_names
                    and self.sizes[pattern_id] >= _SHORT_NOTICE_WORDS
                ):
                    yield position, length, pattern_id, end

    def _chains(self, matches: list[Chain]) -> Iterator[Chain]:
        """Yield the highest-coverage chain ending at each match."""
        active_chains: dict[int, list[Chain]] = defaultdict(list)
        for match in sorted(matches):
            predecessors = [
                chain
                for chain in active_chains[match.template]
                if match.start - chain.end <= self.max_gap
            ]
            extended = filter(
                None, (chain.followed_by(match, self.max_gap) for chain in predecessors)
            )
            best = max([match, *extended], key=lambda chain: chain.covered)
            active_chains[match.template] = [*predecessors, best]
            yield best

    def _covered_spans(self, matches: list[Chain], n_words: int) -> list[tuple]:
        """Return spans that meet ``min_coverage``, resolving overlaps by most matched words, then highest coverage."""
        scored = [
            (chain, chain.covered / self.sizes[chain.template])
            for chain in self._chains(matches)
        ]
        is_covered, selected = np.zeros(n_words, bool), []
        for chain, coverage in sorted(
            scored, key=lambda pair: (-pair[0].covered, -pair[1], pair[0])
        ):
            if (
                coverage >= self.min_coverage
                and not is_covered[chain.start : chain.end].any()
            ):
                is_covered[chain.start : chain.end] = True
                selected.append((chain, coverage))
        return [
            (
                self.labels[chain.template],
                chain.start,
                chain.end,
                chain.template_start,
                chain.template_end,
                coverage,
            )
            for chain, coverage in sorted(selected)
        ]


def _bigram_keys(tokens: np.ndarray) -> np.ndarray:
    return (tokens[:-1] << 32) + tokens[1:]


def scan_licenses(
    documents: DataFrame, matcher: LicenseMatcher | None = None, text_col: str = "text"
) -> DataFrame:
    """Add the licence matches found in each full text, replacing any columns with the same names.

    Words are split on non-alphanumeric ASCII characters and indexed from 0. ASCII letters are case-insensitive.

    - ``n_words``: the word count.
    - ``license_names``: each licence name match, with its ``label`` and the index of its first ``word``.
    - ``license_spans``: each template match, with its ``label``, its word range from ``start`` to ``end`` (exclusive),
      the corresponding template range, and ``coverage``, the fraction of the template's words that matched.

    Null or empty texts have no words and no matches. Each input row produces one output row, including duplicates.
    """
    return add_computed_columns(
        documents, sanitize_text(text_col), (matcher or LicenseMatcher()).scan, _FIELDS
    )


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's licence name positions and matched labels, with the highest coverage as its score."""

    def join_distinct_labels(*label_cols: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*label_cols))), ",")

    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("license_names").cast("long").alias("n_base"),
        F.array_min("license_names.word").alias("first_word"),
        F.array_max("license_names.word").alias("last_word"),
        join_distinct_labels("license_names.label").alias("base_labels"),
        join_distinct_labels("license_names.label", "license_spans.label").alias(
            "labels"
        ),
        F.coalesce(F.array_max("license_spans.coverage"), F.lit(0.0)).alias("score"),
    )
