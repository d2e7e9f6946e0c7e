"""Detect license names and notices by streaming each text through one suffix automaton of all license templates."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.llm.documents import add_python_columns
from headrace.llm.license_texts import NAMES, NOTICES
from headrace.llm.suffix_automaton import SuffixAutomaton

NAME_SCORE = 0.5

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_FINDINGS_SCHEMA = """n_words bigint,
    mentions array<struct<start: bigint, name: string, label: string>>,
    notices array<struct<start: bigint, end: bigint, label: string, coverage: double,
        template_start: int, template_end: int>>,
    labels array<string>,
    score double"""


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = NAMES,
    notices: Mapping[str, str] = NOTICES,
    *,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``notices``, their sorted ``labels`` and a ``score``. Positions are word offsets.

    ``names`` and ``notices`` map templates to labels. Words are runs of digits, letters and non-ASCII characters, with
    ASCII letters lowercased, so punctuation, comment markers and line breaks are ignored. Names must match in full.
    Notices are fuzzy-matched: matches of at least ``min_match`` words are chained if they occur in order at most
    ``max_gap`` words apart, and must cover ``min_coverage`` of the template. Overlapping notices are resolved by
    highest coverage, then longest match. The score is the highest coverage, or 0.5 if only a name is found.

    Rows are scanned independently in linear time, without a shuffle. A null or empty text has no words and scores 0.
    """
    return add_python_columns(
        docs,
        _FINDINGS_SCHEMA,
        _Scanner(names, notices, min_match, max_gap, min_coverage).scan_all,
    )


class _Chain(NamedTuple):
    """An ordered chain of matches between a text and a template."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int


class _Scanner:
    def __init__(
        self,
        names: Mapping[str, str],
        notices: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        templates = [_split_words(template.encode()) for template in (*names, *notices)]
        if not all(templates) or min_match < 1:
            raise ValueError(
                "Every wording needs a word, and min_match must be at least 1"
            )
        self._automaton = SuffixAutomaton(templates)
        self._names = list(names)
        self._labels = [*names.values(), *notices.values()]
        self._sizes = [len(words) for words in templates]
        self._shortest = min([min_match, *self._sizes])
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan_all(self, texts: pa.Array) -> Iterator[tuple]:
        for words in map(_split_words, texts.to_pylist()):
            mentions, matches = self._matches(words)
            notices = self._notices(matches)
            labels = sorted({finding[2] for finding in (*mentions, *notices)})
            score = max(
                [NAME_SCORE if mentions else 0.0, *(notice[3] for notice in notices)]
            )
            yield len(words), mentions, notices, labels, score

    def _matches(
        self, words: list[bytes]
    ) -> tuple[list[tuple], dict[int, dict[tuple[int, int], _Chain]]]:
        """Return full name matches and each notice's maximal matches, keyed by (text start, template start)."""
        mentions, matches = [], defaultdict(dict)
        for end, max_length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            for (template_id, template_end), length in self._automaton.occurrences(
                state, max_length, self._shortest
            ).items():
                start = end - length
                template_start = template_end - length
                if template_id < len(self._names):
                    if length == self._sizes[template_id]:
                        mentions.append(
                            (start, self._names[template_id], self._labels[template_id])
                        )
                elif length >= min(self._min_match, self._sizes[template_id]):
                    matches[template_id][start, template_start] = _Chain(
                        length, start, end, template_start, template_end
                    )
        return sorted(mentions), matches

    def _notices(
        self, matches: dict[int, dict[tuple[int, int], _Chain]]
    ) -> list[tuple]:
        chains = [
            (chain.covered / self._sizes[template_id], template_id, chain)
            for template_id in sorted(matches)
            for chain in _find_best_chains(matches[template_id].values(), self._max_gap)
        ]
        notices, used_positions = [], set()
        for coverage, template_id, chain in sorted(
            chains, key=lambda item: (-item[0], -item[2].covered)
        ):
            if coverage >= self._min_coverage and used_positions.isdisjoint(
                range(chain.start, chain.end)
            ):
                used_positions.update(range(chain.start, chain.end))
                label = self._labels[template_id]
                notices.append(
                    (
                        chain.start,
                        chain.end,
                        label,
                        coverage,
                        chain.template_start,
                        chain.template_end,
                    )
                )
        return sorted(notices)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_best_chains(matches: Iterable[_Chain], max_gap: int) -> list[_Chain]:
    """Return the chain with the highest template coverage ending at each match."""
    chains: list[_Chain] = []
    for match in sorted(matches, key=lambda match: match.end):
        best = match
        for prev in reversed(chains):
            if match.start - prev.end > max_gap:
                break
            gain = min(
                match.covered,
                match.end - prev.end,
                match.template_end - prev.template_end,
            )
            can_extend = (
                gain > 0 and match.template_start - prev.template_end <= max_gap
            )
            if can_extend and prev.covered + gain > best.covered:
                best = prev._replace(
                    covered=prev.covered + gain,
                    end=match.end,
                    template_end=match.template_end,
                )
        chains.append(best)
    return chains
