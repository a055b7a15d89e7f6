"""Detection of licence names and licence texts using a single word-level suffix automaton.

One pass over a document yields the longest match ending at each word. A name is detected when a
match contains it in full. Long matches that appear in the same order in the document and a licence
template are chained, so licence texts are detected despite edits and inserted names.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airshed.llm.automaton import SuffixAutomaton
from airshed.llm.batches import map_texts
from airshed.llm.corpus import select_id_and_text

# Licence names mapped to their labels.
LICENCE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# One-line notices stating a licence's version and terms, mapped to SPDX identifiers.
LICENCE_NOTICES = {
    "Apache License, Version 2.0": "apache-2.0",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "Mozilla Public License, Version 2.0": "mpl-2.0",
    **{
        f"CC {terms} {version}": f"cc-{terms.lower()}-{version}"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}
MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 24
# Minimum fraction and number of template words a passage must cover. Templates shorter than
# MIN_COVERED_WORDS must match in full.
MIN_COVERAGE = 0.6
MIN_COVERED_WORDS = 16
# Score for a document that names a licence but contains no licence text.
NAME_SCORE = 0.5

_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_FINDINGS_SCHEMA = """
    n_words long,
    names array<struct<label: string, start: long, end: long>>,
    passages array<struct<label: string, start: long, end: long, coverage: double>>
"""


class MatchChain(NamedTuple):
    """A chain of ordered matches: template words covered, document span and template end offset."""

    covered: int
    start: int
    end: int
    template_end: int


def standard_templates() -> dict[str, str]:
    """Return the bundled licence texts and notices, mapped to their labels."""
    entries = sorted(
        (files(__package__) / "licence_texts").iterdir(), key=lambda entry: entry.name
    )
    texts = {
        entry.read_text("utf-8"): entry.name.removesuffix(".txt") for entry in entries
    }
    return texts | LICENCE_NOTICES


def split_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    return text.lower().translate(_SEPARATORS_TO_SPACES).split()


def _chain_matches(matches: list[MatchChain]) -> Iterator[MatchChain]:
    """Yield the best chain ending at each match. Expects one template's matches, sorted by end."""
    active_chains: deque[MatchChain] = deque()
    max_length = max(match.covered for match in matches)
    for match in matches:
        while (
            active_chains
            and active_chains[0].end < match.end - max_length - MAX_GAP_WORDS
        ):
            active_chains.popleft()
        best = match
        for chain in active_chains:
            deltas = (match.end - chain.end, match.template_end - chain.template_end)
            if min(deltas) > 0 and max(deltas) <= match.covered + MAX_GAP_WORDS:
                covered = chain.covered + min(match.covered, *deltas)
                best = max(best, match._replace(covered=covered, start=chain.start))
        active_chains.append(best)
        yield best


class LicenceMatcher:
    """Suffix automaton over licence names and templates, small enough to send to every task."""

    def __init__(self, names: Mapping[str, str], templates: Mapping[str, str]) -> None:
        sequences = [split_words(text.encode()) for text in (*names, *templates)]
        self.labels = [*names.values(), *templates.values()]
        self.sizes = [*map(len, sequences)]
        self.automaton = SuffixAutomaton(sequences)
        self.first_template = len(names)
        # For each state, the names that are suffixes of its longest string.
        self.names_at: list[list[int]] = [[] for _ in self.automaton.link]
        for seq_id, words in enumerate(sequences[: len(names)]):
            *_, (_, state, _) = self.automaton.matching_statistics(words)
            self.names_at[state].append(seq_id)
        for state in sorted(
            range(1, len(self.names_at)), key=self.automaton.longest.__getitem__
        ):
            self.names_at[state] += self.names_at[self.automaton.link[state]]

    def _passages(self, maximal_matches: list[tuple[int, int, int]]) -> list[tuple]:
        """Chain matches per template, keeping the best-scoring chain where they mostly overlap."""
        automaton = self.automaton
        matches_by_template = defaultdict(list)
        for end, state, length in maximal_matches:
            lengths: dict[tuple[int, int], int] = {}
            while length >= MIN_MATCH_WORDS:
                lengths = dict.fromkeys(automaton.ends[state], length) | lengths
                state = automaton.link[state]
                length = automaton.longest[state]
            for (seq_id, template_end), size in lengths.items():
                if seq_id >= self.first_template:
                    matches_by_template[seq_id].append(
                        MatchChain(size, end - size, end, template_end)
                    )
        # Penalise unmatched template words so that a shorter, similar template can rank higher.
        ranked = sorted(
            (self.sizes[seq_id] - 2 * chain.covered, seq_id, chain)
            for seq_id, matches in matches_by_template.items()
            for chain in _chain_matches(matches)
            if chain.covered >= MIN_COVERAGE * self.sizes[seq_id]
            and chain.covered >= min(MIN_COVERED_WORDS, self.sizes[seq_id])
        )
        used_positions: set[int] = set()
        passages = []
        for _, seq_id, (covered, start, end, _) in ranked:
            if 2 * len(used_positions.intersection(range(start, end))) <= end - start:
                used_positions.update(range(start, end))
                passages.append(
                    (self.labels[seq_id], start, end, covered / self.sizes[seq_id])
                )
        return sorted(passages, key=lambda passage: passage[1])

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return a text's word count, matched licence names and matched licence passages."""
        words = split_words(text)
        names = []
        maximal_matches = []
        for end, state, length in self.automaton.matching_statistics(words):
            for seq_id in self.names_at[state]:
                if self.sizes[seq_id] <= length:
                    names.append((self.labels[seq_id], end - self.sizes[seq_id], end))
            if length >= MIN_MATCH_WORDS:
                if maximal_matches and maximal_matches[-1][::2] == (
                    end - 1,
                    length - 1,
                ):
                    maximal_matches.pop()
                maximal_matches.append((end, state, length))
        return len(words), names, self._passages(maximal_matches)


def find_licences(
    docs: DataFrame,
    names: Mapping[str, str] = LICENCE_NAMES,
    templates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Detect licence names and licence texts in each document.

    The ``names`` and ``templates`` arguments map the text to match to its label. The output has
    ``doc_id``, ``n_words``, ``names``, ``passages``, ``labels`` and ``score``.

    Each name and passage has a ``label`` and 0-based word offsets ``start`` and ``end``
    (exclusive). Passages also have their template ``coverage``; ties go to the template listed
    first. ``labels`` is the sorted union of name and passage labels. ``score`` is the highest
    coverage, ``NAME_SCORE`` if only names match, or 0 otherwise. Null and empty texts have no
    words, and long texts are not truncated. Returns one row per input row, including duplicates
    and null ids. Other columns are ignored.
    """
    matcher = LicenceMatcher(
        names, standard_templates() if templates is None else templates
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.scan(text) for text in texts.cast(pa.binary()).to_pylist()],
            arrow_type,
        )

    return (
        select_id_and_text(docs)
        .select(
            "doc_id", map_texts("text", scan_batch, _FINDINGS_SCHEMA).alias("found")
        )
        .select("doc_id", "found.*")
        .selectExpr(
            "*",
            "sort_array(array_union(names.label, passages.label)) AS labels",
            f"coalesce(array_max(passages.coverage), sign(size(names)) * {NAME_SCORE}D) AS score",
        )
    )
