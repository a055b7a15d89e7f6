"""Tests for the suffix automaton (against brute force) and licence detection in edited texts."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.automaton import SuffixAutomaton
from airshed.llm.licences import (
    LICENCE_NAMES,
    LICENCE_NOTICES,
    LicenceMatcher,
    find_licences,
    standard_templates,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

TEMPLATES = {
    label: text
    for text, label in standard_templates().items()
    if text not in LICENCE_NOTICES
}
MATCHER = LicenceMatcher(LICENCE_NAMES, standard_templates())


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_name_matches(
    text: str | None, names=LICENCE_NAMES
) -> list[tuple[str, int, int]]:
    words = tokenize(text)
    return sorted(
        (label, start, start + len(phrase))
        for phrase, label in zip(map(str.split, names), names.values(), strict=True)
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def scan_passages(text: str) -> list[tuple]:
    return MATCHER.scan(text.encode())[2]


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
@settings(deadline=None, max_examples=300)
def test_matching_statistics_and_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected = []
    for end in range(1, len(text) + 1):
        suffixes = (text[start:end] for start in range(end))
        if match := next(
            (s for s in suffixes if any(s in sequence for sequence in sequences)), None
        ):
            occurrences = [
                (index, position)
                for index, sequence in enumerate(sequences)
                for position in range(len(sequence) + 1)
                if sequence[:position].endswith(match)
            ]
            expected.append((end, len(match), occurrences))
    actual = automaton.matching_statistics(text)
    assert [
        (end, length, automaton.ends[state]) for end, state, length in actual
    ] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


@given(st.text("abcB", max_size=30).map("-".join))
@settings(deadline=None)
def test_finds_names_nested_in_other_names_and_templates(text):
    names = {"a": "1", "a a": "2", "b a": "3", "a b a": "4"}
    matcher = LicenceMatcher(names, {"long": "c a b a a c b"})
    assert sorted(matcher.scan(text.encode())[1]) == reference_name_matches(text, names)


@pytest.mark.parametrize("label", TEMPLATES)
def test_distinguishes_licence_in_comment_from_similar_licences(label):
    comment = TEMPLATES[label].upper().replace("\n", "\n * ")
    n_words = len(tokenize(comment))
    assert scan_passages(
        f"{generate_text(1, 40)} /* {comment} */ {generate_text(2, 40)}"
    ) == [(label, 40, 40 + n_words, 1)]


def test_short_notice_requires_full_match():
    assert scan_passages("Shared under CC BY-NC-SA 4.0.") == [
        ("cc-by-nc-sa-4.0", 2, 8, 1)
    ]
    assert scan_passages("CC BY-NC-SA 2.5, or the Apache License, Version 1.1") == []


def test_chains_matches_across_edits():
    words = tokenize(TEMPLATES["mit"])
    edited = [
        *words[:20],
        "by",
        "some",
        "author",
        *words[20:40],
        "changed",
        *words[41:60],
    ]
    edited += words[65:]
    assert scan_passages(" ".join(edited)) == [
        ("mit", 0, len(edited), (len(words) - 6) / len(words))
    ]


def test_rejects_incomplete_distant_or_out_of_order_fragments():
    words = tokenize(TEMPLATES["mit"])
    first = " ".join(words[:43])
    second = " ".join(words[43:])
    with_large_gap = f"{first} {generate_text(1, 25)} {second}"
    for text in (first, f"{first} {first}", f"{second} {first}", with_large_gap):
        assert scan_passages(text) == []
    assert len(scan_passages(f"{first} {generate_text(1, 24)} {second}")) == 1


def test_reports_every_licence_in_document():
    labels = ["mit", "gpl-3.0", "bsd-2-clause", "mit", "mit", "bsd-3-clause"]
    passages = scan_passages("\n".join(TEMPLATES[label] for label in labels))
    assert [label for label, *_ in passages] == labels


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (8, f"{LONG_TEXT} CC-BY"),
        (9, TEMPLATES["apache-2.0"]),
        (10, "admit license cc by"),
    ]
    actual = find_licences(make_edge_case_documents(spark, *extra_rows))
    assert sort_rows(actual.select("doc_id", "n_words").collect()) == sort_rows(
        (doc_id, len(tokenize(text))) for doc_id, text in [*EDGE_CASE_ROWS, *extra_rows]
    )
    assert collect_sorted(
        actual.filter("score > 0 OR size(labels) > 0"), "doc_id", "labels", "score"
    ) == [
        (8, ["cc-by"], 0.5),
        (9, ["apache", "apache-2.0"], 1.0),
    ]


def test_handles_empty_input(spark):
    assert find_licences(make_documents(spark, [])).isEmpty()


def test_licence_findings_match_brute_force_phrase_search(spark, medium_dir):
    expected = []
    for row in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        matches = reference_name_matches(row["text"])
        starts = sorted(start for _, start, _ in matches) or [None]
        labels = ",".join(sorted({label for label, *_ in matches}))
        n_words = len(tokenize(row["text"]))
        expected.append(
            (row["doc_id"], n_words, len(matches), starts[0], starts[-1], labels)
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted(
            queries.licence_findings(spark, medium_dir).drop("labels", "score")
        )
        == expected
    )
