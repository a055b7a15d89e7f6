"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from airshed.session import create_literal_df

SYLLABLES = "ka lo mi ne ru sa ti vo en ar".split()
LONG_TEXT = " ".join(f"w{i % 7919}" for i in range(60_000))

# Null, empty, blank, very long and unusual texts, duplicate rows and IDs, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, "x" * 30_000),
    (6, "Größe ÄÖ İstanbul 北京 😀 é \0 a b"),
    (7, "One row that comes twice."),
    (7, "One row that comes twice."),
    (7, "Another text under the same id."),
    (None, "A text without an id."),
    (None, None),
    (-(2**63), "1234 5678"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    words score spans labels label fingerprint row rank found ids length offset start piece masked
    text_key contaminated minimum n_words held_out sequence_id number lot content _shard
""".split()


def generate_text(seed: int, num_words: int, syllables=SYLLABLES) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + ".\n" * (rng.random() < 0.1) for word in words)


def make_documents(spark, rows):
    """Build a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return create_literal_df(spark, rows_with_ids, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark, *extra_rows):
    return with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, regardless of their value types."""
    return sorted(map(tuple, rows), key=repr)
