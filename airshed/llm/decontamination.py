"""Benchmark decontamination by winnowing, using only built-in Spark SQL functions.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting",
SIGMOD 2003. Winnowing keeps the minimum k-gram hash in each sliding window. Equal windows have
equal minima, so two texts that share a window share a fingerprint. Each hit is extended to the
full surrounding window and compared word for word, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.corpus import select_id_and_text
from airshed.operators.balance import lookup_join
from airshed.session import materialize

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10

# Texts are winnowed in overlapping blocks so that a word position fits in the low bits of a hash.
BLOCK_WORDS = 1024
POSITION_BITS = 11
# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size.
BLOOM_FILTER_ROWS = 1 << 20

_POSITION_MASK = (1 << POSITION_BITS) - 1


def _extract_words() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")


def _text_key() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key")


def _map_indices(count: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), count - 1), func)


def winnow(words: Column, guarantee: int) -> Column:
    """Return the minimum k-gram hash per ``guarantee``-word window, packed with its position."""
    k = (guarantee + 1) // 2

    def hash_with_position(pos: Column) -> Column:
        gram_hash = F.xxhash64(F.lit(guarantee), *(words[pos + i] for i in range(k)))
        return gram_hash.bitwiseAND(~_POSITION_MASK) + pos

    def window_minima(hashes: Column) -> Column:
        return _map_indices(
            F.size(words) - guarantee + 1,
            lambda pos: F.array_min(F.slice(hashes, pos + 1, guarantee - k + 1)),
        )

    # Passing the hashes in as a lambda argument computes them once, not once per window.
    minima = F.transform(
        F.array(_map_indices(F.size(words) - k + 1, hash_with_position)), window_minima
    )[0]
    return F.when(F.size(words) >= guarantee, F.array_distinct(minima)).otherwise(
        F.array()
    )


def _unpack_fingerprint(packed_col: str = "mark") -> dict[str, Column]:
    return {
        "fingerprint": F.shiftrightunsigned(packed_col, POSITION_BITS),
        "place": F.col(packed_col).bitwiseAND(_POSITION_MASK).cast("int"),
    }


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each benchmark item's distinct windows and their winnowing guarantee thresholds.

    Thresholds for short items are rounded down to a power of two, because each distinct threshold
    costs a pass over the words.
    """
    length = F.size("words")
    starts = F.sequence(F.lit(0), F.greatest(length - window, F.lit(0)))
    rounded_length = F.expr("shiftleft(1, length(bin(size(words))) - 1)")
    return (
        benchmark.select("item_id", _extract_words())
        .withColumn("at", F.explode_outer(starts))
        .select("item_id", F.slice("words", F.col("at") + 1, window).alias("words"))
        .filter(length > 0)
        .distinct()
        .withColumn(
            "guarantee", F.when(length == window, window).otherwise(rounded_length)
        )
    )


def _item_fingerprints(windows: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Return each benchmark fingerprint with its (offset in window, window length) pairs."""
    cases = (
        F.when(F.col("guarantee") == guarantee, winnow(F.col("words"), guarantee)[0])
        for guarantee in guarantees
    )
    return (
        windows.withColumn("mark", F.coalesce(*cases))
        .withColumns(_unpack_fingerprint())
        .groupBy("fingerprint")
        .agg(
            F.expr(
                "collect_set(struct(place AS lead, size(words) AS length)) AS shapes"
            )
        )
    )


def _text_fingerprints(
    texts: DataFrame, window: int, guarantees: Sequence[int]
) -> DataFrame:
    """Return one row per text fingerprint, with its offset (``place``) in the block's ``words``."""
    # Plain explode would add a filter that re-tokenizes the text for every word.
    block_starts = F.expr(f"sequence(0, greatest(size(words) - 1, 0), {BLOCK_WORDS})")
    return (
        texts.select(_text_key(), _extract_words())
        .withColumn("origin", F.explode_outer(block_starts))
        .withColumn(
            "words", F.slice("words", F.col("origin") + 1, BLOCK_WORDS + window - 1)
        )
        .withColumn(
            "marks", F.concat(*(winnow(F.col("words"), size) for size in guarantees))
        )
        .withColumn("mark", F.explode_outer("marks"))
        .withColumns(_unpack_fingerprint())
    )


def _apply_bloom_filter(
    text_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Use a Bloom filter to drop most fingerprints not in the benchmark before any shuffle."""
    slot = F.expr(f"shiftright(fingerprint, 18) % {BLOOM_FILTER_ROWS}")
    probes = (
        f"shiftleft(1L, INT((fingerprint >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bits = F.expr(" | ".join(probes))
    bloom_filter = item_fingerprints.groupBy(slot.alias("slot")).agg(
        F.bit_or(bits).alias("bits")
    )
    might_contain = (slot == F.col("slot")) & (bits.bitwiseAND(F.col("bits")) == bits)
    return text_fingerprints.join(F.broadcast(bloom_filter), might_contain)


def find_shared_windows(
    texts: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``text_key``, ``start``, ``length`` and ``item_id`` for each benchmark window match.

    ``text_key`` is the SHA-256 of ``text``. Duplicate texts are reported only once.
    """
    if not 1 <= window <= BLOCK_WORDS:
        raise ValueError(f"window must be between 1 and {BLOCK_WORDS}")
    windows = materialize(_item_windows(benchmark, window))
    guarantees = sorted(
        size for (size,) in windows.select("guarantee").distinct().collect()
    )
    guarantees = guarantees or [window]
    item_fingerprints = materialize(_item_fingerprints(windows, guarantees))
    # Deduplicate hits: duplicate texts produce identical rows that no join can spread across tasks.
    hits = materialize(
        _apply_bloom_filter(
            _text_fingerprints(texts, window, guarantees), item_fingerprints
        )
        .withColumn("before", F.least("place", F.lit(window // 2)))
        .selectExpr(
            "text_key",
            "fingerprint",
            "origin + place AS place",
            "before",
            f"slice(words, place - before + 1, before + {window}) AS context",
        )
        .distinct()
    )
    candidates = (
        lookup_join(hits, item_fingerprints, ["fingerprint"])
        .select("text_key", "place", "before", "context", F.inline("shapes"))
        .filter("lead <= before AND before - lead + length <= size(context)")
        .selectExpr(
            "text_key",
            "place - lead AS start",
            "length",
            "concat_ws(' ', slice(context, before - lead + 1, length)) AS passage",
        )
    )
    item_passages = windows.selectExpr("concat_ws(' ', words) AS passage", "item_id")
    return lookup_join(candidates, item_passages, ["passage"])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's overlap with the benchmark (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is ``window`` consecutive words of an item, or the entire item if it is shorter. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matched window), ``spans`` (maximal
    runs of those words, as 0-based word offsets, end exclusive) and sorted distinct ``item_ids``.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have no
    words, and long texts are not truncated. Items with a null id still match but are omitted from
    ``item_ids``. An empty benchmark matches nothing. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    span_starts = "filter(hit, (at, i) -> NOT get(hit, i - 1) <=> at - 1)"
    span_ends = "filter(hit, (at, i) -> NOT get(hit, i + 1) <=> at + 1)"
    hit_positions = (
        "flatten(transform(found, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    overlaps = materialize(
        find_shared_windows(texts, benchmark, window)
        .groupBy("text_key")
        .agg(
            F.expr("collect_set(struct(start, length)) AS found"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .withColumn("hit", F.expr(f"sort_array(array_distinct({hit_positions}))"))
        .selectExpr(
            "text_key",
            "size(hit) AS n_hit",
            f"zip_with({span_starts}, {span_ends}, (a, b) -> struct(a AS start, b + 1 AS end)) AS spans",
            "item_ids",
        )
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    word_counts = texts.select("doc_id", _text_key(), n_words.alias("n_words"))
    return lookup_join(word_counts, overlaps, ["text_key"], "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated = materialize(
        find_shared_windows(select_id_and_text(docs), benchmark, window)
        .selectExpr("text_key", "true AS contaminated")
        .distinct()
    )
    keyed_docs = docs.select(_text_key(), F.struct("*").alias("row"))
    flagged_docs = lookup_join(keyed_docs, contaminated, ["text_key"], "left")
    return flagged_docs.filter("contaminated IS NULL").select("row.*")
