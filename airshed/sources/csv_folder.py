"""Read a folder of raw CSV files in blocks of lines, so that no task has to load a whole file.

All files use the same code path, regardless of size. Whether a block starts inside a quoted field
depends on the preceding blocks, so each block computes its end quote state for both possible start
states. The actual state is then propagated across blocks using only those flags.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.balance import lookup_join
from airshed.operators.expectations import first_matching_case
from airshed.session import materialize, create_literal_df
from airshed.sources.csv_syntax import BYTE_ORDER_MARK, SEPARATORS, record_pattern

LINES_PER_BLOCK = 256
BLOCK_KEY = ["file_id", "split", "block"]

_CSV_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
# A header name that uniquely identifies each file kind.
_KIND_MARKERS = {
    "readings": "CODI_CONTAMINANT",
    "stations": "Latitud",
    "schools": "Codi centre",
}


def _infer_file_kind() -> Column:
    by_path = F.regexp_extract("path", rf".*/({'|'.join(_KIND_MARKERS)})/?[^/]*\z", 1)
    header = r"regexp_extract(decode(file_bytes, 'ISO-8859-1'), '[^\r\n]+', 0)"
    by_header = {
        kind: f"contains({header}, '{name}')" for kind, name in _KIND_MARKERS.items()
    }
    return F.coalesce(
        first_matching_case(by_header), F.nullif(by_path, F.lit("")), F.lit("unknown")
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files, assigning file IDs in path order.

    A scan skips zero-byte files, so the paths come from ``inputFiles()`` instead.
    """
    binary_df = spark.read.load(folder, "binaryFile", **_CSV_READ_OPTIONS)
    paths = sorted(path.replace(":///", ":/", 1) for path in binary_df.inputFiles())
    names_df = create_literal_df(
        spark,
        [
            (path, file_id, unquote(path.rpartition("/")[2]))
            for file_id, path in enumerate(paths, 1)
        ],
        "path string, file_id bigint, file_name string",
    )
    metadata_df = binary_df.selectExpr(
        "_metadata.file_path path", "length", "modificationTime received_at"
    )
    return materialize(names_df.join(metadata_df, "path", "left"))


def _end_quote_state(text: Column, separator: str) -> Column:
    """Flag whether text that starts unquoted ends ``inside`` quotes and ``closes`` any record."""
    record_regex = record_pattern(separator)
    complete_records_regex = rf"\A(?:[\r\n]++|{record_regex}(?=[\r\n]))*+\z"
    return F.struct(
        (text.contains('"') & ~text.rlike(complete_records_regex)).alias("inside"),
        text.rlike(rf"\A[\r\n]*+{record_regex}[\r\n]").alias("closes"),
    )


def _read_blocks(spark: SparkSession, folder: str, listing_df: DataFrame) -> DataFrame:
    """Read blocks of LF-terminated lines, with end states in ``endings[separator][inside]``."""
    lines_df = spark.read.load(
        folder, "text", lineSep="\n", **_CSV_READ_OPTIONS
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value",
    )
    sorted_lines_sql = "sort_array(collect_list(struct(position, value))).value"
    blocks_df = lines_df.groupBy(
        "path", "split", F.expr(f"position DIV {LINES_PER_BLOCK} AS block")
    ).agg(F.expr(rf"BINARY(array_join({sorted_lines_sql}, '\n') || '\n') AS content"))
    text = F.col("text")
    end_states = (
        F.array(
            _end_quote_state(text, separator),
            _end_quote_state(F.concat(F.lit('"'), text), separator),
        )
        for separator in SEPARATORS
    )
    return materialize(
        lookup_join(blocks_df, listing_df.select("path", "file_id"), ["path"])
        .withColumn("text", F.decode("content", "ISO-8859-1"))
        .select(
            *BLOCK_KEY,
            "content",
            F.length("content").alias("size"),
            F.expr("is_valid_utf8(STRING(content)) AS is_utf8"),
            F.array(*end_states).alias("endings"),
        )
    )


def _resolve_quote_states(blocks_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return each block's start quote state per separator, plus position and file format flags."""
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("split", "block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    states_df = blocks_df.drop("content").join(listing_df, "file_id")
    start_states = []
    in_header = F.lit(False)
    for i in range(len(SEPARATORS)):
        # A block resets the quote state if both end states match; otherwise it keeps or flips it.
        if_outside, if_inside = (
            F.col("endings")[i][start]["inside"] for start in (0, 1)
        )
        flips = F.col(f"flips_{i}")
        state = F.col(f"inside_{i}")
        last_reset = F.last(
            F.when(if_outside == if_inside, if_outside.cast("int") + flips), True
        ).over(preceding_window)
        states_df = states_df.withColumn(
            f"flips_{i}", F.count_if(if_outside & ~if_inside).over(preceding_window)
        )
        states_df = states_df.withColumn(
            f"inside_{i}", (F.nvl(last_reset, F.lit(0)) + flips) % 2 == 1
        )
        closes_record = F.col("endings")[i][state.cast("int")]["closes"]
        in_header |= F.count_if(closes_record).over(preceding_window) == 0
        start_states.append(state)
    # The line reader drops a byte-order mark, and the last line may have had no line feed.
    size_diff = F.col("length") - F.sum("size").over(file_window)
    return states_df.select(
        *BLOCK_KEY,
        F.array(*start_states).alias("inside"),
        in_header.alias("in_header"),
        F.bool_and("is_utf8").over(file_window).alias("is_utf8"),
        F.lag("block").over(ordered_window).isNull().alias("is_first"),
        size_diff.isin(2, 3).alias("had_mark"),
        (F.lead("block").over(ordered_window).isNull() & size_diff.isin(-1, 2)).alias(
            "was_unended"
        ),
    )


def read_csv_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return a DataFrame of files, with IDs in path order, and a DataFrame of their blocks.

    ``file_bytes`` is truncated after the last header block, so ``is_utf8`` is supplied for the whole
    file. ``kind`` is inferred from the header, falling back to the path, such as
    ``stations/2025.csv`` or ``stations_2025.csv``. ``received_at`` is the file modification time.
    """
    listing_df = _list_files(spark, folder)
    blocks_df = _read_blocks(spark, folder, listing_df)
    original_bytes_sql = (
        f"IF(is_first AND had_mark, {BYTE_ORDER_MARK}, X'')"
        " || substring(content, 1, size - INT(was_unended))"
    )
    blocks_df = lookup_join(
        blocks_df.drop("is_utf8"),
        materialize(_resolve_quote_states(blocks_df, listing_df)),
        BLOCK_KEY,
    ).withColumn("content", F.expr(original_bytes_sql))
    sorted_blocks_sql = (
        "sort_array(collect_list(struct(split, block, STRING(content) AS text))).text"
    )
    headers_df = (
        blocks_df.filter("in_header")
        .groupBy("file_id", "is_utf8")
        .agg(F.expr(f"BINARY(array_join({sorted_blocks_sql}, '')) AS file_bytes"))
    )
    files_df = listing_df.join(headers_df, "file_id", "left").withColumn(
        "kind", _infer_file_kind()
    )
    files_df = files_df.drop("path", "length")
    return materialize(files_df), blocks_df.select(
        *BLOCK_KEY, "content", "inside", "is_first"
    )
