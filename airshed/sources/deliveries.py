"""Parse raw CSV deliveries with unknown encoding, separator and column order.

Spark's CSV reader uses one dialect for a whole scan. Here each file is a row, so that tasks can
detect the dialect per file and read any number of files in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.balance import lookup_join, repartition_if_small
from airshed.operators.columns import with_columns_no_pushdown
from airshed.operators.expectations import first_matching_case
from airshed.session import materialize
from airshed.sources.csv_folder import BLOCK_KEY, read_csv_folder
from airshed.sources.csv_syntax import (
    BYTE_ORDER_MARK,
    SEPARATORS,
    record_pattern,
    split_fields,
)
from airshed.sources.files import Folder
from airshed.sources.inputs import FLAG_COLUMNS, VALUE_COLUMNS, InputError, read_input

DELIVERY_TABLE = "csv_deliveries"

# Mapping from CSV header name to input table column, for each file kind.
REQUIRED_HEADERS = {
    "stations": {
        "Estacio": "estacio",
        "Latitud": "latitud",
        "Longitud": "longitud",
        "Nom_districte": "nom_districte",
        "Nom_barri": "nom_barri",
    },
    "schools": {
        "Codi centre": "codi_centre",
        "Denominació completa": "denominacio_completa",
        "Adreça": "adreca",
        "Nom municipi": "nom_municipi",
        "Coordenades UTM X": "utm_x",
        "Coordenades UTM Y": "utm_y",
        "Coordenades GEO X": "geo_x",
        "Coordenades GEO Y": "geo_y",
    },
    "readings": {
        "ANY": "any_num",
        "MES": "mes",
        "DIA": "dia",
        "ESTACIO": "estacio",
        "CODI_CONTAMINANT": "codi_contaminant",
        **{column.upper(): column for column in VALUE_COLUMNS + FLAG_COLUMNS},
    },
}
OPTIONAL_HEADERS = {
    "stations": {
        "nom_cabina": "nom_cabina",
        "codi_dtes": "codi_dtes",
        "zqa": "zqa",
        "codi_eoi": "codi_eoi",
        "ubicacio": "ubicacio",
        "Codi_districte": "codi_districte",
        "Codi_barri": "codi_barri",
        "Clas_1": "clas_1",
        "Clas_2": "clas_2",
        "Codi_Contaminant": "codi_contaminant",
    },
    "schools": {"Curs": "curs"},
    "readings": {},
}
HEADERS = {
    kind: names | OPTIONAL_HEADERS[kind] for kind, names in REQUIRED_HEADERS.items()
}
KINDS = tuple(HEADERS)

_RECORDS_PER_SLICE = 1_000


def _header_names_sql(headers: dict[str, dict[str, str]]) -> str:
    cases = " ".join(
        f"WHEN '{kind}' THEN array{tuple(names)}" for kind, names in headers.items()
    )
    return f"CASE kind {cases} ELSE array() END"


def _case_by_separator(build_expr: Callable[[str], Column]) -> Column:
    """Branch on each row's ``separator`` so that regex patterns stay literal and compile once."""
    comma_expr, semicolon_expr = map(build_expr, SEPARATORS)
    return F.when(F.expr("separator = ','"), comma_expr).otherwise(semicolon_expr)


def _decode_content(content: str) -> Column:
    return F.expr(
        f"IF(encoding = 'utf-8', STRING({content}), decode({content}, 'ISO-8859-1'))"
    )


def _with_dialect(files_df: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``encoding``, ``separator``, ``missing_names`` and ``text``.

    The separator that matches more required names in the ``header`` is chosen.
    """
    utf8_flag_sql = "is_utf8" if "is_utf8" in files_df.columns else "NULL"
    encoding_sql = f"IF(coalesce({utf8_flag_sql}, is_valid_utf8(STRING(file_bytes))), 'utf-8', 'latin1')"
    start_sql = (
        f"IF(encoding = 'utf-8' AND startswith(file_bytes, {BYTE_ORDER_MARK}), 4, 1)"
    )
    comma_header, semicolon_header = (
        split_fields(F.regexp_extract("text", record_pattern(separator), 0), separator)
        for separator in SEPARATORS
    )
    temp_columns = {
        "_commas": comma_header,
        "_semicolons": semicolon_header,
        "_required": F.expr(_header_names_sql(REQUIRED_HEADERS)),
        "_has_header": F.col("text").rlike(r"[^\r\n]"),
    }
    missing_count_sql = "size(array_except(_required, {}))".format
    use_comma = f"{missing_count_sql('_commas')} <= {missing_count_sql('_semicolons')}"
    dialect_columns = {
        "separator": F.expr(f"IF(_has_header, IF({use_comma}, ',', ';'), NULL)"),
        "header": F.expr(
            f"IF(_has_header, IF({use_comma}, _commas, _semicolons), NULL)"
        ),
        "encoding": F.expr("IF(_has_header, encoding, NULL)"),
    }
    decoded_df = (
        files_df.withColumn("encoding", F.expr(encoding_sql))
        .withColumn("text", _decode_content(f"substring(file_bytes, {start_sql})"))
        .withColumns(temp_columns)
    )
    error_conditions = {
        "empty": "header IS NULL",
        "missing_columns": "size(missing_names) > 0",
    }
    return (
        with_columns_no_pushdown(decoded_df, dialect_columns)
        .withColumn("missing_names", F.array_except("_required", "header"))
        .withColumn("status", first_matching_case(error_conditions, "ok"))
        .drop(*temp_columns, "file_bytes")
    )


def _build_file_layouts(files_df: DataFrame) -> DataFrame:
    """Return the dialect and column positions needed to parse each file's records."""
    positions_sql = f"transform({_header_names_sql(HEADERS)}, n -> INT(array_position(header, n)) - 1)"
    return _with_dialect(files_df).selectExpr(
        *(
            "file_id",
            "file_name",
            "kind",
            "status",
            "missing_names",
            "encoding",
            "separator",
        ),
        *(
            "received_at",
            f"{positions_sql} AS positions",
            "size(header) AS width",
            "text",
        ),
    )


def _split_records(text: Column) -> Column:
    return _case_by_separator(
        lambda s: F.regexp_extract_all(text, F.lit(record_pattern(s)), 0)
    )


def _extract_file_records(files_df: DataFrame) -> DataFrame:
    records = F.when(F.expr("status = 'ok'"), _split_records(F.col("text"))).otherwise(
        F.expr("array('')")
    )
    return (
        _build_file_layouts(repartition_if_small(files_df, ["file_id"]))
        .select("*", F.posexplode(records).alias("record_no", "record"))
        .drop("text")
        .repartition("file_id", F.expr(f"record_no DIV {_RECORDS_PER_SLICE}"))
    )


def _extract_block_records(files_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Split blocks into records, number them per file, and reassemble those that span blocks."""
    layouts_df = materialize(_build_file_layouts(files_df).drop("text"))
    valid_files_df = layouts_df.filter("status = 'ok'")
    # Prepend a quote so that the regex resumes the quoted field left open by the previous block.
    text = F.concat(F.expr("""IF(inside, '"', '')"""), _decode_content("content"))
    text = F.when(F.col("is_first"), F.regexp_replace(text, "\\A\ufeff", "")).otherwise(
        text
    )
    block_records_df = materialize(
        lookup_join(blocks_df, valid_files_df, ["file_id"])
        .withColumn("inside", F.expr(f"inside[instr('{SEPARATORS}', separator) - 1]"))
        .select(*BLOCK_KEY, "inside", _split_records(text).alias("records"))
        .withColumn("begun", F.expr("size(records) - INT(inside)"))
    )
    ordered_window = Window.partitionBy("file_id").orderBy(*BLOCK_KEY)
    offsets_df = block_records_df.select(
        *BLOCK_KEY,
        (F.sum("begun").over(ordered_window) - F.expr("begun + INT(inside)")).alias(
            "first_no"
        ),
        F.lead("inside", default=False).over(ordered_window).alias("goes_on"),
    )
    fragments_df = (
        lookup_join(block_records_df, materialize(offsets_df), BLOCK_KEY)
        .selectExpr(
            "* EXCEPT (records)",
            "size(records) size",
            "posexplode(records) (nth, piece)",
        )
        .selectExpr(
            *BLOCK_KEY,
            "first_no + nth AS record_no",
            "IF(nth = 0 AND inside, substring(piece, 2), piece) AS record",
            "nth = 0 AND inside OR nth = size - 1 AND goes_on AS is_cut",
        )
    )
    concat_sql = "array_join(sort_array(collect_list(struct(split, block, record))).record, '') record"
    merged_df = (
        fragments_df.filter("is_cut")
        .groupBy("file_id", "record_no")
        .agg(F.expr(concat_sql))
    )
    records_df = merged_df.union(
        fragments_df.filter("NOT is_cut").select(merged_df.columns)
    )
    rejected_df = layouts_df.filter("status <> 'ok'").selectExpr(
        "*", "0L AS record_no", "'' AS record"
    )
    return lookup_join(records_df, valid_files_df, ["file_id"]).unionByName(rejected_df)


@dataclass(frozen=True)
class Deliveries:
    """Raw CSV deliveries.

    If ``blocks`` is set, it holds the full contents and ``files`` holds only the header blocks.
    Otherwise, ``files`` holds the full contents.
    """

    files: DataFrame
    blocks: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Deliveries:
        """Read the folder's deliveries table if it exists, otherwise the CSV files under it."""
        entries = Folder(spark, folder).names()
        if not entries:
            raise InputError(f"nothing was delivered at {folder}")
        if f"{DELIVERY_TABLE}.parquet" in entries:
            return cls(read_input(spark, folder, DELIVERY_TABLE))
        return cls(*read_csv_folder(spark, str(folder)))

    def of_kind(self, kind: str) -> Deliveries:
        """Filter the deliveries to files of the given kind."""
        return replace(self, files=self.files.filter(F.col("kind") == kind))

    def inspect(self) -> DataFrame:
        """Return each file's ``status``, ``encoding``, ``separator`` and ``missing_names``."""
        return _with_dialect(repartition_if_small(self.files, ["file_id"])).select(
            "file_id",
            "file_name",
            "kind",
            "status",
            "encoding",
            "separator",
            "missing_names",
        )

    def parse(self) -> Records:
        """Parse the files into records, distribute them evenly and materialize the result."""
        if self.blocks is None:
            records_df = _extract_file_records(self.files)
        else:
            records_df = _extract_block_records(self.files, self.blocks)
        fields = _case_by_separator(
            lambda separator: split_fields(F.col("record"), separator)
        )
        parsed_df = records_df.withColumn("fields", fields).selectExpr(
            *("file_id", "file_name", "kind", "received_at", "status", "missing_names"),
            "BIGINT(record_no) AS record_no",
            "transform(positions, p -> nullif(get(fields, p), '')) AS fields",
            "IF(size(fields) > width, record, NULL) AS overlong",
        )
        return Records(materialize(parsed_df))


@dataclass(frozen=True)
class Records:
    """Parsed CSV records. Every file has a record 0 that represents the file and its header."""

    lines: DataFrame

    def accepted(self, kind: str) -> DataFrame:
        """Return well-formed records of one kind as strings, with the input table's column names."""
        columns = (
            f"fields[{i}] AS {name}" for i, name in enumerate(HEADERS[kind].values())
        )
        valid_df = self.lines.filter(
            f"kind = '{kind}' AND record_no > 0 AND overlong IS NULL"
        )
        return valid_df.selectExpr("file_id", "record_no", *columns)

    def malformed(self) -> DataFrame:
        """Return the raw records that have more fields than their header."""
        return self.lines.filter("overlong IS NOT NULL").selectExpr(
            "file_id",
            "kind",
            "record_no",
            "overlong AS record",
            "'too_many_fields' AS reason",
        )

    def refused_files(self) -> DataFrame:
        """Return the rejected files, with the reason and any missing header names."""
        return self.lines.filter("status <> 'ok'").selectExpr(
            "file_id", "file_name", "kind", "status AS reason", "missing_names"
        )

    def ledger(self) -> DataFrame:
        """Return each file's status, with total and malformed record counts for valid files."""
        return self.lines.groupBy("file_id", "kind", "status").agg(
            F.expr("IF(status = 'ok', max(record_no), NULL) AS records"),
            F.expr("IF(status = 'ok', count(overlong), NULL) AS quarantined_records"),
        )
