"""Read CSV deliveries in which each file may have a different schema.

Spark's CSV reader applies one header to all files and drops the line numbers that a sender needs to
fix a rejected record. This module parses each line against the header of its own file instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.parsing import split_csv_line, parse_value, unquote
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.running import with_row_number
from claimsift.operators.sizes import ensure_min_parallelism
from claimsift.schema import CLAIMS_SCHEMA
from claimsift.sources import files
from claimsift.sources.scratch import materialize

STATUS_OK = "ok"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a directory as ``(file_name, line_no, line_text)``. Large files are read in parallel.

    ``file_name`` is relative to ``path``, so files with the same name in different subdirectories stay distinct.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    base_depth = files.depth(spark, path) - files.is_file(spark, path)
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{base_depth}}}/", ""
    )
    lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .withColumn("path", relative_path)
        .selectExpr(
            "url_decode(replace(path, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    # Positions depend on how the scan is partitioned, so materialize them before ranking.
    numbered = with_row_number(
        materialize(lines, "lines"),
        ["file_name"],
        ["block_start", "position"],
        "line_no",
    )
    return numbered.select("file_name", "line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a row with ``status``, ``reason`` and the claim columns.

    The status is ``ok``, ``unsupported_file`` or ``malformed``, and only ``ok`` lines have claim
    values. Columns are matched by name: unknown columns are ignored and missing columns are null.
    """
    records = ensure_min_parallelism(lines.filter("line_no > 1 AND line_text != ''"))
    validated = (
        attach(records, _header_lookup(lines), spread_by="line_no")
        .withColumn("fields", split_csv_line(F.col("line_text")))
        .withColumn(
            "reason",
            F.expr(
                """CASE WHEN NOT endswith(file_name, '.csv') THEN 'not a .csv file'
                        WHEN header_size IS NULL THEN 'missing or broken header'
                        WHEN fields IS NULL THEN 'broken quoting'
                        WHEN size(fields) > header_size THEN 'more fields than the header' END"""
            ),
        )
        .withColumn("fields", F.expr("IF(reason IS NULL, fields, NULL)"))
    )
    status = F.expr(
        f"""CASE WHEN reason IS NULL THEN '{STATUS_OK}'
                 WHEN endswith(file_name, '.csv') THEN 'malformed' ELSE 'unsupported_file' END"""
    )
    raw_cols = (
        unquote(F.expr(f"get(fields, positions[{index}])")).alias(name)
        for index, name in enumerate(CLAIMS_SCHEMA.names)
    )
    return validated.select(
        "file_name", "line_no", "line_text", status.alias("status"), "reason", *raw_cols
    ).withColumns(
        {
            field.name: parse_value(F.col(field.name), field.dataType)
            for field in CLAIMS_SCHEMA
        }
    )


def _header_lookup(lines: DataFrame) -> Lookup:
    """Build a per-file lookup of the header's field count and each claim column's index (-1 if missing)."""
    column_names = F.transform(split_csv_line(F.col("line_text")), unquote)
    positions = F.transform(
        F.lit(CLAIMS_SCHEMA.names),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    headers = lines.filter("line_no = 1 AND line_text != ''").select(
        "file_name", column_names.alias("names")
    )
    return Lookup(
        ["file_name"],
        headers.select(
            "file_name",
            F.array_size("names").alias("header_size"),
            positions.alias("positions"),
        ),
    )
