"""Write result tables as Parquet or CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.arithmetic import quoted
from claimsift.sources import files

# RFC 4180 quoting, no whitespace trimming, and a timestamp format that the readers accept.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Files that Spark creates in an output directory, including leftovers from interrupted writes.
_TABLE_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet if the path ends in ``.parquet``, otherwise CSV with a header.

    The output is a directory of part files whose names follow the row order. Missing parent directories
    are created. An existing table is overwritten, but any other content at the path raises an error.
    Returns a DataFrame that reads the output back.
    """
    _validate_overwrite_path(rows.sparkSession, path)
    reader = rows.sparkSession.read.schema(rows.schema)
    if path.rstrip("/").endswith(".parquet"):
        rows.write.parquet(path, "overwrite")
        return reader.parquet(path)
    # Casting to string omits fractional seconds when they are zero, which no format pattern can do.
    timestamps = {
        name: F.col(quoted(name)).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    rows.withColumns(timestamps).write.options(**CSV_OPTIONS).csv(path, "overwrite")
    # A null sentinel that never occurs lets the reader distinguish a quoted empty string from an empty field.
    return reader.options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(path)


def _validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if the path contains non-table files, since overwriting a mistyped path would delete them."""
    unexpected = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(_TABLE_FILE_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of an earlier table"
        )
