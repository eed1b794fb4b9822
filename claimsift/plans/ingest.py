"""Jobs that ingest CSV claim deliveries and upsert corrections from the feed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.schema import CLAIM_FEED_SCHEMA, ID
from claimsift.session import run_concurrently
from claimsift.sources.csv_deliveries import STATUS_OK, parse_lines
from claimsift.sources.feed import VERSION_COLUMNS, news
from claimsift.sources.keyed_table import KeyedTable
from claimsift.sources.scratch import materialize
from claimsift.sources.sinks import write_table

logger = logging.getLogger(__name__)


def ingest_deliveries(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse raw CSV lines into ``claims.parquet`` and ``refused.parquet``, overwriting existing output.

    ``lines_df`` comes from a table or from ``csv_deliveries.read_lines``. Returns every record with its status.
    """
    rejected_text = F.expr(f"IF(status = '{STATUS_OK}', NULL, line_text)")
    records_df = materialize(
        parse_lines(lines_df).withColumn("line_text", rejected_text), "records"
    )
    valid_df = records_df.filter(f"status = '{STATUS_OK}'").drop(
        "line_text", "status", "reason"
    )
    rejected_df = records_df.filter(f"status != '{STATUS_OK}'").select(
        "file_name", "line_no", "line_text", "status", "reason"
    )
    num_loaded, num_rejected = run_concurrently(
        lines_df.sparkSession,
        [
            lambda: write_table(
                valid_df.drop("file_name", "line_no"), f"{output_dir}/claims.parquet"
            ).count(),
            lambda: write_table(rejected_df, f"{output_dir}/refused.parquet").count(),
        ],
    )
    logger.info("Loaded %d claims and set %d lines aside", num_loaded, num_rejected)
    return records_df.drop("line_text", "reason")


def merge_feed(
    messages_df: DataFrame, table_path: str, history_df: DataFrame | None = None
) -> DataFrame:
    """Upsert a batch of feed messages into the claims table, and return the current snapshot.

    ``history_df`` initializes the table if it does not exist. Only changed claims are written. Batches
    may arrive out of order or more than once, and an interrupted merge is completed by rerunning it.
    ``change_type`` is ``kept`` or ``updated`` for historical claims, and ``inserted`` for new ones.
    """
    table = KeyedTable(messages_df.sparkSession, table_path, [ID])
    if not table.exists():
        if history_df is None:
            raise FileNotFoundError(
                f"{table_path} holds no claims yet, so a history is needed"
            )
        null_version_cols = {
            name: F.lit(None).cast(CLAIM_FEED_SCHEMA[name].dataType)
            for name in VERSION_COLUMNS
        }
        table.upsert(
            0,
            history_df.withColumns(null_version_cols | {"change_type": F.lit("kept")}),
        )
    version = table.next_version()
    change_type = F.expr(
        "IF(previous.change_type IN ('kept', 'updated'), 'updated', 'inserted')"
    )
    changes_df = news(messages_df, table, version).withColumn(
        "change_type", change_type
    )
    target_df = table.read()
    table.upsert(
        version,
        target_df.limit(0)
        .unionByName(changes_df, allowMissingColumns=True)
        .select(*target_df.columns),
    )
    return table.read().drop("sent_at")
