"""Adding results to tables of documents, whatever their other columns are called, and storing steps."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.randomness import DEFAULT_SEED, uniform
from claimsift.operators.screening import split_by_bitmap, temp_column_name
from claimsift.operators.sizes import fits_broadcast, is_plain_scan
from claimsift.operators.slices import SLICE, Salts
from claimsift.sources.scratch import materialize, scratch_path, scratch_scope

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    name = temp_column_name()
    # Neither filters nor projections pass an explode, so none of them gets its own copy of the work.
    staged = rows.withColumn(name, F.explode(F.array(record)))
    return staged.withColumns(
        {field: F.col(name)[field] for field in staged.schema[name].dataType.names}
    ).drop(name)


def document_key() -> Column:
    """Tells documents apart even if their ids are null or repeated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def screen_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_bitmap(docs, ids, F.col("doc_id"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a written ``table`` onto rows of which any number may share a key.

    If the table is too large to be broadcast, the rows of each hot key are salted by their ``spread_by``
    column, and the table's rows of that key are repeated once per salt. Hot keys are found in a bounded
    sample of ``keys_from``, which has the rows' keys and is cheap to read. Without it the rows are written
    first, so that they are computed only once.
    """
    if fits_broadcast(table):
        return rows.join(table, list(keys), how)
    if keys_from is None:
        keys_from = rows = (
            rows if is_plain_scan(rows) else materialize(rows, "unsalted")
        )
    salts = Salts.find(keys_from, keys, spread_by)
    if not salts.needed:
        return rows.join(table, list(keys), how)
    return salts.assign(rows).join(salts.repeat(table), [*keys, SLICE], how).drop(SLICE)


def join_document_results(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add the row of ``findings`` whose ``document`` is the document's key as the struct ``name``, or null."""
    key = temp_column_name()
    packed = findings.select(
        F.col("document").alias(key),
        F.struct(*findings.drop("document").columns).alias(name),
    )
    suspects, others = screen_by_id(docs, findings.select("document.doc_id"))
    joined = suspects.join(packed, document_key() == F.col(key), "left").drop(key)
    return joined.union(others.withColumn(name, F.lit(None)))


def stored_step(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of documents write its result to the shared scratch folder, and leave nothing else.

    Shuffle files are freed after each of its jobs, and the tables that it writes on the way at the end.
    Texts go to Python in small batches, whose buffers lie outside the executor's heap.
    """

    @wraps(build)
    def run(docs: DataFrame, *arguments, **options) -> DataFrame:
        spark = docs.sparkSession
        path = scratch_path(spark, build.__name__.strip("_"))
        before = {name: spark.conf.get(name) for name in STEP_SETTINGS}
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        try:
            with scratch_scope(spark):
                rows = build(docs, *arguments, **options)
                rows.write.parquet(path)
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)
        return spark.read.schema(rows.schema).parquet(path)

    return run


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled ids, which are drawn by hash.

    Labels other than 0 and 1 are ignored, and so are ids without a document or with contradictory labels.
    """
    usable = labels.select("doc_id", label).filter(F.col(label).isin(0, 1))
    usable = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    (ids,), draw = usable.agg(F.approx_count_distinct("doc_id")).first(), uniform(
        DEFAULT_SEED, "labelled", "doc_id"
    )
    # Only the lowest draws can make it, so the others are neither shuffled nor ranked.
    chosen = (
        usable.filter(draw * ids < 2 * max_rows + 100)
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter("label IN (0, 1)")
        .orderBy(draw, "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
