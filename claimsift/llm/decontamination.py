"""Detect benchmark contamination in training documents, and remove the affected spans or documents.

The hashes of the benchmark's word n-grams are broadcast, each document's n-grams are looked up during
the scan, and candidate matches are verified by comparing their words. Only matches and the documents that
contain them are shuffled. Everything runs in built-in Spark functions.

Letters A to Z are lowercased, and non-alphanumeric ASCII characters separate words. A null text has no
words. An item without words matches nothing, an item with a null id matches but is omitted from
``item_ids``, and duplicate items count once. Duplicate documents each get the same result.
Texts are never truncated. Empty input gives an empty result, and other columns are preserved unless
their names collide with an output column.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.expressions import (
    index_range,
    covered_positions,
    find_all,
    replace_spans,
    text_or_empty,
)
from claimsift.llm.frames import (
    document_key,
    join_document_results,
    salted_join,
    stored_step,
)
from claimsift.operators.screening import (
    BITMAP_HASH_BITS,
    split_by_bitmap,
    temp_column_name,
)
from claimsift.sources.scratch import materialize

WINDOW_WORDS = 10
FULL_HASH_BITS = 63
SHORT_HASH_SETS = 3

# Listed individually because Java regex uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = (
    f"(?:\\A[{_SEPARATORS}]++)?{_WORD_PATTERN}[{_SEPARATORS}]*"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hash_bits: int = BITMAP_HASH_BITS,
) -> DataFrame:
    """Add ``n_words``, ``hits``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window`` words is a single n-gram.
    ``hits`` are the ``(start, end)`` word positions of every n-gram match, ``n_hit`` counts the words they
    cover, and ``item_ids`` is the sorted list of matched items. A broadcast set has at most
    ``2 ** (hash_bits - 6)`` rows regardless of benchmark size; fewer bits mean more false positives to
    discard during verification.
    """
    result_col = temp_column_name()
    contamination = _findings(docs, benchmark, window, hash_bits)
    result = F.col(result_col)
    hits = F.coalesce(result["hits"], F.array())
    output_cols = {
        "n_words": F.size(find_all(text_or_empty(), _WORD_PATTERN)).cast("long"),
        "hits": hits,
        "n_hit": F.size(covered_positions(hits)).cast("long"),
        "item_ids": F.coalesce(result["item_ids"], F.array()),
        "contaminated": result.isNotNull(),
    }
    return (
        join_document_results(docs, contamination, result_col)
        .withColumns(output_cols)
        .drop(result_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that contain any benchmark n-gram."""
    result_col = temp_column_name()
    contamination = _findings(docs, benchmark, window)
    return (
        join_document_results(docs, contamination, result_col)
        .filter(F.col(result_col).isNull())
        .drop(result_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, keeping every document."""
    result_col = temp_column_name()
    contamination = _findings(docs, benchmark, window)
    cleaned = replace_spans(
        find_all(F.col("text"), _WORD_WITH_SEPARATORS_PATTERN),
        F.col(result_col)["hits"],
        lambda _: F.lit(""),
    )
    text = F.when(F.col(result_col).isNull(), F.col("text")).otherwise(cleaned)
    return (
        join_document_results(docs, contamination, result_col)
        .withColumn("text", text)
        .drop(result_col)
    )


@stored_step
def _findings(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    hash_bits: int = BITMAP_HASH_BITS,
) -> DataFrame:
    """Return ``(document, hits, item_ids)`` for each contaminated document."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    index = materialize(_build_benchmark_index(benchmark, window), "benchmark-windows")
    lengths, index_size = index.agg(
        F.sort_array(F.collect_set(F.size("phrase"))), F.count("*")
    ).first()
    ngrams = (
        docs.select(
            document_key().alias("document"), _normalised_words().alias("words")
        )
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .transform(_explode_ngrams)
        .select("document", "start", "length", "phrase")
    )
    hits = salted_join(
        _filter_candidate_ngrams(ngrams, index, index_size, hash_bits),
        index,
        ["phrase"],
        "document",
    )
    return hits.groupBy("document").agg(
        F.sort_array(
            F.collect_set(F.struct("start", F.expr("start + length AS end")))
        ).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def _filter_candidate_ngrams(
    ngrams: DataFrame, index: DataFrame, index_size: int, hash_bits: int
) -> DataFrame:
    """Keep the n-grams whose hash appears in ``index``, which has ``index_size`` rows.

    Full hashes give almost no false positives, but need one row each. If that would exceed the row limit,
    they are truncated and packed into bitmaps, and an n-gram must match several, each with its own seed.
    """
    if index_size <= 2 ** (hash_bits - 6):
        return split_by_bitmap(ngrams, index, F.col("phrase"), FULL_HASH_BITS)[0]
    for seed in range(SHORT_HASH_SETS):
        ngrams, _ = split_by_bitmap(
            ngrams, index, F.struct(F.lit(seed), "phrase"), hash_bits
        )
    return ngrams


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``(phrase, item_ids)`` for each distinct benchmark n-gram."""
    return (
        benchmark.select("item_id", _normalised_words().alias("words"))
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .filter("length > 0")
        .transform(_explode_ngrams)
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _normalised_words() -> Column:
    return find_all(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        _WORD_PATTERN,
    )


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    starts = rows.withColumn(
        "start", F.explode(index_range(F.size("words") - F.col("length") + 1))
    )
    return starts.withColumn("phrase", F.slice("words", F.col("start") + 1, "length"))
