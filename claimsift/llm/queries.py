"""Predefined ``(spark, data_dir)`` corpus queries, with DuckDB equivalents for those expressible in SQL."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm.chat import render_per_participant
from claimsift.llm.decontamination import with_contamination
from claimsift.llm.expressions import WHITESPACE_PATTERN, text_or_empty
from claimsift.llm.html.extraction import MainTextExtractor
from claimsift.llm.identifiers import IDENTIFIER_TYPES
from claimsift.llm.mixing import plan_mix, with_copy_counts
from claimsift.llm.near_dedup import find_duplicate_clusters
from claimsift.llm.quality_classifier import QualityClassifier
from claimsift.llm.quality_rules import learn_quality_rules, with_quality_result
from claimsift.llm.sanitisation import TERM_KIND, with_sensitive_spans
from claimsift.llm.substring_dedup import remove_duplicate_substrings
from claimsift.llm.token_counts import with_token_count
from claimsift.operators.sizes import ensure_min_parallelism
from claimsift.queries.tables import table

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams and a hash of the matched item IDs."""
    contamination = with_contamination(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_NORMAL_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMAL_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMAL_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
wanted AS (
    SELECT item_id, n, array_to_string(words[i:i + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items WHERE n > 0)),
found AS (
    SELECT doc_id, i, array_to_string(words[i:i + n - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM docs, (SELECT DISTINCT n FROM wanted))),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
          FROM found JOIN wanted USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the IDs from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = documents(spark, data_dir)
    scored = QualityClassifier.fit(
        docs, table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    docs = documents(spark, data_dir)
    mixed = with_copy_counts(
        docs, plan_mix(docs, MIX_WEIGHTS, [MIX_BUDGET], MIX_MAX_REPEATS), MIX_BUDGET
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by type, a hash of the identifier spans, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_sensitive_spans(documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(identifier_type.name) for identifier_type in IDENTIFIER_TYPES),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return with_token_count(documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text for each participant, with that participant's loss mask."""
    formatted_spans = F.transform(
        "loss_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return render_per_participant(table(spark, data_dir, "conversations")).select(
        "conv_id",
        "part",
        "assistant",
        F.size("messages").cast("long").alias("n_turns"),
        "text",
        F.array_join(formatted_spans, ",").alias("loss_spans"),
        F.expr(
            "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start) AS n_loss_chars"
        ),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the fixed or learned rule that rejected it, if any."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return with_quality_result(
        docs, learn_quality_rules(docs, table(spark, data_dir, "labels"))
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = ensure_min_parallelism(table(spark, data_dir, "pages"))
    extracted = MainTextExtractor.fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and a hash of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(
            text_or_empty(), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    deduplicated = remove_duplicate_substrings(table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, i, array_to_string(words[i:i + 49], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - 48)) AS i FROM docs)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(i, i + 50)) AS place
    FROM (SELECT doc_id, i FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the cluster representative."""
    clusters = find_duplicate_clusters(documents(spark, data_dir))
    return clusters.withColumn("kept", F.expr("doc_id <=> class_id"))
