"""Mix sources according to target weights without sorting any documents.

Each document is hashed to a sampling key. A source is repeated in full as many times as fits its target,
and the remainder is filled with documents whose keys are below a threshold. The threshold comes from a
histogram of word counts by source and hash prefix; only the bucket containing it is refined, until that
bucket holds a single key. Each source therefore misses its target by at most half a document. Because
the keys are deterministic, the mix for a smaller budget is a subset of the mix for a larger one.

Null is treated as a regular source. Documents without words are never sampled. Rows with the same id and
text share a sampling key: each counts towards its source's size, and they are sampled together.
Texts are never truncated. Empty input yields an empty result, and other columns are preserved
unless their names collide with an output column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.randomness import DEFAULT_SEED
from claimsift.llm.expressions import WORD_PATTERN, index_range, text_or_empty
from claimsift.llm.frames import stored_step, temp_column_name
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.running import with_row_number
from claimsift.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

SAMPLING_KEY_BITS = 60
BITS_PER_LEVEL = 10


@stored_step
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_repeats: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``passes`` and the hash ``threshold`` for each source and budget.

    A budget is a multiple of the total word count. ``weights`` is either a mapping from source to weight
    (default 0) or a sequence assigned round-robin to the sources in code point order, nulls last. Targets
    are capped at ``max_repeats`` times the source size; the excess is redistributed to other sources by weight.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weights
        or not budgets
        or min(*weight_values, *budgets) < 0
        or max_repeats < 1
    ):
        raise ValueError(
            "A mix needs weights and budgets of at least 0, and at least one repeat"
        )
    doc_sizes = materialize(
        docs.select(
            "source",
            _word_count().alias("size"),
            _sampling_key(F.lit(seed)).alias("draw"),
        ),
        "sizes",
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    max_words = max_repeats * F.col("source_size")
    sources = materialize(
        _with_weights(sources, weights).withColumn("most", max_words), "weights"
    )
    budget_scales = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.lit(_solve_words_per_weight(sources, budget)).alias("level"),
        )
        for budget in sorted(set(budgets))
    ]
    targets = (
        sources.select("*", F.inline(F.array(*budget_scales)))
        .withColumn("target", F.expr("least(double(most), weight * level)"))
        .withColumn("passes", F.expr("int(floor(target / greatest(source_size, 1)))"))
        .withColumn("goal", F.struct("source", "budget"))
    )
    thresholds = _find_sampling_thresholds(
        doc_sizes, targets.selectExpr("goal", "target - passes * source_size AS wanted")
    )
    plan = (
        targets.join(thresholds, "goal", "left")
        .fillna({"threshold": 0})
        .withColumn("seed", F.lit(seed))
    )
    return plan.select(
        "source",
        "budget",
        "weight",
        "source_size",
        "target",
        "passes",
        "threshold",
        "seed",
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each document's number of ``copies`` for a planned budget."""
    plan_col_name = temp_column_name()
    source_plan = F.col(plan_col_name)
    output_columns = {
        "size": _word_count(),
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": _copy_count(source_plan),
    }
    return (
        _with_plan(docs, plan, budget, plan_col_name)
        .withColumns(output_columns)
        .drop(plan_col_name)
    )


def mix_corpus(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the mixed corpus with one row per document copy, numbered from 0 in ``epoch``."""
    plan_col_name = temp_column_name()
    epochs = F.explode(index_range(_copy_count(F.col(plan_col_name))))
    return (
        _with_plan(docs, plan, budget, plan_col_name)
        .withColumn("epoch", epochs)
        .drop(plan_col_name)
    )


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def _sampling_key(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed, "doc_id", "text"), 64 - SAMPLING_KEY_BITS
    )


def _copy_count(source_plan: Column) -> Column:
    copies = source_plan["passes"] + (
        _sampling_key(source_plan["seed"]) < source_plan["threshold"]
    ).cast("int")
    return F.when(
        source_plan.isNotNull() & F.col("text").rlike(WORD_PATTERN), copies
    ).otherwise(0)


def _with_plan(
    docs: DataFrame, plan: DataFrame, budget: float, plan_col_name: str
) -> DataFrame:
    (budgets,) = plan.agg(F.collect_set("budget")).first()
    if budgets and budget not in budgets:
        raise ValueError(
            f"The plan has the budgets {sorted(budgets)}, but not {budget}"
        )
    budget_plan = plan.filter(F.col("budget") == budget).select(
        "source", F.struct("*").alias(plan_col_name)
    )
    packed_docs = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return attach(
        packed_docs,
        Lookup(["source"], budget_plan, nulls_match=True),
        spread_by="doc_id",
    ).select("row.*", plan_col_name)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered_sources = with_row_number(
        sources, [], [F.isnull("source").cast("int"), "source"], "place"
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered_sources.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    ).drop("place")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight by water-filling, so that uncapped sources absorb the excess of capped ones."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * words_per_weight
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``goal``, find the key threshold that samples as close to ``wanted`` words as possible from its source."""
    boundaries = materialize(
        targets.filter("wanted > 0").withColumn("bucket", F.lit(0).cast("long")),
        "boundaries",
    )
    doc_keys = doc_sizes.filter("size > 0").selectExpr(
        "source", "size AS words", "draw AS lowest", "draw AS highest"
    )
    aggregations = (
        F.sum("words").alias("words"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    initial_shift = SAMPLING_KEY_BITS - BITS_PER_LEVEL
    # Pre-aggregate the first level to avoid skew, as each source is a single join key. Later levels are spread by bucket.
    coarse_histogram = doc_keys.groupBy(
        "source", F.shiftright("lowest", initial_shift)
    ).agg(*aggregations)
    for shift in range(initial_shift, -1, -BITS_PER_LEVEL):
        in_boundary_bucket = F.expr(
            f"source <=> goal.source AND shiftright(lowest, {shift + BITS_PER_LEVEL}) = bucket"
        )
        histogram = (
            (coarse_histogram if shift == initial_shift else doc_keys)
            .join(boundaries.select("goal", "wanted", "bucket"), in_boundary_bucket)
            .groupBy("goal", "wanted", F.shiftright("lowest", shift).alias("bucket"))
            .agg(*aggregations)
        )
        words_before = F.sum("words").over(
            Window.partitionBy("goal").orderBy("bucket")
        ) - F.col("words")
        remaining_targets = histogram.withColumn(
            "wanted", F.col("wanted") - words_before
        )
        boundaries = materialize(
            remaining_targets.filter("wanted > 0 AND wanted <= words"), "boundaries"
        )
        if boundaries.filter("lowest < highest").isEmpty():
            break
    return boundaries.selectExpr(
        "goal", "lowest + int(2 * wanted >= words) AS threshold"
    )
