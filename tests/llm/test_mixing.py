import pytest
from pyspark.sql import functions as F

from claimsift.llm import mixing
from claimsift.llm.mixing import mix_corpus, plan_mix, with_copy_counts
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
)
from tests.support import collect_by_id

SCHEMA = "doc_id long, text string, source string"
# The weights 3, 1, 2, 3, 1 are assigned to these sources in code point order, with null last.
DOCUMENTS_BY_SOURCE = {"B": 20, "a": 3000, "b": 300, "é": 800, None: 500}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (doc_id, "w " * (1 + doc_id % 20), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, (3, 1, 2), [0.5, 1.0, 3.0], max_repeats=2)


def test_redistributes_excess_budget_of_capped_sources_by_weight(plan):
    targets = collect_by_id(plan.where("budget = 1"), "target", "source")
    assert targets == pytest.approx(
        {"B": 420, "b": 6300, "é": 16_800, None: 10_500, "a": 14_490}
    )
    assert collect_by_id(
        plan.where("budget = 0.5"), "target", "source"
    ) == pytest.approx({"B": 420, "b": 6300, "é": 10_521, None: 3507, "a": 3507})
    assert plan.where("budget = 3 AND target != 2 * source_size").isEmpty()


def test_copy_counts_match_sort_based_sampling_and_are_monotonic_in_budget(docs, plan):
    keyed_df = docs.withColumn("drawn", mixing._sampling_key(F.lit(42)))
    small_mix, large_mix = (
        with_copy_counts(keyed_df, plan, budget) for budget in (0.5, 1.0)
    )
    small_mix, large_mix = (
        df.toPandas().sort_values("drawn", ignore_index=True)
        for df in (small_mix, large_mix)
    )
    assert (small_mix.copies <= large_mix.copies).all() and large_mix.copies.max() == 2
    for _, group in small_mix.groupby("source", dropna=False):
        remainder = group.target % group.source_size
        has_extra_copy = group["size"].cumsum() - group["size"] / 2 <= remainder
        assert (
            group.copies == group.target // group.source_size + has_extra_copy
        ).all()


def test_explodes_copies_into_rows_regardless_of_partitioning(docs, plan, as_if_huge):
    mixed_df = mix_corpus(
        docs.repartition(3), plan_mix(docs.repartition(5), (3, 1, 2), [1.0], 2), 1.0
    )
    copy_counts = collect_by_id(
        with_copy_counts(docs, plan, 1.0).where("copies > 0"), "copies", "doc_id"
    )
    assert (
        dict(mixed_df.groupBy("doc_id").agg(F.count_distinct("epoch")).collect())
        == copy_counts
    )
    assert_extra_columns_preserved(mixed_df)


def test_rejects_budget_missing_from_plan(docs, plan):
    with pytest.raises(ValueError, match="0.7"):
        mix_corpus(docs, plan, 0.7)


def test_handles_named_weights_edge_cases_and_empty_input(spark):
    docs_df = create_documents_df(
        spark,
        [(*row, None) for row in EDGE_CASE_DOCS]
        + [(1, "unlisted", "x"), (2, "", "blank")],
        SCHEMA,
    )
    mixed_rows = with_copy_counts(
        docs_df, plan_mix(docs_df, {None: 1, "blank": 5}, [4.0], 3), 4.0
    ).collect()
    assert len(mixed_rows) == docs_df.count()
    assert all(
        row.copies == (3 if row.source is None and row["size"] else 0)
        for row in mixed_rows
    )
    assert (
        mix_corpus(
            docs_df.limit(0), plan_mix(docs_df.limit(0), [1], [1.5], 2), 1.5
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        plan_mix(docs_df, [-1], [1.0], 2)
