import re

import pytest

from claimsift.llm.decontamination import (
    _filter_candidate_ngrams,
    remove_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from claimsift.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    sort_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 14)),
    (10, "Été 42"),
    (2, generate_text(1, 11)),
    (2, generate_text(1, 11)),
    (3, None),
    (4, "?!"),
    (None, "zzz"),
]
DOCS = [
    (1, f"Start: {generate_text(1, 14).upper().replace(' ', ', ')}. End"),
    (2, generate_text(1, 9)),
    (3, "(Été-42) été 42, ÉtÉ 42; Été\n42"),
    (3, "same id but clean"),
    (None, f"zzz {generate_text(1, 10)} {generate_text(1, 10)}"),
    *EDGE_CASE_DOCS,
]


def split_normalised_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_contamination(doc_id, text):
    words = split_normalised_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item, ngram_size = split_normalised_words(item), min(
            10, len(split_normalised_words(item))
        )
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                item_ids |= {item_id} - {None}
    return doc_id, len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("hash_bits", [3, 27])
def test_contamination_matches_brute_force_despite_hash_collisions(
    spark, benchmark, hash_bits
):
    result_df = with_contamination(
        create_documents_df(spark, DOCS), benchmark, hash_bits=hash_bits
    )
    actual = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(*doc) for doc in DOCS
    )
    assert_extra_columns_preserved(result_df)
    assert_no_python_udfs(result_df)


@pytest.mark.parametrize("hash_bits, most_false_hits", [(16, 0), (13, 200)])
def test_ngram_filter_limits_false_positives_even_for_large_benchmark(
    spark, hash_bits, most_false_hits
):
    ngrams_df = spark.range(50_000).selectExpr(
        "id", "array('word', string(id)) AS phrase"
    )
    candidate_ids = {
        row.id
        for row in _filter_candidate_ngrams(
            ngrams_df, ngrams_df.filter("id < 1000"), 1000, hash_bits
        ).collect()
    }
    assert (
        candidate_ids >= set(range(1000))
        and len(candidate_ids) - 1000 <= most_false_hits
    )


def test_removes_contaminated_documents_or_spans(spark, benchmark, as_if_huge):
    docs_df = create_documents_df(spark, DOCS)
    clean_rows = [doc for doc in DOCS if not brute_force_contamination(*doc)[-1]]
    assert sort_rows(
        drop_contaminated(docs_df, benchmark).select("doc_id", "text").collect()
    ) == sort_rows(clean_rows)
    decontaminated_rows = [(1, "Start: End"), (3, "été 42, ÉtÉ 42; "), (None, "")]
    assert sort_rows(
        remove_contaminated_spans(docs_df, benchmark).select("doc_id", "text").collect()
    ) == sort_rows(clean_rows + decontaminated_rows)


def test_handles_empty_benchmark_or_documents(spark, benchmark):
    assert drop_contaminated(
        create_documents_df(spark, DOCS), benchmark.limit(0)
    ).count() == len(DOCS)
    assert with_contamination(create_documents_df(spark, []), benchmark).collect() == []
