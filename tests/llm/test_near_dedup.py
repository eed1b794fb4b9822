import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from claimsift.llm.darts import dart_minhash
from claimsift.llm.near_dedup import (
    SimilarityConfig,
    _find_cross_cluster_candidates,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from claimsift.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import find_connected_components


def find_similar_pairs(rows):
    def count_shingles(text):
        words = split_words((text or "").lower())
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        )

    shingled_docs = [
        (doc_id, text or "", count_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for (left_id, left_text, left_counts), (
        right_id,
        right_text,
        right_counts,
    ) in combinations(shingled_docs, 2):
        overlap = sum(
            min(left_counts[shingle], right_counts[shingle])
            for shingle in left_counts.keys() & right_counts.keys()
        )
        if (
            left_text == right_text
            or overlap
            and 9 * overlap >= 4 * (left_counts.total() + right_counts.total())
        ):
            yield min(left_id, right_id), max(left_id, right_id)


def generate_near_duplicates(count):
    """Generate documents by editing or truncating earlier ones, many of them close to the similarity threshold."""
    rng = random.Random(6)
    texts = [generate_text(seed, 110).split() for seed in range(6)]
    while len(texts) < count:
        words = rng.choice(texts)[: rng.choice([None, None, -9, -25])] or ["gone"]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["the", "THE", "of"])
        texts.append(words)
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "elements, scale", [(3, 0.01), (3, 5000), (400, 1), (20_000, 3)]
)
def test_minhash_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights = scale * rng.exponential(size=(2, elements)) * [[1], [1.7]]
    hashes = np.tile(rng.integers(0, 2**64, elements, np.uint64), 2)
    left_signature, right_signature, empty_signature = dart_minhash(
        np.repeat([0, 1], elements), hashes, weights.ravel(), 3, 4000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )
    assert np.isinf(empty_signature).all()


def test_clusters_match_connected_components_of_similar_pairs(spark, as_if_huge):
    rows = generate_near_duplicates(200) + EDGE_CASE_DOCS
    rows += [
        (500, generate_text("edge", 104)),
        (501, generate_text("edge", 84)),
        (502, generate_text("rim", 104)),
        (503, generate_text("rim", 83)),
    ]
    rows += [
        (504, "ONE"),
        (505, generate_text("other text", 60)),
        (506, "la " * 100),
        (507, "la " * 60),
    ]
    components = find_connected_components(find_similar_pairs(rows))
    assert components[501] == 500 and not {503, 507} & set(components)
    expected = {(doc_id, components.get(doc_id, doc_id)) for doc_id, _ in rows}
    assert sort_rows(
        find_duplicate_clusters(create_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_prefix_filter_keeps_all_similar_pairs_and_ignores_boilerplate(spark):
    rows = generate_near_duplicates(150)
    boilerplate_rows = [
        (1000 + i, f"{generate_text('shared', 80)} {generate_text(i, 15)}")
        for i in range(300)
    ]
    docs_df = create_small_dataframe(
        spark, rows + boilerplate_rows, "doc_id long, text string"
    ).selectExpr("*", "doc_id AS class_id")
    candidates = set(
        map(
            tuple, _find_cross_cluster_candidates(docs_df, SimilarityConfig()).collect()
        )
    )
    assert (
        set(find_similar_pairs(rows)) <= candidates and max(map(max, candidates)) < 1000
    )


def test_keeps_one_row_per_cluster(spark):
    large_cluster = [
        (1000 + i, f"{generate_text('crowd', 90)} {i % 700}") for i in range(2000)
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, large_cluster + EDGE_CASE_DOCS)
    )
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in [None, 900, *range(902, 908), 1000]
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_duplicate_clusters(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
