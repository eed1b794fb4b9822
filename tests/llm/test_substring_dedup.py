import random

import pytest

from claimsift.llm.substring_dedup import (
    MAX_SHARD_BYTES,
    MIN_SHARD_BYTES,
    remove_duplicate_substrings,
    shard_size,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan


def brute_force_substring_dedup(rows, window):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in set(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            ):
                removed_positions |= set(range(start, start + window))
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def collect_dedup_results(df):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in df.collect()
    )


@pytest.mark.parametrize(
    "window, alphabet", [(1, "abcdefghijklmnopqrstuvwxyz"), (7, "abc"), (12, "ab")]
)
def test_dedup_matches_brute_force_when_blocks_repeat_in_many_contexts(
    spark, window, alphabet
):
    rng = random.Random(window)
    rows = [
        (rng.randint(-50, 100), " ".join(rng.choices(alphabet, k=rng.randint(0, 40))))
        for _ in range(150)
    ]
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, shard_bytes=1000
    )
    assert collect_dedup_results(deduplicated_df) == sort_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_removes_only_duplicates_of_at_least_fifty_words_at_any_offset(spark):
    rows = [
        (
            offset,
            f"{generate_text(-offset, offset)} {generate_text(offset, 49 + offset % 2)}",
        )
        for offset in range(1, 53)
    ]
    rows += [
        (100 + offset, f"x\n\n{generate_text(offset, 49 + offset % 2)}\ty")
        for offset in range(1, 53)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (None, generate_text(1, 50)),
        (1000, generate_text("long", 29_000)),
        (1001, generate_text("no id", 70)),
    ]
    deduplicated_df = remove_duplicate_substrings(create_documents_df(spark, rows))
    assert collect_dedup_results(deduplicated_df) == sort_rows(
        brute_force_substring_dedup(rows, 50)
    )
    assert deduplicated_df.filter("doc_id = 101").select("text", "repeats").first() == (
        "x\n\ny",
        [(1, 51)],
    )


def test_texts_are_shuffled_once(spark, data_dir):
    deduplicated_df = remove_duplicate_substrings(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    deduplicated_df.collect()
    assert (
        get_physical_plan(deduplicated_df)
        .partition("Initial Plan")[0]
        .count("FileScan")
        == 1
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_shard_size_scales_with_sqrt_of_corpus_size_within_bounds():
    assert shard_size(0) == shard_size(2**36) == MIN_SHARD_BYTES
    assert (
        shard_size(2**41)
        == 2 * shard_size(2**39)
        < shard_size(2**47)
        == MAX_SHARD_BYTES
    )
