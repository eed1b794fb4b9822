import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimsift.llm.token_counts import with_token_count
from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_documents_df,
    assert_extra_columns_preserved,
)
from tests.support import get_physical_plan

TEXT_FRAGMENTS = [
    *"     \n\t\r.,'é7語",
    "the",
    "The",
    "'s",
    "<s>",
    "<|endoftext|>",
    "\N{GRINNING FACE}",
    "\x00",
    "\x1c",
]
TEXT_FRAGMENTS += map(chr, [0x85, 0xA0, 0x301, 0x2003, 0x2581, 0x3000])


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, table_entries, cache_entries",
    [
        ("piece_bpe_32k.model", 10_000, 10_000),
        ("piece_bpe_32k.model", 0, 3),
        ("byte_bpe_50k.json", 50, 100),
        ("word_bpe_49k.json", 50, 100),
    ],
)
def test_token_counts_match_full_text_encoding(
    spark, name, table_entries, cache_entries
):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(2000)
    ] + ["x" * 20_000, " " * 999]
    docs_df = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS])
    encode = load_reference_encoder(get_tokenizer_path(name))
    counts_df = with_token_count(
        docs_df, get_tokenizer_path(name), table_entries, cache_entries
    )
    rows = counts_df.select("text", "n_tokens").collect()
    assert (
        len(rows) == docs_df.count()
        and [text for text, count in rows if count != len(encode(text or ""))] == []
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_extra_columns_preserved(counts_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    counts_df = with_token_count(
        create_documents_df(spark, rows), get_tokenizer_path("piece_bpe_32k.model")
    )
    assert [row.n_tokens for row in counts_df.collect()] == [0] * len(rows)


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="tiktoken"):
        with_token_count(
            create_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
        )
