"""Compute exact token counts, caching per-word results to avoid repeated tokenization.

Tokens never span a space that follows a visible character, so a text's token count is the sum over the
pre-tokens split at those spaces. Pre-token counts are looked up in two tiers: a broadcast hash table for
frequent pre-tokens, and an LRU cache in each Python worker for the rest. Pre-tokens are never shuffled.

Counts match the tokenizer library's, excluding BOS, EOS and padding tokens. Null texts are treated as empty.
Rows are processed independently, so duplicate rows and null ids need no special handling.
Texts are never truncated. Empty input produces empty output, and existing columns are preserved
unless their name collides with an output column.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimsift.functions.randomness import DEFAULT_SEED
from claimsift.llm.arrays import hash_strings, iter_batch_slices

TABLE_ENTRIES = 200_000
CACHE_ENTRIES = 300_000
MAX_CACHED_LENGTH = 64
WARM_UP_DOCUMENTS = 20_000
WARM_UP_TASKS = 4
_BATCH_BYTES = 4 << 20

# Non-ASCII whitespace, plus the SentencePiece space marker (U+2581).
_UNICODE_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
_PROBE_TEXT = "  Of the  2,024 cases in New York,\n\n it's  1\t . 5 % ▁ é ! "


def with_token_count(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add an ``n_tokens`` column using a local SentencePiece ``.model`` or Tokenizers ``.json`` file.

    The broadcast hash table uses at most 40 bytes per entry. It is built from a sample of documents,
    which affects performance but never the counts.
    """
    vocabulary = Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes()
    counter = _TwoTierCounter(
        vocabulary, _build_hash_table(pa.array([], pa.string()), []), cache_entries=0
    )
    if counter.count(pa.array([_PROBE_TEXT]))[0] != counter.encode(_PROBE_TEXT):
        raise ValueError(
            f"The tokens of {tokenizer_path} reach across spaces, so they cannot be counted by word"
        )
    frequent = _find_frequent_pre_tokens(docs, table_entries)
    table = _build_hash_table(
        pa.array(frequent, pa.string()),
        [counter.encode_inner(pre_token) for pre_token in frequent],
    )
    # Workers reuse broadcast values across tasks, so a counter stored in this dict is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": vocabulary, "table": table}
    )

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "counter" not in state:
            state["counter"] = _TwoTierCounter(
                state["vocabulary"], state["table"], cache_entries
            )
        counts = [
            state["counter"].count(texts[rows])
            for rows in iter_batch_slices(texts, _BATCH_BYTES)
        ]
        return pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_tokens("text"))


class _TwoTierCounter:
    def __init__(
        self,
        vocabulary: tuple[str, bytes],
        table: tuple[np.ndarray, np.ndarray],
        cache_entries: int,
    ) -> None:
        self.encode = _load_encoder(*vocabulary)
        self._table = table
        self._lead_tokens = self.encode("a")
        self._cached = lru_cache(cache_entries)(self.encode_inner)

    def encode_inner(self, pre_token: str) -> int:
        """Count the tokens in a non-initial pre-token. Tokenizers may treat the start of a text differently."""
        return self.encode("a" + pre_token) - self._lead_tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        leading, inner, text_indices = _pre_tokenize(texts)
        distinct = inner.dictionary_encode()
        token_counts = _probe_hash_table(self._table, hash_strings(distinct.dictionary))
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = [
            (
                self._cached(pre_token)
                if len(pre_token) <= MAX_CACHED_LENGTH
                else self.encode_inner(pre_token)
            )
            for pre_token in distinct.dictionary.take(misses).to_numpy(False)
        ]
        totals = np.bincount(
            text_indices, token_counts[distinct.indices.to_numpy()], len(texts)
        ).astype(np.int64)
        return totals + np.fromiter(
            map(self.encode, leading.to_numpy(False)), np.int64, len(texts)
        )


def _load_encoder(suffix: str, content: bytes) -> Callable[[str], int]:
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    if suffix == ".json":
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    raise ValueError(f"A tokenizer is a .model or a .json file, not {suffix!r}")


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return each text's first pre-token, the remaining pre-tokens, and the text index of each remaining one."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    content = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_split = content == ord(" ")
    is_split[1:] &= content[:-1] > ord(" ")
    is_split[offsets[offsets < len(content)]] = False
    after_multibyte = np.flatnonzero(is_split[1:] & (content[:-1] > 127)) + 1
    for whitespace in (chr(code_point).encode() for code_point in _UNICODE_WHITESPACE):
        preceding_bytes = content.take(
            after_multibyte[:, None] + np.arange(-len(whitespace), 0), mode="clip"
        )
        is_split[after_multibyte[(preceding_bytes == list(whitespace)).all(1)]] = False

    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, offsets)
    bounds = np.insert(splits, splits_before, offsets)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
    )
    is_first = np.insert(np.zeros(len(splits), bool), splits_before[:-1], True)
    return (
        pre_tokens.filter(is_first),
        pre_tokens.filter(~is_first),
        np.repeat(np.arange(len(texts)), np.diff(splits_before)),
    )


def _find_frequent_pre_tokens(docs: DataFrame, max_entries: int) -> list[str]:
    """Return the most frequent pre-tokens in a sample. A few tasks each report at most ``max_entries``."""

    def count_top_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for texts in (batch["text"] for batch in batches):
            for rows in iter_batch_slices(texts, _BATCH_BYTES):
                _, inner, _ = _pre_tokenize(texts[rows])
                cacheable = inner.filter(
                    pc.less_equal(pc.binary_length(inner), MAX_CACHED_LENGTH)
                )
                counts.update(
                    dict(
                        zip(
                            *(
                                column.to_numpy(False).tolist()
                                for column in cacheable.value_counts().flatten()
                            )
                        )
                    )
                )
                if len(counts) > 2 * max_entries:
                    counts = Counter(dict(counts.most_common(max_entries)))
        recurring = {
            pre_token: count
            for pre_token, count in counts.most_common(max_entries)
            if count > 1
        }
        columns = pa.array(recurring.keys(), pa.string()), pa.array(
            recurring.values(), pa.int64()
        )
        yield pa.record_batch(list(columns), ["piece", "seen"])

    fraction = min(1.0, WARM_UP_DOCUMENTS / max(docs.count(), 1))
    sample = (
        docs.select("text").sample(fraction, DEFAULT_SEED).repartition(WARM_UP_TASKS)
    )
    partial_counts = sample.mapInArrow(
        count_top_pre_tokens, "piece string, seen long"
    ).toArrow()
    merged = (
        partial_counts.group_by("piece")
        .aggregate([("seen", "sum")])
        .sort_by([("seen_sum", "descending")])
    )
    return merged["piece"][:max_entries].to_pylist()


def _build_hash_table(
    pre_tokens: pa.Array, token_counts: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing table (load factor <= 0.5) of 64-bit hashes to token counts; -1 marks an empty slot."""
    size = 2 << len(pre_tokens).bit_length()
    keys = np.zeros(size, np.uint64)
    values = np.full(size, -1, np.int16)
    for key, token_count in zip(hash_strings(pre_tokens).tolist(), token_counts):
        slot = key % size
        while values[slot] >= 0:
            slot = (slot + 1) % size
        keys[slot], values[slot] = key, token_count
    return keys, values


def _probe_hash_table(
    table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray
) -> np.ndarray:
    """Return the stored token count for each hash, or -1 on a miss."""
    keys, values = table
    slots = (hashes % len(keys)).astype(np.int64)
    pending = np.arange(len(hashes))
    while len(pending):
        probed_slots = slots[pending]
        pending = pending[
            (values[probed_slots] >= 0) & (keys[probed_slots] != hashes[pending])
        ]
        slots[pending] = (slots[pending] + 1) % len(keys)
    return values[slots].astype(np.int64)
