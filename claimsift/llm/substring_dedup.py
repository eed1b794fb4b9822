"""Substring deduplication that uses fixed-block anchors to remove passages found in an earlier document.

Documents are split into blocks of half the window size, so every window contains at least one full block:

1. **Index and probe.** Index only these aligned blocks, then probe the index with every block-length n-gram.
2. **Extend.** Extend each hit and its matching block to every candidate window: by 0, 1, 2, ... words to
   the left and the remainder to the right. Identical candidate windows are confirmed as duplicates.
3. **Merge.** Merge overlapping confirmed windows into maximal spans and remove them.

Candidates are grouped by fingerprint, because comparing a block in ``n`` documents pairwise needs ``n * n`` pairs.
Texts are shuffled once, into shards of bounded size. Each shard then sends deduplicated, packed keys to buckets.
This limits skew: even a passage in a third of all documents adds at most one entry per shard to its bucket.
Fingerprints have 63 bits and are compared only within a bucket or shard, whose size is bounded.
"""

import math
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import Words, repeat_indices, is_in, mix64, is_run_start

WINDOW_WORDS = 50
MIN_SHARD_BYTES = 8 << 20
MAX_SHARD_BYTES = 64 << 20
_TEXT_BYTES_PER_PACKET = 512
_BYTES_PER_ROW = 64
# The lowest bit of a confirmed fingerprint is set for the shard that holds the first document containing the window.
_FIRST_OCCURRENCE_FLAG = np.uint64(1)

_WORD_WITH_WHITESPACE_PATTERN = re.compile(r"(?:\A\s++)?\S+\s*", re.ASCII)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS, shard_bytes: int | None = None
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, text, n_words, n_removed, repeats)``.

    A word and its trailing whitespace are removed if the word is part of ``window_size`` consecutive words that
    also occur in a document with a smaller ID. ``repeats`` holds the removed ``(start, end)`` word spans.
    Matching uses the original texts, before any removal. A task needs about 25 times ``shard_bytes`` of memory;
    ``shard_bytes`` defaults to the :func:`shard_size` of the corpus.

    Rows are deduplicated by ID and text, and other columns are dropped. Documents with the same ID are not
    deduplicated against each other, and documents with a null ID are excluded from matching. Null text has
    no words and stays null. Texts are never truncated, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    num_rows, num_distinct_ids, text_bytes = docs.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    corpus_bytes = (text_bytes or 0) + _BYTES_PER_ROW * num_rows
    num_shards = max(
        math.ceil(corpus_bytes / (shard_bytes or shard_size(corpus_bytes))), parallelism
    )
    if num_distinct_ids < num_rows:
        docs = docs.distinct()

    def group_by_shard():
        """Group documents by shard, re-aliasing columns to avoid ambiguous references while reusing one shuffle."""
        sharded = docs.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
        )
        return sharded.toDF(*sharded.columns).groupBy("shard")

    hits = (
        group_by_shard()
        .applyInArrow(
            lambda shard_docs: _Shard(
                shard_docs, window_size, num_shards
            ).blocks_and_probes(),
            _packet_schema("blocks", "probes"),
        )
        .groupBy("receiver")
        .applyInArrow(_probe_index, _packet_schema("keys"))
    )
    confirmed_windows = (
        group_by_shard()
        .cogroup(hits.groupBy("receiver"))
        .applyInArrow(
            lambda shard_docs, mail: _Shard(
                shard_docs, window_size, num_shards
            ).growths(mail),
            _packet_schema("keys", "ids", "again"),
        )
        .groupBy("receiver")
        .applyInArrow(_confirm_duplicate_windows, _packet_schema("keys"))
    )
    return (
        group_by_shard()
        .cogroup(confirmed_windows.groupBy("receiver"))
        .applyInArrow(
            lambda shard_docs, mail: _Shard(
                shard_docs, window_size, num_shards
            ).without(mail),
            _RESULT_SCHEMA,
        )
    )


def shard_size(corpus_bytes: int) -> int:
    """Return the target shard size in bytes.

    Every shard writes to every bucket, so shard size must scale with the square root of the corpus size
    to avoid small packets.
    """
    return min(
        max(math.isqrt(corpus_bytes * _TEXT_BYTES_PER_PACKET), MIN_SHARD_BYTES),
        MAX_SHARD_BYTES,
    )


class _Shard:
    """The documents of one shard, sorted by ID, with their words flattened into a single sequence."""

    def __init__(self, docs: pa.Table, window_size: int, num_buckets: int) -> None:
        self.docs = docs.sort_by("doc_id")
        self.number = docs["shard"][0].as_py()
        self.window = window_size
        self.block = (window_size + 1) // 2
        self.buckets = num_buckets
        self.ids = self.docs["doc_id"].fill_null(0).to_numpy()
        self.words = Words.of(self.docs["text"].combine_chunks())
        is_eligible = self.docs["doc_id"].is_valid().to_numpy() & (
            self.words.counts >= window_size
        )
        self.lengths = self.words.counts * is_eligible

    def blocks_and_probes(self) -> pa.Table:
        """Emit the distinct keys of aligned blocks and of all other n-grams. Buckets receive each key's low 32 bits."""
        _, offsets, starts = self._runs(self.block)
        keys = self._block_keys(starts)
        aligned_indices = np.flatnonzero(offsets % self.block == 0)
        blocks, first_indices = np.unique(keys[aligned_indices], return_index=True)
        probes = np.sort(np.delete(keys, aligned_indices[first_indices]))
        payloads = {"blocks": blocks, "probes": probes[is_run_start(probes)]}
        return _build_packets(
            self.number,
            {
                name: (payload >> 32, payload.astype(np.uint32))
                for name, payload in payloads.items()
            },
        )

    def growths(self, mail: pa.Table) -> pa.Table:
        """Extend hits to distinct candidate windows, each with its lowest document ID and whether a later ID has it."""
        buckets, low_bits = _open(mail, "keys", np.uint32)
        _, _, starts = self._runs(self.block)
        hit_starts = starts[
            is_in(self._block_keys(starts), buckets.astype(np.uint64) << 32 | low_bits)
        ]
        cumulative_hits = np.cumsum(
            np.bincount(hit_starts + 1, minlength=self.words.counts.sum() + 1)
        )
        doc_indices, _, starts = self._runs(self.window)
        has_hit = cumulative_hits[starts + self.block] > cumulative_hits[starts]
        doc_ids = self.ids[doc_indices[has_hit]]
        starts = starts[has_hit]

        keys, first_indices, group_indices = np.unique(
            self._fingerprints(starts), return_index=True, return_inverse=True
        )
        in_later_doc = (
            np.bincount(
                group_indices,
                doc_ids > doc_ids[first_indices][group_indices],
                len(keys),
            )
            > 0
        )
        destinations = (
            self.words.hash_runs(starts[first_indices], self.window) % self.buckets
        )
        return _build_packets(
            self.number,
            {
                "keys": (destinations, keys),
                "ids": (destinations, doc_ids[first_indices]),
                "again": (destinations, in_later_doc),
            },
        )

    def without(self, mail: pa.Table) -> pa.Table:
        """Remove each confirmed duplicate window from every document except the first that contains it."""
        _, keys = _open(mail, "keys", np.uint64)
        doc_indices, _, starts = self._runs(self.window)
        fingerprints = self._fingerprints(starts)
        is_confirmed = is_in(fingerprints, keys & ~_FIRST_OCCURRENCE_FLAG)
        doc_ids = self.ids[doc_indices[is_confirmed]]
        starts = starts[is_confirmed]
        unique_keys, first_indices, group_indices = np.unique(
            fingerprints[is_confirmed], return_index=True, return_inverse=True
        )
        is_first = is_in(unique_keys | _FIRST_OCCURRENCE_FLAG, keys)[group_indices] & (
            doc_ids == doc_ids[first_indices][group_indices]
        )

        repeats = [[] for _ in self.ids]
        for doc_index, start, end in self._chained(
            doc_indices[is_confirmed][~is_first], starts[~is_first]
        ):
            repeats[doc_index].append({"start": start, "end": end})
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "text": pa.array(
                    map(_remove_spans, self.docs["text"].to_pylist(), repeats),
                    pa.string(),
                ),
                "n_words": self.words.counts,
                "n_removed": [
                    sum(span["end"] - span["start"] for span in spans)
                    for spans in repeats
                ],
                "repeats": pa.array(repeats, pa.list_(span_type)),
            }
        )

    def _runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, document offset and shard offset of every n-gram of ``length`` words."""
        doc_indices, offsets = repeat_indices(np.maximum(self.lengths - length + 1, 0))
        return doc_indices, offsets, self.words.first[doc_indices] + offsets

    def _block_keys(self, starts: np.ndarray) -> np.ndarray:
        """Return block keys with the bucket ID in the high 32 bits and a hash in the low 32 bits.

        A hash collision only costs an extra extension, which the confirmation step discards.
        """
        hashes = self.words.hash_runs(starts, self.block)
        return (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF

    def _fingerprints(self, starts: np.ndarray) -> np.ndarray:
        prefix_hashes, suffix_hashes = (
            self.words.hash_runs(starts + offset, self.block)
            for offset in (0, self.window - self.block)
        )
        return mix64(mix64(prefix_hashes) + suffix_hashes) & ~_FIRST_OCCURRENCE_FLAG

    def _chained(self, doc_indices: np.ndarray, starts: np.ndarray) -> list[list[int]]:
        """Merge sorted windows that overlap or are adjacent into maximal ``[doc_index, start, end]`` spans."""
        is_span_start = is_run_start(doc_indices)
        is_span_start[1:] |= np.diff(starts) > self.window
        offsets = starts - self.words.first[doc_indices]
        return np.column_stack(
            [
                doc_indices[is_span_start],
                offsets[is_span_start],
                offsets[np.roll(is_span_start, -1)] + self.window,
            ]
        ).tolist()


def _probe_index(mail: pa.Table) -> pa.Table:
    """Return, for each shard, its keys that match an indexed block occurring more than once."""
    block_senders, blocks = _open(mail, "blocks", np.uint32)
    probe_senders, probes = _open(mail, "probes", np.uint32)
    unique_blocks, group_indices, shard_counts = np.unique(
        blocks, return_inverse=True, return_counts=True
    )
    is_probe_hit = is_in(probes, unique_blocks)
    is_block_hit = (shard_counts[group_indices] > 1) | is_in(
        blocks, probes[is_probe_hit]
    )
    destinations = np.concatenate(
        [block_senders[is_block_hit], probe_senders[is_probe_hit]]
    )
    return _build_packets(
        mail["receiver"][0].as_py(),
        {
            "keys": (
                destinations,
                np.concatenate([blocks[is_block_hit], probes[is_probe_hit]]),
            )
        },
    )


def _confirm_duplicate_windows(mail: pa.Table) -> pa.Table:
    """Return, for each shard, the fingerprints of its windows that also occur in a document with a smaller ID."""
    senders, keys = _open(mail, "keys", np.uint64)
    (_, doc_ids), (_, in_later_doc) = _open(mail, "ids", np.int64), _open(
        mail, "again", np.bool_
    )
    unique_keys, group_indices = np.unique(keys, return_inverse=True)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_indices, doc_ids)
    is_first = doc_ids == min_doc_ids[group_indices]
    is_duplicate = in_later_doc | ~is_first
    return _build_packets(
        mail["receiver"][0].as_py(),
        {"keys": (senders[is_duplicate], (keys | is_first)[is_duplicate])},
    )


def _packet_schema(*payload_cols: str) -> str:
    return ", ".join(
        ["receiver long", "sender long", *(f"{name} binary" for name in payload_cols)]
    )


def _build_packets(
    sender: int, payloads: Mapping[str, tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build one row per receiver, packing its values from each ``(destinations, values)`` pair into a binary column."""
    sorted_destinations = np.sort(
        np.concatenate(
            [destinations.astype(np.int64) for destinations, _ in payloads.values()]
        ),
        kind="stable",
    )
    receivers = sorted_destinations[is_run_start(sorted_destinations)]
    columns = {"receiver": receivers, "sender": np.full(len(receivers), sender)}
    for name, (destinations, values) in payloads.items():
        order = np.argsort(destinations, kind="stable")
        byte_offsets = (
            np.append(
                np.searchsorted(destinations[order].astype(np.int64), receivers),
                len(order),
            )
            * values.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(values[order].tobytes()),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(receivers), buffers)
    return pa.table(columns)


def _open(
    mail: pa.Table, payload_col: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``payload_col`` from the packets in ``mail`` into parallel arrays of senders and values."""
    values = np.frombuffer(b"".join(mail[payload_col].to_numpy()), dtype)
    return (
        np.repeat(
            mail["sender"].to_numpy(),
            pc.binary_length(mail[payload_col]).to_numpy() // values.itemsize,
        ),
        values,
    )


def _remove_spans(text: str | None, repeats: list[dict]) -> str | None:
    if not repeats:
        return text
    words = _WORD_WITH_WHITESPACE_PATTERN.findall(text)
    for span in reversed(repeats):
        del words[span["start"] : span["end"]]
    return "".join(words)
