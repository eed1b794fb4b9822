"""Weighted word shingles, with Spark functions for MinHash signatures and Jaccard similarity.

Text is lowercased and split on ASCII whitespace. Each shingle is weighted by its occurrence count. A text
with fewer words than the shingle width produces one shingle, and a text with no words produces none.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import (
    GOLDEN,
    Words,
    repeat_indices,
    iter_batch_slices,
    mix64,
    is_run_start,
)
from claimsift.llm.darts import dart_minhash

# DartMinHash overhead per row: even a very short text needs as much memory as shingling this many bytes.
_DART_BYTES = 4096


class Shingles(NamedTuple):
    """Distinct shingle hashes and their counts, grouped by text."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        words = Words.of(pc.utf8_lower(texts))
        widths = np.clip(words.counts, 1, width)
        shingles_per_text = words.counts - widths + 1
        text_indices, offsets = repeat_indices(shingles_per_text)
        hashes = words.hash_runs(
            words.first[text_indices] + offsets, widths[text_indices]
        )
        for start, end in pairwise([0, *np.cumsum(shingles_per_text).tolist()]):
            hashes[start:end].sort()
        run_starts = np.flatnonzero(is_run_start(hashes) | is_run_start(text_indices))
        return cls(
            text_indices[run_starts],
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and a key for each shingle occurrence.

        The Jaccard similarity of the key sets equals the weighted Jaccard similarity of the texts.
        """
        shingle_indices, ordinals = repeat_indices(self.counts)
        return self.owners[shingle_indices], (
            self.hashes[shingle_indices] + ordinals.astype(np.uint64) * GOLDEN
        ).view(np.int64)


def band_keys(text_col: str, width: int, num_bands: int, rows_per_band: int) -> Column:
    """Return one LSH key per band of the text's MinHash signature, or an empty array if it has no words."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        signatures = dart_minhash(
            *Shingles.of(texts, width), len(texts), num_bands * rows_per_band
        )
        has_words = np.isfinite(signatures[:, 0])
        keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN
        for band_row in np.split(
            signatures[has_words].view(np.uint64), rows_per_band, axis=1
        ):
            keys = mix64(keys + band_row)
        offsets = np.append(0, np.cumsum(has_words * num_bands)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())

    @F.arrow_udf("array<long>")
    def signature_bands(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_band_keys(texts[row_slice])
                for row_slice in iter_batch_slices(texts, bytes_per_row=_DART_BYTES)
            ]
        )

    return signature_bands(text_col)


def similarity(left_col: str, right_col: str, width: int) -> Column:
    """Return the exact weighted Jaccard similarity of two texts, or 0 if neither has words."""

    def iter_shingle_keys(texts: pa.Array) -> Iterator[np.ndarray]:
        for row_slice in iter_batch_slices(texts):
            text_indices, keys = Shingles.of(texts[row_slice], width).occurrences()
            yield from np.split(
                keys,
                np.searchsorted(
                    text_indices, np.arange(row_slice.stop - row_slice.start)
                ),
            )[1:]

    def jaccard(left_keys: np.ndarray, right_keys: np.ndarray) -> float:
        intersection_size = len(
            np.intersect1d(left_keys, right_keys, assume_unique=True)
        )
        return intersection_size / max(
            len(left_keys) + len(right_keys) - intersection_size, 1
        )

    @F.arrow_udf("double")
    def weighted_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(jaccard, iter_shingle_keys(left_texts), iter_shingle_keys(right_texts)),
            pa.float64(),
        )

    return weighted_jaccard(left_col, right_col)


def explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle occurrence, replacing ``text`` with ``key`` and ``size`` (its total shingle count)."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                text_indices, keys = Shingles.of(
                    batch["text"][row_slice], width
                ).occurrences()
                exploded = batch[row_slice].drop_columns("text").take(text_indices)
                yield exploded.append_column("key", pa.array(keys)).append_column(
                    "size", pa.array(np.bincount(text_indices)[text_indices])
                )

    return texts.mapInArrow(
        explode_batches, f"{texts.drop('text').schema.toDDL()}, key long, size long"
    )
