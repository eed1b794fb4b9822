"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 1 << 20
# The increment and the two multipliers of SplitMix64.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every bit of the result depends on every bit given."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the number of each such repeat, from 0."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(known)).to_numpy(False)


def iter_batch_slices(
    texts: pa.Array, size: int = BATCH_BYTES, bytes_per_row: int = 16
) -> Iterator[slice]:
    """Runs of whole rows with about ``size`` bytes each, which bounds a kernel's memory. Always at least one."""
    weights = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + bytes_per_row
    )
    cuts = np.flatnonzero(is_run_start((np.cumsum(weights) - weights) // size))[1:]
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


class Words(NamedTuple):
    """The words of some texts, end to end, ready to hash any run of them in constant time."""

    counts: np.ndarray
    running_sums: np.ndarray
    inverse_powers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Words are separated by ASCII white space. A null text has none."""
        counts, hashes = map(
            np.concatenate,
            zip(*(_hash_words(texts[rows]) for rows in iter_batch_slices(texts))),
        )
        hashes *= np.cumprod(np.full(len(hashes), GOLDEN))
        running_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        return cls(
            counts, running_sums, np.cumprod(np.full(len(hashes), _GOLDEN_INVERSE))
        )

    @property
    def first(self) -> np.ndarray:
        """Where each text starts."""
        return np.cumsum(self.counts) - self.counts

    def hash_runs(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """A rolling hash: equal runs of words get equal values, wherever they stand."""
        return mix64(
            (self.running_sums[starts + lengths] - self.running_sums[starts])
            * self.inverse_powers[starts]
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    counts = np.bincount(
        pc.list_parent_indices(pieces).to_numpy()[is_word], minlength=len(texts)
    )
    return counts, hash_strings(encoded.dictionary)[codes[is_word]]
