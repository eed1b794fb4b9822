"""Bitmap pre-filtering for joins, to avoid shuffling rows that cannot match."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.operators.sizes import fits_broadcast

# With 64 bitmap bits per row, this hash width caps the broadcast at about two million rows.
BITMAP_HASH_BITS = 27


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def split_by_bitmap(
    df: DataFrame,
    keys_df: DataFrame,
    join_key: Column,
    hash_bits: int = BITMAP_HASH_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in ``keys_df`` and rows whose key definitely is not.

    The key hashes of ``keys_df`` are broadcast as a bitmap whose size is bounded by ``hash_bits``.
    A subsequent join only needs to shuffle the first DataFrame. False positives increase as the bitmap
    fills up, which slows the join but never changes its result.
    """
    index_col = temp_column_name()
    word_col = temp_column_name()
    key_hash = F.shiftrightunsigned(F.xxhash64(join_key), 64 - hash_bits)
    word_index = F.shiftright(key_hash, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (key_hash % 64).cast("int")
    )
    bitmap_df = F.broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bit_mask).alias(word_col)
        )
    )
    is_member = (word_index == F.col(index_col)) & (
        F.col(word_col).bitwiseAND(bit_mask) != 0
    )
    return df.join(bitmap_df, is_member, "left_semi"), df.join(
        bitmap_df, is_member, "left_anti"
    )


def split_by_bitmap_if_large(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`split_by_bitmap` with the columns of ``keys_df`` as the join key.

    All rows pass if ``keys_df`` can be broadcast, or if the key types differ and would hash differently.
    """
    if fits_broadcast(keys_df) or keys_df.dtypes != df.select(*keys_df.columns).dtypes:
        return df, df.limit(0)
    return split_by_bitmap(df, keys_df, F.struct(*keys_df.columns))
