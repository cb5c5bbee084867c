"""Join helpers for filtering a large table by a key set whose size is not known in advance."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    shiftright,
    when,
)

from tallyworth.functions.money import total
from tallyworth.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Approximate hash table overhead per entry, excluding the key itself.
_BYTES_PER_ENTRY = 32

# The Bloom filter has up to 2**17 blocks (rows) of 2**5 words, or 32 MiB. Each hash sets four bits in one word.
_BLOCK_BITS, _WORD_BITS, _MARKS = 17, 5, 4


def broadcast_if_small(keys: DataFrame, key: str) -> DataFrame:
    """Select ``key`` from a materialized DataFrame, with a broadcast hint if it fits in ``MAX_BROADCAST_BYTES``.

    Larger key sets use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    size_bytes = keys.agg(
        total(octet_length(col(key).cast("string")) + _BYTES_PER_ENTRY)
    ).first()[0]
    return (
        broadcast(keys.select(key))
        if size_bytes <= MAX_BROADCAST_BYTES
        else keys.select(key).hint("merge")
    )


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct values of ``key`` for use as the right side of semi and anti joins."""
    return broadcast_if_small(materialize(rows.select(key).distinct()), key)


def bloom_prefilter(rows: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key``, a 64-bit hash, may be in ``hashes``, without shuffling ``rows``.

    The hashes are broadcast as a Bloom filter of bounded size. There are no false negatives, but the false
    positive rate grows with the number of hashes, so the caller must follow up with an exact check.
    """

    def extract_bits(start: int, width: int) -> Column:
        return shiftright(key, start).bitwiseAND(2**width - 1).cast("int")

    block_index = extract_bits(0, _BLOCK_BITS)
    word_index = extract_bits(_BLOCK_BITS, _WORD_BITS)
    bit_positions = [
        extract_bits(_BLOCK_BITS + _WORD_BITS + 6 * i, 6) for i in range(_MARKS)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    entries = hashes.select(
        block_index.alias("bloom_block"), word_index.alias("word"), mask.alias("marks")
    )
    words = [
        bit_or(when(col("word") == i, col("marks")).otherwise(0))
        for i in range(2**_WORD_BITS)
    ]
    bloom = entries.groupBy("bloom_block").agg(array(*words).alias("bloom_words"))
    might_contain = col("bloom_words")[word_index].bitwiseAND(mask) == mask
    return rows.join(
        broadcast(bloom), (block_index == col("bloom_block")) & might_contain
    ).drop(*bloom.columns)
