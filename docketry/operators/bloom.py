"""Keeping the rows that cannot find a partner out of a join's shuffle. Only built-in functions are used."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter that is sent to every task has at most this many 64-bit words, however many keys there are.
_MAX_WORDS = 1 << 22


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key_hash: Column, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit ``key_hash`` may be that of one of the table's ``n_keys`` rows, and those whose is not.

    The table's hashes are broadcast as a blocked Bloom filter, which lets about one absent key in 5,000 pass. Beyond
    four million keys it stops growing and lets more pass.
    """
    word = key_hash.bitwiseAND(min(1 << n_keys.bit_length(), _MAX_WORDS) - 1).alias(
        "_word"
    )
    places = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48, 56)
    )
    one_bit_each = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places
    )
    bits = reduce(lambda left, right: left.bitwiseOR(right), one_bit_each)
    words = table.groupBy(word).agg(F.bit_or(bits).alias("_bits"))
    probed = rows.select("*", word).join(F.broadcast(words), "_word", "left")
    passes = F.bitwise_not("_bits").bitwiseAND(bits) == 0
    return probed.where(passes).select(rows.columns), probed.where(
        ~passes | F.isnull("_bits")
    ).select(rows.columns)


def apply_bloom_filter(
    rows: DataFrame, table: DataFrame, key_hash: Column, n_keys: int
) -> DataFrame:
    """The first part of ``split_by_presence``: all rows that have a partner in the table, and a few others."""
    return split_by_bloom_filter(rows, table, key_hash, n_keys)[0]
