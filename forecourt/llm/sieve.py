"""Bloom filter for flagging rows that may match a large key set, without shuffling rows or broadcasting keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from forecourt.workspace import materialize

# Maximum broadcast size of the filter in 64-bit words. The false positive rate is under 10% for up to 25 million keys.
BLOOM_FILTER_WORDS = 1 << 22


def flag_candidate_matches(
    df: DataFrame, keys: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Add a ``passes`` column that is true for every row matching one of the ``keys``, plus some false positives.

    Only a bitset of the key hashes is broadcast. The false positive rate grows with the number of keys, so flagged
    rows always need an exact check.
    """
    bit_index = pmod(xxhash64(*keys.columns), lit(filter_words * 64))
    word_index = shiftright(bit_index, 6).alias("word")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(
        broadcast(materialize(bloom_filter)), "word", "left"
    )
    return joined.select(
        *df.columns, (zeroifnull("bits").bitwiseAND(bit_mask) != 0).alias("passes")
    )
