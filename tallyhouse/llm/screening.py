"""Bloom filters that drop non-matching rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.frames import stored

KEYS_PER_WORD = 4

# The filter is serialized with the tasks, so cap it at this many 64-bit words (8 MB) regardless of the key count.
MAX_WORDS = 1 << 20


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Return all rows whose ``key_col`` occurs in ``keys``, plus possible false positives."""
    return rows.filter(bloom_might_contain(col(key_col), keys, key_col))


def bloom_might_contain(value: Column, keys: DataFrame, key_col: str) -> Column:
    """Test ``value`` against a size-limited Bloom filter of ``keys[key_col]``. There are no false negatives.

    The false positive rate rises as the key count exceeds the filter's capacity. Once the filter would reject almost
    nothing, it is skipped and the result is always true.
    """
    num_keys = keys.count()
    if num_keys > 64 * MAX_WORDS:
        return lit(True)
    size = min(num_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index, mask = _word_and_mask(col(key_col), size)
    zero_words = keys.sparkSession.range(size).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = stored(
        words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("words")
        )
    )
    word_index, mask = _word_and_mask(value, size)
    return get(bitset.scalar(), word_index).bitwiseAND(mask) == mask


def _word_and_mask(value: Column, size: int) -> tuple[Column, Column]:
    one = lit(1).cast("bigint")
    bit_hash = F.hash(value)
    first_bit, second_bit = [
        call_function("shiftleft", one, shiftright(bit_hash, shift).bitwiseAND(63))
        for shift in (0, 6)
    ]
    return pmod(xxhash64(value), lit(size)).cast("int"), first_bit.bitwiseOR(second_bit)
