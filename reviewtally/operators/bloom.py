"""A distributed Bloom filter, stored as a table of 64-bit words so that it need not fit on one machine.

All bits for a key fall in the same word, so building takes one aggregation and probing takes one equi-join.
At two bytes per key, the false positive rate is about 0.5%.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_MIN_WORDS = 64


def _word_index(key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bit_mask(key: Column) -> Column:
    key_hash = F.xxhash64(key, F.lit("bits"))
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def build_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter of the non-null keys in `df`, sized by their approximate distinct count."""
    keys = df.filter(key.isNotNull())
    n_words = max(
        _MIN_WORDS, keys.agg(F.approx_count_distinct(key)).first()[0] // _KEYS_PER_WORD
    )
    words = keys.groupBy(_word_index(key, n_words).alias("word")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )
    return words.withColumn("n_words", F.lit(n_words).cast("long"))


def with_membership(
    df: DataFrame, key: Column, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, false only if the key is definitely not in the filter. Expects distinct keys in `df`."""
    first_row = bloom_filter.select("n_words").first()
    probes = df.withColumn(
        "word", _word_index(key, first_row.n_words if first_row else _MIN_WORDS)
    )
    might_contain = F.col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    return probes.join(bloom_filter, "word", "left").select(
        *df.columns, might_contain.alias(output_col)
    )
