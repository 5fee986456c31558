"""A Bloom filter over the detail table's keys that classifies a key as definitely new or possibly loaded.

It is a blocked Bloom filter stored as a table: each key sets a few bits in one 64-bit word of its day partition.
Building is an aggregation and probing is a join, so the filter never has to fit on one machine,
and probing a batch reads only the partitions for that batch's days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerflow.functions.times import to_day
from ledgerflow.schema import PAYMENT_KEY, TableSpec, required
from ledgerflow.scratch import materialize

KEY_FILTER = TableSpec(
    "dds_operations_key_filter",
    required(day="date", words="bigint", word="bigint", bits="bigint"),
    time_column="day",
    sort_by=("word",),
)
# About 21 bits of storage per key, for a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 6


def build_key_filter(operations: DataFrame) -> DataFrame:
    """Build the Bloom filter table, sizing each day's word count (``words``) from its number of keys."""
    keys = _select_payment_keys(operations)
    sizes = materialize(
        keys.groupBy("day").agg(ceil(count("*") / _KEYS_PER_WORD).alias("words"))
    )
    hashed_keys = keys.join(sizes, "day").withColumn("word", _word_index())
    return hashed_keys.groupBy("day", "words", "word").agg(
        bit_or(_bit_mask()).alias("bits")
    )


def probe_key_filter(staged: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Return distinct staged keys with a ``maybe_held`` flag, which allows false positives but no false negatives."""
    sizes = materialize(key_filter.select("day", "words").distinct())
    hashed_keys = (
        _select_payment_keys(staged)
        .distinct()
        .join(sizes, "day", "left")
        .withColumn("word", _word_index())
    )
    may_exist = col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    return hashed_keys.join(key_filter, ["day", "word"], "left").select(
        *PAYMENT_KEY, may_exist.alias("maybe_held")
    )


def _select_payment_keys(payments: DataFrame) -> DataFrame:
    timestamped = payments.filter(col("transaction_dt").isNotNull())
    return timestamped.select(*PAYMENT_KEY, to_day("transaction_dt").alias("day"))


def _word_index() -> Column:
    return pmod(xxhash64(*PAYMENT_KEY), "words")


def _bit_mask() -> Column:
    key_hash = xxhash64(lit("bits"), *PAYMENT_KEY)
    positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
