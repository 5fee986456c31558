"""Bloom filter cascades: exact membership over a known universe of keys, as a column expression.

The first filter holds the listed keys, the second the unlisted keys that pass the first, the third
the listed keys that pass the second, and so on until a filter makes no mistake (Larisch and others,
"CRLite", 2017). Filters are built and probed with built-in functions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    every,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerflow.llm.columns import BROADCAST_BYTES, constant_array
from ledgerflow.scratch import materialize_with_metric

# The share of false positives of each later filter. Half would be smallest, but take four times the levels.
_LATER_LEVEL_FPP = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """Bits in 64-bit ``words``, of which each key sets ``probes``. The ``seed`` keeps levels independent."""

    seed: int
    probes: int
    words: tuple[int, ...]

    def passes(self, key: Column) -> Column:
        words = constant_array(self.words)

        def is_set(probe: Column) -> Column:
            word, bit = _probe_position(key, self.seed, probe, len(self.words))
            return getbit(words[word], bit) == 1

        return forall(lit(list(range(self.probes))), is_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed. Exact for the keys of the universe; another key may be taken for listed."""
        belongs = lit(False)
        for level in reversed(self.levels):
            belongs = level.passes(key) & ~belongs
        return belongs


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> BloomFilterCascade:
    """Encode which keys of ``universe`` are ``listed``. Both have a never-null string ``key`` that may repeat.

    The universe is scanned twice and not shuffled: only what passes the first filter goes on. The
    size is about ``1.44 * log2(universe / listed) + 7`` bits per listed key. Since the cascade
    travels with every task, it is refused before it outgrows ``max_bytes``; the default has room for
    ten million listed keys among a hundred billion.
    """
    inside, size = _materialize_and_count(listed.select("key").distinct())
    others = universe.select(approx_count_distinct("key")).first()[0]
    error = min(size / max(others, 1), _LATER_LEVEL_FPP)
    levels: list[BloomFilter] = []
    outside = universe.select("key")
    while size:
        probes = math.ceil(-math.log2(error))
        n_words = math.ceil(size * probes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise ValueError(
                f"the cascade needs more than {max_bytes} bytes; raise max_bytes or split the list"
            )
        levels.append(_build_bloom_filter(inside, len(levels), probes, n_words))
        mistaken = outside.filter(levels[-1].passes(col("key")))
        if len(levels) == 1:
            mistaken = _subtract_keys(mistaken, inside)
        outside, (inside, size), error = (
            inside,
            _materialize_and_count(mistaken),
            _LATER_LEVEL_FPP,
        )
    return BloomFilterCascade(tuple(levels))


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(keys, count("*"))


def _subtract_keys(keys: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The distinct ``keys`` that aren't ``unwanted``. Repeats of a hot key are merged before the shuffle."""
    marked = keys.withColumn("wanted", lit(True)).unionByName(
        unwanted.withColumn("wanted", lit(False))
    )
    return (
        marked.groupBy("key")
        .agg(every("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )


def _probe_position(
    key: Column, seed: int, probe: Column, n_words: int
) -> tuple[Column, Column]:
    """The word that a probe of a key looks at, and the bit in it."""
    hashed = xxhash64(lit(seed), probe, key)
    return pmod(shiftright(hashed, 6), lit(n_words)).cast("int"), pmod(
        hashed, lit(64)
    ).cast("int")


def _build_bloom_filter(
    keys: DataFrame, seed: int, probes: int, n_words: int
) -> BloomFilter:
    word, bit = _probe_position(col("key"), seed, col("probe"), n_words)
    probed = keys.withColumn("probe", explode(lit(list(range(probes)))))
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    filled = dict(probed.groupBy(word).agg(bits).collect())
    return BloomFilter(
        seed, probes, tuple(filled.get(index, 0) for index in range(n_words))
    )
