"""Mix sources to target weights with exact word counts: shuffle each source and sample it up to its word budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.llm.columns import (
    NON_SPACE,
    SPACE,
    nest_row,
    join_lookup_table,
    unnest_row,
    sanitized_text,
    word_count,
)
from ledgerflow.operators.ordered import assign_ids
from ledgerflow.scratch import materialize, materialize_with_metric
from ledgerflow.session import get_shuffle_partitions

# Null-safe join key: structs with null fields compare equal, so a null source joins like any other.
_SOURCE_KEY_EXPR = "struct(cast(source as string) as name)"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    ranked_sources = assign_ids(
        docs.select(col("source").cast("string")).distinct(), ["source"]
    )
    weight_index = ((col("id") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (``size``), ``source_size``, ``target`` and sampled word count (``taken``).

    ``weights`` maps each ``source`` to a ``weight``. The mix has ``size_ratio`` times the corpus word count.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the
    other sources by weight. A source is repeated for as many full epochs as its target allows, then sampled
    in a random order determined by ``seed``. The document that exhausts the budget is truncated, so ``taken``
    sums exactly to the rounded target. Pass the result to ``expand_mix`` to build the mixed corpus.

    Each source is range-partitioned by a random key. One task sorts and sums a range, and reads the total
    of the preceding ranges from a small lookup table, so a source of any size is distributed across all tasks.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null and empty texts have size 0, and a text longer than the budget is
    truncated. Duplicate rows each count and sort next to each other; ``doc_id`` may be null. The result is
    independent of partitioning. Empty input gives empty output, and existing columns with these four names
    are overwritten.
    """
    range_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    keyed_docs = nest_row(
        docs,
        source=expr(_SOURCE_KEY_EXPR),
        size=word_count(sanitized_text()),
        key=xxhash64(lit(seed), "doc_id", "text"),
    ).withColumn("range", shiftright("key", 64 - range_bits))

    range_sizes = materialize(
        keyed_docs.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    budgets = range_sizes.join(
        _compute_source_targets(range_sizes, weights, size_ratio, max_epochs), "source"
    ).select(
        "source",
        "range",
        "source_size",
        "target",
        _exclusive_prefix_sum(["source"], "range").alias("range_start"),
    )
    budgets, lookup_bytes = materialize_with_metric(
        budgets, F.sum(80 + zeroifnull(octet_length("source.name")))
    )
    budgeted_docs = join_lookup_table(
        keyed_docs, budgets, lookup_bytes, ["source", "range"], spread_by="key"
    )
    budgeted_docs = budgeted_docs.withColumn(
        "start",
        col("range_start") + _exclusive_prefix_sum(["source", "range"], "key", "size"),
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - col("start"), lit(0))
    )
    return unnest_row(
        budgeted_docs,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=call_function("div", budget, epoch_size) * col("size")
        + partial_epoch_words,
    )


def _exclusive_prefix_sum(partition_keys: Sequence[str], *order: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - col("size")


def _compute_source_targets(
    range_sizes: DataFrame, weights: DataFrame, size_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    source_weights = weights.filter(col("weight") > 0).groupBy(
        expr(_SOURCE_KEY_EXPR).alias("source")
    )
    source_weights = source_weights.agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "source", "left").fillna(0.0, "weight")
    )

    max_words = col("source_size") * max_epochs
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = max_words < col("weight") * words_per_weight
        totals = sources.select(
            count_if(is_capped).alias("n_used_up"),
            (
                F.sum("source_size") * size_ratio
                - F.sum(when(is_capped, max_words).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_used_up == n_capped or not totals.weight:
            return sources.select(
                "source",
                "source_size",
                least(max_words, col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        n_capped = totals.n_used_up


def expand_mix(mix_plan: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` to one row per document and zero-based ``epoch`` that samples it.

    If the budget runs out within a document, that row's ``text`` is truncated after the last sampled word.
    """
    sampled_docs = nest_row(mix_plan.filter(col("taken") > 0))
    size, text = col("row.size"), col("row.text")
    epoch_rows = sampled_docs.select(
        "row",
        posexplode(sequence(col("row.taken"), lit(1), -size)).alias("epoch", "left"),
    )
    first_words = F.slice(
        split(text, f"(?<={NON_SPACE})(?={SPACE})"), 1, col("left").cast("int")
    )
    truncated_text = when(col("left") < size, array_join(first_words, "")).otherwise(
        text
    )
    return unnest_row(epoch_rows, text=truncated_text, epoch=col("epoch"))
