"""Detect round-trip transfers, where funds return to the sender through two other accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ledgerflow.domain import RECIPIENT, SENDER, TRANSFER
from ledgerflow.functions.predicates import has_type
from ledgerflow.functions.times import time_slot_index
from ledgerflow.operators.ordered import running_total, add_window_aggregates
from ledgerflow.operators.payments import payments
from ledgerflow.scratch import materialize
from ledgerflow.session import get_shuffle_partitions

_SCOPE_KEYS = ["currency_code", "slot"]
_EDGE_KEYS = [*_SCOPE_KEYS, "source", "target"]
_LEG_KEYS = ["triangle", "number"]
# Event kinds in tie-break order, chosen so leg timestamps strictly increase and the time limit is inclusive.
_THIRD, _SECOND, _FIRST_EXPIRES, _THIRD_IN_REACH, _FIRST = range(5)
_NUMBERS_PER_PART = 1024


def find_round_trips(
    operations: DataFrame, max_duration: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Find same-currency transfers A to B, B to C and C to A that occur in that order within ``max_duration``.

    Joining every incoming transfer to every outgoing one would cause a join explosion on busy accounts.
    Instead, transfers are bucketed into overlapping time slots, triangles are found among each slot's
    distinct edges, and only triangle edges are joined back to payments. One ordered scan then finds the
    ranges of compatible payments, so every generated pair is part of a round trip, even on high-volume
    edges. Each round trip is assigned to the slot of its first payment.
    """
    transfers = materialize(
        payments(operations)
        .filter(
            has_type(TRANSFER) & (col("amount") > 0) & (col(SENDER) != col(RECIPIENT))
        )
        .select(
            "currency_code",
            col(SENDER).alias("source"),
            col(RECIPIENT).alias("target"),
            time_slot_index("transaction_dt", max_duration).alias("own_slot"),
            struct("operation_id", col("transaction_dt").alias("at"), "amount").alias(
                "payment"
            ),
        )
    ).withColumn("slot", explode(array("own_slot", col("own_slot") - 1)))

    legs = materialize(
        _index_legs(materialize(_find_triangles(transfers)), transfers, max_duration)
    )

    def select_legs(kind: int, index_column: str, *columns: str) -> DataFrame:
        return legs.filter(col("kind") == kind).select(
            "triangle", col(index_column).alias("number"), *columns
        )

    first_legs = select_legs(
        _FIRST_EXPIRES, "firsts_expired", "payment", "thirds"
    ).toDF(*_LEG_KEYS, "first", "last_third")
    third_legs = select_legs(
        _THIRD_IN_REACH, "thirds_in_reach", "payment", "firsts"
    ).toDF(*_LEG_KEYS, "third", "too_old")
    second_legs = select_legs(_SECOND, "thirds", "payment", "firsts").toDF(
        "triangle", "too_early", "second", "last_first"
    )

    # Pair a second leg only with first legs within the time limit of its next third leg, so each pair yields a trip.
    with_next_third = second_legs.withColumn("number", col("too_early") + 1).join(
        third_legs.drop("third"), _LEG_KEYS
    )
    pairs = _explode_range(with_next_third, "too_old", "last_first").join(
        first_legs, _LEG_KEYS
    )
    first, second, third = (col(name) for name in ("first", "second", "third"))
    return (
        _explode_range(pairs, "too_early", "last_third")
        .join(third_legs.drop("too_old"), _LEG_KEYS)
        .select(
            first.operation_id.alias("first_id"),
            second.operation_id.alias("second_id"),
            third.operation_id.alias("third_id"),
            col("triangle.a").alias("account_number"),
            "triangle.currency_code",
            least(first.amount, second.amount, third.amount).alias("returned_amount"),
        )
    )


def _index_legs(
    triangles: DataFrame, transfers: DataFrame, max_duration: timedelta
) -> DataFrame:
    """Build each triangle's event timeline, with running counts by event kind.

    The counts index the legs and bound the compatible index ranges. A second leg records how many
    first and third legs precede it, a first leg how many third legs occur before it expires, and a
    third leg how many first legs are too old to match it.
    """
    payment_time = col("payment.at")
    time_limit = lit(max_duration)

    def build_events(
        source: str, target: str, condition: Column, *event_specs: tuple[int, Column]
    ) -> DataFrame:
        edge_transfers = transfers.withColumnsRenamed(
            {"source": source, "target": target}
        )
        events = array(
            *(
                struct(lit(kind).alias("kind"), time.alias("time"))
                for kind, time in event_specs
            )
        )
        joined = triangles.join(edge_transfers, [*_SCOPE_KEYS, source, target]).filter(
            condition
        )
        return joined.select(
            struct(*_SCOPE_KEYS, "a", "b", "c").alias("triangle"),
            "payment",
            inline(events),
        )

    # Prune most payments early using each edge's min and max payment timestamps.
    is_first_leg = (col("slot") == col("own_slot")) & (
        payment_time < col("second_link.until")
    )
    is_second_leg = (col("first_link.since") < payment_time) & (
        payment_time < col("third_link.until")
    )
    timeline = materialize(
        build_events(
            "a",
            "b",
            is_first_leg,
            (_FIRST, payment_time),
            (_FIRST_EXPIRES, payment_time + time_limit),
        )
        .union(build_events("b", "c", is_second_leg, (_SECOND, payment_time)))
        .union(
            build_events(
                "c",
                "a",
                col("second_link.since") < payment_time,
                (_THIRD, payment_time),
                (_THIRD_IN_REACH, payment_time - time_limit),
            )
        )
    )
    kinds = {
        "firsts": _FIRST,
        "firsts_expired": _FIRST_EXPIRES,
        "thirds": _THIRD,
        "thirds_in_reach": _THIRD_IN_REACH,
    }
    counts = {
        name: running_total((col("kind") == kind).cast("int"))
        for name, kind in kinds.items()
    }
    return add_window_aggregates(
        timeline, ["triangle"], ["time", "kind", "payment.operation_id"], **counts
    )


def _explode_range(df: DataFrame, lower: str, upper: str) -> DataFrame:
    """Generate one row per ``number`` in ``(lower, upper]``. Long ranges are chunked and spread across partitions."""
    chunk_start = explode(
        sequence(col(lower) + 1, upper, lit(_NUMBERS_PER_PART).cast("long"))
    )
    chunks = df.filter(col(lower) < col(upper)).withColumn("number", chunk_start)
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64(*chunks.columns)
    )
    chunk_end = least(col("number") + _NUMBERS_PER_PART - 1, upper)
    return repartitioned.withColumn("number", explode(sequence("number", chunk_end)))


def _find_triangles(transfers: DataFrame) -> DataFrame:
    """Return every directed triangle (a, b, c) in each of its three rotations.

    Each triangle is enumerated only from its lowest-degree node, towards higher-degree neighbours.
    No node has many neighbours of higher degree than its own, so this avoids self-joining a hub's edges.
    """
    time_span = struct(
        F.min("payment.at").alias("since"), F.max("payment.at").alias("until")
    )
    edges = materialize(transfers.groupBy(*_EDGE_KEYS).agg(time_span.alias("span")))
    endpoints = edges.select(
        *_SCOPE_KEYS, explode(array("source", "target")).alias("account")
    )
    degrees = materialize(
        endpoints.groupBy(*_SCOPE_KEYS, "account").count().filter(col("count") > 1)
    )
    ranked_edges = materialize(
        edges.join(
            degrees.toDF(*_SCOPE_KEYS, "source", "source_degree"),
            [*_SCOPE_KEYS, "source"],
        )
        .join(
            degrees.toDF(*_SCOPE_KEYS, "target", "target_degree"),
            [*_SCOPE_KEYS, "target"],
        )
        .select(
            *_EDGE_KEYS,
            "span",
            (array("source_degree", "source") < array("target_degree", "target")).alias(
                "up"
            ),
        )
    )

    def alias_edges(df: DataFrame, source: str, target: str) -> DataFrame:
        return df.select(*_EDGE_KEYS, "span").toDF(
            *_SCOPE_KEYS, source, target, source + target
        )

    def build_rotation(a: str, b: str, c: str) -> Column:
        fields = {
            "a": a,
            "b": b,
            "c": c,
            "first_link": a + b,
            "second_link": b + c,
            "third_link": c + a,
        }
        return struct(*(col(column).alias(name) for name, column in fields.items()))

    return (
        alias_edges(ranked_edges.filter("up"), "x", "y")
        .join(
            alias_edges(ranked_edges.filter(~col("up")), "z", "x"), [*_SCOPE_KEYS, "x"]
        )
        .join(alias_edges(ranked_edges, "y", "z"), [*_SCOPE_KEYS, "y", "z"])
        .select(
            *_SCOPE_KEYS,
            inline(
                array(
                    build_rotation(*"xyz"),
                    build_rotation(*"yzx"),
                    build_rotation(*"zxy"),
                )
            ),
        )
        .filter(
            "first_link.since < least(second_link.until, third_link.until) AND second_link.since < third_link.until"
        )
    )
