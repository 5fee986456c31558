"""Cross-rate conversion for currencies without a direct quote, using chains of same-day exchange rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, min_by, struct, when

from ledgerflow.domain import REPORTING_CURRENCY
from ledgerflow.operators.conversion import (
    CURRENCY_DAY_KEY,
    aggregate_daily_amounts,
    aggregate_daily_quotes,
)
from ledgerflow.scratch import materialize


def find_shortest_routes(rates: DataFrame, currency: int) -> DataFrame:
    """Return the shortest ``route`` to ``currency``, with its ``hops`` and ``rate``, per day and source currency.

    Each edge is a currency pair's closing rate, if positive. A breadth-first search runs backwards from
    ``currency`` for all days at once, one hop per iteration. Ties are broken by the lowest next-hop currency code.
    """
    edges = materialize(
        aggregate_daily_quotes(rates)
        .filter((col("closing_rate") > 0) & (col("currency_code") != currency))
        .select(
            *CURRENCY_DAY_KEY,
            col("currency_code_with").alias("via"),
            col("closing_rate").cast("double"),
        )
    )
    identity_route = {"hops": lit(0), "route": lit(str(currency)), "rate": lit(1.0)}
    candidates = edges.filter(col("via") == currency).withColumns(identity_route)
    frontiers: list[DataFrame] = []
    while True:
        extended_route = struct(
            (col("hops") + 1).alias("hops"),
            concat_ws(">", col("currency_code").cast("string"), "route").alias("route"),
            (col("closing_rate") * col("rate")).alias("rate"),
        )
        best_routes = candidates.groupBy(*CURRENCY_DAY_KEY).agg(
            min_by(extended_route, "via").alias("best")
        )
        frontier = materialize(best_routes.select(*CURRENCY_DAY_KEY, "best.*"))
        frontiers.append(frontier)
        routes = reduce(DataFrame.unionByName, frontiers)
        if frontier.isEmpty():
            return routes
        unvisited_edges = edges.join(routes, CURRENCY_DAY_KEY, "left_anti")
        candidates = unvisited_edges.join(
            frontier.withColumnRenamed("currency_code", "via"), ["day", "via"]
        )


def convert_by_rate_chains(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Convert each currency's daily total of completed operations via its shortest route; null if there is none."""
    is_target = col("currency_code") == currency
    identity_route = {"hops": 0, "route": str(currency), "rate": 1.0}
    with_routes = (
        aggregate_daily_amounts(operations)
        .join(find_shortest_routes(rates, currency), CURRENCY_DAY_KEY, "left")
        .withColumns(
            {
                name: when(is_target, value).otherwise(col(name))
                for name, value in identity_route.items()
            }
        )
    )
    total = col("amount_sum").cast("double") * col("rate")
    return with_routes.select(
        *CURRENCY_DAY_KEY, "done_rows", *identity_route, total.alias("amount_total")
    )
