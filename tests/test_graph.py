"""Tests on graph topologies that break naive algorithms: long chains, hubs and planted communities."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerflow.graph import queries
from ledgerflow.graph.communities import transfer_communities
from ledgerflow.graph.components import transfer_components
from ledgerflow.graph.cycles import find_round_trips
from ledgerflow.graph.rank import account_rank
from ledgerflow.graph.rate_chains import convert_by_rate_chains
from ledgerflow.graph.tracing import blocked_withdrawals, trace_funds
from ledgerflow.operators.payments import filter_completed_transfers
from ledgerflow.schema import DDS_CURRENCIES, DDS_OPERATIONS
from ledgerflow.sources.warehouse import load
from tests.rows import at, collect_multiset, make_dataframe, payment, quote, make_uuid

START = at("2022-10-01")


def make_sequential_payments(edges):
    return [
        payment(n, START + timedelta(seconds=n), src, dst)
        for n, (src, dst) in enumerate(edges, start=1)
    ]


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain = random.Random(1).sample(range(1, 601), 600)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (-5, 3000),
        (4000, 4000),
    ]
    result_df = transfer_components(
        make_dataframe(spark, DDS_OPERATIONS, make_sequential_payments(edges))
    )
    assert collect_multiset(result_df.drop("account_number")) == {
        (1, 600): 600,
        (1000, 301): 301,
        (-5, 2): 2,
    }


def test_detects_planted_communities_despite_hub_connected_to_all_accounts(
    spark, hot_keys
):
    groups = [range(start, start + 8) for start in range(10, 110, 10)]
    internal_edges = [pair for group in groups for pair in combinations(group, 2)] * 2
    edges = [
        *internal_edges,
        *((a[0], b[1]) for a, b in pairwise(groups)),
        *((999, n) for group in groups for n in group),
    ]
    result = transfer_communities(
        make_dataframe(spark, DDS_OPERATIONS, make_sequential_payments(edges))
    ).collect()
    members = [row for row in result if row.account_number != 999]
    assert {row.account_number: row.community for row in members} == {
        n: group[0] for group in groups for n in group
    }
    assert min(row.internal_share for row in members) > 0.8


def test_sample_data_communities_have_high_modularity(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.transfer_communities(spark, data_dir).collect()
    community_by_account = {row.account_number: row.community for row in result}
    assert {row.community: row.community_size for row in result} == Counter(
        community_by_account.values()
    )

    transfers = filter_completed_transfers(
        load(spark, data_dir, DDS_OPERATIONS)
    ).collect()
    edges = [
        (
            community_by_account[row.account_number_from],
            community_by_account[row.account_number_to],
        )
        for row in transfers
    ]
    expected_internal_share = sum(
        (degree / 2 / len(edges)) ** 2
        for degree in Counter(endpoint for edge in edges for endpoint in edge).values()
    )
    assert (
        sum(src == dst for src, dst in edges) / len(edges) - expected_internal_share
        > 0.9
    )


def test_hub_sharding_preserves_rank_scores(spark):
    edges = [*((1, n) for n in range(2, 30)), (2, 1), (2, 3), (2, 3), (3, 1)]
    operations_df = make_dataframe(
        spark, DDS_OPERATIONS, make_sequential_payments(edges)
    )
    unsharded_scores, sharded_scores = (
        {
            row.account_number: row.score
            for row in account_rank(
                operations_df, 4, links_per_shard=shard_size
            ).collect()
        }
        for shard_size in (100, 3)
    )
    assert sharded_scores == pytest.approx(unsharded_scores)
    assert sum(unsharded_scores.values()) == pytest.approx(1)


def test_trace_funds_follows_chain_only_forward_in_time(spark, materialized):
    blocked_withdrawal = payment(
        0, START, sender=1, status="blocked", transaction_type="cash_out"
    )
    pre_exposure_transfers = [
        payment(900, START, 1, 90),
        payment(901, START + timedelta(seconds=3), 4, 91),
    ]
    operations_df = make_dataframe(
        spark,
        DDS_OPERATIONS,
        [
            blocked_withdrawal,
            *pre_exposure_transfers,
            *make_sequential_payments(pairwise(range(1, 26))),
        ],
    )
    result = trace_funds(operations_df, blocked_withdrawals(operations_df)).collect()
    assert {row.account_number: row.reached_from for row in result} == {
        1: None,
        **{n: n - 1 for n in range(2, 26)},
    }
    # Rewriting all exposed accounts on every iteration would materialize 325 rows.
    assert sum(table.rows for table in materialized) < 120


def test_finds_round_trip_through_hub_without_join_explosion(spark):
    edges = [
        *((n, 0) for n in range(1, 30_001)),
        *((0, -n) for n in range(1, 30_001)),
        (-7, 5),
    ]
    result_df = find_round_trips(
        make_dataframe(spark, DDS_OPERATIONS, make_sequential_payments(edges))
    )
    assert list(collect_multiset(result_df)) == [
        (make_uuid(5), make_uuid(30_007), make_uuid(60_001), 5, 410, 100)
    ]


def test_hot_edges_without_round_trips_do_not_cause_join_explosion(spark):
    def make_payment_burst(start_id, day, sender, recipient):
        return [
            payment(
                start_id + n, at(day) + timedelta(milliseconds=n), sender, recipient
            )
            for n in range(100_000)
        ]

    return_transfers = [
        payment(n, timestamp, 3, 1)
        for n, timestamp in enumerate(
            ("2022-10-03 23:00", "2022-10-11 12:00", "2022-10-16")
        )
    ]
    rows = [
        *make_payment_burst(10**6, "2022-10-03", 1, 2),
        *make_payment_burst(10**7, "2022-10-04", 2, 3),
        *return_transfers,
    ]
    assert find_round_trips(make_dataframe(spark, DDS_OPERATIONS, rows)).collect() == []


def test_hot_triangle_round_trips_match_brute_force_without_partition_skew(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr("ledgerflow.graph.cycles._NUMBERS_PER_PART", 5)
    rng = random.Random(0)
    transfers = [
        (n, START + timedelta(hours=12 * rng.randrange(40)), n % 3, (n + 1) % 3)
        for n in range(120)
    ]
    expected = {
        (make_uuid(a[0]), make_uuid(b[0]), make_uuid(c[0]), a[2]): 1
        for a, b, c in product(transfers, repeat=3)
        if a[3] == b[2]
        and b[3] == c[2]
        and a[1] < b[1] < c[1] <= a[1] + timedelta(hours=168)
    }
    round_trips_df = find_round_trips(
        make_dataframe(
            spark, DDS_OPERATIONS, [payment(*transfer) for transfer in transfers]
        )
    )
    actual = round_trips_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:4] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_rate_chains_use_shortest_path_and_break_ties_by_lowest_currency_code(spark):
    currency_pairs = [
        (1, 3),
        (1, 2),
        (3, 4),
        (2, 5),
        (4, 6),
        (5, 6),
        (6, 420),
        (6, 1),
        (420, 7),
    ]
    rates = [quote("2022-10-01", "2", src, dst) for src, dst in currency_pairs]
    withdrawn_rates = [
        quote("2022-10-01", "5", 1, 420),
        quote("2022-10-01 18:00", "0", 1, 420),
    ]
    operations_df = make_dataframe(
        spark,
        DDS_OPERATIONS,
        [payment(code, currency_code=code) for code in (1, 7, 420)],
    )
    result_df = convert_by_rate_chains(
        operations_df, make_dataframe(spark, DDS_CURRENCIES, rates + withdrawn_rates)
    )
    assert set(
        collect_multiset(
            result_df.select("currency_code", "hops", "route", "amount_total")
        )
    ) == {
        (1, 4, "1>2>5>6>420", 1600.0),
        (7, None, None, None),
        (420, 0, "420", 100.0),
    }
