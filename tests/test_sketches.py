"""Test that approximate results stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql.functions import col, explode, sequence

from ledgerflow.analytics.queries import convert_at_daily_rate
from ledgerflow.catalog import read_sql
from ledgerflow.schema import DDS_CURRENCIES, DDS_OPERATIONS
from ledgerflow.sketches import queries
from ledgerflow.sketches.distributions import daily_amount_quantiles
from ledgerflow.sketches.key_filter import KEY_FILTER, probe_key_filter
from ledgerflow.sketches.refresh import refresh_summaries
from ledgerflow.sketches.sampling import draw_audit_sample
from ledgerflow.sketches.senders import (
    SENDER_SKETCHES,
    daily_sender_sketches,
    roll_up_senders,
    estimate_sender_overlap,
)
from ledgerflow.sources.warehouse import load
from tests.awkward import generate_edge_case_tables
from tests.comparison import connect
from tests.rows import (
    collect_multiset,
    make_dataframe,
    payment,
    quote,
    values,
    write_tables,
)


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "awkward":
        return write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
        )
    return str(data_root / request.param)


def run_exact_query(data_dir, query_name):
    return connect(data_dir).sql(read_sql("ledgerflow.sketches", query_name)).fetchall()


def test_sender_rollup(spark, data_dir):
    exact_counts = {
        row[:3]: row[3:] for row in run_exact_query(data_dir, "exact_sender_counts")
    }
    estimates = queries.approx_sender_rollup(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, sender_count = exact_counts[row[:3]]
        assert (row.row_count, row.senders_estimate) == (
            row_count,
            pytest.approx(sender_count, rel=0.05, abs=2),
        )


def test_sender_overlap(spark, data_dir):
    senders = {
        code: set(accounts)
        for code, accounts in run_exact_query(data_dir, "senders_per_currency")
    }
    estimates = sorted(queries.approx_sender_overlap(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(senders), 2))
    for a, b, union_estimate, overlap_estimate in estimates:
        union_size = len(senders[a] | senders[b])
        assert (union_estimate, overlap_estimate) == pytest.approx(
            (union_size, len(senders[a] & senders[b])), abs=max(2, 0.03 * union_size)
        )


def test_sender_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    base_df = make_dataframe(
        spark,
        DDS_OPERATIONS,
        [payment(1, sender=0), payment(2, sender=200_000, currency_code=420)],
    )
    first_sender = col("account_number_from")
    operations_df = base_df.withColumn(
        "account_number_from", explode(sequence(first_sender, first_sender + 299_999))
    )
    assert estimate_sender_overlap(operations_df).first()[2:] == pytest.approx(
        (500_000, 100_000), abs=15_000
    )

    sketches_df = daily_sender_sketches(operations_df)
    assert max(map(len, values(sketches_df, "senders"))) < 40_000
    estimates = values(roll_up_senders(sketches_df, ("year",)), "senders_estimate")
    assert estimates == pytest.approx([300_000, 300_000, 500_000], rel=0.05)


def test_amount_quantiles(spark, data_dir):
    amounts_by_day = defaultdict(list)
    for row in convert_at_daily_rate(spark, data_dir).orderBy("amount_usd").collect():
        amounts_by_day[row.transaction_dt.date()].append(row.amount_usd)
    estimates = sorted(queries.approx_amount_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [
        (day, p, len(amounts_by_day[day]))
        for day in sorted(amounts_by_day)
        for p in (50, 90, 99)
    ]
    for day, percentile, count, amount in estimates:
        lower_rank = bisect_left(amounts_by_day[day], amount)
        upper_rank = bisect_right(amounts_by_day[day], amount)
        tolerance = count / 1000 + 1
        assert lower_rank < upper_rank
        assert (
            lower_rank - tolerance <= count * percentile / 100 <= upper_rank + tolerance
        )


def test_quantiles_return_exact_input_values_beyond_double_precision(spark):
    operations_df = make_dataframe(
        spark, DDS_OPERATIONS, [payment(n, amount=2**62 + n) for n in range(1, 101)]
    )
    result_df = daily_amount_quantiles(
        operations_df, make_dataframe(spark, DDS_CURRENCIES, [quote("2022-10-01", "1")])
    )
    assert values(result_df, "amount_usd") == [2**62 + n for n in (50, 90, 99)]


def test_heavy_hitter_recipients(spark, data_dir):
    counts = dict(run_exact_query(data_dir, "rows_per_recipient"))
    total = sum(counts.values())
    expected = {
        (account, count, total): 1
        for account, count in counts.items()
        if 200 * count >= total
    }
    assert (
        collect_multiset(queries.approx_heavy_recipients(spark, data_dir)) == expected
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    existing_keys = set(run_exact_query(data_dir, "held_keys"))
    staged_keys = set(run_exact_query(data_dir, "staged_keys"))
    result = queries.screen_known_keys(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(staged_keys)
    flagged_keys = {row[:2] for row in result if row.maybe_held}
    assert staged_keys & existing_keys <= flagged_keys
    assert (
        len(flagged_keys - existing_keys) <= 0.01 * len(staged_keys - existing_keys) + 5
    )


def test_summaries_refresh_only_changed_partitions(spark, warehouse):
    detail = warehouse[DDS_OPERATIONS]
    sketches = warehouse[SENDER_SKETCHES]
    detail.reset(
        make_dataframe(
            spark,
            DDS_OPERATIONS,
            [payment(day, f"2022-10-0{day}") for day in (1, 2, 3)],
        )
    )
    refresh_summaries(warehouse)
    unaffected_folders = sketches.folders({date(2022, 10, 2)})

    detail.replace_days(
        {date(2022, 10, 3)},
        make_dataframe(spark, DDS_OPERATIONS, [payment(4, sender=2)]),
    )
    refresh_summaries(warehouse)
    assert values(
        roll_up_senders(sketches.read(), ("day",)).dropna(), "senders_estimate"
    ) == [1, 2]
    assert (
        values(
            probe_key_filter(detail.read(), warehouse[KEY_FILTER].read()), "maybe_held"
        )
        == [True] * 3
    )
    assert sketches.folders({date(2022, 10, 2)}) == unaffected_folders


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    strata = {
        (month, code): rows
        for month, code, rows in run_exact_query(data_dir, "audit_strata")
    }
    sample_df = queries.audit_sample(spark, data_dir)
    sampled_rows = defaultdict(list)
    for row in sorted(sample_df.collect()):
        sampled_rows[row[:2]].append(row)

    percent_ranks = defaultdict(list)
    for stratum, rows in strata.items():
        sample_size = min(25, len(rows))
        assert [row[2:5] for row in sampled_rows[stratum]] == [
            (n + 1, len(rows), len(rows) / sample_size) for n in range(sample_size)
        ]
        assert (
            len({row[5:] for row in sampled_rows[stratum]} & set(rows)) == sample_size
        )
        for col_index, sorted_values in enumerate(map(sorted, zip(*rows)), start=5):
            for row in sampled_rows[stratum]:
                rank = (
                    bisect_left(sorted_values, row[col_index])
                    + bisect_right(sorted_values, row[col_index])
                ) / 2
                percent_ranks[col_index].append(rank / len(rows))
    assert all(
        abs(fmean(ranks) - 0.5) <= 2 / len(ranks) ** 0.5
        for ranks in percent_ranks.values()
    )
    assert collect_multiset(
        draw_audit_sample(
            load(spark, data_dir, DDS_OPERATIONS).repartition(7, "amount")
        )
    ) == collect_multiset(sample_df)
