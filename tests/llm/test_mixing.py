"""Tests that source mixing samples exactly the word budget of each source."""

from collections import Counter

import pytest

from ledgerflow.llm.mixing import assign_cyclic_weights, expand_mix, mix_sources
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_unique_words,
    table,
    with_conflicting_columns,
    words,
)

WEIGHT_SCHEMA = "source string, weight double"


def sum_sampled_by_source(rows) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += row.taken
    return totals


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [
            (1, "", "", source)
            for source in ("b", None, "é", "B", "b", "\U0001f600", "\uff5e")
        ],
    )
    weights = dict(assign_cyclic_weights(docs, (1, 2, 3)).collect())
    assert weights == {"B": 1, "b": 2, "é": 3, "\uff5e": 1, "\U0001f600": 2, None: 3}


def test_redistributes_excess_budget_until_no_target_exceeds_its_cap(spark, configure):
    sizes_by_source = {
        "hot": [7] * 100,
        "small": [10] * 2,
        "middle": [11] * 10,
        None: [17] * 10,
    }
    rows = [
        (generate_unique_words("w", 0, size), "", source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs = table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    weights = table(
        spark,
        [("hot", 1.5), ("small", 5.0), ("middle", 2.0), (None, 1.5)],
        WEIGHT_SCHEMA,
    )
    actual = mix_sources(docs, weights).collect()

    # Of the 1,000-word budget, "small" is capped at 60. That raises "middle" to 376, capped at 330, leaving 610.
    targets = {"small": 60, "middle": 330, "hot": 305, None: 305}
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert sum_sampled_by_source(actual) == targets
    assert Counter(row.taken for row in actual if row.source == "hot") == {
        7: 43,
        4: 1,
        0: 56,
    }
    assert Counter(row.taken for row in actual if row.source is None) == {
        34: 7,
        33: 1,
        17: 2,
    }
    assert 10 < sum(row.taken > 0 for row in actual if row.doc_id < 50) < 36

    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(mix_sources(docs.repartition(5), weights).collect()) == sorted(actual)


def test_edge_case_rows_expand_to_exactly_the_sampled_words(spark, join_style):
    rows = [(1, None), (2, ""), (3, " \n", "", "blank"), (4, "a b", "", "unweighted")]
    rows += [
        *[(None, " a\tb\nc ", "", "twins")] * 3,
        (5, generate_unique_words("w", 0, 100_000), "", "long"),
    ]
    weights = table(
        spark,
        [("twins", 1.0), ("long", 5_000.0), ("blank", 1.0), ("unweighted", None)],
        WEIGHT_SCHEMA,
    )
    mixed = mix_sources(
        with_conflicting_columns(table(spark, rows), "SIZE", "range", "epoch"), weights
    )
    assert +sum_sampled_by_source(mixed.collect()) == {"twins": 20, "long": 99_991}

    expanded = expand_mix(mixed).collect()
    assert Counter(
        (row.epoch, row.text) for row in expanded if row.source == "twins"
    ) == {
        (0, " a\tb\nc "): 3,
        (1, " a\tb\nc "): 3,
        (2, " a\tb"): 1,
    }
    assert [words(row.text) for row in expanded if row.source != "twins"] == [
        words(generate_unique_words("w", 0, 99_991))
    ]
    assert_conflicting_columns_preserved(expanded[0])


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert expand_mix(
        mix_sources(empty_df, assign_cyclic_weights(empty_df, (1, 2)))
    ).isEmpty()
