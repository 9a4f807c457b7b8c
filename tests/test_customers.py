"""Test purchase intervals, RFM scores, lifecycle statuses and snapshots against hand-calculated results."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import sorted_rows
from tests.deliveries import day_to_date, day_of, make_sales_fact, make_line_item
from tillwise.operators import intervals, lifecycle, rfm, snapshots


def make_sales_with_gaps(spark, gaps):
    return make_sales_fact(
        spark,
        [
            make_line_item(household, day)
            for household, gap in enumerate(gaps)
            for day in (1, 1 + gap)
        ],
    )


def make_sales_with_recency(spark, recencies):
    """Build a sales fact where each household key equals the days since its last purchase."""
    return make_sales_fact(
        spark, [make_line_item(recency, 700 - recency) for recency in (0, *recencies)]
    )


def compute_gap_frequencies(sales):
    return intervals.gap_frequencies(intervals.purchase_intervals(sales))


def test_same_day_baskets_count_as_one_visit(spark):
    sales = make_sales_fact(
        spark,
        [
            make_line_item(day=1, basket_id=1),
            make_line_item(day=1, basket_id=2),
            make_line_item(day=4),
            make_line_item(household=2),
        ],
    )
    assert sorted_rows(intervals.purchase_intervals(sales)) == [
        (1, day_to_date(4), day_to_date(1), 3)
    ]


def test_gap_percentiles_are_interpolated(spark):
    stats = intervals.interval_fence(
        intervals.interval_stats(
            compute_gap_frequencies(make_sales_with_gaps(spark, [1, 2, 4, 10]))
        )
    ).first()
    assert (
        stats.p25,
        stats.p50,
        stats.p75,
        stats.upper_fence,
        stats.median_multiple,
    ) == (1.75, 3, 5.5, 11.125, 10)
    assert stats.std_days == pytest.approx(4.031129)


def test_only_last_histogram_bin_includes_upper_edge(spark):
    histogram = intervals.interval_histogram(
        compute_gap_frequencies(make_sales_with_gaps(spark, [1, 2, 120, 121]))
    )
    assert sorted_rows(histogram, "bin", "intervals") == [
        (bin_number, int(bin_number in (1, 2, 60))) for bin_number in range(1, 61)
    ]


def test_recency_on_window_boundary_counts_for_both_thresholds(spark):
    sensitivity = intervals.threshold_sensitivity(
        lifecycle.customer_current(make_sales_with_recency(spark, [15]))
    )
    assert sorted_rows(sensitivity, "threshold_days", "households") == [
        (15, 1),
        (30, 1),
        (90, 0),
    ]


def test_return_curve_treats_open_intervals_as_censored(spark):
    sales = make_sales_fact(
        spark,
        [
            make_line_item(1, 1),
            make_line_item(1, 2),
            make_line_item(1, 4),
            make_line_item(2, 1),
        ],
    )
    assert sorted_rows(intervals.return_curve(sales)) == [
        (1, 3, 1, pytest.approx(2 / 3)),
        (2, 2, 1, pytest.approx(1 / 3)),
        (3, 1, 0, pytest.approx(1 / 3)),
    ]


def test_recency_on_boundary_gets_higher_score(spark):
    scored = rfm.dim_rfm(make_sales_with_recency(spark, [7, 8, 14, 15, 30, 31, 60, 61]))
    assert [score for _, score in sorted_rows(scored, "household_key", "r_score")] == [
        5,
        5,
        4,
        4,
        3,
        3,
        2,
        2,
        1,
    ]


@pytest.mark.parametrize(
    "expected", [[1], [1, 4], [1, 1, 2, 3, 4, 4], [1, 1, 2, 2, 3, 4, 4]]
)
def test_ranks_are_binned_by_interpolated_quartiles_with_key_tiebreaker(
    spark, expected
):
    scored = rfm.dim_rfm(
        make_sales_fact(
            spark,
            [
                make_line_item(household, sales=50 - household)
                for household in range(len(expected))
            ],
        )
    )
    _, f_scores, m_scores = zip(
        *sorted_rows(scored, "household_key", "f_score", "m_score")
    )
    assert (list(f_scores), list(m_scores)) == (expected, expected[::-1])


def test_lapsed_households_do_not_affect_active_household_scores(spark):
    sales = make_sales_fact(
        spark,
        [
            *(make_line_item(spend, 700, spend) for spend in (1, 2, 4, 10)),
            make_line_item(99, 600, 99),
        ],
    )
    scored = rfm.rfm_active_scores(rfm.rfm_metrics(rfm.household_totals(sales)))
    assert sorted_rows(scored, "household_key", "m_score") == [
        (1, 1),
        (2, 2),
        (4, 3),
        (10, 4),
        (99, 1),
    ]


def test_current_status_boundaries(spark):
    current = lifecycle.customer_current(
        make_sales_with_recency(spark, [14, 15, 30, 31, 998, 999])
    )
    assert dict(sorted_rows(current, "household_key", "current_status")) == {
        **dict.fromkeys((0, 14), "Active"),
        **dict.fromkeys((15, 30), "At-Risk"),
        **dict.fromkeys((31, 998), "Churned"),
        999: "Unknown",
    }
    churned = lifecycle.churn_flag(current).filter("status = 'Churned'")
    assert sorted_rows(churned, "household_key") == [(31,), (998,), (999,)]


def test_accepts_explicit_as_of_date(spark):
    sales = make_sales_fact(spark, [make_line_item(day=10)])
    assert sorted_rows(lifecycle.customer_current(sales, day_to_date(30))) == [
        (1, day_to_date(10), 20, "At-Risk")
    ]
    assert sorted_rows(
        rfm.dim_rfm(sales, day_to_date(30)), "recency_days", "rfm_score"
    ) == [(20, "311")]


def test_snapshots_fill_months_without_purchases(spark):
    purchases = [
        (1, "2024-01-17", 10),
        (1, "2024-04-30", 5),
        (2, "2024-02-14", 20),
        (2, "2024-03-01", 7),
    ]
    panel = snapshots.monthly_snapshots(
        make_sales_fact(
            spark,
            [
                make_line_item(household, day_of(day), spend)
                for household, day, spend in purchases
            ],
        )
    )
    assert [
        (household, month.month, *values)
        for household, month, _, *values in sorted_rows(panel)
    ] == [
        (1, 1, 10, 1, 10, 14, "Active"),
        (1, 2, 0, 0, 10, 43, "Churned"),
        (1, 3, 0, 0, 10, 74, "Churned"),
        (1, 4, 5, 1, 5, 0, "Active"),
        (2, 1, 0, 0, 0, 999, "New/Unknown"),
        (2, 2, 20, 1, 20, 15, "At-Risk"),
        (2, 3, 7, 1, 27, 30, "At-Risk"),
        (2, 4, 0, 0, 27, 60, "Churned"),
    ]


def test_purchase_on_transition_date_prevents_status_change(spark):
    history = lifecycle.status_history(
        make_sales_fact(
            spark,
            [
                make_line_item(1, 1),
                make_line_item(1, 16),
                make_line_item(1, 47),
                make_line_item(2, 62),
            ],
        )
    )
    assert sorted_rows(history.filter("household_key = 1").drop("household_key")) == [
        (date(2024, 1, 1), date(2024, 1, 30), "Active", False),
        (date(2024, 1, 31), date(2024, 2, 15), "At-Risk", False),
        (date(2024, 2, 16), date(2024, 3, 1), "Active", False),
        (date(2024, 3, 2), date(2024, 3, 2), "At-Risk", True),
    ]


def test_excludes_sales_after_as_of_date(spark):
    sales = make_sales_fact(
        spark,
        [
            make_line_item(1, 10, 2),
            make_line_item(1, 200, 50),
            make_line_item(2, 30, 3),
            make_line_item(3, 31, 4),
        ],
    )
    current = lifecycle.customer_current(sales, as_of=day_to_date(30))
    assert sorted_rows(current) == [
        (1, day_to_date(10), 20, "At-Risk"),
        (2, day_to_date(30), 0, "Active"),
    ]
    scores = rfm.dim_rfm(sales, as_of=day_to_date(30))
    assert sorted_rows(scores, "household_key", "recency_days", "monetary") == [
        (1, 20, 2),
        (2, 0, 3),
    ]
    with pytest.raises(SparkRuntimeException, match="after as_of"):
        rfm.rfm_metrics(rfm.household_totals(sales), day_to_date(30)).collect()
