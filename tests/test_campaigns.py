"""Tests for campaign attribution and promotion lift against hand-computed results."""

import pytest

from tests.comparing import sorted_rows
from tests.deliveries import write_raw_tables, make_line_item
from tillwise.operators.promotions import promo_lift_matrix, tracked_sales
from tillwise.plans import campaigns, promotions
from tillwise.star import StarSchema

START, END = 100, 110
CAMPAIGN = [(1, "TypeC", START, END)]


def test_cohort_assignment_uses_redemptions_within_campaign_dates(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path,
        campaign_desc=CAMPAIGN,
        campaign_table=[(1, 1), (1, 1), (2, 1), (5, 77)],
        coupon_redempt=[
            (1, END + 1, 9, 1),
            (2, START, 9, 1),
            (3, END, 9, 1),
            (4, START - 1, 9, 1),
        ],
    )
    assert sorted_rows(campaigns.campaign_cohorts(spark, folder)) == [
        (1, 1, "Control", True),
        (1, 2, "Treatment", True),
        (1, 3, "Treatment", False),
    ]


def test_lift_windows_exclude_campaign_period_and_deduplicate_redeemers(
    spark, tmp_path
):
    days = [START - 31, START - 30, START - 1, START, END, END + 1, END + 30, END + 31]
    folder = write_raw_tables(
        tmp_path,
        campaign_desc=CAMPAIGN,
        coupon_redempt=[(1, START, 8, 1), (1, END, 9, 1)],
        transaction_data=[
            make_line_item(1, day, 2**index) for index, day in enumerate(days)
        ],
    )
    lift_df = campaigns.redeemer_lift(spark, folder)
    assert sorted_rows(lift_df, "campaign", "redeemers", "pre_sales", "post_sales") == [
        (1, 1, 6, 96),
        (None, 1, 6, 96),
    ]


def test_attribution_lift_differs_from_diff_in_diff_lift(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path,
        campaign_desc=CAMPAIGN,
        campaign_table=[(1, 1), (2, 1)],
        coupon_redempt=[(1, START, 9, 1)],
        transaction_data=[
            make_line_item(1, 99, 100),
            make_line_item(1, 111, 118),
            make_line_item(2, 99, 200),
            make_line_item(2, 111, 208),
        ],
    )
    assert campaigns.campaign_attribution(
        spark, folder
    ).first().net_lift == pytest.approx((18 - 8) / 200)
    assert campaigns.did_lift_by_type(spark, folder).first().net_lift == pytest.approx(
        0.18 - 0.04
    )


def test_matches_nearest_control_at_any_distance_and_breaks_ties_by_smallest_key(
    spark, tmp_path
):
    controls = {14: 10, 13: 10, 12: 30, 15: 50, 11: 9000}
    redeemers = {1: 10, 2: 20, 3: 40, 4: 4524, 5: 4525, 6: 70_000, 7: -2500}
    folder = write_raw_tables(
        tmp_path,
        campaign_desc=[*CAMPAIGN, (2, "TypeA", START, END)],
        campaign_table=[(household_key, 1) for household_key in controls],
        coupon_redempt=[
            *((household_key, START, 9, 1) for household_key in redeemers),
            (8, START, 9, 2),
        ],
        transaction_data=[
            make_line_item(household_key, 99, spend)
            for household_key, spend in (controls | redeemers).items()
        ],
    )
    matches = sorted_rows(
        campaigns.matched_control_lift(spark, folder), "household_key", "control_key"
    )
    assert dict(matches) == {1: 13, 2: 12, 3: 12, 4: 15, 5: 11, 6: 11, 7: 13, 8: None}


def write_promotion_data(tmp_path, units_by_cell):
    """Write one week per display/mailer cell, with one line item per quantity. A None cell has no promotion record."""
    weeks = list(enumerate(units_by_cell.items()))
    return write_raw_tables(
        tmp_path,
        causal_data=[(1, 1, week, *cell) for week, (cell, _) in weeks if cell],
        transaction_data=[
            make_line_item(sales=99, week_no=week, quantity=n)
            for week, (_, units) in weeks
            for n in units
        ],
    )


def test_average_and_total_unit_lifts_differ(spark, tmp_path):
    folder = write_promotion_data(tmp_path, {"00": [1, 1, 1, 1], "10": [2], None: [16]})
    assert sorted_rows(
        promotions.promo_lift_matrix(spark, folder), "display", "lift"
    ) == [("0", 0), ("1", 1)]
    assert sorted_rows(
        promotions.promotional_unit_lift(spark, folder), "display", "lift"
    ) == [("0", 0), ("1", -0.5)]


def test_baseline_includes_untracked_weeks_when_enabled(spark, tmp_path):
    star = StarSchema(
        spark, write_promotion_data(tmp_path, {"00": [1], "10": [2], None: [7]})
    )
    matrix_df = promo_lift_matrix(
        tracked_sales(star.sales, star.promotions, untracked_as_baseline=True)
    )
    assert sorted_rows(matrix_df, "display", "avg_units", "lift") == [
        ("0", 4, 0),
        ("1", 2, -0.5),
    ]


def test_synergy_is_combined_lift_minus_individual_lifts(spark, tmp_path):
    folder = write_promotion_data(
        tmp_path, {"00": [4], "10": [6], "0D": [5], "1D": [12], "2D": [8]}
    )
    assert sorted_rows(promotions.promo_synergy(spark, folder)) == [
        ("1", "D", 2, 0.5, 0.25, 1.25),
        ("2", "D", 1, None, 0.25, None),
    ]
