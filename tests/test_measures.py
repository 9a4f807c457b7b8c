"""Tests for how groupings and filters propagate to each measure."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_results_equal, run_sql_definition, sorted_rows
from tests.deliveries import day_of, write_raw_tables, make_line_item
from tests.side_by_side import run_cases_concurrently
from tillwise.frames.concurrency import parallel_map
from tillwise.measures.catalog import MEASURES, evaluate
from tillwise.plans import loads
from tillwise.plans.refresh import refresh_star_schema
from tillwise.plans.report import measures_any_selection
from tillwise.star import StarSchema

SOUP, RICE, MILK = 1, 2, 3


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a stored star schema in which household 1 is active, 2 is at risk and 3 has churned."""
    purchases = [
        (1, "2024-02-29", SOUP, 8),
        (1, "2025-02-10", SOUP, 10),
        (1, "2025-03-31", MILK, 30),
        (2, "2024-03-31", RICE, 7),
        (2, "2025-03-10", RICE, 5),
        (3, "2024-04-01", MILK, 40),
    ]
    line_items = [
        make_line_item(
            household, day_of(day), spend, product_id=product_id, quantity=spend
        )
        for household, day, product_id, spend in purchases
    ]
    raw_dir = write_raw_tables(
        tmp_path_factory.mktemp("raw"),
        transaction_data=line_items,
        product=[
            (SOUP, 1, "PANTRY", "Private"),
            (RICE, 1, "PANTRY", "National"),
            (MILK, 1, "DAIRY"),
            (4, 1, "TOYS"),
        ],
        hh_demographic=[(1, "65+"), (3, "65+")],
        campaign_desc=[
            (1, "TypeA", day_of("2025-02-15"), day_of("2025-03-05")),
            (2, "TypeB", 1, 2),
        ],
        campaign_table=[(1, 1), (2, 1), (3, 1), (3, 2), (3, 77)],
        coupon_redempt=[(1, day_of("2025-02-20"), 9, 1)] * 2,
        causal_data=[
            (SOUP, 1, line_items[0]["week_no"], "0", "0"),
            (SOUP, 1, line_items[1]["week_no"], "1", "0"),
        ],
    )
    processed_dir = str(tmp_path_factory.mktemp("processed"))
    for job in (
        refresh_star_schema,
        loads.fact_campaign_enrollment,
        loads.build_dim_promotion,
    ):
        job(spark, raw_dir, processed_dir)
    return StarSchema(spark, processed_dir)


def test_all_measures_without_filters(star):
    assert evaluate(star, list(MEASURES)).first().asDict() == {
        "total_gross_sales": 100,
        "total_transactions": 6,
        "total_baskets": 6,
        "average_order_value": 100 / 6,
        "active_households": 1,
        "at_risk_households": 1,
        "churned_households": 1,
        "churn_rate": 1 / 3,
        "at_risk_gross_sales": 5,
        "days_since_last_purchase": 0,
        "lifecycle_stage_dynamic": "Active",
        "avg_recency": (0 + 21 + 364) / 3,
        "avg_frequency": 2,
        "avg_monetary": 100 / 3,
        "segment_sales_contribution": 1,
        "rfm_score_display": "",
        "total_campaigns": 2,
        "coupons_redeemed": 2,
        "coupons_sent": 4,
        "redemption_rate": 0.5,
        # The earliest campaign starts on day 1, so the pre-campaign window has no sales.
        "redeemer_sales_pre": 0,
        "redeemer_sales_post": 30,
        "redeemer_lift": 0,
        "gross_sales_yoy": 85,
        "gross_sales_yoy_pct": 85 / 15,
        "gross_sales_ltm": 85,
        "category_sales_share": 1,
        "private_label_share": 0.18,
        "baseline_units": 8,
        "promotional_lift": 92 / 8,
        "selected_date_range": "Feb 29, 2024 - Mar 31, 2025",
        "no_data_flag": None,
    }


SELECTIONS = [
    pytest.param(
        "category_sales_share",
        "",
        {"department": "PANTRY"},
        [(0.3,)],
        id="share lifts its own filter",
    ),
    pytest.param(
        "category_sales_share",
        "",
        {"department": "PANTRY", "year": 2025},
        [(1 / 3,)],
        id="share keeps other filters",
    ),
    pytest.param(
        "segment_sales_contribution",
        "",
        {"rfm_segment": "Lost"},
        [(0.4,)],
        id="segment share",
    ),
    pytest.param(
        "private_label_share",
        "",
        {"brand": "National"},
        [(1.5,)],
        id="own brand replaces the chosen one",
    ),
    pytest.param(
        "active_households churn_rate",
        "",
        {"current_status": "At-Risk"},
        [(1, 1)],
        id="own status replaces the chosen one",
    ),
    pytest.param(
        "churned_households avg_frequency coupons_redeemed",
        "",
        {"department": "TOYS", "year": 2024},
        [(1, 2, 2)],
        id="products and dates do not reach households or coupons",
    ),
    pytest.param(
        "redeemer_sales_pre redeemer_sales_post redeemer_lift",
        "",
        {"campaign": 1},
        [(10, 30, 2)],
        id="a campaign sets its own windows",
    ),
    pytest.param(
        "total_gross_sales coupons_sent redeemer_lift",
        "",
        {"campaign_type": "Targeted"},
        [(100, 1, 0)],
        id="campaigns reach sales only through redeemers",
    ),
    pytest.param(
        "total_gross_sales coupons_sent churn_rate",
        "",
        {"age_desc": "65+"},
        [(88, 3, 0.5)],
        id="households reach all facts",
    ),
    pytest.param(
        "gross_sales_yoy gross_sales_ltm",
        "",
        {"year_month": "2025-02"},
        [(2, 57)],
        id="periods look beyond the filter",
    ),
    pytest.param(
        "gross_sales_yoy_pct",
        "",
        {"year": 2024},
        [(0,)],
        id="no growth without a prior year",
    ),
    pytest.param(
        "baseline_units promotional_lift",
        "display",
        {"display": "1"},
        [("1", 8, 0.25)],
        id="baseline ignores the display",
    ),
    pytest.param(
        "days_since_last_purchase lifecycle_stage_dynamic no_data_flag",
        "department",
        {},
        [
            ("DAIRY", 0, "Active", None),
            ("PANTRY", 21, "At-Risk", None),
            ("TOYS", None, None, "No data for selected filters"),
        ],
        id="a member without sales has no stage",
    ),
    pytest.param(
        "total_campaigns",
        "brand",
        {},
        [("National", 2), ("Private", 2), (None, 2)],
        id="unreached measures repeat",
    ),
    pytest.param(
        "coupons_sent total_gross_sales",
        "campaign year",
        {},
        [(1, 2024, 3, 55), (1, 2025, 3, 45), (2, 2024, 1, 55), (2, 2025, 1, 45)],
        id="unrelated dimensions",
    ),
    pytest.param(
        "total_gross_sales",
        "",
        {"brand": ["Private", None]},
        [(88,)],
        id="null can be chosen",
    ),
    pytest.param(
        "total_baskets",
        "",
        {"year": "2025", "is_weekend": "false"},
        [(3,)],
        id="values as text",
    ),
    pytest.param(
        "rfm_score_display",
        "",
        {"household_key": 1},
        [("544",)],
        id="one household's scores",
    ),
]


@pytest.fixture(scope="module")
def selected_rows(star):
    def run_case(case_index):
        measures, group_by, filters, _ = SELECTIONS[case_index].values
        return sorted_rows(evaluate(star, measures.split(), group_by.split(), filters))

    return list(
        run_cases_concurrently(
            run_case, [(case_index,) for case_index in range(len(SELECTIONS))]
        ).values()
    )


@pytest.mark.parametrize(
    "number", range(len(SELECTIONS)), ids=[case.id for case in SELECTIONS]
)
def test_measures_with_filters_and_groupings(selected_rows, number):
    *_, expected = SELECTIONS[number].values
    assert selected_rows[number].result() == expected


def test_partial_month_yoy_compares_same_days(star):
    filters = {"date": col("date").between(date(2025, 2, 2), date(2025, 2, 28))}
    assert sorted_rows(evaluate(star, ["gross_sales_yoy"], where=filters)) == [(10,)]


def test_individual_and_combined_evaluation_match(spark, star):
    group_by = ["year", "rfm_segment", "department"]
    filters = {"brand": ["Private", None], "quarter": 1}
    combined_result = evaluate(star, list(MEASURES), group_by, filters).toArrow()
    individual_results = parallel_map(
        spark,
        lambda name: sorted_rows(evaluate(star, [name], group_by, filters)),
        MEASURES,
    )
    for name, rows in zip(MEASURES, individual_results):
        expected = {
            tuple(group): value
            for *group, value in sorted_rows(combined_result, *group_by, name)
        }
        actual = {
            tuple(group): value for *group, value in rows if tuple(group) in expected
        }
        assert actual and actual.items() <= expected.items(), name


@pytest.mark.parametrize(
    ("report", "by", "columns"),
    [
        (
            "gross_sales_yoy",
            ["store_id", "month_start"],
            {"gross_sales_yoy": "yoy_change", "selected_date_range": "date_range"},
        ),
        (
            "gross_sales_ltm",
            ["store_id", "date"],
            {"total_gross_sales": "gross_sales", "gross_sales_ltm": "ltm_sales"},
        ),
        (
            "at_risk_gross_sales",
            [],
            {
                "at_risk_households": "at_risk_households",
                "at_risk_gross_sales": "at_risk_sales",
            },
        ),
    ],
)
def test_measures_match_predefined_reports(spark, odd_folder, report, by, columns):
    measures_df = measures_any_selection(
        spark, odd_folder, [*columns, "no_data_flag"], by
    ).drop("no_data_flag")
    assert_results_equal(
        measures_df.withColumnsRenamed(columns),
        run_sql_definition(odd_folder, report).select([*by, *columns.values()]),
    )


def test_rejects_unknown_measure_or_filter_column(star):
    with pytest.raises(ValueError, match="net_margin"):
        evaluate(star, ["net_margin"])
    with pytest.raises(ValueError, match="aisle"):
        evaluate(star, ["total_baskets"], where={"aisle": 3})
