"""Test report edge cases on small datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import sorted_rows
from tests.deliveries import day_to_date, day_of, write_raw_tables, make_line_item
from tests.side_by_side import run_cases_concurrently
from tillwise.commands import COMMANDS

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
NO_DATA = "No data for selected filters"

CATALOGUE = [
    (1, 1, "DELI", "Private", "HAM"),
    (2, 1, "DELI", "private", ""),
    (3, 1, None, "Private", " "),
]


def trips(household: int, *days: int, sales: float = 1) -> list[dict]:
    return [make_line_item(household, day, sales) for day in days]


def make_redemption(household: int, day: int, campaign: int, coupon: int = 9) -> tuple:
    return household, day, coupon, campaign


# Eight households with frequency ranks 8, 7, 5, 1, 6, 4, 3 and 2, and recencies on the score boundaries.
ALL_SEGMENTS = [
    *trips(1, *range(193, 201)),
    *trips(2, *range(186, 193)),
    *trips(3, *range(182, 187)),
    *trips(4, 193),
    *trips(5, *range(180, 186)),
    *trips(6, *range(166, 170)),
    *trips(7, *range(138, 141)),
    *trips(8, 100, 139),
]

# Only household 1 redeems during the campaign. Includes sales 15, 16 and 31 days from the campaign's start or end.
ONE_CAMPAIGN = {
    "campaign_desc": [(1, "TypeC", 100, 110)],
    "campaign_table": [(1, 1), (2, 1)],
    "coupon_redempt": [
        make_redemption(1, 100, 1, 7),
        make_redemption(1, 110, 1, 8),
        make_redemption(2, 111, 1, 8),
    ],
    "transaction_data": [
        *[
            make_line_item(1, 69, 20),
            make_line_item(1, 84, 10),
            make_line_item(1, 85, 10),
            make_line_item(1, 100, 99),
            make_line_item(1, 125, 30),
            make_line_item(1, 126, 10),
        ],
        *[
            make_line_item(2, 99, 10),
            make_line_item(2, 111, 15),
            make_line_item(2, 141, 5),
        ],
    ],
}

CASES = {
    "campaign_overlap": (
        {
            "campaign_desc": [
                (1, "TypeA", 100, 110),
                (2, "TypeA", 140, 150),
                (3, "TypeA", 181, 190),
            ],
            "campaign_table": [(1, 1), (1, 2), (2, 1), (2, 3), (3, 2), (3, 3)],
            "coupon_redempt": [make_redemption(1, 140, 2)],
        },
        [
            (1, "Control", 2, 1, 1, 0.5),
            (2, "Control", 1, 0, 0, 0),
            (2, "Treatment", 1, 1, 0, 1),
            (3, "Control", 2, 0, 0, 0),
        ],
    ),
    "coupon_purchase_match": (
        {
            "coupon": [(7, 1, 1), (7, 1, 1), (7, 2, 1), (8, None, 1)],
            "coupon_redempt": [
                make_redemption(1, *args)
                for args in [(5, 1, 7), (5, 1, 7), (5, 1, 8), (5, 2, 7), (6, 1, 7)]
            ],
            "transaction_data": [
                *[make_line_item(1, 5, 2)] * 2,
                make_line_item(1, 5, None, product_id=2),
                make_line_item(1, 5, 9, product_id=3),
            ],
        },
        [
            (1, day_to_date(5), 1, 7, 3, 4, "matched"),
            (1, day_to_date(5), 1, 8, 0, 0, "no_purchase"),
            (1, day_to_date(5), 2, 7, 0, 0, "unknown_coupon"),
            (1, day_to_date(6), 1, 7, 0, 0, "no_purchase"),
        ],
    ),
    "coupon_subsidy": (
        {
            "campaign_desc": [(1, "TypeA", 100, 110), (2, "TypeA", 100, 110)],
            "coupon": [(9, 1, 1), (8, 1, 1)],
            "coupon_redempt": [
                make_redemption(1, 105, 1),
                make_redemption(1, 105, 1, 8),
                make_redemption(2, 120, 1),
                make_redemption(3, 99, 1),
            ],
            "transaction_data": [
                *[
                    make_line_item(1, 70),
                    make_line_item(1, 105, coupon_disc=-1),
                    make_line_item(1, 105, coupon_disc=None),
                ],
                *[
                    make_line_item(2, 69),
                    make_line_item(2, 100),
                    make_line_item(2, 120, coupon_disc=-5),
                    make_line_item(3, 99, coupon_disc=2),
                ],
            ],
        },
        [(1, 4, 2, 4, 1, 0.25), (2, 0, 0, 0, 0, 0)],
    ),
    "campaign_winback": (
        {
            "campaign_desc": [(1, "TypeA", 100, 110)],
            "campaign_table": [(1, 1), (1, 1), (2, 1), (3, 2), (5, 1)],
            "transaction_data": [
                *trips(1, 92, 100, 110, sales=2),
                *trips(2, 99, 111),
                *trips(3, 91),
                make_line_item(5, 100),
            ],
        },
        [(1, 4, False, 1, 0, 0, 0), (1, 5, True, 2, 1, 4, 0.5)],
    ),
    "campaign_weekly_trends": (
        {
            "campaign_desc": [(1, "TypeA", 100, 110)],
            "campaign_table": [(1, 1), (2, 1)],
            "transaction_data": [
                *trips(1, 43, 44, 99, 100, 106, 183, 184, sales=3),
                make_line_item(2, 100, None),
            ],
        },
        [
            (
                1,
                "Control",
                week,
                2,
                *(
                    (2, 6, 3)
                    if week == 0
                    else (1, 3, 1.5) if week in (-8, -1, 11) else (0, 0, 0)
                ),
            )
            for week in range(-8, 12)
        ],
    ),
    "campaign_redemption_rates": (
        {
            "campaign_desc": [(1, "TypeC", 1, 9), (2, "TypeC", 1, 9), (3, "?", 1, 9)],
            "campaign_table": [(1, 1), (1, 1), (2, 3), (1, 77)],
            "coupon_redempt": [
                *[make_redemption(5, 50, 1)] * 2,
                make_redemption(1, 5, 2),
                make_redemption(1, 701, 2),
                make_redemption(1, 5, 77),
            ],
        },
        [
            ("Mass", 1, 1, 1, 2, 1, 2),
            ("Mass", 2, 1, 0, 1, 1, 0),
            ("Mass", None, 2, 1, 3, 1, 3),
            ("Other", 3, 1, 1, 0, 0, 0),
            ("Other", None, 1, 1, 0, 0, 0),
            (None, None, 3, 2, 3, 1, 1.5),
        ],
    ),
    "campaign_efficiency": (ONE_CAMPAIGN, [(1, "Mass", 2, 0.5, 10, 5)]),
    "attribution_window_sensitivity": (
        ONE_CAMPAIGN,
        [
            ("Mass", 15, 2, 0.5, 1.5),
            ("Mass", 30, 1, 0.5, 0.5),
            ("Mass", 60, 0, 1, -1),
            ("Mass", 90, 0, 1, -1),
        ],
    ),
    "at_risk_drillthrough": (
        {
            "transaction_data": [
                make_line_item(1, 100),
                make_line_item(2, 86),
                *trips(3, 1, 85, 85),
                make_line_item(4, 70),
                make_line_item(5, 69),
            ]
        },
        [
            (
                household,
                household * 10_000 + day,
                day,
                1,
                1,
                1,
                0,
                0,
                0,
                1200,
                1,
                week,
                day_to_date(day),
                0,
                day_to_date(last_purchase_day),
                100 - last_purchase_day,
            )
            for household, day, week, last_purchase_day in [
                (3, 1, 1, 85),
                (3, 85, 13, 85),
                (3, 85, 13, 85),
                (4, 70, 10, 70),
            ]
        ],
    ),
    "at_risk_store_lists": (
        {
            "transaction_data": [
                *trips(1, 700, 711),
                make_line_item(2, 680, store_id=2),
                *trips(2, 346, 347, 347, sales=4),
            ]
        },
        [
            (1, 2, 20, day_to_date(347), 3, 2, 12, 8),
            (2, 2, 20, day_to_date(680), 1, 1, 1, 1),
        ],
    ),
    "segment_scorecard": (
        {"transaction_data": ALL_SEGMENTS},
        [
            ("At Risk (Intervention)", "At-Risk", 1, 15, 6, 6, 6, 6 / 36, "333"),
            ("Champions", "Active", 1, 0, 8, 8, 8, 8 / 36, "544"),
            ("Hibernating", "Churned", 2, 45.5, 3.5, 3.5, 7, 7 / 36, "222"),
            ("Lost", "Churned", 1, 61, 2, 2, 2, 2 / 36, "111"),
            ("Loyalists", "Active", 2, 11, 6, 6, 12, 12 / 36, "4"),
            ("Potential Loyal", "Active", 1, 7, 1, 1, 1, 1 / 36, "511"),
        ],
    ),
    "segment_migration": (
        {
            "transaction_data": [
                *trips(1, 109, 110),
                *trips(2, 95, 198, 200),
                make_line_item(3, 111, 7),
            ]
        },
        [
            ("At Risk (Intervention)", "Champions", 1, 3),
            ("Champions", "Lost", 1, 2),
            ("New", "Lost", 1, 7),
        ],
    ),
    "household_cadence": (
        {
            "transaction_data": [
                *trips(1, 1, 3, 3, 9),
                *trips(2, 1, 9),
                make_line_item(3, 17),
            ]
        },
        [(1, 2, 3, 4, 5, 8, 8, False), (2, 1, 8, 8, 8, 8, 8, False)],
    ),
    "lifecycle_kpis": (
        {
            "hh_demographic": [
                (1, "65+", None, "low"),
                (2, "65+", None, None),
                (9, "19-24"),
            ],
            "transaction_data": [
                make_line_item(1, 700),
                make_line_item(2, 670),
                make_line_item(3, 669),
                make_line_item(4, -299),
            ],
        },
        [
            ("65+", "Unknown", 1, 0, 1, 0, 0),
            ("65+", "low", 1, 1, 0, 0, 0),
            ("65+", None, 2, 1, 1, 0, 0),
            ("Unknown", "Unknown", 2, 0, 0, 1, 0.5),
            ("Unknown", None, 2, 0, 0, 1, 0.5),
            (None, "Unknown", 3, 0, 1, 1, 1 / 3),
            (None, "low", 1, 1, 0, 0, 0),
            (None, None, 4, 1, 1, 1, 0.25),
        ],
    ),
    "department_lifecycle_stage": (
        {
            "product": CATALOGUE,
            "transaction_data": [
                make_line_item(1, 697),
                make_line_item(1, 696, product_id=3),
                make_line_item(2, 680, product_id=404),
                make_line_item(2, 711),
            ],
        },
        [
            (1, "DELI", day_to_date(697), 14, "Active"),
            (1, "UNKNOWN", day_to_date(696), 15, "At-Risk"),
            (2, "UNKNOWN", day_to_date(680), 31, "Churned"),
        ],
    ),
    "status_transitions": (
        {
            "transaction_data": [
                *trips(1, 17, 46, sales=2),
                make_line_item(2, 30, 3),
                make_line_item(3, 29, 4),
                make_line_item(4, 16, 5),
                make_line_item(5, 45),
            ]
        },
        [
            (FEB, "Active", "Active", 1, 1 / 3, 2),
            (FEB, "Active", "At-Risk", 1, 1 / 3, 3),
            (FEB, "Active", "Churned", 1, 1 / 3, 4),
            (FEB, "At-Risk", "Churned", 1, 1, 5),
            (FEB, "New/Unknown", "At-Risk", 1, 1, 0),
        ],
    ),
    "spend_decline_alerts": (
        {
            "transaction_data": [
                *(make_line_item(household, 1, 10) for household in (1, 2, 3, 4)),
                *[
                    make_line_item(1, 121, 5),
                    make_line_item(2, 121, 5.01),
                    make_line_item(3, 91, 1),
                    make_line_item(4, 90, 1),
                    make_line_item(5, 121, 0),
                ],
            ]
        },
        [(1, APR, "Active", 5, 10, 0.5), (3, APR, "At-Risk", 1, 10, 0.9)],
    ),
    "cohort_retention": (
        {
            "transaction_data": [
                make_line_item(1, 31, 2),
                make_line_item(2, 1, 3),
                make_line_item(2, 61, None),
                make_line_item(3, 61, 4),
            ]
        },
        [
            (JAN, 0, 2, 2, 1, 5),
            (JAN, 1, 2, 0, 0, 0),
            (JAN, 2, 2, 1, 0.5, 0),
            (MAR, 0, 1, 1, 1, 4),
        ],
    ),
    "star_slice": (
        {
            "product": CATALOGUE,
            "hh_demographic": [(1, "65+")],
            "transaction_data": [
                *trips(1, *map(day_of, ["2024-12-29", "2025-01-03"])),
                *trips(
                    1, *map(day_of, ["2025-01-04", "2025-01-04", "2025-02-09"]), sales=2
                ),
                *(
                    make_line_item(2, day_of("2025-01-05"), None, product_id=product)
                    for product in (2, 3, 404)
                ),
                *[
                    make_line_item(2, day_of("2025-01-10")),
                    *trips(3, day_of("2025-01-05"), day_of("2025-01-09")),
                ],
            ],
        },
        [
            ("DELI", "65+", "Champions", 3, 6, 2, 1),
            ("UNKNOWN", "Unknown", "At Risk (Intervention)", 1, 0, 1, 1),
        ],
    ),
    "department_sales_share": (
        {
            "product": CATALOGUE,
            "transaction_data": [
                *(
                    make_line_item(1, 31, sales, product_id=product)
                    for product, sales in [(1, 1), (2, 3), (3, 2), (404, 2)]
                ),
                *[make_line_item(1, 32, 5), make_line_item(1, 32, -5, product_id=2)],
            ],
        },
        [
            (JAN, "DELI", 4, 0.5, 1, 0.25),
            (JAN, "UNKNOWN", 4, 0.5, 2, 0.5),
            (FEB, "DELI", 0, 0, 5, 0),
        ],
    ),
    "no_sales_flags": (
        {
            "product": CATALOGUE[:2],
            "transaction_data": [
                *[
                    make_line_item(sales=2),
                    make_line_item(sales=-2),
                    make_line_item(sales=None, product_id=2),
                    make_line_item(product_id=404),
                    make_line_item(day=701),
                ]
            ],
        },
        [
            (1, 2024, 0, None),
            (1, 2025, None, NO_DATA),
            (2, 2024, None, NO_DATA),
            (2, 2025, None, NO_DATA),
        ],
    ),
    "orphan_check": (
        {
            "product": CATALOGUE,
            "campaign_desc": [(1, "TypeA", 1, 9)],
            "campaign_table": [(1, 1), (9, 77), (9, 77)],
            "coupon_redempt": [
                make_redemption(2, 1, 1),
                *[make_redemption(9, 1, 1)] * 2,
                make_redemption(8, 701, 77),
            ],
            "transaction_data": [
                make_line_item(),
                *[make_line_item(product_id=404)] * 2,
                make_line_item(2, quantity=999, product_id=405),
            ],
        },
        [
            ("fact_campaign_enrollment", "campaign", 2, 1, 1),
            ("fact_campaign_enrollment", "household_key", 2, 1, 1),
            ("fact_redemptions", "campaign", 3, 0, 0),
            ("fact_redemptions", "household_key", 3, 2, 1),
            ("fact_transactions", "household_key", 3, 0, 0),
            ("fact_transactions", "product_id", 3, 2, 1),
        ],
    ),
    "constraint_audit": (
        {
            "product": CATALOGUE,
            "campaign_desc": [(1, "TypeA", 1, 9), (2, "?", 1, 9)],
            "coupon_redempt": [make_redemption(1, 1, 1), make_redemption(1, 1, 2)],
            "transaction_data": [
                make_line_item(),
                make_line_item(),
                make_line_item(sales=None, quantity=None),
                make_line_item(2, 3, coupon_match_disc=None),
            ],
        },
        [
            ("dim_calendar", 3, 0, 0, 0),
            ("dim_campaign", 2, 0, 0, 1),
            ("dim_household", 2, 0, 0, 0),
            ("dim_product", 3, 0, 0, 2),
            ("fact_redemptions", 2, 1, 1, 0),
            ("fact_transactions", 4, 1, 2, 1),
        ],
    ),
    "basket_value_distortion": (
        {
            "transaction_data": [
                *[
                    make_line_item(1, 1, 4),
                    make_line_item(1, 1, 20, quantity=151),
                    make_line_item(2, 31, 6, retail_disc=1),
                ],
                *[make_line_item(1, 32, 9, quantity=151), make_line_item(1, 701)],
            ]
        },
        [(JAN, 30, 2, 4, 1, 15, 4, 2.75), (FEB, 9, 1, 0, 0, 9, 0, 0)],
    ),
    "build_dim_promotion": (
        {
            "causal_data": [
                *[
                    (1, 1, 1, "10", "a"),
                    (1, 1, 1, "9", "Z"),
                    (2, 1, 1, "\uffff", ""),
                    (2, 1, 1, "😀", ""),
                ],
                *[(2, 1, 1, None, "z"), (3, 1, 1, "0", None)],
            ]
        },
        [(1, 1, 1, "9", "a"), (2, 1, 1, "😀", "")],
    ),
    "fact_csv_reload": (
        {
            "transaction_data": [
                *(
                    make_line_item(1, 1, 0.1, basket_id=2**62 + offset)
                    for offset in (0, 1, 1)
                ),
                make_line_item(2, 1, None),
            ]
        },
        [(JAN, 4, 2, 3, 1, Decimal("0.30"))],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    raw_dirs = {
        name: write_raw_tables(tmp_path_factory.mktemp(name), **rows_by_table)
        for name, (rows_by_table, _) in CASES.items()
    }
    return run_cases_concurrently(
        lambda name: sorted_rows(COMMANDS[name](spark, raw_dirs[name])),
        [(name,) for name in CASES],
    )


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    rows = results[name,].result()
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert approx_rows == CASES[name][1]
