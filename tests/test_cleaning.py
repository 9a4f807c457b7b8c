"""Boundary tests for the cleaning rules."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import sorted_rows
from tests.deliveries import make_df, make_line_item
from tillwise.config import Rules
from tillwise.operators import cleaning, dimensions
from tillwise.sources.tables import CAMPAIGN_DESC, PRODUCT, TRANSACTION_DATA

COMMODITIES = {
    1: "SOUP",
    2: "FUEL",
    3: "Gasoline-Reg",
    4: "BIOFUELS",
    5: None,
    6: "GAſOLINE",
    7: "A.B",
}

CLEANING_CASES = [
    ({"product_id": 2}, "fuel"),
    ({"product_id": 3}, "fuel"),
    ({"product_id": 4, "quantity": 9000}, "fuel"),
    ({"product_id": 5}, None),
    ({"product_id": 6}, None),
    ({"product_id": 404}, None),
    ({"sales": 0.04}, "points"),
    ({"sales": 1, "quantity": -1}, "points"),
    ({"sales": 0.29, "quantity": 6}, "points"),
    ({"sales": 0.34, "quantity": 7}, "points"),
    ({"sales": 5, "quantity": 2**31 - 1}, "points"),
    ({"sales": 0.05}, None),
    ({"sales": 0.15, "quantity": 3}, None),
    ({"sales": 0.35, "quantity": 7}, None),
    ({"sales": 1, "quantity": 0}, None),
    ({"sales": 0, "quantity": 5}, None),
    ({"sales": -1, "quantity": -1}, None),
    ({"sales": 0.01, "quantity": None}, None),
    ({"sales": None, "quantity": -1}, None),
    ({"sales": 99, "quantity": 150}, None),
    ({"sales": 99, "quantity": 151, "retail_disc": 1}, "over_cap"),
    ({"retail_disc": 0.01, "day": 701}, "discount"),
    ({"retail_disc": None}, "discount"),
    ({"coupon_disc": 0.5}, None),
    ({"day": 700}, None),
    ({"day": 701}, "after_cutoff"),
]


@pytest.fixture(scope="module")
def product(spark):
    return make_df(
        spark,
        PRODUCT,
        [
            {"product_id": product_id, "commodity_desc": description}
            for product_id, description in COMMODITIES.items()
        ],
    )


def make_transactions_df(spark, row_overrides):
    return make_df(
        spark,
        TRANSACTION_DATA,
        [
            make_line_item(basket_id=index, **overrides)
            for index, overrides in enumerate(row_overrides)
        ],
    )


def test_reject_reason_is_first_failed_rule(spark, product):
    labelled_df = cleaning.label_rejects(
        make_transactions_df(spark, [overrides for overrides, _ in CLEANING_CASES]),
        product,
    )
    assert sorted_rows(labelled_df, "basket_id", "reject_reason") == list(
        enumerate(reason for _, reason in CLEANING_CASES)
    )


def test_cleaning_keeps_only_rows_without_reject_reason(spark, product):
    valid_df = cleaning.clean_transactions(
        make_transactions_df(spark, [overrides for overrides, _ in CLEANING_CASES]),
        product,
    )
    assert sorted_rows(valid_df, "basket_id") == [
        (index,) for index, (_, reason) in enumerate(CLEANING_CASES) if reason is None
    ]


def test_custom_rules_override_all_defaults(spark, product):
    rules = Rules(
        date(2020, 2, 28),
        date(2020, 3, 1),
        ("a.b", "S.UP"),
        Decimal("0.50"),
        quantity_cap=2,
    )
    invalid_rows = [
        {"day": 4},
        {"product_id": 7},
        {"sales": 0.49},
        {"sales": 9, "quantity": 3},
    ]
    valid_df = cleaning.clean_transactions(
        make_transactions_df(spark, [{"day": 3, "product_id": 2}, *invalid_rows]),
        product,
        rules,
    )
    assert sorted_rows(valid_df, "basket_id", "date") == [(0, date(2020, 3, 1))]


def test_extra_columns_pass_through(spark, product):
    transactions_df = make_transactions_df(spark, [{}]).selectExpr(
        "*", "'till 4' AS note"
    )
    assert cleaning.clean_transactions(transactions_df, product).columns == [
        *transactions_df.columns,
        "date",
        "total_discount_abs",
    ]


def test_total_discount_nets_retail_and_coupon_discounts(spark):
    transactions_df = make_transactions_df(
        spark,
        [
            {"retail_disc": -1, "coupon_disc": 0.25, "coupon_match_disc": -9},
            {"coupon_disc": None},
        ],
    )
    assert sorted_rows(
        cleaning.total_discount(transactions_df), "total_discount_abs"
    ) == [(Decimal("0.75"),), (None,)]


def test_parses_only_valid_transaction_times(spark):
    parsed_df = cleaning.parse_trans_time(
        make_transactions_df(
            spark, [{"trans_time": time} for time in (-1, 5, 1260, 1631, 2400)]
        )
    )
    assert sorted_rows(
        parsed_df, "trans_time", "trans_hour", "trans_minute", "time_label"
    ) == [
        (-1, None, None, None),
        (5, 0, 5, "00:05"),
        (1260, None, None, None),
        (1631, 16, 31, "16:31"),
        (2400, None, None, None),
    ]


def test_calendar_uses_iso_weeks_but_calendar_years(spark):
    calendar_df = dimensions.dim_calendar(
        make_transactions_df(spark, [{"day": 364}, {"day": 365}])
    )
    assert sorted_rows(
        calendar_df,
        "date",
        "day_of_week",
        "week_of_year",
        "year",
        "quarter_name",
        "is_weekend",
    ) == [
        (date(2024, 12, 29), 7, 52, 2024, "Q4", True),
        (date(2024, 12, 30), 1, 1, 2024, "Q4", False),
    ]


def test_campaign_of_unknown_type_has_no_label(spark):
    campaigns_df = dimensions.dim_campaign(
        make_df(spark, CAMPAIGN_DESC, [(1, "TypeD", 10, 40), (2, "TypeC", 1, 1)])
    )
    assert sorted_rows(
        campaigns_df, "campaign", "campaign_type_label", "duration_days"
    ) == [(1, None, 30), (2, "Mass", 0)]
