"""Tests for time windows, basket counts and product affinity."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import sorted_rows
from tests.deliveries import day_of, write_raw_tables, make_sales_fact, make_line_item
from tillwise.operators.affinity import product_affinity
from tillwise.plans import sales


@pytest.mark.parametrize(
    ("last_day", "prior_sales"), [("2025-02-28", 7), ("2025-02-27", 1)]
)
def test_yoy_includes_leap_day_only_for_full_february(
    spark, tmp_path, last_day, prior_sales
):
    purchases = {"2024-02-27": 1, "2024-02-28": 2, "2024-02-29": 4, last_day: 10}
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            make_line_item(1, day_of(day), spend) for day, spend in purchases.items()
        ],
    )
    february_df = sales.gross_sales_yoy(spark, raw_dir).filter(
        "month_start = '2025-02-01'"
    )
    assert sorted_rows(february_df, "date_range", "prior_sales") == [
        (f"Feb 1, 2025 - Feb {last_day[-2:]}, 2025", prior_sales)
    ]


def test_ltm_window_spans_365_days(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            make_line_item(1, 1, 1),
            make_line_item(1, 2, 2),
            make_line_item(1, 366, 4),
        ],
    )
    assert [
        total
        for _, total in sorted_rows(
            sales.gross_sales_ltm(spark, raw_dir), "date", "ltm_sales"
        )
    ][-2:] == [3, 6]


def test_cube_counts_basket_once_across_months_stores_and_departments(spark, tmp_path):
    dimension_keys = [(31, 1, 1), (32, 1, 1), (32, 2, 1), (32, 2, 2)]
    raw_dir = write_raw_tables(
        tmp_path,
        product=[(1, 1, "A"), (2, 1, "B")],
        transaction_data=[
            make_line_item(
                day=day, store_id=store_id, product_id=product_id, basket_id=7
            )
            for day, store_id, product_id in dimension_keys
        ],
    )
    cube = sorted_rows(sales.sales_kpi_cube(spark, raw_dir), "baskets", "transactions")
    assert {basket_count for basket_count, _ in cube} == {1}
    assert (len(cube), cube[-1]) == (20, (1, 4))


@pytest.mark.parametrize(("support", "wide_baskets"), [(2, 6), (5, 3), (70, 80)])
def test_affinity_is_exact_regardless_of_wide_basket_count(
    spark, support, wide_baskets
):
    rng = random.Random(support)
    sizes = [rng.randint(1, 4) for _ in range(200)] + [
        rng.randint(13, 15) for _ in range(wide_baskets)
    ]
    baskets = [sorted(rng.sample(range(15), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    line_items = [
        make_line_item(basket_id=basket_id, product_id=product_id)
        for basket_id, basket in enumerate(baskets)
        for product_id in basket
    ]

    pairs_df = product_affinity(
        make_sales_fact(spark, line_items + line_items[:50]),
        min_baskets=support,
        strip_width=4,
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= support
    )
    assert (
        expected
        and sorted_rows(pairs_df, "product_a", "product_b", "pair_baskets") == expected
    )
