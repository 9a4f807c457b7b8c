"""Test approximate and statistical results against exact computations in pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.comparing import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    run_sql,
)
from tests.deliveries import write_raw_tables, make_line_item
from tests.side_by_side import run_queries
from tillwise.models.bootstrap import bootstrap_lift_interval
from tillwise.models.promo_effects import ConvergenceError, promo_adjusted_effects
from tillwise.operators.rfm import SCORES
from tillwise.operators.sales import BASKET_QUANTILES
from tillwise.plans import learning, sales, segments


@pytest.fixture(params=["odd_folder", "medium_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, odd_folder, medium_folder):
    queries = [
        learning.promo_adjusted_effects,
        learning.demographic_weights,
        sales.approx_active_households,
        sales.approx_basket_quantiles,
        segments.approx_fm_scores,
    ]
    cases = [
        (query, folder) for query in queries for folder in (odd_folder, medium_folder)
    ]
    return run_queries(
        spark, [*cases, (learning.bootstrap_lift_interval, medium_folder)]
    )


def quantile_bounds(values, probability, relative_error):
    """Return the lower and upper bounds of a quantile for the given relative rank error."""
    sorted_values, size = sorted(values), len(values)
    ranks = (
        math.floor((probability - relative_error) * size),
        math.ceil((probability + relative_error) * size) + 1,
    )
    return [float(sorted_values[min(max(rank, 1), size) - 1]) for rank in ranks]


def test_approx_active_households_are_close_to_exact_counts(result_of, folder):
    line_items = run_sql_definition(folder, "clean_transactions").to_pandas(
        date_as_object=False
    )
    days = pd.date_range(line_items.date.min(), line_items.date.max())
    estimates = (
        result_of(sales.approx_active_households, folder).sort_by("date").to_pandas()
    )
    assert set(estimates.store_id) == set(line_items.store_id)
    for store, store_sales in line_items.groupby("store_id"):
        daily_counts = pd.crosstab(store_sales.date, store_sales.household_key).reindex(
            days, fill_value=0
        )
        exact = (
            (daily_counts.rolling(31, min_periods=1).sum() > 0).sum(axis=1).to_numpy()
        )
        np.testing.assert_allclose(
            estimates[estimates.store_id == store].households, exact, rtol=0.03
        )


def test_basket_quantile_rank_error_is_within_one_percent(result_of, folder):
    baskets = (
        run_sql_definition(folder, "sales_lines")
        .to_pandas()
        .groupby(["month_start", "store_id", "basket_id"])
        .sales.sum()
    )
    groups = {
        key: values for key, values in baskets.groupby(["month_start", "store_id"])
    }
    groups |= {
        (month, None): values for month, values in baskets.groupby("month_start")
    }
    estimates = sorted_rows(result_of(sales.approx_basket_quantiles, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for month, store, _, *quantiles in estimates:
        for probability, estimate in zip(BASKET_QUANTILES.values(), quantiles):
            lower, upper = quantile_bounds(groups[month, store], probability, 0.01)
            assert lower <= estimate <= upper


def test_approx_score_boundaries_are_near_quartiles(result_of, folder):
    scored = result_of(segments.approx_fm_scores, folder)
    exact = run_sql_definition(folder, "rfm_metrics").drop_columns("recency_days")
    assert_results_equal(scored.drop_columns(["f_score", "m_score"]), exact)
    scored = scored.to_pandas().astype(float)
    for metric_col, score_col in (("frequency", "f_score"), ("monetary", "m_score")):
        for quartile in (1, 2, 3):
            lower, upper = quantile_bounds(scored[metric_col], quartile / 4, 0.005)
            max_below = scored[metric_col][scored[score_col] <= quartile].max()
            min_above = scored[metric_col][scored[score_col] > quartile].min()
            assert max_below < min_above and max_below <= upper and min_above > lower


def test_weights_match_household_level_raking(result_of, folder):
    population = (
        run_sql_definition(folder, "dim_rfm")
        .to_pandas()
        .set_index("household_key")
        .sort_index()
    )
    panel = population[
        population.index.isin(
            run_sql(folder, "FROM hh_demographic")["household_key"].to_pylist()
        )
    ]
    weights = pd.Series(1.0, panel.index)
    for _ in range(20):
        for score_col in SCORES:
            weights *= panel[score_col].map(
                population[score_col].value_counts()
                / weights.groupby(panel[score_col]).sum()
            )
    fitted = dict(
        sorted_rows(
            result_of(learning.demographic_weights, folder), "household_key", "weight"
        )
    )
    assert fitted == pytest.approx(weights.to_dict(), rel=1e-9)


def test_bootstrap_interval_matches_household_resampling(result_of, medium_folder):
    intervals = result_of(learning.bootstrap_lift_interval, medium_folder)
    lift_cols = ["campaign_type", "net_lift"]
    assert_results_equal(
        intervals.select(lift_cols),
        run_sql_definition(medium_folder, "did_lift_by_type").select(lift_cols),
    )

    members = (
        run_sql_definition(medium_folder, "member_sales")
        .to_pandas()
        .astype({"pre_sales": float, "post_sales": float})
    )
    for campaign_type, household_count, _, lower, upper in sorted_rows(intervals):
        type_members = members[members.campaign_type == campaign_type]
        household_indices, keys = pd.factorize(type_members.household_key, sort=True)
        draws = np.random.default_rng(0).multinomial(
            len(keys), np.full(len(keys), 1 / len(keys)), 10_000
        )[:, household_indices]
        growth = {}
        for cohort in ("Treatment", "Control"):
            pre, post = (
                draws @ (type_members[column] * (type_members.cohort == cohort))
                for column in ("pre_sales", "post_sales")
            )
            growth[cohort] = np.divide(
                post - pre, pre, out=np.zeros_like(pre), where=pre != 0
            )
        bounds = np.percentile(
            growth["Treatment"] - growth["Control"], [0.5, 6, 94, 99.5]
        )
        assert household_count == len(keys)
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_bootstrap_interval_on_large_heavy_tailed_sample(spark):
    rng, size = np.random.default_rng(0), 20_000
    pre, post = rng.lognormal(3, 1.5, (2, size)).round(2)
    treated = np.arange(size) % 10 == 0
    cohort = np.where(treated, "Treatment", "Control")
    members = pd.DataFrame(
        {
            "household_key": range(size),
            "cohort": cohort,
            "pre_sales": pre,
            "post_sales": post,
        }
    )
    campaigns = spark.createDataFrame([("Mass",)], "campaign_type_label string")
    interval = bootstrap_lift_interval(
        spark.createDataFrame(members.assign(campaign_type="Mass")), campaigns
    ).first()

    sales = np.array([pre * treated, post * treated, pre * ~treated, post * ~treated])
    sums = np.array(
        [
            sales @ np.bincount(rng.integers(size, size=size), minlength=size)
            for _ in range(4000)
        ]
    ).T
    bounds = np.percentile(sums[1] / sums[0] - sums[3] / sums[2], [1, 5, 95, 99])
    assert interval.households == size
    assert (
        bounds[0] <= interval.lower_bound <= bounds[1]
        and bounds[2] <= interval.upper_bound <= bounds[3]
    )


def test_bootstrap_interval_is_null_for_campaign_type_without_members(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path,
        campaign_desc=[(1, "TypeA", 5, 9), (2, "TypeB", 5, 9)],
        campaign_table=[(1, 2)],
    )
    assert sorted_rows(learning.bootstrap_lift_interval(spark, folder)) == [
        ("Personalized", 0, 0, None, None),
        ("Targeted", 1, 0, 0, 0),
    ]


def test_adjusted_promotion_effects_match_dense_least_squares_fit(result_of, folder):
    line_items = (
        run_sql_definition(folder, "tracked_lines")
        .to_pandas()
        .eval("cell = display + mailer", engine="python")
    )
    design_matrix = pd.get_dummies(
        line_items[["product_id", "store_id", "week_no", "cell"]].astype(str),
        dtype=float,
    )
    effects = pd.Series(
        np.linalg.lstsq(design_matrix, line_items.quantity, rcond=1e-10)[0],
        design_matrix.columns,
    )
    expected = {
        cell: effects[f"cell_{cell}"] - effects["cell_00"]
        for cell in line_items.cell.unique()
    }

    fitted = sorted_rows(result_of(learning.promo_adjusted_effects, folder))
    assert {
        display + mailer: extra_units for display, mailer, _, extra_units in fitted
    } == pytest.approx(expected, abs=1e-9)
    assert {
        display + mailer: count for display, mailer, count, _ in fitted
    } == line_items.cell.value_counts().to_dict()


def test_fit_recovers_known_promotion_effects_across_many_stores_or_raises_convergence_error(
    spark,
):
    product, store, week = (
        np.random.default_rng(0).integers([300, 2500, 50], size=(60_000, 3)).T
    )
    display = (product + store // 500 + week // 10) % 3 * (product > 100)
    columns = {
        "product_id": product,
        "store_id": store,
        "week_no": week,
        "display": display.astype(str),
        "mailer": "0",
    }
    units = product // 30 + store % 7 + week % 5 + display**2
    tracked_sales = spark.createDataFrame(
        pd.DataFrame({**columns, "lines": 1, "units": units})
    )
    fitted = dict(
        sorted_rows(promo_adjusted_effects(tracked_sales), "display", "extra_units")
    )
    assert fitted == pytest.approx({"0": 0, "1": 1, "2": 4}, abs=1e-9)
    with pytest.raises(ConvergenceError):
        promo_adjusted_effects(tracked_sales, most_passes=1)


def test_promotion_effects_are_null_without_unpromoted_baseline(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path, transaction_data=[make_line_item()], causal_data=[(1, 1, 1, "1", "0")]
    )
    assert sorted_rows(learning.promo_adjusted_effects(spark, folder)) == [
        ("1", "0", 1, None)
    ]
