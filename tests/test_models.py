"""Tests for the ML models: holdout accuracy, data leakage and behavior with insufficient training data."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.comparing import (
    assert_results_equal,
    run_sql_definition,
    sorted_rows,
    run_sql,
)
from tests.deliveries import write_raw_tables, make_line_item, make_edge_case_rows
from tests.side_by_side import run_queries
from tillwise.frames.concurrency import parallel_map, run_concurrently
from tillwise.models import forecasts, response
from tillwise.plans import learning
from tillwise.star import StarSchema


@pytest.fixture(scope="module")
def result_of(spark, odd_folder, medium_folder, large_folder):
    holdout_queries = [
        learning.churn_prediction,
        learning.spend_forecast,
        learning.redemption_propensity,
        learning.demographic_imputation,
    ]
    recommendation_cases = [
        (learning.product_recommendations, raw_dir)
        for raw_dir in (large_folder, medium_folder, odd_folder)
    ]
    clustering_case = (learning.household_clusters, medium_folder)
    return run_queries(
        spark,
        [
            *((query, large_folder) for query in holdout_queries),
            *recommendation_cases,
            clustering_case,
        ],
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_beats_baseline(
    labels: pd.Series, probabilities: pd.Series, baseline_scores: pd.Series
) -> None:
    assert probabilities.between(0, 1).all()
    assert roc_auc(labels, probabilities) > roc_auc(labels, baseline_scores)
    assert ((labels - probabilities) ** 2).mean() < labels.var(ddof=0)


def assert_no_worse_than_baseline(
    labels: pd.Series, probabilities: pd.Series, baseline_scores: pd.Series
) -> None:
    assert roc_auc(labels, probabilities) >= roc_auc(labels, baseline_scores) > 0.55
    assert ((labels - probabilities) ** 2).mean() < labels.var(ddof=0)


def count_prior_redemptions(raw_dir: str) -> pd.DataFrame:
    return run_sql(
        raw_dir,
        """SELECT c.campaign, household_key, count(*) AS coupons
        FROM campaign_desc c JOIN coupon_redempt ON day_no < start_day GROUP BY ALL""",
    ).to_pandas()


def run_on_original_and_modified(spark, tmp_path, query, raw_tables, **overrides):
    """Return the results of `query` on `raw_tables` and on a copy with tables replaced by `overrides`."""
    raw_dirs = [
        write_raw_tables(tmp_path / "original", **raw_tables),
        write_raw_tables(tmp_path / "changed", **{**raw_tables, **overrides}),
    ]
    return parallel_map(
        spark, lambda raw_dir: query(spark, raw_dir).toArrow(), raw_dirs
    )


def test_churn_model_beats_recency_baseline(result_of, large_folder):
    result = (
        result_of(learning.churn_prediction, large_folder)
        .to_pandas()
        .set_index("household_key")
        .sort_index()
    )
    assert_beats_baseline(result.churned, result.churn_probability, result.recency_days)

    purchases = (
        run_sql_definition(large_folder, "clean_transactions")
        .select(["household_key", "day_no"])
        .to_pandas()
    )
    origin = purchases.day_no.max() - 31
    recency = (
        origin
        - purchases[purchases.day_no <= origin].groupby("household_key").day_no.max()
    )
    assert result.recency_days.to_dict() == recency[recency <= 30].to_dict()
    assert (
        result.churned
        == ~result.index.isin(purchases[purchases.day_no > origin].household_key)
    ).all()


def test_spend_forecast_beats_previous_quarter_baseline(result_of, large_folder):
    result = result_of(learning.spend_forecast, large_folder).to_pandas().astype(float)
    assert (result.predicted_sales >= 0).all()
    model_mae, baseline_mae = (
        result[["predicted_sales", "previous_sales"]]
        .sub(result.actual_sales, axis=0)
        .abs()
        .mean()
    )
    assert model_mae < 0.95 * baseline_mae


def test_spend_windows_split_at_forecast_origin(spark, tmp_path):
    line_items = [
        *(
            make_line_item(1, day, 2**i)
            for i, day in enumerate((520, 521, 610, 611, 700))
        ),
        make_line_item(2, 611),
    ]
    result = learning.spend_forecast(
        spark, write_raw_tables(tmp_path, transaction_data=line_items)
    )
    assert sorted_rows(result, "household_key", "previous_sales", "actual_sales") == [
        (1, 6, 24)
    ]


def test_propensity_beats_prior_redemptions_baseline(result_of, large_folder):
    result = result_of(learning.redemption_propensity, large_folder).to_pandas()
    result = result.merge(count_prior_redemptions(large_folder), how="left")
    assert_beats_baseline(result.redeemed, result.propensity, result.coupons.fillna(0))

    cohorts, campaigns = (
        run_sql_definition(large_folder, name).to_pandas()
        for name in ("campaign_cohorts", "dim_campaign")
    )
    enrollments = cohorts.merge(campaigns).query("enrolled and start_day > 547")
    expected = (
        enrollments.set_index(["campaign", "household_key"]).cohort == "Treatment"
    )
    assert (
        result.set_index(["campaign", "household_key"]).redeemed.to_dict()
        == expected.to_dict()
    )


@pytest.mark.parametrize(
    ("query", "origin", "columns"),
    [
        (learning.churn_prediction, 669, ["household_key", "churn_probability"]),
        (learning.spend_forecast, 610, ["household_key", "predicted_sales"]),
        (
            learning.redemption_propensity,
            599,
            ["campaign", "household_key", "propensity"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, query, origin, columns
):
    raw_tables = make_edge_case_rows()
    raw_tables["transaction_data"].append(make_line_item(1, 700))
    raw_tables["campaign_desc"] = [
        campaign for campaign in raw_tables["campaign_desc"] if campaign[2] <= 600
    ]
    future_line_items = [
        make_line_item(household, day, 77)
        for household in range(1, 20)
        for day in (origin + 1, 700)
    ]
    original, modified = run_on_original_and_modified(
        spark,
        tmp_path,
        query,
        raw_tables,
        transaction_data=[
            row for row in raw_tables["transaction_data"] if row["day_no"] <= origin
        ]
        + future_line_items,
        coupon_redempt=[
            redemption
            for redemption in raw_tables["coupon_redempt"]
            if redemption[1] <= origin
        ],
    )
    assert len(set(original[columns[-1]].to_pylist())) > 5
    assert_results_equal(original.select(columns), modified.select(columns))


@pytest.mark.parametrize(
    ("live", "backtest", "origin", "column"),
    [
        (
            learning.intervention_list,
            learning.churn_prediction,
            669,
            "churn_probability",
        ),
        (learning.spend_outlook, learning.spend_forecast, 610, "predicted_sales"),
    ],
)
def test_live_forecast_matches_backtest(
    spark, tmp_path, live, backtest, origin, column
):
    line_items = [
        *make_edge_case_rows()["transaction_data"],
        make_line_item(1, origin),
        make_line_item(1, 700),
    ]
    live_dir = write_raw_tables(
        tmp_path / "today",
        transaction_data=[row for row in line_items if row["day_no"] <= origin],
    )
    backtest_dir = write_raw_tables(tmp_path / "later", transaction_data=line_items)
    live_result, backtest_result = run_concurrently(
        spark,
        lambda: live(spark, live_dir).toArrow(),
        lambda: backtest(spark, backtest_dir).toArrow(),
    )
    assert_results_equal(
        live_result.select(["household_key", column]),
        backtest_result.select(["household_key", column]),
    )


def test_interventions_rank_by_recency_and_spend_without_training_data(spark, tmp_path):
    line_items = [
        make_line_item(1, 100, 33),
        make_line_item(2, 80, 8.6),
        make_line_item(3, 100, -4),
        make_line_item(4, 70, 9.6),
    ]
    interventions_df = learning.intervention_list(
        spark, write_raw_tables(tmp_path, transaction_data=line_items)
    )
    assert sorted_rows(
        interventions_df,
        "priority",
        "household_key",
        "current_status",
        "sales_at_stake",
    ) == [
        (1, 4, "At-Risk", pytest.approx(3.4)),
        (2, 2, "At-Risk", pytest.approx(2.4)),
        (3, 1, "Active", pytest.approx(2)),
        (4, 3, "Active", 0),
    ]


@pytest.mark.parametrize("days", [60, 80, 100])
def test_churn_with_short_history_is_no_worse_than_baseline(spark, large_folder, days):
    recent_sales_df = StarSchema(spark, large_folder).sales.filter(
        f"day_no > 700 - {days}"
    )
    result = forecasts.churn_prediction(recent_sales_df).toPandas()
    assert_no_worse_than_baseline(
        result.churned, result.churn_probability, result.recency_days
    )


def test_propensity_without_completed_campaigns_is_no_worse_than_baseline(
    spark, large_folder
):
    star = StarSchema(spark, large_folder)
    recent_campaigns_df = star.campaigns.filter("end_day > 547")
    result = response.redemption_propensity(
        star.sales, star.redemptions, star.cohorts, recent_campaigns_df
    ).toPandas()
    result = result.merge(count_prior_redemptions(large_folder), how="left")
    assert_no_worse_than_baseline(
        result.redeemed, result.propensity, result.coupons.fillna(0)
    )


def test_imputation_supports_many_age_bands(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        product=[(band, 1, "DELI", "National", f"goods {band}") for band in range(40)],
        hh_demographic=[
            (household, f"band {household % 40}") for household in range(600)
        ],
        transaction_data=[
            make_line_item(household, day, product_id=household % 40)
            for household in range(600)
            for day in range(1, 6)
        ],
    )
    assert (
        learning.demographic_imputation(spark, raw_dir)
        .filter("predicted_age = known_age")
        .count()
        == 600
    )


def test_imputation_beats_majority_class_baseline(result_of, large_folder):
    result = result_of(learning.demographic_imputation, large_folder).to_pandas()
    labeled = result.dropna(subset="known_age")
    assert len(result) == run_sql_definition(large_folder, "customer_current").num_rows
    assert result.predicted_age.isin(labeled.known_age).all()
    assert (
        labeled.predicted_age == labeled.known_age
    ).mean() > labeled.known_age.value_counts(normalize=True).max() + 0.2


def test_age_label_does_not_leak_into_own_prediction(spark, tmp_path):
    raw_tables = make_edge_case_rows()
    modified_demographics = [(1, "0-9"), *raw_tables["hh_demographic"][1:]]
    results = run_on_original_and_modified(
        spark,
        tmp_path,
        learning.demographic_imputation,
        raw_tables,
        hh_demographic=modified_demographics,
    )
    original, modified = (sorted_rows(result)[0] for result in results)
    assert modified[:2] == (1, "0-9") and modified[2] == original[2] is not None


def test_clusters_are_deterministic_with_lower_inertia_than_rfm_segments(
    spark, result_of, medium_folder, settings
):
    result = result_of(learning.household_clusters, medium_folder)
    households = result.to_pandas().merge(
        run_sql_definition(medium_folder, "dim_rfm").to_pandas()
    )
    features = np.log1p(
        households[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    cluster_residuals, segment_residuals = (
        features - features.groupby(households[column]).transform("mean")
        for column in ("cluster", "rfm_segment")
    )
    assert (cluster_residuals**2).to_numpy().sum() < (
        segment_residuals**2
    ).to_numpy().sum()

    centroids = features.groupby(households.cluster).mean()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == list(range(6))
        and (nearest_cluster != households.cluster).mean() <= 0.03
    )

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_results_equal(learning.household_clusters(spark, medium_folder), result)


@pytest.mark.parametrize(
    "spends", [[5], [1, 2, 3], [1, 50, 900, 9000, 9000.01, 9000.02]]
)
def test_up_to_six_distinct_points_get_separate_clusters(spark, tmp_path, spends):
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            make_line_item(household, sales=spend)
            for household, spend in enumerate(spends * 20)
        ],
    )
    clusters = [
        cluster
        for *_, cluster in sorted_rows(learning.household_clusters(spark, raw_dir))
    ]
    assert clusters == clusters[: len(spends)] * 20 and set(clusters) == set(
        range(len(spends))
    )


@pytest.mark.parametrize("delivery", ["odd_folder", "medium_folder"])
def test_recommends_top_unpurchased_products_from_full_catalog(
    result_of, request, delivery
):
    raw_dir = request.getfixturevalue(delivery)
    line_items = (
        run_sql_definition(raw_dir, "sales_lines")
        .select(["household_key", "product_id", "department", "day_no"])
        .to_pandas()
    )
    history = line_items[
        line_items.day_no <= line_items.day_no.max() - 90
    ].drop_duplicates(["household_key", "product_id"])
    products = (
        history.groupby(["product_id", "department"])
        .size()
        .div(len(history))
        .rename("share")
        .reset_index()
    )
    department_share = products.groupby("department").share.sum()

    expected = []
    for household, purchased in history.groupby("household_key"):
        department_affinity = products.department.map(
            purchased.department.value_counts() / (300 * department_share)
        ).fillna(0)
        scores = (products.share * (1 + department_affinity))[
            ~products.product_id.isin(purchased.product_id)
        ]
        expected += [
            (household, rank, pytest.approx(score))
            for rank, score in enumerate(scores.nlargest(10), 1)
        ]
    result = result_of(learning.product_recommendations, raw_dir)
    assert sorted_rows(result, "household_key", "position", "score") == expected
    recommendations = result.to_pandas()[["household_key", "product_id"]]
    assert (
        recommendations.merge(history).empty and not recommendations.duplicated().any()
    )


def test_recommendations_beat_popularity_baseline(result_of, large_folder):
    line_items = (
        run_sql_definition(large_folder, "clean_transactions")
        .select(["household_key", "product_id", "day_no"])
        .to_pandas()
    )
    is_holdout = line_items.pop("day_no") > 610
    history = line_items[~is_holdout].drop_duplicates()
    holdout = line_items[is_holdout].drop_duplicates()
    best_sellers = (
        history.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    purchases = history.groupby("household_key").product_id
    baseline = purchases.apply(
        lambda purchased: list(best_sellers[~best_sellers.isin(purchased)][:10])
    )
    baseline_hits = len(baseline.explode().astype("int64").reset_index().merge(holdout))
    assert (
        len(
            result_of(learning.product_recommendations, large_folder)
            .to_pandas()
            .merge(holdout)
        )
        > baseline_hits
    )


def test_uplift_recovers_simulated_effects_despite_selection_bias(spark, tmp_path):
    rng = random.Random(0)
    effects = {"Mass": 30, "Personalized": -10}
    campaigns = [(1, "TypeC", 200, 209), (2, "TypeA", 400, 409), (3, "TypeB", 450, 459)]
    line_items, redemptions = [], []
    for household in range(400):
        base_spend = rng.uniform(10, 60)
        # Higher-spending households redeem more often, and the third campaign has no redemptions.
        redeemed_campaigns = [
            campaign for campaign in campaigns[:2] if rng.random() < base_spend / 70
        ]
        redemptions += [
            (household, start_day, 9, campaign_id)
            for campaign_id, _, start_day, _ in redeemed_campaigns
        ]
        incremental_spend = {
            end_day + 1: effects["Mass" if type_code == "TypeC" else "Personalized"]
            for _, type_code, _, end_day in redeemed_campaigns
        }
        line_items += [
            make_line_item(
                household,
                day,
                base_spend + rng.uniform(1, 5) + incremental_spend.get(day, 0),
            )
            for day in range(10, 700, 10)
        ]
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=line_items,
        campaign_desc=campaigns,
        campaign_table=[
            (household, campaign_id)
            for household in range(400)
            for campaign_id in (1, 2, 3)
        ],
        coupon_redempt=redemptions,
    )
    result = (
        learning.campaign_uplift_model(spark, raw_dir)
        .toPandas()
        .groupby("campaign_type")
    )
    assert result.size().to_dict() == {
        "Mass": 400,
        "Personalized": 400,
        "Targeted": 400,
    }
    assert result.uplift.mean().dropna().to_dict() == pytest.approx(effects, abs=4)
    assert result.worth_targeting.agg(set).to_dict() == {
        "Mass": {True},
        "Personalized": {False},
        "Targeted": {None},
    }
    assert result.baseline_spend.mean().tolist() == pytest.approx([3 * 38] * 3, rel=0.1)


def test_estimates_uplift_for_each_age_band_and_small_cohorts(spark, tmp_path):
    rng, households = random.Random(0), range(1200)
    effects = {f"band {band}": 20 if band % 2 else -8 for band in range(12)}
    age_bands = {household: f"band {household % 12}" for household in households}
    redeemers = {household for household in households if rng.random() < 0.5}
    incremental_spend = {
        (household, 210): effects[age_bands[household]] for household in redeemers
    }
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            make_line_item(
                household,
                day,
                rng.uniform(20, 24) + incremental_spend.get((household, day), 0),
            )
            for household in households
            for day in range(150, 260, 10)
        ],
        hh_demographic=list(age_bands.items()),
        campaign_desc=[(1, "TypeC", 200, 209), (2, "TypeB", 200, 209)],
        campaign_table=[
            *((household, 1) for household in households),
            *((household, 2) for household in range(6)),
        ],
        coupon_redempt=[
            *((household, 200, 9, 1) for household in redeemers),
            (0, 200, 9, 2),
        ],
    )
    result = learning.campaign_uplift_model(spark, raw_dir).toPandas()
    assert result.uplift.notna().all()
    mass_result = result[result.campaign_type == "Mass"]
    assert mass_result.uplift.groupby(
        mass_result.household_key.map(age_bands)
    ).mean().to_dict() == pytest.approx(effects, abs=3)


@pytest.mark.parametrize("households", [0, 1])
def test_models_handle_empty_and_minimal_input(spark, tmp_path, households):
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            make_line_item(1, 600),
            make_line_item(1, 660),
            make_line_item(1, 700),
        ]
        * households,
        campaign_desc=[(1, "TypeA", 620, 630)],
        campaign_table=[(2, 1)] * households,
        hh_demographic=[(1, "65+")],
    )
    queries = [
        learning.churn_prediction,
        learning.spend_forecast,
        learning.redemption_propensity,
        learning.household_clusters,
        learning.demographic_weights,
        learning.demographic_imputation,
        learning.campaign_uplift_model,
    ]
    results = parallel_map(
        spark, lambda query: sorted_rows(query(spark, raw_dir)), queries
    )
    assert [len(rows) for rows in results] == [households] * len(queries)
    assert all(np.isfinite(float(row[-1])) for rows in results[:5] for row in rows)
