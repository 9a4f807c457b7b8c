"""Household churn and spend forecasts, either as of today or backtested against actual outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, greatest, lit, log, sqrt

from tillwise.config import CHURN_DAYS
from tillwise.frames.ordering import with_rank
from tillwise.functions.labels import lifecycle_status
from tillwise.models.history import (
    LOOKBACKS,
    daily_spend,
    days_observed,
    histories_at_origins,
    log_amount,
    missed_visits,
)
from tillwise.models.linear import (
    fit_median_regression,
    fit_logistic_regression,
    has_variance,
)

# Forecast horizons, in days.
CHURN_HORIZON = CHURN_DAYS + 1
SPEND_HORIZON = 90

# Typical number of days between a shopper's visits.
_TYPICAL_GAP_DAYS = 4


def intervention_list(fact: DataFrame) -> DataFrame:
    """Assign current shoppers a `priority` rank by churn probability times spend over the last year."""
    shoppers = _with_churn_probability(fact, days_back=0).select(
        "household_key",
        col("recency").alias("recency_days"),
        lifecycle_status(col("recency")).alias("current_status"),
        col("spend_365").alias("last_year_sales"),
        "churn_probability",
        (col("churn_probability") * greatest("spend_365", lit(0))).alias(
            "sales_at_stake"
        ),
    )
    ranked = with_rank(shoppers, [desc("sales_at_stake"), "household_key"])
    return ranked.select(col("rank").alias("priority"), *shoppers.columns)


def churn_prediction(fact: DataFrame) -> DataFrame:
    """Backtest churn for shoppers who were current 31 days ago, returning the probability as of then and the outcome."""
    return _with_churn_probability(fact, days_back=CHURN_HORIZON).select(
        "household_key",
        col("recency").alias("recency_days"),
        (col("next_visits") == 0).alias("churned"),
        "churn_probability",
    )


def spend_outlook(fact: DataFrame) -> DataFrame:
    """Return each household's spend in the last 90 days and its forecast for the next 90."""
    return _predict_sales(fact, days_back=0).drop("actual_sales")


def spend_forecast(fact: DataFrame) -> DataFrame:
    """Backtest the last 90 days, returning each household's prior-period, actual and predicted spend."""
    return _predict_sales(fact, days_back=SPEND_HORIZON)


def _with_churn_probability(fact: DataFrame, days_back: int) -> DataFrame:
    """Predict churn by logistic regression on recency and visit frequency, trained on up to six prior months.

    If the history is too short to contain a fully observed outcome, fall back to odds that increase with recency.
    """
    train_df, scoring_df = histories_at_origins(
        fact, days_back, CHURN_HORIZON, origins=6, spacing=CHURN_HORIZON
    )
    features = [
        col("recency") / CHURN_DAYS,
        log_amount(missed_visits()),
        sqrt(missed_visits()),
        log(days_observed(365)),
        log_amount("spend_90"),
        *(log_amount(f"visits_{days}") for days in LOOKBACKS),
    ]
    is_current = col("recency") <= CHURN_DAYS
    fallback_odds = (col("recency") + _TYPICAL_GAP_DAYS) / (2 * CHURN_HORIZON)
    churned = col("next_visits") == 0
    probability = fit_logistic_regression(
        train_df.filter(is_current),
        features,
        churned,
        fallback_odds / (1 + fallback_odds),
    )
    return scoring_df.filter(is_current).withColumn("churn_probability", probability)


def _predict_sales(fact: DataFrame, days_back: int) -> DataFrame:
    """Predict spend by median regression (least absolute error) on historical spending rates.

    Rates are discounted for missed visits and low visit counts. Every feature is proportional to the
    household's own spend, so one model covers both occasional shoppers and cards shared across a whole chain.
    """
    train_df, scoring_df = histories_at_origins(
        fact, days_back, SPEND_HORIZON, origins=4, spacing=45
    )
    inactivity_decay = exp(-F.pow(missed_visits() / 6, 2))
    rates = [daily_spend(days) * SPEND_HORIZON * inactivity_decay for days in LOOKBACKS]
    uncertainty = 1 / sqrt(col("visits_180") + 1)
    features = [
        *rates,
        rates[1] * uncertainty,
        rates[-1] * uncertainty,
        rates[-1] * uncertainty * uncertainty,
    ]

    actual = col("next_spend")
    forecast = col(f"spend_{SPEND_HORIZON}").cast("double")
    if has_variance(train_df, actual):
        forecast = fit_median_regression(train_df, features, actual, guess=forecast)
    return scoring_df.select(
        "household_key",
        col(f"spend_{SPEND_HORIZON}").alias("previous_sales"),
        actual.alias("actual_sales"),
        greatest(forecast, lit(0.0)).alias("predicted_sales"),
    )
