"""Campaign response models: household redemption propensity and spend uplift."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    countDistinct,
    covar_pop,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillwise.config import ATTRIBUTION_DAYS
from tillwise.frames.joins import join_lookup
from tillwise.frames.scratch import materialize
from tillwise.frames.small import materialize_with_span, union_by_name
from tillwise.functions.amounts import zero_if_null, sum_money
from tillwise.models.history import (
    LOOKBACKS,
    daily_spend,
    history_aggregates,
    log_amount,
    missed_visits,
)
from tillwise.models.linear import (
    fit_least_squares,
    fit_logistic_regression,
    has_variance,
    weighted_sum,
)
from tillwise.operators.attribution import in_post_window, with_campaign_details
from tillwise.operators.campaigns import is_treated
from tillwise.operators.dimensions import CAMPAIGN_TYPE_LABELS, campaign_type
from tillwise.operators.sales import daily_household_sales

# Campaigns that ended by this date are used for training, and those that start after it are scored.
TRAINING_END = date(2025, 6, 30)

# Smoothing constant added to a household's typical monthly spend to get the scale that normalizes its spend.
_SMALL_SPEND = 10.0

# Spend rates over different lookback windows are nearly collinear, so the fit needs regularization.
_RIDGE_PENALTY = 0.01

# Shrinks a group's effect towards the pooled effect, as if it had this many extra members with no deviation.
_PRIOR_MEMBERS = 10


def redemption_propensity(
    fact: DataFrame,
    redemptions: DataFrame,
    cohorts: DataFrame,
    campaigns: DataFrame,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Return the pre-campaign redemption probability and actual outcome per enrolment starting after `training_end`."""
    enrolments = materialize(
        with_campaign_details(cohorts.filter("enrolled"), campaigns)
    )
    is_training = col("end_date") <= training_end
    is_scoring = col("start_date") > training_end
    histories = _with_history_features(
        enrolments.filter(is_training | is_scoring),
        daily_household_sales(fact),
        redemptions,
        enrolments,
    )
    log_duration = log_amount(datediff("end_date", "start_date"))
    features = [*_propensity_features(), log_duration]
    propensity = fit_logistic_regression(
        histories.filter(is_training), features, is_treated(), _fallback_propensity()
    )
    return histories.filter(is_scoring).select(
        "campaign",
        "household_key",
        is_treated().alias("redeemed"),
        propensity.alias("propensity"),
    )


def campaign_uplift(
    fact: DataFrame,
    redemptions: DataFrame,
    cohorts: DataFrame,
    campaigns: DataFrame,
    households: DataFrame,
) -> DataFrame:
    """Estimate 30-day post-campaign spend and redemption uplift per purchasing household and campaign type.

    Returns `redemption_chance`, the `baseline_spend` without redeeming, the `uplift` from redeeming,
    `expected_uplift` (`redemption_chance` * `uplift`) and whether the household is `worth_targeting`.

    Uses a partialling-out estimator on campaigns with a complete post-period. Spend is regressed on household
    history and the treatment residual (redemption minus propensity), so spend that frequent shoppers would have made
    anyway is not counted as uplift. A pooled effect, which may scale with typical spend, is fitted on all members. Each
    campaign type and age group then gets its own deviation from it, with stronger shrinkage for smaller groups. Uplift
    and `worth_targeting` are null for types that never had both redeemers and controls. The baseline is fitted on spend
    minus the treatment effect.
    As with any observational estimate, it is causal only to the extent that the history explains who redeems.
    """
    daily_sales, _, last_date = materialize_with_span(daily_household_sales(fact))
    members = materialize(with_campaign_details(cohorts, campaigns))
    training_rows = members.filter(date_add("end_date", ATTRIBUTION_DAYS) <= last_date)
    scoring_rows = (
        daily_sales.select("household_key")
        .distinct()
        .withColumn("start_date", date_add(last_date, 1))
    )
    samples = union_by_name([training_rows, scoring_rows]).join(
        households.select("household_key", "age_desc"), "household_key", "left"
    )
    histories = _with_history_features(
        samples, daily_sales, redemptions, members.filter("enrolled")
    ).dropna(subset="recency")
    is_training = col("campaign").isNotNull()
    propensity = fit_logistic_regression(
        histories.filter(is_training),
        _propensity_features(),
        is_treated(),
        _fallback_propensity(),
    )
    all_types = campaigns.agg(collect_set(campaign_type())).scalar()
    applicable_types = when(is_training, array("campaign_type")).otherwise(all_types)
    samples = histories.withColumn(
        "campaign_type", explode(applicable_types)
    ).withColumn("redemption_chance", propensity)

    # Normalize by each household's typical spend so that the highest spenders do not dominate the fit.
    scale = daily_spend(180) * ATTRIBUTION_DAYS + _SMALL_SPEND
    outcome = col("post_sales") / scale
    activity_decay = exp(-missed_visits() / 6)
    rates = [daily_spend(days) * ATTRIBUTION_DAYS / scale for days in LOOKBACKS]
    covariates = [1 / scale, *rates, *(rate * activity_decay for rate in rates)]

    estimable_types = _types_with_both_cohorts(histories.filter(is_training))
    baseline = rates[2]
    if estimable_types and has_variance(histories.filter(is_training), outcome):
        samples = _with_treatment_effect(
            materialize(samples),
            is_training,
            outcome,
            covariates,
            [1 / scale, rates[2]],
            estimable_types,
        )
        untreated_outcome = outcome - is_treated().cast("double") * col("effect")
        baseline = weighted_sum(
            fit_least_squares(
                samples.filter(is_training),
                covariates,
                untreated_outcome,
                ridge=_RIDGE_PENALTY,
            ),
            covariates,
        )
    else:
        samples = samples.withColumn("effect", lit(0.0))

    uplift = when(col("campaign_type").isin(estimable_types), col("effect") * scale)
    return samples.filter(~is_training).select(
        "household_key",
        "campaign_type",
        "redemption_chance",
        greatest(baseline * scale, lit(0.0)).alias("baseline_spend"),
        uplift.alias("uplift"),
        (col("redemption_chance") * uplift).alias("expected_uplift"),
        (uplift > 0).alias("worth_targeting"),
    )


def _with_treatment_effect(
    samples: DataFrame,
    is_training: Column,
    outcome: Column,
    covariates: list[Column],
    effect_basis: list[Column],
    campaign_types: list[str],
) -> DataFrame:
    """Add the redemption `effect`, linear in the two `effect_basis` terms: pooled, then adjusted by type and age."""
    treatment_residual = is_treated().cast("double") - col("redemption_chance")
    controls = [
        *covariates,
        *(
            _indicator("campaign_type", label) * term
            for label in campaign_types
            for term in effect_basis
        ),
    ]
    treatment_terms = [treatment_residual * term for term in effect_basis]
    coefficients = fit_least_squares(
        samples.filter(is_training),
        [*controls, *treatment_terms],
        outcome,
        ridge=_RIDGE_PENALTY,
    )
    samples = samples.withColumn(
        "effect", weighted_sum(coefficients[-2:], effect_basis)
    )
    outcome_residual = (
        outcome
        - weighted_sum(coefficients[:-2], controls)
        - treatment_residual * col("effect")
    )
    for group_col in ("campaign_type", "age_desc"):
        slopes = _fit_ridge_by_group(
            samples.filter(is_training)
            .select(group_col, *treatment_terms, outcome_residual)
            .toDF(group_col, "a", "b", "y")
        )
        deviation = zero_if_null(
            col("slope_a") * effect_basis[0] + col("slope_b") * effect_basis[1]
        )
        adjusted = join_lookup(samples, slopes, [group_col], "left").withColumn(
            "effect", col("effect") + deviation
        )
        samples = adjusted.drop("slope_a", "slope_b")
    return samples


def _fit_ridge_by_group(members: DataFrame) -> DataFrame:
    """Fit a ridge regression of `y` on `a` and `b` per value of the first column, regardless of its cardinality."""
    group_col = members.columns[0]
    mean_squares = members.agg(avg(col("a") ** 2), avg(col("b") ** 2)).first()
    aa, ab, bb, ay, by = (
        count("*") * covar_pop(*pair) for pair in ("aa", "ab", "bb", "ay", "by")
    )
    aa = aa + _PRIOR_MEMBERS * mean_squares[0]
    bb = bb + _PRIOR_MEMBERS * mean_squares[1]
    return members.groupBy(group_col).agg(
        try_divide(bb * ay - ab * by, aa * bb - ab * ab).alias("slope_a"),
        try_divide(aa * by - ab * ay, aa * bb - ab * ab).alias("slope_b"),
    )


def _with_history_features(
    samples: DataFrame,
    daily_sales: DataFrame,
    redemptions: DataFrame,
    enrolments: DataFrame,
) -> DataFrame:
    """Add the household's purchase, coupon and offer history before `start_date`, and `post_sales`, to each sample.

    Each event type is pre-aggregated by day or campaign, which bounds the row count per household.
    """
    first_redemptions = redemptions.groupBy("household_key", "campaign").agg(
        F.min("date").alias("date")
    )
    events = union_by_name(
        [
            daily_sales.withColumn("is_visit", lit(True)),
            redemptions.groupBy("household_key", "date").agg(
                count("*").alias("coupons")
            ),
            first_redemptions.select(
                "household_key", "date", lit(1).alias("responses")
            ),
            enrolments.select(
                "household_key", col("start_date").alias("date"), lit(1).alias("offers")
            ),
        ]
    )
    days_ago = datediff("start_date", "date") - 1
    event_counts = [
        zero_if_null(F.sum(when(days_ago >= 0, col(name)))).alias(name)
        for name in ("coupons", "responses", "offers")
    ]
    return materialize(
        samples.join(events, "household_key", "left")
        .groupBy(*samples.columns)
        .agg(
            *history_aggregates(when(col("is_visit"), days_ago)),
            *event_counts,
            sum_money(where=in_post_window()).alias("post_sales"),
        )
    )


def _propensity_features() -> list[Column]:
    unredeemed_offers = col("offers") - col("responses")
    return [
        log_amount("coupons"),
        log_amount("responses"),
        log_amount(unredeemed_offers),
        col("recency").isNull(),
        log_amount("recency"),
        log_amount(missed_visits()),
        log_amount("spend_90"),
        *(log_amount(f"visits_{days}") for days in LOOKBACKS),
        *(
            _indicator("campaign_type", label)
            for label in CAMPAIGN_TYPE_LABELS.values()
        ),
    ]


def _fallback_propensity() -> Column:
    """Return a heuristic propensity for when no model can be fitted. It starts at 1/6 and rises with past redemptions."""
    odds = sqrt(col("coupons") + 1) / 5
    return odds / (1 + odds)


def _types_with_both_cohorts(members: DataFrame) -> list[str]:
    """Return the campaign types that have both redeemers and controls. There are few enough types to collect."""
    cohort_counts = members.groupBy("campaign_type").agg(
        countDistinct("cohort").alias("cohorts")
    )
    return sorted(
        row.campaign_type for row in cohort_counts.filter("cohorts = 2").collect()
    )


def _indicator(column: str, value: str) -> Column:
    return col(column).eqNullSafe(value).cast("double")
