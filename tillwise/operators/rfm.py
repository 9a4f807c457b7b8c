"""Recency, frequency and monetary (RFM) scoring and segmentation of households."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    countDistinct,
    date_sub,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwise.frames.concurrency import parallel_map
from tillwise.frames.ordering import QUARTILES, describe, with_rank
from tillwise.frames.scratch import materialize
from tillwise.frames.small import date_span
from tillwise.functions.amounts import safe_divide, sum_money
from tillwise.functions.labels import ACTIVE, AT_RISK, CHURNED
from tillwise.operators.lifecycle import filter_sales_as_of, with_current_status

# Inclusive upper bounds, in days, for recency scores 5, 4, 3 and 2.
RECENCY_EDGES = (7, 14, 30, 60)

# Minimum recency score of a household that has not churned.
RECENT_SCORE = 3

# Segment labels from best to worst, for the RFM dimension and for scoring against recent shoppers only.
SEGMENTS = (
    "Champions",
    "Loyalists",
    "Potential Loyal",
    "At Risk (Intervention)",
    "Hibernating",
    "Lost",
)
RECENT_SHOPPER_SEGMENTS = (
    "Champion",
    "Loyalist",
    "Potential Loyal",
    "At Risk (Intervention)",
    "Hibernating",
    "Lost",
)
NEW_SEGMENT = "New"

SCORES = ("r_score", "f_score", "m_score")
_SCORE_OF = {"frequency": "f_score", "monetary": "m_score"}


def dim_rfm(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the RFM dimension: measures, scores, segment and lifecycle stage for each household with sales.

    If `as_of` is set, compute them as of that date and exclude later sales.
    """
    return score_households(household_totals(filter_sales_as_of(fact, as_of)), as_of)


def household_totals(fact: DataFrame) -> DataFrame:
    """Aggregate `last_purchase_date`, `frequency` (distinct baskets) and `monetary` (sales) per household."""
    return fact.groupBy("household_key").agg(
        F.max("date").alias("last_purchase_date"),
        countDistinct("basket_id").alias("frequency"),
        sum_money().alias("monetary"),
    )


def rfm_metrics(totals: DataFrame, as_of: date | Column | None = None) -> DataFrame:
    """Derive RFM measures from `household_totals`. Recency is relative to `as_of`, by default the latest purchase."""
    with_recency = with_current_status(totals, as_of).withColumnRenamed(
        "current_lapsed_days", "recency_days"
    )
    return with_recency.select("household_key", "recency_days", "frequency", "monetary")


def score_households(
    totals: DataFrame, as_of: date | Column | None = None
) -> DataFrame:
    """Build the RFM dimension from the output of `household_totals`."""
    metrics = rfm_metrics(totals, as_of)
    scored = recency_score(fm_scores_ranked(metrics)).select(*metrics.columns, *SCORES)
    return scored.transform(rfm_code).transform(rfm_segment).transform(rfm_lifecycle)


def recency_score(
    metrics: DataFrame, edges: Sequence[int] = RECENCY_EDGES
) -> DataFrame:
    """Add `r_score`, which drops by one per bin edge exceeded. Fixed edges keep scores comparable over time."""
    return metrics.withColumn(
        "r_score", len(edges) + 1 - _count_edges_below("recency_days", edges)
    )


def fm_scores_ranked(metrics: DataFrame) -> DataFrame:
    """Add `f_score` and `m_score`: quartiles 1 to 4 of the household's rank among all households.

    Ties are broken by household key, so the quartiles stay equally sized however many values tie.
    Ranks are binned at their interpolated quartiles, which differs from `ntile` for some row counts.
    """
    ranked = with_rank(
        _unpivot_measures(metrics, metrics.columns),
        ["_value", "household_key"],
        ["_measure"],
    )
    quartile = expr(
        "greatest(1, (4 * (rank - 1) + group_size - 2) div greatest(1, group_size - 1))"
    ).cast("int")
    # Partition by household key alone so the scores join other household tables without another shuffle.
    return (
        ranked.repartition("household_key")
        .groupBy(*metrics.columns)
        .agg(
            *(
                F.max(when(col("_measure") == measure, quartile)).alias(score)
                for measure, score in _SCORE_OF.items()
            )
        )
    )


def fm_scores_active(scored: DataFrame) -> DataFrame:
    """Add `f_score` and `m_score` using the exact value quartiles of recent shoppers; all others score 1.

    Requires `r_score`. Lapsed households are excluded so that they do not bias the quartiles downward.
    """
    is_recent = col("r_score") >= RECENT_SCORE
    quartiles = describe(
        _unpivot_measures(scored.filter(is_recent), []), ["_measure"], "_value"
    )
    edges = quartiles.agg(
        *(
            F.max(when(col("_measure") == measure, array(*QUARTILES))).alias(measure)
            for measure in _SCORE_OF
        )
    )
    return _score_by_edges(scored, edges).withColumns(
        {
            score: when(is_recent, col(score)).otherwise(1)
            for score in _SCORE_OF.values()
        }
    )


def fm_scores_approximate(metrics: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Add `f_score` and `m_score` using approximate quartiles (rank error 1 / `accuracy`), avoiding a sort."""
    probabilities = list(QUARTILES.values())
    edges = metrics.agg(
        *(
            percentile_approx(measure, probabilities, accuracy).alias(measure)
            for measure in _SCORE_OF
        )
    )
    return _score_by_edges(metrics, edges)


def rfm_code(scored: DataFrame) -> DataFrame:
    """Add `rfm_score`, the three scores concatenated into a string such as '544'."""
    return scored.withColumn(
        "rfm_score", concat(*(col(score).cast("string") for score in SCORES))
    )


def rfm_segment(
    scored: DataFrame, labels: Sequence[str] = SEGMENTS, column: str = "rfm_segment"
) -> DataFrame:
    """Assign a segment by recency, then by frequency for active households. The monetary score is not used."""
    champions, loyalists, potential, at_risk, hibernating, lost = labels
    recency = col("r_score")
    frequency = col("f_score")
    active_segment = (
        when((recency == 5) & (frequency == 4), champions)
        .when(frequency >= 3, loyalists)
        .otherwise(potential)
    )
    lapsed_segment = (
        when(recency == 3, at_risk).when(recency == 2, hibernating).otherwise(lost)
    )
    return scored.withColumn(
        column, when(recency > RECENT_SCORE, active_segment).otherwise(lapsed_segment)
    )


def rfm_lifecycle(scored: DataFrame) -> DataFrame:
    """Add `lifecycle_stage`, derived from the recency score."""
    recency = col("r_score")
    stage = (
        when(recency > RECENT_SCORE, ACTIVE)
        .when(recency == RECENT_SCORE, AT_RISK)
        .otherwise(CHURNED)
    )
    return scored.withColumn("lifecycle_stage", stage)


def rfm_active_scores(metrics: DataFrame) -> DataFrame:
    """Add RFM scores and `segment`, scoring frequency and spend against recent shoppers only."""
    return rfm_segment(
        fm_scores_active(recency_score(metrics)), RECENT_SHOPPER_SEGMENTS, "segment"
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Return the household count and mean recency per segment and lifecycle stage, most recent first."""
    grouped = rfm.groupBy("rfm_segment", "lifecycle_stage")
    summary = grouped.agg(
        count("*").alias("households"), avg("recency_days").alias("avg_recency")
    )
    return summary.orderBy("avg_recency", "rfm_segment")


def segment_validation(active_scores: DataFrame) -> DataFrame:
    """Rank segments by mean days of inactivity. The ranking should match their best-to-worst order."""
    segments = active_scores.groupBy("segment").agg(
        count("*").alias("households"), avg("recency_days").alias("avg_days_inactive")
    )
    return segments.withColumn(
        "position", row_number().over(Window.orderBy("avg_days_inactive", "segment"))
    )


def rfm_averages() -> list[Column]:
    """Return aggregate expressions for the mean of each RFM measure across households."""
    return [
        avg("recency_days").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        try_divide(F.sum("monetary").cast("double"), count("monetary")).alias(
            "avg_monetary"
        ),
    ]


def score_display() -> Column:
    """Return an aggregate expression that concatenates the scores shared by all households in a group."""
    shared_scores = (
        when(F.min(score) == F.max(score), F.min(score).cast("string"))
        for score in SCORES
    )
    return concat_ws("", *shared_scores)


def segment_scorecard(rfm: DataFrame) -> DataFrame:
    """Summarize each segment's size, mean RFM measures, sales, share of total sales and shared scores."""
    segments = rfm.groupBy("rfm_segment", "lifecycle_stage").agg(
        count("*").alias("households"),
        *rfm_averages(),
        sum_money("monetary").alias("gross_sales"),
        score_display().alias("score_display"),
    )
    contribution = safe_divide(
        "gross_sales", F.sum("gross_sales").over(Window.partitionBy())
    )
    return segments.select(
        *segments.columns[:-1],
        contribution.alias("sales_contribution"),
        "score_display",
    )


def segment_migration(fact: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Aggregate household count and lifetime spend by segment `lookback_days` days ago and current segment."""
    _, end_date = date_span(fact)
    in_prior_period = col("date") <= date_sub(end_date, lookback_days)
    baskets = fact.groupBy("household_key", "basket_id").agg(
        F.max("date").alias("now_date"),
        F.sum("sales_value").alias("now_sales"),
        F.max(when(in_prior_period, col("date"))).alias("then_date"),
        F.sum(when(in_prior_period, col("sales_value"))).alias("then_sales"),
    )
    totals = materialize(
        baskets.groupBy("household_key").agg(
            _totals_struct("now"), _totals_struct("then")
        )
    )

    def score_period(period: str) -> DataFrame:
        return score_households(
            totals.select("household_key", f"{period}.*").filter(col("frequency") > 0)
        )

    current_scores, prior_scores = parallel_map(
        fact.sparkSession, score_period, ["now", "then"]
    )
    prior_segments = prior_scores.select(
        "household_key", col("rfm_segment").alias("from_segment")
    )
    return (
        current_scores.join(prior_segments, "household_key", "left")
        .fillna({"from_segment": NEW_SEGMENT})
        .groupBy("from_segment", col("rfm_segment").alias("to_segment"))
        .agg(count("*").alias("households"), sum_money("monetary").alias("monetary"))
    )


def _totals_struct(period: str) -> Column:
    return struct(
        F.max(f"{period}_date").alias("last_purchase_date"),
        count(f"{period}_date").alias("frequency"),
        sum_money(f"{period}_sales").alias("monetary"),
    ).alias(period)


def _unpivot_measures(metrics: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot `frequency` and `monetary` to long format so that a single sort handles both."""
    structs = [
        struct(lit(measure).alias("_measure"), col(measure).alias("_value"))
        for measure in _SCORE_OF
    ]
    return metrics.select(*id_cols, inline(array(*structs)))


def _score_by_edges(metrics: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `f_score` and `m_score` from `edges`, a single row with an array of three quartiles per measure."""
    scores = {
        score: 1
        + _count_edges_below(
            measure,
            [col(f"_edges.{measure}")[index] for index in range(len(QUARTILES))],
        )
        for measure, score in _SCORE_OF.items()
    }
    return (
        metrics.withColumn("_edges", edges.select(struct(*_SCORE_OF)).scalar())
        .withColumns(scores)
        .drop("_edges")
    )


def _count_edges_below(column: str, edges: Sequence[Column | int]) -> Column:
    return sum((col(column) > edge).cast("int") for edge in edges)
