"""Weighting and imputation to correct for the two thirds of households with missing demographics."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    create_map,
    explode,
    floor,
    lit,
    log,
    log1p,
    map_from_arrays,
    max_by,
    nullif,
    pmod,
    rint,
    struct,
    when,
)

from tillwise.frames.joins import join_lookup
from tillwise.frames.scratch import materialize
from tillwise.frames.small import union_by_name
from tillwise.functions.dates import valid_hhmm_or_null
from tillwise.functions.labels import UNKNOWN
from tillwise.operators.cleaning import enrich_commodity
from tillwise.operators.rfm import SCORES

_FOLDS = 10

# A household's line items are correlated, so cap their effective sample size at this value.
_EVIDENCE_LIMIT = 40

# Weights are fixed-point multiples of 1 / _SCALE, so their sums are exact and deterministic.
_SCALE = 10_000

# Pseudo-features added to every household for an age band's class prior and normalization term.
_PRIOR, _VOLUME = "prior", "volume"


def demographic_weights(
    rfm: DataFrame, demographics: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Compute raking weights so households with demographics match all shoppers on each RFM score's distribution.

    Households with the same scores share a weight, so fitting runs on at most 80 cell counts.
    """
    panel = demographics.select("household_key", lit(True).alias("in_panel"))
    scored = materialize(
        rfm.select("household_key", "rfm_score", *SCORES).join(
            panel, "household_key", "left"
        )
    )
    cells = scored.groupBy("rfm_score", *SCORES).agg(
        count("*").alias("everyone"), count("in_panel").alias("panel")
    )
    cells = cells.toPandas().sort_values("rfm_score")
    target_marginals = {
        score: cells.groupby(score)["everyone"].sum() for score in SCORES
    }
    cells = cells[cells["panel"] > 0]

    weights = np.ones(len(cells))
    for score in SCORES * num_iterations:
        weighted_marginals = (
            (cells["panel"] * weights).groupby(cells[score]).transform("sum")
        )
        weights = (
            weights
            * (
                cells[score].map(target_marginals[score]) / weighted_marginals
            ).to_numpy()
        )
    weight_by_cell = map_from_arrays(
        lit(cells["rfm_score"].tolist()).cast("array<string>"),
        lit(weights.tolist()).cast("array<double>"),
    )
    return scored.filter("in_panel").select(
        "household_key", *SCORES, weight_by_cell[col("rfm_score")].alias("weight")
    )


def demographic_imputation(
    fact: DataFrame, product: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return each shopping household's `known_age` and the `predicted_age` inferred from its purchases.

    The model is multinomial naive Bayes, with shopping hours and purchased commodities as features
    and all known age values as classes. Households are hashed into folds and predictions are made
    out-of-fold, so a known age never leaks into its own prediction.
    """
    fold = pmod(F.hash("household_key"), lit(_FOLDS)).alias("fold")
    ages = demographics.select(
        "household_key", nullif("age_desc", lit(UNKNOWN)).alias("known_age")
    )
    features = materialize(
        _build_habit_features(fact, product)
        .join(ages, "household_key", "left")
        .select("*", fold)
    )
    volumes = features.groupBy("household_key", "known_age", "fold").agg(
        F.sum("weight").alias("volume")
    )
    pseudo_features = explode(
        create_map(lit(_PRIOR), lit(_SCALE), lit(_VOLUME), "volume")
    ).alias("habit", "weight")
    all_features = union_by_name(
        [
            features,
            volumes.select("household_key", "known_age", "fold", pseudo_features),
        ]
    )

    vocab_size = features.agg(countDistinct("habit")).scalar()
    scores = (
        join_lookup(
            all_features,
            _fit_naive_bayes(all_features, vocab_size),
            ["fold", "habit"],
            "left",
        )
        .groupBy("household_key", "known_age", "age")
        .agg(F.sum(col("weight") * col("coefficient")).alias("score"))
    )
    predicted_age = max_by("age", when(col("age").isNotNull(), struct("score", "age")))
    return scores.groupBy("household_key", "known_age").agg(
        predicted_age.alias("predicted_age")
    )


def _build_habit_features(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Compute a feature `weight` for each hour of day and each commodity in a household's line items."""
    hour = coalesce(floor(valid_hhmm_or_null() / 100).cast("string"), lit("unknown"))
    counts = (
        enrich_commodity(fact, product)
        .select("household_key", hour.alias("hour"), "commodity_desc")
        .unpivot("household_key", ["hour", "commodity_desc"], "kind", "value")
        .groupBy("household_key", "kind", "value")
        .count()
    )
    line_count = F.sum("count").over(Window.partitionBy("household_key")) / 2
    weight = _to_fixed_point(col("count") / (1 + line_count / _EVIDENCE_LIMIT))
    return counts.select(
        "household_key",
        concat_ws(" ", "kind", "value").alias("habit"),
        weight.alias("weight"),
    )


def _fit_naive_bayes(features: DataFrame, vocab_size: Column) -> DataFrame:
    """Fit a `coefficient` per fold, age band and feature, training on the known ages in all other folds."""
    other_folds = array_remove(lit(list(range(_FOLDS))), col("fold"))
    totals = (
        features.dropna(subset="known_age")
        .groupBy("fold", col("known_age").alias("age"), "habit")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "age", "habit")
        .agg((F.sum("weight") / _SCALE).alias("total"))
    )
    feature, total = col("habit"), col("total")
    coefficient = (
        when(feature == _PRIOR, log(total))
        .when(feature == _VOLUME, -log(total + vocab_size))
        .otherwise(log1p(total))
    )
    return totals.select(
        "fold", "age", "habit", _to_fixed_point(coefficient).alias("coefficient")
    )


def _to_fixed_point(value: Column) -> Column:
    return rint(value * _SCALE).cast("long")
