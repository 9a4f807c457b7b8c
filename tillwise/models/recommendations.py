"""Recommendations of products that a household has not purchased yet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from tillwise.frames.joins import Lookup, join_lookup
from tillwise.frames.ordering import with_rank
from tillwise.frames.scratch import materialize_with_aggregates
from tillwise.frames.sizing import repartition_by_row_count
from tillwise.operators.cleaning import with_category

# Weight, in products, of the prior that smooths a household's department preferences towards the global mix.
_PRIOR_PRODUCTS = 300

# The ranking scope (`shelf` column) that covers all products. The other scopes are prefixed department names.
_STORE_SCOPE = "store"


def recommend_products(
    history: DataFrame, product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return up to `top_n` highest-scoring products per household that others have purchased and it has not.

    A product's `score` is its share of all purchases, boosted by the household's affinity for its
    department. The ranking within a department is the same for every household, and the boost is never
    negative. The exact top N can therefore be found by scoring only the top unpurchased products in each
    department the household shops in and in the store as a whole.
    """
    purchases, purchase_count = materialize_with_aggregates(
        history.select("household_key", "product_id").distinct(), count("*")
    )
    rankings = Lookup.of(
        _rank_products_by_popularity(purchases, purchase_count, product)
    )
    purchased_ranks = (
        # Partition by household: each has at most one row per product, and all later steps are per household.
        join_lookup(
            repartition_by_row_count(purchases, purchase_count, "household_key"),
            rankings,
            ["product_id"],
        )
        .groupBy("household_key", "shelf")
        .agg(collect_list("rank").alias("ranks"))
        .withColumn("owned", size("ranks").cast("long"))
    )
    candidate_ranks = F.slice(
        array_except(sequence(lit(1), col("owned") + top_n), "ranks"), 1, top_n
    )
    candidates = purchased_ranks.select(
        "household_key", "shelf", "owned", explode(candidate_ranks).alias("rank")
    )

    prior_count = _PRIOR_PRODUCTS * col("shelf_share")
    department_affinity = when(
        col("shelf") != _STORE_SCOPE, col("owned") / prior_count
    ).otherwise(0)
    score_window = Window.partitionBy("household_key").orderBy(
        desc("score"), "product_id"
    )
    return (
        join_lookup(candidates, rankings, ["shelf", "rank"])
        .groupBy("household_key", "product_id")
        .agg(F.max(col("share") * (1 + department_affinity)).alias("score"))
        .select(
            "household_key",
            row_number().over(score_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(col("position") <= top_n)
    )


def _rank_products_by_popularity(
    purchases: DataFrame, purchase_count: int, product: DataFrame
) -> DataFrame:
    """Rank products by buyer count per department and store-wide, with each product's and scope's share of purchases."""
    buyer_counts = with_category(
        purchases.groupBy("product_id").agg(count("*").alias("buyers")),
        product,
        "department",
    )
    scope = explode(array(lit(_STORE_SCOPE), concat(lit("department "), "department")))
    scoped_counts = buyer_counts.select("product_id", "buyers", scope.alias("shelf"))
    ranked = with_rank(scoped_counts, [desc("buyers"), "product_id"], ["shelf"])
    scope_shares = ranked.groupBy("shelf").agg(
        (F.sum("buyers") / purchase_count).alias("shelf_share")
    )
    return ranked.join(scope_shares, "shelf").select(
        "shelf",
        "rank",
        "product_id",
        (col("buyers") / purchase_count).alias("share"),
        "shelf_share",
    )
