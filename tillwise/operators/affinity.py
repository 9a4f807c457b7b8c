"""Market basket analysis: products that are frequently bought together.

Co-occurrence counts are exact and need no self-join on baskets:

* Products with too few line items cannot be part of a frequent pair and are pruned first.
* A frequent pair occurs in at least `support` baskets, so it is still found with the `support - 1` largest
  baskets excluded. Those are never exploded into pairs; a per-product bitmask adds their counts back afterwards.
* Any other large basket is split into chunks that are distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
)

from tillwise.frames.joins import Lookup, join_lookup
from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.functions.amounts import zero_if_null

# Baskets with more frequent products than this are treated as large.
CHUNK_SIZE = 64

_MASK_BITS = 63


def product_affinity(
    fact: DataFrame,
    min_baskets: int = 2,
    support_divisor: int = 10_000,
    strip_width: int = CHUNK_SIZE,
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets and 1 / `support_divisor` of all baskets, with lift.

    Lift is the ratio of a pair's observed co-occurrence to that expected if the products were independent.
    """
    basket_count = fact.select("basket_id").distinct().count()
    support = max(min_baskets, -(-basket_count // support_divisor))
    baskets = materialize(_build_baskets(fact, support))
    excluded_baskets, excluded_count = materialize_with_aggregates(
        _largest_baskets(baskets, min(support - 1, _MASK_BITS), strip_width), count("*")
    )
    baskets = baskets.join(broadcast(excluded_baskets), "basket_id", "left")
    product_stats = Lookup.of(
        baskets.select(explode("products").alias("product"), "bit")
        .groupBy("product")
        .agg(count("*").alias("baskets"), zero_if_null(bit_or("bit")).alias("mask"))
    )

    pairs = _count_cooccurrences(baskets.filter(col("bit").isNull()), strip_width)
    pairs = materialize(pairs.filter(col("shared") >= support - excluded_count))
    for side in "ab":
        side_stats = product_stats.select(
            *(col(name).alias(f"{name}_{side}") for name in product_stats.rows.columns)
        )
        pairs = join_lookup(pairs, side_stats, [f"product_{side}"])
    pair_count = col("shared") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    lift = (
        pair_count.cast("double")
        * basket_count
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.filter(pair_count >= support).select(
        "product_a",
        "product_b",
        pair_count.alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _build_baskets(fact: DataFrame, support: int) -> DataFrame:
    """Collect each basket's sorted `products`, keeping those on at least `support` lines. This also bounds basket size."""
    candidates = (
        fact.groupBy("product_id")
        .count()
        .filter(col("count") >= support)
        .select("product_id")
    )
    return (
        join_lookup(
            fact.select("basket_id", "product_id"),
            candidates,
            ["product_id"],
            "left_semi",
        )
        .groupBy("basket_id")
        .agg(sort_array(collect_set("product_id")).alias("products"))
    )


def _largest_baskets(baskets: DataFrame, top_n: int, strip_width: int) -> DataFrame:
    """Return up to `top_n` of the largest baskets with more than `strip_width` products, each assigned a unique `bit`."""
    large_baskets = baskets.select(
        "basket_id", F.size("products").alias("width")
    ).filter(col("width") > strip_width)
    top_baskets = large_baskets.orderBy(desc("width"), "basket_id").limit(top_n)
    numbered = top_baskets.withColumn(
        "number", row_number().over(Window.orderBy("basket_id"))
    )
    return numbered.select("basket_id", expr("shiftleft(1L, number - 1)").alias("bit"))


def _count_cooccurrences(baskets: DataFrame, strip_width: int) -> DataFrame:
    """Count the baskets `shared` by each product pair. A chunk pairs its first `strip_width` products with all later ones."""
    size = F.size("products")
    chunks = (
        baskets.filter(size > strip_width)
        .withColumn("start", explode(sequence(lit(1), size, lit(strip_width))))
        .select(F.slice("products", "start", size).alias("products"))
        .repartition(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    return (
        baskets.filter(size <= strip_width)
        .select("products")
        .union(chunks)
        .select(
            "products",
            posexplode(F.slice("products", 1, strip_width)).alias("place", "product_a"),
        )
        .select(
            "product_a",
            explode(F.slice("products", col("place") + 2, size)).alias("product_b"),
        )
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("shared"))
    )
