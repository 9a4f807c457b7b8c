"""Map-side joins that add labels, such as a household's segment, to a large DataFrame without shuffling it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_list,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from tillwise.frames.joins import Lookup, estimate_total_bytes
from tillwise.frames.scratch import materialize_with_aggregates

# A packed key takes about 20 bytes, regardless of label length.
MAX_PACKED_KEYS = 2**22

_KEYS_PER_PAGE = 16


def build_map_side_join(
    lookup: Lookup, key: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that performs a map-side left join to `lookup`, or None if the join requires a shuffle.

    A lookup too large to broadcast often has low-cardinality labels. In that case the labels are dictionary-encoded:
    the dictionary is broadcast once, and the keys are broadcast in arrays with only their label IDs.
    """
    if lookup.fits():
        return lambda df: df.join(broadcast(lookup.rows), key, "left")

    label_cols = lookup.rows.drop(key).columns
    distinct_labels_df = (
        lookup.rows.groupBy(*label_cols)
        .count()
        .withColumn("_label", monotonically_increasing_id())
    )
    dictionary_df, size_in_bytes, key_count = materialize_with_aggregates(
        distinct_labels_df, estimate_total_bytes(distinct_labels_df), F.sum("count")
    )
    if (
        not key_count
        or key_count > MAX_PACKED_KEYS
        or not Lookup(dictionary_df, size_in_bytes).fits()
    ):
        return None

    page = pmod(
        xxhash64(col(key).try_cast(lookup.rows.schema[key].dataType)),
        lit(key_count // _KEYS_PER_PAGE + 1),
    )
    label_ids_df = broadcast(
        dictionary_df.select(struct(*label_cols).alias("_values"), "_label")
    )
    pages_df, num_pages_with_duplicates = materialize_with_aggregates(
        lookup.rows.select(key, struct(*label_cols).alias("_values"))
        .join(label_ids_df, "_values")
        .groupBy(page.alias("_page"))
        .agg(collect_list(struct(key, "_label")).alias("_entries"))
        .select(
            "_page",
            col("_entries")[key].alias("_keys"),
            col("_entries._label").alias("_labels"),
        ),
        count_if(size(array_distinct("_keys")) < size("_keys")),
    )

    def join_labels(df: DataFrame) -> DataFrame:
        label_id = get(
            "_labels", array_position("_keys", col(key)).cast("int") - 1
        ).alias("_label")
        encoded_df = df.join(broadcast(pages_df), page == col("_page"), "left").select(
            *df.columns, label_id
        )
        return encoded_df.join(
            broadcast(dictionary_df.drop("count")), "_label", "left"
        ).drop("_label")

    return None if num_pages_with_duplicates else join_labels
