"""Row-level differences between two versions of a keyed table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

# Values of the `change` column.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "same"


def compare_versions(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    previous_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key in either version, with its `change` type and new values (null if deleted).

    `previous_cols` maps additional output column names to the source columns whose old values they hold.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    joined_df = old_df.select(*keys, struct(*value_cols).alias("_old")).join(
        new_df.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
    )
    before, after = col("_old"), col("_new")
    change_type = (
        when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .when(before == after, UNCHANGED)
        .otherwise(UPDATE)
    )
    return joined_df.select(
        *keys,
        change_type.alias("change"),
        "_new.*",
        *(before[source].alias(name) for name, source in (previous_cols or {}).items()),
    )
