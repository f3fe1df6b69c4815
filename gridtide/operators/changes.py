"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key: the keys, `change_type`, and the structs `old` and `new`.

    `change_type` is 'added', 'removed' or 'changed'; the struct for a missing side is null.
    """
    values = struct(*(name for name in new_df.columns if name not in keys))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.select(*keys, values.alias("old"))
        .join(new_df.select(*keys, values.alias("new")), list(keys), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*keys, change_type.alias("change_type"), "old", "new")
    )
