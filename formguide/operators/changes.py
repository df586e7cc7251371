"""Change detection between two versions of a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def changed_features(
    old: DataFrame, new: DataFrame, features: Sequence[str], tolerance: float = 1e-6
) -> DataFrame:
    """Return a row per team and feature that was ``added``, ``removed``, or ``changed`` by more than ``tolerance``."""
    old_value = col("old_value")
    new_value = col("new_value")
    kind = (
        when(old_value.isNull() & new_value.isNotNull(), "added")
        .when(old_value.isNotNull() & new_value.isNull(), "removed")
        .when(F.abs(new_value - old_value) > tolerance, "changed")
    )
    old_unpivoted = old.unpivot("team", list(features), "feature", "old_value")
    new_unpivoted = new.unpivot("team", list(features), "feature", "new_value")
    joined = old_unpivoted.join(new_unpivoted, ["team", "feature"], "full")
    return joined.filter(kind.isNotNull()).select(
        "team", "feature", kind.alias("change_kind"), old_value, new_value
    )
