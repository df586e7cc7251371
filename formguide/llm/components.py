"""Distributed connected components, computed without collecting edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from formguide.runtime import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every node that can reach a smaller id.

    ``pairs`` is an edge list with two id columns. Each node points to its smallest neighbour. Each iteration
    hooks its other smaller neighbours to that parent and halves path lengths by pointer jumping. Adjacency
    lists are never collected: minima are partially aggregated before the shuffle, and both joins read
    materialized tables, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    directed_edges = pairs.select(
        greatest(*pairs.columns).alias("id"), least(*pairs.columns).alias("parent")
    )
    edges = materialize(directed_edges.filter(col("id") != col("parent")).distinct())
    while True:
        min_parents = materialize_as_parquet(
            edges.groupBy("id").agg(F.min("parent").alias("component"))
        )
        hook_edges = edges.join(min_parents, "id").filter(
            col("parent") != col("component")
        )
        grandparents = min_parents.join(
            min_parents.toDF("component", "beyond"), "component", "left"
        )
        next_edges = grandparents.select(
            "id",
            coalesce("beyond", "component").alias("parent"),
            col("beyond").isNotNull().alias("moved"),
        ).union(hook_edges.select("parent", "component", lit(True)))
        edges, metrics = materialize_with_metrics(
            next_edges.groupBy("id", "parent").agg(F.max("moved").alias("moved")),
            moved=count_if("moved"),
        )
        if not metrics["moved"]:
            return min_parents


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to the row's own ``id`` when no smaller id is reachable."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
