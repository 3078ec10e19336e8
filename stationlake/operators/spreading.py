"""Value propagation across multiple graphs, one hop per iteration."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from stationlake.sources.storage import Scratch, create_scratch_folder


def propagate_means(edges: DataFrame) -> DataFrame:
    """Iteratively fill each node that has no value with the mean of its non-null sources.

    ``edges`` has a (graph, node, source, value) row for every source of every unfilled node, where ``value`` is
    the source's integer value or null. Means are rounded half away from zero, and values never change once
    set. Returns (graph, node, value, step, sources) for the nodes that were filled.

    An unfilled node can only receive a value from the frontier, the nodes filled in the previous iteration. The edges
    are therefore materialized once; each iteration joins only the frontier and appends only the newly filled nodes.
    """
    spark = edges.sparkSession
    output_dir = create_scratch_folder(spark, "filled")
    with Scratch(spark) as scratch:
        all_edges = scratch.materialize(edges, "links")
        messages, pending = all_edges.filter(isnotnull("value")), all_edges.filter(
            isnull("value")
        ).drop("value")
        for step in count(1):
            means = _aggregate_means(messages, step)
            means.write.mode("append").parquet(output_dir)
            filled = spark.read.schema(means.schema).parquet(output_dir)
            frontier = filled.filter(col("step") == step).select(
                "graph", col("node").alias("source"), "value"
            )
            if not frontier.count():
                return filled
            messages = pending.join(frontier, ["graph", "source"]).join(
                filled, ["graph", "node"], "left_anti"
            )


def _aggregate_means(messages: DataFrame, step: int) -> DataFrame:
    mean = F.round(F.sum("value").cast("decimal(20,0)") / F.count("*")).cast("bigint")
    return messages.groupBy("graph", "node").agg(
        mean.alias("value"), lit(step).alias("step"), F.count("*").alias("sources")
    )
