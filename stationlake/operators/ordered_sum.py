"""Deterministic, ordered summation of doubles for groups of any size.

Floating-point addition is not associative, and Spark's ``sum`` does not guarantee an order. Near a rounding
boundary the order determines the last digit, so a published value could otherwise change between runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from stationlake.functions.numbers import array_sum
from stationlake.operators.segments import with_segments
from stationlake.sources.storage import Scratch, materialize

BLOCK_SIZE = 100_000


def ordered_sums(terms: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Sum (group, position, term) rows sequentially by ``position``, returning one (group, total) row per group.

    ``group`` must not be null, but may be a struct with null fields. A task holds at most ``block_size`` terms
    of a group at a time.
    """
    row_index = (
        row_number().over(Window.partitionBy("group", "segment").orderBy("position"))
        - 1
    )
    block_id = struct("segment", floor(row_index / block_size).alias("number"))
    sorted_terms = sort_array(collect_list(struct("position", "term")))["term"].alias(
        "terms"
    )
    terms_with_block = with_segments(terms, ["group", "position"]).withColumn(
        "block", block_id
    )
    blocks = terms_with_block.groupBy("group", "block").agg(sorted_terms)
    with Scratch(terms.sparkSession) as scratch:
        return materialize(
            _sum_blocks_speculatively(
                scratch.materialize(blocks, "sum-blocks"), scratch
            ),
            "sums",
        )


def _sum_blocks_speculatively(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Sum blocks in parallel from estimated start totals, iterating until each start equals the previous block's end.

    Each iteration finalizes at least one more block. In practice this converges in a few iterations, because a
    block's contribution barely depends on its start total.
    """
    seeded_blocks = blocks.withColumn("start", lit(0.0))
    previous_totals = None
    while True:
        step = struct(
            "block", "start", array_sum(col("terms"), col("start")).alias("end")
        )
        steps = seeded_blocks.groupBy("group").agg(
            sort_array(collect_list(step)).alias("steps")
        )
        totals = scratch.materialize(
            steps.withColumn("totals", _running_totals(col("steps"))), "sum-chains"
        )
        if previous_totals:
            scratch.release(previous_totals)
        new_starts = F.slice("totals", 1, array_size("steps"))
        if totals.filter(new_starts != col("steps.start")).isEmpty():
            return totals.select("group", element_at("totals", -1).alias("total"))
        estimates = totals.select(
            "group",
            inline(arrays_zip("steps.block", new_starts)).alias("block", "start"),
        )
        seeded_blocks = blocks.join(estimates, ["group", "block"])
        previous_totals = totals


def _running_totals(steps: Column) -> Column:
    """Return the running total before each block and after the last one.

    A total is exact if the preceding blocks' start totals were correct, and an estimate otherwise.
    """

    def append_total(acc: Column, step: Column) -> Column:
        before = element_at(acc, -1)
        after = when(before == step["start"], step["end"]).otherwise(
            before + (step["end"] - step["start"])
        )
        return concat(acc, array(after))

    return aggregate(steps, array(lit(0.0)).cast("array<double>"), append_total)
