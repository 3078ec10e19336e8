"""Applies quality rules as a short-circuit cascade, ordered by rejections per unit of cost.

Evaluation stops at the first rule that rejects a document, so rule order determines the cost. The order is chosen
by profiling a sample. The same rules apply to every document, and the order never affects which documents pass.
All rules run as Spark expressions, without shuffling the corpus.

Null text is treated as empty. Each row is evaluated independently, regardless of its doc_id.
"""

import time
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from stationlake.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    TokenizedText,
    apply_to_text,
    split_text,
)
from stationlake.sources.storage import cached

SAMPLE_ROWS = 1000

# Smaller costs are indistinguishable from timing noise.
_MIN_COST_SECONDS = 0.005


class RuleEstimate(NamedTuple):
    """A rule's measured cost and rejections on the sample."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]
    """IDs of the sample rows that the rule rejects."""


def profile_rules(
    docs_df: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Time each rule separately on about ``sample_rows`` random documents, subtracting a no-op rule's overhead."""
    fraction = min(1.0, sample_rows / max(docs_df.count(), 1))
    raw_sample_df = docs_df.select("text").sample(fraction, seed=0).repartition(4)
    tokenized = split_text(col("text"))
    with cached(
        raw_sample_df.select(
            monotonically_increasing_id().alias("row"), tokenized.alias("text")
        )
    ) as sample_df:

        def profile_rule(rule: Rule) -> RuleEstimate:
            is_rejected = rule.rejects(
                TokenizedText(*(col("text")[name] for name in TokenizedText._fields))
            )
            rejected_ids_df = sample_df.select(when(is_rejected, col("row")))
            start_time = time.perf_counter()
            rejected = frozenset(
                row_id for (row_id,) in rejected_ids_df.collect() if row_id is not None
            )
            return RuleEstimate(rule, time.perf_counter() - start_time, rejected)

        noop_rule = Rule("idle", lambda text: isnull(text.raw))
        overhead = min(profile_rule(noop_rule).seconds for _ in range(2))
        return [
            estimate._replace(
                seconds=max(estimate.seconds - overhead, _MIN_COST_SECONDS)
            )
            for estimate in map(profile_rule, rules)
        ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Order rules greedily by rejections per second, counting only rows that pass the earlier rules."""
    remaining = list(estimates)
    rejected = frozenset()
    order = []
    while remaining:
        best = max(remaining, key=partial(_rejections_per_second, rejected))
        remaining.remove(best)
        order.append(best.rule)
        rejected |= best.rejected
    return order


def plan_cascade(
    docs_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Return the rules in the order estimated to be cheapest for these documents."""
    return order_rules(profile_rules(docs_df, rules, sample_rows))


def first_rejection(order: Sequence[Rule], text: TokenizedText) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rule.rejects(text), rule.name) for rule in order),
        lit(None).cast("string")
    )


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add or replace the ``rejected_by`` column with the name of a rule that rejects the document, or null."""
    order = plan_cascade(docs_df, rules, sample_rows)
    return docs_df.withColumn(
        "rejected_by", apply_to_text(col("text"), partial(first_rejection, order))
    )


def drop_low_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns."""
    order = plan_cascade(docs_df, rules, sample_rows)
    return docs_df.filter(
        apply_to_text(col("text"), partial(first_rejection, order)).isNull()
    )


def _rejections_per_second(rejected: frozenset[int], estimate: RuleEstimate) -> float:
    """Return new rejections per second, smoothed by 0.5 so that rules with no rejections are ordered by cost."""
    return (len(estimate.rejected - rejected) + 0.5) / estimate.seconds
