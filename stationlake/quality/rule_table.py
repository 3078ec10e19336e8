"""User-defined data quality rules, configured in a table instead of in code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    get,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StructType

from stationlake.operators.combine import create_empty_df, union_all
from stationlake.quality import rules
from stationlake.quality.rules import Metric

_MEASUREMENT_SCHEMA = "measurement string, observed double, is_valid boolean"


def evaluate_rule_table(
    rule_table: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row (rule_id, observed, status) per rule, where status is pass, fail or invalid.

    Each rule specifies a dataset, metric, column_names, comparator and threshold. A malformed or unsupported
    rule is marked invalid without affecting the others. A measurement shared by several rules is computed once.
    """
    has_valid_comparison = (
        col("comparator").isin(*rules.COMPARATORS)
        & isnotnull("threshold")
        & ~isnan("threshold")
    )
    key_columns = ["dataset", "metric", "column_names"]
    keyed_rules = rule_table.withColumn(
        "measurement", when(has_valid_comparison, to_json(struct(*key_columns)))
    )
    # Collect to the driver: the rules are configuration and are needed to build the query plan.
    metric_specs = (
        keyed_rules.filter(has_valid_comparison)
        .select("measurement", *key_columns)
        .distinct()
        .collect()
    )

    measurement_dfs = [
        create_empty_df(
            rule_table.sparkSession, StructType.fromDDL(_MEASUREMENT_SCHEMA)
        )
    ]
    for name, df in datasets.items():
        schema = df.schema
        resolved_metrics = (
            (spec.measurement, _resolve_metric(spec, schema))
            for spec in metric_specs
            if spec.dataset == name
        )
        metrics = {
            measurement: metric for measurement, metric in resolved_metrics if metric
        }
        if metrics:
            measurement = get(lit(list(metrics)), "metric_index").alias("measurement")
            metrics_df = rules.measure(df, list(metrics.values()))
            measurement_dfs.append(
                metrics_df.select(measurement, "observed", lit(True).alias("is_valid"))
            )

    passed = rules.meets_threshold("observed", "comparator", "threshold")
    status = when(isnull("is_valid"), "invalid").when(passed, "pass").otherwise("fail")
    return keyed_rules.join(union_all(measurement_dfs), "measurement", "left").select(
        "rule_id", "observed", status.alias("status")
    )


def enforce_rule_table(results: DataFrame) -> None:
    """Raise ``QualityGateError`` if any ``evaluate_rule_table`` result is a failure. Invalid rules are ignored."""
    if failures := results.filter(col("status") == "fail").collect():
        raise rules.QualityGateError(failures, "rule {rule_id} observed {observed}")


def _resolve_metric(spec: Row, schema: StructType) -> Metric | None:
    """Return the metric a rule specifies, or None if it is unknown or its columns are missing or incompatible."""
    if spec.metric == "row_count":
        return rules.row_count()
    columns = spec.column_names
    if not columns or not set(columns) <= set(schema.names):
        return None
    is_numeric = isinstance(schema[columns[0]].dataType, NumericType)
    match spec.metric, columns:
        case "duplicate_count", _:
            return rules.duplicate_count(*sorted(set(columns)))
        case "missing_count", [column]:
            return rules.missing_count(column)
        case "min", [column] if is_numeric:
            return rules.minimum(column)
        case "max", [column] if is_numeric:
            return rules.maximum(column)
    return None
