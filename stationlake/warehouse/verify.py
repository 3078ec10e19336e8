"""Row count and key uniqueness checks for warehouse tables and views."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from stationlake.gold.views import GOLD_VIEWS
from stationlake.operators.combine import create_local_df, union_all
from stationlake.quality.rules import row_count
from stationlake.warehouse.measurements import EXTENT_METRICS, compute_stored_metrics
from stationlake.warehouse.store import LAYER_BY_RELATION, Warehouse
from stationlake.warehouse.tables import (
    ALL_TABLES,
    DIM_MUNICIPALITIES,
    LAYER_TABLES,
    Table,
)

log = logging.getLogger(__name__)

RELATION_NAMES = tuple(relation.name for relation in (*LAYER_TABLES, *GOLD_VIEWS))

_RELATION_STATS_DDL = "layer string, relation_name string, kind string, row_count bigint, first_date date, last_date date"


def get_relation_stats(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and view with its layer, kind, current row count and date range."""
    return create_local_df(
        warehouse.spark, _RELATION_STATS_DDL, _collect_relation_stats(warehouse)
    )


def verify(warehouse: Warehouse) -> DataFrame:
    """Return the ``get_relation_stats`` columns plus ``is_empty`` and ``layer_total``, warning about empty relations."""
    stats = _collect_relation_stats(warehouse)
    layer_totals = Counter()
    for layer, name, _, num_rows, *_ in stats:
        layer_totals[layer] += num_rows
        if num_rows:
            log.info("%s.%s holds %d rows", layer, name, num_rows)
        else:
            log.warning("%s.%s is empty", layer, name)
    report_rows = [
        (layer, name, kind, num_rows, *dates, not num_rows, layer_totals[layer])
        for layer, name, kind, num_rows, *dates in stats
    ]
    return create_local_df(
        warehouse.spark,
        f"{_RELATION_STATS_DDL}, is_empty boolean, layer_total bigint",
        report_rows,
    )


def _collect_relation_stats(warehouse: Warehouse) -> list[tuple]:
    stats = []
    metrics = dict.fromkeys(RELATION_NAMES, EXTENT_METRICS) | {
        DIM_MUNICIPALITIES.name: [row_count()]
    }
    for name, values in compute_stored_metrics(warehouse, metrics).items():
        num_rows, first_date, last_date, *_ = (
            None if value is None else int(value) for value in (*values, None, None)
        )
        stats.append(
            (
                LAYER_BY_RELATION[name],
                name,
                "view" if LAYER_BY_RELATION[name] == "gold" else "table",
                num_rows,
                first_date,
                last_date,
            )
        )
    return stats


def count_rows_and_keys(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys`` per table to audit key uniqueness, which Parquet does not enforce."""
    return union_all(
        warehouse.read(table.name).agg(
            lit(table.name).alias("relation_name"),
            count("*").alias("row_count"),
            count_distinct(*table.key).alias("distinct_keys"),
        )
        for table in tables
    )
