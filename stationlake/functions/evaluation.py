"""Helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters read the column instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression. It does not push a
    filter on a generator's output below that generator, even if it produces a single row.
    """
    return explode(array(value))
