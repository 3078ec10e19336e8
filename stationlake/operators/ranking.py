"""Full rankings that avoid sorting an entire group in a single task."""

from collections.abc import Sequence


def build_score_ranks_sql(
    relation: str, partition_cols: Sequence[str], score_col: str, weight: str = "1"
) -> str:
    """Build SQL that ranks the distinct ``score_col`` values per ``partition_cols`` group, in descending order.

    ``rank()`` partitioned by date would sort all rows for a date in one task. However, a row's rank is one plus
    the number of rows with a higher score, and stored measures have bounded cardinality. The query therefore
    counts rows per score and runs the window over those counts; the caller joins ``score_rank`` back on the
    partition and score columns. As with ``rank()``, ties share a rank and leave gaps.

    ``weight`` is the number of rows each input row represents, for use when ``relation`` is pre-aggregated.
    """
    keys = ", ".join(partition_cols)
    return f"""
        SELECT {keys}, {score_col},
               1 + sum(tied) OVER (PARTITION BY {keys} ORDER BY {score_col} DESC) - tied AS score_rank
        FROM (SELECT {keys}, {score_col}, sum({weight}) AS tied FROM {relation} GROUP BY {keys}, {score_col})
    """
