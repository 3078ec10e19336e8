"""A salted lookup join that spreads hot keys across tasks without relying on AQE skew handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stationlake.sources.storage import materialize


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return (_hash, _salts) for each key with more rows than the average shuffle partition.

    ``_salts`` is the number of average-sized partitions the key would fill. There are always fewer hot keys than
    shuffle partitions, and each takes 16 bytes, so the result is safe to broadcast regardless of the size of ``df``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(df.count() / num_partitions, 1)
    salts = df.groupBy(xxhash64(key).alias("_hash")).agg(
        ceil(count("*") / rows_per_partition).alias("_salts")
    )
    return materialize(salts.filter("_salts > 1"), "hot-keys")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: Column
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df`` on a join key that may be arbitrarily skewed. Null keys never match.

    Rows with a hot key are salted by a hash of ``row_id``, which should distinguish them. Hashing keeps the salt
    deterministic across task retries. The matching lookup row is replicated once per salt, adding fewer rows in total
    than there are shuffle partitions. ``df`` is scanned three times; the first two scans read at most the key column.
    """
    hot_keys_df = broadcast(hot_keys(df, key))
    key_hash = xxhash64(col(key).cast(df.schema[key].dataType))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_hash", key_hash).join(hot_keys_df, "_hash", "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    # Materializing gives Spark accurate size statistics, so it can decide whether df needs a shuffle at all.
    replicated = materialize(
        with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1))), "salted-table"
    )
    return (
        with_salt(df, pmod(xxhash64(row_id), num_salts))
        .join(replicated, [key, "_salt"], "left")
        .drop("_salt")
    )
