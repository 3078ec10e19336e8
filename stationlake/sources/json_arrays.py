"""Read and write envelopes as multi-line JSON arrays, the exchange format used by single-node tools.

A JSON array is not splittable, so a large file is written as a ``file_name=<name>`` folder of part files,
each a small, complete array. The reader accepts both plain files and these partitioned folders.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    isnotnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from stationlake.functions.evaluation import prevent_pushdown
from stationlake.functions.json_text import array_elements
from stationlake.operators.segments import with_segments
from stationlake.operators.sizing import estimate_task_count
from stationlake.sources import storage

PART_BYTES = 8 * 1024 * 1024
SEGMENT_BYTES = 32 * 1024 * 1024

# A task reads each array as a single string, which the JVM limits to this many UTF-8 bytes.
MAX_FILE_BYTES = 2**30 - 64

_SAMPLE_INTERVAL_BYTES = 2048
_PART_PATH_PATTERN = r"/file_name=([^/]*)/part=\d+/[^/]+$"


def write_array_files(
    records_df: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> None:
    """Write (record_id, file_name, envelope) records to a new folder, preserving their content and order.

    Every envelope must be valid JSON. A part file exceeds ``part_bytes`` by at most one envelope.
    """
    # Split each segment into parts independently; the part names still sort in record order.
    segment_key = ["file_name", "segment"]
    size = octet_length("envelope")
    byte_offset = (
        F.sum(size).over(Window.partitionBy(*segment_key).orderBy("record_id")) - size
    )
    sorted_envelopes = sort_array(collect_list(struct("record_id", "envelope")))[
        "envelope"
    ]
    parts_df = (
        _with_size_balanced_segments(
            records_df.select("record_id", "file_name", "envelope")
        )
        .withColumn("number", floor(byte_offset / part_bytes))
        .groupBy(*segment_key, "number")
        .agg(
            concat(lit("[\n"), array_join(sorted_envelopes, ",\n"), lit("\n]")).alias(
                "text"
            )
        )
        .select(
            url_encode("file_name").alias("file_name"),
            format_string("%09d%09d", "segment", "number").alias("part"),
            "text",
        )
    )
    parts_df.write.partitionBy("file_name", "part").text(folder)


def _with_size_balanced_segments(df: DataFrame) -> DataFrame:
    """Add a ``segment`` column that range-partitions the records into about ``SEGMENT_BYTES`` per task.

    Spark balances range partitions by row count, but archive envelopes are much larger than forecast envelopes.
    To weight the sampling by size, each record gets temporary placeholder rows in proportion to its length.
    """
    sort_key = ["file_name", "record_id"]
    size = coalesce(octet_length("envelope"), lit(0))
    num_tasks = estimate_task_count(
        df.sparkSession, df.agg(F.sum(size)).first()[0] or 0, SEGMENT_BYTES
    )
    if num_tasks == 1:
        return with_segments(df, sort_key)
    replica_index = explode(sequence(lit(0), floor(size / _SAMPLE_INTERVAL_BYTES)))
    is_record = col("mark") == 0
    weighted_df = df.withColumn("mark", replica_index).withColumn(
        "envelope", when(is_record, col("envelope"))
    )
    return (
        with_segments(weighted_df, sort_key, num_tasks)
        .filter(is_record)
        .drop("mark")
        .repartitionById(num_tasks, col("segment"))
    )


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON array files at or under ``path`` as one (file_name, record_position, envelope) row per element.

    Elements are kept as raw strings, so a malformed value in one cannot affect the others. A missing path or a
    file that is not a JSON array raises an error instead of returning an empty result.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no JSON array file at {path}")
    if oversized := [
        name
        for name, size in storage.get_file_sizes(spark, path).items()
        if size > MAX_FILE_BYTES
    ]:
        raise ValueError(
            f"Too large for one JSON array; land it in parts or as JSON Lines: {', '.join(oversized)}"
        )
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    arrays_df = files_df.select(
        col("_metadata.file_path").alias("part_path"),
        prevent_pushdown(array_elements(col("value"))).alias("texts"),
    ).filter(isnotnull("texts"))
    # The outer explode keeps a row for an empty array, which distinguishes it from a corrupt or empty file.
    elements_df = storage.materialize(
        arrays_df.select(
            "part_path", posexplode_outer("texts").alias("index", "envelope")
        ),
        "array-elements",
    )
    counts_df = elements_df.groupBy("part_path").agg(count("index").alias("count"))
    _validate_all_files_read(files_df.inputFiles(), counts_df)

    # A partition folder name is escaped three times: by the writer, as a partition value and as a URI.
    folder_name = url_decode(
        _decode_uri(_decode_uri(regexp_extract("part_path", _PART_PATH_PATTERN, 1)))
    )
    base_name = _decode_uri(substring_index("part_path", "/", -1))
    file_name = when(col("part_path").rlike(_PART_PATH_PATTERN), folder_name).otherwise(
        base_name
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("part_path")
    )
    parts_df = counts_df.withColumn("file_name", file_name)
    offsets_df = parts_df.select(
        "part_path", "file_name", (running_count - col("count")).alias("offset")
    )
    # Broadcast the offsets (one row per file). Without the hint, Spark would sort or even broadcast the envelopes.
    return (
        elements_df.filter(isnotnull("index"))
        .join(broadcast(offsets_df), "part_path")
        .select(
            "file_name",
            (col("offset") + col("index") + 1).alias("record_position"),
            "envelope",
        )
    )


def _validate_all_files_read(file_uris: list[str], counts_df: DataFrame) -> None:
    if counts_df.count() < len(file_uris):
        parsed = {urlsplit(row.part_path).path for row in counts_df.toLocalIterator()}
        raise ValueError(
            f"Not a JSON array: {', '.join(uri for uri in file_uris if urlsplit(uri).path not in parsed)}"
        )


def _decode_uri(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
