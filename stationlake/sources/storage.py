"""File system helpers and scratch storage for any Hadoop-compatible file system shared by the cluster."""

import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Keep row groups small: Spark reads thousands of rows from one at a time, and a JSON payload can be hundreds of kB.
PAYLOAD_ROW_GROUP_BYTES = 16 * 1024 * 1024

_MAX_FAN_OUT = 16


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden ones as Spark does. Empty if the folder is missing."""
    return sorted(name for name, _ in _list_visible_entries(spark, folder))


def _list_visible_entries(spark: SparkSession, folder: str) -> list[tuple]:
    file_system, hadoop_path = _resolve(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    entries = ((status.getPath().getName(), status) for status in statuses)
    return [
        (name, status) for name, status in entries if not name.startswith(("_", "."))
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def get_modification_time(spark: SparkSession, path: str, time_zone: str) -> datetime:
    """Return a file's modification time as a naive datetime in ``time_zone``."""
    file_system, hadoop_path = _resolve(spark, path)
    epoch_seconds = file_system.getFileStatus(hadoop_path).getModificationTime() / 1000
    return datetime.fromtimestamp(epoch_seconds, ZoneInfo(time_zone)).replace(
        tzinfo=None
    )


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return each file's size in bytes, excluding hidden files as Spark does. Empty if the folder is missing."""
    return {
        name: status.getLen() for name, status in _list_visible_entries(spark, folder)
    }


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small marker file. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in place. This is not atomic, so an interrupted write may leave a partial file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use this on uniquely named folders that the caller created in this run."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def unique_attempt_options() -> dict[str, str]:
    """Return write options with a random application attempt ID, so only this write's files are committed.

    The output committer publishes all task output under its attempt ID. With the default of 0, that would
    include files left behind by a killed job and produce duplicate rows.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))}


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also gives
    downstream steps column pruning and size statistics for join planning.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, purpose))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").option(
        "parquet.block.size", PAYLOAD_ROW_GROUP_BYTES
    ).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class Scratch:
    """Context manager for temporary tables. On exit, it deletes only the folders it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for df in list(self._folders):
            self.release(df)

    def materialize(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize a DataFrame like the module-level ``materialize``, and track its folder for cleanup."""
        folder = create_scratch_folder(self._spark, purpose)
        df = _store(rows, folder)
        self._folders[df] = folder
        return df

    def release(self, df: DataFrame) -> None:
        """Delete a temporary table early. Only call this once no remaining action depends on it."""
        remove_temp_folder(self._spark, self._folders.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across more cores before expensive work. Large scans are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(num_cores, _MAX_FAN_OUT * num_splits))
        if 0 < num_splits <= num_cores
        else rows
    )
