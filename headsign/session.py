"""Spark session setup and materialization of intermediate results to shared storage."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    from_json,
    inline,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, StructType

from headsign.files import Folder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed data compresses about 20x, so even small files and shuffle blocks are costly to process.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every load cycle runs the same few hundred small stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Compressed call data per task. This uses about 200 MB of memory when sorted or grouped.
TASK_BYTES = 2**23
# Above this many tasks per stage, it is cheaper to use larger tasks and let them spill.
MAX_TASKS = 20_000
# A task may sort or group an entire row group, which uses about 250 MB at this row count.
MAX_GROUP_ROWS = 2**20
MAX_FOOTERS_SAMPLED = 16
# Memory limit for a broadcast key set, and the overhead per key on top of its string bytes.
MAX_KEY_SET_BYTES = 2**25
KEY_OVERHEAD_BYTES = 64
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
OPEN_COST_BYTES_CONF = "spark.sql.files.openCostInBytes"
ADVISORY_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_stages_written: ContextVar[list[Folder] | None] = ContextVar(
    "stages_written", default=None
)
_sizing_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("headsign")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the cluster shares."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="headsign-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/headsign-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared scratch directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so use it for the lookup side of a join: the result is broadcast only
    if it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise Spark uses a shuffle join,
    where adaptive query execution (AQE) can split skewed partitions.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    if (stage_dirs := _stages_written.get()) is not None:
        stage_dirs.append(Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal, avoiding the Python task of ``createDataFrame``."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def estimate_split_count(df: DataFrame) -> int:
    """Estimate the number of input splits for ``df`` from its file count and size."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return max(len(df.inputFiles()), _size(df) // sql_conf.filesMaxPartitionBytes())


def has_large_row_groups(df: DataFrame) -> bool:
    """Check a sample of the Parquet footers of ``df`` for row groups too large to fit in memory.

    A row group is always read by a single task, regardless of the split size.
    """
    jvm = df.sparkSession._jvm
    session_state = df.sparkSession._jsparkSession.sessionState()
    parquet = jvm.org.apache.parquet.hadoop
    hadoop_conf = session_state.newHadoopConf()
    as_uri = jvm.java.net.URI
    as_path = jvm.org.apache.hadoop.fs.Path
    as_file = parquet.util.HadoopInputFile.fromPath
    open_file = parquet.ParquetFileReader.open

    def has_large_first_row_group(path: str) -> bool:
        with closing(open_file(as_file(as_path(as_uri(path)), hadoop_conf))) as reader:
            row_groups = reader.getRowGroups()
            return (
                not row_groups.isEmpty()
                and row_groups.get(0).getRowCount() > MAX_GROUP_ROWS
            )

    files = sorted(path for path in df.inputFiles() if path.endswith(".parquet"))
    return any(
        map(has_large_first_row_group, files[:: len(files) // MAX_FOOTERS_SAMPLED + 1])
    )


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the materialized string keys are small enough."""
    threshold = (
        keys.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if _size(keys) <= threshold:
        return True
    key_bytes = octet_length(concat_ws("", *keys.columns)) + KEY_OVERHEAD_BYTES
    return (keys.agg(F.sum(key_bytes)).first()[0] or 0) <= MAX_KEY_SET_BYTES


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized string join keys if they are small enough.

    Use this when joining to a much larger table. Spark's threshold ignores the size of the other
    side, so it would shuffle the entire history even if the keys were only just over the limit.
    """
    return broadcast(keys) if can_broadcast_keys(keys) else keys


def tune_partitions_for_scan(df: DataFrame) -> DataFrame:
    """Tune the session's partition settings for a scan of feed data and return ``df`` unchanged.

    Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions, so tasks
    would spill as the history grows. This increases the partition count instead. The settings
    persist for the session. Stricter existing values are kept, and small scans change nothing.
    """
    spark, size_bytes = df.sparkSession, _size(df)
    if size_bytes <= TASK_BYTES:
        return df
    sql_conf = spark._jsparkSession.sessionState().conf()
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = max(TASK_BYTES, size_bytes // MAX_TASKS)
    # With Spark's default file open cost, a split of this size would hold only two small files.
    limits = {
        MAX_PARTITION_BYTES_CONF: task_bytes,
        ADVISORY_PARTITION_BYTES_CONF: task_bytes,
        OPEN_COST_BYTES_CONF: task_bytes // 32,
    }
    # AQE coalesces these partitions for smaller shuffles.
    num_partitions = min(2 * size_bytes // TASK_BYTES, MAX_TASKS)
    with _sizing_lock:
        for conf_key, limit in limits.items():
            if limit < as_bytes(spark.conf.get(conf_key)):
                spark.conf.set(conf_key, limit)
        if num_partitions > sql_conf.numShufflePartitions():
            spark.conf.set(INITIAL_PARTITIONS_CONF, num_partitions)
    return df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the staging directories that :func:`materialize` created within the block."""
    stage_dirs: list[Folder] = []
    token = _stages_written.set(stage_dirs)
    try:
        yield
    finally:
        _stages_written.reset(token)
        for stage_dir in stage_dirs:
            stage_dir.delete()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint after each write."""

    def __init__(self) -> None:
        self._last: list[Folder] = []

    def advance(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint with :func:`materialize_measured`. The previous result becomes unreadable."""
        stage_dirs: list[Folder] = []
        context = copy_context()
        context.run(_stages_written.set, stage_dirs)
        result = context.run(materialize_measured, df, **metrics)
        for stage_dir in self._last:
            stage_dir.delete()
        self._last = stage_dirs
        if (outer_stage_dirs := _stages_written.get()) is not None:
            outer_stage_dirs.extend(stage_dirs)
        return result


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        # Wrap each task separately, because every thread needs its own copy of the job properties.
        targets = [inheritable_thread_target(spark)(task) for task in tasks]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _size(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
