"""Declared schemas and readers for the raw telemetry tables.

Every table is an image of files as they land on disk: one row per file, per
text line or per CSV record, keyed by the file's relative path. Schemas are
declared, never inferred, so a reader never scans data to learn its shape and
Parquet column pruning and filter pushdown always apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DBL = T.DoubleType()
_BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MANIFEST = _struct(
    ("success", _BOOL),
    ("db_failure", _BOOL),
    ("benchmark_failure", _BOOL),
    ("benchmark_timeout", _BOOL),
    ("name", _STR),
    ("commit", _STR),
    ("database", _struct(
        ("taskset_start", _INT), ("taskset_end", _INT), ("taskset_step", _INT),
        ("threadpool_size", _INT), ("flags", T.ArrayType(_STR)))),
    ("benchmark", _struct(
        ("kill_min", _INT), ("name", _STR), ("output_name", _STR),
        ("taskset_start", _INT), ("taskset_end", _INT), ("taskset_step", _INT))),
    ("benchbase", _struct(
        ("trigger_signal", _STR), ("jvm_heap_size", _INT), ("jvm_arguments", T.ArrayType(_STR)))),
    ("patch", _struct(
        ("global_quiescence", _BOOL), ("patch_group", _STR), ("skip_patch_file", _BOOL),
        ("apply_all_patches_at_once", _BOOL), ("measure_vma", _BOOL), ("patch_only_active", _BOOL),
        ("single_as_for_each_thread", _BOOL), ("time", _INT), ("every", _DBL))),
)

SECTION = _struct(("name", _STR), ("size_bytes", _LONG), ("type", _STR))

SCHEMAS: dict[str, T.StructType] = {
    "run_manifests": _struct(
        ("run_path", _STR), ("status_file", _STR), ("manifest", MANIFEST), ("config_xml", _STR)),
    "request_log": _struct(
        ("run_path", _STR), ("transaction_type", _INT), ("transaction_name", _STR),
        ("start_time_us", _DBL), ("latency_us", _DBL), ("worker_id", _INT), ("phase_id", _INT)),
    "marker_log": _struct(
        ("run_path", _STR), ("line_no", _LONG), ("application", _STR), ("time", _DBL), ("latency_us", _LONG)),
    "event_log": _struct(("log_path", _STR), ("line_no", _LONG), ("line", _STR)),
    "redis_logs": _struct(("log_path", _STR), ("line_no", _LONG), ("line", _STR)),
    "patch_objects": _struct(
        ("object_path", _STR), ("size_bytes", _LONG), ("sections", T.ArrayType(SECTION))),
    "fork_requests": _struct(
        ("trial_path", _STR), ("thread_id", _INT), ("latency_ms", _DBL), ("time", _DBL)),
    "fork_actions": _struct(
        ("trial_path", _STR), ("line_no", _LONG), ("latency_kernel_ms", _DBL), ("latency_kernel_time", _DBL),
        ("latency_switch_ms", _DBL), ("latency_switch_time", _DBL), ("pte_size_kb", _LONG)),
    "rollout_requests": _struct(
        ("trace_path", _STR), ("start", _DBL), ("end", _DBL), ("latency_ms", _DBL),
        ("version", _INT), ("worker", _INT)),
    "commit_logs": _struct(("log_path", _STR), ("line_no", _LONG), ("line", _STR)),
    "commit_lists": _struct(("list_path", _STR), ("line_no", _LONG), ("line", _STR)),
    "stack_samples": _struct(("profile_path", _STR), ("sample_no", _LONG), ("block", _STR)),
    "disassembly": _struct(("object_path", _STR), ("block_no", _LONG), ("block", _STR)),
    "manifest_files": _struct(("run_path", _STR), ("text", _STR)),
    "build_objects": _struct(("object_path", _STR), ("content", T.BinaryType())),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a file or a folder of Parquet files)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream.

    The path is given as a one-name glob so that the table may be a single
    Parquet file or a folder that keeps receiving new files.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Tables:
    """Lazy access to the raw tables below one folder: ``Tables(spark, root).request_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Wrap DataFrames already in hand (for example a suite's slice of the raw tables)."""
        tables = cls(spark, "")
        tables._cache.update(frames)
        return tables
