"""YAML manifest files decoded into the run table, with a reason for every file that is turned away."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from patchlens.operators.runs import LIST_RUN_COLUMNS, RUN_COLUMNS
from patchlens.sources.tables import MANIFEST


def manifest_keys() -> dict[str, tuple[list[str], T.DataType]]:
    """Each column of the run table with the keys that lead to its value and the value's type."""
    keys = {}
    for column, source in RUN_COLUMNS:
        path, kind = source.split(".")[1:], MANIFEST
        for key in path:
            kind = kind[key].dataType
        keys[column] = path, kind
    return keys


def fits(value: Any, kind: T.DataType) -> bool:
    """Whether a decoded value can stand in a column; null fits every column."""
    if value is None or isinstance(kind, T.BooleanType):
        return value is None or isinstance(value, bool)
    if isinstance(value, bool):
        return False
    if isinstance(kind, T.IntegerType):
        return isinstance(value, int) and -(1 << 31) <= value < 1 << 31
    if isinstance(kind, T.DoubleType):
        return isinstance(value, float) or isinstance(value, int) and abs(value) < 1 << 1023
    if isinstance(kind, T.ArrayType):
        return isinstance(value, list) and all(one is not None and fits(one, kind.elementType) for one in value)
    # Escapes can spell halves of characters, which no text column can hold.
    return isinstance(value, str) and not any("\ud800" <= c <= "\udfff" for c in value)


def decode(text: str, keys: dict[str, tuple[list[str], T.DataType]]) -> dict[str, Any]:
    """A manifest's values by column, or only ``error``: what it lacks or why it can't be read."""
    import yaml

    try:
        manifest = yaml.load(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    except yaml.MarkedYAMLError as broken:
        return {"error": f"not well formed: {broken.problem}"}
    except (yaml.YAMLError, ValueError, OverflowError, RecursionError) as broken:
        return {"error": f"not well formed: {type(broken).__name__}"}
    if not isinstance(manifest, dict):
        return {"error": "not a mapping"}
    row = {}
    for column, (path, kind) in keys.items():
        value = manifest
        for depth, key in enumerate(path):
            if not isinstance(value, dict):
                return {"error": f"no section: {'.'.join(path[:depth])}"}
            if key not in value:
                return {"error": f"missing: {'.'.join(path[:depth + 1])}"}
            value = value[key]
        if not fits(value, kind):
            return {"error": f"wrong type: {'.'.join(path)}"}
        row[column] = float(value) if isinstance(kind, T.DoubleType) and value is not None else value
    return row


def decoded(text: Column) -> Column:
    """The run table's values of each manifest text, or the ``error`` that turns it away."""
    keys = manifest_keys()
    schema = T.StructType([T.StructField("error", T.StringType()), *[T.StructField(column, kind) for column, (_, kind) in keys.items()]])

    @F.arrow_udf(schema)
    def values(texts: pa.Array) -> pa.Array:
        return pa.array([decode(text or "", keys) for text in texts.to_pylist()], to_arrow_type(schema))

    return values(text)


def manifest_catalog(decoded_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every run's decoded manifest ``m`` as a row of the run table, and a quarantine of the files that can't be one.

    Returns ``(runs, quarantine)``. A file is turned away if it is not one well
    formed YAML 1.1 mapping, lacks a needed key or section, or has a value of
    another type than its column; ``error`` names the first such fault. A key
    whose value is null gives NULL. Lists are joined by semicolons.
    """
    columns = [F.array_join(f"m.{name}", ";").alias(name) if name in LIST_RUN_COLUMNS else F.col(f"m.{name}") for name, _ in RUN_COLUMNS]
    turned_away = decoded_files.where("m.error IS NOT NULL").select("run_path", "m.error")
    return decoded_files.where("m.error IS NULL").select("run_path", *columns), turned_away
