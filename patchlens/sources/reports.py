"""Sinks: Parquet tables written side by side, CSV files, or sorted distinct delimited lines.

All write in parallel from the executors; nothing passes through the
driver. A line report's global sort range-partitions the rows, so the part
files, read in name order, follow one another in sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Independent outputs written at the same time.
WRITE_PARALLELISM = 8


def write_concurrently(steps: Iterable[Callable[[], None]], parallel: int = WRITE_PARALLELISM) -> None:
    """Run independent write steps as concurrent Spark jobs.

    Most outputs of a load are small, and one small job alone leaves the
    cluster idle. Every step runs to its end; the first failure is raised
    afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


def write_parquet(outputs: Mapping[str, DataFrame], parallel: int = WRITE_PARALLELISM) -> None:
    """Write each DataFrame to its path as Parquet, refusing existing paths, as concurrent jobs."""

    def step(path: str, df: DataFrame) -> Callable[[], None]:
        return lambda: df.write.mode("errorifexists").parquet(path)

    write_concurrently([step(path, df) for path, df in outputs.items()], parallel)


def export_report(df: DataFrame, path: str, fmt: str = "csv", columns: Sequence[str] | None = None,
                  sep: str = ",") -> None:
    """Write ``df`` to ``path`` and refuse an existing target.

    ``fmt="csv"``: a header line and one record per row. ``fmt="lines"``: the
    given ``columns`` (all by default) joined by ``sep`` into one text line
    per distinct row, sorted; NULL values leave their field empty.
    """
    cols = list(columns or df.columns)
    if fmt == "csv":
        df.select(*cols).write.mode("errorifexists").option("header", True).csv(path)
    elif fmt == "lines":
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
        lines = df.select(F.concat_ws(sep, *fields).alias("value")).distinct().orderBy("value")
        lines.write.mode("errorifexists").text(path)
    else:
        raise ValueError(f"unknown report format: {fmt}")
