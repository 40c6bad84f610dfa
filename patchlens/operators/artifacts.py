"""Patch artifact operators: object files, ELF sections, footprint against patch time.

An object ``<experiment folder>/patch--x.o`` belongs to every run folder
directly in its experiment folder; an object under
``redis-patches/patch-<commit>/`` belongs to that Redis commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.functions.columns import last_segment, parent_path
from patchlens.operators.events import of_kind, redis_patch_times, with_run_path

REDIS_OBJECT = r"^redis-patches/patch-([^/]+)/[^/]+$"
# Only relocation sections count towards a Redis patch's footprint.
REDIS_SECTION_PREFIX = ".rela"


def _run_folders(manifests: DataFrame) -> DataFrame:
    return manifests.select("run_path", parent_path("run_path").alias("folder"))


def patch_files(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """Name and size of each patch object, once per run of its experiment folder."""
    objs = objects.select(
        parent_path("object_path").alias("folder"), last_segment("object_path").alias("name"), "size_bytes")
    return objs.join(_run_folders(manifests), "folder").select("run_path", "name", "size_bytes")


def patch_sections(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """One row per section header of every object, owned by each run of its folder or its Redis commit."""
    sections = objects.select(
        "object_path",
        parent_path("object_path").alias("folder"),
        last_segment("object_path").alias("file_name"),
        F.regexp_extract("object_path", REDIS_OBJECT, 1).alias("redis_commit"),
        F.posexplode("sections").alias("section_index", "s"),
    ).select(
        "folder", "file_name", "redis_commit", F.col("section_index").cast("int").alias("section_index"),
        F.col("s.name").alias("section_name"), F.col("s.size_bytes").alias("size_bytes"), F.col("s.type").alias("type"),
    )
    cols = ["owner", "db", "file_name", "section_index", "section_name", "size_bytes", "type"]
    redis = sections.filter(F.col("redis_commit") != "").select(
        F.col("redis_commit").alias("owner"), F.lit("Redis").alias("db"), *cols[2:])
    runs = (
        sections.filter(F.col("redis_commit") == "")
        .join(_run_folders(manifests), "folder")
        .select(F.col("run_path").alias("owner"), F.lit("MariaDB").alias("db"), *cols[2:])
    )
    return runs.unionByName(redis)


def artifact_footprint(sections: DataFrame) -> DataFrame:
    """Section count and KiB per owner; Redis counts only relocation sections."""
    kept = sections.filter((F.col("db") != "Redis") | F.col("section_name").startswith(REDIS_SECTION_PREFIX))
    return kept.groupBy("db", "owner").agg(
        F.count(F.lit(1)).alias("sections"),
        (F.sum("size_bytes") / F.lit(1024.0)).alias("size_kib"),
    )


def patch_cost_by_size(objects: DataFrame, manifests: DataFrame, events: DataFrame, event_log: DataFrame) -> DataFrame:
    """Patch time beside patch size and quiescence mode, for both systems; identical rows collapse."""
    footprint = artifact_footprint(patch_sections(objects, manifests))
    mode = F.when(F.col("global"), F.lit("Global")).when(~F.col("global"), F.lit("Local"))
    patched = of_kind(with_run_path(events), "patched").select(
        F.col("run_path").alias("owner"), "duration_ms")
    runs = manifests.select(F.col("run_path").alias("owner"), F.col("manifest.patch.global_quiescence").alias("global"))
    maria = (
        footprint.filter(F.col("db") == "MariaDB")
        .join(patched, "owner", "left")
        .join(runs, "owner", "left")
        .select("db", "owner", mode.alias("mode"), "sections", "size_kib", "duration_ms")
    )
    times, _ = redis_patch_times(event_log)
    redis = (
        footprint.filter(F.col("db") == "Redis")
        .join(times.withColumnRenamed("run_id", "owner"), "owner", "left")
        .select("db", "owner", "sections", "size_kib",
                F.explode(F.array(
                    F.struct(F.lit("Global").alias("mode"), F.col("global_patch_time_ms").alias("duration_ms")),
                    F.struct(F.lit("Local").alias("mode"), F.col("local_patch_time_ms").alias("duration_ms")),
                )).alias("m"))
        .select("db", "owner", "m.mode", "sections", "size_kib", "m.duration_ms")
    )
    return maria.unionByName(redis).distinct()


def size_time_trend(points: DataFrame) -> DataFrame:
    """Least-squares line of patch time on size in KiB per system and mode (two points at least)."""
    usable = points.filter(
        F.col("mode").isNotNull() & F.col("size_kib").isNotNull() & F.col("duration_ms").isNotNull())
    return (
        usable.groupBy("db", "mode")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("duration_ms", "size_kib").alias("slope"),
            F.regr_intercept("duration_ms", "size_kib").alias("intercept"),
        )
        .filter(F.col("n") >= 2)
    )


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

FOLDER_SQL = "regexp_extract({p}, '^(.*)/[^/]*$', 1)"

LOAD_PATCH_FILES_SQL = f"""
SELECT m.run_path, regexp_extract(o.object_path, '[^/]*$') AS name, o.size_bytes
FROM patch_objects o JOIN run_manifests m ON {FOLDER_SQL.format(p='m.run_path')} = {FOLDER_SQL.format(p='o.object_path')}
"""

SECTIONS_CTE = f"""
object_sections AS (
    SELECT {FOLDER_SQL.format(p='object_path')} AS folder, regexp_extract(object_path, '[^/]*$') AS file_name,
           regexp_extract(object_path, '{REDIS_OBJECT}', 1) AS redis_commit,
           CAST(generate_subscripts(sections, 1) - 1 AS INTEGER) AS section_index, unnest(sections) AS s
    FROM patch_objects),
sections AS (
    SELECT redis_commit AS owner, 'Redis' AS db, file_name, section_index, s.name AS section_name,
           s.size_bytes AS size_bytes, s.type AS type
    FROM object_sections WHERE redis_commit <> ''
    UNION ALL
    SELECT m.run_path, 'MariaDB', file_name, section_index, s.name, s.size_bytes, s.type
    FROM object_sections o JOIN run_manifests m ON {FOLDER_SQL.format(p='m.run_path')} = o.folder
    WHERE redis_commit = ''),
footprint AS (
    SELECT db, owner, count(*) AS sections, sum(size_bytes) / 1024 AS size_kib
    FROM sections WHERE db <> 'Redis' OR starts_with(section_name, '{REDIS_SECTION_PREFIX}')
    GROUP BY ALL)
"""

LOAD_PATCH_SECTIONS_SQL = f"""
WITH {SECTIONS_CTE}
SELECT owner, file_name, section_index, section_name, size_bytes, type FROM sections
"""

ARTIFACT_FOOTPRINT_SQL = f"WITH {SECTIONS_CTE} SELECT db, owner, sections, size_kib FROM footprint"


def _cost_cte() -> str:
    from patchlens.operators.events import EVENTS_CTE, REDIS_TIMES_CTE, RUN_EVENTS_CTE

    return f"""
{EVENTS_CTE}, {RUN_EVENTS_CTE}, {REDIS_TIMES_CTE}, {SECTIONS_CTE},
cost AS (
    SELECT DISTINCT * FROM (
        SELECT f.db, f.owner,
               CASE WHEN m.manifest.patch.global_quiescence THEN 'Global'
                    WHEN NOT m.manifest.patch.global_quiescence THEN 'Local' END AS mode,
               f.sections, f.size_kib, e.duration_ms
        FROM footprint f
        LEFT JOIN (SELECT run_path, duration_ms FROM run_events WHERE kind = 'patched') e ON e.run_path = f.owner
        LEFT JOIN run_manifests m ON m.run_path = f.owner
        WHERE f.db = 'MariaDB'
        UNION ALL
        SELECT f.db, f.owner, 'Global', f.sections, f.size_kib, t.global_patch_time_ms
        FROM footprint f LEFT JOIN redis_times t ON t.run_id = f.owner WHERE f.db = 'Redis'
        UNION ALL
        SELECT f.db, f.owner, 'Local', f.sections, f.size_kib, t.local_patch_time_ms
        FROM footprint f LEFT JOIN redis_times t ON t.run_id = f.owner WHERE f.db = 'Redis'))
"""


COST_CTE = _cost_cte()

PATCH_COST_BY_SIZE_SQL = f"WITH {COST_CTE} SELECT db, owner, mode, sections, size_kib, duration_ms FROM cost"

SIZE_TIME_TREND_SQL = f"""
WITH {COST_CTE}
SELECT db, mode, count(*) AS n, regr_slope(duration_ms, size_kib) AS slope,
       regr_intercept(duration_ms, size_kib) AS intercept
FROM cost
WHERE mode IS NOT NULL AND size_kib IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY db, mode
HAVING count(*) >= 2
"""
