"""Patch runtime log operators: typed events, rejects and per-cycle analyses.

A runtime log line reads ``- [kind, field, ...]``. The parser keeps a line
when its first field is one of the twelve kinds, its field count is right and
its numbers parse; kept lines are numbered 0-based per log and kind
(``entry_counter``). Everything is column expressions plus one window per
(log, kind), so a log is parsed in one pass without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlens.functions.columns import (
    DOUBLE_PATTERN, INT_PATTERN, parse_double, parse_int, parse_long, parent_path, segment, strip_quotes, strip_ws,
)

LINE_PREFIX = "- ["
VMA_PREFIX = "vma-count-"
VMA = "vma"

# Fields after the name, per kind, in file order, with their types.
# 'str' fields are unquoted; numeric fields must parse or the line is dropped.
KIND_FIELDS: dict[str, list[tuple[str, str]]] = {
    "birth": [("time", "double"), ("thread_name", "str"), ("thread_group_name", "str"), ("thread_id", "int")],
    "death": [("duration_ms", "double"), ("thread_name", "str"), ("thread_group_name", "str"), ("thread_id", "int")],
    "apply": [("time", "double"), ("quiescence", "str"), ("amount_threads", "int"), ("thread_group_name", "str")],
    "finished": [("duration_ms", "double"), ("thread_group_name", "str")],
    "migrated": [("duration_ms", "double"), ("current_address_space_version", "int"), ("thread_name", "str"),
                 ("thread_group_name", "str"), ("thread_id", "int")],
    "quiescence": [("duration_ms", "double"), ("thread_group_name", "str")],
    "reach-quiescence-point": [("duration_ms", "double"), ("thread_name", "str"), ("thread_group_name", "str"),
                               ("thread_id", "int")],
    "address-space-new": [("duration_ms", "double"), ("thread_group_name", "str")],
    "address-space-delete": [("duration_ms", "double"), ("thread_group_name", "str")],
    "address-space-switch": [("duration_ms", "double")],
    "patched": [("duration_ms", "double")],
    VMA: [("patch_generation", "int"), ("perm", "str"), ("type", "str"), ("count", "int"), ("size", "long"),
          ("shared_clean", "long"), ("shared_dirty", "long"), ("private_clean", "long"), ("private_dirty", "long")],
}

# Kinds whose lines may carry more fields than are read.
OPEN_ENDED = {"patched"}
# Kinds not numbered (thread lifetimes rather than patch steps).
UNNUMBERED = {"birth", "death"}

# Stored table of each kind.
EVENT_TABLES = {
    "birth": "wf_log_birth",
    "death": "wf_log_death",
    "apply": "wf_log_apply",
    "finished": "wf_log_finished",
    "migrated": "wf_log_migrated",
    "quiescence": "wf_log_quiescence",
    "reach-quiescence-point": "wf_log_reach_quiescence",
    "address-space-new": "wf_log_as_new",
    "address-space-delete": "wf_log_as_delete",
    "address-space-switch": "wf_log_as_switch",
    "patched": "wf_log_patched",
    VMA: "wf_log_vma",
}

EVENT_COLUMNS: list[tuple[str, str]] = [
    ("time", "double"), ("duration_ms", "double"), ("quiescence", "string"), ("amount_threads", "int"),
    ("thread_name", "string"), ("thread_group_name", "string"), ("thread_id", "int"),
    ("current_address_space_version", "int"), ("patch_generation", "int"), ("perm", "string"), ("type", "string"),
    ("count", "int"), ("size", "bigint"), ("shared_clean", "bigint"), ("shared_dirty", "bigint"),
    ("private_clean", "bigint"), ("private_dirty", "bigint"),
]

_PARSERS = {"double": parse_double, "int": parse_int, "long": parse_long}


def _kind_of(name: Column) -> Column:
    """The event kind a line's first field names, NULL for none."""
    return F.when(name.startswith(VMA_PREFIX), F.lit(VMA)).when(name.isin(*[k for k in KIND_FIELDS if k != VMA]), name)


def classify_lines(event_log: DataFrame) -> DataFrame:
    """Every event-looking line with its parsed fields and a verdict.

    ``verdict`` is NULL for a kept line, else 'unknown_kind', 'field_count'
    or 'bad_number'. Lines not starting with '- [' are left out.
    """
    line = F.col("line")
    body = F.regexp_replace(F.substring(line, F.lit(4), F.length(line)), r"\]$", "")
    lines = (
        event_log.filter(line.startswith(LINE_PREFIX))
        .withColumn("fields", F.transform(F.split(body, ",", -1), strip_ws))
        # The first field, read without splitting the whole line, so that a
        # filter on the kind stays cheap wherever the optimizer moves it.
        .withColumn("name", strip_ws(F.substring_index(body, ",", 1)))
        .withColumn("kind", _kind_of(F.col("name")))
        .withColumn("lead", strip_ws(F.substring_index(F.substring(line, F.lit(4), F.length(line)), ",", 1)))
    )
    kind = F.col("kind")
    n = F.size("fields")

    def by_kind(values: dict[str, int]) -> Column:
        """The value of the line's kind, NULL for kinds not listed."""
        expr = None
        for k, v in values.items():
            expr = F.when(kind == k, F.lit(v)) if expr is None else expr.when(kind == k, F.lit(v))
        return expr

    want = by_kind({k: len(fields) + 1 for k, fields in KIND_FIELDS.items()})
    count_ok = F.when(kind.isin(*OPEN_ENDED), n >= want).otherwise(n == want)
    # Each output column is read once, from the position its field has in
    # the line's kind (NULL when the kind has no such field).
    types = {field: typ for fields in KIND_FIELDS.values() for field, typ in fields}
    values: dict[str, Column] = {}
    number_ok = F.lit(True)
    for field, typ in types.items():
        pos = by_kind({k: i for k, fields in KIND_FIELDS.items() for i, (f, _) in enumerate(fields, start=1)
                       if f == field})
        raw = F.get(F.col("fields"), pos)
        values[field] = strip_quotes(raw) if typ == "str" else _PARSERS[typ](raw)
        if typ != "str":
            number_ok = number_ok & (pos.isNull() | values[field].isNotNull())
    known_lead = F.col("lead").startswith(VMA_PREFIX) | F.col("lead").isin(*[k for k in KIND_FIELDS if k != VMA])
    verdict = (
        F.when(~known_lead | F.col("kind").isNull(), F.lit("unknown_kind"))
        .when(~count_ok, F.lit("field_count"))
        .when(~number_ok, F.lit("bad_number"))
    )
    out = lines.withColumn("verdict", verdict)
    return out.select(
        "log_path", "line_no", "line", "kind", "name", "verdict",
        *[values[c].cast(t).alias(c) if c in values else F.lit(None).cast(t).alias(c) for c, t in EVENT_COLUMNS],
    )


def parse_events(event_log: DataFrame, pieces: int | None = None) -> DataFrame:
    """Kept events of all twelve kinds, numbered per (log, kind) by line order.

    The numbering needs each log's lines together, so the raw lines are
    hashed on ``log_path`` into ``pieces`` partitions (default
    ``spark.sql.shuffle.partitions``) before they are parsed: the parse, the
    costly part, then runs spread over all tasks, and the numbering window
    reuses that one shuffle.
    """
    pieces = pieces or int(event_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = event_log.repartition(pieces, "log_path")
    classified = classify_lines(spread)
    # A kept line's number is the count of kept lines of its log and kind up
    # to it. Counting inside the window keeps the filter on the verdict above
    # the window, so the parse runs once, after the shuffle.
    order = Window.partitionBy("log_path", "kind").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    kept_so_far = F.sum(F.when(F.col("verdict").isNull(), 1).otherwise(0)).over(order)
    counter = F.when(~F.col("kind").isin(*UNNUMBERED), (kept_so_far - 1).cast("int"))
    return classified.select(
        "log_path", "line_no", "kind", "name", "verdict", counter.alias("entry_counter"),
        *[c for c, _ in EVENT_COLUMNS],
    ).filter(F.col("verdict").isNull()).drop("verdict")


def event_parse_rejects(event_log: DataFrame) -> DataFrame:
    """Lines that look like events but cannot be loaded, with the reason."""
    return (
        classify_lines(event_log)
        .filter(F.col("verdict").isNotNull())
        .select("log_path", "line_no", "line", F.col("verdict").alias("reason"))
    )


def rejects_per_log(event_log: DataFrame) -> DataFrame:
    """Dropped lines per log and reason."""
    return event_parse_rejects(event_log).groupBy("log_path", "reason").agg(F.count(F.lit(1)).alias("lines"))


def of_kind(events: DataFrame, kind: str) -> DataFrame:
    return events.filter(F.col("kind") == kind)


def event_table(events: DataFrame, kind: str, owner: str = "log_path") -> DataFrame:
    """The stored table of one kind: name, its fields, entry_counter (if numbered), owner."""
    cols = ["name"] + [f for f, _ in KIND_FIELDS[kind]]
    if kind not in UNNUMBERED:
        cols.append("entry_counter")
    return of_kind(events, kind).select(*cols, owner)


RUNTIME_LOG = "/runtime_log"


def with_run_path(events: DataFrame) -> DataFrame:
    """Events of benchmark run logs (``<run_path>/runtime_log``) with their run_path."""
    return events.filter(F.col("log_path").endswith(RUNTIME_LOG)).withColumn("run_path", parent_path("log_path"))


def patch_cycles(events: DataFrame) -> DataFrame:
    """The n-th apply of each log with its n-th patched event; the shorter side wins."""
    apply = of_kind(events, "apply").select(
        "log_path", "entry_counter", F.col("time").alias("apply_time"), "quiescence", "amount_threads"
    )
    patched = of_kind(events, "patched").select("log_path", "entry_counter", F.col("duration_ms").alias("patched_ms"))
    return apply.join(patched, ["log_path", "entry_counter"]).select(
        "log_path", "entry_counter", "apply_time", "quiescence", "amount_threads", "patched_ms",
        (F.col("apply_time") + F.col("patched_ms") / F.lit(1000.0)).alias("patched_end_time"),
    )


def thread_switch_cost(events: DataFrame) -> DataFrame:
    """Migrated minus reached-quiescence time per (log, thread, entry_counter)."""
    reach = of_kind(events, "reach-quiescence-point").select(
        "log_path", "thread_id", "entry_counter", F.col("duration_ms").alias("reach_ms"))
    migrated = of_kind(events, "migrated").select(
        "log_path", "thread_id", "entry_counter", F.col("duration_ms").alias("migrated_ms"))
    return reach.join(migrated, ["log_path", "thread_id", "entry_counter"]).select(
        "log_path", "thread_id", "entry_counter", (F.col("migrated_ms") - F.col("reach_ms")).alias("switch_ms")
    )


def is_benchmark_log(log_path: str = "log_path") -> Column:
    p = F.col(log_path)
    return p.endswith(RUNTIME_LOG) & ~p.startswith("redis-patches/") & ~p.startswith("one-by-one/")


def phase_breakdown(events: DataFrame) -> DataFrame:
    """Per suite: min and max ms of address-space creation, patching, reaching quiescence, switching."""
    bench = events.filter(is_benchmark_log())
    phase_of = {"address-space-new": "as_new", "patched": "patched", "reach-quiescence-point": "reach_quiescence"}
    kind = F.col("kind")
    phase = None
    for k, v in phase_of.items():
        phase = F.when(kind == k, F.lit(v)) if phase is None else phase.when(kind == k, F.lit(v))
    durations = bench.filter(kind.isin(*phase_of)).select("log_path", phase.alias("phase"), F.col("duration_ms").alias("ms"))
    switches = thread_switch_cost(bench).select("log_path", F.lit("switch").alias("phase"), F.col("switch_ms").alias("ms"))
    return (
        durations.unionByName(switches)
        .withColumn("suite", segment("log_path", 1))
        .groupBy("suite", "phase")
        .agg(F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"))
    )


PHASES = {"address-space-new": "as_new", "patched": "patched", "reach-quiescence-point": "reach_quiescence"}


def phase_cost_by_mode(events: DataFrame, manifests: DataFrame, redis: DataFrame) -> DataFrame:
    """Number, smallest and largest duration of each patch phase, per system, quiescence mode and page-table size.

    ``events`` are those of all logs and ``redis`` the runs of ``redis_runs``.
    A thread's switch counts from its own stop in the same cycle. Logs whose run
    has no manifest keep their rows, without a mode.
    """
    durations = events.where(F.col("kind").isin(*PHASES)).select(
        "log_path", F.create_map(*[F.lit(x) for pair in PHASES.items() for x in pair])[F.col("kind")].alias("phase"), F.col("duration_ms").alias("ms"))
    switches = thread_switch_by_cycle(events).select("log_path", F.lit("switch").alias("phase"), F.col("switch_ms").alias("ms"))
    # One row per log and phase meets the descriptions of the logs, not one per event.
    per_log = durations.unionByName(switches).where(F.col("ms").isNotNull()).groupBy("log_path", "phase").agg(
        F.count(F.lit(1)).alias("events"), F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"))
    runs = manifests.select(F.concat("run_path", F.lit(RUNTIME_LOG)).alias("log_path"), F.col("manifest.patch.global_quiescence").alias("global"))
    benchmark = per_log.where(is_benchmark_log()).join(runs, "log_path", "left").select(
        segment("log_path", 1).alias("source"), "global", F.lit(None).cast("string").alias("page_table"), *per_log.columns[1:])
    trials = per_log.join(redis.select("log_path", "global", "page_table"), "log_path").select(F.lit("redis").alias("source"), "global", "page_table", *per_log.columns[1:])
    return benchmark.unionByName(trials).groupBy("source", "global", "page_table", "phase").agg(
        F.sum("events").alias("events"), F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"))


def memory_map_summary(events: DataFrame) -> DataFrame:
    """Per log, generation and snapshot: mapping count and memory totals, anonymous apart."""
    vma = of_kind(events, VMA).filter(F.col("name").isin("vma-count-before", "vma-count-after"))
    return (
        vma.withColumn("snapshot", F.regexp_replace("name", "^" + VMA_PREFIX, ""))
        .groupBy("log_path", "patch_generation", "snapshot")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("count").cast("bigint").alias("mappings"),
            F.sum(F.when(F.col("type") == "ANONYMOUS", F.col("count")).otherwise(0)).cast("bigint").alias("anon_mappings"),
            F.sum("size").alias("size"),
            F.sum("shared_clean").alias("shared_clean"),
            F.sum("shared_dirty").alias("shared_dirty"),
            F.sum("private_clean").alias("private_clean"),
            F.sum("private_dirty").alias("private_dirty"),
        )
    )


# Page-table size that separates the small from the large page-table runs, in kB.
PTE_SPLIT_KB = 200000
PTE_SMALL = "0.1MB PTE"
PTE_LARGE = "425MB PTE"


def page_table_class(event_log: DataFrame) -> DataFrame:
    """Classify each log by its first 'VmPTE' line: small or large page table."""
    first = (
        event_log.filter(F.col("line").contains("VmPTE"))
        .groupBy("log_path")
        .agg(F.min_by("line", "line_no").alias("line"))
    )
    token = F.get(F.split(F.col("line"), " ", -1), 2)
    kb = F.expr("substring(_tok, 1, length(_tok) - 1)")
    return (
        first.withColumn("_tok", token)
        .withColumn("pte_kb", parse_long(kb))
        .select(
            "log_path", "pte_kb",
            F.when(F.col("pte_kb") < PTE_SPLIT_KB, F.lit(PTE_SMALL))
            .when(F.col("pte_kb").isNotNull(), F.lit(PTE_LARGE)).alias("class"),
        )
    )


REDIS_PATCH_LOG = r"^redis-patches/patch-([^/]+)/rt_log_([01])$"


def redis_patch_times(event_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per Redis commit: global (rt_log_1) and local (rt_log_0) patch time side by side.

    Only commits whose two logs hold exactly one readable ``patched`` line
    each are kept. Returns ``(times, skipped)``; ``skipped`` names every
    other commit with its per-mode line counts.
    """
    logs = event_log.select(
        F.regexp_extract("log_path", REDIS_PATCH_LOG, 1).alias("commit"),
        F.regexp_extract("log_path", REDIS_PATCH_LOG, 2).alias("mode"),
        "line",
    ).filter(F.col("commit") != "")
    body = F.regexp_replace(F.substring("line", F.lit(4), F.length("line")), r"\]$", "")
    fields = F.split(body, ",", -1)
    ms = parse_double(strip_ws(F.get(fields, 1)))
    patched = F.col("line").startswith("- [patched") & (F.size(fields) >= 2) & ms.isNotNull()
    per_log = logs.groupBy("commit", "mode").agg(
        F.count_if(patched).alias("lines"), F.max(F.when(patched, ms)).alias("ms")
    )
    per_commit = per_log.groupBy("commit").agg(
        F.max(F.when(F.col("mode") == "1", F.col("lines"))).alias("global_lines"),
        F.max(F.when(F.col("mode") == "0", F.col("lines"))).alias("local_lines"),
        F.max(F.when(F.col("mode") == "1", F.col("ms"))).alias("global_patch_time_ms"),
        F.max(F.when(F.col("mode") == "0", F.col("ms"))).alias("local_patch_time_ms"),
    )
    ok = (F.col("global_lines") == 1) & (F.col("local_lines") == 1)
    times = per_commit.filter(ok).select(
        F.col("commit").alias("run_id"), "global_patch_time_ms", "local_patch_time_ms")
    skipped = per_commit.filter(~F.coalesce(ok, F.lit(False))).select("commit", "global_lines", "local_lines")
    return times, skipped


# Redis logs of one patch, and of one patch at a given page-table size, without the row's other part.
REDIS_LOG = r"^(?:redis-patches/patch-([^/]+)/rt_log_([01])|redis-breakdown/([^/]+)/rt_log_([01])_[^/_]+)$"


def redis_runs(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Redis patch logs as runs; they have no manifest, so the path tells commit and quiescence mode.

    ``logs`` are the raw lines and ``events`` what ``parse_events`` keeps of
    them. Logs without a page-table line have no class and stay, as do logs
    without events.
    """
    part = lambda i: F.regexp_extract("log_path", REDIS_LOG, i)
    paths = logs.select("log_path").distinct().where(F.col("log_path").rlike(REDIS_LOG))
    kept = events.groupBy("log_path").agg(F.count(F.lit(1)).alias("events"))
    return paths.join(page_table_class(logs), "log_path", "left").join(kept, "log_path", "left").select(
        "log_path", F.concat(part(1), part(3)).alias("commit"), (F.concat(part(2), part(4)) == "1").alias("global"),
        "pte_kb", F.col("class").alias("page_table"), F.coalesce("events", F.lit(0).cast("bigint")).alias("events"))


def migration_span(events: DataFrame, manifests: DataFrame) -> DataFrame:
    """How long patching held threads, per successful run.

    Global runs: every ``finished`` duration. Local runs: the largest
    ``migrated`` minus the smallest ``reach-quiescence-point`` over the whole
    run, computed from two per-run aggregates instead of all pairs.
    """
    runs = manifests.filter(F.col("manifest.success")).select(
        "run_path", F.col("manifest.patch.global_quiescence").alias("global")
    ).filter(F.col("global").isNotNull())
    g = F.col("global")
    kind = F.col("kind")
    d = F.col("duration_ms")
    # One grouped pass: a group per finished event of a global run (keyed by
    # its counter), a group per local run (counter NULL).
    spans = (
        with_run_path(events).join(runs, "run_path")
        .filter((g & (kind == "finished")) | (~g & kind.isin("reach-quiescence-point", "migrated")))
        .groupBy("run_path", "global", F.when(g, F.col("entry_counter")).alias("entry_counter"))
        .agg(
            F.max(F.when(g, d)).alias("finished_ms"),
            F.max(F.when(kind == "migrated", d)).alias("last_migrated"),
            F.min(F.when(kind == "reach-quiescence-point", d)).alias("first_reach"),
        )
    )
    return spans.select(
        "run_path", "global", "entry_counter",
        F.when(g, F.col("finished_ms")).otherwise(F.col("last_migrated") - F.col("first_reach")).alias("span_ms"),
    ).filter(g | (F.col("last_migrated").isNotNull() & F.col("first_reach").isNotNull()))


def in_cycles(events: DataFrame) -> DataFrame:
    """The events of every patch cycle: ``cycle`` counts a log's ``apply`` lines from 0, and what comes before the first is left out."""
    by_line = Window.partitionBy("log_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("cycle", F.count_if(F.col("kind") == "apply").over(by_line).cast("int") - 1).filter(F.col("cycle") >= 0)


def first_duration(kind: str) -> Column:
    """Duration of the first event of a kind by line, among those that have one."""
    own = (F.col("kind") == kind) & F.col("duration_ms").isNotNull()
    return F.min_by(F.when(own, F.col("duration_ms")), F.when(own, F.col("line_no")))


def net_patch_latency(events: DataFrame) -> DataFrame:
    """Per patch cycle: its whole time net of waiting.

    The whole time is the ``finished`` duration, which counts from ``apply`` as
    the wait does. The wait is the global ``quiescence`` duration or, in local
    mode where there is none, address space creation plus the patching thread's
    own switch into it, which is the first switch after the creation.
    """
    cycles = in_cycles(events.filter(F.col("kind").isin("apply", "finished", "quiescence", "address-space-new", "address-space-switch")))
    in_order = Window.partitionBy("log_path", "cycle").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    created = F.count_if(F.col("kind") == "address-space-new").over(in_order) > 0
    per = cycles.withColumn("created", created).filter((F.col("kind") != "address-space-switch") | F.col("created")).groupBy("log_path", "cycle").agg(
        first_duration("finished").alias("finished_ms"), first_duration("quiescence").alias("global_wait_ms"),
        first_duration("address-space-new").alias("as_new_ms"), first_duration("address-space-switch").alias("as_switch_ms"))
    waited = F.coalesce("global_wait_ms", F.col("as_new_ms") + F.coalesce("as_switch_ms", F.lit(0.0)))
    return per.withColumn("net_ms", F.col("finished_ms") - waited)


def patch_cycle_report(events: DataFrame) -> DataFrame:
    """Per patch cycle: threads expected, stopped and migrated, and whether it finished or got stuck."""
    def apply(column: str) -> Column:
        return F.max(F.when(F.col("kind") == "apply", F.col(column)))

    def threads(kind: str) -> Column:
        return F.count_distinct(F.when(F.col("kind") == kind, F.col("thread_id")))

    first = {kind: F.min(F.when(F.col("kind") == kind, F.struct("line_no", "duration_ms")))["duration_ms"] for kind in ("patched", "finished")}
    return in_cycles(events).groupBy("log_path", "cycle").agg(
        apply("time").alias("apply_time"), apply("quiescence").alias("quiescence"), apply("amount_threads").alias("expected_threads"),
        threads("reach-quiescence-point").alias("reached"), threads("migrated").alias("migrated"),
        first["patched"].alias("patched_ms"), first["finished"].alias("finished_ms"),
    ).withColumn("stuck", F.col("finished_ms").isNull())


def thread_switch_by_cycle(events: DataFrame) -> DataFrame:
    """Per patch cycle and thread: from each stop to the move into the new address space, in whatever order threads report."""
    ends = in_cycles(events).filter(F.col("kind").isin("reach-quiescence-point", "migrated"))
    own = Window.partitionBy("log_path", "cycle", "thread_id", "kind").orderBy("line_no")
    paired = ends.withColumn("n", F.row_number().over(own) - 1).groupBy("log_path", "cycle", "thread_id", "n").agg(
        F.count(F.lit(1)).alias("ends"),
        F.max(F.when(F.col("kind") == "migrated", F.col("duration_ms"))).alias("migrated_ms"),
        F.max(F.when(F.col("kind") == "reach-quiescence-point", F.col("duration_ms"))).alias("reach_ms"))
    return paired.filter("ends = 2").select("log_path", "cycle", "thread_id", "n", (F.col("migrated_ms") - F.col("reach_ms")).alias("switch_ms"))


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.
TRIM_SQL = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _number_sql(raw: str, typ: str) -> str:
    pattern = DOUBLE_PATTERN if typ == "double" else INT_PATTERN
    sql_type = {"double": "DOUBLE", "int": "INTEGER", "long": "BIGINT"}[typ]
    return f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN TRY_CAST({raw} AS {sql_type}) END"


def _events_cte() -> str:
    named = [k for k in KIND_FIELDS if k != VMA]
    names = ", ".join(f"'{k}'" for k in named)
    counts, numbers, values = [], [], {}
    for kind, fields in KIND_FIELDS.items():
        op = ">=" if kind in OPEN_ENDED else "="
        counts.append(f"WHEN kind = '{kind}' THEN n {op} {len(fields) + 1}")
        checks = []
        for i, (field, typ) in enumerate(fields, start=2):
            raw = f"f[{i}]"
            if typ == "str":
                v = f"regexp_replace({raw}, '^\"|\"$', '', 'g')"
            else:
                v = _number_sql(raw, typ)
                checks.append(f"({v}) IS NOT NULL")
            values.setdefault(field, []).append(f"WHEN kind = '{kind}' THEN {v}")
        numbers.append(f"WHEN kind = '{kind}' THEN {' AND '.join(checks) or 'true'}")
    sql_types = {"double": "DOUBLE", "int": "INTEGER", "string": "VARCHAR", "bigint": "BIGINT"}
    cols = []
    for c, t in EVENT_COLUMNS:
        cases = values.get(c)
        expr = f"CASE {' '.join(cases)} END" if cases else "NULL"
        cols.append(f"CAST({expr} AS {sql_types[t]}) AS {c}")
    trim_f = TRIM_SQL.format(x="x")
    lead = TRIM_SQL.format(x="split_part(substr(line, 4), ',', 1)")
    return f"""
ev_lines AS (
    SELECT log_path, line_no, line,
           list_transform(string_split(regexp_replace(substr(line, 4), '\\]$', ''), ','), lambda x: {trim_f}) AS f,
           {lead} AS lead
    FROM event_log WHERE starts_with(line, '- [')),
ev_kinds AS (
    SELECT *, f[1] AS name, len(f) AS n,
           CASE WHEN starts_with(f[1], '{VMA_PREFIX}') THEN '{VMA}' WHEN f[1] IN ({names}) THEN f[1] END AS kind
    FROM ev_lines),
ev_typed AS (
    SELECT log_path, line_no, line, kind, name,
           CASE WHEN kind IS NULL OR NOT (starts_with(lead, '{VMA_PREFIX}') OR lead IN ({names})) THEN 'unknown_kind'
                WHEN NOT (CASE {' '.join(counts)} END) THEN 'field_count'
                WHEN NOT (CASE {' '.join(numbers)} END) THEN 'bad_number' END AS verdict,
           {', '.join(cols)}
    FROM ev_kinds),
events AS (
    SELECT log_path, line_no, kind, name,
           CAST(CASE WHEN kind NOT IN ('birth', 'death')
                     THEN row_number() OVER (PARTITION BY log_path, kind ORDER BY line_no) - 1 END AS INTEGER)
               AS entry_counter,
           {', '.join(c for c, _ in EVENT_COLUMNS)}
    FROM ev_typed WHERE verdict IS NULL)
"""


EVENTS_CTE = _events_cte()

LOAD_EVENT_TABLES_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"

EVENT_PARSE_REJECTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT log_path, line_no, line, verdict AS reason FROM ev_typed WHERE verdict IS NOT NULL
"""

PATCH_CYCLES_SQL = f"""
WITH {EVENTS_CTE}
SELECT a.log_path, a.entry_counter, a.time AS apply_time, a.quiescence, a.amount_threads,
       p.duration_ms AS patched_ms, a.time + p.duration_ms / 1000 AS patched_end_time
FROM (SELECT * FROM events WHERE kind = 'apply') a
JOIN (SELECT * FROM events WHERE kind = 'patched') p USING (log_path, entry_counter)
"""

SWITCH_CTE = """
switches AS (
    SELECT r.log_path, r.thread_id, r.entry_counter, m.duration_ms - r.duration_ms AS switch_ms
    FROM (SELECT * FROM events WHERE kind = 'reach-quiescence-point') r
    JOIN (SELECT * FROM events WHERE kind = 'migrated') m USING (log_path, thread_id, entry_counter))
"""

THREAD_SWITCH_COST_SQL = f"WITH {EVENTS_CTE}, {SWITCH_CTE} SELECT log_path, thread_id, entry_counter, switch_ms FROM switches"

PHASES_CTE = """
bench_switches AS (
    SELECT * FROM switches
    WHERE ends_with(log_path, '/runtime_log') AND NOT starts_with(log_path, 'redis-patches/')
      AND NOT starts_with(log_path, 'one-by-one/')),
phase_values AS (
    SELECT log_path,
           CASE kind WHEN 'address-space-new' THEN 'as_new' WHEN 'patched' THEN 'patched'
                     ELSE 'reach_quiescence' END AS phase,
           duration_ms AS ms
    FROM events
    WHERE kind IN ('address-space-new', 'patched', 'reach-quiescence-point')
      AND ends_with(log_path, '/runtime_log') AND NOT starts_with(log_path, 'redis-patches/')
      AND NOT starts_with(log_path, 'one-by-one/')
    UNION ALL
    SELECT log_path, 'switch', switch_ms FROM bench_switches),
phases AS (
    SELECT split_part(log_path, '/', 1) AS suite, phase, min(ms) AS min_ms, max(ms) AS max_ms
    FROM phase_values GROUP BY ALL)
"""

PHASE_BREAKDOWN_SQL = f"WITH {EVENTS_CTE}, {SWITCH_CTE}, {PHASES_CTE} SELECT suite, phase, min_ms, max_ms FROM phases"

MEMORY_MAP_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}
SELECT log_path, patch_generation, replace(name, 'vma-count-', '') AS snapshot,
       count(*) AS lines, CAST(sum(count) AS BIGINT) AS mappings,
       CAST(sum(CASE WHEN type = 'ANONYMOUS' THEN count ELSE 0 END) AS BIGINT) AS anon_mappings,
       CAST(sum(size) AS BIGINT) AS size, CAST(sum(shared_clean) AS BIGINT) AS shared_clean,
       CAST(sum(shared_dirty) AS BIGINT) AS shared_dirty, CAST(sum(private_clean) AS BIGINT) AS private_clean,
       CAST(sum(private_dirty) AS BIGINT) AS private_dirty
FROM events
WHERE kind = 'vma' AND name IN ('vma-count-before', 'vma-count-after')
GROUP BY ALL
"""

PAGE_TABLE_CLASS_SQL = f"""
WITH firsts AS (
    SELECT log_path, arg_min(line, line_no) AS line FROM event_log WHERE contains(line, 'VmPTE') GROUP BY log_path),
toks AS (SELECT log_path, string_split(line, ' ')[3] AS tok FROM firsts),
kb AS (
    SELECT log_path, CASE WHEN length(tok) > 0 THEN substr(tok, 1, length(tok) - 1) END AS txt FROM toks),
vals AS (SELECT log_path, {_number_sql('txt', 'long')} AS pte_kb FROM kb)
SELECT log_path, pte_kb,
       CASE WHEN pte_kb < {PTE_SPLIT_KB} THEN '{PTE_SMALL}' WHEN pte_kb IS NOT NULL THEN '{PTE_LARGE}' END AS class
FROM vals
"""

REDIS_TIMES_CTE = f"""
redis_lines AS (
    SELECT regexp_extract(log_path, '{REDIS_PATCH_LOG}', 1) AS commit,
           regexp_extract(log_path, '{REDIS_PATCH_LOG}', 2) AS mode, line,
           string_split(regexp_replace(substr(line, 4), '\\]$', ''), ',') AS f
    FROM event_log WHERE regexp_matches(log_path, '{REDIS_PATCH_LOG}')),
redis_ms AS (
    SELECT commit, mode,
           starts_with(line, '- [patched') AND len(f) >= 2
               AND ({_number_sql(TRIM_SQL.format(x='f[2]'), 'double')}) IS NOT NULL AS ok,
           {_number_sql(TRIM_SQL.format(x='f[2]'), 'double')} AS ms
    FROM redis_lines),
redis_logs AS (
    SELECT commit, mode, count(*) FILTER (WHERE ok) AS lines, max(ms) FILTER (WHERE ok) AS ms
    FROM redis_ms GROUP BY ALL),
redis_times AS (
    SELECT commit AS run_id,
           max(ms) FILTER (WHERE mode = '1') AS global_patch_time_ms,
           max(ms) FILTER (WHERE mode = '0') AS local_patch_time_ms
    FROM redis_logs GROUP BY commit
    HAVING max(lines) FILTER (WHERE mode = '1') = 1 AND max(lines) FILTER (WHERE mode = '0') = 1)
"""

LOAD_REDIS_PATCH_TIMES_SQL = f"WITH {REDIS_TIMES_CTE} SELECT run_id, global_patch_time_ms, local_patch_time_ms FROM redis_times"

RUN_EVENTS_CTE = """
run_events AS (
    SELECT regexp_extract(log_path, '^(.*)/[^/]*$', 1) AS run_path, *
    FROM events WHERE ends_with(log_path, '/runtime_log'))
"""

MIGRATION_SPAN_SQL = f"""
WITH {EVENTS_CTE}, {RUN_EVENTS_CTE},
span_runs AS (
    SELECT run_path, manifest.patch.global_quiescence AS g FROM run_manifests
    WHERE manifest.success AND manifest.patch.global_quiescence IS NOT NULL)
SELECT e.run_path, r.g AS global, e.entry_counter, e.duration_ms AS span_ms
FROM run_events e JOIN span_runs r USING (run_path)
WHERE r.g AND e.kind = 'finished'
UNION ALL
SELECT e.run_path, r.g, CAST(NULL AS INTEGER),
       max(duration_ms) FILTER (WHERE kind = 'migrated') - min(duration_ms) FILTER (WHERE kind = 'reach-quiescence-point')
FROM run_events e JOIN span_runs r USING (run_path)
WHERE NOT r.g
GROUP BY e.run_path, r.g
HAVING count(*) FILTER (WHERE kind = 'migrated') > 0 AND count(*) FILTER (WHERE kind = 'reach-quiescence-point') > 0
"""
