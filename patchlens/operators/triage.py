"""Commit triage: from crawl lists, build and test logs, disassembly and profiles to usable commits.

A commit is usable for live-patching experiments when its patch builds
cleanly and at least one changed function runs under the request
dispatcher in a sampled profile. Every step is a distributed join or
aggregation over the whole crawl; no per-commit loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlens.functions.columns import function_name, normalize_commit, strip_ws

COMMIT_LIST = r"^commits/(paper/)?([^/]+)/([^/]+)\.txt$"
BUILD_LOG = r"^crawl/([^/]+)/([^/]+)/create-patch\.log$"
BUILD_SUMMARY = r"Patch Creation: ([0-9]+) success, ([0-9]+) error, ([0-9]+) empty"
TEST_LOG = r"^tests/([^/]+)/([^/]+)\.log$"
FAIL_TOKEN = "[ fail ]"
# Test variants compared with the base build; a patch passes when all match.
PATCH_VARIANTS = ["migrate-local", "migrate-global", "patch-local", "patch-global"]
TEST_VARIANTS = ["old", "new", "base", *PATCH_VARIANTS]
DISASSEMBLY = r"^objdump/([^/]+)/(old|new)/([^/]+)$"
PROFILE = r"^perf/([^/]+)/([^/]+)\.script$"
# The request dispatcher frame whose subtree marks code on the hot path.
DISPATCHER = "do_command"
# Reachability statuses in the order they are reported.
STATUS_ORDER = ["SIBLING", "SIBLING_AND_MORE", "NOT_EXECUTED", "NO_SIBLING"]


def clean_commit_lists(lists: DataFrame) -> DataFrame:
    """One normalised commit per non-blank list line, with system and list from the path."""
    p = F.col("list_path")
    paper = F.regexp_extract(p, COMMIT_LIST, 1)
    name = F.regexp_extract(p, COMMIT_LIST, 3)
    return (
        lists.filter(strip_ws("line") != "")
        .select(
            "list_path", "line_no",
            F.regexp_extract(p, COMMIT_LIST, 2).alias("system"),
            F.when(paper != "", F.concat(F.lit("paper/"), name)).otherwise(name).alias("list"),
            normalize_commit("line").alias("commit"),
        )
        .filter(F.col("system") != "")
    )


def commit_funnel(clean: DataFrame) -> DataFrame:
    """Distinct commits per system and stage list (history excluded)."""
    return (
        clean.filter(F.col("list") != "history")
        .groupBy("system", "list")
        .agg(F.count_distinct("commit").alias("commits"))
    )


def commit_list_drift(clean: DataFrame, fresh: str = "patchable", published: str = "paper/patchable") -> DataFrame:
    """Commits in surplus on one side of two lists compared as multisets."""
    counts = (
        clean.filter(F.col("list").isin(fresh, published))
        .groupBy("system", "commit")
        .agg(F.count_if(F.col("list") == fresh).alias("f"), F.count_if(F.col("list") == published).alias("p"))
    )
    return (
        counts.select(
            "system", "commit",
            F.explode(F.array(
                F.struct(F.lit("fresh_only").alias("side"), (F.col("f") - F.col("p")).alias("surplus")),
                F.struct(F.lit("paper_only").alias("side"), (F.col("p") - F.col("f")).alias("surplus")),
            )).alias("d"))
        .select("system", "commit", "d.side", "d.surplus")
        .filter(F.col("surplus") > 0)
    )


def order_commits_by_history(clean: DataFrame, stage: str = "patchable") -> DataFrame:
    """Patchable commits ordered by history position, unknown ones after in list order."""
    listed = clean.filter(F.col("list") == stage).groupBy("system", "commit").agg(F.min("line_no").alias("list_pos"))
    history = clean.filter(F.col("list") == "history").groupBy("system", "commit").agg(
        F.min("line_no").alias("history_pos"))
    # Partitioned per system; a system's patchable list is a few thousand commits.
    order = Window.partitionBy("system").orderBy(F.col("history_pos").asc_nulls_last(), "list_pos", "commit")
    return listed.join(history, ["system", "commit"], "left").select(
        "system", "commit", "history_pos", F.row_number().over(order).cast("bigint").alias("position"))


def build_outcomes(clean: DataFrame, logs: DataFrame) -> DataFrame:
    """Per crawled commit: patch build counts and status (success, partial, none)."""
    commits = clean.filter(F.col("list") == "all").select("system", "commit").distinct()
    p = F.col("log_path")
    build = logs.select(
        F.regexp_extract(p, BUILD_LOG, 1).alias("system"),
        F.regexp_extract(p, BUILD_LOG, 2).alias("commit"),
        "line_no", "line",
    ).filter(F.col("system") != "")
    summary = F.col("line").rlike(BUILD_SUMMARY)
    per_log = build.groupBy("system", "commit").agg(
        F.max_by("line", F.when(summary, F.col("line_no"))).alias("summary"))
    counts = per_log.select(
        "system", "commit", F.lit(True).alias("has_log"),
        *[F.regexp_extract("summary", BUILD_SUMMARY, i).try_cast("int").alias(n)
          for i, n in ((1, "success"), (2, "error"), (3, "empty"))],
    )
    s, e = F.col("success"), F.col("error")
    return commits.join(counts, ["system", "commit"], "left").select(
        "system", "commit", F.coalesce("has_log", F.lit(False)).alias("has_log"), "success", "error", "empty",
        F.when((s >= 1) & (e == 0), F.lit("success")).when((s >= 1) & (e >= 1), F.lit("partial"))
        .otherwise(F.lit("none")).alias("status"),
    )


def test_failures(logs: DataFrame) -> DataFrame:
    """Failed test cases per commit and variant, worker token removed, white space collapsed."""
    p = F.col("log_path")
    failing = logs.filter(p.rlike(TEST_LOG) & F.col("line").contains(FAIL_TOKEN))
    no_worker = F.regexp_replace("line", r"[A-Za-z0-9_]+ (?=\[ fail \])", "")
    return failing.select(
        F.regexp_extract(p, TEST_LOG, 1).alias("commit"),
        F.regexp_extract(p, TEST_LOG, 2).alias("variant"),
        "line_no",
        strip_ws(F.regexp_replace(no_worker, r"\s+", " ")).alias("failure"),
    )


def test_regressions(logs: DataFrame) -> DataFrame:
    """Per tested commit: old against new, and how many patch variants fail as the base does.

    Failure multisets are compared through per-failure counts (a full
    comparison of counts per test), never by collecting a log's lines.
    """
    tested = logs.filter(F.col("log_path").rlike(TEST_LOG)).select(
        F.regexp_extract("log_path", TEST_LOG, 1).alias("commit")).distinct()
    counts = (
        test_failures(logs)
        .groupBy("commit", "failure")
        .pivot("variant", TEST_VARIANTS)
        .agg(F.count(F.lit(1)))
        .fillna(0, subset=TEST_VARIANTS)
    )
    c = {v: F.col(f"`{v}`") for v in TEST_VARIANTS}
    per_commit = counts.groupBy("commit").agg(
        F.bool_or(c["old"] != c["new"]).alias("old_new_diff"),
        F.bool_or((c["old"] > 0) | (c["new"] > 0)).alias("old_new_fail"),
        *[F.bool_and(c[v] == c["base"]).alias(f"m_{i}") for i, v in enumerate(PATCH_VARIANTS)],
    )
    matching = sum(F.coalesce(F.col(f"m_{i}"), F.lit(True)).cast("int") for i in range(len(PATCH_VARIANTS)))
    return tested.join(per_commit, "commit", "left").select(
        "commit",
        F.when(F.coalesce("old_new_diff", F.lit(False)), F.lit("FAIL_DIFF"))
        .when(F.coalesce("old_new_fail", F.lit(False)), F.lit("FAIL"))
        .otherwise(F.lit("SUCCESS")).alias("old_new"),
        matching.cast("int").alias("variants_matching"),
        (matching == len(PATCH_VARIANTS)).alias("patch_success"),
    )


def parse_stack_samples(samples: DataFrame) -> DataFrame:
    """One frame array per profile sample, leaf first, offsets removed."""
    lines = F.split(F.col("block"), "\n", -1)
    frames = F.filter(F.slice(lines, 2, 1 << 30), lambda line: strip_ws(line) != "")
    p = F.col("profile_path")
    return samples.select(
        "profile_path", "sample_no",
        F.regexp_extract(p, PROFILE, 1).alias("commit"),
        F.regexp_extract(p, PROFILE, 2).alias("workload"),
        F.transform(frames, lambda line: F.regexp_replace(
            F.get(F.split(strip_ws(line), r"\s+", -1), 1), r"\+0x[0-9a-fA-F]*$", "")).alias("frames"),
    )


HEADER = r"^[0-9a-fA-F]+ <(.*)>:$"


def parse_disassembly(disassembly: DataFrame) -> DataFrame:
    """Split function blocks into commit, side, object, symbol, function name and body."""
    p = F.col("object_path")
    first = F.substring_index(F.col("block"), "\n", 1)
    nl = F.instr(F.col("block"), "\n")
    symbol = F.when(first.rlike(HEADER), F.regexp_extract(first, HEADER, 1))
    return disassembly.select(
        "object_path", "block_no",
        F.regexp_extract(p, DISASSEMBLY, 1).alias("commit"),
        F.regexp_extract(p, DISASSEMBLY, 2).alias("side"),
        F.regexp_replace(F.regexp_extract(p, DISASSEMBLY, 3), r"\.dis$", "").alias("object"),
        symbol.alias("symbol"),
        function_name(symbol).alias("function"),
        F.when(nl > 0, F.substring("block", nl + 1, F.length("block"))).otherwise(F.lit("")).alias("body"),
    )


def _text_digests(df: DataFrame, keys: list[str], order: str, text: str) -> DataFrame:
    """Per group of ``keys``: a ``digest`` of its ``text`` values joined by newlines in ``order``.

    Two joined texts are equal exactly when their sequences of lines are,
    so the digest is the line count and two XOR-combined 64-bit hashes of
    (line position, line). A line's position is its piece's first line (a
    running count over one small row per piece) plus its place in the
    piece. The hashes combine map-side, so no group's text is gathered in
    one task. Rows with a NULL key are left out.
    """
    pieces = df.select(*keys, order, F.split(text, "\n", -1).alias("_lines"))
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.select(*keys, order, F.coalesce(F.sum(F.size("_lines")).over(earlier), F.lit(0)).alias("_first"))
    lines = pieces.join(firsts, [*keys, order]).select(*keys, "_first", F.posexplode("_lines").alias("_i", "_line"))
    pos = F.col("_first") + F.col("_i")
    return lines.groupBy(*keys).agg(
        F.struct(
            F.count(F.lit(1)).alias("lines"),
            F.bit_xor(F.xxhash64(pos, "_line")).alias("h1"),
            F.bit_xor(F.xxhash64(F.lit("second"), "_line", pos)).alias("h2"),
        ).alias("digest"))


def changed_functions(parsed: DataFrame) -> DataFrame:
    """Functions added, removed or changed per commit and object present on both sides.

    A function's body on one side is its bodies joined in block order; the
    sides are compared by ``_text_digests``.
    """
    named = parsed.filter(F.col("symbol").isNotNull())
    both = parsed.groupBy("commit", "object").agg(F.count_distinct("side").alias("_sides")).filter("_sides = 2")
    bodies = _text_digests(named.join(both.select("commit", "object"), ["commit", "object"], "left_semi"),
                           ["commit", "object", "side", "symbol"], "block_no", "body")
    old = bodies.filter(F.col("side") == "old").select("commit", "object", "symbol", F.col("digest").alias("old"))
    new = bodies.filter(F.col("side") == "new").select("commit", "object", "symbol", F.col("digest").alias("new"))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("changed"))
    )
    return (
        old.join(new, ["commit", "object", "symbol"], "full")
        .select("commit", "object", "symbol", function_name("symbol").alias("function"), change.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def _object_sides(disassembly: DataFrame) -> DataFrame:
    p = F.col("object_path")
    return disassembly.select(
        F.regexp_extract(p, DISASSEMBLY, 1).alias("commit"),
        F.regexp_extract(p, DISASSEMBLY, 2).alias("side"),
        F.regexp_extract(p, DISASSEMBLY, 3).alias("object"),
        "block_no", "block",
    ).filter(F.col("side") != "")


def changed_objects(disassembly: DataFrame) -> DataFrame:
    """Objects present in both builds of a commit whose contents differ.

    An object's content is its blocks joined by newlines in block order; the
    two sides are compared by ``_text_digests``, so no object's text is
    gathered in one task.
    """
    digests = _text_digests(_object_sides(disassembly), ["commit", "side", "object"], "block_no", "block")
    return (
        digests.groupBy("commit", "object")
        .agg(F.count(F.lit(1)).alias("_sides"), F.count_distinct("digest").alias("_digests"))
        .filter((F.col("_sides") == 2) & (F.col("_digests") == 2))
        .select("commit", "object")
    )


def patched_object_pairs(disassembly: DataFrame) -> DataFrame:
    """Old and new block counts per (commit, object); paired when both sides exist."""
    return (
        _object_sides(disassembly)
        .groupBy("commit", "object")
        .agg(F.count_if(F.col("side") == "old").alias("old_blocks"), F.count_if(F.col("side") == "new").alias("new_blocks"))
        .withColumn("paired", (F.col("old_blocks") > 0) & (F.col("new_blocks") > 0))
    )


def stack_reachability(changed: DataFrame, samples: DataFrame, parent: str = DISPATCHER) -> DataFrame:
    """Per changed function and profile of its commit: sampled, and always/never/partly under ``parent``.

    Samples are aggregated once per (profile, leaf frame) and then joined
    with the functions, instead of scanning every profile per function.
    """
    functions = changed.select("commit", "function").distinct()
    profiles = samples.select("commit", "profile_path").distinct()
    leaf = F.get(F.col("frames"), 0)
    under = F.array_contains(F.slice(F.col("frames"), 2, 1 << 30), parent)
    per_leaf = samples.filter(leaf.isNotNull()).groupBy("profile_path", leaf.alias("function")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(under).alias("under_parent"))
    return _reached(functions, profiles, per_leaf)


def _reached(functions: DataFrame, profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Every function with each profile of its commit, its sample counts there, and the status that follows from them."""
    s, u = F.col("samples"), F.col("under_parent")
    return (
        functions.join(profiles, "commit")
        .join(counts, ["profile_path", "function"], "left")
        .select(
            "commit", "function", "profile_path",
            F.coalesce(s, F.lit(0).cast("bigint")).alias("samples"),
            F.coalesce(u, F.lit(0).cast("bigint")).alias("under_parent"),
        )
        .withColumn(
            "status",
            F.when(F.col("samples") == 0, F.lit("NOT_EXECUTED"))
            .when(F.col("under_parent") == F.col("samples"), F.lit("SIBLING"))
            .when(F.col("under_parent") == 0, F.lit("NO_SIBLING"))
            .otherwise(F.lit("SIBLING_AND_MORE")),
        )
    )


def call_path_reachability(changed: DataFrame, samples: DataFrame, parent: str = DISPATCHER) -> DataFrame:
    """Per changed function and profile of its commit: sampled anywhere on a call path, and always, never or partly with ``parent`` on it.

    An index from every distinct frame to its samples answers this. Each sample
    is cut to the frames that its commit changed before anything is shuffled,
    and a function that recurs on a path counts once.
    """
    functions = changed.where(F.col("function").isNotNull()).select("commit", "function").distinct()
    # One row per commit; a commit changes a few hundred functions at most.
    per_commit = functions.groupBy("commit").agg(F.collect_set("function").alias("_changed"))
    counts = (
        samples.join(per_commit, "commit")
        .select("profile_path", F.array_contains("frames", parent).alias("_under"),
                F.explode(F.array_intersect("frames", "_changed")).alias("function"))
        .groupBy("profile_path", "function")
        .agg(F.count(F.lit(1)).alias("samples"), F.count_if("_under").alias("under_parent"))
    )
    return _reached(functions, samples.select("commit", "profile_path").distinct(), counts)


def commit_reachability(reach: DataFrame) -> DataFrame:
    """Per commit: its distinct statuses in report order, and whether any runs under the dispatcher."""
    rank = None
    for i, st in enumerate(STATUS_ORDER):
        rank = F.when(F.col("status") == st, F.lit(i)) if rank is None else rank.when(F.col("status") == st, F.lit(i))
    statuses = reach.select("commit", "status", rank.alias("rank")).distinct()
    return statuses.groupBy("commit").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "status"))), lambda s: s["status"]), "-")
        .alias("statuses"),
        F.bool_or(F.col("status").isin("SIBLING", "SIBLING_AND_MORE")).alias("selected"),
    )


def commit_triage(builds: DataFrame, regressions: DataFrame, reachability: DataFrame) -> DataFrame:
    """Per crawled commit: build status, test outcome, reachability, and whether it is usable."""
    return (
        builds.select("system", "commit", F.col("status").alias("build_status"))
        .join(regressions.select("commit", "patch_success"), "commit", "left")
        .join(reachability, "commit", "left")
        .select(
            "system", "commit", "build_status", "patch_success", "statuses",
            F.coalesce("selected", F.lit(False)).alias("selected"),
        )
        .withColumn("usable", (F.col("build_status") == "success") & F.col("selected"))
    )


def write_sorted_list(df: DataFrame, column: str, path: str, partition_by: str | None = None) -> None:
    """Write the sorted distinct values of ``column`` as text lines.

    With ``partition_by`` each value of that column gets its own folder
    (``system=mariadb/``). The global sort range-partitions, so part files
    follow one another in order.
    """
    cols = ([partition_by] if partition_by else []) + [column]
    writer = df.select(*cols).distinct().orderBy(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


# Reference SQL (DuckDB, over the raw tables as views) stating what each job returns.

WS_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

CLEAN_CTE = f"""
clean AS (
    SELECT list_path, line_no,
           regexp_extract(list_path, '{COMMIT_LIST}', 2) AS system,
           CASE WHEN regexp_extract(list_path, '{COMMIT_LIST}', 1) <> ''
                THEN 'paper/' || regexp_extract(list_path, '{COMMIT_LIST}', 3)
                ELSE regexp_extract(list_path, '{COMMIT_LIST}', 3) END AS list,
           regexp_replace({WS_TRIM.format(x='line')}, '^lp\\.patch-', '') AS commit
    FROM commit_lists
    WHERE {WS_TRIM.format(x='line')} <> '' AND regexp_matches(list_path, '{COMMIT_LIST}'))
"""

CLEAN_COMMIT_LISTS_SQL = f"WITH {CLEAN_CTE} SELECT list_path, line_no, system, list, commit FROM clean"

COMMIT_FUNNEL_SQL = f"""
WITH {CLEAN_CTE}
SELECT system, list, count(DISTINCT commit) AS commits FROM clean WHERE list <> 'history' GROUP BY ALL
"""

COMMIT_LIST_DRIFT_SQL = f"""
WITH {CLEAN_CTE},
c AS (
    SELECT system, commit, count(*) FILTER (WHERE list = 'patchable') AS f,
           count(*) FILTER (WHERE list = 'paper/patchable') AS p
    FROM clean WHERE list IN ('patchable', 'paper/patchable') GROUP BY ALL)
SELECT system, commit, 'fresh_only' AS side, f - p AS surplus FROM c WHERE f > p
UNION ALL
SELECT system, commit, 'paper_only', p - f FROM c WHERE p > f
"""

ORDER_COMMITS_BY_HISTORY_SQL = f"""
WITH {CLEAN_CTE},
listed AS (SELECT system, commit, min(line_no) AS list_pos FROM clean WHERE list = 'patchable' GROUP BY ALL),
hist AS (SELECT system, commit, min(line_no) AS history_pos FROM clean WHERE list = 'history' GROUP BY ALL)
SELECT system, commit, history_pos,
       row_number() OVER (PARTITION BY system ORDER BY history_pos NULLS LAST, list_pos, commit) AS position
FROM listed LEFT JOIN hist USING (system, commit)
"""

BUILDS_CTE = f"""
{CLEAN_CTE},
crawled AS (SELECT DISTINCT system, commit FROM clean WHERE list = 'all'),
build_lines AS (
    SELECT regexp_extract(log_path, '{BUILD_LOG}', 1) AS system, regexp_extract(log_path, '{BUILD_LOG}', 2) AS commit,
           line_no, line
    FROM commit_logs WHERE regexp_matches(log_path, '{BUILD_LOG}')),
summaries AS (
    SELECT system, commit, arg_max(line, line_no) FILTER (WHERE regexp_matches(line, '{BUILD_SUMMARY}')) AS summary
    FROM build_lines GROUP BY ALL),
build_counts AS (
    SELECT system, commit, true AS has_log,
           TRY_CAST(nullif(regexp_extract(summary, '{BUILD_SUMMARY}', 1), '') AS INTEGER) AS success,
           TRY_CAST(nullif(regexp_extract(summary, '{BUILD_SUMMARY}', 2), '') AS INTEGER) AS error,
           TRY_CAST(nullif(regexp_extract(summary, '{BUILD_SUMMARY}', 3), '') AS INTEGER) AS empty
    FROM summaries),
builds AS (
    SELECT c.system, c.commit, coalesce(b.has_log, false) AS has_log, b.success, b.error, b.empty,
           CASE WHEN b.success >= 1 AND b.error = 0 THEN 'success'
                WHEN b.success >= 1 AND b.error >= 1 THEN 'partial' ELSE 'none' END AS status
    FROM crawled c LEFT JOIN build_counts b USING (system, commit))
"""

BUILD_OUTCOMES_SQL = f"WITH {BUILDS_CTE} SELECT system, commit, has_log, success, error, empty, status FROM builds"

FAILURES_CTE = f"""
failures AS (
    SELECT regexp_extract(log_path, '{TEST_LOG}', 1) AS commit, regexp_extract(log_path, '{TEST_LOG}', 2) AS variant,
           line_no,
           {WS_TRIM.format(x=r"regexp_replace(regexp_replace(line, '[A-Za-z0-9_]+ \[ fail \]', '[ fail ]', 'g'), '\s+', ' ', 'g')")}
               AS failure
    FROM commit_logs WHERE regexp_matches(log_path, '{TEST_LOG}') AND contains(line, '{FAIL_TOKEN}'))
"""

TEST_FAILURES_SQL = f"WITH {FAILURES_CTE} SELECT commit, variant, line_no, failure FROM failures"

_VARIANT_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE variant = '{v}') AS c{i}" for i, v in enumerate(TEST_VARIANTS))
_MATCHES = ", ".join(f"bool_and(c{i} = c2) AS m{i}" for i in range(3, len(TEST_VARIANTS)))
_MATCHING = " + ".join(f"CAST(coalesce(m{i}, true) AS INTEGER)" for i in range(3, len(TEST_VARIANTS)))

REGRESSIONS_CTE = f"""
{FAILURES_CTE},
tested AS (SELECT DISTINCT regexp_extract(log_path, '{TEST_LOG}', 1) AS commit FROM commit_logs
           WHERE regexp_matches(log_path, '{TEST_LOG}')),
per_failure AS (SELECT commit, failure, {_VARIANT_COUNTS} FROM failures GROUP BY commit, failure),
per_commit AS (
    SELECT commit, bool_or(c0 <> c1) AS diff, bool_or(c0 > 0 OR c1 > 0) AS any_fail, {_MATCHES}
    FROM per_failure GROUP BY commit),
regressions AS (
    SELECT t.commit,
           CASE WHEN coalesce(diff, false) THEN 'FAIL_DIFF' WHEN coalesce(any_fail, false) THEN 'FAIL'
                ELSE 'SUCCESS' END AS old_new,
           CAST({_MATCHING} AS INTEGER) AS variants_matching,
           {_MATCHING} = {len(PATCH_VARIANTS)} AS patch_success
    FROM tested t LEFT JOIN per_commit USING (commit))
"""

TEST_REGRESSIONS_SQL = f"WITH {REGRESSIONS_CTE} SELECT commit, old_new, variants_matching, patch_success FROM regressions"

SAMPLES_CTE = f"""
samples AS (
    SELECT profile_path, sample_no,
           regexp_extract(profile_path, '{PROFILE}', 1) AS commit,
           regexp_extract(profile_path, '{PROFILE}', 2) AS workload,
           list_transform(
               list_filter(string_split(block, chr(10))[2:], lambda l: {WS_TRIM.format(x='l')} <> ''),
               lambda l: regexp_replace(regexp_split_to_array({WS_TRIM.format(x='l')}, '\\s+')[2],
                                        '\\+0x[0-9a-fA-F]*$', '')) AS frames
    FROM stack_samples)
"""

PARSE_STACK_SAMPLES_SQL = f"WITH {SAMPLES_CTE} SELECT profile_path, sample_no, commit, workload, frames FROM samples"

_FIRST = "split_part(block, chr(10), 1)"

PARSED_CTE = f"""
parsed AS (
    SELECT object_path, block_no,
           regexp_extract(object_path, '{DISASSEMBLY}', 1) AS commit,
           regexp_extract(object_path, '{DISASSEMBLY}', 2) AS side,
           regexp_replace(regexp_extract(object_path, '{DISASSEMBLY}', 3), '\\.dis$', '') AS object,
           CASE WHEN regexp_full_match({_FIRST}, '{HEADER}') THEN regexp_extract({_FIRST}, '{HEADER}', 1) END AS symbol,
           CASE WHEN position(chr(10) IN block) > 0 THEN substr(block, position(chr(10) IN block) + 1) ELSE '' END
               AS body
    FROM disassembly),
parsed_named AS (
    SELECT *, regexp_replace(regexp_extract(split_part(symbol, '(', 1), '[^ ]*$'), '^[*&]', '') AS function
    FROM parsed)
"""

PARSE_DISASSEMBLY_SQL = f"""
WITH {PARSED_CTE}
SELECT object_path, block_no, commit, side, object, symbol, function, body FROM parsed_named
"""

CHANGED_CTE = f"""
{PARSED_CTE},
both_sides AS (SELECT commit, object FROM parsed GROUP BY ALL HAVING count(DISTINCT side) = 2),
bodies AS (
    SELECT commit, object, side, symbol, string_agg(body, chr(10) ORDER BY block_no) AS text
    FROM parsed_named JOIN both_sides USING (commit, object)
    WHERE symbol IS NOT NULL GROUP BY ALL),
changed AS (
    SELECT commit, object, symbol,
           regexp_replace(regexp_extract(split_part(symbol, '(', 1), '[^ ]*$'), '^[*&]', '') AS function,
           CASE WHEN o.text IS NULL THEN 'added' WHEN n.text IS NULL THEN 'removed'
                WHEN o.text <> n.text THEN 'changed' END AS change
    FROM (SELECT * FROM bodies WHERE side = 'old') o
    FULL JOIN (SELECT * FROM bodies WHERE side = 'new') n USING (commit, object, symbol)
    WHERE o.text IS NULL OR n.text IS NULL OR o.text <> n.text)
"""

CHANGED_FUNCTIONS_SQL = f"WITH {CHANGED_CTE} SELECT commit, object, symbol, function, change FROM changed"

SIDES_CTE = f"""
sides AS (
    SELECT regexp_extract(object_path, '{DISASSEMBLY}', 1) AS commit,
           regexp_extract(object_path, '{DISASSEMBLY}', 2) AS side,
           regexp_extract(object_path, '{DISASSEMBLY}', 3) AS object, block_no, block
    FROM disassembly WHERE regexp_matches(object_path, '{DISASSEMBLY}'))
"""

CHANGED_OBJECTS_SQL = f"""
WITH {SIDES_CTE},
texts AS (SELECT commit, side, object, string_agg(block, chr(10) ORDER BY block_no) AS text FROM sides GROUP BY ALL)
SELECT o.commit, o.object
FROM (SELECT * FROM texts WHERE side = 'old') o JOIN (SELECT * FROM texts WHERE side = 'new') n USING (commit, object)
WHERE o.text <> n.text
"""

PATCHED_OBJECT_PAIRS_SQL = f"""
WITH {SIDES_CTE}
SELECT commit, object, count(*) FILTER (WHERE side = 'old') AS old_blocks,
       count(*) FILTER (WHERE side = 'new') AS new_blocks,
       count(*) FILTER (WHERE side = 'old') > 0 AND count(*) FILTER (WHERE side = 'new') > 0 AS paired
FROM sides GROUP BY commit, object
"""

REACH_CTE = f"""
{CHANGED_CTE}, {SAMPLES_CTE},
funcs AS (SELECT DISTINCT commit, function FROM changed),
profiles AS (SELECT DISTINCT commit, profile_path FROM samples),
leaves AS (
    SELECT profile_path, frames[1] AS function, count(*) AS samples,
           count(*) FILTER (WHERE list_contains(frames[2:], '{DISPATCHER}')) AS under_parent
    FROM samples WHERE frames[1] IS NOT NULL GROUP BY ALL),
reach AS (
    SELECT f.commit, f.function, p.profile_path, coalesce(l.samples, 0) AS samples,
           coalesce(l.under_parent, 0) AS under_parent
    FROM funcs f JOIN profiles p USING (commit)
    LEFT JOIN leaves l ON l.profile_path = p.profile_path AND l.function = f.function),
reach_status AS (
    SELECT *, CASE WHEN samples = 0 THEN 'NOT_EXECUTED' WHEN under_parent = samples THEN 'SIBLING'
                   WHEN under_parent = 0 THEN 'NO_SIBLING' ELSE 'SIBLING_AND_MORE' END AS status
    FROM reach),
commit_reach AS (
    SELECT commit,
           string_agg(status, '-' ORDER BY CASE status WHEN 'SIBLING' THEN 0 WHEN 'SIBLING_AND_MORE' THEN 1
                                                      WHEN 'NOT_EXECUTED' THEN 2 ELSE 3 END) AS statuses,
           bool_or(status IN ('SIBLING', 'SIBLING_AND_MORE')) AS selected
    FROM (SELECT DISTINCT commit, status FROM reach_status) GROUP BY commit)
"""

STACK_REACHABILITY_SQL = f"""
WITH {REACH_CTE}
SELECT commit, function, profile_path, samples, under_parent, status FROM reach_status
"""

COMMIT_REACHABILITY_SQL = f"WITH {REACH_CTE} SELECT commit, statuses, selected FROM commit_reach"

COMMIT_TRIAGE_SQL = f"""
WITH {BUILDS_CTE}, {REGRESSIONS_CTE}, {REACH_CTE.replace('WITH', '')}
SELECT b.system, b.commit, b.status AS build_status, r.patch_success, c.statuses,
       coalesce(c.selected, false) AS selected, b.status = 'success' AND coalesce(c.selected, false) AS usable
FROM builds b LEFT JOIN regressions r USING (commit) LEFT JOIN commit_reach c USING (commit)
"""

CALL_PATH_REACHABILITY_SQL = f"""
WITH functions AS (SELECT DISTINCT commit, function FROM ({CHANGED_FUNCTIONS_SQL}) WHERE function IS NOT NULL),
stacks AS ({PARSE_STACK_SAMPLES_SQL}),
profiles AS (SELECT DISTINCT commit, profile_path FROM stacks),
counts AS (
    SELECT f.commit, f.function, s.profile_path, count(*) AS samples,
           count(*) FILTER (WHERE list_contains(s.frames, '{DISPATCHER}')) AS under_parent
    FROM functions f JOIN stacks s ON s.commit = f.commit AND list_contains(s.frames, f.function)
    GROUP BY ALL)
SELECT commit, function, profile_path, coalesce(samples, 0) AS samples, coalesce(under_parent, 0) AS under_parent,
       CASE WHEN coalesce(samples, 0) = 0 THEN 'NOT_EXECUTED' WHEN under_parent = samples THEN 'SIBLING'
            WHEN under_parent = 0 THEN 'NO_SIBLING' ELSE 'SIBLING_AND_MORE' END AS status
FROM functions JOIN profiles USING (commit) LEFT JOIN counts USING (commit, function, profile_path)
"""
