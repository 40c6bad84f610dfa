"""Laws of the Parquet store: incremental loads, interrupted loads and merges."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patchlens.functions.columns import segment
from patchlens.plans import jobs
from patchlens.plans import store as st
from patchlens.sources.tables import Tables
from tests.compare import assert_same_rows


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _same_multiset(a, b) -> None:
    assert sorted(a.columns) == sorted(b.columns)
    assert _rows(a) == _rows(b.select(*a.columns))


def _assert_full_load(spark, store, tables):
    expected = st.build_tables(tables)
    for name, df in expected.items():
        stored = st.read_store_table(spark, store, name)
        assert stored is not None, name
        _same_multiset(stored, df)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def _batches(spark, store) -> int:
    return len(st.committed_batches(spark, store))


def test_incremental_load_into_empty_store_equals_full_load(spark, root, scratch):
    store = os.path.join(scratch, "store")
    runs = jobs.load_new_runs(spark, root, store)
    tables = Tables(spark, root)
    _same_multiset(runs, jobs.load_run_catalog(spark, root).select(*runs.columns))
    _assert_full_load(spark, store, tables)


def test_rerun_with_unchanged_input_writes_nothing(spark, root, scratch):
    store = os.path.join(scratch, "store")
    jobs.load_new_runs(spark, root, store)
    before = _batches(spark, store)
    jobs.load_new_runs(spark, root, store)
    assert _batches(spark, store) == before


def test_load_resumes_after_a_partial_store_and_a_stopped_attempt(spark, root, scratch):
    store = os.path.join(scratch, "store")
    tables = Tables(spark, root)
    suite = segment("run_path", 1)
    first = tables.run_manifests.select(suite.alias("s")).agg(F.min("s")).first()[0]
    done = tables.run_manifests.filter(suite == first).select("run_path")
    st.load_runs(spark, tables, store, done)
    # A stopped attempt: fact files of the remaining runs written, never committed.
    rest = tables.run_manifests.select("run_path").join(done, "run_path", "left_anti")
    frames = st.build_tables(st.restrict(tables, rest))
    frames["latencies"].write.parquet(f"{store}/latencies/batch_id=stopped")
    frames["run"].write.parquet(f"{store}/run/batch_id=stopped")

    runs = jobs.load_new_runs(spark, root, store)
    assert runs.select("run_path").distinct().count() == runs.count()
    _same_multiset(runs, jobs.load_run_catalog(spark, root).select(*runs.columns))
    _assert_full_load(spark, store, tables)
    assert _batches(spark, store) == 2


@pytest.mark.parametrize("stopped", [st.RUNS_DIR, st.COMMITS_DIR, "latencies"])
def test_first_load_stopped_while_writing_leaves_a_usable_store(spark, root, scratch, stopped):
    store = os.path.join(scratch, "store")
    os.makedirs(f"{store}/{stopped}/batch_id=stopped/_temporary/0")
    assert st.loaded_runs(spark, store).count() == 0
    runs = jobs.load_new_runs(spark, root, store)
    _same_multiset(runs, jobs.load_run_catalog(spark, root).select(*runs.columns))


def test_runs_already_loaded_are_skipped(spark, root, scratch):
    store = os.path.join(scratch, "store")
    tables = Tables(spark, root)
    jobs.load_new_runs(spark, root, store)
    new = tables.run_manifests.select("run_path").join(st.loaded_runs(spark, store), "run_path", "left_anti")
    assert new.count() == 0


def test_merge_equals_full_load_and_refuses_an_existing_target(spark, root, scratch):
    work = os.path.join(scratch, "merge")
    counts = jobs.merge_suite_stores(spark, root, work)
    tables = Tables(spark, root)
    _assert_full_load(spark, f"{work}/merged", tables)

    assert_same_rows(counts, root, st.STORE_ROW_COUNTS_SQL)

    suites = sorted(os.listdir(f"{work}/suites"))
    sizes = {s: st.store_row_counts(spark, f"{work}/suites/{s}").agg(F.sum("row_count")).first()[0] for s in suites}
    with pytest.raises(FileExistsError):
        st.merge_stores(spark, [f"{work}/suites/{s}" for s in suites], f"{work}/merged")
    after = {s: st.store_row_counts(spark, f"{work}/suites/{s}").agg(F.sum("row_count")).first()[0] for s in suites}
    assert sizes == after
