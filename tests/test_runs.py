"""Run fingerprints obey their laws: stable, salted by path, sensitive to every manifest value."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from patchlens.operators.runs import run_fingerprint, workload_configs
from patchlens.sources.tables import Tables


def _ids(df) -> dict[str, str]:
    return {r["run_path"]: r["run_id"] for r in run_fingerprint(df).collect()}


def test_fingerprint_is_hex_stable_and_independent_of_partitioning(spark, data_dir):
    manifests = Tables(spark, os.path.join(data_dir, "sf0.01")).run_manifests
    first = _ids(manifests)
    assert len(first) == manifests.count()
    assert all(re.fullmatch(r"[0-9a-f]{128}", v) for v in first.values())
    assert _ids(manifests.repartition(5, "run_path")) == first
    assert _ids(manifests.coalesce(1)) == first


def test_equal_manifests_in_other_folders_get_other_ids(spark, data_dir):
    manifests = Tables(spark, os.path.join(data_dir, "odd")).run_manifests
    copies = manifests.withColumn("run_path", F.concat("run_path", F.lit("-repeat")))
    ids = _ids(manifests.unionByName(copies))
    assert len(set(ids.values())) == len(ids) == 2 * manifests.count()


def test_any_manifest_change_changes_the_id(spark, data_dir):
    manifests = Tables(spark, os.path.join(data_dir, "odd")).run_manifests
    before = _ids(manifests)
    m = F.col("manifest")
    changes = [
        m.withField("commit", F.concat(F.coalesce(m.commit, F.lit("")), F.lit("x"))),
        m.withField("patch.time", F.coalesce(m.patch.time, F.lit(0)) + 1),
        m.withField("database.flags", F.array_append(F.coalesce(m.database.flags, F.array().cast("array<string>")),
                                                     F.lit("--extra"))),
        m.withField("success", ~F.coalesce(m.success, F.lit(False))),
    ]
    for change in changes:
        after = _ids(manifests.withColumn("manifest", change))
        assert all(after[k] != before[k] for k in before)


def test_workload_configs_need_whole_documents(spark):
    good = "<configuration><scalefactor> 10 </scalefactor><works><work><time>30</time><rate>unlimited</rate></work></works></configuration>"
    texts = {"good": good, "doctype": f"<!DOCTYPE configuration>{good}", "trailing": good + " more", "cut": good[:-5],
             "bare": good.replace("<works>", "<note>a & b</note><works>"), "root": "<other/>", "none": None}
    rows = spark.createDataFrame(list(texts.items()), "run_path string, config_xml string")
    found = {r["run_path"]: (r["benchmark_scalefactor"], r["benchmark_duration_s"], r["benchmark_rate"]) for r in workload_configs(rows).collect()}
    assert found == {name: (10, 30, "unlimited") if name in ("good", "doctype") else (None, None, None) for name in texts if name != "none"}
