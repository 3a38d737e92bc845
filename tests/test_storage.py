"""Job outputs live under the session's shared folder and batch logs fold correctly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from folioscope.plans.storage import BatchLog, fold_latest, listing_many_folders, run_folder, shared_dir, work_path, write_small_files


def test_work_folder_comes_from_the_session(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert base and shared_dir(spark) == base
    assert work_path(spark, "orders").startswith(base)
    a, b = run_folder(spark, "orders"), run_folder(spark, "orders")
    assert a != b and a.startswith(base)


def test_batch_log_keeps_the_latest_row_per_key_across_snapshots(spark, scratch):
    cols = ["v"]
    log = BatchLog(
        spark, os.path.join(scratch, "log"), fold=lambda d: fold_latest(d, ["k"], cols), compact_every=2
    )
    for batch in range(5):
        rows = [(f"k{i}", batch * 10 + i) for i in range(batch + 1)]
        log.write(spark.createDataFrame(rows, "k string, v bigint"), batch)
    # Replaying a batch rewrites the same rows.
    log.write(spark.createDataFrame([("k0", 40), ("k1", 41), ("k2", 42), ("k3", 43), ("k4", 44)], "k string, v bigint"), 4)
    got = {r.k: r.v for r in log.latest(["k"], cols).collect()}
    assert got == {"k0": 40, "k1": 41, "k2": 42, "k3": 43, "k4": 44}
    assert os.path.isdir(os.path.join(scratch, "log", "snapshot", "batch_id=4"))
    tail = log.read().filter(F.col("batch_id") > 4).count()
    assert tail == 0


def test_small_files_are_replaced_and_complete(spark, scratch):
    folder = os.path.join(scratch, "notes")
    for rows in ([(1, "old"), (9, "old")], [(1, "a,ä"), (1, 'b\r\n"c"'), (2, ""), (None, "d")]):
        lines = spark.createDataFrame(rows, "k long, value string").coalesce(1)
        write_small_files(lines, ["k"], folder, "note.txt")
    found = {}
    for at, _, names in os.walk(folder):
        for name in names:
            if not name.startswith(("_", ".", "part-")):
                with open(os.path.join(at, name), encoding="utf-8", newline="") as f:
                    found[os.path.relpath(os.path.join(at, name), folder)] = f.read()
    assert found == {"k=1/note.txt": 'a,ä\nb\r\n"c"\n', "k=2/note.txt": "\n", "k=__HIVE_DEFAULT_PARTITION__/note.txt": "d\n"}


def test_folders_are_listed_in_a_few_tasks(spark, scratch):
    folder = os.path.join(scratch, "many")
    write_small_files(spark.range(300).selectExpr("id k", "'x' value").repartition(2, "k").sortWithinPartitions("k"), ["k"], folder, "a.txt")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        with listing_many_folders(spark):
            rows = spark.read.schema("value string, k long").text(folder)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert rows.count() == 300
