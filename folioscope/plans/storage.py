"""Where jobs write their tables, and how they write them.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so outputs and streaming checkpoints survive the
loss of any executor or of the driver machine. Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PACKAGE_DIR = "folioscope"


# Folders made for local sessions that have no checkpoint folder, per context.
_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of the session.

    ``spark.checkpoint.dir`` when the cluster sets it, else the checkpoint
    folder set on the context (``SparkContext.setCheckpointDir``). Only a
    local-mode session with neither gets a temporary folder of its own; a
    cluster session without one is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if id(sc) not in _LOCAL_DIRS:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="folioscope-"))
        _LOCAL_DIRS[id(sc)] = sc.getCheckpointDir()
    return _LOCAL_DIRS[id(sc)]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for this package's jobs."""
    return os.path.join(shared_dir(spark), _PACKAGE_DIR, *parts)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write ``df`` as Parquet, replacing any previous content at ``path``.

    Overwrite makes a rerun of the same job idempotent: a table half-written
    by a failed attempt is replaced, never appended to.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, read back."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as plain files see it, if it lies in a mounted folder and not in a store of its own."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_small_files(lines: DataFrame, keys: list[str], folder: str, name: str) -> None:
    """Write the texts in ``value`` line by line, one file for each value of ``keys``.

    ``folder`` is a mounted folder; it is replaced. Files are called ``<key>=<value>/.../<name>``. ``lines`` must be
    sorted by ``keys`` within partitions, each value in one of them. For every new file and folder there, Spark's own
    writers start a process that sets its rights, and one process then moves all files; here tasks do neither.
    A file gets its name once it is complete, so a task that is repeated changes nothing.
    """
    spark = lines.sparkSession
    spark.range(0).select(F.lit("").alias("value")).write.mode("overwrite").text(folder)
    root = mounted_folder(spark, folder)
    unnamed = F.lit("__HIVE_DEFAULT_PARTITION__")
    places = [F.concat(F.lit(f"{k}="), F.coalesce(F.nullif(F.col(k).cast("string"), F.lit("")), unnamed)) for k in keys]

    def write(batches):
        rows = ((place, value) for b in batches for place, value in zip(b["place"].to_pylist(), b["value"].to_pylist(), strict=True))
        for place, file in groupby(rows, key=lambda row: row[0]):
            os.makedirs(f"{root}/{place}", exist_ok=True)
            part = f"{root}/{place}/.{name}.{uuid.uuid4().hex}"
            with open(part, "wb") as out:
                out.writelines(value + b"\n" for _, value in file)
            os.replace(part, f"{root}/{place}/{name}")
        yield from ()

    lines.select(F.concat_ws("/", *places).alias("place"), F.col("value").cast("binary")).mapInArrow(write, "done int").write.format("noop").mode("overwrite").save()


@contextmanager
def listing_many_folders(spark: SparkSession):
    """Within it, Spark lists folders in a few tasks for each core, not in one task for each folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, written from ``df`` unless an earlier start of the job has completed it."""
    if not path_exists(df.sparkSession, os.path.join(path, "_SUCCESS")):
        write_table(df, path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job: ``<work>/<parts>/run-<unique id>``."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def _delete(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class BatchLog:
    """A table whose rows are grouped by the batch that wrote them.

    Each attempt at a batch writes a folder of its own,
    ``log/batch_id=<n>/attempt=<k>``. Readers take the newest complete attempt of
    each batch, so they see a batch whole or not at all, and a replay leaves the
    earlier rows in place until its own are complete. Readers fold the log to the latest
    row per key, which makes the table independent of how input was cut into
    batches as long as each batch's rows are correct on their own.

    With ``fold`` and ``compact_every`` set, every ``compact_every``-th batch
    also writes the folded table under ``snapshot``; readers then start from the newest
    complete snapshot and read only later batches. Folders that this object wrote and that the
    snapshot before the newest already covers are removed, so a long
    stream keeps a bounded number of them, and readers that began before the newest
    snapshot still find their files.
    """

    def __init__(self, spark: SparkSession, path: str, fold=None, compact_every: int | None = None):
        self.spark = spark
        self.path = path
        self.log_path = os.path.join(path, "log")
        self.snapshot_path = os.path.join(path, "snapshot")
        self.fold = fold
        self.compact_every = compact_every
        self._own: list[tuple[int, str]] = []
        self._covered: int | None = None

    def _write(self, parts: list[DataFrame], root: str, batch_id: int) -> None:
        batch = os.path.join(root, f"batch_id={int(batch_id)}")
        tried = [int(n.split("=")[1]) for n in _children(self.spark, batch) if n.startswith("attempt=")]
        folder = os.path.join(batch, f"attempt={max(tried, default=-1) + 1}")
        for part in parts:
            # Only the last part marks the attempt as complete.
            complete = str(part is parts[-1]).lower()
            part.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", complete).parquet(folder)
        self._own.append((int(batch_id), folder))

    def _complete(self, root: str) -> dict[int, str]:
        """The newest complete attempt of each batch under ``root``."""
        found = {}
        for name in _children(self.spark, root):
            if not name.startswith("batch_id="):
                continue
            batch = os.path.join(root, name)
            attempts = sorted((int(n.split("=")[1]) for n in _children(self.spark, batch) if n.startswith("attempt=")), reverse=True)
            for attempt in attempts:
                folder = os.path.join(batch, f"attempt={attempt}")
                if path_exists(self.spark, os.path.join(folder, "_SUCCESS")):
                    found[int(name.split("=")[1])] = folder
                    break
        return found

    def write(self, df: DataFrame | list[DataFrame], batch_id: int) -> None:
        """Write the rows of one batch, at most one for each key; those of a list are computed part by part."""
        self._write(df if isinstance(df, list) else [df], self.log_path, batch_id)
        if self.fold is not None and self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            snapshot = self.fold(self.read())
            self._write([snapshot.drop("batch_id")], self.snapshot_path, batch_id)
            if self._covered is not None:
                for number, folder in self._own:
                    if number < self._covered or (number == self._covered and folder.startswith(self.log_path)):
                        _delete(self.spark, folder)
                self._own = [x for x in self._own if path_exists(self.spark, x[1])]
            self._covered = int(batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Let ``df`` stand for all batches up to ``batch_id``, once it is written completely."""
        self._write([df], self.snapshot_path, batch_id)

    def next_batch(self) -> int:
        """The number after those of all complete batches and snapshots."""
        return max([*self._complete(self.log_path), *self._complete(self.snapshot_path)], default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Whether the batch was written completely or is part of a snapshot."""
        return batch_id in self._complete(self.log_path) or any(n >= batch_id for n in self._complete(self.snapshot_path))

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows written by one batch."""
        return self.spark.read.parquet(self._complete(self.log_path)[int(batch_id)])

    def _read(self, root: str, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", root).parquet(*folders).drop("attempt")

    def _current(self) -> tuple[list[str], list[str]]:
        """The folder of the newest snapshot (if any) and those of every later batch."""
        snapshots = self._complete(self.snapshot_path)
        newest = max(snapshots, default=None)
        later = [f for n, f in sorted(self._complete(self.log_path).items()) if newest is None or n > newest]
        return [snapshots[newest]] if snapshots else [], later

    def read(self) -> DataFrame | None:
        """Rows of the newest snapshot (if any) and of every later batch, with batch_id."""
        return self._union(*self._current())

    def _union(self, snapshot: list[str], later: list[str]) -> DataFrame | None:
        parts = [self._read(root, folders) for root, folders in ((self.snapshot_path, snapshot), (self.log_path, later)) if folders]
        return None if not parts else parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def latest(self, keys, columns) -> DataFrame | None:
        """The row of the latest batch for each key (``columns`` exclude the keys)."""
        snapshot, later = self._current()
        log = self._union(snapshot, later)
        if log is None:
            return None
        # A single batch or snapshot has each key once, so there is nothing to fold.
        return log.select(*keys, *columns, "batch_id") if len(snapshot + later) == 1 else fold_latest(log, keys, columns)


def fold_latest(log: DataFrame, keys, columns) -> DataFrame:
    """Keep, per key, the row written by the highest batch_id (batch_id kept).

    Each key has one row a batch, so its columns can be taken one by one. Numbers are then aggregated without a sort.
    """
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in columns], F.max("batch_id").alias("batch_id"))
