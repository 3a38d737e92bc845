"""Binary files written and read through Spark, on any storage it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, folder: str, trailer: bytes) -> None:
    """Write each row's one binary column as a file of its own in the new ``folder``.

    Every file ends in ``trailer``, which the rows leave out: Spark's text writer
    puts bytes out unchanged and ends each row with a separator, here the
    trailer. Its committer publishes only files of finished tasks, so a lost
    executor leaves no partial or double files behind.
    """
    (
        contents.select(F.col(contents.columns[0]).cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", trailer.decode("latin-1"))
        .option("maxRecordsPerFile", 1).option("compression", "none").text(folder)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``content`` of every file in ``folder``, one row each."""
    return spark.read.format("binaryFile").load(folder).filter("length > 0").select("content")
