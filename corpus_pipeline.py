"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read back before the next one, so that a lost executor never repeats
more than one stage. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.language import identify_languages, language_profiles
from folioscope.llm.leaks import find_leaks
from folioscope.llm.lines import drop_shared_lines
from folioscope.llm.packing import pack
from folioscope.llm.simhash import drop_near_duplicates
from folioscope.plans.storage import run_folder, write_and_read


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between languages go."""
    found = identify_languages(docs, language_profiles(docs))
    return found.filter(~F.col("rejected")).select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    left = drop_shared_lines(docs, min_docs=10, min_chars=1)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(docs, benchmark).filter(F.size("leaks") == 0).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2,048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1, length=2048)


STAGES = [
    ("language", known_language),
    ("lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
