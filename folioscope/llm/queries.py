"""One entry point per corpus job, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.alignment import align_tokens
from folioscope.llm.archive import read_token_files, write_token_files
from folioscope.llm.language import identify_languages, language_profiles
from folioscope.llm.leaks import find_leaks
from folioscope.llm.lines import drop_shared_lines
from folioscope.llm.manifest import folded, read_proofs, row_digest, write_manifest
from folioscope.llm.neighbours import nearest_neighbours as find_neighbours
from folioscope.llm.packing import pack
from folioscope.llm.passages import remove_repeated_passages
from folioscope.llm.quality import fit_quality, score_quality
from folioscope.llm.simhash import near_duplicates
from folioscope.llm.similar import similar_documents
from folioscope.llm.warc import read_archives, write_archives
from folioscope.plans.storage import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int):
    """A document's fold: the CRC-32 of its id written as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's record, read back from the web archives that this job writes."""
    folder = run_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    known = labels.filter(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, fit_quality(docs, known))
    return scores.select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the marked ones."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language_profiles(docs.filter(_remainder(4) != 2))
    found = identify_languages(docs, profiles).select("row.doc_id", "lang_pred", "score", "rejected")
    return found.select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    left = drop_shared_lines(_table(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return left.select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 ids."""
    pieces = pack(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1, length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and ids, read back from the token files that this job writes."""
    folder = run_folder(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return find_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items found."""
    found = find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(F.col("row.doc_id").alias("doc_id"), F.inline("leaks"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without runs of 50 words that an earlier one has."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a hash tree of the table, and whether it still leads to the root.

    To show that a change is noticed, every seventh document or so is checked with one character more in ``n_chars``.
    """
    docs = _table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars").cast("decimal(20,0)") + 1 if i == 3 else c for i, c in enumerate(columns)]
    leaf = row_digest(*columns)
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("digest"),
        F.when(_remainder(7) == 0, row_digest(*changed)).otherwise(leaf).alias("found"),
    )
    folder = run_folder(spark, "manifest")
    write_manifest(leaves, folder)
    return read_proofs(spark, folder).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.replace(F.array_join("proof", ""), F.lit("*"), F.lit("")).cast("binary"), 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that each document shares at least 85 % of its runs of four words with."""
    return similar_documents(_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece model meet in each document."""
    found = align_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", groups).drop("groups")
