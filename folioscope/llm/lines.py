"""Removing lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.plans.storage import run_folder, write_and_read

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_docs`` documents.

    A line's form is the line without ASCII white space at its ends, A-Z in
    lower case; forms shorter than ``min_chars`` characters never count.
    Documents are told apart by ``doc_id``.

    Lines are exploded and hashed to 128 bits, so only hashes and positions are
    shuffled to count documents and to find each text's dropped positions. The
    texts themselves move once, to meet those positions. The shared hashes are written to a
    table first: a short one is then broadcast, and beyond that size Spark can split a line that very many texts hold.

    Returns ``row`` (the input row, all its columns), ``text`` (the lines left,
    in order), ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line, which stays; a text losing all
    lines becomes empty. Rows with a null ``doc_id`` count as one document
    together. Repeated rows all stay and lose the same lines.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("doc"), F.xxhash64(text).alias("digest"), F.split(text, "\n", -1).alias("lines")
    )
    form = F.translate(F.btrim("line", F.lit(_SPACE)), _UPPER, _LOWER)
    lines = (
        keyed.select("doc", "digest", F.posexplode("lines").alias("position", "line"))
        .select("doc", "digest", "position", form.alias("form"))
        .filter(F.char_length("form") >= min_chars)
        .select("doc", "digest", "position", F.xxhash64("form").alias("h1"), F.xxhash64(F.lit(1), "form").alias("h2"))
    )
    common = lines.select("h1", "h2", "doc").distinct().groupBy("h1", "h2").count().filter(F.col("count") >= min_docs)
    shared = write_and_read(common.select("h1", "h2"), f"{run_folder(docs.sparkSession, 'lines')}/shared")
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .groupBy("doc", "digest")
        .agg(F.collect_set("position").alias("dropped"))
        .select(F.col("doc").alias("of_doc"), F.col("digest").alias("of_digest"), "dropped")
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.transform(left, lambda i: F.get("lines", i))
    return keyed.join(
        dropped, F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("digest") == F.col("of_digest")), "left"
    ).select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("row.text").cast("string")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
