"""Language identification by compression."""

from __future__ import annotations

from math import ceil

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

_LEVEL = 6
_BLOCK = 1000  # bytes; longer texts are compressed in equal blocks, so that their own words don't replace the dictionary's


def language_profiles(labelled: DataFrame, texts: int = 400, chars: int = 2000, size: int = 110_000) -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``labelled(doc_id, text, lang)``.

    The sample is bounded: the first ``chars`` characters of at most ``texts``
    documents of each language, chosen by a hash of ``doc_id``, and of those joined the
    first ``size`` bytes. That usually leaves fewer texts: some 75 of 1,500 bytes each. Rows with
    a null or blank text or a null ``lang`` are left out.
    """
    known = labelled.select(F.col("doc_id").alias("doc"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.filter("lang is not null and trim(text) <> ''")
    slots = 4 * texts
    chosen = (
        known.select("lang", "doc", F.substring("text", 1, chars).alias("text"))
        .groupBy("lang", F.pmod(F.xxhash64("doc"), F.lit(slots)).alias("slot"))
        .agg(F.min(F.struct(F.xxhash64("doc").alias("at"), "text")).alias("first"))
    )
    profiles: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "slot").toLocalIterator():
        got = profiles.setdefault(row.lang, [])
        if len(got) < texts:
            got.append(row.first.text.lower().encode())
    return {lang: b"\n".join(got)[:size] for lang, got in profiles.items()}


class LanguageIdentifier:
    """Compresses texts with each language's dictionary; the smallest result wins."""

    def __init__(self, profiles: dict[str, bytes]):
        self.languages = sorted(profiles)
        self._compressors = []
        for lang in self.languages:
            words = zstandard.ZstdCompressionDict(profiles[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=_LEVEL)
            self._compressors.append(
                zstandard.ZstdCompressor(level=_LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
            )

    def identify(self, text: str | None) -> tuple[str, float, int]:
        """The language, and how much longer the second smallest result is: as a share of it, and in bytes."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0
        data = text.lower().encode("utf-8", "replace")
        step = ceil(len(data) / ceil(len(data) / _BLOCK))
        blocks = [data[i : i + step] for i in range(0, len(data), step)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), k) for k, c in enumerate(self._compressors))
        best, winner = sizes[0]
        if len(sizes) == 1:
            return self.languages[winner], 1.0, best
        return self.languages[winner], 1 - best / sizes[1][0], sizes[1][0] - best


def identify_languages(docs: DataFrame, profiles: dict[str, bytes], min_margin: float = 0.002, min_lead: int = 3) -> DataFrame:
    """``row`` (the input row), ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    The whole text is compressed with the dictionary of each language. ``score``
    is the winner's margin over the runner-up as a share of the latter's size.
    Rows are ``rejected`` if that margin is under ``min_margin`` or under ``min_lead`` bytes, or if
    the text is null or has no letter; only the latter are of language ``und``. The bytes
    matter for short texts, where one byte is a large share but says little. Ties go to the
    language first in the alphabet. With no profile, every row is ``und``.
    """
    wide = docs.select(F.struct("*").alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double, lead long")
    def predict(texts):
        import pandas as pd

        if not hasattr(shared, "identifier"):
            shared.identifier = LanguageIdentifier(shared.value)
        return pd.DataFrame([shared.identifier.identify(t) for t in texts], columns=["lang_pred", "score", "lead"])

    found = wide.withColumn("found", predict(F.col("row.text").cast("string")))
    rejected = (F.col("found.lang_pred") == UNKNOWN) | (F.col("found.score") < min_margin) | (F.col("found.lead") < min_lead)
    return found.select("row", "found.lang_pred", "found.score", rejected.alias("rejected"))
