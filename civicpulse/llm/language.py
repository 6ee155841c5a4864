"""Language identification by compression.

Each language has a dictionary of raw text in it. A text is compressed once with every dictionary, and the
dictionary that gives the smallest result names its language: it shares the most and longest strings with
the text. When the runner-up comes close, the text is rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicpulse.llm.staging import table

SAMPLE_TEXTS = 200
LEVEL, SHORTEST_MATCH = 6, 4


def fit_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary of each language: at most ``SAMPLE_TEXTS`` different whole texts, chosen by their hash.

    Hashes alone are ranked; texts are fetched for the chosen ones. Rows without text or language are left out.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.trim(text_col).alias("text")).where("lang is not null and text <> ''")
    texts = texts.select("lang", "text", F.xxhash64("text").alias("place"))
    ranked = texts.select("lang", "place").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    chosen = texts.join(ranked.where(F.col("rank") <= SAMPLE_TEXTS), ["lang", "place"], "left_semi").groupBy("lang", "place").agg(F.min("text").alias("text"))
    # The most recent part of a dictionary is the cheapest to refer to, so the order is fixed.
    rows = chosen.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", F.lower("text").alias("text")))).alias("texts"))
    return {r["lang"]: "\n".join(t["text"] for t in r["texts"]).encode() for r in rows.orderBy("lang").collect()}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list:
    import zstandard

    made = []
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, min_match=SHORTEST_MATCH, write_dict_id=False)
    for content in dictionaries:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=raw))
    return made


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_score: float = 0.5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``best_lang`` (smallest result; ties go to the first
    name), ``score`` (0 to 1, from the distance to the other languages' results) and ``lang``, which is
    ``best_lang`` or, below ``min_score``, ``und``. Texts that are null or have no letter are ``und`` with
    score 0, and so is every text if there is no dictionary. Numbers such as ½ are no letters. Other columns are not used.
    """
    names, contents = list(dictionaries), tuple(dictionaries.values())

    def identify(batches):
        compressors = _compressors(contents)
        for batch in batches:
            best, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                if not text or not compressors or not any(map(str.isalpha, text)):
                    best.append("und")
                    scores.append(0.0)
                    continue
                data = text.lower().encode()
                sizes = np.array([len(c.compress(data)) for c in compressors])
                least = int(sizes.argmin())
                best.append(names[least])
                scores.append(float(1 / np.exp((sizes[least] - sizes) / (1 + sizes[least] / 100)).sum()))
            yield pa.record_batch([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "best_lang", "score"])

    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        identify, "doc_id long, best_lang string, score double")
    return found.withColumn("lang", F.when(F.col("score") >= min_score, F.col("best_lang")).otherwise("und"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of ``documents``, learnt from three quarters of those with a known language.

    ``held_out`` marks the other quarter, on which the predictions can be judged.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs, fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("best_lang").alias("lang_pred"), "score")
