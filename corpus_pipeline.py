"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written as Parquet before the next
stage reads it. All stages but the last return the columns of ``documents``. Every stage takes null and empty texts,
repeated rows and empty tables: only the first drops texts without words, and only the second equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.encoders import default_tokenizer
from civicpulse.llm.mixing import mix_sources
from civicpulse.llm.ngram_join import ngram_components
from civicpulse.llm.packing import pack_documents
from civicpulse.llm.quality import good_documents
from civicpulse.llm.repeated_passages import repeated_passages, without_passages
from civicpulse.llm.staging import staged, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    return docs.join(good_documents(spark, sf_dir, docs).where("selected"), "doc_id", "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles of 0.8 similarity or more, that of the smallest id.

    If an id has several different texts, they all stay or go.
    """
    first = ngram_components(docs).where("doc_id = component_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; the documents stay."""
    columns = docs.columns
    cut = without_passages(docs, repeated_passages(docs))
    if "n_chars" in columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use small sources up to twice, in a new order for each pass, which the files' names and rows keep."""
    order = ["mix_pass", "mix_block", F.xxhash64("doc_id", "mix_pass")]
    return mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 1,024, in the order in which the mixed files were written.

    Spark reads files in any order, so each row's place is taken from its file's name and its offset there.
    """
    place = F.format_string("%s %015d", "_metadata.file_name", "_metadata.file_block_start")
    return pack_documents(docs, default_tokenizer(), part=place)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
