"""Document fingerprints after I-Match.

Terms that nearly every document has say little about one, and terms that hardly any other has change with
every typing error. What is left, the terms in a band of inverse document frequency, is the lexicon. A text's
distinct lexicon terms are hashed together, whatever their order, once for each of several random subsets of
the lexicon. The subsets keep from a half down to a small fraction of the lexicon, so that an edited text
still agrees with the original in some of them. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged, table

# Share of documents that have a term of the lexicon. It has at most (mean terms per document / least share) terms.
LEAST_SHARE, LARGEST_SHARE = 0.001, 0.2
# A lexicon of at most so many hashes is sent to every task; a larger one is joined by shuffling.
SENT_TERMS = 2_000_000
# Subset i keeps one in 2 ** SUBSETS[i] terms.
SUBSETS = [1, 3, 4, 5, 5, 6, 6, 6, 7, 7, 7, 7, 7, 8, 8, 8, 8, 8, 8, 9, 9, 9, 9, 9]


def terms(text: Column) -> Column:
    """Hashes of the distinct words, lower-cased, of a text."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: F.xxhash64(t)))


def band_lexicon(docs: DataFrame) -> DataFrame:
    """Hashes of the terms in the band (``term``); at least two documents have each."""
    n = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    return staged(counts.where(F.col("count").between(max(2, LEAST_SHARE * n), max(2, LARGEST_SHARE * n))).select("term"), "lexicon")


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``parts``, the hash of each lexicon subset (null: no term in it), of every text.

    ``keys`` tell the rows apart. A text without lexicon terms is hashed as a whole into every part.
    """
    words = texts.select(*keys, F.xxhash64(text_col).alias("whole"), F.explode_outer(terms(F.col(text_col))).alias("term"))
    marked = lexicon.withColumn("known", F.lit(True))
    known = words.join(F.broadcast(marked) if lexicon.count() <= SENT_TERMS else marked, "term", "left")
    parts = []
    for i, bits in enumerate(SUBSETS):
        draw = F.xxhash64("term", F.lit(i))
        parts.append(F.bit_xor(F.when(F.col("known") & (F.pmod(draw, F.lit(2**bits)) == 0), draw)).alias(f"part{i}"))
    found = known.groupBy(*keys, "whole").agg(F.max("known").alias("any"), *parts)
    return found.select(*keys, F.when(F.col("any"), F.array(*(f"part{i}" for i in range(len(SUBSETS)))))
                        .otherwise(F.array_repeat("whole", len(SUBSETS))).alias("parts"))


def as_text(parts: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits or ``-`` for each subset."""
    return F.array_join(F.transform(parts, lambda p: F.substring(F.lpad(F.hex(p), 16, "0"), 9, 8)), "", "-")


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets, of those in which either text has terms, that agree."""
    agree = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p.a == p.b))
    either = F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: p.a.isNotNull() | p.b.isNotNull()))
    return F.when(either > 0, agree / either).otherwise(1.0)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with the row after it by id, the first after the last.

    Ids are cut into ranges of about equal numbers of rows. Within a range a window looks one row ahead, and
    the last row of a range gets the first of the next. Only the ranges' numbers pass through one task; the
    texts meet in a join of ranges. ``row`` tells the rows of one id apart, and
    ``next_row`` is that of the next row.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = min(max(partitions, 2), 10_000)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []
    cuts, stride = sorted(set(cuts)), 64
    coarse = F.lit(cuts[::stride] or [0]).cast("array<long>")
    fine = F.lit(cuts or [0]).cast("array<long>")
    group = F.size(F.filter(coarse, lambda c: c < F.col("doc_id")))
    begin = F.greatest(group - 1, F.lit(0)) * stride
    part = begin + F.size(F.filter(F.slice(fine, begin + 1, F.lit(stride)), lambda c: c < F.col("doc_id")))
    docs = docs.withColumn("part", part)
    firsts = docs.groupBy("part").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    numbers = docs.select("part").distinct()
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy()))
    firsts = numbers.select("part", following.alias("following")).join(
        firsts.select(F.col("part").alias("following"), F.col("first").alias("after")), "following").drop("following")
    order = Window.partitionBy("part").orderBy("doc_id", "text")
    next_row = F.when(F.col("next").isNull(), 1).otherwise(F.col("row") + 1)
    return (docs.withColumns({"next": F.lead(F.struct("doc_id", "text")).over(order), "row": F.row_number().over(order)})
            .withColumn("next_row", next_row).join(firsts.hint("merge"), "part").withColumn("next", F.coalesce("next", "after"))
            .select("doc_id", "row", "text", F.col("next.doc_id").alias("next_id"), "next_row", F.col("next.text").alias("next_text")))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by the next one's beginning.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the edited and to the next text). A null text is empty. Equal texts have
    equal fingerprints. There is one row per row of ``docs``, repeated rows included. Other columns are not used.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lexicon = band_lexicon(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next_text(docs).select("doc_id", "row", "next_id", "next_row", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    versions = pairs.select("doc_id", "row", "next_id", "next_row", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                            F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("v"))
    keys = ["doc_id", "row", "next_id", "next_row", "n_chars", "edited_sha256"]
    found = fingerprints(versions.select(*keys, "v.*"), lexicon, [*keys, "is_edited"])
    found = staged(found.groupBy(*keys).agg(F.max(F.when(~F.col("is_edited"), F.col("parts"))).alias("own"),
                                            F.max(F.when(F.col("is_edited"), F.col("parts"))).alias("edited")), "fingerprints")
    after = found.select(F.col("doc_id").alias("next_id"), F.col("row").alias("next_row"), F.col("own").alias("after"))
    return found.join(after, ["next_id", "next_row"]).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and of their edited texts."""
    return edited_fingerprints(table(spark, data_dir, "documents"))
