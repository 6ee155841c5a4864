"""Corpus preparation: dictionary filtering, stemming, term counts, vocabulary and features.

Texts are tokenised with ``posexplode``, tokens are matched against word
tables with joins (broadcast by the planner when the table is small), and
documents are rebuilt with ``array_sort(collect_list(struct(pos, token)))``
grouped by the document key. ``collect_list`` combines per partition before the
shuffle, so each document crosses the network once, as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse import presets
from civicpulse.functions import stemmer

# Ship the stemmer to the Python workers with the UDF itself, so executors do
# not need this package installed to run it.
cloudpickle.register_pickle_by_value(stemmer)

# Porter2 stems of a batch of words, vectorised through Arrow.
stem_words = F.pandas_udf(stemmer.stem_series, T.StringType())


def stem_table(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``(word, stem)`` for each distinct word: the only Python step, once per word."""
    return (words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
                 .select("word", stem_words("word").alias("stem")))


def _rebuild(tokens: DataFrame, key: str, keep: str, out: str, carry: Sequence[str]) -> DataFrame:
    """Rejoin kept tokens per document in position order; NULL text stays NULL."""
    kept = F.when(F.col("_keep"), F.struct(F.col("_pos"), F.col(keep).alias("_tok")))
    return (tokens.groupBy(key, *carry)
                  .agg(F.array_sort(F.collect_list(kept)).alias("_kept"),
                       F.max(F.col("_null").cast("int")).alias("_null"))
                  .select(key, *carry,
                          F.when(F.col("_null") == 1, F.lit(None).cast("string"))
                           .otherwise(F.array_join(F.transform("_kept", lambda s: s["_tok"]), " "))
                           .alias(out)))


def _tokens(df: DataFrame, key: str, text_col: str, carry: Sequence[str]) -> DataFrame:
    """One row per space-separated token (runs of spaces give empty tokens); NULL text gives one row."""
    return df.select(key, *carry, F.col(text_col).isNull().alias("_null"),
                     F.posexplode_outer(F.split(F.col(text_col), " ", -1)).alias("_pos", "_token"))


def keep_dictionary_words(df: DataFrame, dictionary: DataFrame, key: str = "row_no",
                          text_col: str = "text", out: str = "text",
                          carry: Sequence[str] = ()) -> DataFrame:
    """Keep only tokens equal to a dictionary word, in order with repeats, joined by single spaces."""
    words = dictionary.select(F.col("word").alias("_token"), F.lit(True).alias("_in_dict")).distinct()
    tokens = _tokens(df, key, text_col, carry).join(words, "_token", "left")
    return _rebuild(tokens.withColumn("_keep", F.coalesce("_in_dict", F.lit(False))), key, "_token", out, carry)


def stem_corpus(df: DataFrame, key: str = "row_no", text_col: str = "text", out: str = "text",
                stems: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Replace every space-separated token by its Porter2 stem, keeping order.

    Without a ``(word, stem)`` table, one is built from the corpus's distinct
    tokens, so each word is stemmed once however often it occurs.
    """
    tokens = _tokens(df, key, text_col, carry)
    table = stems if stems is not None else stem_table(tokens.where(F.col("_token") != ""), "_token")
    table = table.select(F.col("word").alias("_token"), F.col("stem").alias("_stem"))
    joined = (tokens.join(table, "_token", "left")
                    .withColumn("_stemmed", F.coalesce("_stem", "_token"))
                    .withColumn("_keep", F.col("_token").isNotNull()))
    return _rebuild(joined, key, "_stemmed", out, carry)


def dictionary_stems(df: DataFrame, dictionary: DataFrame, key: str = "row_no", text_col: str = "text",
                     out: str = "text", carry: Sequence[str] = (), stems: DataFrame | None = None) -> DataFrame:
    """:func:`keep_dictionary_words` then :func:`stem_corpus` in one pass.

    Kept tokens are dictionary words, so the stem table is built from the
    dictionary itself (or given as ``stems``) and the documents are rebuilt once.
    """
    table = (stems if stems is not None else stem_table(dictionary)).select(
        F.col("word").alias("_token"), F.col("stem").alias("_stem"))
    tokens = _tokens(df, key, text_col, carry).join(table, "_token", "left")
    return _rebuild(tokens.withColumn("_keep", F.col("_stem").isNotNull()), key, "_stem", out, carry)


def term_array(text_col: str = "text", min_len: int = presets.MIN_TERM_LENGTH):
    """Terms of a text: maximal runs of non-white-space with at least ``min_len`` characters."""
    return F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"),
                    lambda t: F.length(t) >= min_len)


def term_counts(corpus: DataFrame, key: str = "row_no", text_col: str = "text",
                min_len: int = presets.MIN_TERM_LENGTH) -> DataFrame:
    """``(key, term, tf)`` for each term of each document."""
    return (corpus.select(key, F.explode(term_array(text_col, min_len)).alias("term"))
                  .groupBy(key, "term").agg(F.count(F.lit(1)).cast("bigint").alias("tf")))


def prune_vocabulary(counts: DataFrame, n_docs: int, sparsity: float = presets.SPARSITY) -> DataFrame:
    """Terms found in strictly more than ``1 - sparsity`` of ``n_docs`` documents.

    For the default 0.99 the test is ``100 * doc_freq > n_docs`` in integers.
    """
    share = round(1 / (1 - sparsity))
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("doc_freq"))
    if abs(share * (1 - sparsity) - 1) < 1e-9:
        return doc_freq.where(F.col("doc_freq") * F.lit(share) > F.lit(n_docs))
    return doc_freq.where(F.col("doc_freq") > F.lit(n_docs * (1 - sparsity)))


def count_features(counts: DataFrame, vocabulary: DataFrame, labels: DataFrame,
                   key: str = "row_no") -> DataFrame:
    """Long-form count features: ``(key, label, term, count)`` for vocabulary terms present."""
    vocab = vocabulary.select("term")
    return (counts.join(vocab, "term", "left_semi")
                  .join(labels.select(key, "label"), key, "inner")
                  .select(key, "label", "term", F.col("tf").alias("count")))


def reduce_to_vocabulary(df: DataFrame, dictionary: DataFrame, vocabulary: DataFrame,
                         key: str = "id", text_col: str = "text", stems: DataFrame | None = None) -> DataFrame:
    """Distinct ``(key, token)`` of a text's stemmed dictionary words that are vocabulary terms."""
    table = ((stems if stems is not None else stem_table(dictionary))
             .select(F.col("word").alias("_token"), F.col("stem").alias("_stem"))
                                    .join(vocabulary.select(F.col("term").alias("_stem")), "_stem", "left_semi"))
    tokens = df.select(key, F.explode(F.split(F.col(text_col), " ", -1)).alias("_token"))
    return tokens.join(table, "_token", "inner").select(key, F.col("_stem").alias("token")).distinct()


def containment_table(vocabulary: DataFrame, min_len: int = 1) -> DataFrame:
    """``(token, term)`` for vocabulary terms that are substrings of vocabulary tokens.

    Built by an equi-join of every substring of each term with the terms, so
    its size grows with the vocabulary and word length, never as all pairs.
    """
    terms = vocabulary.select(F.col("term")).distinct()
    subs = terms.select(
        F.col("term").alias("token"),
        F.explode(F.expr(
            "flatten(transform(sequence(1, char_length(term)), i -> "
            "transform(sequence(1, char_length(term) - i + 1), n -> substring(term, i, n))))"
        )).alias("sub"))
    subs = subs.where(F.length("sub") >= min_len).distinct()
    return subs.join(terms.withColumnRenamed("term", "sub"), "sub", "inner").select("token", F.col("sub").alias("term"))


def presence_features(scoring_text: DataFrame, dictionary: DataFrame, vocabulary: DataFrame,
                      key: str = "id", text_col: str = "text", stems: DataFrame | None = None) -> DataFrame:
    """``(key, term)`` for each vocabulary term that is a substring of the reduced text.

    The reduced text is the text's stemmed dictionary words that are
    vocabulary terms, joined by spaces. Terms hold no white space, so a term
    occurs in it exactly when it occurs in one of its tokens.
    """
    tokens = reduce_to_vocabulary(scoring_text, dictionary, vocabulary, key, text_col, stems)
    return (tokens.join(containment_table(vocabulary), "token", "inner")
                  .select(key, "term").distinct())
