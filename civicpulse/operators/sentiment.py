"""Lexicon sentiment with valence shifters, as one Spark job over all posts.

For each post: lowercase; split sentences at runs of ``.``, ``!`` and ``?``,
clauses at ``,``, ``;`` and ``:``, and words as runs of Unicode letters and the
apostrophe; drop wordless sentences. A word found in the polarity lexicon is
polar (even if it is also a shifter). Around each polar word, within its
clause, shifters are counted among the 5 words before and the 2 after:

* ``neg`` = negators mod 2,
* ``up`` = 0.8 * amplifiers * (1 - neg),
* ``down`` = min(1, 0.8 * (de-amplifiers + neg * amplifiers)),
* ``adv`` = max(0, 1 + 0.25 * (adversatives before - adversatives after)),

and the word contributes ``value * (1 + up - down) * (-1)^neg * adv``. A
sentence scores its contributions' sum (rounded to 9 places) divided by the
square root of its word count; a post scores the sum of its sentences divided
by (non-zero sentences + sqrt(ln(1 + zero sentences))), rounded to 6 places.
NULL or wordless text scores 0.

The explode, the lexicon joins (broadcast by the planner while the lexicons
are small), the window and both aggregations all run inside one hash
partitioning by post id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEGATOR, AMPLIFIER, DEAMPLIFIER, ADVERSATIVE = "negator", "amplifier", "de-amplifier", "adversative"

SENTENCE_SPLIT = r"[.!?]+"
CLAUSE_SPLIT = r"[,;:]"
WORD_PATTERN = r"[\p{L}']+"
WINDOW_BEFORE = 5
WINDOW_AFTER = 2


def _words(posts: DataFrame, key: str, text_col: str) -> DataFrame:
    """One row per word with its sentence's number of words, and one row with NULL word for a wordless clause or post."""
    sentences = posts.select(
        key, F.posexplode_outer(F.split(F.lower(F.col(text_col)), SENTENCE_SPLIT)).alias("s", "sentence"))
    clauses = sentences.select(key, "s", F.transform(
        F.split("sentence", CLAUSE_SPLIT), lambda c: F.regexp_extract_all(c, F.lit(WORD_PATTERN), F.lit(0))).alias("clauses"))
    clauses = clauses.select(key, "s", F.coalesce(F.size(F.flatten("clauses")), F.lit(0)).alias("n_words"),
                             F.posexplode_outer("clauses").alias("c", "words"))
    words = clauses.select(key, "s", "c", "n_words", F.posexplode_outer("words").alias("w", "word"))
    return words.select(key, *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in "scw"), "n_words", "word")


def scored_words(posts: DataFrame, polarity: DataFrame, shifters: DataFrame, key: str = "id", text_col: str = "text") -> DataFrame:
    """The words found in a lexicon, with ``_value`` or ``_kind``, and the first row of each sentence."""
    pol = polarity.select("word", F.col("value").alias("_value"))
    shf = shifters.select("word", F.col("kind").alias("_kind"))
    return (_words(posts.select(key, text_col), key, text_col)
            .join(pol, "word", "left")
            .join(shf, "word", "left")
            .withColumn("_kind", F.when(F.col("_value").isNull(), F.col("_kind")))
            .where("_value is not null or _kind is not null or (c = 0 and w = 0)").drop("word"))


def score_sentiment(posts: DataFrame, polarity: DataFrame, shifters: DataFrame,
                    key: str = "id", text_col: str = "text") -> DataFrame:
    """``(key, scoring)`` for every row of ``posts``, whose keys must be unique.

    The windows over clauses and sentences and the aggregation group by the post key
    first, so one shuffle by the key and one sort serve them all. Spark leaves out
    the shuffle when ``posts`` is already hash-partitioned by the key (as current
    posts are, straight from their deduplication). Only ``scored_words`` are sorted:
    all others count by their number alone.
    """
    words = scored_words(posts, polarity, shifters, key, text_col).repartition(key)
    in_clause = Window.partitionBy(key, "s", "c").orderBy("w")
    around = in_clause.rangeBetween(-WINDOW_BEFORE, WINDOW_AFTER)
    before = in_clause.rangeBetween(-WINDOW_BEFORE, -1)
    after = in_clause.rangeBetween(1, WINDOW_AFTER)

    def n_kind(kind: str, frame) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_kind") == kind, 1).otherwise(0)).over(frame), F.lit(0))

    neg = n_kind(NEGATOR, around) % 2
    amp = n_kind(AMPLIFIER, around)
    deamp = n_kind(DEAMPLIFIER, around)
    adv_b = n_kind(ADVERSATIVE, before)
    adv_a = n_kind(ADVERSATIVE, after)

    scored = words.select(
        key, "s", "c", "w", "n_words",
        F.when(F.col("_value").isNotNull(), F.struct(
            neg.alias("neg"), amp.alias("amp"), deamp.alias("deamp"), adv_b.alias("adv_b"), adv_a.alias("adv_a")
        )).alias("_ctx"),
        "_value")
    up = F.lit(0.8) * F.col("_ctx.amp") * (1 - F.col("_ctx.neg"))
    down = F.least(F.lit(1.0), F.lit(0.8) * (F.col("_ctx.deamp") + F.col("_ctx.neg") * F.col("_ctx.amp")))
    adv = F.greatest(F.lit(0.0), 1 + F.lit(0.25) * (F.col("_ctx.adv_b") - F.col("_ctx.adv_a")))
    sign = F.when(F.col("_ctx.neg") == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    contribution = F.col("_value") * (1 + up - down) * sign * adv

    in_sentence = Window.partitionBy(key, "s").orderBy("c", "w")
    whole = in_sentence.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sentences = (scored.select(key, F.round(F.coalesce(F.sum(contribution).over(whole), F.lit(0.0)), 9).alias("_sum"),
                               F.max("n_words").over(whole).alias("_n_words"),
                               F.row_number().over(in_sentence).alias("_row"))
                       .where("_row = 1")
                       .select(key, F.when(F.col("_n_words") > 0, F.col("_sum") / F.sqrt(F.col("_n_words")))
                                     .alias("_sentence")))
    per_post = (sentences.groupBy(key)
                         .agg(F.sum("_sentence").alias("_total"),
                              F.count_if(F.col("_sentence") != 0).alias("_nonzero"),
                              F.count_if(F.col("_sentence") == 0).alias("_zero")))
    score = F.round(F.col("_total") / (F.col("_nonzero") + F.sqrt(F.log(1 + F.col("_zero")))), 6)
    return per_post.select(key, F.coalesce(score, F.lit(0.0)).cast("double").alias("scoring"))
