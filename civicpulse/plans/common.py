"""Inputs shared by the jobs: loaded tables, current posts, joined and topic posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.phrases import contains_any
from civicpulse.operators import posts as P
from civicpulse.operators.sentiment import score_sentiment
from civicpulse.session import staged
from civicpulse.sources.keyed import KeyedTable
from civicpulse.sources.tables import load_table


class DataFolder(str):
    """A data folder whose current posts are kept in a table at ``posts_path``.

    Any job takes it as its ``data_dir`` and then reads that table instead of deduplicating the raw crawl.
    """

    def __new__(cls, folder: str, posts_path: str):
        self = super().__new__(cls, folder)
        self.posts_path = posts_path
        return self


class Inputs:
    """Lazily loaded input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def tweets(self) -> DataFrame:
        return self.table("tweets")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def stance_training(self) -> DataFrame:
        return self.table("stance_training")

    @property
    def polarity(self) -> DataFrame:
        return self.table("lexicon_polarity")

    @property
    def shifters(self) -> DataFrame:
        return self.table("lexicon_shifters")

    @property
    def dictionary(self) -> DataFrame:
        return self.table("dictionary_words")

    def current_posts(self) -> DataFrame:
        """One row per post id, the latest crawl winning.

        A :class:`DataFolder` names a posts table kept by :func:`civicpulse.plans.posts.current_posts` or
        the posts stream, which is read instead of deduplicating the raw crawl again.
        """
        if "_current" not in self._cache:
            kept = getattr(self.data_dir, "posts_path", None)
            if kept:
                self._cache["_current"] = KeyedTable(self.spark, kept, "id", ["collected_at"]).current()
            else:
                self._cache["_current"] = P.current_posts(self.tweets.where(F.col("id").isNotNull()))
        return self._cache["_current"]

    def current_texts(self) -> DataFrame:
        """``(id, screen_name, text)`` of the current posts, without moving the other columns.

        The crawl's columns after the text come last in the order of rows, so they can't change which text is current.
        """
        if "_current" in self._cache or getattr(self.data_dir, "posts_path", None):
            posts = self.current_posts()
        else:
            columns = self.tweets.columns
            posts = P.current_posts(self.tweets.where(F.col("id").isNotNull()).select(*columns[:columns.index("text") + 1], "collected_at"))
        return posts.select("id", "screen_name", "text")

    def keep_posts(self) -> None:
        """Write the current posts once, for a job that reads them many times."""
        self._cache["_current"] = staged(self.current_posts(), "current-posts")

    def joined_posts(self) -> DataFrame:
        return P.joined_posts(self.current_posts(), self.accounts)

    def scored(self, posts: DataFrame) -> DataFrame:
        """``posts`` with ``scoring`` and ``polarity``; only these posts are scored."""
        scores = score_sentiment(posts.select("id", "text"), self.polarity, self.shifters)
        return P.to_polarity(P.join_scores(posts, scores))

    def topic_posts(self, phrases: Sequence[str] = presets.TOPIC) -> DataFrame:
        """Joined posts whose raw text contains a phrase, with polarity, ``(id, name, screen_name, text, polarity)``."""
        joined = self.joined_posts().where(contains_any(F.col("text"), phrases))
        return self.scored(joined).select("id", "name", "screen_name", "text", "polarity")


def stand_in_predictions(topic: DataFrame) -> DataFrame:
    """Rule-based predictions for checking the reports exactly: 1 when id mod 7 is 0 or 1."""
    return topic.withColumn("denial", F.when(F.pmod(F.col("id"), F.lit(7)) < 2, F.lit(1)).otherwise(F.lit(0)))


# Reference SQL (DuckDB dialect, the input tables registered as views under
# their own names) used by the tests to check the jobs. These fragments are
# shared by the per-job SQL constants.

# One row per post id: greatest collected_at, then every column, NULL lowest.
CURRENT_POSTS_CTE = """
current_posts AS (
  SELECT id, user_id, screen_name, text, retweeted, in_reply_to_screen_name, in_reply_to_status_id,
         in_reply_to_user_id, created_at, source, collected_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY collected_at DESC NULLS LAST, user_id DESC NULLS LAST, screen_name DESC NULLS LAST,
               text DESC NULLS LAST, retweeted DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST,
               in_reply_to_status_id DESC NULLS LAST, in_reply_to_user_id DESC NULLS LAST,
               created_at DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM tweets)
  WHERE rn = 1)"""

# Current posts joined to their account by exact handle.
JOINED_POSTS_CTE = CURRENT_POSTS_CTE + """,
joined_posts AS (
  SELECT p.id, a.id AS account_id, a.name, p.screen_name, p.text, p.in_reply_to_screen_name
  FROM current_posts p JOIN accounts a ON p.screen_name = a.screen_name)"""

# Mention test of the topic reports: lowercased text contains a phrase.
MENTION_SQL = ("(contains(lower(text), 'climate change') OR contains(lower(text), 'global warming') "
               "OR contains(lower(text), 'changing climate') OR contains(lower(text), 'climate crisis'))")
# Case-sensitive topic test of the reply reports.
MENTION_RAW_SQL = ("(contains(text, 'climate change') OR contains(text, 'global warming') "
                   "OR contains(text, 'changing climate') OR contains(text, 'climate crisis'))")
# Case-sensitive control-cohort test, the topic of the sentiment and stance jobs.
TOPIC_SQL = "(contains(text, 'climate change') OR contains(text, 'global warming') OR contains(text, 'changing climate'))"
# Case-sensitive treatment-cohort test.
ACTION_SQL = "(contains(text, 'combat climate change') OR contains(text, 'climate action') OR contains(text, 'climate crisis'))"


def round_ratio_sql(num: str, den: str, digits: int) -> str:
    """Half-up rounding of an integer ratio, exact in integer arithmetic."""
    scale = 10 ** digits
    return (f"(CAST(sign({num}) * floor(({2 * scale} * abs({num}) + ({den})) / (2 * ({den}))) AS BIGINT)"
            f" / {scale}.0)")


def scores_cte(posts_cte: str) -> str:
    """CTE ``scores(id, scoring)``: lexicon sentiment of every row of ``posts_cte``."""
    return rf"""
_sent AS (
  SELECT id, unnest(string_split_regex(lower(text), '[.!?]+')) AS sentence,
         generate_subscripts(string_split_regex(lower(text), '[.!?]+'), 1) AS s
  FROM {posts_cte} WHERE text IS NOT NULL),
_clause AS (
  SELECT id, s, unnest(string_split_regex(sentence, '[,;:]')) AS clause,
         generate_subscripts(string_split_regex(sentence, '[,;:]'), 1) AS c
  FROM _sent),
_word AS (
  SELECT id, s, c, unnest(regexp_extract_all(clause, '[\p{{L}}'']+')) AS word,
         generate_subscripts(regexp_extract_all(clause, '[\p{{L}}'']+'), 1) AS w
  FROM _clause),
_lex AS (
  SELECT x.id, x.s, x.c, x.w, p.value AS v, CASE WHEN p.value IS NULL THEN sh.kind END AS kind
  FROM _word x LEFT JOIN lexicon_polarity p ON x.word = p.word LEFT JOIN lexicon_shifters sh ON x.word = sh.word),
_ctx AS (
  SELECT id, s, v,
    coalesce(sum(CASE WHEN kind = 'negator' THEN 1 ELSE 0 END) OVER around, 0) % 2 AS neg,
    coalesce(sum(CASE WHEN kind = 'amplifier' THEN 1 ELSE 0 END) OVER around, 0) AS amp,
    coalesce(sum(CASE WHEN kind = 'de-amplifier' THEN 1 ELSE 0 END) OVER around, 0) AS deamp,
    coalesce(sum(CASE WHEN kind = 'adversative' THEN 1 ELSE 0 END) OVER (PARTITION BY id, s, c ORDER BY w
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS adv_b,
    coalesce(sum(CASE WHEN kind = 'adversative' THEN 1 ELSE 0 END) OVER (PARTITION BY id, s, c ORDER BY w
             ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), 0) AS adv_a
  FROM _lex
  WINDOW around AS (PARTITION BY id, s, c ORDER BY w ROWS BETWEEN 5 PRECEDING AND 2 FOLLOWING)),
_contrib AS (
  SELECT id, s, CASE WHEN v IS NOT NULL THEN
      v * (1 + 0.8 * amp * (1 - neg) - least(1.0, 0.8 * (deamp + neg * amp)))
        * (CASE WHEN neg = 1 THEN -1.0 ELSE 1.0 END) * greatest(0.0, 1 + 0.25 * (adv_b - adv_a)) END AS x
  FROM _ctx),
_sentences AS (
  SELECT id, s, round(coalesce(sum(x), 0.0), 9) / sqrt(count(*)) AS sc FROM _contrib GROUP BY id, s),
_per_post AS (
  SELECT id, round(sum(sc) / (count(*) FILTER (WHERE sc <> 0) + sqrt(ln(1 + count(*) FILTER (WHERE sc = 0)))), 6) AS score
  FROM _sentences GROUP BY id),
scores AS (
  SELECT p.id, CAST(coalesce(pp.score, 0.0) AS DOUBLE) AS scoring FROM {posts_cte} p LEFT JOIN _per_post pp ON p.id = pp.id)"""
