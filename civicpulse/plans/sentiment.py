"""Sentiment jobs: scores, polarity, topic posts, wording cohorts and the Welch test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse import presets
from civicpulse.functions.phrases import contains_any
from civicpulse.functions.timeparse import parse_created_at
from civicpulse.operators import posts as P
from civicpulse.operators import stats as S
from civicpulse.operators.resampling import difference_interval
from civicpulse.operators.sentiment import score_sentiment as score
from civicpulse.plans.common import (ACTION_SQL, CURRENT_POSTS_CTE, JOINED_POSTS_CTE, TOPIC_SQL, Inputs,
                                     scores_cte)
from civicpulse.plans.posts import CREATED_TS_SQL
from civicpulse.session import job_folder


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, scoring)`` for every current post."""
    inp = Inputs(spark, data_dir)
    return score(inp.current_texts().select("id", "text"), inp.polarity, inp.shifters)


def to_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, polarity)`` for every current post: +1 above 0, else -1."""
    inp = Inputs(spark, data_dir)
    scores = score(inp.current_posts().select("id", "text"), inp.polarity, inp.shifters)
    return P.to_polarity(inp.current_posts().select("id").join(scores, "id", "left")).select("id", "polarity")


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined posts with their score (NULL when unscored)."""
    inp = Inputs(spark, data_dir)
    joined = inp.joined_posts()
    scores = score(joined.select("id", "text"), inp.polarity, inp.shifters)
    return P.join_scores(joined, scores).select("id", "name", "screen_name", "scoring")


def topic_posts(spark: SparkSession, data_dir: str, phrases: Sequence[str] = presets.TOPIC) -> DataFrame:
    """Joined posts containing a topic phrase (case-sensitive), with polarity."""
    return Inputs(spark, data_dir).topic_posts(phrases)


def _cohort_posts(inp: Inputs, control: Sequence[str], treatment: Sequence[str]) -> DataFrame:
    """Joined posts in either cohort, scored; other posts are never scored."""
    joined = inp.joined_posts().where(contains_any(F.col("text"), [*control, *treatment]))
    return inp.scored(joined)


def cohort_sentiment(spark: SparkSession, data_dir: str, control: Sequence[str] = presets.TOPIC,
                     treatment: Sequence[str] = presets.ACTION, exclusive: bool = False) -> DataFrame:
    """Polarity mean, SD and sizes for the control and treatment wording cohorts."""
    inp = Inputs(spark, data_dir)
    return S.cohort_stats(_cohort_posts(inp, control, treatment),
                          S.phrase_cohorts(control, treatment, exclusive))


def cohort_sentiment_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort statistics with treatment posts removed from the control cohort."""
    return cohort_sentiment(spark, data_dir, exclusive=True)


def union_cohort_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control and treatment rows stacked with their labels (never merged)."""
    rows = cohort_sentiment(spark, data_dir)
    parts = {c: rows.where(F.col("cohort") == c).drop("cohort") for c in ("control", "treatment")}
    return S.stack_labelled(parts, "cohort")


def welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t and degrees of freedom, treatment against control."""
    return S.welch_test(cohort_sentiment(spark, data_dir))


def sentiment_by_author(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Mean topic-post polarity per account with at least ``min_posts`` topic posts."""
    topic = Inputs(spark, data_dir).topic_posts()
    return (topic.groupBy("name", "screen_name")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"),
                      F.avg("polarity").cast("double").alias("mean_polarity"))
                 .where(F.col("n_posts") >= min_posts)
                 .orderBy(F.desc("mean_polarity"), F.asc("screen_name")))


def cohort_sentiment_ttest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every current post, store the scores, then report both cohorts and the Welch test."""
    inp = Inputs(spark, data_dir)
    path = f"{out_dir or job_folder(spark, 'sentiment')}/scores"
    score(inp.current_texts().select("id", "text"), inp.polarity, inp.shifters).write.parquet(path)
    scores = spark.read.parquet(path)
    joined = P.join_authors(inp.current_texts(), inp.accounts).where(contains_any(F.col("text"), [*presets.TOPIC, *presets.ACTION]))
    posts = P.to_polarity(P.join_scores(joined, scores))
    cohorts = S.cohort_stats(posts, S.phrase_cohorts(presets.TOPIC, presets.ACTION))
    return S.wide_cohort_report(cohorts)


def cohort_effect_within_accounts(spark: SparkSession, data_dir: str, control: Sequence[str] = presets.TOPIC,
                                  treatment: Sequence[str] = presets.ACTION) -> DataFrame:
    """Polarity of treatment against control wording, compared only within one account's posts of one year.

    Accounts that prefer one wording and are more positive anyway then cannot cause the difference. Posts with
    treatment wording are never control posts. Returns one row: the weighted mean difference, its t statistic
    (null without degrees of freedom or variance) and the sizes.
    """
    inp = Inputs(spark, data_dir)
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds(parse_created_at("created_at")) / 86400).cast("int")))
    posts = P.join_authors(inp.current_posts(), inp.accounts).where(contains_any(F.col("text"), [*control, *treatment]))
    posts = inp.scored(posts.select("id", "account_id", "text", year.alias("year")).where(F.col("year").isNotNull()))
    treated = contains_any(F.col("text"), treatment)
    strata = (posts.withColumn("treated", treated).groupBy("account_id", "year")
              .agg(F.count_if("treated").alias("a"), F.count_if(~F.col("treated")).alias("b"),
                   F.sum(F.when(F.col("treated"), F.col("polarity"))).alias("sa"),
                   F.sum(F.when(~F.col("treated"), F.col("polarity"))).alias("sb"),
                   F.sum(F.col("polarity") * F.col("polarity")).alias("squares"))
              .where("a > 0 and b > 0")
              .selectExpr("a", "b", "a * b / (a + b) as w", "sa / a - sb / b as e", "squares - sa * sa / a - sb * sb / b as r"))
    total = strata.agg(F.sum("w").alias("w"), F.sum(F.expr("w * e")).alias("we"), F.sum(F.expr("w * e * e")).alias("wee"),
                       F.sum("r").alias("r"), F.count(F.lit(1)).alias("n_strata"),
                       F.coalesce(F.sum("a"), F.lit(0)).alias("n_treatment"), F.coalesce(F.sum("b"), F.lit(0)).alias("n_control"))
    total = total.selectExpr("*", "we / w as effect", "if(n_strata > 0, n_treatment + n_control - n_strata - 1, null) as df")
    # Sums of squares that cancel leave about 1e-16 of their size.
    spread = total.selectExpr("*", "if(df > 0, (r + wee - we * effect) / df, null) as v").withColumn(
        "v", F.when(F.col("v") > 1e-12, F.col("v")))
    return spread.selectExpr("effect", "effect / sqrt(v / w) as t", "df", "n_strata", "n_treatment", "n_control")


def cohort_difference_interval(spark: SparkSession, data_dir: str, control: Sequence[str] = presets.TOPIC,
                               treatment: Sequence[str] = presets.ACTION, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """How much more positive treatment wording is than control wording, with a 95% interval.

    The interval comes from redrawing whole accounts, since posts of one account resemble each other.
    """
    posts = _cohort_posts(Inputs(spark, data_dir), control, treatment)
    cohorts = S.phrase_cohorts(control, treatment)
    sums = [a for side, member in zip("ab", (cohorts["control"], cohorts["treatment"]), strict=True)
            for a in (F.sum(F.when(member, F.col("polarity"))).alias(f"sum_{side}"), F.count_if(member).alias(f"n_{side}"))]
    accounts = posts.groupBy(F.col("account_id").alias("key")).agg(*sums)
    return difference_interval(accounts, seed).select("difference", "low", "high", F.col("n_groups").alias("n_accounts"))


# ---------------------------------------------------------------- reference SQL

SCORE_SENTIMENT_SQL = f"""WITH {CURRENT_POSTS_CTE}, {scores_cte('current_posts')}
SELECT id, scoring FROM scores"""

TO_POLARITY_SQL = f"""WITH {CURRENT_POSTS_CTE}, {scores_cte('current_posts')}
SELECT id, CASE WHEN scoring > 0 THEN 1 ELSE -1 END AS polarity FROM scores"""

JOIN_SCORES_SQL = f"""WITH {JOINED_POSTS_CTE}, {scores_cte('joined_posts')}
SELECT j.id, j.name, j.screen_name, s.scoring FROM joined_posts j LEFT JOIN scores s ON j.id = s.id"""

# Joined posts with scoring and polarity.
POLARITY_CTE = f"""{JOINED_POSTS_CTE}, {scores_cte('joined_posts')},
with_polarity AS (
  SELECT j.*, s.scoring, CASE WHEN s.scoring > 0 THEN 1 ELSE -1 END AS polarity
  FROM joined_posts j LEFT JOIN scores s ON j.id = s.id)"""

TOPIC_POSTS_SQL = f"""WITH {POLARITY_CTE}
SELECT id, name, screen_name, text, polarity FROM with_polarity WHERE {TOPIC_SQL}"""


def _cohort_rows(control: str, treatment: str) -> str:
    parts = []
    for label, test in (("control", control), ("treatment", treatment)):
        parts.append(f"""SELECT '{label}' AS cohort, CAST(avg(polarity) FILTER (WHERE {test}) AS DOUBLE) AS mean,
       CAST(stddev_samp(polarity) FILTER (WHERE {test}) AS DOUBLE) AS std,
       CAST(count(*) FILTER (WHERE {test} AND scoring IS NOT NULL) AS BIGINT) AS sample_size,
       CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS n_rows
FROM with_polarity""")
    return "\nUNION ALL\n".join(parts)


COHORT_SENTIMENT_SQL = f"""WITH {POLARITY_CTE}
{_cohort_rows(TOPIC_SQL, ACTION_SQL)}"""

COHORT_SENTIMENT_EXCLUSIVE_SQL = f"""WITH {POLARITY_CTE}
{_cohort_rows(f"({TOPIC_SQL} AND NOT coalesce({ACTION_SQL}, false))", ACTION_SQL)}"""

UNION_COHORT_SUMMARIES_SQL = COHORT_SENTIMENT_SQL

_WIDE_COHORTS = f"""WITH {POLARITY_CTE},
cohorts AS ({_cohort_rows(TOPIC_SQL, ACTION_SQL)}),
w AS (
  SELECT max(mean) FILTER (WHERE cohort = 'control') AS m1, max(std) FILTER (WHERE cohort = 'control') AS s1,
         max(sample_size) FILTER (WHERE cohort = 'control') AS n1,
         max(mean) FILTER (WHERE cohort = 'treatment') AS m2, max(std) FILTER (WHERE cohort = 'treatment') AS s2,
         max(sample_size) FILTER (WHERE cohort = 'treatment') AS n2
  FROM cohorts),
v AS (SELECT *, s1 * s1 / n1 AS v1, s2 * s2 / n2 AS v2,
             n1 >= 2 AND n2 >= 2 AND s1 IS NOT NULL AND s2 IS NOT NULL AND (s1 <> 0 OR s2 <> 0) AS ok FROM w)"""

WELCH_TEST_SQL = _WIDE_COHORTS + """
SELECT CASE WHEN ok THEN (m2 - m1) / sqrt(v1 + v2) END AS t,
       CASE WHEN ok THEN (v1 + v2) * (v1 + v2) / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1)) END AS df
FROM v"""

COHORT_SENTIMENT_TTEST_SQL = _WIDE_COHORTS + """
SELECT m1 AS control_mean, s1 AS control_std, n1 AS control_n, m2 AS treatment_mean, s2 AS treatment_std,
       n2 AS treatment_n,
       CASE WHEN ok THEN (m2 - m1) / sqrt(v1 + v2) END AS t,
       CASE WHEN ok THEN (v1 + v2) * (v1 + v2) / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1)) END AS df
FROM v"""

SENTIMENT_BY_AUTHOR_SQL = f"""WITH {POLARITY_CTE}
SELECT name, screen_name, CAST(count(*) AS BIGINT) AS n_posts, CAST(avg(polarity) AS DOUBLE) AS mean_polarity
FROM with_polarity WHERE {TOPIC_SQL}
GROUP BY name, screen_name HAVING count(*) >= 3
ORDER BY mean_polarity DESC, screen_name"""

COHORT_EFFECT_WITHIN_ACCOUNTS_SQL = f"""WITH {POLARITY_CTE},
p AS (
  SELECT w.account_id, year({CREATED_TS_SQL.replace('created_at', 'c.created_at')}) AS y, coalesce({ACTION_SQL.replace('text', 'w.text')}, false) AS treated, polarity
  FROM with_polarity w JOIN current_posts c ON w.id = c.id
  WHERE {TOPIC_SQL.replace('text', 'w.text')} OR {ACTION_SQL.replace('text', 'w.text')}),
m AS (SELECT *, avg(polarity) OVER (PARTITION BY account_id, y, treated) AS mean FROM p WHERE y IS NOT NULL),
s AS (
  SELECT count(*) FILTER (WHERE treated) AS a, count(*) FILTER (WHERE NOT treated) AS b, sum((polarity - mean) ^ 2) AS r,
         avg(polarity) FILTER (WHERE treated) - avg(polarity) FILTER (WHERE NOT treated) AS e
  FROM m GROUP BY account_id, y HAVING bool_or(treated) AND NOT bool_and(treated)),
f AS (SELECT sum(a * b / (a + b) * e) / sum(a * b / (a + b)) AS effect, sum(a * b / (a + b)) AS w, count(*) AS n_strata,
             sum(a) AS a, sum(b) AS b, sum(r) AS r, CAST(sum(a) + sum(b) - count(*) - 1 AS BIGINT) AS df FROM s),
v AS (SELECT (f.r + (SELECT sum(a * b / (a + b) * (e - f.effect) ^ 2) FROM s)) / nullif(df, 0) AS v FROM f)
SELECT effect, effect / sqrt(CASE WHEN v > 1e-12 THEN v END / w) AS t, df, n_strata,
       CAST(coalesce(a, 0) AS BIGINT) AS n_treatment, CAST(coalesce(b, 0) AS BIGINT) AS n_control
FROM f, v"""
