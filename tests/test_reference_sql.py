"""Every job with a reference SQL returns the same rows as DuckDB running it."""

import pytest

from civicpulse.plans import crawl, posts, sentiment, stance, topics
from civicpulse.streaming import jobs as streams
from conftest import data_dir
from oracle import compare, duck

CASES = [
    (stance.drop_unlabelled, stance.DROP_UNLABELLED_SQL),
    (stance.encode_label, stance.ENCODE_LABEL_SQL),
    (stance.label_conflicts, stance.LABEL_CONFLICTS_SQL),
    (stance.stratified_split, stance.STRATIFIED_SPLIT_SQL),
    (stance.confusion_metrics, stance.CONFUSION_METRICS_SQL),
    (stance.strip_brackets, stance.STRIP_BRACKETS_SQL),
    (stance.strip_urls, stance.STRIP_URLS_SQL),
    (stance.strip_mentions, stance.STRIP_MENTIONS_SQL),
    (stance.collapse_punct, stance.COLLAPSE_PUNCT_SQL),
    (stance.normalize_case, stance.NORMALIZE_CASE_SQL),
    (stance.clean_training_text, stance.CLEAN_TRAINING_TEXT_SQL),
    (stance.clean_scoring_text, stance.CLEAN_SCORING_TEXT_SQL),
    (stance.keep_dictionary_words, stance.KEEP_DICTIONARY_WORDS_SQL),
    (stance.stance_rate_by_author, stance.STANCE_RATE_BY_AUTHOR_SQL),
    (stance.stance_rate_by_account, stance.STANCE_RATE_BY_ACCOUNT_SQL),
    (posts.ingest_posts, posts.INGEST_POSTS_SQL),
    (posts.ingest_accounts, posts.INGEST_ACCOUNTS_SQL),
    (posts.current_posts, posts.CURRENT_POSTS_SQL),
    (streams.stream_current_posts, posts.CURRENT_POSTS_SQL),
    (posts.register_tables, posts.REGISTER_TABLES_SQL),
    (posts.export_texts, posts.EXPORT_TEXTS_SQL),
    (posts.csv_round_trip, posts.CSV_ROUND_TRIP_SQL),
    (posts.unmatched_post_handles, posts.UNMATCHED_POST_HANDLES_SQL),
    (posts.assign_ids, posts.ASSIGN_IDS_SQL),
    (posts.topic_mentions_by_month, posts.TOPIC_MENTIONS_BY_MONTH_SQL),
    (topics.filter_phrases, topics.FILTER_PHRASES_SQL),
    (topics.flag_phrases, topics.FLAG_PHRASES_SQL),
    (topics.flag_reply, topics.FLAG_REPLY_SQL),
    (topics.join_authors, topics.JOIN_AUTHORS_SQL),
    (topics.mentions_by_author, topics.MENTIONS_BY_AUTHOR_SQL),
    (streams.stream_mentions_by_author, topics.MENTIONS_BY_AUTHOR_SQL),
    (topics.silent_authors, topics.SILENT_AUTHORS_SQL),
    (topics.topic_coverage, topics.TOPIC_COVERAGE_SQL),
    (topics.approx_topic_coverage, topics.APPROX_TOPIC_COVERAGE_SQL),
    (topics.mentions_by_account, topics.MENTIONS_BY_ACCOUNT_SQL),
    (topics.reply_split, topics.REPLY_SPLIT_SQL),
    (topics.replies_by_author, topics.REPLIES_BY_AUTHOR_SQL),
    (topics.topic_reply_network, topics.TOPIC_REPLY_NETWORK_SQL),
    (topics.monthly_topic_sketches, topics.MONTHLY_TOPIC_SKETCHES_SQL),
    (crawl.crawl_completeness, crawl.CRAWL_COMPLETENESS_SQL),
    (sentiment.cohort_effect_within_accounts, sentiment.COHORT_EFFECT_WITHIN_ACCOUNTS_SQL),
    (sentiment.score_sentiment, sentiment.SCORE_SENTIMENT_SQL),
    (streams.stream_sentiment_scores, sentiment.SCORE_SENTIMENT_SQL),
    (sentiment.to_polarity, sentiment.TO_POLARITY_SQL),
    (sentiment.join_scores, sentiment.JOIN_SCORES_SQL),
    (sentiment.topic_posts, sentiment.TOPIC_POSTS_SQL),
    (sentiment.cohort_sentiment, sentiment.COHORT_SENTIMENT_SQL),
    (sentiment.cohort_sentiment_exclusive, sentiment.COHORT_SENTIMENT_EXCLUSIVE_SQL),
    (sentiment.union_cohort_summaries, sentiment.UNION_COHORT_SUMMARIES_SQL),
    (sentiment.welch_test, sentiment.WELCH_TEST_SQL),
    (sentiment.cohort_sentiment_ttest, sentiment.COHORT_SENTIMENT_TTEST_SQL),
    (sentiment.sentiment_by_author, sentiment.SENTIMENT_BY_AUTHOR_SQL),
    (stance.stance_with_sentiment, stance.STANCE_WITH_SENTIMENT_SQL),
    (stance.top_denial_authors, stance.TOP_DENIAL_AUTHORS_SQL),
]

ORDERED = {"mentions_by_author", "replies_by_author", "stance_rate_by_author", "stance_with_sentiment",
           "top_denial_authors", "sentiment_by_author", "mentions_by_account", "topic_mentions_by_month"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    compare(job(spark, d), duck(d), sql, ordered=job.__name__ in ORDERED)
