"""Jobs over the stored tables agree with their DuckDB statements."""

from collections import Counter

import pytest

from revscope.plans import model, publish, reports, tables
from revscope.streaming import jobs
from tests.helpers import duck_rows, spark_rows

CASES = [
    (tables.sample_enriched, tables.SAMPLE_ENRICHED_SQL),
    (tables.cast_failure_counts, tables.CAST_FAILURE_COUNTS_SQL),
    (tables.load_enriched, tables.LOAD_ENRICHED_SQL),
    (tables.normalize_text, tables.NORMALIZE_TEXT_SQL),
    (tables.reviews_since, tables.REVIEWS_SINCE_SQL),
    (tables.open_businesses, tables.OPEN_BUSINESSES_SQL),
    (tables.join_businesses, tables.JOIN_BUSINESSES_SQL),
    (tables.join_stored_businesses, tables.JOIN_BUSINESSES_SQL),
    (tables.drop_empty_text, tables.DROP_EMPTY_TEXT_SQL),
    (tables.label_sentiment, tables.LABEL_SENTIMENT_SQL),
    (tables.cast_enriched, tables.CAST_ENRICHED_SQL),
    (tables.row_count, tables.ROW_COUNT_SQL),
    (publish.prepare_enriched, publish.PREPARE_ENRICHED_SQL),
    (publish.prepare_enriched_wide, publish.PREPARE_ENRICHED_WIDE_SQL),
    (publish.prepare_enriched_with_ids, publish.PREPARE_ENRICHED_WITH_IDS_SQL),
    (publish.enriched_csv_round_trip, publish.ENRICHED_CSV_ROUND_TRIP_SQL),
    (publish.build_reports, publish.BUILD_REPORTS_SQL),
    (publish.reports_round_trip, publish.REPORTS_ROUND_TRIP_SQL),
    (publish.review_analytics_run, publish.REVIEW_ANALYTICS_RUN_SQL),
    (reports.top_names_by_reviews, reports.TOP_NAMES_BY_REVIEWS_SQL),
    (reports.top_names_by_business_ratings, reports.TOP_NAMES_BY_BUSINESS_RATINGS_SQL),
    (reports.top_cities_by_business_ratings, reports.TOP_CITIES_BY_BUSINESS_RATINGS_SQL),
    (reports.top_cities_by_rows, reports.TOP_CITIES_BY_ROWS_SQL),
    (reports.most_reviewed_businesses, reports.MOST_REVIEWED_BUSINESSES_SQL),
    (reports.review_star_distribution, reports.REVIEW_STAR_DISTRIBUTION_SQL),
    (reports.business_star_distribution, reports.BUSINESS_STAR_DISTRIBUTION_SQL),
    (reports.sentiment_distribution, reports.SENTIMENT_DISTRIBUTION_SQL),
    (reports.top_categories_by_reviews, reports.TOP_CATEGORIES_BY_REVIEWS_SQL),
    (model.tokenize, model.TOKENIZE_SQL),
    (model.index_labels, model.INDEX_LABELS_SQL),
    (model.split_train_test, model.SPLIT_TRAIN_TEST_SQL),
    (model.remove_stop_words, model.REMOVE_STOP_WORDS_SQL),
    (model.term_frequencies, model.TERM_FREQUENCIES_SQL),
    (model.tf_idf, model.TF_IDF_SQL),
    (model.tf_idf_min_df, model.TF_IDF_MIN_DF_SQL),
    (model.fit_naive_bayes, model.FIT_NAIVE_BAYES_SQL),
    (model.predict_sentiment, model.PREDICT_SENTIMENT_SQL),
    (model.classify_sentiment, model.CLASSIFY_SENTIMENT_SQL),
    (model.classify_sentiment_min_df, model.CLASSIFY_SENTIMENT_MIN_DF_SQL),
    (model.compare_min_doc_freq, model.COMPARE_MIN_DOC_FREQ_SQL),
    (model.accuracy_breakdown, model.ACCURACY_BREAKDOWN_SQL),
    (model.confusion_matrix, model.CONFUSION_MATRIX_SQL),
    (model.score_reviews, model.SCORE_REVIEWS_SQL),
    (jobs.stream_score_reviews, model.SCORE_REVIEWS_SQL),
    (jobs.stream_prepare_enriched, jobs.STREAM_PREPARE_ENRICHED_SQL),
    (jobs.stream_top_cities_by_rows, jobs.STREAM_TOP_CITIES_BY_ROWS_SQL),
    (jobs.stream_monthly_review_counts, jobs.STREAM_MONTHLY_REVIEW_COUNTS_SQL),
    (jobs.stream_business_ratings, jobs.STREAM_BUSINESS_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        assert Counter(spark_rows(job(spark, root))) == Counter(duck_rows(root, sql)), scale
