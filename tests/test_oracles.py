"""Queries with a reference SQL statement are compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import attrition, churn, election, reviews, trending
from tests.conftest import data_root
from tests.oracle import assert_matches

CASES = {
    "country_category_leaders": (trending.country_category_leaders, trending.COUNTRY_CATEGORY_LEADERS_SQL),
    "category_lookup": (trending.category_lookup, trending.CATEGORY_LOOKUP_SQL),
    "trending_duplicates": (trending.trending_duplicates, trending.TRENDING_DUPLICATES_SQL),
    "category_duplicate_groups": (trending.category_duplicate_groups, trending.CATEGORY_DUPLICATE_GROUPS_SQL),
    "single_country_titles": (trending.single_country_titles, trending.SINGLE_COUNTRY_TITLES_SQL),
    "category_title_case_groups": (trending.category_title_case_groups, trending.CATEGORY_TITLE_CASE_GROUPS_SQL),
    "unmatched_category_ids": (trending.unmatched_category_ids, trending.UNMATCHED_CATEGORY_IDS_SQL),
    "stage_row_counts": (trending.stage_row_counts, trending.STAGE_ROW_COUNTS_SQL),
    "top3_sports_views": (trending.top3_sports_views, trending.TOP3_SPORTS_VIEWS_SQL),
    "bts_title_videos": (trending.bts_title_videos, trending.BTS_TITLE_VIDEOS_SQL),
    "monthly_top_video": (trending.monthly_top_video, trending.MONTHLY_TOP_VIDEO_SQL),
    "top_category_share": (trending.top_category_share, trending.TOP_CATEGORY_SHARE_SQL),
    "country_leading_category": (trending.country_leading_category, trending.COUNTRY_LEADING_CATEGORY_SQL),
    "top_channel_by_videos": (trending.top_channel_by_videos, trending.TOP_CHANNEL_BY_VIDEOS_SQL),
    "category_row_ranks": (trending.category_row_ranks, trending.CATEGORY_ROW_RANKS_SQL),
    "category_video_ranks": (trending.category_video_ranks, trending.CATEGORY_VIDEO_RANKS_SQL),
    "category_channel_ratio": (trending.category_channel_ratio, trending.CATEGORY_CHANNEL_RATIO_SQL),
    "trending_runs": (trending.trending_runs, trending.TRENDING_RUNS_SQL),
    "missing_channel_titles": (trending.missing_channel_titles, trending.MISSING_CHANNEL_TITLES_SQL),
    "election_flip_report": (election.election_flip_report, election.ELECTION_FLIP_REPORT_SQL),
    "review_star_counts": (reviews.review_star_counts, reviews.REVIEW_STAR_COUNTS_SQL),
    "review_numeric_summary": (reviews.review_numeric_summary, reviews.REVIEW_NUMERIC_SUMMARY_SQL),
    "text_length_vote_trend": (reviews.text_length_vote_trend, reviews.TEXT_LENGTH_VOTE_TREND_SQL),
    "monthly_mean_stars": (reviews.monthly_mean_stars, reviews.MONTHLY_MEAN_STARS_SQL),
    "daily_mean_stars": (reviews.daily_mean_stars, reviews.DAILY_MEAN_STARS_SQL),
    "review_term_counts": (reviews.review_term_counts, reviews.REVIEW_TERM_COUNTS_SQL),
    "star_naive_bayes": (reviews.star_naive_bayes, reviews.STAR_NAIVE_BAYES_SQL),
    "one_vs_five_naive_bayes": (reviews.one_vs_five_naive_bayes, reviews.ONE_VS_FIVE_NAIVE_BAYES_SQL),
    "filtered_naive_bayes": (reviews.filtered_naive_bayes, reviews.FILTERED_NAIVE_BAYES_SQL),
    "star_confusion_matrix": (reviews.star_confusion_matrix, reviews.STAR_CONFUSION_MATRIX_SQL),
    "county_vote_join": (election.county_vote_join, election.COUNTY_VOTE_JOIN_SQL),
    "state_vote_totals": (election.state_vote_totals, election.STATE_VOTE_TOTALS_SQL),
    "county_margin_map": (election.county_margin_map, election.COUNTY_MARGIN_MAP_SQL),
    "results_page_urls": (election.results_page_urls, election.RESULTS_PAGE_URLS_SQL),
    "total_charges_numeric": (churn.total_charges_numeric, churn.TOTAL_CHARGES_NUMERIC_SQL),
    "impute_total_charges": (churn.impute_total_charges, churn.IMPUTE_TOTAL_CHARGES_SQL),
    "churn_class_means": (churn.churn_class_means, churn.CHURN_CLASS_MEANS_SQL),
    "churn_crosstab": (churn.churn_crosstab, churn.CHURN_CROSSTAB_SQL),
    "churn_histograms": (churn.churn_histograms, churn.CHURN_HISTOGRAMS_SQL),
    "employee_numeric_summary": (attrition.employee_numeric_summary, attrition.EMPLOYEE_NUMERIC_SUMMARY_SQL),
    "attrition_group_quantiles": (attrition.attrition_group_quantiles, attrition.ATTRITION_GROUP_QUANTILES_SQL),
    "employee_value_counts": (attrition.employee_value_counts, attrition.EMPLOYEE_VALUE_COUNTS_SQL),
    "train_test_split": (attrition.train_test_split, attrition.TRAIN_TEST_SPLIT_SQL),
    "min_max_scale": (attrition.min_max_scale, attrition.MIN_MAX_SCALE_SQL),
    "standardize": (attrition.standardize, attrition.STANDARDIZE_SQL),
    "discretize": (attrition.discretize, attrition.DISCRETIZE_SQL),
    "label_encode": (attrition.label_encode, attrition.LABEL_ENCODE_SQL),
    "attribute_transactions": (attrition.attribute_transactions, attrition.ATTRIBUTE_TRANSACTIONS_SQL),
    "mutual_information": (attrition.mutual_information, attrition.MUTUAL_INFORMATION_SQL),
    "churn_one_hot": (churn.churn_one_hot, churn.CHURN_ONE_HOT_SQL),
    "churn_interactions": (churn.churn_interactions, churn.CHURN_INTERACTIONS_SQL),
    "top_business_mean_stars": (reviews.top_business_mean_stars, reviews.TOP_BUSINESS_MEAN_STARS_SQL),
    "top_business_mean_stars_min_reviews": (reviews.top_business_mean_stars_min_reviews, reviews.TOP_BUSINESS_MEAN_STARS_MIN_REVIEWS_SQL),
    "top_users_useful": (reviews.top_users_useful, reviews.TOP_USERS_USEFUL_SQL),
    "star_classification_report": (reviews.star_classification_report, reviews.STAR_CLASSIFICATION_REPORT_SQL),
    "misclassified_reviews": (reviews.misclassified_reviews, reviews.MISCLASSIFIED_REVIEWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    query, sql = CASES[name]
    base = os.path.join(data_root(), "sf0.001")
    assert_matches(query(spark, base), sql, base) >= 0


@pytest.mark.parametrize("name", ["country_category_leaders", "trending_runs", "missing_channel_titles", "election_flip_report", "trending_duplicates", "stage_row_counts", "monthly_top_video", "top_channel_by_videos", "star_naive_bayes", "review_term_counts", "churn_crosstab"])
def test_matches_reference_sql_on_odd_rows(spark, name):
    query, sql = CASES[name]
    base = os.path.join(data_root(), "odd")
    assert_matches(query(spark, base), sql, base) >= 0
