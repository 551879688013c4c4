"""Each query against its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from flowtally.plans import behavior, csv_topic, history, pageviews, text, topics, visits
from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tests.conftest import duckdb_connection

CASES = {
    "decode_behavior_json": (behavior.decode_behavior_json, behavior.DECODE_BEHAVIOR_JSON_SQL),
    "behavior_message_errors": (behavior.behavior_message_errors, behavior.BEHAVIOR_MESSAGE_ERRORS_SQL),
    "ingest_behavior_topic": (behavior.ingest_behavior_topic, behavior.INGEST_BEHAVIOR_TOPIC_SQL),
    "buy_cnt_per_second": (behavior.buy_cnt_per_second, behavior.BUY_CNT_PER_SECOND_SQL),
    "buy_cnt_per_hour": (behavior.buy_cnt_per_hour, behavior.BUY_CNT_PER_HOUR_SQL),
    "buy_cnt_per_item": (behavior.buy_cnt_per_item, behavior.BUY_CNT_PER_ITEM_SQL),
    "top_category": (behavior.top_category, behavior.TOP_CATEGORY_SQL),
    "top_categories_ranked": (behavior.top_categories_ranked, behavior.TOP_CATEGORIES_RANKED_SQL),
    "category_behavior_counts": (behavior.category_behavior_counts, behavior.CATEGORY_BEHAVIOR_COUNTS_SQL),
    "user_behavior_count": (behavior.user_behavior_count, behavior.USER_BEHAVIOR_COUNT_SQL),
    "category_buy_counter": (behavior.category_buy_counter, behavior.CATEGORY_BUY_COUNTER_SQL),
    "category_window_count": (behavior.category_window_count, behavior.CATEGORY_WINDOW_COUNT_SQL),
    "late_buys": (behavior.late_buys, behavior.LATE_BUYS_SQL),
    "daily_uv": (behavior.daily_uv, behavior.DAILY_UV_SQL),
    "uv_update_log": (behavior.uv_update_log, behavior.UV_UPDATE_LOG_SQL),
    "cumulative_uv": (behavior.cumulative_uv, behavior.CUMULATIVE_UV_SQL),
    "enrich_behavior": (behavior.enrich_behavior, behavior.ENRICH_BEHAVIOR_SQL),
    "top_parent_category": (behavior.top_parent_category, behavior.TOP_PARENT_CATEGORY_SQL),
    "lookup_join_ttl": (behavior.lookup_join_ttl, behavior.ENRICH_BEHAVIOR_SQL),
    "keyed_reduce": (behavior.keyed_reduce, behavior.KEYED_REDUCE_SQL),
    "custom_aggregate": (behavior.custom_aggregate, behavior.CATEGORY_WINDOW_COUNT_SQL),
    "load_category_dim": (behavior.load_category_dim, behavior.LOAD_CATEGORY_DIM_SQL),
    "top_category_documents": (behavior.top_category_documents, behavior.TOP_CATEGORY_DOCUMENTS_SQL),
    "topic_head": (behavior.topic_head, behavior.TOPIC_HEAD_SQL),
    "topic_profile": (behavior.topic_profile, behavior.TOPIC_PROFILE_SQL),
    "ingest_pageview_topic": (pageviews.ingest_pageview_topic, pageviews.INGEST_PAGEVIEW_TOPIC_SQL),
    "pageview_message_errors": (pageviews.pageview_message_errors, pageviews.PAGEVIEW_MESSAGE_ERRORS_SQL),
    "pageviews_per_region": (pageviews.pageviews_per_region, pageviews.PAGEVIEWS_PER_REGION_SQL),
    "latest_message_per_key": (csv_topic.latest_message_per_key, csv_topic.LATEST_MESSAGE_PER_KEY_SQL),
    "redelivery_report": (topics.redelivery_report, topics.REDELIVERY_REPORT_SQL),
    "topic_end_offsets": (topics.topic_end_offsets, topics.TOPIC_END_OFFSETS_SQL),
    "tokenize_lines": (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "file_word_count": (text.file_word_count, text.FILE_WORD_COUNT_SQL),
    "kafka_word_count": (text.kafka_word_count, text.KAFKA_WORD_COUNT_SQL),
    "weighted_word_count": (text.weighted_word_count, text.WEIGHTED_WORD_COUNT_SQL),
    "publish_text_files": (text.publish_text_files, text.PUBLISH_TEXT_FILES_SQL),
    "word_window_count": (text.word_window_count, text.WORD_WINDOW_COUNT_SQL),
    "word_window_fold": (text.word_window_fold, text.WORD_WINDOW_FOLD_SQL),
    "hourly_top_items": (behavior.hourly_top_items, behavior.HOURLY_TOP_ITEMS_SQL),
    "without_forgotten_users": (behavior.without_forgotten_users, behavior.WITHOUT_FORGOTTEN_USERS_SQL),
    "region_window_views": (pageviews.region_window_views, pageviews.REGION_WINDOW_VIEWS_SQL),
    "late_pageviews": (pageviews.late_pageviews, pageviews.LATE_PAGEVIEWS_SQL),
    "topic_schema_report": (topics.topic_schema_report, topics.TOPIC_SCHEMA_REPORT_SQL),
    "category_history": (history.category_history, history.CATEGORY_HISTORY_SQL),
    "enrich_behavior_history": (history.enrich_behavior_history, history.ENRICH_BEHAVIOR_HISTORY_SQL),
    "buys_per_region": (history.buys_per_region, history.BUYS_PER_REGION_SQL),
    "sales_summary": (history.sales_summary, history.SALES_SUMMARY_SQL),
    "user_sessions": (visits.user_sessions, visits.USER_SESSIONS_SQL),
    "user_retention": (visits.user_retention, visits.USER_RETENTION_SQL),
    "item_conversions": (visits.item_conversions, visits.ITEM_CONVERSIONS_SQL),
    "page_paths": (visits.page_paths, visits.PAGE_PATHS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_statement(spark, name, scale):
    plan, sql = CASES[name]
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = plan(spark, tables_dir)
    con = duckdb_connection(tables_dir)
    expected = rows_of_duckdb(con, sql, result.columns)
    extra, missing = diff(rows_of_spark(result), expected)
    assert not extra and not missing, f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]}"
