"""Catalog of the jobs by name (used by the command line).

Most jobs read the stored tables from one folder; the ``*_files`` jobs read raw
files (a path, folder or glob) instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans import (
    access_log,
    completion,
    customers,
    databases,
    json_files,
    layouts,
    pages,
    people,
    recommend,
    salaries,
    scoring,
    visits,
    warehouse,
    words,
)

DEFAULT_JOB = "top_words"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Job name to function taking (spark, root, **parameters)."""
    return {
        "top_uris": access_log.top_uris,
        "top_404_uris": access_log.top_404_uris,
        "top_clients": access_log.top_clients,
        "top_referers": access_log.top_referers,
        "top_user_agents": access_log.top_user_agents,
        "normalize_access_log": access_log.normalize_access_log,
        "access_log_report": access_log.access_log_report,
        "compact_logs_to_table": access_log.compact_logs_to_table,
        "quarantine_bad_log_lines": access_log.quarantine_bad_log_lines,
        "share_404": access_log.share_404,
        "sampled_share_404": access_log.sampled_share_404,
        "daily_status_summary": access_log.daily_status_summary,
        "uri_daily_traffic": access_log.uri_daily_traffic,
        "daily_distinct_clients": access_log.daily_distinct_clients,
        "uri_404_share": access_log.uri_404_share,
        "landing_delay_report": access_log.landing_delay_report,
        "hourly_request_counts": access_log.hourly_request_counts,
        "approx_distinct_clients_per_uri": access_log.approx_distinct_clients_per_uri,
        "approx_top_uris": access_log.approx_top_uris,
        "request_time_percentiles": access_log.request_time_percentiles,
        "bad_line_summary": access_log.bad_line_summary,
        "redelivery_report": access_log.redelivery_report,
        "daily_new_clients": access_log.daily_new_clients,
        "top_words": words.top_words,
        "word_counts": words.word_counts,
        "explode_tokens": words.explode_tokens,
        "top_words_per_file": words.top_words_per_file,
        "export_word_ranking_tsv": words.export_word_ranking_tsv,
        "approx_distinct_words": words.approx_distinct_words,
        "parse_people_json": people.parse_people_json,
        "people_age_plus_one": people.people_age_plus_one,
        "people_older_than": people.people_older_than,
        "people_count_by_age": people.people_count_by_age,
        "teenager_labels": people.teenager_labels,
        "people_json_to_parquet": people.people_json_to_parquet,
        "parse_person_records": people.parse_person_records,
        "quarantine_person_lines": people.quarantine_person_lines,
        "people_in_age_range": people.people_in_age_range,
        "person_fields_as_text": people.person_fields_as_text,
        "people_global_view": people.people_global_view,
        "file_to_database": databases.file_to_database,
        "jdbc_create_with_column_types": databases.jdbc_create_with_column_types,
        "average_salary": salaries.average_salary,
        "salary_average_custom_aggregate": salaries.salary_average_custom_aggregate,
        "employees_as_records": salaries.employees_as_records,
        "csv_round_trip": salaries.csv_round_trip,
        "sql_on_files": salaries.sql_on_files,
        "interest_scores": scoring.interest_scores,
        "ordered_pairs": scoring.ordered_pairs,
        "viewed_pairs_for_day": scoring.viewed_pairs_for_day,
        "candidate_pairs": scoring.candidate_pairs,
        "interest_scores_daily_upsert": scoring.interest_scores_daily_upsert,
        "merge_order_status": scoring.merge_order_status,
        "late_page_views": scoring.late_page_views,
        "product_funnel": scoring.product_funnel,
        "product_status_conflicts": scoring.product_status_conflicts,
        "recommend_free_products": recommend.recommend_free_products,
        "recommendation_hit_rate": recommend.recommendation_hit_rate,
        "also_viewed_products": recommend.also_viewed_products,
        "order_completion_times": completion.order_completion_times,
        "orders_without_status": scoring.orders_without_status,
        "orphan_status_records": scoring.orphan_status_records,
        "orders_for_unlisted_products": scoring.orders_for_unlisted_products,
        "word_document_frequency": words.word_document_frequency,
        "broken_links": access_log.broken_links,
        "landed_file_sizes": access_log.landed_file_sizes,
        "server_errors_by_path": access_log.server_errors_by_path,
        "log_rankings_from_files": access_log.log_rankings_from_files,
        "page_importance": pages.page_importance,
        "client_visits": visits.client_visits,
        "request_bursts": visits.request_bursts,
        "cart_items_from_requests": visits.cart_items_from_requests,
        "json_files_field_report": json_files.json_files_field_report,
        "word_relevance": words.word_relevance,
        "viewers_without_orders": customers.viewers_without_orders,
        "customer_retention": customers.customer_retention,
        "views_leading_to_orders": customers.views_leading_to_orders,
        "status_changes_per_day": scoring.status_changes_per_day,
        "warehouse_lookup": warehouse.warehouse_lookup,
        "warehouse_row_count": warehouse.warehouse_row_count,
        "low_key_labels": warehouse.low_key_labels,
        "write_bucketed_orders": layouts.write_bucketed_orders,
        "write_partitioned_bucketed_views": layouts.write_partitioned_bucketed_views,
        "write_partitioned_views": layouts.write_partitioned_views,
        "top_uris_of_landed_files": access_log.top_uris_of_landed_files,
        "top_words_in_files": words.top_words_in_files,
        "person_records_in_files": people.person_records_in_files,
        "people_in_age_range_in_files": people.people_in_age_range_in_files,
        "people_in_json_files": people.people_in_json_files,
    }


def run(spark: SparkSession, name: str, root: str, **params) -> DataFrame:
    """Run job ``name`` over the tables in ``root``."""
    return all_jobs()[name](spark, root, **params)
