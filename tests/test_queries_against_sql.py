"""Each query with reference SQL returns exactly what the SQL returns.

Run on the sf0.01 tables and on the small tables full of NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck_frame
from stratus.plans import dashboard, ingest, monitoring, refine, training

CASES = {
    "typed_readings": (refine.typed_readings, refine.TYPED_READINGS_SQL),
    "hourly_dedup": (refine.hourly_dedup, refine.HOURLY_DEDUP_SQL),
    "merge_new_readings": (refine.merge_new_readings, refine.MERGE_NEW_READINGS_SQL),
    "daily_summary": (refine.daily_summary, refine.DAILY_SUMMARY_SQL),
    "keep_fullest_day": (refine.keep_fullest_day, refine.KEEP_FULLEST_DAY_SQL),
    "daily_history": (refine.daily_history, refine.DAILY_HISTORY_SQL),
    "history_coverage": (refine.history_coverage, refine.HISTORY_COVERAGE_SQL),
    "latest_snapshot": (refine.latest_snapshot, refine.LATEST_SNAPSHOT_SQL),
    "city_stats": (refine.city_stats, refine.CITY_STATS_SQL),
    "layer_counts": (refine.layer_counts, refine.LAYER_COUNTS_SQL),
    "calendar_features": (refine.calendar_features, refine.CALENDAR_FEATURES_SQL),
    "lag_features": (refine.lag_features, refine.LAG_FEATURES_SQL),
    "rolling_features": (refine.rolling_features, refine.ROLLING_FEATURES_SQL),
    "next_day_target": (refine.next_day_target, refine.NEXT_DAY_TARGET_SQL),
    "comfort_indices": (refine.comfort_indices, refine.COMFORT_INDICES_SQL),
    "latest_features": (refine.latest_features, refine.LATEST_FEATURES_SQL),
    "current_kpis": (dashboard.current_kpis, dashboard.CURRENT_KPIS_SQL),
    "current_ranking": (dashboard.current_ranking, dashboard.CURRENT_RANKING_SQL),
    "distinct_cities": (dashboard.distinct_cities, dashboard.DISTINCT_CITIES_SQL),
    "climate_ranking": (dashboard.climate_ranking, dashboard.CLIMATE_RANKING_SQL),
    "daily_trends": (dashboard.daily_trends, dashboard.DAILY_TRENDS_SQL),
    "city_history": (dashboard.city_history, dashboard.CITY_HISTORY_SQL),
    "trend_cities": (dashboard.trend_cities, dashboard.TREND_CITIES_SQL),
    "feature_table": (refine.feature_table, refine.FEATURE_TABLE_SQL),
    "condition_bands": (refine.condition_bands, refine.CONDITION_BANDS_SQL),
    "ingest_audit": (ingest.ingest_audit, ingest.INGEST_AUDIT_SQL),
    "training_matrix": (training.training_matrix, training.TRAINING_MATRIX_SQL),
    "encode_city": (training.encode_city, training.ENCODE_CITY_SQL),
    "main_split": (training.main_split, training.MAIN_SPLIT_SQL),
    "fallback_split": (training.fallback_split, training.FALLBACK_SPLIT_SQL),
    "variant_split": (training.variant_split, training.VARIANT_SPLIT_SQL),
    "impute_means": (training.impute_means, training.IMPUTE_MEANS_SQL),
    "evaluate_models": (training.evaluate_models, training.EVALUATE_MODELS_SQL),
    "clean_daily_rebuild": (monitoring.clean_daily_rebuild, monitoring.CLEAN_DAILY_REBUILD_SQL),
    "crawl_gaps": (monitoring.crawl_gaps, monitoring.CRAWL_GAPS_SQL),
    "latest_batch": (ingest.latest_batch, ingest.LATEST_BATCH_SQL),
    "payload_rejects": (ingest.payload_rejects, ingest.PAYLOAD_REJECTS_SQL),
    "describe_codes": (ingest.describe_codes, ingest.DESCRIBE_CODES_SQL),
    "crawl_batch": (ingest.crawl_batch, ingest.CRAWL_BATCH_SQL),
    "read_landing": (ingest.read_landing, ingest.READ_LANDING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_at_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf001), duck_frame(sf001, sql))


ODD_CASES = ["typed_readings", "hourly_dedup", "daily_summary", "keep_fullest_day", "daily_history",
             "city_stats", "latest_snapshot", "comfort_indices", "rolling_features", "current_kpis",
             "feature_table", "main_split", "impute_means", "latest_batch", "payload_rejects", "describe_codes",
             "crawl_batch", "read_landing", "clean_daily_rebuild", "crawl_gaps"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd), duck_frame(odd, sql))
