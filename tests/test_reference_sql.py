"""Each table-reading job against its reference SQL, on the small and the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from oracle import assert_same, duck
from tessera.plans import colour, comments, graph, logs, pageviews, points, temperature, text, weather
from tessera.plans import property as prop

CASES = [
    ("rgb_to_lab", colour.rgb_to_lab, colour.RGB_TO_LAB_SQL),
    ("rgb_to_hsv", colour.rgb_to_hsv, colour.RGB_TO_HSV_SQL),
    ("colour_label_index", colour.colour_label_index, colour.COLOUR_LABEL_INDEX_SQL),
    ("colour_classification_score", colour.colour_classification_score, colour.COLOUR_CLASSIFICATION_SCORE_SQL),
    ("relative_score", comments.relative_score_job, comments.RELATIVE_SCORE_SQL),
    ("relative_score_broadcast", comments.relative_score_broadcast_job, comments.RELATIVE_SCORE_SQL),
    ("relative_score_unfiltered", comments.relative_score_unfiltered_job, comments.RELATIVE_SCORE_UNFILTERED_SQL),
    ("hourly_max_views", pageviews.hourly_max_views, pageviews.HOURLY_MAX_VIEWS_SQL),
    ("host_totals", logs.host_totals_job, logs.HOST_TOTALS_SQL),
    ("host_traffic_moments", logs.host_traffic_moments_job, logs.HOST_TRAFFIC_MOMENTS_SQL),
    ("host_visits", logs.host_visits_job, logs.HOST_VISITS_SQL),
    ("current_comments", comments.current_comments, comments.CURRENT_COMMENTS_SQL),
    ("comment_threads", comments.comment_threads_job, comments.COMMENT_THREADS_SQL),
    ("preview_parsed_requests", logs.preview_parsed_requests, logs.PREVIEW_PARSED_REQUESTS_SQL),
    ("requests_to_byte_threshold", logs.requests_to_byte_threshold, logs.REQUESTS_TO_BYTE_THRESHOLD_SQL),
    ("decode_points", points.decode_points, points.DECODE_POINTS_SQL),
    ("tokenize_lines", text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    ("wrap_document_lines", text.wrap_document_lines, text.WRAP_DOCUMENT_LINES_SQL),
    ("paginate_documents", text.paginate_documents, text.PAGINATE_DOCUMENTS_SQL),
    ("phrase_search", text.phrase_search, text.PHRASE_SEARCH_SQL),
    ("tmax_with_yesterday", temperature.tmax_with_yesterday_job, temperature.TMAX_WITH_YESTERDAY_SQL),
    ("persistence_forecast_metrics", temperature.persistence_forecast_metrics,
     temperature.PERSISTENCE_FORECAST_METRICS_SQL),
    ("daily_temp_range", weather.daily_temp_range, weather.DAILY_TEMP_RANGE_SQL),
    ("max_range_per_day", weather.max_range_per_day, weather.MAX_RANGE_PER_DAY_SQL),
    ("widest_range_per_day_sql", weather.widest_range_per_day_sql, weather.WIDEST_RANGE_PER_DAY_SQL_SQL),
    ("bfs_distances", graph.bfs_distances, graph.BFS_DISTANCES_SQL),
    ("bfs_distances_with_unreached", graph.bfs_distances_with_unreached, graph.BFS_DISTANCES_WITH_UNREACHED_SQL),
    ("bfs_trace", graph.bfs_trace, graph.BFS_TRACE_SQL),
    ("property_year_snapshot", prop.property_year_snapshot, prop.PROPERTY_YEAR_SNAPSHOT_SQL),
    ("advance_year", prop.advance_year_job, prop.ADVANCE_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_rows_match_reference_sql(spark, data_root, folder):
    from tessera.sources.tables import read_table
    tables = f"{data_root}/{folder}"
    rows = prop.training_rows(read_table(spark, tables, "property_panel"))
    assert_same(rows, duck(tables), prop.PROPERTY_TRAINING_SET_SQL)


def test_ordered_jobs_return_rows_in_order(spark, data_root):
    tables = f"{data_root}/odd"
    scores = [r.relative_score for r in comments.relative_score_job(spark, tables).collect()]
    assert scores == sorted(scores, reverse=True)
    nulls_last = [r.relative_score for r in comments.relative_score_unfiltered_job(spark, tables).collect()]
    present = [x for x in nulls_last if x is not None]
    assert nulls_last[:len(present)] == sorted(present, reverse=True)
    keys = [(r.date, r.station) for r in weather.widest_range_per_day_sql(spark, tables).collect()]
    assert keys == sorted(keys)
