"""Each job with a DuckDB statement of its result is compared with it."""

from __future__ import annotations

import pytest

from tessera.plans import csv_job, events, history, pickups, reports, trips, vectors
from tessera.streaming import demand
from tessera.streaming import trips as streaming

from .conftest import assert_same_rows, duck

CASES = [
    (demand.streaming_hourly_demand, demand.HOURLY_DEMAND_SQL),
    (events.flagship_events_clustering, events.EVENTS_CLUSTERING_SQL),
    (pickups.pickup_clustering, pickups.PICKUP_CLUSTERING_SQL),
    (pickups.fit_history, pickups.PICKUP_FIT_HISTORY_SQL),
    (pickups.seeded_pickup_clustering, pickups.SEEDED_PICKUP_CLUSTERING_SQL),
    (pickups.reference_bounds_clustering, pickups.REFERENCE_BOUNDS_CLUSTERING_SQL),
    (pickups.manhattan_kmeans_pickups, pickups.MANHATTAN_PICKUP_CLUSTERING_SQL),
    (pickups.geo_kmeans_pickups, pickups.GEO_PICKUP_CLUSTERING_SQL),
    (pickups.zero_metric_clustering, pickups.ZERO_METRIC_CLUSTERING_SQL),
    (pickups.service_area_pickup_clustering, pickups.SERVICE_AREA_CLUSTERING_SQL),
    (pickups.capped_pickup_clustering, pickups.CAPPED_PICKUP_CLUSTERING_SQL),
    (pickups.centroid_table_roundtrip, pickups.CENTROID_TABLE_SQL),
    (pickups.random_init, pickups.RANDOM_INIT_SQL),
    (pickups.pickup_feature_vectors, pickups.PICKUP_FEATURE_VECTORS_SQL),
    (pickups.best_of_seeds_clustering, pickups.BEST_OF_SEEDS_SQL),
    (vectors.sparse_euclidean_distances, vectors.SPARSE_EUCLIDEAN_SQL),
    (vectors.seed_set_check, vectors.SEED_SET_CHECK_SQL),
    (vectors.metric_kmeans_vectors, vectors.METRIC_KMEANS_VECTORS_SQL),
    (vectors.zone_profile_clustering, vectors.ZONE_PROFILE_CLUSTERING_SQL),
    (vectors.embedding_clustering, vectors.EMBEDDING_CLUSTERING_SQL),
    (vectors.tanimoto_kmeans_tags, vectors.TANIMOTO_KMEANS_TAGS_SQL),
    (pickups.final_assignments, pickups.FINAL_ASSIGNMENTS_SQL),
    (pickups.round_snapshots, pickups.ROUND_SNAPSHOTS_SQL),
    (reports.cluster_quality_sse, reports.CLUSTER_QUALITY_SSE_SQL),
    (reports.cluster_summary_report, reports.CLUSTER_SUMMARY_REPORT_SQL),
    (reports.cluster_hourly_counts, reports.CLUSTER_HOURLY_COUNTS_SQL),
    (reports.cluster_zone_crosstab, reports.CLUSTER_ZONE_CROSSTAB_SQL),
    (reports.cluster_outliers_top10, reports.CLUSTER_OUTLIERS_TOP10_SQL),
    (pickups.valid_pickup_points, pickups.VALID_PICKUPS_SQL),
    (pickups.prepared_points_table, pickups.VALID_PICKUPS_SQL),
    (pickups.feature_bounds, pickups.PICKUP_BOUNDS_SQL),
    (pickups.reference_floored_bounds, pickups.FLOORED_PICKUP_BOUNDS_SQL),
    (pickups.nearest_centroid, pickups.NEAREST_CENTROID_SQL),
    (pickups.cluster_sizes, pickups.CLUSTER_SIZES_SQL),
    (pickups.centroid_means, pickups.CENTROID_MEANS_SQL),
    (pickups.cluster_members, pickups.CLUSTER_MEMBERS_SQL),
    (pickups.cluster_members_paged, pickups.CLUSTER_MEMBERS_PAGED_SQL),
    (pickups.compact_clusters, pickups.COMPACT_CLUSTERS_SQL),
    (pickups.label_with_new_centroid, pickups.LABEL_WITH_NEW_CENTROID_SQL),
    (pickups.kmeans_step, pickups.KMEANS_STEP_SQL),
    (pickups.merge_partial_centroids, pickups.MERGED_PARTIAL_CENTROIDS_SQL),
    (trips.great_circle_distances, trips.GREAT_CIRCLE_DISTANCES_SQL),
    (trips.nearest_landmark, trips.NEAREST_LANDMARK_SQL),
    (trips.landmark_catchment, trips.LANDMARK_CATCHMENT_SQL),
    (trips.pickup_dropoff_great_circle, trips.PICKUP_DROPOFF_GREAT_CIRCLE_SQL),
    (trips.repeated_trip_rows, trips.REPEATED_TRIP_ROWS_SQL),
    (trips.late_trip_rows, trips.LATE_TRIP_ROWS_SQL),
    (vectors.euclidean_distances, vectors.EUCLIDEAN_DISTANCES_SQL),
    (vectors.manhattan_distances, vectors.MANHATTAN_DISTANCES_SQL),
    (vectors.cosine_distances, vectors.COSINE_DISTANCES_SQL),
    (vectors.tanimoto_distances, vectors.TANIMOTO_DISTANCES_SQL),
    (vectors.zone_profile_similarity, vectors.ZONE_PROFILE_SIMILARITY_SQL),
    (vectors.pairwise_centroid_distances, vectors.PAIRWISE_CENTROID_DISTANCES_SQL),
    (history.centroid_shift, history.CENTROID_SHIFT_SQL),
    (history.moved_count, history.MOVED_COUNT_SQL),
    (history.kmeans_model_scoring, history.KMEANS_MODEL_SCORING_SQL),
    (csv_job.stride_sample, csv_job.STRIDE_SAMPLE_SQL),
    (csv_job.trip_csv_scan, csv_job.TRIP_CSV_SCAN_SQL),
    (csv_job.trip_line_points, csv_job.TRIP_LINE_POINTS_SQL),
    (csv_job.malformed_line_quarantine, csv_job.MALFORMED_LINES_SQL),
    (csv_job.ingest_row_counts, csv_job.INGEST_ROW_COUNTS_SQL),
    (csv_job.trip_csv_clustering, csv_job.TRIP_CSV_CLUSTERING_SQL),
    (csv_job.sampled_fit_full_labels, csv_job.SAMPLED_FIT_FULL_LABELS_SQL),
    (csv_job.clustering_k_stride_sweep, csv_job.K_STRIDE_SWEEP_SQL),
    (streaming.streaming_trip_ingest, streaming.LATEST_VALID_PICKUPS_SQL),
    (vectors.dense_to_sparse_vectors, vectors.DENSE_TO_SPARSE_SQL),
    (vectors.similarity_scores, vectors.SIMILARITY_SCORES_SQL),
    (vectors.assign_by_metric, vectors.ASSIGN_BY_METRIC_SQL),
    (history.run_round_history, history.RUN_ROUND_HISTORY_SQL),
    (streaming.streaming_cluster_assignment, pickups.NEAREST_CENTROID_SQL),
    (streaming.streaming_centroid_update, pickups.MERGED_PARTIAL_CENTROIDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    ours = job(spark, medium_dir).collect()
    theirs = duck(medium_dir).execute(sql).fetchall()
    assert_same_rows(ours, theirs)
