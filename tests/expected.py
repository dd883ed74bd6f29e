"""Map each predefined query to the reference SQL that defines its expected result."""

from hinterland.queries import (
    assignment,
    assignment_sql,
    changes,
    changes_sql,
    cleaning,
    cleaning_sql,
    files,
    files_sql,
    growth,
    growth_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
)

EXPECTED_SQL = {
    files.scan_gazetteer_tsv: files_sql.TYPED_DUMP,
    files.ingest_gazetteer_tsv: files_sql.TYPED_DUMP,
    files.quarantine_malformed_lines: files_sql.MALFORMED_LINES,
    files.clean_gazetteer_export: files_sql.CLEAN_DUMP,
    files.sink_places_csv: files_sql.PLACES_AFTER_CSV,
    files.scan_places_csv: files_sql.CSV_PLACES,
    files.dedup_by_key: files_sql.FIRST_CSV_PLACES,
    files.load_places_csv: files_sql.USABLE_CSV_PLACES,
    files.coerce_numeric: files_sql.CSV_NUMBERS,
    files.scan_first_available: files_sql.FIRST_AVAILABLE_FILE,
    cleaning.project_places: cleaning_sql.PLACE_PROJECTION,
    cleaning.filter_inhabited: cleaning_sql.INHABITED_ROWS,
    cleaning.filter_anchor_candidates: cleaning_sql.ANCHOR_CANDIDATES,
    cleaning.group_anchors: cleaning_sql.GROUP_ANCHORS,
    cleaning.suppress_non_anchors: cleaning_sql.UNSUPPRESSED_ROWS,
    cleaning.drop_incomplete: cleaning_sql.COMPLETE_PLACES,
    cleaning.clean_gazetteer: cleaning_sql.CLEAN_ROWS,
    cleaning.clean_gazetteer_by_country: cleaning_sql.CLEAN_RECORDS_BY_COUNTRY,
    cleaning.count_places: cleaning_sql.CLEAN_ROW_COUNT,
    cleaning.suppressed_places: cleaning_sql.SUPPRESSED_PLACES,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.listed_city_coverage: cleaning_sql.LISTED_CITY_COVERAGE,
    cleaning.coordinate_outliers: cleaning_sql.COORDINATE_OUTLIERS,
    cleaning.fill_missing_admin_code: cleaning_sql.PROPOSED_ADMIN_CODES,
    quality.check_between: quality_sql.RANGE_CHECKS_SQL,
    quality.check_not_in_set: quality_sql.SECTION_CHECK_SQL,
    quality.check_in_set: quality_sql.CLASS_CHECK_SQL,
    quality.check_mostly_in_set: quality_sql.LISTED_NAME_CHECK_SQL,
    quality.raw_quality_checks: quality_sql.CHECKS_BY_COUNTRY_SQL,
    quality.top_listed_places: quality_sql.TOP_LISTED_PLACES_SQL,
    quality.anchor_conflicts: quality_sql.ANCHOR_CONFLICTS_SQL,
    quality.gazetteer_quality_gate: quality_sql.QUALITY_GATE_SQL,
    assignment.seed_hubs: assignment_sql.SEED_HUBS,
    assignment.seed_points: assignment_sql.SEED_POINTS,
    assignment.haversine_km: assignment_sql.CORRECTION_DISTANCES,
    assignment.reach_km: assignment_sql.PLACE_REACHES,
    assignment.radius_join: assignment_sql.PAIRS_IN_REACH,
    assignment.decay_score: assignment_sql.POINT_SCORES,
    assignment.distance_matrix: assignment_sql.DISTANCE_MATRIX,
    assignment.best_hub: assignment_sql.BEST_HUBS,
    assignment.attach_hub: assignment_sql.ASSIGNED_POINTS,
    assignment.assign_once: assignment_sql.ASSIGNMENTS,
    assignment.split_by_assignment: assignment_sql.UNASSIGNED_POINTS,
    assignment.apply_gains: assignment_sql.HUBS_WITH_GAINS,
    assignment.hub_gains: assignment_sql.HUB_GAINS,
    assignment.growth_pct: assignment_sql.HUB_GROWTH,
    assignment.format_metrics: assignment_sql.FORMATTED_METRICS,
    assignment.distinct_hub_names: assignment_sql.HUB_NAMES,
    assignment.category_index: assignment_sql.CATCHMENT_SLOTS,
    assignment.nearest_hubs: assignment_sql.NEAREST_HUBS,
    assignment.contested_points: assignment_sql.CONTESTED_POINTS,
    assignment.shared_population: assignment_sql.SHARED_POPULATION,
    assignment.hub_closure_impact: assignment_sql.CLOSURE_IMPACT,
    assignment.hub_reach_overlaps: assignment_sql.REACH_OVERLAPS,
    assignment.features_per_catchment: assignment_sql.LANDMARKS_PER_CATCHMENT,
    assignment.nearest_inhabited_place: assignment_sql.NEAREST_INHABITED_PLACES,
    growth.grow_catchments: growth_sql.FINAL_POINTS,
    growth.grow_catchments_by_country: growth_sql.FINAL_POINTS_BY_COUNTRY,
    growth.grow_catchments_resume: growth_sql.FINAL_ASSIGNMENTS,
    growth.catchments_from_csv: growth_sql.CSV_CATCHMENT_SUMMARY,
    growth.gazetteer_to_catchments: growth_sql.GAZETTEER_ROLES,
    growth.catchment_summary: growth_sql.CATCHMENT_SUMMARY,
    growth.catchments_as_of: growth_sql.CATCHMENTS_BEFORE_AND_AFTER_FEEDS,
    growth.catchment_rounds: growth_sql.CATCHMENT_ROUNDS,
    growth.hub_leaders: growth_sql.HUB_LEADERS,
    growth.place_roles: growth_sql.PLACE_ROLES,
    growth.assignment_links: growth_sql.ASSIGNMENT_LINKS,
    growth.catchment_regret: growth_sql.CATCHMENT_REGRET,
    growth.catchment_coverage_by_admin: growth_sql.COVERAGE_BY_DISTRICT,
    growth.catchment_extent: growth_sql.CATCHMENT_EXTENT,
    growth.catchment_scenarios: growth_sql.SCENARIO_HUBS,
    growth.catchment_status: growth_sql.SCENARIO_STATUS,
    growth.scenario_switches: growth_sql.SCENARIO_SWITCHES,
    changes.update_by_key: changes_sql.CORRECTED_PLACES,
    changes.reassign_after_updates: changes_sql.REASSIGNED_PLACES,
    changes.gazetteer_daily_sync: changes_sql.CURRENT_RECORDS,
    changes.gazetteer_history: changes_sql.RECORD_HISTORY,
    changes.clean_places_delta: changes_sql.CLEAN_PLACES_DELTA,
    streams.stream_inhabited_ingest: streams_sql.INHABITED_LINES_SQL,
    streams.stream_clean_gazetteer: streams_sql.CLEAN_RECORDS_SQL,
    streams.stream_assign_points: streams_sql.ASSIGNED_CHANGES_SQL,
    streams.stream_hub_gains: streams_sql.CORRECTED_HUB_GAINS_SQL,
    streams.stream_latest_records: streams_sql.LATEST_RECORDS_SQL,
    streams.stream_daily_change_counts: streams_sql.DAILY_CHANGE_COUNTS_SQL,
    streams.stream_hub_threshold_crossings: streams_sql.THRESHOLD_CROSSINGS_SQL,
    structure.near_duplicate_places: structure_sql.DUPLICATE_PAIRS_SQL,
    structure.duplicate_place_groups: structure_sql.DUPLICATE_GROUPS_SQL,
    structure.link_admin_divisions: structure_sql.DIVISION_LINKS_SQL,
    structure.hub_conurbations: structure_sql.CONURBATIONS_SQL,
    structure.place_hierarchy: structure_sql.PLACE_HIERARCHY_SQL,
    structure.uncovered_clusters: structure_sql.UNCOVERED_CLUSTERS_SQL,
    structure.greedy_new_hubs: structure_sql.GREEDY_PICKS_SQL,
}
