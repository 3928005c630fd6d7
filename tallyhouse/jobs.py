"""Registry of all jobs that run on a folder of source tables, keyed by name."""

from __future__ import annotations

from tallyhouse.analytics import coverage, features, results, trends, turnout, votes
from tallyhouse.models import (
    blocs,
    outlook,
    popularity,
    stations,
    transfers,
    unemployment,
)
from tallyhouse.plans import (
    clean_folder,
    database_load,
    deliveries,
    dimensions,
    drills,
    facts,
    folder_load,
    incremental,
    indicators,
    lines,
    named_sources,
    steps,
    warehouse,
)
from tallyhouse.quality import ballots, files, keys, load, register, series
from tallyhouse.sources import scans
from tallyhouse.streaming import cleaner, loader, progress, totals

_JOB_FUNCTIONS = (
    scans.scan_detect_encoding,
    scans.scan_csv_fallback,
    scans.scan_csv_sniffed,
    scans.scan_excel,
    scans.scan_excel_legacy,
    scans.scan_file_listing,
    clean_folder.clean_folder,
    clean_folder.clean_file_rows,
    clean_folder.clean_declared_encodings,
    named_sources.check_named_sources,
    incremental.preview_reload,
    database_load.load_database,
    deliveries.unpivot_declared_files,
    deliveries.unpivot_period_files,
    deliveries.conform_indicator_files,
    dimensions.build_party_dimension,
    dimensions.build_candidate_dimension,
    dimensions.build_alias_table,
    drills.clean_folder_resume,
    drills.load_warehouse_restart,
    drills.upsert_station_lines,
    facts.build_presidential_facts,
    facts.build_municipal_facts,
    folder_load.clean_and_load,
    folder_load.load_warehouse_from_files,
    incremental.append_municipal_facts,
    incremental.replace_election_year,
    incremental.merge_indicator_files,
    indicators.build_zone_indicators,
    indicators.build_indicator_table,
    indicators.unpivot_periods,
    indicators.aligned_indicators,
    lines.station_name_history,
    lines.clean_result_lines,
    warehouse.load_warehouse,
    ballots.ballot_arithmetic_check,
    ballots.correction_deltas,
    ballots.turnout_outliers,
    files.scan_csv_typed,
    files.normalize_headers,
    files.file_layouts,
    files.duplicate_files,
    keys.check_primary_key,
    keys.check_foreign_key,
    load.scan_manifest,
    load.dropped_label_report,
    load.dropped_file_columns,
    load.load_reconciliation,
    load.candidates_without_facts,
    register.alias_conflicts,
    register.alias_suggestions,
    register.candidate_identity_groups,
    register.alias_override_chains,
    series.indicator_gaps,
    series.indicator_join_audit,
    coverage.approx_distinct_counts,
    coverage.approx_frequent_lists,
    features.election_feature_table,
    features.indicator_vote_correlation,
    results.presidential_totals,
    results.municipal_winners,
    results.town_bloc_shares,
    results.bloc_swing,
    results.runoff_changes,
    results.candidate_strongholds,
    results.bellwether_towns,
    trends.indicator_trends,
    trends.indicator_gap_fill,
    trends.indicator_zscores,
    turnout.turnout_rollup,
    turnout.turnout_by_income_decile,
    turnout.approx_turnout_quantiles,
    turnout.quick_count_sample,
    votes.station_votes,
    blocs.predict_leading_bloc,
    blocs.regress_bloc_share,
    outlook.forecast_next_election,
    popularity.estimate_candidate_popularity,
    stations.predict_station_turnout,
    stations.cluster_stations,
    stations.vote_principal_axes,
    transfers.vote_transfer_matrix,
    unemployment.forecast_unemployment,
    cleaner.stream_clean_files,
    loader.stream_municipal_facts,
    progress.stream_hourly_progress,
    totals.stream_live_totals,
    steps.register_with_search_keys,
    steps.exported_results,
    steps.appended_results,
    steps.refreshed_results,
    steps.turnout_columns,
    steps.crime_in_warehouse_terms,
    steps.first_quarter_unemployment,
    steps.register_with_popularity,
    steps.zone_unemployment,
    steps.lines_with_turnout,
    steps.complete_entries,
    steps.attributable_results,
    steps.voters_by_method,
    steps.municipal_counts,
    steps.ballots_by_kind,
    steps.results_with_lists,
    steps.register_with_party_ids,
    steps.resolved_municipal_headers,
    steps.distinct_poverty_rates,
    steps.registered_people,
    steps.cleaning_counts,
    steps.numbered_stations,
    steps.results_with_ids_filled,
    steps.all_result_lines,
    steps.repaired_stations,
    steps.trimmed_stations,
    steps.unemployment_periods,
    steps.presidential_labels,
    steps.municipal_counts_as_integers,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
