"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest

from boardlens.plans import analysis, catalog, feed_jobs, feed_sql, link_jobs, listing_jobs, listing_sql
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

CASES = {
    "scan_json_records": (feed_jobs.scan_json_records, feed_sql.SCAN_JSON_RECORDS_SQL),
    "derive_fields": (feed_jobs.derive_fields, feed_sql.DERIVE_FIELDS_SQL),
    "join_area_state": (feed_jobs.join_area_state, feed_sql.JOIN_AREA_STATE_SQL),
    "enrich_records": (feed_jobs.enrich_records, feed_sql.ENRICH_RECORDS_SQL),
    "duration_sql_function": (feed_jobs.duration_sql_function, feed_sql.DURATION_SQL_FUNCTION_SQL),
    "global_view_sql": (catalog.global_view_sql, feed_sql.ENRICH_RECORDS_SQL),
    "filter_has_start": (feed_jobs.filter_has_start, feed_sql.FILTER_HAS_START_SQL),
    "starts_per_year": (feed_jobs.starts_per_year, feed_sql.STARTS_PER_YEAR_SQL),
    "starts_per_year_per_state": (feed_jobs.starts_per_year_per_state, feed_sql.STARTS_PER_YEAR_PER_STATE_SQL),
    "report_preview": (feed_jobs.report_preview, feed_sql.REPORT_PREVIEW_SQL),
    "ends_per_year": (feed_jobs.ends_per_year, feed_sql.ENDS_PER_YEAR_SQL),
    "duration_histogram": (feed_jobs.duration_histogram, feed_sql.DURATION_HISTOGRAM_SQL),
    "duration_stats_per_state": (feed_jobs.duration_stats_per_state, feed_sql.DURATION_STATS_PER_STATE_SQL),
    "starts_per_year_cumulative": (feed_jobs.starts_per_year_cumulative, feed_sql.STARTS_PER_YEAR_CUMULATIVE_SQL),
    "state_share_per_year": (feed_jobs.state_share_per_year, feed_sql.STATE_SHARE_PER_YEAR_SQL),
    "top_states_per_year": (feed_jobs.top_states_per_year, feed_sql.TOP_STATES_PER_YEAR_SQL),
    "top_software": (feed_jobs.top_software, feed_sql.TOP_SOFTWARE_SQL),
    "active_boards_per_year": (feed_jobs.active_boards_per_year, feed_sql.ACTIVE_BOARDS_PER_YEAR_SQL),
    "records_per_area_code": (feed_jobs.records_per_area_code, feed_sql.RECORDS_PER_AREA_CODE_SQL),
    "unmatched_area_codes": (feed_jobs.unmatched_area_codes, feed_sql.UNMATCHED_AREA_CODES_SQL),
    "area_code_state_conflicts": (feed_jobs.area_code_state_conflicts, feed_sql.AREA_CODE_STATE_CONFLICTS_SQL),
    "repeated_phones": (feed_jobs.repeated_phones, feed_sql.REPEATED_PHONES_SQL),
    "feed_quality_per_source": (feed_jobs.feed_quality_per_source, feed_sql.FEED_QUALITY_PER_SOURCE_SQL),
    "validate_records": (feed_jobs.validate_records, feed_sql.VALIDATE_RECORDS_SQL),
    "dedupe_record_feed": (feed_jobs.dedupe_record_feed, feed_sql.DEDUPE_RECORD_FEED_SQL),
    "run_reports": (analysis.run_reports, feed_sql.RUN_REPORTS_SQL),
    "chart_payload_per_state": (feed_jobs.chart_payload_per_state, feed_sql.CHART_PAYLOAD_PER_STATE_SQL),
    "export_chart_payload": (feed_jobs.export_chart_payload, feed_sql.EXPORT_CHART_PAYLOAD_SQL),
    "state_label_agreement": (feed_jobs.state_label_agreement, feed_sql.STATE_LABEL_AGREEMENT_SQL),
    "software_starts_per_year": (feed_jobs.software_starts_per_year, feed_sql.SOFTWARE_STARTS_PER_YEAR_SQL),
    "boards_per_city": (feed_jobs.boards_per_city, feed_sql.BOARDS_PER_CITY_SQL),
    "software_per_state": (feed_jobs.software_per_state, feed_sql.SOFTWARE_PER_STATE_SQL),
    "check_area_codes": (feed_jobs.check_area_codes, feed_sql.CHECK_AREA_CODES_SQL),
    "trace_records_to_listings": (listing_jobs.trace_records_to_listings, listing_sql.TRACE_RECORDS_TO_LISTINGS_SQL),
    "extract_fields": (listing_jobs.extract_fields, listing_sql.EXTRACT_FIELDS_SQL),
    "extract_phone_name": (listing_jobs.extract_phone_name, listing_sql.EXTRACT_PHONE_NAME_SQL),
    "extract_location": (listing_jobs.extract_location, listing_sql.EXTRACT_LOCATION_SQL),
    "extract_years": (listing_jobs.extract_years, listing_sql.EXTRACT_YEARS_SQL),
    "extract_labelled": (listing_jobs.extract_labelled, listing_sql.EXTRACT_LABELLED_SQL),
    "segment_blocks": (listing_jobs.segment_blocks, listing_sql.SEGMENT_BLOCKS_SQL),
    "assemble_records": (listing_jobs.assemble_records, listing_sql.ASSEMBLE_RECORDS_SQL),
    "parse_listings": (listing_jobs.parse_listings, listing_sql.PARSE_LISTINGS_SQL),
    "sink_records_jsonl": (listing_jobs.sink_records_jsonl, listing_sql.SINK_RECORDS_JSONL_SQL),
    "dedupe_listing_lines": (listing_jobs.dedupe_listing_lines, listing_sql.DEDUPE_LISTING_LINES_SQL),
    "rule_match_counts": (listing_jobs.rule_match_counts, listing_sql.RULE_MATCH_COUNTS_SQL),
    "parse_stats_per_doc": (listing_jobs.parse_stats_per_doc, listing_sql.PARSE_STATS_PER_DOC_SQL),
    "boards_per_sysop": (listing_jobs.boards_per_sysop, listing_sql.BOARDS_PER_SYSOP_SQL),
    "phone_history_across_crawls": (listing_jobs.phone_history_across_crawls, listing_sql.PHONE_HISTORY_ACROSS_CRAWLS_SQL),
    "latest_listing_per_code": (listing_jobs.latest_listing_per_code, listing_sql.LATEST_LISTING_PER_CODE_SQL),
    "listings_to_reports": (listing_jobs.listings_to_reports, listing_sql.LISTINGS_TO_REPORTS_SQL),
    "reconcile_listings_with_feed": (listing_jobs.reconcile_listings_with_feed, listing_sql.RECONCILE_LISTINGS_WITH_FEED_SQL),
    "extract_link_codes": (link_jobs.extract_link_codes, listing_sql.EXTRACT_LINK_CODES_SQL),
    "build_manifest": (link_jobs.build_manifest, listing_sql.BUILD_MANIFEST_SQL),
    "discover_listing_files": (link_jobs.discover_listing_files, listing_sql.DISCOVER_LISTING_FILES_SQL),
    "pending_downloads": (link_jobs.pending_downloads, listing_sql.PENDING_DOWNLOADS_SQL),
    "crawl_coverage": (link_jobs.crawl_coverage, listing_sql.CRAWL_COVERAGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir(folder)), duck(folder), sql)


def test_listing_changes_between_crawls_matches_reference_sql(spark):
    # Only the largest folder holds several crawls of the same listing files.
    job = listing_jobs.listing_changes_between_crawls(spark, tables_dir("sf0.1"))
    assert_same(job, duck("sf0.1"), listing_sql.LISTING_CHANGES_BETWEEN_CRAWLS_SQL)
