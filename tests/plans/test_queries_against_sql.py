"""Check queries with fixed results against reference SQL on sample, edge-case and empty data."""

import pytest

from tallyhouse.plans.contacts import queries as contacts
from tallyhouse.plans.contacts import sql as contacts_sql
from tallyhouse.plans.full_runs import queries as full_runs
from tallyhouse.plans.full_runs import sql as full_runs_sql
from tallyhouse.plans.marks import queries as marks
from tallyhouse.plans.marks import sql as marks_sql
from tallyhouse.plans.people import queries as people
from tallyhouse.plans.people import sql as people_sql
from tallyhouse.plans.questions import queries as questions
from tallyhouse.plans.questions import sql as questions_sql
from tallyhouse.plans.registry import get_named_queries
from tallyhouse.plans.text import queries as text
from tallyhouse.plans.text import sql as text_sql
from tallyhouse.plans.weather import queries as weather
from tallyhouse.plans.weather import sql as weather_sql
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    full_runs.dataflow_full_run: full_runs_sql.OUTPUT_LINE_COUNTS,
    full_runs.warehouse_full_run: full_runs_sql.TABLE_ROW_COUNTS,
    text.word_count: text_sql.WORD_COUNTS,
    text.char_count: text_sql.CHARACTER_COUNTS,
    text.word_count_case_sensitive: text_sql.CASED_WORD_COUNTS,
    text.small_words_export: text_sql.SMALL_WORDS,
    text.word_routing_export: text_sql.ROUTED_WORDS,
    text.line_lengths_export: text_sql.LINE_LENGTHS,
    text.non_empty_lines_export: text_sql.NON_EMPTY_LINES,
    text.text_file_scan: text_sql.UPLOADED_LINES,
    text.top_words_per_file: text_sql.TOP_WORDS_PER_FILE,
    text.vocabulary_compare: text_sql.VOCABULARY_COMPARISON,
    text.word_neighbour_rank: text_sql.WORD_RANKS,
    text.user_row_function: text_sql.LINE_DESCRIPTIONS,
    text.user_table_function: text_sql.NUMBERED_ROUTED_WORDS,
    text.stream_word_count: text_sql.WORD_COUNTS,
    text.stream_word_routing: text_sql.ROUTED_WORD_COUNTS,
    contacts.contact_directory_export: contacts_sql.DIRECTORY,
    contacts.contact_directory_pages: contacts_sql.DIRECTORY_PAGES,
    contacts.person_typed_lists_table: contacts_sql.PROFILE_ENTRIES,
    contacts.stream_contact_directory: contacts_sql.DIRECTORY,
    contacts.student_contact_report: contacts_sql.REACHABILITY,
    contacts.contact_linked_groups: contacts_sql.LINKED_GROUPS,
    marks.mean_mark_global: marks_sql.OVERALL_MEAN,
    marks.mean_mark_per_student: marks_sql.STUDENT_MEANS,
    marks.marks_total_per_student: marks_sql.STUDENT_TOTALS,
    marks.marks_grouped_by_student: marks_sql.FORMATTED_MARKS,
    marks.marks_split_by_subject: marks_sql.MARKS_BY_OUTPUT,
    marks.subject_list_lookup: marks_sql.SUBJECT_SUMMARY,
    marks.top_students_per_subject: marks_sql.TOP_STUDENTS,
    marks.user_mergeable_aggregate: marks_sql.MEANS_BY_SCOPE,
    marks.stream_mean_mark_per_student: marks_sql.STUDENT_MEANS,
    questions.top_question_to_table: questions_sql.MOST_VIEWED_QUESTION,
    questions.questions_tag_search: questions_sql.TAG_SEARCH_MATCHES,
    questions.questions_parameterized_query: questions_sql.POPULAR_QUESTIONS,
    questions.top_questions_per_tag: questions_sql.MOST_VIEWED_PER_TAG,
    weather.weather_plain_append: weather_sql.ALL_READINGS,
    weather.table_copy: weather_sql.ALL_READINGS,
    weather.weather_json_load: weather_sql.JSON_READINGS,
    weather.weather_csv_load: weather_sql.CSV_READINGS,
    weather.weather_json_load_per_file: weather_sql.JSON_FILE_OUTCOMES,
    weather.weather_sources_consolidate: weather_sql.MONTHLY_CONTRIBUTIONS,
    weather.weather_sources_reconcile: weather_sql.RECONCILIATION,
    weather.station_monthly_summary: weather_sql.MONTHLY_SUMMARY,
    weather.weather_addresses_load: weather_sql.FLATTENED_ADDRESSES,
    weather.weather_nested_json_round_trip: weather_sql.DESCRIBED_ADDRESSES,
    weather.address_ip_usage: weather_sql.IP_USAGE,
    weather.stream_weather_insert_by_row_id: weather_sql.UNIQUE_SENT_READINGS,
    weather.stream_weather_recent_id_dedup: weather_sql.UNIQUE_SENT_READINGS,
    weather.stream_weather_corrections_upsert: weather_sql.CURRENT_READINGS,
    weather.stream_weather_json_load: weather_sql.JSON_READINGS,
    people.people_ingestion_hour_load: people_sql.PEOPLE_WITH_ZONE_TIME,
    people.people_column_hour_load: people_sql.PEOPLE_BY_ENTRY_HOUR,
    people.people_age_range_load: people_sql.PEOPLE_BY_AGE_RANGE,
    people.people_clustered_load: people_sql.TYPED_PEOPLE,
    people.people_recluster: people_sql.TYPED_PEOPLE,
    people.people_insert_named_columns: people_sql.PEOPLE_WITH_EARLY_BIRTH_DATES,
    people.people_hour_reload: people_sql.PEOPLE_AFTER_RELOAD,
    people.table_move: people_sql.PEOPLE_BY_HOUR,
    people.people_current_hour_query: people_sql.PEOPLE_FILTERED_BY_HOUR,
    people.partition_time_filter_modes: people_sql.PARTITION_TIME_READS,
    people.zone_time_filter_modes: people_sql.ZONE_TIME_READS,
    people.zone_wall_clock_filter: people_sql.PEOPLE_IN_SUMMER_TIME,
    people.people_retention_archive: people_sql.PEOPLE_AFTER_RETENTION,
    people.people_filtered_sql_query: people_sql.PEOPLE_WITH_LONG_NAMES,
    people.guarded_partition_scan: people_sql.GUARDED_READS,
    people.people_partitioned_clustered_query: people_sql.PEOPLE_FILTERED_BY_HOUR_AND_AGE,
    people.people_age_range_query: people_sql.AGE_READS,
    people.people_local_day_report: people_sql.LOCAL_DAYS,
    people.client_time_parse: people_sql.PARSED_CLIENT_TIMES,
    people.local_hour_bounds: people_sql.HOUR_BOUNDS,
    people.birth_date_from_age: people_sql.NOMINAL_BIRTH_DATES,
    people.stream_people_hourly_load: people_sql.PEOPLE_WITH_ZONE_TIME,
    people.stream_people_entry_hour_counts: people_sql.ENTRY_HOUR_COUNTS,
}

PROPERTY_TESTED_QUERIES = {
    marks.student_profile_clusters,
    questions.approx_view_quantiles_per_tag,
    questions.table_preview,
    text.approx_frequent_words,
    text.approx_vocabulary_per_file,
    weather.min_temperature_estimate,
    weather.snow_day_classifier,
    weather.weather_bad_line_report,
}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_every_registered_query_is_covered():
    assert (
        set(get_named_queries().values())
        == set(REFERENCE_SQL) | PROPERTY_TESTED_QUERIES
    )
