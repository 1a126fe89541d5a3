"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from tallyhouse.plans.datasets import load
from tallyhouse.plans.marks.reports import format_marks_by_student
from tallyhouse.plans.registry import get_named_queries
from tallyhouse.plans.weather.current import SENT_COLUMNS, summarise_months
from tallyhouse.sources.memory import from_rows
from tests.helpers import at, get_executed_plan, count_scanned_partitions

# Columns read by each read-only query, with one entry per file scan.
EXPECTED_SCAN_COLUMNS = {
    "address_ip_usage": ["row_id,station_number,addresses"],
    "approx_frequent_words": ["line"],
    "approx_view_quantiles_per_tag": ["tags,view_count"],
    "approx_vocabulary_per_file": ["file_name,line"],
    "birth_date_from_age": ["name,age,received_at"],
    "client_time_parse": ["client_time"],
    "local_hour_bounds": ["received_at"],
    "marks_grouped_by_student": ["student,subject,mark"],
    "marks_total_per_student": ["student,mark"],
    "mean_mark_global": ["mark"],
    "questions_tag_search": ["id,tags,view_count"],
    "student_contact_report": ["name,email", "name,phone", "student,mark"],
    "subject_list_lookup": ["subject,mark"],
    "top_students_per_subject": ["student,subject,mark"],
    "top_words_per_file": ["file_name,line"],
    "vocabulary_compare": ["line", "text"],
    "weather_sources_reconcile": ["line", "line"],
}


@pytest.mark.parametrize("name", EXPECTED_SCAN_COLUMNS)
def test_report_scans_required_columns_once_and_runs_in_jvm(spark, sample_dir, name):
    plan = get_executed_plan(get_named_queries()[name](spark, sample_dir))
    scans = [
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"FileScan \w+ \[(.*?)\]", plan)
    ]
    assert scans == EXPECTED_SCAN_COLUMNS[name]
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


def test_marks_grouped_by_student_uses_one_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        get_named_queries()["marks_grouped_by_student"](spark, sample_dir)
    )
    assert plan.count("Exchange") == 1


def test_format_marks_parallelism_scales_with_input(spark):
    def count_output_partitions(input_partitions):
        df = spark.range(0, 100 * input_partitions, numPartitions=input_partitions)
        marks = df.selectExpr(
            "string(id) AS student", "'Maths' AS subject", "id AS mark"
        )
        return format_marks_by_student(marks).rdd.getNumPartitions()

    assert count_output_partitions(10) == 5 * count_output_partitions(2)


def test_monthly_summary_uses_one_shuffle_and_one_sort(spark, sample_dir):
    plan = get_executed_plan(
        summarise_months(load(spark, sample_dir, "weather_inserts"))
    )
    assert re.findall(r"Exchange|Sort", plan) == ["Sort", "Exchange"]


def test_skewed_month_is_deduplicated_by_day_before_shuffle(spark, small_shards):
    sent_at = at("2024-03-01T00:00Z")
    inserts = [
        (n, sent_at, 7, 2024, 2, 1 + n % 3, 50.0, 30.0, True, False) for n in range(90)
    ]
    plan = get_executed_plan(summarise_months(from_rows(spark, inserts, SENT_COLUMNS)))
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_tag_search_filter_is_pushed_down(spark, sample_dir):
    plan = get_executed_plan(
        get_named_queries()["questions_tag_search"](spark, sample_dir)
    )
    assert re.search(r"PushedFilters: \[.*StringContains\(tags", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name, partitions",
    [
        ("people_current_hour_query", 1),
        ("people_partitioned_clustered_query", 13),
        ("zone_wall_clock_filter", 49),
    ],
)
def test_time_range_query_prunes_hourly_partitions(spark, sample_dir, name, partitions):
    df = get_named_queries()[name](spark, sample_dir)
    assert (
        count_scanned_partitions(df) == df.select("pt").distinct().count() == partitions
    )
