"""Named queries on the questions dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.unions import union_with_label
from tallyhouse.plans.datasets import JobWorkspace, load
from tallyhouse.plans.questions import reports
from tallyhouse.tables.reads import preview_table
from tallyhouse.tables.statements import run_query
from tallyhouse.tables.writes import save_as_table

TARGET_TAG = "cloud-tarvek"
SEARCH_TEXTS = (TARGET_TAG, "row_key", "100%", "l'ombrel")

POPULAR_QUERY_NAMED = (
    "SELECT * FROM {questions} WHERE contains(tags, :text) AND view_count >= :views"
)
POPULAR_QUERY_POSITIONAL = (
    "SELECT * FROM {questions} WHERE contains(tags, ?) AND view_count >= ?"
)
POPULAR_PARAMETERS = {"text": "l'ombrel", "views": 100}


def top_question_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the most viewed question matching the target tag as a table."""
    workspace = JobWorkspace(spark, data_dir)
    return reports.save_most_viewed(
        workspace.rows("questions"), TARGET_TAG, workspace.table("top_question")
    )


def questions_tag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of four search terms, find the questions whose tags contain it."""
    return reports.search_tags(load(spark, data_dir, "questions"), SEARCH_TEXTS)


def questions_parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a tag's popular questions using both named and positional parameter binding."""
    workspace = JobWorkspace(spark, data_dir)
    inputs = {"questions": workspace.rows("questions")}
    queries = {
        "named": (POPULAR_QUERY_NAMED, POPULAR_PARAMETERS),
        "positional": (POPULAR_QUERY_POSITIONAL, list(POPULAR_PARAMETERS.values())),
    }
    results = {
        binding: run_query(
            spark, *query_args, inputs=inputs, destination=workspace.table(binding)
        )
        for binding, query_args in queries.items()
    }
    return union_with_label(results, "binding")


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten most viewed questions per tag as a table."""
    workspace = JobWorkspace(spark, data_dir)
    top_questions = reports.get_most_viewed_per_tag(workspace.rows("questions"))
    return save_as_table(top_questions, workspace.table("top_questions")).rows()


def approx_view_quantiles_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 view counts per tag."""
    return reports.estimate_views_per_tag(load(spark, data_dir, "questions"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the questions as a table and return a ten-row preview with the total row count."""
    workspace = JobWorkspace(spark, data_dir)
    return preview_table(
        spark,
        save_as_table(workspace.rows("questions"), workspace.table("questions")).name,
    )
