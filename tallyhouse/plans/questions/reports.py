"""Reports on ``questions``, which has ``id``, pipe-delimited ``tags`` and ``view_count`` columns."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import split_distinct
from tallyhouse.operators.keyed import top_per_key
from tallyhouse.operators.routing import route
from tallyhouse.operators.sketches import estimate_quantiles
from tallyhouse.tables.statements import run_query

LINK_PREFIX = "https://questions.example/questions/"
VIEW_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MOST_VIEWED_QUERY = """
    SELECT :link_prefix || id AS url, view_count
    FROM {questions}
    WHERE contains(tags, :tag)
    ORDER BY view_count DESC NULLS LAST, id
    LIMIT 1"""


def build_question_url() -> Column:
    """Build the ``url`` column from the question ID."""
    return F.concat(F.lit(LINK_PREFIX), F.col("id").cast("string")).alias("url")


def save_most_viewed(questions: DataFrame, tag: str, destination: str) -> DataFrame:
    """Save the URL and view count of the most viewed question matching ``tag`` by substring."""
    return run_query(
        questions.sparkSession,
        MOST_VIEWED_QUERY,
        {"link_prefix": LINK_PREFIX, "tag": tag},
        inputs={"questions": questions},
        destination=destination,
    )


def search_tags(questions: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Search tags for literal substrings in one scan, returning a row per term and matching question."""
    conditions = {term: F.col("tags").contains(term) for term in search_terms}
    matches = route(
        questions.filter(reduce(or_, conditions.values(), F.lit(False))), conditions
    ).rows
    return matches.select(
        F.col("tag").alias("search_text"), "id", build_question_url(), "view_count"
    )


def explode_tags(questions: DataFrame) -> DataFrame:
    """Explode each question into one row per distinct, non-empty ``tag``."""
    return questions.withColumn("tag", F.explode(split_distinct("tags", "|")))


def get_most_viewed_per_tag(questions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most viewed questions per tag, breaking ties by lowest ID."""
    order_by = [F.desc_nulls_last("view_count"), F.asc("id")]
    top_questions = top_per_key(explode_tags(questions), ["tag"], order_by, limit)
    return top_questions.select(
        "tag", "place", "id", build_question_url(), "view_count"
    )


def estimate_views_per_tag(questions: DataFrame) -> DataFrame:
    """Return each tag's approximate view count quantiles and number of non-null view counts."""
    quantiles = estimate_quantiles(
        explode_tags(questions), "tag", "view_count", VIEW_QUANTILES
    )
    return quantiles.withColumnRenamed("n", "n_questions")
