"""A nested, paginated table of each person's email addresses, phone numbers and marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.gathering import cogroup_paginated, key_by
from tallyhouse.operators.unions import union_with_label


def build_profile_pages(
    emails: DataFrame, phones: DataFrame, marks: DataFrame, page_size: int = 100
) -> DataFrame:
    """Return sorted ``emails``, ``phones`` and ``marks`` arrays per ``name`` and ``page_no``."""
    keyed_inputs = {
        "emails": key_by(emails, "name", "email"),
        "phones": key_by(phones, "name", "phone"),
        "marks": key_by(marks, "student", "subject", "mark"),
    }
    return cogroup_paginated(keyed_inputs, page_size).withColumnRenamed("key", "name")


def flatten_profile_pages(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per entry, with ``list_name`` and ``entry_no`` of ``n_entries``."""
    null_string = F.lit(None).cast("string")
    null_bigint = F.lit(None).cast("bigint")
    contact_fields = [F.col("entry"), null_string, null_bigint]
    mark_fields = [null_string, F.col("entry.subject"), F.col("entry.mark")]
    fields_by_list = {
        "emails": contact_fields,
        "phones": contact_fields,
        "marks": mark_fields,
    }
    columns = ["entry_no", "n_entries", "contact", "subject", "mark"]
    entries_by_list = {
        list_name: pages.select(
            "name", "page_no", F.size(list_name), F.posexplode(list_name)
        )
        .toDF("name", "page_no", "n_entries", "position", "entry")
        .select("name", "page_no", F.col("position") + 1, "n_entries", *fields)
        .toDF("name", "page_no", *columns)
        for list_name, fields in fields_by_list.items()
    }
    return union_with_label(entries_by_list, "list_name").select(
        "name", "page_no", "list_name", *columns
    )
