"""Named queries on the contact datasets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.contacts import directory, profiles, reports
from tallyhouse.plans.datasets import JobWorkspace, load
from tallyhouse.tables.writes import save_as_table


def contact_directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one directory line per name, with all its emails and phone numbers."""
    workspace = JobWorkspace(spark, data_dir)
    entries = workspace.materialize(directory.build_directory(_items(spark, data_dir)))
    directory.export_directory(entries, workspace.path("directory"))
    return entries


def contact_directory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each name's emails and phone numbers in pages of at most 100 contacts."""
    return directory.build_directory_pages(_items(spark, data_dir))


def person_typed_lists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each name's contacts and marks as paginated arrays, then read them back flattened."""
    workspace = JobWorkspace(spark, data_dir)
    inputs = map(workspace.rows, ("contact_emails", "contact_phones", "student_marks"))
    table = save_as_table(
        profiles.build_profile_pages(*inputs), workspace.table("profiles")
    )
    return profiles.flatten_profile_pages(table.rows())


def stream_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the directory from the email and phone streams."""
    workspace = JobWorkspace(spark, data_dir)
    stored_directory = directory.StoredDirectory.create(
        spark, workspace.table("directory")
    )
    emails = workspace.row_stream("contact_emails")
    phones = workspace.row_stream("contact_phones")
    stored_directory.start(
        directory.union_contacts(emails, phones), workspace.until_exhausted
    ).awaitTermination()
    return spark.table(stored_directory.entries.name)


def student_contact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize marks, contacts and reachability for each name."""
    marks = load(spark, data_dir, "student_marks")
    return reports.report_reachability(marks, _items(spark, data_dir))


def contact_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that are transitively connected by shared emails or phone numbers."""
    return reports.find_linked_groups(_items(spark, data_dir))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    emails, phones = (
        load(spark, data_dir, name) for name in ("contact_emails", "contact_phones")
    )
    return directory.union_contacts(emails, phones)
