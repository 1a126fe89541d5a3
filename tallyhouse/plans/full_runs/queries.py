"""Named queries that run a full pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.datasets import JobWorkspace
from tallyhouse.plans.full_runs.dataflow import run_dataflow
from tallyhouse.plans.full_runs.warehouse import WarehouseInputs, run_warehouse
from tallyhouse.plans.questions.queries import TARGET_TAG
from tallyhouse.workspace import generate_unique_name


def dataflow_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all text outputs under one directory and return the line count of each."""
    workspace = JobWorkspace(spark, data_dir)
    return run_dataflow(
        workspace.files("text_lines"),
        workspace.rows("contact_emails"),
        workspace.rows("contact_phones"),
        workspace.rows("student_marks"),
        workspace.path("output"),
    )


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all warehouse tables, count the rows of each, and clean up."""
    inputs = WarehouseInputs.read(spark, data_dir)
    return run_warehouse(inputs, generate_unique_name("warehouse"), TARGET_TAG)
