"""Run pipeline stages with checkpoints so that an interrupted run can resume."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Folder
from tallyhouse.workspace import generate_unique_name

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's _SUCCESS marker is often disabled. Readers ignore names with a leading underscore.
COMPLETION_MARKER = "_complete"


@dataclass(frozen=True)
class StageResult:
    """A stage's Parquet output path, row count, and whether it was reused from an earlier run."""

    name: str
    path: str
    n_rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> Iterator[StageResult]:
    """Run the stages in order on ``documents``, yielding each result as soon as it is written.

    Each stage writes to a new directory under ``output_dir/<stage name>``. Later runs reuse that
    output if it is complete and was built from the upstream stage's current output. Deleting a
    stage's directory therefore reruns it and all downstream stages. Changes to the input or stage
    code are not detected and require a new ``output_dir``. Nothing is overwritten or deleted.
    """
    names = [name for name, _ in stages]
    if len(set(names)) < len(names) or not all(
        re.fullmatch(r"\w+", name) for name in names
    ):
        raise ValueError(
            "Stages need distinct names of letters, digits and underscores"
        )
    source_id = "documents"
    path = f"{data_dir}/documents.parquet"
    for name, stage in stages:
        stage_dir, marker = (
            Folder(spark, f"{output_dir}/{name}"),
            f"{COMPLETION_MARKER}_from_{source_id}",
        )
        completed_attempts = [
            marker_path.partition("/")[0]
            for marker_path in stage_dir.find(f"*/{marker}")
        ]
        source_id = min(completed_attempts, default=generate_unique_name("attempt"))
        input_path = path
        path = f"{stage_dir.path}/{source_id}"
        if not completed_attempts:
            stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(path)
            Folder(spark, f"{path}/{marker}").create()
        yield StageResult(
            name,
            path,
            spark.read.parquet(path).count(),
            reused=bool(completed_attempts),
        )
