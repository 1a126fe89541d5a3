"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema
and pass extra columns through unchanged. Empty input produces empty output at every stage.

Stages that use Python workers lower the session's Arrow batch size and do not restore it, because
their results are evaluated lazily. A full pipeline run restores the setting.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language_id import filter_by_language_score, train_language_model
from tallyhouse.llm.line_dedup import remove_duplicate_lines_and_drop_emptied
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER
from tallyhouse.llm.stages import run_stages
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.parallelism import repartition_if_small
from tallyhouse.session import build_session, configured
from tallyhouse.workspace import Workspace

# Each task holds several off-heap copies of a batch, on top of the heap used by earlier stages.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 1024 * 1024}


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Drops texts that are null, contain no letters or match none of those languages.
    Rows do not need their own label to pass the filter.
    """
    _configure_arrow_batch_size(spark)
    docs = repartition_if_small(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier lines, drop documents left empty and recompute ``n_chars``.

    Null and blank texts are kept unchanged. Rows with the same id and text get the same result.
    """
    return remove_duplicate_lines_and_drop_emptied(
        repartition_if_small(docs)
    ).withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Rows with no words are always kept."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(repartition_if_small(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item or a passage from one.

    Line deduplication may have removed part of a quoted item. Null and blank texts are kept.
    """
    _configure_arrow_batch_size(spark)
    return drop_contaminated(
        repartition_if_small(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, one row per document segment. Null text counts as empty."""
    _configure_arrow_batch_size(spark)
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    Each intermediate output is deleted as soon as the next stage completes.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_workspace = None
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        for name, stage in STAGES:
            workspace = Workspace(spark, name)
            docs = workspace.materialize(stage(spark, docs, sf_dir))
            if previous_workspace:
                previous_workspace.discard()
            previous_workspace = workspace
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and persist their outputs. A rerun skips completed stages."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for every stage's result"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus_pipeline")
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        for result in run_stages(spark, STAGES, options.data, options.output):
            status = "reused" if result.reused else "written"
            print(result.name, result.n_rows, status, result.path, sep="\t", flush=True)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    for key, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)


if __name__ == "__main__":
    main()
