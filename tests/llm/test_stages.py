import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.stages import run_stages
from tests.helpers import values
from tests.llm.corpus import create_documents_df


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.expr("if(doc_id < 8, text, raise_error('stopped'))")
    )


STAGES = [
    ("even", make_filter_stage("doc_id % 2 = 0")),
    ("large", make_filter_stage("doc_id > 4")),
]


@pytest.fixture
def run(spark, tmp_path):
    docs_df = create_documents_df(spark, [(n, "text") for n in range(10)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    return lambda stages: list(
        run_stages(spark, stages, str(tmp_path), f"{tmp_path}/out")
    )


def test_resumes_from_failed_stage(spark, run):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run([STAGES[0], ("large", failing)])
    resumed_results = run(STAGES)
    assert [(result.n_rows, result.reused) for result in resumed_results] == [
        (5, True),
        (2, False),
    ]
    assert values(spark.read.parquet(resumed_results[-1].path), "doc_id") == [6, 8]
    rerun_results = run([(name, failing) for name, _ in STAGES])
    assert [result.path for result in rerun_results] == [
        result.path for result in resumed_results
    ]


def test_recomputes_stage_when_its_input_changes(run, tmp_path):
    run(STAGES)
    shutil.rmtree(tmp_path / "out" / "even")
    assert [result.reused for result in run(STAGES)] == [False, False]
    results = run([STAGES[0], ("none", make_filter_stage("false")), STAGES[1]])
    assert [(result.n_rows, result.reused) for result in results] == [
        (5, True),
        (0, False),
        (0, False),
    ]


@pytest.mark.parametrize("names", [["same", "same"], ["../up"], [""]])
def test_rejects_duplicate_or_invalid_stage_directory_names(run, names):
    with pytest.raises(ValueError):
        run([(name, make_filter_stage("true")) for name in names])
