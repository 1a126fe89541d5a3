import pytest

import corpus_pipeline
from tallyhouse.llm.queries import PACKING_TOKENIZER
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_tuples, values
from tests.llm.corpus import (
    LONG_TEXT,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

ITEM = generate_text("item", 20)
FOOTER = generate_text("footer", 10)
STORY = generate_text("story", 200)
TEXTS = [
    (1, f"{STORY}\n{FOOTER}"),
    (2, None),
    (3, "12 34 !!"),
    (4, f"{STORY}\n{FOOTER}"),
    (5, replace_random_words(STORY, 0, 2)),
    (6, f"{generate_text(6, 80)} {ITEM} {generate_text(-6, 80)}"),
    (7, f"{generate_text(7, 50)}\n{FOOTER}!"),
    *[(8, generate_text(8, 50))] * 2,
    (9, ""),
    (None, LONG_TEXT),
]


def write_inputs(spark, data_dir, texts, benchmark_text=ITEM):
    rows = [
        (doc_id, text, doc_id and "aa", None, len(text or "")) for doc_id, text in texts
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = with_conflicting_columns(
        from_rows(spark, rows, schema), "score", "containment"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = from_rows(
        spark, [(0, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_applies_and_preserves_clean_documents(
    spark, workspace, library_ids
):
    data_dir = workspace.path("inputs")
    doc_ids_by_stage = {}
    docs_df = input_df = write_inputs(spark, data_dir, TEXTS)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = workspace.materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = values(docs_df, "doc_id")
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 4, 5, 6, 7, 8, 8],
        "line_dedup": [None, 1, 5, 6, 7, 8, 8],
        "near_dedup": [None, 1, 6, 7, 8],
        "decontamination": [None, 1, 7, 8],
    }
    expected_texts = {
        None: LONG_TEXT,
        1: f"{STORY}\n{FOOTER}",
        7: generate_text(7, 50),
        8: generate_text(8, 50),
    }
    assert set(collect_tuples(docs_df.select("doc_id", "text", "n_chars"))) == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert dict(
        collect_tuples(pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length"))
    ) == {
        doc_id: len(library_ids(PACKING_TOKENIZER, text)) + 1
        for doc_id, text in expected_texts.items()
    }


def test_drops_contaminated_document_after_line_dedup_removes_inner_lines(
    spark, workspace
):
    # Embed a synthetic benchmark item so its first and last lines merge with each document's text.
    lines = [generate_text(("line", n), 15) for n in range(5)]
    data_dir = workspace.path("inputs")
    benchmark_text = "\n".join(lines)
    texts = [
        (n, f"{generate_text(n, 30)} {benchmark_text} {generate_text(-n, 30)}")
        for n in (1, 2)
    ]
    docs_df = write_inputs(spark, data_dir, [*texts, (3, STORY)], benchmark_text)
    docs_df = workspace.materialize(
        corpus_pipeline.deduplicate_lines(spark, docs_df, data_dir)
    )
    expected_text = (
        f"{generate_text(2, 30)} {lines[0]}\n{lines[-1]} {generate_text(-2, 30)}"
    )
    assert values(docs_df.filter("doc_id = 2"), "text") == [expected_text]
    assert values(
        corpus_pipeline.decontaminate(spark, docs_df, data_dir), "doc_id"
    ) == [3]


@pytest.mark.parametrize("texts, packed", [([], []), (TEXTS[:5], [1])])
def test_runs_end_to_end_and_restores_spark_conf(
    spark, configure, tmp_path, texts, packed
):
    write_inputs(spark, tmp_path, texts)
    original_conf = dict.fromkeys(corpus_pipeline.SMALL_ARROW_BATCH_CONF, "5000000")
    configure(original_conf)
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == packed
    assert {name: spark.conf.get(name) for name in original_conf} == original_conf


def test_cli_persists_stage_outputs_and_reuses_them_on_rerun(spark, tmp_path, capsys):
    def run_cli():
        corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/out"])
        return zip(*(line.split("\t") for line in capsys.readouterr().out.splitlines()))

    write_inputs(spark, tmp_path, TEXTS[:5])
    names, counts, statuses, paths = run_cli()
    assert counts == ("3", "2", "1", "1", "1") and set(statuses) == {"written"}
    assert values(spark.read.parquet(paths[-1]), "doc_id") == [1]
    assert list(run_cli()) == [names, counts, ("reused",) * 5, paths]
