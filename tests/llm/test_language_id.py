import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import (
    NgramHasher,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallyhouse.llm.queries import predicted_languages
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_multiset, collect_tuples, values
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Two synthetic languages with disjoint alphabets.
EXAMPLES = [(generate_text(1, 40, "abc"), "aa"), (generate_text(2, 40, "xyé"), "xx")]


def train(spark, examples=EXAMPLES, **options):
    return train_language_model(
        from_rows(spark, examples, "text string, lang string"), **options
    )


def ngram_counts(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = collect_multiset(
        held_out_df.selectExpr("lang_pred = lang AND score BETWEEN 0 AND 1")
    )
    assert outcomes.total() > 200 and outcomes[(True,)] / outcomes.total() > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    relabelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'zz', lang)")
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = [
        collect_multiset(predicted_languages(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert results[0] == results[1]


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    examples = [("ab ba", "one"), ("abba", "one"), ("Bé ab", "two")]
    hasher = NgramHasher(bits=20)
    texts, expected = ["ab", "é", "b", "BÉ ba"], []
    for text in texts:
        joint_scores = []
        for lang in ("one", "two"):
            example_counts = [
                ngram_counts(example) for example, label in examples if label == lang
            ]
            lang_counts = sum(example_counts, Counter())
            total = lang_counts.total() + 0.5 * hasher.buckets
            likelihoods = (
                (lang_counts[ngram] + 0.5) / total
                for ngram in ngram_counts(text).elements()
            )
            joint_scores.append(
                (len(example_counts) / len(examples) * math.prod(likelihoods))
                ** (1 / 3)
            )
        score = pytest.approx(max(joint_scores) / sum(joint_scores), rel=1e-4)
        expected.append((("one", "two")[np.argmax(joint_scores)], score))
    actual = train(spark, examples, ngrams=hasher).classify(pa.array(texts))
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    model = train(
        spark, [*EXAMPLES, (None, "no text"), ("", "empty"), ("no label", None)]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "XYÉ"),
        (4, LONG_TEXT),
        (4, LONG_TEXT),
    ]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    predictions_df = identify_languages(input_df, model)
    assert collect_multiset(predictions_df.selectExpr("lang_pred", "round(score)")) == {
        ("und", 0): 3,
        ("xx", 1): 1,
        ("aa", 1): 2,
    }
    assert_conflicting_columns_preserved(predictions_df)
    assert values(filter_by_language_score(input_df, model), "doc_id") == [None, 4, 4]
    assert values(
        filter_by_language_score(input_df, model, languages=("xx",)), "score"
    ) == ["score"]


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    model = train(spark, [("same", "two"), ("same", "one")])
    df = create_documents_df(spark, [(1, "same")])
    assert collect_tuples(identify_languages(df, model)) == [(1, "same", "one", 0.5)]
    assert filter_by_language_score(df, model).isEmpty()


def test_handles_empty_training_set_and_empty_input(spark):
    model = train(spark, [])
    df = create_documents_df(spark, [(1, "words"), (2, "1 2 3")])
    assert values(identify_languages(df, model), "lang_pred") == ["und", "und"]
    assert values(filter_by_language_score(df, model), "doc_id") == [1]
    assert (
        identify_languages(create_documents_df(spark, []), train(spark)).collect() == []
    )


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train(spark, most_languages=1)


def test_filters_out_unknown_languages(spark, sample_dir, sample_texts):
    model = train_language_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    # Generate synthetic words from Cyrillic, Chinese and hexadecimal characters.
    alphabets = "абвгдеклмнор", "漢字文本語言", "0123456789abcdef"
    unknown_texts = [generate_text(0, 60, alphabet) for alphabet in alphabets]
    mixed_text = f"{sample_texts[1]} {generate_text(1, 5, 'абвгдеклмнор')}"
    df = create_documents_df(
        spark, list(enumerate([sample_texts[1], mixed_text, *unknown_texts]))
    )
    predictions = identify_languages(df, model).orderBy("doc_id").collect()
    assert [round(row["score"], 2) for row in predictions] == [1, 1, 0, 0, 0]
    assert {row["lang_pred"] for row in predictions} <= set(model.languages)
    assert sorted(
        row["doc_id"] for row in filter_by_language_score(df, model).collect()
    ) == [0, 1]
