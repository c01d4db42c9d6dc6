"""Test the co-trained quality and toxicity classifiers on documents with held-out labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    create_documents_df,
    build_labelled_corpus,
    build_edge_case_corpus,
    generate_text,
    collect_row_counts,
)
from tillbook.llm.documents import read_table
from tillbook.llm.quality import co_train

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    return build_labelled_corpus(600)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, quality, toxic) for doc_id, _, quality, toxic in corpus[:300]]
    edge_case_labels = [
        labels[0],
        (None, 0, 1),
        (9999, 0, 1),
        (300, None, None),
        (301, 0, 0),
        (301, 1, 1),
    ]
    docs = create_documents_df(
        spark, [*(row[:2] for row in corpus), corpus[0][:2], (None, None)]
    )
    return co_train(
        docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_drops_only_low_quality_and_toxic_documents(spark, corpus, model):
    docs = create_documents_df(spark, [row[:2] for row in corpus[300:]])
    accepted_df = model.keep_accepted(docs)
    clean_ids = {
        (doc_id,) for doc_id, _, quality, toxic in corpus[300:] if quality and not toxic
    }
    assert collect_row_counts(accepted_df, "doc_id").keys() == clean_ids
    assert (
        collect_row_counts(model.score(docs).where("keep"), "doc_id").keys()
        == clean_ids
    )
    assert accepted_df.columns == docs.columns


def test_scores_edge_case_rows_without_truncating_text(spark, model):
    # The toxic words are synthetic test data.
    rows = [
        *build_edge_case_corpus(),
        (99, f"{generate_text(5, 30_000)} nitwit dolt oaf"),
    ]
    scores = model.score(create_documents_df(spark, rows)).collect()
    assert [score.doc_id for score in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= value <= 1 for score in scores for value in score[2:])
    scores_by_id = {score.doc_id: score[1:] for score in scores}
    assert scores_by_id[20] == scores_by_id[21] and scores_by_id[1] == scores_by_id[2]
    assert scores_by_id[2**62][0] and not scores_by_id[99][0]


def test_flags_unseen_toxic_word_variants_but_not_a_single_occurrence(spark):
    def build_text(doc_id):
        # The toxic word is synthetic. Each variant is unique, and every text contains at least one.
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 60 + doc_id).split(" ")
        for variant in range(2 + len(words) // 50 if doc_id % 8 == 0 else 1):
            words.insert(rng.randrange(len(words)), f"grumpf{doc_id}x{variant}")
        return " ".join(words)

    docs = create_documents_df(
        spark, [(doc_id, build_text(doc_id)) for doc_id in range(400)]
    )
    labels = spark.createDataFrame(
        [(n, 1, int(n % 8 == 0)) for n in range(160)], LABELS_SCHEMA
    )
    rejected_df = co_train(docs, labels).score(docs).where("NOT keep")
    assert collect_row_counts(rejected_df, "doc_id").keys() == {
        (doc_id,) for doc_id in range(0, 400, 8)
    }


def test_metadata_view_learns_unlabelled_sources_from_content_view(spark, corpus):
    def get_source(doc_id, quality):
        return (
            f"{'fine' if quality else 'spam'}-{'labelled' if doc_id < 150 else 'new'}"
        )

    rows = [
        (doc_id, text, get_source(doc_id, quality), None)
        for doc_id, text, quality, _ in corpus
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    )
    labels = spark.createDataFrame(
        [(row[0], *row[2:]) for row in corpus[:150]], LABELS_SCHEMA
    )
    test_df = spark.createDataFrame(
        [(0, generate_text(0, 150), "spam-new", None)], docs.schema
    )

    def score_by_metadata(n_exchanges):
        trained_model = co_train(
            docs, labels, {"quality": True}, n_exchanges=n_exchanges, confidence=0.9
        )
        return trained_model.score(test_df).first().quality_by_metadata

    assert score_by_metadata(n_exchanges=3) < 0.2 < score_by_metadata(n_exchanges=0)


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores = co_train(docs, labels.where(~is_held_out)).score(docs)
    eval_pdf = scores.join(labels.where(is_held_out), "doc_id").toPandas()
    for label in ("quality", "toxic"):
        assert ((eval_pdf[f"{label}_score"] > 0.5) == eval_pdf[label]).mean() >= 0.95
        assert abs(eval_pdf[f"{label}_score"].mean() - eval_pdf[label].mean()) < 0.05


@pytest.mark.parametrize(
    ("n_docs", "labels"), [(0, [(1, 1, 0)]), (5, []), (5, [(0, 1, 0), (1, 1, 0)])]
)
def test_keeps_all_documents_without_low_quality_or_toxic_examples(
    spark, corpus, n_docs, labels
):
    docs = create_documents_df(spark, [row[:2] for row in corpus[:n_docs]])
    scores = co_train(docs, spark.createDataFrame(labels, LABELS_SCHEMA)).score(docs)
    assert [score.keep for score in scores.collect()] == [True] * n_docs
