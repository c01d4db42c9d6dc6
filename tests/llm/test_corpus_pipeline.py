"""Test the pipeline from raw documents to token ids on a corpus with injected defects."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    build_labelled_corpus,
    build_edge_case_corpus,
    generate_text,
    collect_row_counts,
)
from tillbook.llm.queries import load_tokenizer

PASSAGE = generate_text(1, 120)
ITEM = generate_text(2, 40)
LONG_TEXT = generate_text(3, 5000)
LABELLED_CORPUS = build_labelled_corpus(300)
INJECTED_TEXTS = {
    500: LONG_TEXT,
    501: LONG_TEXT,
    502: f"{LONG_TEXT} changed",
    510: f"{generate_text(10, 200)}({PASSAGE}){generate_text(11, 50)}",
    511: f"{generate_text(12, 200)}:{PASSAGE};{generate_text(13, 50)}",
    520: f"{generate_text(20, 100)} {ITEM[120:]} {generate_text(21, 30)} {ITEM[:120]}",
}


def create_documents_with_metadata(spark, rows):
    metadata = {"lang": lit(None).cast("string"), "source": lit("web")}
    metadata["n_chars"] = length("text").cast("long")
    return create_documents_df(spark, rows).withColumns(metadata)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, quality, toxic) for doc_id, _, quality, toxic in LABELLED_CORPUS[:250]
    ]
    tables = {
        "documents": create_documents_with_metadata(
            spark, [*(row[:2] for row in LABELLED_CORPUS), *INJECTED_TEXTS.items()]
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    texts = {
        doc_id: text
        for doc_id, text, quality, toxic in LABELLED_CORPUS
        if quality and not toxic
    }
    texts |= {
        doc_id: INJECTED_TEXTS[doc_id].replace(PASSAGE, "")
        for doc_id in (500, 510, 511)
    }
    token_ids = load_tokenizer().encode(pa.array(texts.values())).to_pylist()
    expected = [
        (doc_id, len(tokens), tokens) for doc_id, tokens in zip(texts, token_ids)
    ]
    assert (
        sorted(row[:3] for row in corpus_pipeline.run(spark, folder).collect())
        == expected
    )


@pytest.mark.parametrize("rows", [build_edge_case_corpus(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_preserve_schema(spark, folder, rows, name, stage):
    docs = create_documents_with_metadata(spark, rows)
    result = stage(spark, docs, folder)
    output_ids = collect_row_counts(result, "doc_id")
    input_ids = Counter(row[:1] for row in rows)
    assert output_ids <= input_ids and bool(output_ids) == bool(rows)
    assert (
        output_ids == input_ids
        if name == "bpe_encoding"
        else result.dtypes == docs.dtypes
    )


def test_passage_dedup_updates_n_chars_and_drops_emptied_rows(spark, folder):
    rows = [
        (1, f"é{PASSAGE}é"),
        (2, f" {PASSAGE}\n"),
        (3, None),
        (4, ""),
        (None, "short"),
    ]
    result = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_with_metadata(spark, rows), folder
    )
    expected = [(1, "éé", 2), (3, None, None), (4, "", 0), (None, "short", 5)]
    assert collect_row_counts(result, "doc_id", "text", "n_chars") == Counter(expected)
    assert collect_row_counts(result, "kept_text", "row").keys() == {("extra", "extra")}


def test_passage_dedup_requires_over_50_words_or_at_least_400_bytes(spark, folder):
    def build_words(prefix, n_words):
        return " ".join(f"{prefix}{n:02}" for n in range(n_words))

    def build_long_word(prefix, n_bytes):
        return build_words(prefix, 200).replace(" ", "")[:n_bytes]

    removed = [build_words("a", 51), build_long_word("b", 400)]
    retained = [build_words("c", 50), build_long_word("d", 399)]
    rows, expected = [], []
    for passage in removed + retained:
        for opening, closing in ("()", "[]"):
            rows.append((len(rows), opening + passage + closing))
            expected.append(
                (len(expected), opening + passage * (passage in retained) + closing)
            )
    result = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_with_metadata(spark, rows), folder
    )
    assert collect_row_counts(result, "doc_id", "text") == Counter(expected)
