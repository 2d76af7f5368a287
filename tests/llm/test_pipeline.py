"""End-to-end pipeline tests on synthetic documents designed so that each filtering stage removes something."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.workspace import materialize_as_parquet
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text

JUNK, COPY, QUOTER, RESPELLED, LEAKY = range(200, 205)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    clean_texts = {
        doc_id: f"{generate_text(rng, 55)}\n{generate_text(rng, 30)}"
        for doc_id in range(100, 130)
    }
    spam_texts = {
        doc_id: "BUY!!! " * (doc_id - 100) for doc_id in (*range(130, 140), JUNK)
    }
    return (
        clean_texts
        | spam_texts
        | {
            COPY: clean_texts[100],
            QUOTER: f"{clean_texts[101].splitlines()[0]}\n{generate_text(rng, 40)}",
            RESPELLED: clean_texts[102].replace("\n", " "),
            LEAKY: f"{generate_text(rng, 60)} what is the answer {generate_text(rng, 20)}",
        }
    )


def write_corpus(folder, rows):
    doc_ids, texts = ([row[field] for row in rows] for field in (0, 1))
    documents = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    documents |= {
        name: pa.nulls(len(rows), pa.int64()) for name in ("n_chars", *CLASHING_COLUMNS)
    }
    tables = {
        "documents": documents,
        "labels": {"doc_id": range(100, 141), "quality": [1] * 30 + [0] * 10 + [None]},
        "benchmark": {"item_id": [1], "text": ["What is the answer?"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(
    spark, tmp_path, texts, plain_ids
):
    source = write_corpus(tmp_path, [*texts.items(), *EDGE_CASE_ROWS])
    docs, remaining_ids, removed_per_stage = (
        spark.read.parquet(f"{source}/documents.parquet"),
        set(texts),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize_as_parquet(
            stage(spark, docs, source)
        )
        assert docs.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect() if row.doc_id in texts}
        removed_per_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert removed_per_stage == [{*range(130, 140), JUNK}, {COPY}, {RESPELLED}, {LEAKY}]

    expected = {doc_id: texts[doc_id] for doc_id in range(100, 130)} | {
        QUOTER: texts[QUOTER].splitlines()[1]
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    token_chunks = corpus_pipeline.STAGES[-1][1](spark, docs, source).collect()
    token_ids = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in token_chunks
        if row.doc_id in texts
    }
    assert token_ids == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in expected.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
