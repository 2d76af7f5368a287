"""Tests for tokenization, sequence packing and token file storage."""

import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.packing import OpenSequences, assemble_sequences, pack_documents
from shoptrail.llm.texts import iter_text_batches
from shoptrail.llm.token_files import (
    StorageLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from shoptrail.llm.tokens import Encoder
from shoptrail.session import default_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_text_batch,
    make_corpus_df,
    to_multiset,
    generate_text,
    read_parquet_rows,
)
from tests.support import get_final_plan


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_batching_never_splits_a_text(monkeypatch):
    monkeypatch.setattr("shoptrail.llm.texts.SLICE_BYTES", 10)
    batches = list(
        iter_text_batches(
            pa.array(["skipped", "abc", None, "x" * 50, "", "défg", "h"])[1:]
        )
    )
    assert [batch.data for batch in batches] == [
        b"abc\xff\xff" + b"x" * 50 + b"\xff",
        b"\xffd\xc3\xa9fg\xffh\xff",
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_across_cache_evictions(
    monkeypatch, name, by_word
):
    monkeypatch.setattr("shoptrail.llm.tokens.REMEMBERED_BYTES", 60_000)
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    rng = random.Random(1)
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.by_word is by_word
    fragments = [
        *"aBzÉßİяЯΣ中😀1 \n\t\x1c ̸́.,!'…<|>)",
        "'s",
        "'LL",
        "word",
        "Word",
        "<|endoftext|>",
        "   ",
    ]
    for _ in range(8):
        texts = [
            None,
            "",
            *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)),
        ]
        ids, offsets = encoder.encode(make_text_batch(texts), 7)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.encode(make_text_batch([None, " "][: 1 + by_word]), 7)[
        0
    ].tolist() == [7] * (1 + by_word)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_tree_matches_linear_scan(capacity):
    sequences, free_space, rng = OpenSequences(capacity), [], random.Random(capacity)
    for length in (rng.randint(1, capacity) for _ in range(600)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = sequences.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


def assert_gapless(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= capacity
    return len(sequences)


def test_packs_sample_corpus_with_near_minimal_padding(spark, sample_corpus, plain_ids):
    plan = queries.packing_plan(spark, sample_corpus).collect()
    encoded = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in read_parquet_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    }
    assert to_multiset(row[:5] for row in plan) == to_multiset(
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(packed(ids[start : start + 2048])),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    )
    assert (
        assert_gapless(plan, 2048)
        <= math.ceil(sum(row.length for row in plan) / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_sharded_packing(odd_docs, plain_ids):
    chunks_df = pack_documents(odd_docs, capacity=100, end_id=9, shard_documents=4)
    expected = [
        (doc_id, packed(ids[start : start + 100]))
        for doc_id, ids in (
            (doc_id, [*plain_ids(text), 9]) for doc_id, text in EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 100)
    ]
    sequences = assemble_sequences(chunks_df).collect()
    assert assert_gapless(chunks_df.collect(), 100) == len(sequences)
    assert to_multiset(expected) == to_multiset(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 100])
    )


def test_duplicate_rows_are_distributed_across_shards(spark, hot_groups):
    docs_df = spark.range(400, numPartitions=8).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    chunks = pack_documents(docs_df, capacity=10, shard_documents=50).collect()
    assert len(chunks) == 400 and len({chunk.sequence_id % 8 for chunk in chunks}) > 3


def test_token_export_matches_reference_tokenizer(spark, sample_corpus, plain_ids):
    doc_ids, texts = zip(
        *sorted(read_parquet_rows(sample_corpus, "documents", "doc_id", "text"))
    )
    encoded = [[*plain_ids(text), 2] for text in texts]
    sizes = list(map(len, encoded))
    expected = zip(
        doc_ids,
        accumulate(sizes, initial=0),
        sizes,
        map(zlib.crc32, map(packed, encoded)),
    )
    assert to_multiset(queries.token_export(spark, sample_corpus)) == to_multiset(
        expected
    )


def test_token_files_round_trip_edge_case_rows_and_reject_overwrite(
    spark, odd_docs, plain_ids, tmp_path
):
    write_token_files(odd_docs, str(tmp_path))
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert to_multiset((row.doc_id, *row.ids) for row in actual) == to_multiset(
        (i, *plain_ids(text), 2) for i, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
        8,
        2**40,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(odd_docs, str(tmp_path))


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_file_layout_supports_selective_reads(spark, plain_ids, tmp_path, encoding):
    rng, output_dir = random.Random(2), str(tmp_path)
    texts = [generate_text(rng, 40) for _ in range(1200)]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_corpus_df(spark, enumerate(texts)),
            output_dir,
            layout=StorageLayout(encoding, 8192, 1024, 4),
        )

    footers = [
        pq.read_metadata(file) for file in (tmp_path / "tokens").glob("*.parquet")
    ]
    ids_column = footers[0].row_group(0).column(5)
    assert 1 < len(footers) < sum(footer.num_row_groups for footer in footers)
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ] in ids_column.encodings
    assert (
        ids_column.has_offset_index
        and footers[0].row_group(0).column(0).has_column_index
    )

    plan = get_final_plan(
        read_token_files(spark, output_dir).filter("doc_id = 700").drop("ids")
    )
    assert "EqualTo(doc_id,700)" in plan and "ids:array" not in plan

    all_ids = [token_id for text in texts for token_id in [*plain_ids(text), 2]]
    for start, stop in [(5, 9), (1000, 90_000), (len(all_ids), len(all_ids) + 9)]:
        parts = sorted(read_token_range(spark, output_dir, start, stop).collect())
        assert [token_id for part in parts for token_id in part.ids] == all_ids[
            start:stop
        ]
        assert all(all_ids[part.start] == part.ids[0] for part in parts)


def test_empty_corpus_returns_no_tokens(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path))
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == pack_documents(no_docs).collect()
        == []
    )
