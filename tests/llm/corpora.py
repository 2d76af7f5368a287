"""Synthetic test documents and helpers for comparing results."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.llm.texts import Texts

CORPUS_SCHEMA = "doc_id long, text string"

CLASHING_COLUMNS = (
    *(
        "document",
        "Runs",
        "lines",
        "line",
        "at",
        "fingerprint",
        "first",
        "label",
        "score",
        "overlap",
        "spans",
    ),
    *(
        "digest",
        "more",
        "shard",
        "ids",
        "piece",
        "length",
        "offset",
        "secrets",
        "notices",
        "with.dot",
        "with space",
    ),
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text from a synthetic vocabulary small enough that some words repeat."""
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "né", "su", "tra", "Vo"], k=3))
        for _ in range(num_words)
    )


_RNG = random.Random(0)
_DUPLICATED_TEXT = f"{generate_text(_RNG, 30)}.\n{generate_text(_RNG, 20)}!"

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "one"),
    (
        5,
        "Ünïcode 中文 😀 İstanbul ΣΑΣ é  　\x1c\x85 it's <|endoftext|> <|ENDOFTEXT|> \x00 3.14….",
    ),
    (6, _DUPLICATED_TEXT),
    (6, _DUPLICATED_TEXT),
    (7, _DUPLICATED_TEXT),
    (8, generate_text(_RNG, 12)),
    (8, generate_text(_RNG, 12)),
    (None, generate_text(_RNG, 15)),
    (None, None),
    (-9, "x" * 30_000),
    (2**40, generate_text(_RNG, 60_000)),
]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def assert_preserves_columns(result_df: DataFrame, rows: Sequence) -> None:
    assert result_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert {tuple(row[2:]) for row in rows} == {CLASHING_COLUMNS}


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = CORPUS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows via Arrow, so that scanning it needs no Python workers."""
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def make_text_batch(texts: Iterable[str | None]) -> Texts:
    return Texts(pa.array(list(texts), pa.string()))


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
