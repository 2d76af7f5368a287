"""Replace or remove character spans in documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when

from shoptrail.llm.tables import unique_column_name
from shoptrail.llm.workers import prepare_workers


def _replace_text_spans(
    text: str, spans: list[tuple[int, int]], replacement: str
) -> str:
    segments, position = [], 0
    for start, end in sorted(spans):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return replacement.join([*segments, text[position:]])


def replace_spans(
    docs: DataFrame, spans: Column, replacement: str, start: str = "start"
) -> DataFrame:
    """Replace `spans` in `text` with `replacement`. Each span is a struct with the field named by `start` and "end".

    Spans may be unsorted; adjacent and overlapping spans are merged. Only texts with spans are sent to Python.
    """

    def replace_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        replaced = [
            (
                _replace_text_spans(
                    text,
                    [(span[start], span["end"]) for span in row_spans],
                    replacement,
                )
                if row_spans
                else None
            )
            for text, row_spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]
        return pa.array(replaced, pa.string())

    prepare_workers(docs.sparkSession)
    spans_col = unique_column_name(docs, "spans")
    replaced = arrow_udf(replace_batch, "string")(
        when(size(spans_col) > 0, col("text")), col(spans_col)
    )
    return (
        docs.withColumn(spans_col, spans)
        .withColumn("text", coalesce(replaced, "text"))
        .drop(spans_col)
    )
