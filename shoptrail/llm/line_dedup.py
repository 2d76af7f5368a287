"""Deduplicate runs of lines, such as boilerplate and quoted passages, across a whole corpus.

Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank lines are
ignored, so they neither break a run nor count towards it. Documents are ordered by id, nulls last. A run of lines is a
*duplicate* if the same run also starts at an earlier line, in the same or another document. The first occurrence of
every line is therefore kept. Rows with the same id and text count as one document and get the same result.

A word or two, such as a one-word answer, can repeat by coincidence. Such a run is kept unless it has many characters
or contains a line that appears in many documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
)

from shoptrail.llm.suffix_array import BLOCK_SUFFIXES, longest_repeats
from shoptrail.llm.tables import document_key, unique_column_name
from shoptrail.workspace import materialize_as_parquet

# Meeting any one threshold rules out coincidence: a run's words, its characters, or documents sharing one of its lines.
MIN_DUPLICATE_WORDS = 3
MIN_DUPLICATE_CHARS = 50
COMMON_LINE_DOCUMENTS = 20

_TRIM_CHARS = r"' \t\r'"
_WORD_SEPARATOR = r"'[ \t\r]+'"
_MEASURES = ("chars", "words", "common")


def _duplicate_condition(total_template: str, min_chars: int) -> str:
    """Return the SQL predicate for removing a repeated run. `total_template` gives the run's total of measure {0}."""
    chars, words, common = map(total_template.format, _MEASURES)
    return f"{chars} >= {min_chars} AND ({words} >= {MIN_DUPLICATE_WORDS} OR {chars} >= {MIN_DUPLICATE_CHARS} OR {common} > 0)"


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with one `symbol` id per distinct 128-bit line hash.

    `words` is capped at `MIN_DUPLICATE_WORDS`. `common` is 1 if the line appears in many documents, otherwise 0.
    """
    line_stats = f"""transform(transform(split(text, '\\n'), line -> btrim(line, {_TRIM_CHARS})), (line, number) -> struct(
        number AS line, length(line) AS chars, size(split(line, {_WORD_SEPARATOR}, {MIN_DUPLICATE_WORDS})) AS words,
        xxhash64(line) AS hash, xxhash64(1, line) AS second_hash))"""
    non_blank = expr(
        f"posexplode(filter({line_stats}, line -> line.chars > 0)) AS (ordinal, about)"
    )
    lines = materialize_as_parquet(
        docs.select(document_key().alias("document"), "text").select(
            "document", non_blank
        )
    )
    lines = lines.select("document.*", "ordinal", "about.*")

    hash_cols = ["hash", "second_hash"]
    is_common = expr(
        f"int(count(DISTINCT struct(doc_id, text_hash)) >= {COMMON_LINE_DOCUMENTS}) AS common"
    )
    counts = lines.groupBy(*hash_cols).agg(expr("count(*) AS count"), is_common)
    repeated = counts.filter("count > 1").sortWithinPartitions(*hash_cols)
    symbols = materialize_as_parquet(
        repeated.select(
            *hash_cols, "common", monotonically_increasing_id().alias("symbol")
        )
    )
    return lines.join(symbols, hash_cols).drop(*hash_cols).distinct()


def _build_line_sequences(docs: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Build the suffix array input from consecutive repeated lines. A duplicate run cannot span a unique line."""
    doc_order = [asc_nulls_last("doc_id"), asc("text_hash")]
    sequence_key = "ordinal - row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY ordinal) AS stretch"
    window = "PARTITION BY doc_id, text_hash, stretch"
    lines_with_totals = (
        _find_repeated_lines(docs)
        .repartitionByRange(*doc_order)
        .selectExpr("*", sequence_key)
        .selectExpr(
            "*",
            f"count(*) OVER ({window}) AS size",
            *[f"sum({name}) OVER ({window}) AS all_{name}" for name in _MEASURES],
            f"count(*) OVER ({window} ORDER BY ordinal DESC) AS remaining",
            *[
                f"sum({name}) OVER ({window} ORDER BY ordinal DESC) AS remaining_{name}"
                for name in _MEASURES
            ],
        )
    )
    candidates = lines_with_totals.filter(f"size >= {min_lines}").filter(
        _duplicate_condition("all_{0}", min_chars)
    )
    indexed = candidates.sortWithinPartitions(*doc_order, "ordinal").withColumn(
        "at", monotonically_increasing_id()
    )
    return materialize_as_parquet(
        indexed.drop("ordinal", "stretch", *[f"all_{name}" for name in _MEASURES])
    )


def find_duplicate_runs(
    docs: DataFrame,
    min_chars: int = 0,
    min_lines: int = 1,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Find the maximal duplicate runs with at least `min_lines` lines and `min_chars` characters.

    Returns the `document` key and the zero-based `first_line` and `last_line`. Runs may overlap. Runs of a word or
    two that may have repeated by coincidence are excluded.
    """
    lines = _build_line_sequences(docs, min_chars, min_lines)
    repeats = longest_repeats(lines, block_suffixes).filter(
        f"repeat >= {max(min_lines, 1)}"
    )
    runs = repeats.groupBy(expr("at + repeat - 1 AS last")).agg(expr("min(at) AS at"))
    trailing_totals = [
        f"remaining_{name} - {name} AS {name}_after" for name in _MEASURES
    ]
    end_lines = lines.selectExpr("at AS last", "line AS last_line", *trailing_totals)
    return (
        runs.join(end_lines, "last")
        .join(lines, "at")
        .filter(_duplicate_condition("remaining_{0} - {0}_after", min_chars))
        .selectExpr(
            "struct(doc_id, text_hash) AS document", "line AS first_line", "last_line"
        )
    )


def _remove_duplicate_runs(
    docs: DataFrame, min_chars: int, min_lines: int
) -> tuple[DataFrame, str]:
    """Deduplicate `text` and add a column of sorted removed runs (or null). Return the DataFrame and column name."""
    key_col, runs_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "runs", "lines")
    )
    doc_runs = find_duplicate_runs(docs, min_chars, min_lines).groupBy(
        col("document").alias(key_col)
    )
    doc_runs = materialize_as_parquet(
        doc_runs.agg(
            expr(
                f"sort_array(collect_list(struct(first_line, last_line))) AS {runs_col}"
            )
        )
    )
    gaps = f"""zip_with(array_prepend({runs_col}.last_line, -1), array_append({runs_col}.first_line, size({lines_col})),
        (after, before) -> slice({lines_col}, after + 2, greatest(before - after - 1, 0)))"""
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .join(doc_runs, key_col, "left")
        .withColumn(
            lines_col, expr(f"if({runs_col} IS NULL, NULL, split(text, '\\n'))")
        )
        .withColumn(
            "text",
            expr(f"if({runs_col} IS NULL, text, array_join(flatten({gaps}), '\\n'))"),
        )
    )
    return deduplicated.drop(key_col, lines_col), runs_col


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 0, min_lines: int = 1, keep_emptied: bool = True
) -> DataFrame:
    """Remove the runs found by `find_duplicate_runs` from `text`, including any blank lines inside them.

    Null, empty and duplicate-free texts are unchanged. A document left with no non-blank lines is kept unless
    `keep_emptied` is False.
    """
    deduplicated, runs_col = _remove_duplicate_runs(docs, min_chars, min_lines)
    if not keep_emptied:
        deduplicated = deduplicated.filter(
            f"{runs_col} IS NULL OR btrim(text, {_TRIM_CHARS} || '\\n') != ''"
        )
    return deduplicated.drop(runs_col)


def report_repeated_lines(
    docs: DataFrame, min_chars: int = 0, min_lines: int = 1
) -> DataFrame:
    """Return each row's `doc_id`, its `text` as deduplicated by `remove_repeated_lines`, and the removed `runs`."""
    deduplicated, runs_col = _remove_duplicate_runs(
        docs.select("doc_id", "text"), min_chars, min_lines
    )
    return deduplicated.selectExpr(
        "doc_id", "text", f"coalesce({runs_col}, array()) AS runs"
    )
