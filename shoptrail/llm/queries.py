"""Queries that run each operator on its full input table with production parameters.

`source` is a folder containing `documents`, `labels`, `benchmark` and `embeddings` as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.licences import find_licences, train_licence_model
from shoptrail.llm.line_dedup import report_repeated_lines
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.quality import QUALITY_THRESHOLD, train_quality
from shoptrail.llm.secret_scan import BASE_RULES, find_secrets
from shoptrail.llm.simhash import near_duplicate_groups
from shoptrail.llm.tables import read_corpus_table
from shoptrail.llm.token_files import ids_crc32, read_token_files, write_token_files
from shoptrail.llm.top_k import exact_top_k, quantise_vectors
from shoptrail.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from shoptrail.llm.training import Scorer, score_documents
from shoptrail.workspace import resolve_output_folder

# Maps each label to (number of folds that ids are hashed into, fold held out from training).
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def _is_held_out(label: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )


def _read_training_labels(spark: SparkSession, source: str, label: str) -> DataFrame:
    return (
        read_corpus_table(spark, source, "labels")
        .filter(~_is_held_out(label))
        .selectExpr("doc_id", f"{label} AS label")
    )


def _predict_labels(
    docs: DataFrame, model: Scorer, label: str, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", _is_held_out(label), "score", predicted
    )


def quality_model(spark: SparkSession, source: str) -> Scorer:
    """Train the quality classifier on the source's labelled documents, excluding the held-out fold."""
    return train_quality(
        read_corpus_table(spark, source, "documents"),
        _read_training_labels(spark, source, "quality"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality. Use the `held_out` rows to evaluate accuracy."""
    docs = read_corpus_table(spark, source, "documents")
    return _predict_labels(
        docs, quality_model(spark, source), "quality", QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity. Use the `held_out` rows to evaluate accuracy."""
    docs = read_corpus_table(spark, source, "documents")
    return _predict_labels(
        docs,
        train_toxicity(docs, _read_training_labels(spark, source, "toxic")),
        "toxic",
        TOXICITY_THRESHOLD,
    )


def licence_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the licence families and notices detected in each document."""
    docs = read_corpus_table(spark, source, "documents")
    return find_licences(docs, train_licence_model(docs)).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(sort_array(array_distinct(notices.family)), ',') AS families",
        "notices",
    )


def line_dedup_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text after line deduplication, and the runs that were removed."""
    report = report_repeated_lines(read_corpus_table(spark, source, "documents"))
    return report.selectExpr("doc_id", "text", "bigint(size(runs)) AS n_runs", "runs")


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = near_duplicate_groups(read_corpus_table(spark, source, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's sequence and offset."""
    packed = pack_documents(
        read_corpus_table(spark, source, "documents"), tokenizer_file, keep_ids=False
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those matches, and the spans of all secrets."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    return find_secrets(read_corpus_table(spark, source, "documents")).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(secrets, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ],
        f"sha2({format_spans(f'filter(secrets, found -> found.kind IN {tuple(base_kinds)})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Search all embeddings for the top `k` by inner product, for each id divisible by `query_step`."""
    vectors = quantise_vectors(read_corpus_table(spark, source, "embeddings"))
    return exact_top_k(vectors.filter(f"vec_id % {query_step} = 0"), vectors, k)


def token_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's position and checksum."""
    folder = resolve_output_folder(spark, output)
    write_token_files(
        read_corpus_table(spark, source, "documents"), folder, tokenizer_file
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_crc32(spark).alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


QUERIES = (
    quality_scores,
    toxicity_scores,
    licence_report,
    secret_report,
    line_dedup_report,
    simhash_groups,
    benchmark_overlap,
    nearest_embeddings,
    token_export,
    packing_plan,
)
