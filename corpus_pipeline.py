"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus tables. All stages
except the last preserve the input columns. Null text is treated as empty, rows with null or duplicate ids are
processed like any other document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.line_dedup import remove_repeated_lines
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.quality import filter_by_quality
from shoptrail.llm.queries import quality_model
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.tables import read_corpus_table
from shoptrail.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labelled documents in `sf_dir`."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop documents this empties and recompute `n_chars`."""
    deduped = remove_repeated_lines(docs, keep_emptied=False)
    return (
        deduped.withColumn("n_chars", coalesce(length("text"), "n_chars"))
        if "n_chars" in docs.columns
        else deduped
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per chunk, with its token ids and position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
