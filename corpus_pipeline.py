"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the corpus directory. Every stage
except the last preserves the input schema and keeps `n_chars` up to date. All stages process texts
of any length without truncation, ignore extra columns regardless of name, and return no rows for
empty input. Where order matters, rows are sorted by id (nulls last), then by a hash of the text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.line_dedup import remove_similar_lines
from marketlake.llm.packing import pack_sequences
from marketlake.llm.quality import score_quality
from marketlake.llm.queries import (
    QUALITY_THRESHOLD,
    SEPARATOR_ID,
    quality_network,
    read_table,
)
from marketlake.llm.simhash import drop_near_duplicates
from marketlake.llm.suffix_dedup import remove_repeated_strings
from marketlake.session import build_session, make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a quality classifier trained on the corpus labels.

    Rows are scored independently, so duplicates get the same result. Null text is scored as empty.
    """
    scored_df = score_quality(_to_operator_input(docs), quality_network(spark, sf_dir))
    return _restore_columns(scored_df.where(F.col("score") >= QUALITY_THRESHOLD), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank.

    Texts that were already null or blank are kept. Rows with the same id and text are treated as
    one document and all get the same result.
    """
    return _restore_and_update_n_chars(
        remove_similar_lines(_to_operator_input(docs)), "n_removed_lines", docs
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 4.

    Duplicate rows collapse into one, as do all null and blank texts, which share a fingerprint.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def dedup_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes, and drop documents left blank.

    Null, empty and short texts are kept. Longer duplicate rows match each other, so all copies
    are dropped.
    """
    return _restore_and_update_n_chars(
        remove_repeated_strings(_to_operator_input(docs), 200), "n_removed", docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with token ids and their checksum.

    Every row is packed, including duplicates. A null or empty text yields only the separator.
    """
    return pack_sequences(docs, SEPARATOR_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the other columns in a struct so operators can't replace them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_columns(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = (
        F.col(n) if n == "text" else F.col("others")[n].alias(n)
        for n in original_df.columns
    )
    return nested_df.select(*columns)


def _restore_and_update_n_chars(
    cleaned_df: DataFrame, removed_col: str, original_df: DataFrame
) -> DataFrame:
    docs = _restore_columns(
        cleaned_df.where((F.col(removed_col) == 0) | F.col("text").rlike(r"\S")),
        original_df,
    )
    if "n_chars" not in original_df.columns:
        return docs
    length = F.length("text").cast(original_df.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences' pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
