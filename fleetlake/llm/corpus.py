"""Readers for the corpus tables and handling of duplicate document ids."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    row_number,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
)

from fleetlake.llm.chunks import sanitize_text
from fleetlake.sources.parquet import repartition_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and sanitized `text`, with null text as an empty string."""
    return documents_df.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of the text, used to detect exact duplicates."""
    return unhex(sha2(text, 256))


def resample_documents(documents_df: DataFrame, repeats_df: DataFrame) -> DataFrame:
    """Replicate each document, with all columns, by its count in `repeats_df` (`doc_id`, `repeats`).

    Documents with a null id or no match in `repeats_df` are dropped. Rows that share an id are
    deduplicated first, keeping the one with the smallest text digest.
    """
    row = col("row")
    sampled_df = repeats_df.where(col("repeats") > 0).select("doc_id", "repeats")
    tiebreaker = to_json(row.withField("text", row["text"].isNull()))
    window = Window.partitionBy("doc_id").orderBy(
        text_digest(sanitize_text(row["text"])), tiebreaker
    )
    return (
        documents_df.select("doc_id", struct("*").alias("row"))
        .join(sampled_df, "doc_id")
        .withColumn("place", row_number().over(window))
        .where(col("place") == 1)
        .select("row", explode(sequence(lit(1), "repeats")))
        .select("row.*")
    )
