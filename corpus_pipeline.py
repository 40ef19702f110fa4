"""Pipeline from raw documents to training batches: filter, deduplicate, redact, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.corpus import read_documents, resample_documents
from fleetlake.llm.jaccard import drop_near_duplicates
from fleetlake.llm.pii import fit_to_corpus, redact_pii
from fleetlake.llm.quality import drop_low_quality
from fleetlake.llm.queries import build_standard_batches, build_standard_mix
from fleetlake.sources.parquet import repartition_if_small
from fleetlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, too short, repetitive or symbol-heavy."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped."""
    return redact_pii(docs, fit_to_corpus(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each zero, one or two times.

    A null source is treated as a separate source. Rows with a null id or no words are dropped.
    """
    return resample_documents(docs, build_standard_mix(docs).documents)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into token-budget batches. Null text is one token."""
    return build_standard_batches(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("pii", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result, and return the batch plan."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(
            stage(spark, repartition_if_small(docs, "doc_id"), sf_dir), name
        )
    return docs
