"""Corpus operators with production settings, each exposed as a function of `(spark, data_dir)`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fleetlake.llm.corpus import read_documents, read_embeddings
from fleetlake.llm.embeddings import cluster_embeddings
from fleetlake.llm.jaccard import cluster_by_jaccard
from fleetlake.llm.licenses import scan_licenses
from fleetlake.llm.mixing import MixPlan, mix_sources
from fleetlake.llm.packing import pack_batches
from fleetlake.llm.pii import find_pii, fit_to_corpus
from fleetlake.llm.pii_rules import RULE_KINDS
from fleetlake.llm.quality import assess_quality
from fleetlake.llm.scoring import score_documents
from fleetlake.llm.substrings import remove_repeated_passages
from fleetlake.llm.token_files import write_token_files
from fleetlake.llm.words import word_count
from fleetlake.operators.joins import null_safe_join
from fleetlake.sources.scratch import create_scratch_folder

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2

_WORDS_SQL = r"""(
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents))"""


def _build_clusters_sql(table: str, id_col: str, cluster_col: str) -> str:
    """Build the tail of a DuckDB query that derives link counts and cluster ids from `links`."""
    return f"""reach(node, lesser) AS (
    SELECT {id_col}, {id_col} FROM {table}
    UNION SELECT target, lesser FROM reach JOIN links ON origin = node WHERE lesser < target)
SELECT node AS {id_col}, (SELECT count(*) FROM links WHERE origin = node) AS n_links,
    min(lesser) AS {cluster_col}, min(lesser) = node AS kept
FROM reach GROUP BY node"""


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Mix sources with cyclic weights 5, 2, 1, targeting 150% of the corpus in up to two epochs."""
    return mix_sources(documents, weights=(5, 2, 1), scale=1.5, max_repeats=2)


def build_standard_batches(documents: DataFrame) -> DataFrame:
    """Pack documents into batches, counting one token per word plus an EOS token."""
    return pack_batches(
        documents.select("doc_id", (word_count("text") + 1).alias("n_tokens"))
    )


def _flatten_findings(documents: DataFrame, findings: Column) -> DataFrame:
    return documents.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality rules."""
    return _flatten_findings(read_documents(spark, data_dir), assess_quality("text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document and score their permissiveness."""
    return _flatten_findings(read_documents(spark, data_dir), scan_licenses("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples per document, with its source's target."""
    mix = build_standard_mix(read_documents(spark, data_dir))
    doc_sources = mix.documents.withColumn("source", explode("sources"))
    repeats = size(
        F.filter("drawn_for", lambda source: source.eqNullSafe(col("source")))
    )
    return null_safe_join(doc_sources, mix.sources, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (repeats * col("size")).alias("taken"),
        "source",
        repeats.alias("repeats"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token-budget batches, using length buckets that minimize padding."""
    return build_standard_batches(read_documents(spark, data_dir))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.9 and mark each cluster's first as kept."""
    return cluster_embeddings(read_embeddings(spark, data_dir))


EMBEDDING_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
        AND len(list_filter(v, lambda x: x <> 0)) > 0),
links(origin, target) AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id FROM vectors AS a JOIN vectors AS b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9),
{_build_clusters_sql("embeddings", "vec_id", "component_id")}
"""


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by 5-word shingle Jaccard >= 0.8 and mark each cluster's first as kept."""
    return cluster_by_jaccard(read_documents(spark, data_dir))


NGRAM_JACCARD_JOIN_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle FROM {_WORDS_SQL}
        WINDOW next_five AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER next_five = 5)),
links(origin, target) AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id FROM shingles AS a JOIN shingles AS b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
{_build_clusters_sql("documents", "doc_id", "class_id")}
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence and return a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    # Skip single spaces, which make up nearly all whitespace and need no normalization.
    single_spaced = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = f"""
WITH windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM {_WORDS_SQL}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on a 90% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_documents(spark, data_dir), held_out)


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids and read back each one's offset, length and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = create_scratch_folder(spark, "tokens")
    reader = write_token_files(
        read_documents(spark, data_dir), folder.path, tokenizer_path, END_ID
    )
    folder.remove_at_exit()
    return reader.checksums()


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans and count the rule-based matches by kind."""
    documents = read_documents(spark, data_dir)
    pii_df = documents.select(
        "doc_id", find_pii("text", fit_to_corpus(documents)).alias("spans")
    )
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
