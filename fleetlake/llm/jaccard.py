"""Jaccard similarity self-join on word n-grams, with Bayesian candidate pruning.

MinHash LSH banding generates candidate pairs. Their signatures are compared incrementally, and a
pair is pruned once it is very unlikely to meet the threshold. Remaining pairs are verified by exact
Jaccard similarity (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", VLDB 2012).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    substring,
    when,
    xxhash64,
)

from fleetlake.llm.arrays import (
    hash_ranges,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sum_lists,
    to_struct_array,
)
from fleetlake.llm.binomial import binomial_quantile
from fleetlake.llm.chunks import apply_text_udf, get_text_buffers
from fleetlake.llm.copies import (
    assign_duplicate_clusters,
    deduplicate_by_digest,
    deduplicate_by_id,
)
from fleetlake.llm.corpus import select_id_and_text, resample_documents, text_digest
from fleetlake.llm.tiles import (
    Tile,
    partition_into_tiles,
    consolidate_buckets,
    link_in_tiles,
)
from fleetlake.llm.words import TokenizedTexts
from fleetlake.sources.scratch import materialize

# Approximate maximum number of shingles and texts in each of the two blocks a task compares.
BLOCK_SHINGLES, BLOCK_TEXTS = 2**19, 512

_MINHASH_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and settings for candidate generation and pruning.

    Given enough bands, LSH misses a pair exactly at the threshold with probability below
    `tolerance`. Pruning has a similar false negative rate. Both drop sharply above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 50
    band_hashes: int = 5
    hashes_per_step: int = 50
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerance < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "the threshold, tolerance or shingle length is out of range"
            )

    @property
    def n_hashes(self) -> int:
        """Number of MinHash values per text."""
        return self.bands * self.band_hashes

    @property
    def min_bands(self) -> int:
        """Minimum number of bands a candidate pair must share (three with the defaults).

        Texts with only a passage in common occasionally share one band but rarely several, so
        requiring several prevents them from forming large candidate groups.
        """
        band_match_prob = self.threshold**self.band_hashes
        return max(1, binomial_quantile(self.bands, band_match_prob, self.tolerance))

    def pruning_steps(self) -> list[tuple[int, int]]:
        """Return (hashes compared, minimum matches required) for each pruning step.

        Under a uniform prior, `m` matches out of `n` give the posterior Beta(m + 1, n - m + 1), so
        P(similarity >= threshold) = P(Binomial(n + 1, threshold) <= m).
        """
        stops = [
            *range(self.hashes_per_step, self.n_hashes, self.hashes_per_step),
            self.n_hashes,
        ]
        return [
            (n, binomial_quantile(n + 1, self.threshold, self.tolerance)) for n in stops
        ]


def cluster_by_jaccard(
    documents_df: DataFrame,
    search: JaccardConfig = JaccardConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) whose shingle sets meet the Jaccard `threshold`.

    Returns one row per document: `doc_id`, `n_links` (number of direct matches), `class_id`
    (minimum id in the connected component) and `kept` (whether the document has that id). Exact
    duplicates are compared once, bucket sizes are not capped, and only texts that share bands are
    compared.

    A text shorter than one shingle is treated as a single shingle. Null and empty texts never
    match, and long texts are not truncated. Rows are deduplicated by id, keeping the text with the
    smallest digest. Null ids are dropped, other columns are ignored, and empty input returns an
    empty result.
    """
    texts_df = (
        select_id_and_text(documents_df)
        .toDF("id", "text")
        .withColumn("digest", text_digest("text"))
    )
    sketch = apply_text_udf(
        partial(_compute_minhash, search=search),
        "text",
        "shingles long, signature binary",
    )
    raw_sketches_df = texts_df.select("id", "digest", sketch.alias("sketch")).select(
        "id",
        when(col("sketch.shingles") > 0, col("digest")).alias("digest"),
        "sketch.*",
    )
    sketches_df = materialize(deduplicate_by_id(raw_sketches_df), "sketches")
    unique_df = deduplicate_by_digest(sketches_df)

    buckets_df = _assign_lsh_buckets(unique_df, search, BLOCK_SHINGLES // block_texts)
    members_df = consolidate_buckets(buckets_df, search.min_bands)
    candidates_df = unique_df.join(members_df, "node", "semi")
    contents_df = texts_df.withColumnRenamed("id", "node").join(
        candidates_df, ["node", "digest"]
    )
    contents_df = contents_df.select(
        "node", "copies", "signature", "text"
    ).dropDuplicates(["node"])
    tiles_df = partition_into_tiles(members_df, BLOCK_SHINGLES).join(
        contents_df, "node"
    )
    compare = partial(_find_similar_pairs, search=search, steps=search.pruning_steps())
    clusters_df = assign_duplicate_clusters(
        sketches_df, unique_df, link_in_tiles(tiles_df, compare)
    )
    return clusters_df.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    documents_df: DataFrame, search: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_by_jaccard` cluster, with all columns."""
    representatives_df = cluster_by_jaccard(documents_df, search).where("kept")
    return resample_documents(
        documents_df, representatives_df.withColumn("repeats", lit(1))
    )


def _assign_lsh_buckets(
    sketches_df: DataFrame, search: JaccardConfig, min_weight: int
) -> DataFrame:
    band_bytes = search.band_hashes * _MINHASH_DTYPE.itemsize
    buckets = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(search.bands)
    ]
    weight = greatest("shingles", lit(min_weight)).alias("weight")
    return sketches_df.select("node", weight, explode(array(*buckets)).alias("bucket"))


def _shingle_ranges(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero((words.remaining >= shingle_size) | (words.position == 0))
    return starts, starts + np.minimum(words.remaining[starts], shingle_size)


def _compute_minhash(texts: pa.Array, search: JaccardConfig) -> pa.StructArray:
    """Return each text's shingle count and MinHash signature, keeping 16 bits per hash."""
    words = TokenizedTexts(texts)
    starts, ends = _shingle_ranges(words, search.shingle_words)
    text_offsets = np.searchsorted(starts, words.offsets)
    nonempty = np.flatnonzero(np.diff(text_offsets))
    nonempty_offsets = text_offsets[nonempty]

    # Multiplying by an odd number permutes the odd 32-bit numbers.
    hashes = (hash_ranges(words.hashes(), starts, ends) >> np.uint64(32)).astype(
        np.uint32
    ) | 1
    factors = (
        splitmix64(np.arange(search.n_hashes) + (search.seed << 32)).astype(np.uint32)
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(hashes * factor, nonempty_offsets) for factor in factors
    ]
    signatures = np.zeros((len(texts), search.n_hashes), _MINHASH_DTYPE)
    signatures[nonempty] = np.transpose(min_hashes) >> 1
    packed = pa.array([signature.tobytes() for signature in signatures], pa.binary())
    return to_struct_array(shingles=np.diff(text_offsets), signature=packed)


def _find_similar_pairs(
    tile: Tile, search: JaccardConfig, steps: list[tuple[int, int]]
) -> np.ndarray:
    packed, _ = get_text_buffers(tile.members["signature"])
    signatures = packed.view(_MINHASH_DTYPE).reshape(-1, search.n_hashes)
    bands = _factorize_rows(signatures.reshape(-1, search.band_hashes)).reshape(
        -1, search.bands
    )
    shared_bands = (bands[tile.rows, None] == bands[tile.columns]).sum(axis=2)
    row, column = np.nonzero(tile.open & (shared_bands >= search.min_bands))

    matches = np.zeros(len(row), np.int64)
    n_compared = 0
    for stop, min_matches in steps:
        hashes = signatures[:, n_compared:stop]
        n_compared = stop
        matches += (hashes[tile.rows[row]] == hashes[tile.columns[column]]).sum(axis=1)
        is_candidate = matches >= min_matches
        row = row[is_candidate]
        column = column[is_candidate]
        matches = matches[is_candidate]

    is_similar = np.zeros_like(tile.open)
    if len(row):
        words = TokenizedTexts(tile.members["text"])
        similarity = _exact_jaccard(
            words, search.shingle_words, tile.rows[row], tile.columns[column]
        )
        is_similar[row, column] = similarity >= search.threshold
    return is_similar


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode matrix rows, so two rows share a code if and only if they are equal."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def _exact_jaccard(
    words: TokenizedTexts, shingle_size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair of texts `left[i]` and `right[i]`.

    Compares words rather than hashes. `left` must be sorted.
    """
    starts, ends = _shingle_ranges(words, shingle_size)
    codes = np.append(words.codes(), np.int32(-1))
    shingle_codes = [
        codes[np.where(starts + k < ends, starts + k, -1)] for k in range(shingle_size)
    ]
    text_shingle_keys = np.sort(
        words.owner[starts] << 32 | _factorize_rows(np.stack(shingle_codes, axis=1))
    )
    text_shingle_keys = text_shingle_keys[np.diff(text_shingle_keys, prepend=-1) != 0]
    shingles = text_shingle_keys & 0xFFFFFFFF
    sizes = np.bincount(text_shingle_keys >> 32)
    offsets = lengths_to_offsets(sizes)

    intersection = np.zeros(len(left), np.int64)
    text_by_shingle = np.full(len(starts), -1, np.int32)
    texts, pair_offsets, n_pairs = np.unique(
        left, return_index=True, return_counts=True
    )
    for text, start, end in zip(texts, pair_offsets, pair_offsets + n_pairs):
        text_by_shingle[shingles[offsets[text] : offsets[text + 1]]] = text
        candidates = right[start:end]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        intersection[start:end] = sum_lists(
            text_by_shingle[candidate_shingles] == text,
            lengths_to_offsets(sizes[candidates]),
        )
    return intersection / (sizes[left] + sizes[right] - intersection)
