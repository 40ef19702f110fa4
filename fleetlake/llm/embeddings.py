"""Near-duplicate vector detection with random-projection LSH and exact cosine verification.

Two vectors lie on the same side of a random hyperplane with probability 1 - angle / pi (Charikar,
"Similarity estimation techniques from rounding algorithms", STOC 2002). Only sign bits are shuffled
to the buckets of the many hash tables. Full vectors are sent for comparison only for candidates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from fleetlake.llm.arrays import to_list_array, to_struct_array
from fleetlake.llm.binomial import binomial_quantile
from fleetlake.llm.chunks import get_text_buffers
from fleetlake.llm.copies import (
    assign_duplicate_clusters,
    deduplicate_by_digest,
    deduplicate_by_id,
)
from fleetlake.llm.corpus import text_digest
from fleetlake.llm.tiles import (
    Tile,
    partition_into_tiles,
    consolidate_buckets,
    link_in_tiles,
)
from fleetlake.operators.joins import union_by_name
from fleetlake.sources.scratch import materialize, temporary_tables

# Hash keys get enough bits to reach this bucket size, assuming uniformly distributed vectors.
BUCKET_VECTORS, MIN_TABLE_BITS = 256, 4

# Approximate maximum number of vectors in each of the two blocks a task compares.
BLOCK_VECTORS = 1024

# Additional sign bits used to prefilter pairs within a bucket.
SKETCH_BITS = 256

# Billions of vectors need hundreds of hash tables. Limiting the tables searched per pass keeps
# peak shuffle storage below one kilobyte per vector.
TABLES_PER_PASS = 16


@dataclass(frozen=True)
class SignTables:
    """LSH parameters: `count` tables of `bits` hyperplanes and the minimum matching sketch bits."""

    count: int
    bits: int
    min_agreeing: int
    seed: int

    @classmethod
    def plan(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "SignTables":
        """Size the tables to find a pair at `threshold` with probability `recall` at any scale."""
        collision_prob = 1 - math.acos(threshold) / math.pi
        bits = max(MIN_TABLE_BITS, (n_vectors // BUCKET_VECTORS).bit_length())
        sketch_miss_rate = (1 - recall) / 100
        lsh_miss_rate = 1 - recall - sketch_miss_rate
        n_tables = math.ceil(
            math.log(lsh_miss_rate) / math.log1p(-(collision_prob**bits))
        )
        return cls(
            n_tables,
            bits,
            binomial_quantile(SKETCH_BITS, collision_prob, sketch_miss_rate),
            seed,
        )

    def passes(self) -> list[range]:
        """Return the ids of the hash tables to search in each pass."""
        n_passes = math.ceil(self.count / TABLES_PER_PASS)
        return [range(start, self.count, n_passes) for start in range(n_passes)]

    def planes(self, dim: int, table_ids: range) -> np.ndarray:
        """Return one column per hyperplane: the sketch's first, then those of the given tables."""
        widths = {0: SKETCH_BITS} | {table_id + 1: self.bits for table_id in table_ids}
        return np.hstack(
            [
                np.random.default_rng([self.seed, stream]).standard_normal((dim, width))
                for stream, width in widths.items()
            ]
        )


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (number of direct matches), `component_id`
    (minimum id in the connected component) and `kept` (whether the vector has that id). Similarity
    is computed in double precision, and pairs below the threshold never match. Pairs at the
    threshold are found with probability `recall`, and closer pairs with higher probability. Exact
    duplicates are compared once, and bucket sizes are not capped.

    Null, empty and zero vectors, and those with a null or non-finite element, never match. Vectors
    of different dimensions never match each other. Rows are deduplicated by id, keeping the
    smallest digest. Null ids are dropped, other columns are ignored, and empty input returns an
    empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vector = col("embedding")
    digest = when(_is_finite_nonzero(vector), text_digest(vector.cast("string"))).alias(
        "digest"
    )
    input_df = embeddings_df.select(
        col("vec_id").cast("long").alias("id"), digest, vector
    )
    digests_df = materialize(deduplicate_by_id(input_df.drop("embedding")), "digests")
    unique_df = deduplicate_by_digest(digests_df)
    join_keys = ["node", "digest"]
    vectors_df = (
        input_df.withColumnRenamed("id", "node")
        .join(unique_df, join_keys)
        .dropDuplicates(join_keys)
    )
    vectors_df = materialize(vectors_df.drop("digest"), "vectors")

    tables = SignTables.plan(unique_df.count(), threshold, recall, seed)
    candidate_dfs = [
        _find_lsh_candidates(vectors_df, tables, table_ids, block_vectors)
        for table_ids in tables.passes()
    ]
    members_df = consolidate_buckets(union_by_name(candidate_dfs).distinct())
    tiles_df = partition_into_tiles(members_df, block_vectors).join(vectors_df, "node")
    links_df = link_in_tiles(
        tiles_df, partial(_meets_cosine_threshold, threshold=threshold)
    )
    return assign_duplicate_clusters(digests_df, unique_df, links_df).toDF(
        "vec_id", "n_links", "component_id", "kept"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _find_lsh_candidates(
    vectors_df: DataFrame, tables: SignTables, table_ids: range, block_vectors: int
) -> DataFrame:
    """Return candidate groups (`node`, `weight`, `bucket`) from the given hash tables.

    A group's vectors share an LSH bucket and are connected by matching sketches. The staged
    signatures are deleted afterwards.
    """

    def compute_batch_signatures(vectors: pa.Array) -> pa.Array:
        return _compute_signatures(vectors, tables, table_ids)

    signatures = arrow_udf(compute_batch_signatures, "keys array<long>, sketch binary")(
        "embedding"
    ).alias("signs")
    signatures_df = vectors_df.select(
        "node", size("embedding").alias("length"), signatures
    )
    keys = posexplode("signs.keys").alias("table", "key")
    compare = partial(_sketches_match, min_agreeing=tables.min_agreeing)
    with temporary_tables() as stage:
        members_df = (
            stage(signatures_df, "signs")
            .select("node", "length", "signs.sketch", keys)
            .select("node", "sketch", xxhash64("length", "table", "key").alias("group"))
            .withColumns({"weight": lit(1), "guest": lit(False), "copies": lit(1)})
        )
        links_df = link_in_tiles(
            partition_into_tiles(members_df, block_vectors), compare
        )
        buckets_df = links_df.select(
            "node", lit(1).alias("weight"), col("root").alias("bucket")
        )
        return materialize(buckets_df.distinct(), "candidates")


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _compute_signatures(
    vectors: pa.Array, tables: SignTables, table_ids: range
) -> pa.StructArray:
    dims = vectors.value_lengths().to_numpy()
    sign_bits = np.zeros(
        (len(vectors), SKETCH_BITS + len(table_ids) * tables.bits), bool
    )
    for dim in np.unique(dims):
        planes = tables.planes(dim, table_ids)
        sign_bits[dims == dim] = (
            _to_scaled_matrix(vectors.filter(dims == dim)) @ planes > 0
        )
    keys = sign_bits[:, SKETCH_BITS:].reshape(-1, tables.bits) @ (
        1 << np.arange(tables.bits)
    )
    sketches = np.packbits(sign_bits[:, :SKETCH_BITS], axis=1)
    return to_struct_array(
        keys=to_list_array(keys, np.full(len(vectors), len(table_ids))),
        sketch=pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
    )


def _sketches_match(tile: Tile, min_agreeing: int) -> np.ndarray:
    packed, _ = get_text_buffers(tile.members["sketch"])
    hamming_distances = np.zeros(tile.open.shape, np.uint16)
    for word in packed.view(np.uint64).reshape(len(tile.members), -1).T:
        hamming_distances += np.bitwise_count(
            word[tile.rows, None] ^ word[tile.columns]
        )
    return hamming_distances <= SKETCH_BITS - min_agreeing


def _meets_cosine_threshold(tile: Tile, threshold: float) -> np.ndarray:
    matrix = _to_scaled_matrix(tile.members["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    dot_products = matrix[tile.rows] @ matrix[tile.columns].T
    return dot_products / np.outer(norms[tile.rows], norms[tile.columns]) >= threshold
