"""Pack documents into token-budget batches, using length buckets that minimize padding."""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetlake.llm.totals import with_offset
from fleetlake.operators.joins import join_skewed_aggregate, repeat_rows
from fleetlake.sources.scratch import materialize


def pack_batches(
    token_counts: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of the documents (`doc_id`, `n_tokens`) to a length-bucketed batch.

    Documents are split into sequences of at most `max_length` tokens. Each sequence is padded to
    its bucket's length, and bucket lengths are chosen to minimize total padding. Within a bucket,
    sequences fill batches in seeded hash order up to `token_budget`, including padding, so only
    the last batch of a bucket can be partial.

    Returns one row per sequence: `doc_id`, `copy`, `start` (token offset in the document),
    `length`, `bucket`, `padded_length`, `batch_id` (consecutive from 0) and `slot` (index in the
    batch). Duplicate rows are all packed and numbered in `copy`; large groups of duplicates are
    spread across tasks. Null is treated as a regular id. A document with a null count or no tokens
    produces no sequences, other columns are ignored, and empty input gives empty output. Only the
    length histogram, with at most `max_length` entries, is collected to the driver.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and the longest sequence must fit the budget"
        )
    sequences = materialize(
        _split_into_sequences(token_counts, max_length), "sequences"
    )
    histogram = dict(sequences.groupBy("length").count().collect())
    bounds = find_optimal_bucket_bounds(histogram, n_buckets) or [max_length]

    buckets, first_batch = [], 0
    for lower, upper in zip([0, *bounds], bounds):
        capacity = token_budget // upper
        fields = {
            "padded_length": upper,
            "capacity": capacity,
            "first_batch": first_batch,
        }
        buckets.append(
            struct(*(lit(v).cast("long").alias(k) for k, v in fields.items()))
        )
        n_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        first_batch += -(-n_sequences // capacity)

    bucket = size(F.filter(lit(bounds), lambda bound: bound < col("length")))
    key_columns = ["doc_id", "copy", "start", "length"]
    order = [xxhash64(lit(seed), *key_columns), *key_columns]
    plan = get(array(*buckets), col("bucket"))
    rank = col("offset")
    return with_offset(
        sequences.withColumn("bucket", bucket), "bucket", order, lit(1)
    ).select(
        *key_columns,
        "bucket",
        plan["padded_length"].alias("padded_length"),
        (plan["first_batch"] + call_function("div", rank, plan["capacity"])).alias(
            "batch_id"
        ),
        (rank % plan["capacity"]).alias("slot"),
    )


def build_padded_batches(
    documents: DataFrame, pad_id: int, **pack_options: int
) -> DataFrame:
    """Build padded batches from documents (`doc_id`, `ids`), as planned by `pack_batches`.

    `pack_options` are passed to `pack_batches`. Returns one row per batch: `batch_id`,
    `padded_length`, `input_ids` (one list per slot, padded to that length with `pad_id`) and
    `sequences` (the `doc_id`, `start` and `length` of each slot). A row never exceeds the token
    budget, regardless of document length.

    Every input row is packed with its own token ids, even if its `doc_id` is null or duplicated. A
    null or empty list produces no sequences, other columns are ignored, and empty input gives empty
    output. `documents` is read twice.
    """
    # Key rows by id and content hash, so only exact duplicates share a join key.
    join_key = struct(col("doc_id").alias("id"), xxhash64("ids").alias("content"))
    keyed_docs = documents.select(join_key.alias("doc_id"), "ids")
    plan = pack_batches(
        keyed_docs.withColumn("n_tokens", array_size("ids")), **pack_options
    )

    start, length, width = (
        col(c).cast("int") for c in ("start", "length", "padded_length")
    )
    ids = concat(
        F.slice("ids", start + 1, length), array_repeat(lit(pad_id), width - length)
    )
    sequence = struct(col("doc_id.id").alias("doc_id"), "start", "length")
    slot = struct("slot", sequence.alias("sequence"), ids.alias("ids"))
    return (
        join_skewed_aggregate(plan, keyed_docs.dropDuplicates(["doc_id"]), "doc_id")
        .select("batch_id", "padded_length", slot.alias("slot"))
        .repartition("batch_id")
        .groupBy("batch_id", "padded_length")
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .withColumns(
            {"input_ids": col("slots.ids"), "sequences": col("slots.sequence")}
        )
        .drop("slots")
    )


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    n_tokens = col("n_tokens")
    zero = lit(0).cast("long")
    # Avoid a filter here: predicate pushdown would evaluate the caller's token count twice.
    starts = when(
        n_tokens > 0, F.sequence(zero, n_tokens - 1, lit(max_length).cast("long"))
    )
    copy_counts = token_counts.groupBy(
        "doc_id", n_tokens.cast("long").alias("n_tokens")
    ).count()
    return (
        repeat_rows(copy_counts, "count", number="copy")
        .withColumn("start", explode(starts))
        .withColumn("length", least(n_tokens - col("start"), lit(max_length)))
        .select("doc_id", "copy", "start", "length")
    )


def find_optimal_bucket_bounds(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return up to `n_buckets` ascending upper bounds that minimize padding for a length histogram.

    Uses dynamic programming: `cost[j]` is the minimum padded size of the `j` shortest lengths, and
    each pass allows one more bucket.
    """
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [count * length for count, length in zip(cum_counts, [0, *lengths])]
    splits = [[0] * len(cost)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        cost, split = _add_bucket(cost, lengths, cum_counts)
        splits.append(split)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = splits.pop()[end]
    return bounds[::-1]


def _add_bucket(
    cost: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum costs with one more bucket, and that last bucket's start index for each.

    Starting it at index `i` costs `cost[i] + (cum_counts[j] - cum_counts[i]) * length`, which is
    linear in `length`. Slopes decrease and lengths increase, so keeping the lower envelope in a
    deque (the convex hull trick) gives linear time.
    """

    def eval_line(i: int, length: int) -> int:
        return cost[i] - cum_counts[i] * length

    def is_middle_dominated(first: int, middle: int, last: int) -> bool:
        lhs = (cost[last] - cost[first]) * (cum_counts[middle] - cum_counts[first])
        return lhs <= (cost[middle] - cost[first]) * (
            cum_counts[last] - cum_counts[first]
        )

    envelope, new_cost, split = deque([0]), [0], [0]
    for j, length in enumerate(lengths, start=1):
        while len(envelope) > 1 and eval_line(envelope[1], length) <= eval_line(
            envelope[0], length
        ):
            envelope.popleft()
        new_cost.append(eval_line(envelope[0], length) + cum_counts[j] * length)
        split.append(envelope[0])
        while len(envelope) > 1 and is_middle_dominated(envelope[-2], envelope[-1], j):
            envelope.pop()
        envelope.append(j)
    return new_cost, split
