"""Mix possibly overlapping sources to target weights while minimizing document repetition."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from fleetlake.llm.flow import (
    SourcePattern,
    Source,
    allocate_capped_targets,
    solve_word_allocation,
)
from fleetlake.llm.totals import with_offset
from fleetlake.llm.words import word_count
from fleetlake.schemas import build_schema
from fleetlake.sources.literal import create_small_table
from fleetlake.sources.scratch import materialize

# The plan is computed on the driver. Exceeding this many membership patterns raises an error.
MAX_PATTERNS = 200_000

_ROUTES_SCHEMA = build_schema(
    sources=ArrayType(StringType()),
    pattern=LongType(),
    pattern_size=LongType(),
    ends=ArrayType(LongType()),
)
_SOURCES_SCHEMA = build_schema(
    source=StringType(),
    weight=DoubleType(),
    source_size=LongType(),
    target=DoubleType(),
    routed=LongType(),
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, applied with `corpus.resample_documents(documents, mix.documents)`.

    `documents` has one row per document: `doc_id`, `size`, `sources`, `drawn_for` (the source each
    copy is attributed to), `repeats` and `taken` (size times repeats). `sources` has one row per
    source: `source`, `weight`, `source_size`, `target` and `routed`, which is below the target
    only when overlapping sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Compute how many times to sample each document so every source approximates its target.

    `documents` has `doc_id`, `source` and `text`; `size` defaults to the word count. A budget of
    `scale` times the corpus size is split across sources by weight. Each source is capped at
    `max_repeats` times its own size, and each document at `max_repeats` copies. `weights` is either
    a mapping from source to weight (0 if missing) or a sequence that is cycled over the sources in
    code point order, nulls last.

    Document sizes are aggregated by membership pattern (the set of sources a document belongs to),
    and a minimum-cost flow allocates those totals to the targets. Each pattern's documents are then
    ordered by a seeded hash, with one pass per repeat, and each source gets the documents whose
    midpoint falls in its allocated range. A source therefore deviates from its allocation by at
    most one document per pattern, and the result is deterministic.

    Rows with the same id are merged into one document with their maximum size and all their
    sources. Null is treated as a regular source. A null or empty text has size 0 and is never
    sampled. Null ids are dropped, other columns are ignored, and empty input gives empty output.
    """
    if scale < 0 or max_repeats < 1:
        raise ValueError(
            "scale must not be negative, and max_repeats must be at least 1"
        )
    memberships = materialize(_collect_document_sources(documents, size), "memberships")
    pattern_sizes = _collect_pattern_sizes(memberships)
    source_sizes = Counter()
    for pattern, pattern_size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_size))

    source_weights = _resolve_source_weights(
        sorted(source_sizes, key=_source_sort_key), weights
    )
    caps = {source: max_repeats * source_sizes[source] for source in source_weights}
    targets = allocate_capped_targets(
        scale * sum(pattern_sizes.values()), source_weights, caps
    )
    flows = solve_word_allocation(
        pattern_sizes, {s: round(target) for s, target in targets.items()}, max_repeats
    )

    routed = Counter()
    for flow in flows.values():
        routed.update(flow)
    routes = [
        (
            list(pattern),
            pattern_id,
            pattern_sizes[pattern],
            list(accumulate(flow.values())),
        )
        for pattern_id, (pattern, flow) in enumerate(flows.items())
    ]
    report = [
        (s, source_weights[s], source_sizes[s], targets[s], routed[s])
        for s in source_weights
    ]
    spark = documents.sparkSession
    return MixPlan(
        _sample_documents(
            memberships.join(
                create_small_table(spark, routes, _ROUTES_SCHEMA), "sources"
            ),
            max_repeats,
            seed,
        ),
        create_small_table(spark, report, _SOURCES_SCHEMA),
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _resolve_source_weights(
    sources: list[Source], weights: Mapping[Source, float] | Sequence[float]
) -> dict[Source, float]:
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("a weight must not be negative")
    return {source: float(source_weights.get(source, 0)) for source in sources}


def _collect_document_sources(documents: DataFrame, size: Column | None) -> DataFrame:
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    # Wrap the source in a struct, because collect_set would otherwise drop a null source.
    source = struct(col("source").cast("string").alias("name"))
    return (
        documents.where(col("doc_id").isNotNull())
        .select("doc_id", size.alias("size"), source.alias("source"))
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            sort_array(collect_set("source"))["name"].alias("sources"),
        )
    )


def _collect_pattern_sizes(memberships: DataFrame) -> dict[SourcePattern, int]:
    rows = (
        memberships.groupBy("sources")
        .agg(F.sum("size"))
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} sets of sources; mix coarser sources"
        )
    rows.sort(key=lambda row: [_source_sort_key(source) for source in row.sources])
    return {tuple(sources): pattern_size for sources, pattern_size in rows}


def _sample_documents(documents: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    size, ends = col("size"), col("ends")

    def get_midpoint(repeat: Column) -> Column:
        return repeat * col("pattern_size") + col("offset") + shiftright(size, 1)

    def get_source_at(position: Column) -> Column:
        return get("sources", F.size(F.filter(ends, lambda end: end <= position)))

    midpoints = transform(sequence(lit(0), lit(max_repeats - 1)), get_midpoint)
    sampled = F.filter(
        midpoints, lambda position: (size > 0) & (position < element_at(ends, -1))
    )
    repeats = F.size("drawn_for").cast("long")
    return (
        with_offset(
            documents, "pattern", [xxhash64(lit(seed), "doc_id"), "doc_id"], size
        )
        .select(
            "doc_id",
            "size",
            "sources",
            transform(sampled, get_source_at).alias("drawn_for"),
        )
        .withColumns({"repeats": repeats, "taken": repeats * size})
    )
