"""End-to-end corpus pipeline tests, with edge cases and rows designed to trigger each stage."""

import random
from collections import Counter

import corpus_pipeline
from fleetlake.sources.scratch import materialize
from tests.llm.samples import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    split_words,
)


def test_pipeline_handles_injected_defects_and_preserves_clean_documents(spark):
    rng = random.Random(1)
    clean_texts = {
        n: " ".join(generate_words(rng, 20_000 if n == 0 else 80)) for n in range(120)
    }
    # The email address is synthetic test data.
    pii_text = " ".join(
        [*generate_words(rng, 30), "ann@post.org", *generate_words(rng, 30)]
    )
    rows = [
        (doc_id, text, ["a", "b", "c", None][doc_id % 4])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        rows[1],
        (200, clean_texts[2]),
        (201, clean_texts[3] + " more"),
        (202, pii_text),
    ]
    rows += [
        (203, "spam " * 100),
        (None, " ".join(generate_words(rng, 80))),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]

    corpus_df = docs_df = documents(spark, rows)
    results = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == corpus_df.dtypes
        results.append(Counter(map(tuple, docs_df.select("doc_id", "text").collect())))
    filtered, deduplicated, redacted, mixed = results

    assert {doc_id for doc_id, _ in filtered} == {*clean_texts, 200, 201, 202, None}
    assert deduplicated == Counter([*clean_texts.items(), (202, pii_text)])
    assert redacted == Counter(
        [*clean_texts.items(), (202, pii_text.replace("ann@post.org", "[EMAIL]"))]
    )
    assert set(mixed) <= set(redacted) and max(mixed.values()) == 2

    packed_df = corpus_pipeline.pack(spark, docs_df, "").groupBy("doc_id").sum("length")
    token_counts = {
        doc_id: copies * (len(split_words(text)) + 1)
        for (doc_id, text), copies in mixed.items()
    }
    assert dict(packed_df.collect()) == token_counts


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    documents(spark, []).select(*DOCUMENT_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
