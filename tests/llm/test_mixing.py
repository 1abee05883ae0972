import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallycast.llm import mixing, queries
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    read_table_rows,
    split_words,
)


def compute_redistributed_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_sampled_size_is_close_to_target_for_each_source(spark, corpus):
    results = collect_by_doc_id(queries.source_mix(spark, corpus))
    rows_by_source = defaultdict(list)
    for row in read_table_rows(corpus):
        assert results[row["doc_id"]].size == len(split_words(row["text"]))
        rows_by_source[row["source"]].append(results[row["doc_id"]])
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(source_sizes).items():
        rows, epochs = rows_by_source[source], target / source_sizes[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            row.taken == row.size * row.copies and abs(row.copies - epochs) < 1
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.6 * max(
            row.size for row in rows
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 890, 1.0),
        ("d", 0, 5.0),
        ("e", 200, 0.0),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert [
        row.target for row in mixing.compute_source_targets(sources_df).collect()
    ] == [30, 300, 870, 0, 0]
    assert [
        row.target
        for row in mixing.compute_source_targets(sources_df, budget=9).collect()
    ] == [30, 300, 2670, 0, 0]


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark, many_tasks):
    docs_df = create_documents_df(spark, ["three short words"] * 6000)
    weights_df = mixing.assign_cyclic_weights(docs_df, [1])
    samples = []
    for seed in (1, 2):
        allocations = mixing.allocate_copies(
            docs_df, weights_df, budget=1.4, priority=F.col("doc_id") % 2, seed=seed
        ).collect()
        samples.append({row.doc_id for row in allocations if row.copies == 2})
        assert Counter(row.copies for row in allocations) == {1: 3600, 2: 2400}
        assert sum(doc_id % 2 for doc_id in samples[-1]) / 3000 == pytest.approx(
            0.6, abs=0.025
        )
    assert samples[0] != samples[1]


def test_mix_replicates_rows_as_allocated_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = ["word " * rng.randrange(60) for _ in range(400)]
    sources = rng.choices(["a", "b", None, "unweighted"], [1, 3, 6, 1], k=400)
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 2.0), (None, 1.0)], "source string, weight double"
    )
    allocations = mixing.allocate_copies(
        create_documents_df(spark, texts, sources=sources, parts=1), weights_df
    ).collect()
    mixed_rows = mixing.mix(
        create_documents_df(spark, texts, sources=sources, parts=7), weights_df
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {
        row.doc_id: row.copies for row in allocations if row.copies
    }
    assert {row.source for row in mixed_rows} == {"a", "b", None} and all(
        row.text == texts[row.doc_id] for row in mixed_rows
    )
