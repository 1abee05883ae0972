import random

import pytest
from pyspark.sql import functions as F

from tallycast.llm import exact_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)


def test_matching_is_case_sensitive_and_collapses_whitespace_without_trimming(spark):
    texts = ["a  b", "a\n\tb", " a b", "A b", None, "", " ", "\n\n", "a b"]
    results = collect_by_doc_id(
        exact_dedup.find_exact_duplicates(create_documents_df(spark, texts))
    )
    assert [results[doc_id].keep_id for doc_id in range(9)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
    ]


@pytest.mark.parametrize("identifier_bits", [1, 5, 64])
def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, identifier_bits):
    rng = random.Random(identifier_bits)
    texts = [
        "".join(
            rng.choices(["alpha.", "bravo.", "delta.", "gamma."], k=rng.randrange(4))
        )
        for _ in range(200)
    ]
    results = collect_by_doc_id(
        exact_dedup.find_exact_duplicates(
            create_documents_df(spark, texts), 2, identifier_bits
        )
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id][1:4] == (
            texts.index(text),
            texts.count(text),
            texts.index(text) == doc_id,
        )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    rng = random.Random(0)
    body = ". ".join(generate_text(rng, rng.randint(3, 15)) for _ in range(200))
    texts = [body, "A new beginning " + body, *EDGE_CASE_TEXTS[1:]]
    chunked_docs = collect_by_doc_id(
        exact_dedup.with_chunks(create_documents_df(spark, texts), 4)
    )
    assert [
        "".join(chunked_docs[doc_id].chunks) for doc_id in range(len(texts))
    ] == texts
    assert 30 < len(chunked_docs[0].chunks) < 70
    assert len(set(chunked_docs[0].chunks) - set(chunked_docs[1].chunks)) <= 2


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = create_documents_df(
        spark, ["a", "a", "a", "a", "b"], ids=[4, 4, 7, None, None]
    )
    results = sorted(
        (
            tuple(row[:4])
            for row in exact_dedup.find_exact_duplicates(docs_df).collect()
        ),
        key=str,
    )
    assert results == [
        (4, 4, 4, True),
        (4, 4, 4, True),
        (7, 4, 4, False),
        (None, 4, 4, False),
        (None, None, 1, True),
    ]


def test_keeps_one_row_per_text_with_duplicate_ids(spark):
    docs_df = create_documents_df(
        spark,
        ["a", "a", "a", "a", "b", "c", "d", "d"],
        ids=[4, 4, 7, None, None, 7, 8, 9],
    )
    deduplicated = sorted(
        (row.text, row.doc_id)
        for row in exact_dedup.drop_exact_duplicates(docs_df).collect()
    )
    assert deduplicated == [("a", 4), ("b", None), ("c", 7), ("d", 8)]


def test_skewed_duplicate_group_is_spread_across_partitions(spark, many_tasks):
    texts = ["the same" if i % 3 == 0 else f"text {i}" for i in range(3000)]
    results = (
        exact_dedup.find_exact_duplicates(create_documents_df(spark, texts))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    hot_key_rows = [row for row in results if row.keep_id == 0]
    assert {row.group_size for row in hot_key_rows} == {1000} and len(
        {row.task for row in hot_key_rows}
    ) > 3
