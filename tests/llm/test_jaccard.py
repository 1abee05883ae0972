import random
from itertools import combinations

import pytest

from tallycast.llm import jaccard, queries
from tallycast.llm.components import connected_components
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets: dict, threshold_percent: int) -> dict:
    edges = {}
    for left, right in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            edges[left, right] = (intersection_size, union_size)
    return edges


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
            )
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts: dict, width: int, threshold_percent: int) -> dict:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    component_ids = find_connected_components(
        shingle_sets, all_links(shingle_sets, threshold_percent)
    )
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def generate_near_duplicates(rng: random.Random, num_texts: int) -> list[str]:
    """Generate small-vocabulary texts by slightly editing earlier ones, so many pairs fall near any threshold."""
    texts = [rng.choices("abcdefgh", k=rng.randint(1, 60)) for _ in range(8)]
    while len(texts) < num_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "abcdefGH", k=rng.randrange(3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_query_matches_brute_force_comparison(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus)}
    assert collect_by_doc_id(
        queries.near_copy_groups(spark, corpus)
    ) == expected_groups(texts, 4, 85)


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 85)])
def test_groups_edit_chains_near_threshold(spark, many_tasks, width, percent):
    texts = generate_near_duplicates(random.Random(width), 500)
    groups_df = jaccard.find_similar_groups(
        create_documents_df(spark, texts), width, percent / 100
    )
    assert collect_by_doc_id(groups_df) == expected_groups(
        dict(enumerate(texts)), width, percent
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(random.Random(0), 300)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_documents_df(spark, texts), 3, 0.7
    )
    assert {
        doc_id: row.leader for doc_id, row in collect_by_doc_id(members_df).items()
    } == {
        doc_id: shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    }
    distinct_sets = {
        shingle_sets.index(shingles): shingles for shingles in shingle_sets
    }
    assert {row[:2]: row[2:] for row in pairs_df.collect()} == all_links(
        distinct_sets, 70
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_links = jaccard._Join.links
    base_text = generate_text(rng, 150)
    texts = [
        f"{base_text} variant{i}" if i % 3 == 0 else generate_text(rng, 30)
        for i in range(3000)
    ]
    monkeypatch.setattr(
        jaccard._Join,
        "links",
        lambda join, df: candidate_counts.append(df.count())
        or original_links(join, df),
    )
    results = collect_by_doc_id(
        jaccard.find_similar_groups(create_documents_df(spark, texts))
    )
    assert all(
        row.component_id == (doc_id if doc_id % 3 else 0)
        for doc_id, row in results.items()
    )
    assert sum(candidate_counts) < 40 * 1000


def test_handles_duplicate_and_null_ids(spark):
    texts = [
        "a b c d e f",
        "a b c d e f",
        "x",
        "A b c d e f",
        "a b c d e f",
        "x",
        "p q",
        "p q",
    ]
    groups_df = jaccard.find_similar_groups(
        create_documents_df(spark, texts, ids=[5, 5, 5, None, 7, 8, 9, 9])
    )
    assert collect_by_doc_id(groups_df) == {
        5: (5, 2, 5),
        None: (None, 2, 5),
        7: (7, 2, 5),
        8: (8, 1, 8),
        9: (9, 1, 9),
    }


def test_connected_components_of_chains_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100, 160), 60)
    edges = [*zip(range(40), range(1, 41)), *zip(chain, chain[1:])]
    edges += [rng.choices(range(-200, 0), k=2) for _ in range(130)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
