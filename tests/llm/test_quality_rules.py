import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import quality_rules, quantiles, queries
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signal_counts_match_brute_force(spark, corpus):
    results = collect_by_doc_id(queries.quality_verdicts(spark, corpus))
    rows = read_table_rows(corpus)
    assert len(results) == len(rows)
    for row in rows:
        counts = base_counts(row["text"])
        result = results[row["doc_id"]]
        assert result[1:7] == (
            *counts,
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
        )
        assert result.kept == (not result.base_failed and not result.outliers)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "é#", "\n", "a\n", "\r"]), max_size=60
        ).map("".join),
        min_size=1,
    )
)
def test_signal_counts_do_not_leak_between_adjacent_texts(texts):
    signal_counts = quality_rules.count_signals(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist()
    assert [tuple(row.values())[:5] for row in signal_counts] == list(
        map(base_counts, texts)
    )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_data):
    results = collect_by_doc_id(queries.quality_verdicts(spark, sample_data))
    kept_by_label = {0: [], 1: []}
    for label in read_table_rows(sample_data, "labels"):
        if not results[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.1


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 60) for _ in range(1200)]
    texts[599:] = [text.replace(" ", "* ", 30) for text in texts[599:]]
    docs_df = create_documents_df(
        spark, texts, sources=[None] * 600 + ["markup"] * 600, langs=[None] * 1200
    )
    assert [
        (row.doc_id, row.outliers)
        for row in quality_rules.evaluate_quality(docs_df).filter("NOT kept").collect()
    ] == [(599, "symbols")]
    assert set(collect_by_doc_id(quality_rules.drop_rejected(docs_df))) == set(
        range(1200)
    ) - {599}


def test_sketches_merge_exactly_and_preserve_relative_error_bound(spark):
    values = np.r_[np.zeros(500), np.random.default_rng(0).lognormal(0, 3, 4500)]
    df = spark.createDataFrame(
        pa.table({"name": ["all"] * 5000, "part": np.arange(5000) % 7, "value": values})
    )
    partial_sketches = quantiles.build_sketch(df, ["name", "part"], "value")
    full_sketch = quantiles.build_sketch(df, ["name"], "value")
    assert sorted(quantiles.merge(partial_sketches, ["name"]).collect()) == sorted(
        full_sketch.collect()
    )
    estimates = quantiles.estimate_quantiles(
        partial_sketches, ["name"], low=0.05, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert estimates[1:] == pytest.approx((5000, *exact), rel=quantiles.RELATIVE_ERROR)
