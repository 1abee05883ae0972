import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tallycast.llm.tables import materialise
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    write_data_folder,
    create_documents_df,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    rng = random.Random(0)
    texts = [generate_text(rng, 120) for _ in range(90)]
    texts += [
        None,
        "too short",
        texts[0].replace(" ", "### "),
        texts[1].replace(" ", "  "),
        texts[2].upper() + " more",
    ]
    docs_df = create_documents_df(
        spark, texts, sources=[["a", "b", None][i % 3] for i in range(95)]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )
    input_by_id = {row.doc_id: row for row in docs_df.collect()}
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())

    *filtered_counts, mixed_counts, encoded_counts = [
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    ]
    assert filtered_counts == [
        Counter([*range(90), *extra_ids]) for extra_ids in ([93, 94], [94], [])
    ]
    assert Counter(row.source for row in stage_outputs[3]) == {
        "a": 56,
        "b": 23,
        None: 11,
    }
    assert all(
        row.asDict() == input_by_id[row.doc_id].asDict()
        for rows in stage_outputs[:-1]
        for row in rows
    )
    assert encoded_counts == mixed_counts and all(
        row.ids == tokenizer.encode(texts[row.doc_id]).ids for row in stage_outputs[-1]
    )


def test_low_quality_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, [None, "", "too short"])
    )
    assert result_df.collect() == [] and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "decoded_sha256",
    ]
