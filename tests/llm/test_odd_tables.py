"""Edge cases shared by all operators: empty tables, nulls in every column, duplicate rows and column name conflicts."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallycast.llm import queries, tasks
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, write_data_folder, generate_text

ROW_PRESERVING_QUERIES = [
    queries.token_records,
    queries.bpe_round_trip,
    queries.source_mix,
    queries.perplexity_verdicts,
    queries.exact_copies,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.secret_spans,
]
ONE_ROW_PER_ID_QUERIES = [queries.language_model_scores, queries.near_copy_groups]

IDS = [1, 1, 1, None, None, 2, 3, -(2**63), 4]


@pytest.fixture(scope="module")
def no_documents(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("none"), [])


@pytest.fixture(scope="module")
def unruly_documents(tmp_path_factory):
    text = generate_text(random.Random(0), 50)
    path = tmp_path_factory.mktemp("unruly")
    write_data_folder(
        path,
        [text, text, "other", None, text, "", None, text, "x"],
        IDS,
        [None] * 9,
        [None] * 8 + [""],
    )
    table = pq.read_table(path / "documents.parquet")
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["clash"] * len(IDS)))
    pq.write_table(table, path / "documents.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query",
    ROW_PRESERVING_QUERIES + ONE_ROW_PER_ID_QUERIES,
    ids=lambda query: query.__name__,
)
def test_handles_dirty_and_empty_tables(spark, unruly_documents, no_documents, query):
    dirty_df = query(spark, unruly_documents)
    empty_df = query(spark, no_documents)
    expected_ids = IDS if query in ROW_PRESERVING_QUERIES else set(IDS)
    assert sorted((row.doc_id for row in dirty_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )
    assert empty_df.collect() == [] and empty_df.dtypes == dirty_df.dtypes


def test_rebatching_preserves_rows_and_exceeds_size_limit_by_less_than_one_text():
    texts = [
        "x" * length for length in random.Random(0).choices([0, 10, 300, 5000], k=500)
    ]
    input_batches = pa.table({"text": texts}).to_batches(7)
    output_batches = [
        batch["text"].to_pylist()
        for batch in tasks.rebatch_by_text_size(input_batches, 20_000)
    ]
    assert [text for batch in output_batches for text in batch] == texts
    assert all(
        sum(map(len, batch[:-1])) < 20_000 < 1.2 * sum(map(len, batch))
        for batch in output_batches[:-1]
    )
