"""Fault tolerance tests for executor loss: task retries, lost shuffle files and lost cached blocks."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext

from tallycast.llm import queries
from tests.llm.corpus import write_data_folder, generate_text


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(0)
    texts = [generate_text(rng, 80) for _ in range(60)]
    # The credential is fake test data.
    texts += [
        texts[0],
        texts[1] + " more",
        "user = nobody\npassword = invented-for-a-test",
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("lost"), texts, sources=rng.choices("abc", k=len(texts))
    )


def fail_first_attempts(spark, monkeypatch) -> None:
    """Fail partition 0 of each ``mapInArrow`` stage once, after it has written its files and emitted its rows."""
    dataframe_cls = type(spark.range(1))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise ConnectionError("the test ends this attempt")

        return original_map_in_arrow(df, run_and_fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def simulate_executor_data_loss(spark) -> None:
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("query", queries.ALL_QUERIES, ids=lambda query: query.__name__)
def test_task_retries_and_shuffle_loss_do_not_change_results(
    spark, monkeypatch, folder, query
):
    expected = Counter(query(spark, folder).collect())
    fail_first_attempts(spark, monkeypatch)
    result_df = query(spark, folder)
    assert Counter(result_df.collect()) == expected
    simulate_executor_data_loss(spark)
    assert Counter(result_df.collect()) == expected
