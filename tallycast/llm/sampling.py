"""Bounded, reproducible sampling of labelled documents for classifier training."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.tasks import select_texts


def bounded_sample(
    docs: DataFrame, ids_by_class: list[DataFrame], max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample whole documents from each class in ``ids_by_class``, returning ``doc_id``, ``text`` and ``label``.

    For each class, take the first ``max_documents`` ids in hash order, as long as their cumulative text size fits in
    ``max_bytes``. The label is the class index. Rows are deduplicated by id, keeping the text that sorts first.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    distinct_ids = (
        ids.select(F.col("doc_id").cast("long")).distinct() for ids in ids_by_class
    )
    sampled_ids = [ids.orderBy(*sort_keys).limit(max_documents) for ids in distinct_ids]
    labels = reduce(
        DataFrame.union,
        (
            ids.withColumn("label", F.lit(label))
            for label, ids in enumerate(sampled_ids)
        ),
    )
    texts = (
        select_texts(docs)
        .filter(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(labels), "doc_id")
    )
    texts = texts.groupBy("label", "doc_id").agg(F.min("text").alias("text"))
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    return (
        texts.withColumn("fits", cumulative_bytes <= max_bytes)
        .filter("fits")
        .select("doc_id", "text", "label")
    )
