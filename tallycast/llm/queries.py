"""Queries that run each corpus operator on a data folder's ``documents`` and return a compact result per document."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import (
    bpe,
    credentials,
    exact_dedup,
    jaccard,
    language_model,
    mixing,
    quality_classifier,
    quality_rules,
    records,
    toxicity,
)
from tallycast.sources.scratch import new_scratch_dir

END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    """Read the ``documents`` or ``labels`` table from a data folder."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _is_holdout(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 1


def _describe_records(batch: pa.RecordBatch) -> pa.RecordBatch:
    sequences = batch["ids"].to_numpy(zero_copy_only=False)
    with_counts = batch.drop_columns("ids").append_column(
        "n_tokens", pa.array(map(len, sequences))
    )
    return with_counts.append_column(
        "ids_crc32", pa.array(zlib.crc32(np.asarray(ids, "<u4")) for ids in sequences)
    )


def token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as binary token records, read them back, and return each one's token count and checksum."""
    folder = new_scratch_dir(spark, "token-records")
    records.write_records(read(spark, sf_dir), folder, END_OF_DOCUMENT)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return records.read_records(spark, folder, collate=_describe_records, schema=schema)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded text."""
    return bpe.encode(read(spark, sf_dir), decode_again=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized data mix, with source weights 5, 2, 1, 5, ..."""
    docs = read(spark, sf_dir)
    return mixing.allocate_copies(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.0,
        max_epochs=3,
    )


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify documents by perplexity under a model of the high-quality ones, using per-language thresholds."""
    return quality_classifier.classify(
        read(spark, sf_dir), read(spark, sf_dir, "labels").filter("quality = 1")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.find_exact_duplicates(read(spark, sf_dir)).drop("n_chunks")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on four fifths of the corpus."""
    folder = new_scratch_dir(spark, "language-model")
    scores = language_model.train_and_score(
        read(spark, sf_dir), ~_is_holdout(5), folder
    )
    return scores.select(
        "doc_id", _is_holdout(5).alias("held_out"), *scores.columns[1:]
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained on two thirds of the labels."""
    docs = read(spark, sf_dir)
    model = toxicity.train(docs, read(spark, sf_dir, "labels").filter(~_is_holdout(3)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", _is_holdout(3).alias("held_out"), "score", predicted
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with word 4-gram Jaccard similarity >= 0.85."""
    return jaccard.find_similar_groups(read(spark, sf_dir), width=4, similarity=0.85)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.evaluate_quality(read(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the strong-detector matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.find_secrets(read(spark, sf_dir)).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in credentials.STRONG_DETECTORS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


ALL_QUERIES = (
    quality_verdicts,
    perplexity_verdicts,
    toxicity_scores,
    secret_spans,
    exact_copies,
    near_copy_groups,
    language_model_scores,
    source_mix,
    bpe_round_trip,
    token_records,
)
