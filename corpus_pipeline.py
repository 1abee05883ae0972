"""Convert raw documents to the token ids of a training mix: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.llm import bpe, cli, exact_dedup, jaccard, mixing, quality_rules
from tallycast.llm.queries import SOURCE_WEIGHTS, read
from tallycast.llm.tables import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality_rules.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first occurrence."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard.drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, using each document at most three times."""
    return mixing.mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget=1.0,
        max_epochs=3,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and include the SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(docs, decode_again=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materialising each result in the shared working directory."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    cli.main(jobs=[run])
