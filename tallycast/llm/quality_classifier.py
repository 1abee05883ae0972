"""Text quality classification by perplexity under a Kneser-Ney model trained on trusted documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm import kneser_ney, quantiles
from tallycast.llm.sampling import bounded_sample
from tallycast.llm.tables import null_safe_key, materialise
from tallycast.operators.skew import join_lookup

_QUANTILE_LEVELS = {"median": 0.5, "upper": 0.9}

# Always allow twice the upper quantile's perplexity (0.3 in log10), even if trusted documents all score the same.
_MIN_MARGIN = 0.3


def _compute_thresholds(scored: DataFrame, tolerance: float) -> DataFrame:
    """Compute the cross-entropy threshold per language, using its untrusted documents if it has no calibration set."""
    sketches = quantiles.build_sketch(
        scored.filter("role != 'training'"), ["language", "role"], "cross_entropy"
    )
    margin = F.greatest(
        tolerance * (F.col("upper") - F.col("median")), F.lit(_MIN_MARGIN)
    )
    threshold = F.max_by(F.col("upper") + margin, F.col("role") == "calibration").alias(
        "limit"
    )
    return (
        quantiles.estimate_quantiles(sketches, ["language", "role"], **_QUANTILE_LEVELS)
        .groupBy("language")
        .agg(threshold)
    )


def classify(
    docs: DataFrame,
    trusted_ids: DataFrame,
    tolerance: float = 3.0,
    max_documents: int = 4000,
    max_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``role`` per input row.

    ``trusted_ids`` lists the ``doc_id`` of high-quality documents. The model is trained on a sample of half of them,
    capped by ``max_documents`` and ``max_bytes`` (role ``training``). The other trusted documents (``calibration``)
    give the held-out perplexity distribution for each language. A document is kept unless its log perplexity exceeds
    their 90th percentile by more than ``tolerance`` times the distance between that percentile and their median.

    Null texts and texts without words are always rejected. Rows with the same id get one pooled perplexity. If there
    are no trusted documents, all texts with words are kept.
    """
    trusted_ids = trusted_ids.select(F.col("doc_id").cast("long")).distinct()
    eligible_ids = trusted_ids.filter(F.pmod(F.hash("doc_id"), F.lit(2)) == 0)
    sample = materialise(
        bounded_sample(docs, [eligible_ids], max_documents, max_bytes).repartition(
            "doc_id"
        ),
        "trusted-sample",
    )
    scores = kneser_ney.compute_cross_entropy(docs, kneser_ney.train(sample))

    roles = trusted_ids.join(
        sample.select("doc_id", F.lit("training").alias("role")), "doc_id", "left"
    )
    metadata = docs.select(
        F.col("doc_id").cast("long"), "lang", null_safe_key("lang").alias("language")
    )
    metadata = metadata.join(
        roles.fillna({"role": "calibration"}), "doc_id", "left"
    ).fillna({"role": "other"})
    scores = materialise(
        scores.withColumnRenamed("doc_id", "scored_id"), "cross-entropies"
    )
    scored = materialise(
        metadata.join(scores, F.col("doc_id").eqNullSafe(F.col("scored_id"))),
        "scored-documents",
    )

    with_thresholds = join_lookup(
        scored,
        _compute_thresholds(scored.filter("n_words > 0"), tolerance),
        ["language"],
        "left",
    )
    within_threshold = F.coalesce(F.col("cross_entropy") <= F.col("limit"), F.lit(True))
    return with_thresholds.select(
        "doc_id",
        ((F.col("n_words") > 0) & within_threshold).alias("kept"),
        "lang",
        "n_tokens",
        F.pow(10.0, "cross_entropy").alias("perplexity"),
        F.pow(10.0, "limit").alias("threshold"),
        "role",
    )
