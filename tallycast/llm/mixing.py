"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Every document is first repeated once for each full epoch that fits into its source's target. The remainder is sampled
without replacement, with an inclusion probability that increases with the document's priority. Documents are ranked
by the odds of a uniform random draw divided by their inclusion odds, and the first N are selected for a fixed N.

Targets are measured in words, so a few long documents could push a fixed-size sample far off target. Each source is
therefore stratified by document length, and each stratum's rounding error is carried into the next shorter one.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.draws import UniformSampler
from tallycast.llm.tables import null_safe_key, materialise, row_as_struct
from tallycast.llm.words import count_words
from tallycast.operators.ranking import add_running_sums
from tallycast.operators.skew import join_lookup

_STRATA_PER_DOUBLING = 8

# Word count at which the default priority is 0.5. The priority approaches 1 for longer documents.
_REFERENCE_WORD_COUNT = 200


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return a ``weight`` per ``source``, cycling through ``pattern`` with sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("everything", F.lit(0))
    ranked = add_running_sums(
        sources, ["everything"], [F.asc_nulls_last("source")], number=F.lit(1)
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        weights[((F.col("number") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` times the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source size. The excess is redistributed until none exceeds its cap.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight, num_capped = sources.select(
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.zeroifnull(F.sum(F.when(~is_capped, weight))),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = float(
            (Fraction(budget) * total_words - capped_words) / Fraction(uncapped_weight)
        )
        prev_num_capped = num_capped


def _stratify_documents(
    docs: DataFrame, priority: Column | None, *extra_cols: Column
) -> DataFrame:
    size = F.col("size")
    explicit_priority = (
        F.lit(None)
        if priority is None
        else F.nanvl(priority.cast("double"), F.lit(None))
    )
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        count_words("text").alias("size"),
        explicit_priority.alias("priority"),
        *extra_cols
    )
    length_class = F.floor(F.log2(size + 1) * _STRATA_PER_DOUBLING)
    default_priority = size / (size + _REFERENCE_WORD_COUNT)
    return doc_sizes.withColumns(
        {
            "priority": F.least(
                F.greatest(F.coalesce("priority", default_priority), F.lit(0)), F.lit(1)
            ),
            "length_class": length_class,
            "stratum": null_safe_key("source", length_class),
        }
    )


def _inclusion_probability(priority: Column) -> Column:
    """Return the probability of an extra copy. It lies in [0, 1]; its word-weighted mean per source is ``fraction``."""
    fraction = F.col("fraction")
    return fraction + F.least(fraction, 1 - fraction) * (
        priority - F.col("mean_priority")
    )


def _pareto_key(seed: int) -> Column:
    draw = UniformSampler(seed, F.col("doc_id")).real("mix", 0, 1)
    probability = _inclusion_probability(F.col("priority"))
    return F.coalesce(
        F.try_divide(draw * (1 - probability), (1 - draw) * probability),
        F.lit(float("inf")),
    )


def _with_sample_sizes(strata: DataFrame) -> DataFrame:
    """Convert each stratum's expected word count to a sample size, longest first, carrying the rounding error forward."""

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["expected"]
        mean_size = stratum["words"] / stratum["documents"]
        sample_size = F.least(
            F.greatest(
                F.round(F.try_divide(target_words, mean_size)).cast("long"), F.lit(0)
            ),
            stratum["documents"],
        )
        return F.struct(
            (target_words - sample_size * mean_size).alias("owed"),
            F.array_append(acc["sizes"], sample_size).alias("sizes"),
        )

    expected_words = F.zeroifnull(
        F.col("words") * _inclusion_probability(F.try_divide("priority_words", "words"))
    ).alias("expected")
    stratum = F.struct("length_class", "stratum", "documents", "words", expected_words)
    source_cols = [
        "source",
        "source_size",
        "target",
        "whole",
        "fraction",
        "mean_priority",
    ]
    strata_by_source = strata.groupBy(*source_cols).agg(
        F.sort_array(F.collect_list(stratum), asc=False).alias("strata")
    )
    initial_acc = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("sizes")
    )
    strata_by_source = strata_by_source.withColumn(
        "sample_size", F.aggregate("strata", initial_acc, allocate_stratum)["sizes"]
    )
    exploded = strata_by_source.select(
        *source_cols[1:], F.inline(F.arrays_zip("strata", "sample_size"))
    )
    return exploded.select("strata.stratum", *source_cols[1:], "sample_size")


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per stratum, with its source's statistics and the sort key of its last sampled document."""
    # Sum as decimals so that the sample doesn't depend on row order.
    priority_words = F.sum(
        (F.col("priority") * F.col("size")).cast("decimal(18, 6)")
    ).alias("priority_words")
    strata = doc_sizes.groupBy("source", "length_class", "stratum").agg(
        F.count("*").alias("documents"), F.sum("size").alias("words"), priority_words
    )
    strata = materialise(
        strata.withColumn("source", null_safe_key("source")), "mix-strata"
    )

    weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    weights = weights.groupBy(null_safe_key("source").alias("source")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    mean_priority = F.zeroifnull(
        F.try_divide(F.sum("priority_words").cast("double"), F.sum("words"))
    )
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"), mean_priority.alias("mean_priority")
    )
    sources = materialise(
        sources.join(weights, "source", "left").fillna({"weight": 0.0}), "mix-sources"
    )
    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    sources = compute_source_targets(sources, budget, max_epochs)
    sources = sources.withColumns({"whole": F.floor(epochs), "fraction": epochs % 1})
    strata = materialise(
        _with_sample_sizes(strata.join(sources, "source")), "mix-sample-sizes"
    )

    candidates = join_lookup(doc_sizes, strata.filter("sample_size > 0"), ["stratum"])
    candidates = candidates.select(
        "stratum", "sample_size", _pareto_key(seed).alias("key"), "doc_id"
    )
    ranked = add_running_sums(candidates, ["stratum"], ["key", "doc_id"], rank=F.lit(1))
    cutoffs = ranked.filter("rank = sample_size").selectExpr(
        "stratum", "key AS last_key", "doc_id AS last_id"
    )
    return strata.join(cutoffs, "stratum", "left")


def _with_copy_counts(
    docs: DataFrame, sampling_plan: DataFrame, seed: int
) -> DataFrame:
    sort_key = F.struct(
        _pareto_key(seed).alias("last_key"), F.col("doc_id").alias("last_id")
    )
    is_sampled = F.col("last_key").isNotNull() & (
        sort_key <= F.struct("last_key", "last_id")
    )
    return join_lookup(docs, sampling_plan, ["stratum"], "left").withColumn(
        "copies", F.col("whole") + is_sampled.cast("long")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, word counts (``size``, ``source_size``, ``target``, ``taken``) and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns; a source without a positive weight gets no copies. ``priority``,
    from 0 to 1, raises a document's probability of an extra copy. If it is omitted or null, longer documents are favoured.
    The random draw depends only on ``seed`` and ``doc_id``, so reruns are deterministic, ties go to the smaller id and
    duplicate rows are sampled together. A document with no words only gets one copy per full epoch of its source.
    """
    doc_sizes = materialise(_stratify_documents(docs, priority), "mix-sizes")
    allocated = _with_copy_counts(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, budget, max_epochs, seed),
        seed,
    )
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document by its :func:`allocate_copies` count. The texts are read twice to avoid shuffling them."""
    sampling_plan = _build_sampling_plan(
        materialise(_stratify_documents(docs, priority), "mix-sizes"),
        weights,
        budget,
        max_epochs,
        seed,
    )
    allocated = _with_copy_counts(
        _stratify_documents(docs, priority, row_as_struct(docs)), sampling_plan, seed
    )
    return allocated.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )
