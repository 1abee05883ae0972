"""Quality rules whose thresholds adapt to each language and source.

Signal distributions differ between German and English, or between a forum and a code host. Each signal is therefore
sketched per language and source, and a document is rejected if it lies far outside its group's interquartile range
(IQR). Unlike a fixed percentile cutoff, this rejects nothing from a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import quantiles
from tallycast.llm.arrays import get_string_buffers, run_start_mask, segment_sums, mix64
from tallycast.llm.tables import null_safe_key, materialise, row_as_struct
from tallycast.llm.tasks import SLICE_BYTES, prepare_workers, spans
from tallycast.llm.words import WORD_PATTERN, Words
from tallycast.operators.skew import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letterless_words",
    "n_stutters",
    "top_word_count",
)


@dataclass(frozen=True)
class Rule:
    """A signal, the ratio of two :data:`COUNT_COLUMNS`, with an upper threshold and, if ``two_sided``, a lower one.

    ``least_spread`` is a floor on the IQR, for groups in which most documents have the same value.
    """

    signal: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0.075),
    Rule("letterless_words", "n_letterless_words", "n_words", 0.075),
    Rule("stutter", "n_stutters", "n_words", 0.06),
    Rule("top_word", "top_word_count", "n_words", 0.06),
)


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Flag words in n-grams that repeat within their text. Candidates are found by hash, then compared exactly."""
    num_windows = max(0, len(words.codes) - REPEAT_WINDOW + 1)
    hashes = words.owners[:num_windows].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = mix64(hashes) + words.codes[offset : offset + num_windows].astype(
            np.uint64
        )
    starts = np.flatnonzero(
        words.owners[:num_windows] == words.owners[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    is_run_start = run_start_mask(hashes[starts])
    candidates = starts[~(is_run_start & np.roll(is_run_start, -1))]

    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    windows = np.column_stack([words.owners[candidates], words.codes[positions]])
    window_keys = windows.view(f"V{windows.itemsize * windows.shape[1]}").ravel()
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[positions[counts[inverse] > 1]] = True
    return is_repeated


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct line counts per text, ignoring lines without words."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    deduped_text_indices = np.unique(text_indices << 32 | line_codes) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def count_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the :data:`COUNT_COLUMNS` for each text. Texts must not be null."""
    words = Words.of(texts)
    vocab_bytes, vocab_offsets = get_string_buffers(words.dictionary)
    num_lines, num_distinct_lines = _line_counts(texts)

    def sum_per_text(vocab_values) -> np.ndarray:
        return segment_sums(np.asarray(vocab_values)[words.codes], words.offsets)

    text_word_keys = words.owners.astype(np.int64) << 32 | words.codes
    unique_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, unique_keys >> 32, frequencies)

    counts = {
        "n_words": words.lengths,
        "word_chars": sum_per_text(pc.utf8_length(words.dictionary)),
        "n_symbols": sum_per_text(
            segment_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
        ),
        "n_dup_lines": num_lines - num_distinct_lines,
        "n_repeat_words": segment_sums(_repeated_word_mask(words), words.offsets),
        "n_lines": num_lines,
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.dictionary, r"\pL"))
        ),
        "n_stutters": segment_sums(~run_start_mask(text_word_keys), words.offsets),
        "top_word_count": top_word_counts,
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_batch(texts: pa.Array) -> pa.Array:
    sizes = pc.binary_length(texts).to_numpy()
    return pa.concat_arrays(
        [count_signals(texts[span]) for span in spans(sizes, SLICE_BYTES)]
    )


def compute_metrics(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the :data:`COUNT_COLUMNS` and ``base_failed`` per input row.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line, ``n_repeat_words`` the words in repeated 8-grams, and ``n_stutters`` the words equal to the previous
    word. ``base_failed`` flags texts rejected regardless of group: fewer than 20 words, or over 30% of them repeated.
    """
    prepare_workers(docs.sparkSession)
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for filters.
    count_udf = F.arrow_udf(
        _count_batch, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    ).asNondeterministic()
    counts = count_udf(F.coalesce("text", F.lit(""))).alias("counts")
    with_counts = docs.select(
        F.col("doc_id").cast("long"), "lang", "source", *extra_cols, counts
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = with_counts.select("*", "counts.*").drop("counts")
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from the documents that pass the base rules.

    Sketches from multiple batches can be stored, and their union passed to :func:`fit_thresholds`.
    """
    signal_map = F.create_map(
        *(column for rule in rules for column in (F.lit(rule.signal), rule.value()))
    )
    signals = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", F.explode(signal_map).alias("signal", "value")
    )
    return quantiles.build_sketch(signals, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    tolerance: float = 4.0,
    shrinkage_size: int = 100,
) -> DataFrame:
    """Compute each signal's thresholds, ``<signal>_low`` and ``<signal>_high``, per ``lang`` and ``source``.

    Thresholds lie ``tolerance`` times the IQR beyond the quartiles. Each group's quartiles are shrunk towards the
    pooled quartiles of its language. The two have equal weight in a group of ``shrinkage_size`` documents; the group's
    own quartiles dominate in much larger groups, and the pooled quartiles in very small ones.
    """
    per_group = quantiles.estimate_quantiles(
        sketches, ["lang", "source", "signal"], first=0.25, third=0.75
    )
    pooled = quantiles.estimate_quantiles(
        sketches, ["lang", "signal"], pooled_first=0.25, pooled_third=0.75
    )
    join_key = null_safe_key("lang", "signal").alias("pool")
    quartiles = per_group.select("*", join_key).join(
        pooled.select(join_key, "pooled_first", "pooled_third"), "pool"
    )

    weight = 1 / (1 + (shrinkage_size / F.col("count")) ** 2)
    q1, q3 = (
        weight * F.col(name) + (1 - weight) * F.col(f"pooled_{name}")
        for name in ("first", "third")
    )
    threshold_cols = []
    for rule in rules:
        margin = tolerance * F.greatest(q3 - q1, F.lit(rule.least_spread))
        bounds = {
            "low": q1 - margin if rule.two_sided else F.lit(0.0),
            "high": q3 + margin,
        }
        for side, bound in bounds.items():
            threshold_cols.append(
                F.max(F.when(F.col("signal") == rule.signal, bound)).alias(
                    f"{rule.signal}_{side}"
                )
            )
    return quartiles.groupBy("lang", "source").agg(*threshold_cols)


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``kept`` and ``outliers``, which lists out-of-range signals. Groups without thresholds have no outliers."""
    join_key = null_safe_key("lang", "source").alias("group")
    threshold_lookup = thresholds.select("*", join_key).drop("lang", "source")
    joined = join_lookup(
        metrics.select("*", join_key), threshold_lookup, ["group"], "left"
    )
    violations = [
        F.when(
            ~rule.value().between(
                F.col(f"{rule.signal}_low"), F.col(f"{rule.signal}_high")
            ),
            rule.signal,
        )
        for rule in rules
    ]
    outliers = F.concat_ws(",", *violations)
    passes_rules = ~F.col("base_failed") & (outliers == "")
    return joined.select(
        *metrics.columns, passes_rules.alias("kept"), outliers.alias("outliers")
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 4.0
) -> DataFrame:
    """Return the :func:`compute_metrics` rows plus ``kept`` and ``outliers``, using thresholds fitted on ``docs``.

    Null and empty texts fail the base rules. Duplicate rows each count in the sketches and get the same result.
    """
    metrics = materialise(compute_metrics(docs), "quality-signals")
    sketches = materialise(sketch_signals(metrics, rules), "quality-sketches")
    return apply_thresholds(metrics, fit_thresholds(sketches, rules, tolerance), rules)


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 4.0
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`. Metrics are computed twice to avoid shuffling the texts."""
    thresholds = fit_thresholds(
        materialise(sketch_signals(compute_metrics(docs), rules), "quality-sketches"),
        rules,
        tolerance,
    )
    return (
        apply_thresholds(compute_metrics(docs, row_as_struct(docs)), thresholds, rules)
        .filter("kept")
        .select("document.*")
    )
