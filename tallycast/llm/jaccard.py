"""Exact Jaccard similarity self-join on word n-grams using vertical partitioning (based on Rong et al., 2017).

The global shingle ordering is partitioned into fragments, and each set is split into one segment per fragment.
Overlaps are counted per fragment and then summed: first between each document and the rest of the corpus, which
prunes most documents, and then for each candidate pair.

Candidate pairs share one of their rarest shingles and pass the length and positional filters (Xiao et al., 2008).
None of these filters produces false negatives. Identical sets are processed once. Nothing is sampled or capped, so
the only source of error is a 64-bit fingerprint collision between two different shingles in a pair.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm import shingles
from tallycast.llm.components import connected_components
from tallycast.llm.parcels import restore_null_id, select_texts_with_filled_ids
from tallycast.llm.tables import (
    materialise,
    stored_briefly,
    row_as_struct,
    with_group_representative,
)
from tallycast.operators.skew import join_lookup

_PAIR_PARTITION_BITS = 3


@dataclass(frozen=True)
class _Join:
    """Materialised intermediate state of a similarity join.

    ``sizes`` covers every document. ``members`` maps each unpruned document to the representative (``leader``) of its
    group of identical sets. ``sets`` holds the shingles that each representative shares with another, rarest first.
    """

    threshold: Fraction
    sizes: DataFrame
    members: DataFrame
    sets: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, width: int, similarity: float) -> "_Join":
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1"
            )
        threshold = Fraction(similarity).limit_denominator(10**6)
        texts = select_texts_with_filled_ids(docs)
        sizes = materialise(shingles.compute_corpus_overlap(texts, width), "set-sizes")
        is_candidate = (F.col("size") > 0) & (
            _meets_threshold(F.col("shared"), F.col("size"), threshold)
            | (F.col("n_rows") > 1)
        )
        candidate_texts = join_lookup(
            texts, sizes.filter(is_candidate).select("doc_id"), ["doc_id"], "semi"
        )

        with stored_briefly(
            shingles.build_shingle_table(candidate_texts, width), "shingle-sets"
        ) as shingle_sets:
            largest_sets = shingle_sets.groupBy("doc_id").agg(
                F.max(F.struct("size", "digest")).alias("set")
            )
            members = materialise(
                with_group_representative(
                    largest_sets.select("doc_id", "set.*"), ["digest"]
                ),
                "equal-sets",
            )
            representatives = shingle_sets.join(
                members.filter("doc_id = leader"), ["doc_id", "digest"], "semi"
            )
            with stored_briefly(
                representatives.dropDuplicates(["doc_id", "digest"]), "distinct-sets"
            ) as distinct_sets:
                sets = _sort_shingles_by_frequency(distinct_sets).filter(
                    _meets_threshold(F.size("shared"), F.col("size"), threshold)
                )
                return cls(
                    threshold, sizes, members, materialise(sets, "shared-shingles")
                )

    def prefixes(self) -> DataFrame:
        """Return the prefix filter entries: the shingles that could be a set's first match with a similar set.

        ``remaining`` bounds the overlap from that position on, which limits the other set's size to ``max_partner``.
        """
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        size = F.col("size")
        max_misses = F.size("shared") - F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("shared", 1, (max_misses + 1).cast("int"))
        entries = self.sets.select(
            "doc_id", size, F.size("shared").alias("count"), F.posexplode(prefix)
        )
        entries = entries.selectExpr(
            "col AS shingle", "doc_id", "size", "CAST(count - pos AS long) AS remaining"
        )
        return entries.withColumn(
            "max_partner",
            F.expr(f"remaining * {numerator + denominator} div {numerator}") - size,
        )

    def star_candidates(self) -> DataFrame:
        """Pair each prefix entry with its shingle's hub, the set with the highest ``remaining / size``.

        These pairs connect most near-duplicates.
        """
        entries = self.prefixes()
        hub_sort_key = F.struct(
            F.col("remaining") / F.col("size"), "doc_id", "size", "max_partner"
        )
        hubs = materialise(
            entries.groupBy("shingle").agg(F.max(hub_sort_key).alias("hub")), "hubs"
        )
        pair_filter = "doc_id != hub.doc_id AND size <= hub.max_partner AND hub.size <= max_partner"
        return (
            entries.join(hubs, "shingle")
            .filter(pair_filter)
            .select("hub.doc_id", "doc_id")
        )

    def all_candidates(self, components: DataFrame | None = None) -> DataFrame:
        """Return all pairs that pass the filters, excluding pairs already connected in ``components``.

        Each entry is first joined to its shingle's summaries, one per size and component, and only then to the members
        of the matching summaries. This avoids a quadratic self-join within a large component.
        """
        entries = self.prefixes()
        if components is None:
            entries = entries.withColumn("component", F.col("doc_id"))
        else:
            entries = entries.join(
                components.toDF("doc_id", "component"), "doc_id", "left"
            )
        entries = materialise(
            entries.withColumn("component", F.coalesce("component", "doc_id")),
            "prefixes",
        )

        group_keys = ["shingle", "other_size", "other_component"]
        smaller = entries.filter("max_partner >= size").select(
            "shingle", "size", "component", "doc_id", "max_partner"
        )
        smaller = smaller.toDF(*group_keys, "other_id", "other_max_partner")
        summaries = materialise(
            smaller.groupBy(*group_keys).agg(
                F.max("other_max_partner").alias("widest")
            ),
            "prefix-summaries",
        )
        pair_filter = "if(other_size = size, other_component < component, other_size < size AND other_component != component)"
        probes = entries.join(summaries, "shingle").filter(
            f"{pair_filter} AND other_size <= max_partner AND size <= widest"
        )
        return (
            probes.join(smaller, group_keys)
            .filter("size <= other_max_partner")
            .select("other_id", "doc_id")
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""

        def get_segment(fragment: Column) -> Column:
            return F.filter(
                "shared",
                lambda key: F.shiftrightunsigned(key, 64 - _PAIR_PARTITION_BITS)
                == fragment,
            )

        segment_array = F.transform(
            F.sequence(F.lit(0), F.lit(2**_PAIR_PARTITION_BITS - 1)), get_segment
        )
        segments = self.sets.select(
            "doc_id", "size", F.posexplode_outer(segment_array)
        ).filter(F.size("col") > 0)
        left, right = (
            segments.toDF(f"{side}_id", f"{side}_size", "fragment", side)
            for side in ("left", "right")
        )

        pairs = (
            candidates.toDF("a", "b")
            .selectExpr("least(a, b) AS left_id", "greatest(a, b) AS right_id")
            .distinct()
        )
        segment_pairs = pairs.join(left, "left_id").join(
            right, ["right_id", "fragment"]
        )
        overlap = F.sum(F.size(F.array_intersect("left", "right")))
        pair_overlaps = segment_pairs.groupBy("left_id", "right_id").agg(
            overlap.alias("n_common"),
            (F.max("left_size") + F.max("right_size") - overlap).alias("n_union"),
        )
        return pair_overlaps.filter(
            _meets_threshold(F.col("n_common"), F.col("n_union"), self.threshold)
        )

    def membership(self) -> DataFrame:
        joined = self.sizes.join(
            self.members.selectExpr("doc_id", "size AS n_shingles", "leader"),
            "doc_id",
            "left",
        )
        return joined.selectExpr(
            "doc_id",
            "nvl(n_shingles, size) AS n_shingles",
            "nvl(leader, doc_id) AS leader",
        )


def _meets_threshold(overlap: Column, total: Column, threshold: Fraction) -> Column:
    return overlap.cast("long") * threshold.denominator >= total * threshold.numerator


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    counts = materialise(
        postings.groupBy("shingle").count().filter("count > 1"), "shingle-counts"
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    return (
        postings.join(counts, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(sorted_shingles)
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its set's representative.

    The pairs have ``left_id``, ``right_id``, ``n_common`` and ``n_union``; the mapping has ``doc_id``, ``n_shingles``
    and ``leader``. Near-duplicates produce quadratically many pairs, so use :func:`find_similar_groups` if only the
    groups are needed.
    """
    join = _Join.prepare(docs, width, similarity)
    pairs = join.links(join.all_candidates()).withColumn(
        "right_id", restore_null_id("right_id")
    )
    return pairs, join.membership().select(
        restore_null_id("doc_id"), "n_shingles", restore_null_id("leader")
    )


def find_similar_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the smallest id in the connected component, for each ``doc_id``.

    A shingle set holds a text's distinct n-grams of ``width`` words, with ASCII letters lowercased; a shorter text is
    a single shingle. Two documents are connected if their Jaccard similarity is at least ``similarity``. Null texts
    and texts without words match nothing. For rows that share an id, the largest set is used. A null id sorts last.

    The first pass compares each set with a few hubs. The second compares all candidates that aren't connected yet, so
    the result equals an all-pairs comparison, while the cost of a near-duplicate group is linear in its size.
    """
    join = _Join.prepare(docs, width, similarity)
    components = connected_components(join.links(join.star_candidates()))
    new_edges = materialise(
        join.links(join.all_candidates(components)).select("left_id", "right_id"),
        "further-links",
    )
    if not new_edges.isEmpty():
        components = connected_components(components.union(new_edges))
    assignments = join.membership().join(
        components.toDF("leader", "component"), "leader", "left"
    )
    assignments = assignments.withColumn(
        "component_id", F.coalesce("component", "leader")
    )
    return assignments.select(
        restore_null_id("doc_id"), "n_shingles", restore_null_id("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the documents with the smallest id in each :func:`find_similar_groups` group, and rows with a null id."""
    duplicate_ids = (
        find_similar_groups(docs, width, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long"), row_as_struct(docs))
    return join_lookup(rows, duplicate_ids, ["doc_id"], "anti").select("document.*")
