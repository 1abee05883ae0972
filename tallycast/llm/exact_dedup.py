"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Each text is split at boundaries chosen by a content hash, and its recipe is the ordered list of its chunk identifiers.
Two texts are equal if and only if their recipes are. Distinct chunks are shuffled once to check for hash collisions.
Later stages shuffle only recipes, which are about 1% of the size of the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.llm.tables import materialise, row_as_struct, with_group_representative
from tallycast.operators.skew import join_lookup

# Whitespace runs other than a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Candidate chunk boundaries: after a sentence terminator, or after 256 characters without one.
_SENTENCE = r"[^.!?。]{1,256}+[.!?。]?|[.!?。]"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each whitespace run to a single space. Null becomes the empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE, " ")


def with_chunks(texts: DataFrame, sentences_per_chunk: int) -> DataFrame:
    """Add ``chunks`` by splitting ``text`` after each sentence whose hash is divisible by ``sentences_per_chunk``.

    A boundary does not depend on the preceding sentences, so an edit changes only the chunks that it touches.
    """
    sentences = F.col("sentences")

    def is_chunk_end(position: Column) -> Column:
        return (position == F.size(sentences)) | (
            F.xxhash64(F.get(sentences, position - 1)) % sentences_per_chunk == 0
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), F.lit(0))
        return F.array_join(F.slice(sentences, start + 1, end - start), "")

    return (
        texts.withColumn("sentences", F.regexp_extract_all("text", F.lit(_SENTENCE), 0))
        .withColumn(
            "ends",
            F.filter(F.transform(sentences, lambda _, index: index + 1), is_chunk_end),
        )
        .select(*texts.columns, F.transform("ends", build_chunk).alias("chunks"))
    )


def fingerprint_documents(
    docs: DataFrame, sentences_per_chunk: int = 16, fingerprint_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` of the normalised text, and ``recipe`` for each input row.

    A recipe holds the chunk ``fingerprints`` in order. If different chunks share a fingerprint, each gets a variant
    number, and the recipe's ``variants`` record which variant occurs at each affected position.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    texts = docs.select(
        F.col("doc_id").cast("long"), normalise_whitespace("text").alias("text")
    )
    chunked = with_chunks(texts, sentences_per_chunk).withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    fingerprinted = chunked.select(
        "doc_id", "text_sha256", F.transform("chunks", hash_chunk).alias("fingerprints")
    )

    # Use an outer explode so Spark doesn't infer a filter that would normalise and chunk every text a second time.
    chunks = chunked.select(
        "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.filter(F.col("position").isNotNull()).withColumn(
        "fingerprint", hash_chunk(F.col("chunk"))
    )
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = materialise(
        distinct_chunks.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .drop("count"),
        "ambiguous-chunks",
    )

    empty_variants = F.array().cast("array<struct<position: int, variant: int>>")
    if collisions.isEmpty():
        fingerprinted = fingerprinted.withColumn("variants", empty_variants)
    else:
        fingerprinted = _resolve_hash_collisions(
            fingerprinted, join_lookup(chunks, collisions, ["fingerprint"], "semi")
        )
    recipe = F.struct(
        "fingerprints", F.coalesce("variants", empty_variants).alias("variants")
    )
    return materialise(
        fingerprinted.select("doc_id", "text_sha256", recipe.alias("recipe")), "recipes"
    )


def _resolve_hash_collisions(
    fingerprinted: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Number the chunks that share a fingerprint in text order, and add these ``variants`` to each document."""
    doc_key = F.struct("doc_id", "text_sha256").alias("owner")
    collisions = materialise(
        collisions.select(doc_key, "position", "fingerprint", "chunk").distinct(),
        "doubtful-chunks",
    )
    variant = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    chunk_variants = (
        collisions.select("fingerprint", "chunk")
        .distinct()
        .select("chunk", variant.alias("variant"))
    )
    variants = F.sort_array(F.collect_list(F.struct("position", "variant"))).alias(
        "variants"
    )
    doc_variants = (
        collisions.join(chunk_variants, "chunk").groupBy("owner").agg(variants)
    )
    return fingerprinted.select("*", doc_key).join(doc_variants, "owner", "left")


def find_exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 16, fingerprint_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for each input row.

    Texts are duplicates if they are identical after whitespace normalisation. The smallest ``doc_id`` in each group
    is kept. Null and empty texts form one group. Repeated rows all count towards ``group_size`` and get the same
    result. A null id is kept only if its group has no other id. The chunking and hashing parameters don't affect
    the groups.
    """
    grouped = with_group_representative(
        fingerprint_documents(docs, sentences_per_chunk, fingerprint_bits), ["recipe"]
    )
    return grouped.select(
        "doc_id",
        F.col("leader").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("leader")).alias("kept"),
        "text_sha256",
        F.size("recipe.fingerprints").alias("n_chunks"),
    )


def drop_exact_duplicates(docs: DataFrame, sentences_per_chunk: int = 16) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` for each distinct text, breaking ties arbitrarily.

    Rows are filtered by id where possible. Only rows with a non-unique or null id have their text hashed again.
    """
    dedup_results = materialise(
        find_exact_duplicates(docs, sentences_per_chunk), "copy-verdicts"
    )
    is_ambiguous = (F.count("*") > 1) | F.isnull("doc_id")
    ids = dedup_results.groupBy("doc_id").agg(
        is_ambiguous.alias("shared"), F.bool_and("kept").alias("kept")
    )
    ids = materialise(ids.filter("shared OR NOT kept"), "unsettled-ids")
    rows = docs.select(F.col("doc_id").cast("long"), row_as_struct(docs))
    deduplicated = join_lookup(
        rows.dropna(subset="doc_id"), ids.select("doc_id"), ["doc_id"], "anti"
    ).select("document.*")
    if ids.filter("shared").isEmpty():
        return deduplicated

    def build_doc_key(text_sha256: Column) -> Column:
        return F.struct("doc_id", text_sha256.alias("text_sha256")).alias("identity")

    ambiguous = join_lookup(rows, ids.filter("shared"), ["doc_id"], "semi").union(
        rows.filter(F.isnull("doc_id"))
    )
    ambiguous = ambiguous.select(
        build_doc_key(F.sha2(normalise_whitespace("document.text"), 256)), "document"
    )
    keys_to_keep = (
        dedup_results.filter("kept")
        .select(build_doc_key(F.col("text_sha256")))
        .distinct()
    )
    return deduplicated.union(
        ambiguous.dropDuplicates(["identity"])
        .join(keys_to_keep, "identity")
        .select("document.*")
    )
