"""Corpus preprocessing for language-model training: filtering, deduplication, mixing, scoring and tokenisation.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns; some also read ``lang`` or
``source``. Unless documented otherwise:

* Words are delimited by ASCII whitespace (the space and U+0009 to U+000D).
* Null text is treated as empty, and text is never truncated.
* A null ``doc_id``, ``lang`` or ``source`` is treated as a regular value.
* Extra columns are ignored regardless of name, and operators that return documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Most operators trigger Spark jobs eagerly and store intermediate tables under ``spark.checkpoint.dir``.
"""
