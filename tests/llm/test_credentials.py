"""All credentials, hosts and accounts in this file are fake test data."""

import hashlib
import random
import re

from tallycast.llm import credentials, queries
from tests.llm.corpus import (
    collect_by_doc_id,
    write_data_folder,
    create_documents_df,
    read_table_rows,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "madeUp0Key" * 4

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def assert_base_spans(spark, data_dir: str) -> None:
    results = collect_by_doc_id(queries.secret_spans(spark, data_dir))
    rows = read_table_rows(data_dir)
    assert len(results) == len(rows)
    for row in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                BASE_PATTERNS.items()
            )
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        expected_spans, actual = [span[2] for span in spans], results[row["doc_id"]]
        assert actual[1:5] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ), row["text"]
        assert [
            span
            for span in actual.spans.split(",")
            if span.partition(":")[0] in BASE_PATTERNS
        ] == expected_spans


def collect_detected_spans(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    results = collect_by_doc_id(
        credentials.find_secrets(create_documents_df(spark, texts))
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in results[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]


def test_base_spans_match_reference_regexes(spark, corpus):
    assert_base_spans(spark, corpus)


def test_base_spans_with_dense_and_overlapping_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd",
        *"=: \"'",
        "abc",
        "0f" * 6,
        "AKIA",
        "X9" * 8,
        *"🙂é\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)]
    assert_base_spans(
        spark,
        write_data_folder(tmp_path, [*texts, "token=token: abcdefgh", "f" * 100_000]),
    )


def test_low_confidence_matches_require_nearby_related_match_in_same_scope(spark):
    cases = {
        f"{FAKE_SECRET_KEY} alone": [],
        "user=alice host=db.example.test": [],
        f"https://example.test/{FAKE_SECRET_KEY}": [],
        f"🙂 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"[one]\n{FAKE_ACCESS_KEY_ID}\n[two]\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        FAKE_ACCESS_KEY_ID
        + " " * 256
        + FAKE_SECRET_KEY: [
            ("access", FAKE_ACCESS_KEY_ID),
            ("random_key", FAKE_SECRET_KEY),
        ],
        FAKE_ACCESS_KEY_ID
        + " " * 257
        + FAKE_SECRET_KEY: [("access", FAKE_ACCESS_KEY_ID)],
        f"pwd=abc {FAKE_SECRET_KEY}": [],
        "Server=db.test;User=bob;Pwd=x1!": [
            ("endpoint", "Server=db.test"),
            ("account", "User=bob"),
            ("passphrase", "Pwd=x1!"),
        ],
        "login: eve password: 123": [
            ("account", "login: eve"),
            ("passphrase", "password: 123"),
        ],
        "token=abcdef12 for https://api.test/v1": [
            ("assign", "token=abcdef12"),
            ("endpoint", "https://api.test/v1"),
        ],
        "pg://amy:s3cr@db.test": [("url_user", "amy"), ("url_password", "s3cr")],
    }
    assert dict(zip(cases, collect_detected_spans(spark, list(cases)))) == cases


def test_detects_all_spans_in_large_credential_dump(spark):
    (spans,) = collect_detected_spans(
        spark, ["".join(f"user=u{i} pwd=p{i}\n" for i in range(5000))]
    )
    assert len(spans) == 10_000 and spans[-1] == ("passphrase", "pwd=p4999")
