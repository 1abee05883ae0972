import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallycast.llm import bpe, fragments, queries, records
from tallycast.llm.arrays import get_string_buffers
from tallycast.llm.merges import MergeTable
from tests.llm.corpus import collect_by_doc_id, read_table_rows

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　aZé×÷漢1٣.,!#_'<|>🙂",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
    "ing",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeTokenizer(fragments.read_tokenizer_json())


@pytest.fixture(scope="module")
def record_encoder():
    return records._library_encoder(fragments.read_tokenizer_json())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_query_matches_reference_tokenizer(spark, corpus, tokenizer):
    expected = {}
    for row in read_table_rows(corpus):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[row["doc_id"]] = (
            row["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(decoded),
        )
    assert collect_by_doc_id(queries.bpe_round_trip(spark, corpus)) == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_tokenizer(codec, record_encoder, tokenizer, texts):
    ids = codec.encoder().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert record_encoder.encode(pa.array(texts, pa.string())) == ids
    assert codec.decode(ids).to_pylist() == texts


def test_decode_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(12))
        for _ in range(300)
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, 64, -5])]
    decoded = collect_by_doc_id(
        bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    )
    assert [decoded[doc_id].text for doc_id in range(300)] == tokenizer.decode_batch(
        sequences, False
    )
    assert (decoded[-1].text, decoded[-2].text) == ("", "a")


def test_merge_fallback_runs_only_for_words_with_invalid_token_pairs(
    codec, monkeypatch
):
    merged_words = []
    original_merge = codec.table.merge
    words = [
        f" {left}{right}".encode()
        for left in ("the", "inth", "ere")
        for right in ("", "aning", "ndha", "st")
    ]
    candidate_tokens, offsets = codec.table.propose(
        *get_string_buffers(pa.array(words))
    )
    mismatched_words = [
        word
        for word, tokens in zip(words, np.split(candidate_tokens, offsets[1:-1]))
        if tokens.tolist() != original_merge(word)
    ]
    monkeypatch.setattr(
        codec.table,
        "merge",
        lambda word: merged_words.append(word) or original_merge(word),
    )
    codec.table.encode(*get_string_buffers(pa.array(words)))
    assert merged_words == mismatched_words and 0 < len(mismatched_words) < len(words)


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    vocabulary = {bytes([byte]): byte for byte in range(256)}
    token_pool = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(token_pool, k=2)
        if left + right not in vocabulary and len(left + right) < 7:
            vocabulary[left + right] = len(vocabulary)
            token_pool.append(left + right)
            merges.append((left, right))

    def reference_encode(word: bytes) -> list[int]:
        symbols = [bytes([byte]) for byte in word]
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [vocabulary[symbol] for symbol in symbols]

    words = [bytes(rng.choices(b"ab", k=rng.randrange(14))) for _ in range(400)]
    tokens, offsets = MergeTable(vocabulary, merges).encode(
        *get_string_buffers(pa.array(words))
    )
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
    ] == list(map(reference_encode, words))


def test_fragment_cache_eviction_does_not_change_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_FRAGMENTS", 8)
    encoder = bpe.BpeTokenizer(fragments.read_tokenizer_json()).encoder()
    for i in range(10):
        text = " ".join(f"word{i * 3 + offset}" for offset in range(6))
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        fragments.read_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    config = json.loads(fragments.read_tokenizer_json())
    config["added_tokens"][0]["content"] = "two words"
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="beyond one fragment"):
        fragments.read_tokenizer_json(str(tmp_path / "tokenizer.json"))
