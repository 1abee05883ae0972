import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, write_data_folder, generate_text


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write each edge-case text twice alongside regular texts, with random IDs and some null languages and sources."""
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(rng, rng.randint(1, 300)) for _ in range(60)
    ]
    langs, sources = (
        rng.choices(values, k=len(texts))
        for values in (["en", "de", None], ["b", "B", "é", "", None])
    )
    return write_data_folder(
        tmp_path_factory.mktemp("odd"),
        texts,
        rng.sample(range(-500, 500), len(texts)),
        langs,
        sources,
    )


@pytest.fixture(params=["sample_data", "odd_corpus"])
def corpus(request):
    """Parametrise a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
