import re

import pytest
from tokenizers import Tokenizer

from mailtide.llm.tokens import resolve_tokenizer_path
from mailtide.sources.scratch import ScratchDir
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows():
    return corpora.make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpora.make_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.make_documents_df(spark, [], "lang", "source", "n_chars")


@pytest.fixture(scope="session")
def blank_docs(spark):
    return corpora.make_documents_df(spark, [(1, None), (2, "")], "lang")


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that calls ``tokenizers`` directly and appends EOS token id 2."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def broadcast_keys(monkeypatch):
    """Record the first join key of every broadcast join planned for an intermediate table."""
    join_keys = set()
    original_store = ScratchDir.store

    def store_spy(scratch, df, *layout):
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_keys.update(re.findall(r"BroadcastHashJoin \[(\w+)", plan))
        return original_store(scratch, df, *layout)

    monkeypatch.setattr(ScratchDir, "store", store_spy)
    return join_keys
