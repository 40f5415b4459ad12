import os

import pytest


@pytest.fixture()
def documents(spark):
    """Small tables of documents from (doc_id, text) or (doc_id, text, lang, source), with the usual columns."""

    def make(rows):
        full = [(*r, *("en", "web")[len(r) - 2 :]) for r in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string")

    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Rows that every operator has to take: NULLs, no words, repeated rows, other alphabets, a very long word.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (5, "one"), (6, "É ß 中文   x"), (None, "no id"), (7, "w" * 50_000)]


@pytest.fixture()
def odd(documents):
    return documents([*ODD, (8, "a b c " * 20_000, None, None)])
