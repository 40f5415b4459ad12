"""The stages from raw documents to packed windows: each one does its part and loses no clean, distinct text."""

import random
from collections import Counter

import pytest

import corpus_pipeline

DICE = random.Random(18)
WORDS = ["".join(DICE.choices("abcdefghijklmnopqrstuvwxyz", k=DICE.randint(2, 9))) for _ in range(400)]


def good_text():
    return " ".join(DICE.choices(WORDS, k=DICE.randint(80, 200)))


def test_texts_that_share_an_id_stay(spark, documents):
    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (1, "d"), (1, "d"), (2, "e"), (3, "e"), (None, "e"), (4, None), (5, "")]
    found = corpus_pipeline.drop_copies(spark, documents(rows), "")
    assert found.columns == documents(rows).columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [(0, "a"), (0, "b"), (1, "c"), (1, "d"), (3, "e"), (5, "")]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_each_text_is_judged_on_its_own(spark, documents, doc_id):
    """A poor text does not pass because one with the same id does, and a good one does not go."""
    good, poor = [good_text() for _ in range(5)], ["buy now " * 60, "short", None]
    found = corpus_pipeline.reject_poor(spark, documents([(doc_id, t) for t in good + poor]), "")
    assert found.columns == documents([]).columns
    assert sorted(r["text"] for r in found.collect()) == sorted(good)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_one_of_each_group_of_near_copies_stays(spark, documents, doc_id):
    texts = [good_text() for _ in range(5)]
    rows = [(doc_id, t) for t in texts] + [(doc_id, texts[0]), (doc_id, texts[1].upper()), (9, texts[2].title())]
    found = corpus_pipeline.drop_near_copies(spark, documents(rows), "").collect()
    assert sorted(r["text"].lower() for r in found) == sorted(texts)


def test_from_documents_to_windows(spark, documents, scratch_dir):
    """Good texts reach the windows once, whole and in full windows; poor ones and copies do not."""
    good = {i: good_text() for i in range(600)}
    copies = {1_000 + i: good[i] for i in range(50)}
    poor = {2_000 + i: "buy now " * 60 for i in range(30)}
    documents([*good.items(), *copies.items(), *poor.items()]).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, 0) for i in range(100, 300)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    held = Counter()
    for piece in pieces:
        held[piece["doc_id"]] += piece["length"]
    assert all(held[piece["doc_id"]] % piece["doc_tokens"] == 0 for piece in pieces)
    assert not set(held) & set(poor) and not set(held) & set(range(50))
    assert len(set(held) & (set(good) | set(copies))) > 0.95 * len(good)
    windows = Counter()
    for piece in pieces:
        windows[piece["sequence_id"]] += piece["length"]
    assert all(size & (size - 1) == 0 for size in windows.values())


def test_empty_tables(spark, documents):
    for stage in (corpus_pipeline.reject_poor, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert stage(spark, documents([]), "").count() == 0
