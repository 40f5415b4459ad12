"""Language mixtures: held-out accuracy, texts put together from two languages, and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from portfolio_metrics.llm import language_mixture as module


@pytest.fixture(scope="module")
def learned(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    return module.run_frequencies(documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("doc_id") % 2 == 0)))


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = module.document_languages_job(spark, folder).collect()
    assert len(rows) == len(truth) and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["held_out"]]
    assert 100 < len(held_out) < 300
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) / len(held_out) > 0.98


def test_two_languages_in_one_text_are_both_found(spark, data_root, learned):
    """Texts made up by joining an unseen English document to an unseen German one of about the same length."""
    languages, frequencies = learned
    unseen = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("doc_id % 2 = 1 and n_chars between 800 and 2500")
    texts = {lang: [r["text"][:800] for r in unseen.filter(F.col("lang") == lang).orderBy("doc_id").limit(20).collect()] for lang in ("en", "de")}
    rows = [(i, False, f"{a}\n{b}") for i, (a, b) in enumerate(zip(texts["en"], texts["de"]))]
    got = module.language_mixtures(spark.createDataFrame(rows, "doc_id bigint, held_out boolean, text string"), languages, frequencies).collect()
    near = [r for r in got if set(r["mixture"]) == {"en", "de"} and abs(r["mixture"]["en"] - 0.5) < 0.1]
    assert len(got) >= 15 and len(near) >= 0.9 * len(got)


def test_shares_equal_a_plain_version():
    dice = np.random.default_rng(4)
    sizes, allowed = [5, 1, 9], np.array([[1, 1, 1], [1, 1, 1], [0, 1, 1]], dtype=bool)
    stretches = dice.normal(-100, 3, (sum(sizes), 3))
    starts = np.cumsum([0, *sizes[:-1]])
    shares, likelihoods = module.language_shares(stretches, starts, allowed)
    for t, (start, size) in enumerate(zip(starts, sizes)):
        own = [float(a) / allowed[t].sum() for a in allowed[t]]
        rows = [[math.exp(x + 100) for x in row] for row in stretches[start : start + size]]
        for _ in range(module.STEPS):
            parts = [[s * x / sum(p * y for p, y in zip(own, row)) for s, x in zip(own, row)] for row in rows]
            own = [sum(p[k] for p in parts) / size for k in range(3)]
        assert shares[t] == pytest.approx(own)
        assert likelihoods[t] == pytest.approx(sum(math.log(sum(s * x for s, x in zip(own, row))) - 100 for row in rows))


def test_odd_rows_and_no_lessons(spark, odd, learned):
    documents = odd.withColumns({"held_out": F.lit(False), "score": F.lit("clash")})
    rows = module.language_mixtures(documents, *learned).collect()
    assert len(rows) == odd.count()
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in rows)
    nothing = module.run_frequencies(odd.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in module.language_mixtures(documents, *nothing).collect()} == {("und", 0.0)}


def test_long_texts_are_read_in_pieces_without_a_seam(monkeypatch):
    text = ("éa bc, def 7 ghij\n" * 50).encode()
    whole = np.concatenate(list(module.run_slots(text)))
    monkeypatch.setattr(module, "PIECE", 64)
    assert (np.concatenate(list(module.run_slots(text))) == whole).all()
