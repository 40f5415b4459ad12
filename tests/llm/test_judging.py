"""Rules, personal data, scores and mixing on small made-up texts and on the labelled test tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portfolio_metrics.llm import lm_scoring, personal_data, quality_classifier, quality_rules, source_mixing


def plain_spans(text):
    """The exact kinds by their patterns alone."""
    def luhn(digits):
        return sum(sum(divmod(int(c) * 2, 10)) if k % 2 else int(c) for k, c in enumerate(digits[::-1])) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_exact_spans():
    dice = random.Random(8)  # all made up
    parts = ["a@b.c", "@x.y", "@", " ", "1", "22", "333", "1.2.3.4", "256", ".", "+", "+1 ", "(", "-", "4111111111111111", "é", "_@d-.e.f", "999999999"]
    for _ in range(20_000):
        text = "".join(dice.choices(parts, k=dice.randint(1, 12)))
        assert personal_data.exact_spans(text) == plain_spans(text), text


def test_credentials(documents, odd):
    """The keys and passwords are made up for this test."""
    dice = random.Random(9)
    plain = " ".join(["ordinary sentence number chapter12 about something"] * 20)
    keys = [f"password={dice.randbytes(9).hex()}" for _ in range(20)] + ["AKIA" + "".join(dice.choices("ABCXYZ234567", k=16)) for _ in range(20)]
    rows = [(i, f"{plain} {key} {plain}") for i, key in enumerate(keys)] + [(100, plain)]
    found = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in personal_data.personal_data(documents(rows)).collect()}
    assert found.pop(100) == [] and all(kinds == ["secret"] for kinds in found.values())
    assert personal_data.personal_data(odd).count() == odd.count()
    assert personal_data.personal_data(documents([])).count() == 0


def test_other_personal_data(documents):
    """Every person, password and number here is made up for this test."""
    dice = random.Random(12)
    plain = " ".join(["ordinary sentence number chapter12 about Something else: for example Token or 12 Angry men"] * 20)
    letters = lambda n: "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    digits = lambda n: "".join(dice.choices("0123456789", k=n))
    kinds = {
        "secret": [lambda: f'token = "{dice.randbytes(20).hex()}"', lambda: f"password = {letters(18)}", lambda: f"password = P@ss{letters(3)}!{digits(2)}",
                   lambda: f"password={digits(64)}{letters(9)}"],
        "id": [lambda: f"id {digits(3)}-{digits(2)}-{digits(4)}"],
        "name": [lambda: f"signed by {dice.choice(['Mary', 'Paul', 'Linda'])} {letters(7).title()}"],
        "address": [lambda: f"at {digits(2)} {letters(6).title()} Street"],
    }
    rows, expected = [(-k, plain) for k in range(1, 60)], {}
    for kind, makers in kinds.items():
        for make in makers:
            for _ in range(10):
                expected[len(expected)] = (kind, make)
                rows.append((len(expected) - 1, f"{plain} {make()} {plain}"))
    found = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in personal_data.personal_data(documents(rows)).collect()}
    assert all(found[-k] == [] for k in range(1, 60))
    hits = {}
    for doc_id, (kind, make) in expected.items():
        hits[make] = hits.get(make, 0) + (found[doc_id] == [kind])
    assert min(hits.values()) >= 9, [(kind, hits[m]) for kind, makers in kinds.items() for m in makers]


def test_rule_counts(documents, odd):
    dice = random.Random(10)
    rows = [(i, "".join(dice.choices(["a ", "b ", "c ", "a b c d ", "\n", "#x ", "é\t"], k=dice.randint(0, 60)))) for i in range(60)]
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(documents(rows)).collect()}
    for i, text in rows:
        words = text.split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {m for k, w in enumerate(windows) if windows.count(w) > 1 for m in range(k, k + 3)}
        lines = [line for line in text.split("\n") if line.strip()]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), text.count("#"))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
    assert quality_rules.quality_rules(odd).filter("kept IS NULL").count() == 0
    assert quality_rules.quality_rules(documents([])).count() == 0


def test_rules_agree_with_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality_rules.quality_rules_job(spark, f"{data_root}/sf0.01").join(labels, "doc_id").filter("NOT base_failed")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_rare_languages_are_held_against_themselves(documents):
    """The languages are made up: each has its own common words, and "xx" has too few texts for a reference."""
    dice = random.Random(13)
    common = {lang: ["".join(dice.choices(letters, k=3)) for _ in range(20)] for lang, letters in (("en", "abcdefg"), ("yy", "nopqrst"), ("xx", "uvwxyz"))}

    def text(lang):
        return " ".join(dice.choice(common[lang]) if dice.random() < 0.6 else str(dice.random())[2:9].translate(str.maketrans("0123456789", "hijklmabcd")) for _ in range(2_000))

    langs = ["yy"] * 12 + ["xx"] * 2
    rows = [(i, text(lang), lang, "web") for i, lang in enumerate(langs)]
    english = [text("en")[:900] for _ in range(50)]
    rows += [(100 + i, english[i % 50], "en", "web") for i in range(15_000)]
    found = quality_rules.quality_rules(documents(rows)).filter("doc_id < 100").collect()
    assert len(found) == 14 and all(r["kept"] for r in found)
    assert {r["doc_id"] for r in found if r["word_distance"] is None} == {12, 13}


def test_common_words_may_be_long(documents):
    """A made-up language whose common words all have eight letters; a text without them is not in it."""
    dice = random.Random(19)
    word = lambda n: "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    common = [word(8) for _ in range(20)]
    text = lambda share: " ".join(dice.choice(common) if dice.random() < share else word(6) for _ in range(400))
    rows = [(i, text(0.5)) for i in range(100)] + [(100, text(0.0))]
    found = {r["doc_id"]: r["kept"] for r in quality_rules.quality_rules(documents(rows)).collect()}
    assert found.pop(100) is False and all(found.values())


def test_classifier_on_held_out_labels(spark, data_root, odd, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = quality_classifier.quality_scores_job(spark, f"{data_root}/sf0.1").join(labels, "doc_id").filter("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    few = spark.createDataFrame([(4, 1), (99, 0), (6, None)], "doc_id bigint, quality int")
    assert quality_classifier.quality_scores(odd, few).filter("score BETWEEN 0 AND 1").count() == odd.count()
    assert quality_classifier.quality_scores(documents([]), few).count() == 0


def test_target_texts_score_lower(spark, documents, odd):
    dice = random.Random(11)
    kinds = [["sea", "ship", "sail", "wind"], ["cell", "gene", "acid", "root"]]
    rows = [(i, " ".join(dice.choices(kinds[i % 2], k=40))) for i in range(80)]
    target = spark.createDataFrame([(i,) for i in range(0, 40, 2)] * 2, "doc_id bigint")
    found = {r["doc_id"]: r["score"] for r in lm_scoring.cross_entropy_difference(documents(rows), target).collect()}
    assert max(found[i] for i in range(0, 80, 2)) < 0 < min(found[i] for i in range(1, 80, 2))
    assert lm_scoring.cross_entropy_difference(odd, target).filter("isnan(score)").count() == 0
    assert lm_scoring.cross_entropy_difference(documents([]), target).count() == 0


def test_mixing_meets_targets(spark, documents, odd):
    dice = random.Random(12)
    kinds = {"a": ["red", "blue"], "b": ["one", "two"]}
    rows = [(i, " ".join(dice.choices(kinds["a" if i % 2 else "b"], k=dice.randint(5, 50)))) for i in range(400)]
    labels = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(0, 200)], "doc_id bigint, domain string")
    rates = source_mixing.mixing_rates(documents(rows), labels, {"a": 0.8, "b": 0.2})
    tokens = rates.agg(*[F.sum(F.col("tokens") * F.col("domains")[d] * F.col("rate")) for d in "ab"]).first()
    assert abs(tokens[0] / sum(tokens) - 0.8) < 0.01 and rates.filter("rate < 0").count() == 0
    assert source_mixing.mixing_rates(odd, labels, {"a": 0.8, "b": 0.2}).filter("rate IS NULL").count() == 0
    assert source_mixing.mixing_rates(documents([]), labels, {"a": 0.8, "b": 0.2}).count() == 0
    assert source_mixing.mixed_documents(documents(rows), rates).columns == documents(rows).columns


def test_mixed_documents_meet_small_targets(spark, documents):
    dice = random.Random(14)
    kinds = {"a": ["red", "blue"], "b": ["one", "two"]}
    rows = [(i, " ".join(dice.choices(kinds["a" if i % 2 else "b"], k=dice.randint(5, 50)))) for i in range(20_000)]
    labels = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(200)], "doc_id bigint, domain string")
    rates = source_mixing.mixing_rates(documents(rows), labels, {"a": 0.97, "b": 0.03})
    mixed = source_mixing.mixed_documents(documents(rows), rates)
    words = {r["b"]: r["n"] for r in mixed.groupBy((F.col("doc_id") % 2 == 0).alias("b")).agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert abs(words.get(True, 0) / sum(words.values()) - 0.03) < 0.005


def plain_rates(tokens, chances, targets):
    """The same least-squares problem by plain gradient steps, small and very many."""
    rates, size = np.ones(len(tokens)), chances.T @ tokens
    wanted = targets * size[0] / targets[0]
    for _ in range(20_000):
        rates = np.maximum(rates - chances @ ((chances.T @ (tokens * rates) - wanted) / size), 0)
    return rates


def test_small_targets_are_met(spark, caplog):
    """Made-up chances that leave most documents between domains; one target is a thousandth of the tokens."""
    dice = np.random.default_rng(16)
    chances = np.exp(dice.normal(0, 2, (3_000, 3)) + 4 * np.eye(3)[dice.integers(0, 3, 3_000)])
    chances /= chances.sum(axis=1, keepdims=True)
    tokens = dice.integers(1, 2_000, 3_000)
    table = spark.createDataFrame([(int(t), *map(float, p)) for t, p in zip(tokens, chances)], "tokens long, p_0 double, p_1 double, p_2 double")
    targets = {"good": 0.98, "poor": 0.019, "toxic": 0.001}
    rated = table.withColumn("rate", source_mixing.fitted_rates(table, targets))
    reached = np.array(rated.agg(*[F.sum(F.col("tokens") * F.col(f"p_{k}") * F.col("rate")) for k in range(3)]).first())
    assert reached / reached.sum() == pytest.approx(list(targets.values()), rel=0.03) and not caplog.records
    easy = {"good": 0.5, "poor": 0.3, "toxic": 0.2}
    found = np.array([r[0] for r in table.select(source_mixing.fitted_rates(table, easy)).collect()])
    plain = plain_rates(tokens.astype(float), chances, np.array(list(easy.values())))
    assert np.abs(found - plain).mean() < 0.02


def test_targets_out_of_reach_are_named(spark, caplog):
    table = spark.createDataFrame([(10, 1.0, 0.0)] * 5, "tokens long, p_0 double, p_1 double")
    source_mixing.fitted_rates(table, {"good": 0.5, "poor": 0.5})
    assert [r.args[0] for r in caplog.records] == ["poor"]


def test_targets_out_of_reach_do_not_repeat_documents(spark, monkeypatch):
    """Made-up chances: most texts look toxic at one in eight, so that target is out of reach and the second step would overshoot."""
    monkeypatch.setattr(source_mixing, "STEPS", 2)
    kinds = [(900, 0.88, 0.0001, 0.1199), (20, 0.0, 1.0, 0.0), (40, 0.0, 0.9, 0.1), (100, 0.0, 0.25, 0.75)]
    table = spark.createDataFrame([(500, *p) for n, *p in kinds for _ in range(n)], "tokens long, p_0 double, p_1 double, p_2 double")
    rates = [r[0] for r in table.select(source_mixing.fitted_rates(table, source_mixing.TARGETS)).collect()]
    assert max(rates) < 2


def test_rows_without_or_with_one_id_are_mixed_one_by_one(spark, documents):
    dice = random.Random(17)
    kinds = {"a": ["red", "blue"], "b": ["one", "two"]}
    texts = [" ".join(dice.choices(kinds["a" if i % 2 else "b"], k=dice.randint(20, 50))) for i in range(2_000)]
    rows = [(i if i < 200 else None if i < 1_000 else 1_000, text) for i, text in enumerate(texts)]
    labels = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(200)], "doc_id bigint, domain string")
    rates = source_mixing.mixing_rates(documents(rows), labels, {"a": 0.8, "b": 0.2})
    assert rates.count() == 2_000 and rates.agg(F.sum("tokens")).first()[0] == sum(len(t.split()) for t in texts)
    mixed = source_mixing.mixed_documents(documents(rows), rates)
    words = {r["a"]: r["n"] for r in mixed.groupBy(F.col("text").rlike("red|blue").alias("a")).agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert abs(words[True] / sum(words.values()) - 0.8) < 0.03


def test_mixing_finds_toxic_texts(spark, data_root):
    labels = source_mixing.quality_domains(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    toxic = source_mixing.mixing_rates_job(spark, f"{data_root}/sf0.1").join(labels.filter("domain = 'toxic'"), "doc_id")
    found = F.col("domains")["toxic"] >= F.greatest(F.col("domains")["good"], F.col("domains")["poor"])
    assert toxic.agg(F.avg(found.cast("int"))).first()[0] > 0.95


def test_rare_words_tell_targets(spark, documents, monkeypatch):
    """Two words of a small target set are far too rare to matter in the whole corpus; texts lie in several shards."""
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 500_000)
    rows = [(100 + i, "stone " * 1_000) for i in range(400)] + [(i, "stone stone heron" if i % 2 else "stone stone otter") for i in range(6)]
    target = spark.createDataFrame([(1,), (3,)], "doc_id bigint")
    found = {r["doc_id"]: r["score"] for r in lm_scoring.cross_entropy_difference(documents(rows), target).filter("doc_id < 100").collect()}
    assert found[5] < found[0] - 0.01 and abs(found[0] - found[2]) < 1e-9


def test_scores_equal_a_plain_version(spark, documents, monkeypatch):
    """Texts made up of few words, in several shards and ranges of keys."""
    monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 3_000)
    dice = random.Random(15)
    vocabulary = ["".join(dice.choices("abcdé", k=dice.randint(1, 4))) for _ in range(60)]
    texts = {i: dice.choices(vocabulary, k=dice.randint(1, 60)) for i in range(120)}
    targets = set(range(0, 120, 3))
    found = lm_scoring.cross_entropy_difference(documents([(i, " ".join(t)) for i, t in texts.items()]), spark.createDataFrame([(i,) for i in targets], "doc_id bigint"))

    def counts(ids):
        words, pairs = Counter(), Counter()
        for i in ids:
            words.update(texts[i])
            pairs.update(zip(texts[i], texts[i][1:]))
        return words, pairs

    different = len({w for t in texts.values() for w in t})
    for row in found.collect():
        own, losses = texts[row["doc_id"]], []
        n_target = sum(len(texts[i]) for i in targets - {row["doc_id"]})
        for ids in (targets, set(texts)):
            words, pairs = counts(ids - {row["doc_id"]})
            scale = n_target / sum(words.values())
            share = {w: (words[w] * scale + 1) / (n_target + different) for w in own}
            loss = -math.log(share[own[0]])
            for a, b in zip(own, own[1:]):
                loss -= math.log((pairs[a, b] * scale + lm_scoring.SMOOTHING * share[b]) / (words[a] * scale + lm_scoring.SMOOTHING))
            losses.append(loss / len(own))
        assert (row["target_loss"], row["background_loss"]) == pytest.approx(tuple(losses))
