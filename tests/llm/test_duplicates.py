"""Exact and near duplicates against brute force over small made-up texts."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from portfolio_metrics.llm import exact_dedup, phrase_dedup, simhash_dedup


def test_fingerprints_combine():
    data = np.frombuffer(random.Random(1).randbytes(200_000), np.uint8)
    whole = exact_dedup.fingerprint(data)
    for cut in (0, 1, 65_536, 199_999):
        assert exact_dedup.combine(exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])) == whole


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (3, 2)])
def test_exact_groups(documents, moduli):
    """With tiny moduli most fingerprints collide, and the comparison has to tell the texts apart."""
    dice = random.Random(2)
    rows = [(i, "".join(dice.choices("ab", k=dice.randint(0, 4)))) for i in range(80)]
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    found = exact_dedup.exact_groups(documents(rows), moduli).collect()
    assert sorted(map(tuple, found)) == [
        (i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows
    ]


def test_colliding_texts_without_ids_stay_apart(documents):
    """Rows that share an id, or have none, are compared by their own texts."""
    texts = ["a", "b", "ab", "ba", "aab", "aba", "a", None, ""]
    for ids in ([None] * len(texts), [7] * len(texts)):
        found = exact_dedup.exact_groups(documents(list(zip(ids, texts))), (3, 2)).collect()
        sizes = sorted((r["text_sha256"], r["group_size"]) for r in found)
        plain = [t or "" for t in texts]
        assert sizes == sorted((hashlib.sha256(t.encode()).hexdigest(), plain.count(t)) for t in plain)


def test_exact_groups_odd_rows(odd, documents):
    found = {r["doc_id"]: r for r in exact_dedup.exact_groups(odd).collect()}
    assert found[1]["keep_id"] == 2 and found[4]["keep_id"] == 5 and found[5]["group_size"] == 3
    assert exact_dedup.exact_groups(documents([])).count() == 0


def test_masks_cover_every_pair():
    masks = simhash_dedup.covering_masks(3)
    assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks) for a, b, c in combinations(range(64), 3))


@pytest.mark.parametrize("limit", [4_096, 3])
def test_links_connect_all_within_radius(spark, limit):
    """Random chains of close fingerprints; a tiny limit sends every bucket through the second masks."""
    dice = random.Random(3)
    prints = {0}
    for _ in range(40):
        value = dice.getrandbits(64)
        for _ in range(6):
            prints.add(value)
            value ^= sum(1 << b for b in dice.sample(range(64), dice.randint(1, 4)))
    signed = {p - 2**64 if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "print bigint")

    def groups(links):
        root = {p: p for p in signed}
        def find(p):
            while root[p] != p:
                p = root[p]
            return p
        for a, b in links:
            root[find(a)] = find(b)
        out = {}
        for p in signed:
            out.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, out.values()))

    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    links = [tuple(r) for r in simhash_dedup.fingerprint_links(table, 3, limit).select("a", "b").collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 64 for a, b in links)
    assert groups(links) == groups(close)


def test_simhash_of_short_texts(odd):
    found = simhash_dedup.near_duplicates(odd).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == odd.count()
    assert by_id[1]["fingerprint"] == "0" * 16 and by_id[3]["component_id"] == 1
    assert by_id[4]["fingerprint"] == f"{xxh64_intdigest(b'one', 42):016x}" and by_id[5]["component_id"] == 4


def test_repeated_phrases(documents):
    dice = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    shared = dice.choices(words, k=80)
    rows = [(i, " ".join(dice.choices(words, k=dice.randint(0, 60)) + shared[dice.randint(0, 40) : dice.randint(40, 80)] + dice.choices(words, k=9))) for i in range(60)]
    rows += [(60, " ".join(["same"] * 36)), (61, " ".join(["other"] * 35)), (62, None)]
    counts, texts = {}, {i: (t or "").split() for i, t in rows}
    for text in texts.values():
        for k in range(len(text) - 34):
            counts[tuple(text[k : k + 35])] = counts.get(tuple(text[k : k + 35]), 0) + 1
    expected = []
    for i, text in texts.items():
        gone = {m for k in range(len(text) - 34) if counts[tuple(text[k : k + 35])] > 1 for m in range(k, k + 35)}
        expected.append((i, len(text), len(gone), " ".join(w for k, w in enumerate(text) if k not in gone)))
    assert sorted(map(tuple, phrase_dedup.remove_repeated_phrases(documents(rows)).collect())) == expected


def test_repeated_phrases_odd_rows(odd, documents):
    assert phrase_dedup.remove_repeated_phrases(odd).count() == odd.count()
    assert phrase_dedup.remove_repeated_phrases(documents([])).count() == 0


def test_phrases_of_rows_with_large_or_missing_ids(documents):
    """Large ids keep all their digits beside missing ones, and rows that share an id are texts of their own."""
    shared = " ".join(f"w{k}" for k in range(40))
    rows = [(2**60 + 1, shared), (None, f"before {shared}"), (None, "alone"), (2**60 + 1, "other")]
    found = phrase_dedup.remove_repeated_phrases(documents(rows)).select("doc_id", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == [(2**60 + 1, 40, ""), (None, 0, "alone"), (None, 40, "before"), (2**60 + 1, 0, "other")]
