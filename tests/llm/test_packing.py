"""Both packers must give back every token; the mixture must hold in every full window."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from portfolio_metrics.llm import mixture_packing, sequence_packing
from portfolio_metrics.llm.words import WordTokenizer


def test_word_cache_gives_the_tokenizers_ids(tokenizer_path):
    plain, cached, dice = Tokenizer.from_file(tokenizer_path), WordTokenizer(tokenizer_path), random.Random(5)
    parts = ["a", "B", "é", "É", "é", "ß", "İ", "ς", "'s", "it's", "<|endoftext|>", "<|ENDOFTEXT|>", "1", " ", "　", ".", "!!", "中", "½", "\x1c", "-", "😀"]
    for _ in range(3_000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 9)))
        assert cached.encode(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(12))
def test_schedule_serves_every_token_once(seed):
    dice = random.Random(seed)
    totals = [dice.randint(0, 10 ** dice.randint(1, 5)) for _ in range(dice.randint(1, 30))] + [5_000]
    weights = [t / sum(totals) for t in totals] if seed % 2 else [dice.random() ** 4 for _ in totals]
    phases = mixture_packing.schedule(totals, weights)
    windows = defaultdict(list)
    for queue, tokens in enumerate(totals):
        ends, at = mixture_packing.queue_ends(phases, queue), 0
        while at < tokens:
            length, seen = min(dice.randint(1, 3_000), tokens - at), 0
            for start, n, window, offset in mixture_packing.pieces(phases, ends, queue, at, length):
                assert start == seen
                seen += n
                windows[window].append((offset, n))
            assert seen == length
            at += length
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 2_048 or ends[-1] & (ends[-1] - 1) == 0


def test_mixture_windows(documents, tokenizer_path):
    dice = random.Random(6)
    rows = [(i, " ".join(dice.choices(["the", "of", "stone", "x1"], k=dice.randint(0, 400))), "en", "big" if i % 3 else "small") for i in range(120)]
    found = mixture_packing.mixture_windows(documents([*rows, (120, None, None, None)]), tokenizer_path).toPandas()
    plain = Tokenizer.from_file(tokenizer_path)
    for doc_id, own in found.sort_values("start").groupby("doc_id"):
        ids = [*plain.encode(rows[doc_id][1] if doc_id < 120 else "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert all(zlib.crc32(i) == c for i, c in zip(own["ids"], own["ids_crc32"]))
    shares = found.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = shares[shares.sum(axis=1) == 2_048]
    assert len(full) > 3 and (full.max() - full.min())["big"] <= 40


def test_small_sources_keep_their_shares(documents, tokenizer_path):
    """Every source is stored in one run of rows; 20 of them are too small for a part of every window."""
    rows = [(i, "stone " * 399, "en", "big") for i in range(400)]
    rows += [(1_000 + i, "stone " * 19, "en", f"small{i // 20}") for i in range(400)]
    found = mixture_packing.mixture_windows(documents(rows), tokenizer_path).toPandas()
    middle = found[found["source"] != "big"].groupby("source")["sequence_id"].mean() / found["sequence_id"].max()
    assert len(middle) == 20 and middle.between(0.4, 0.6).all()


def test_a_small_source_gets_its_weight(documents, tokenizer_path):
    rows = [(i, "stone " * 399, "en", "big") for i in range(400)] + [(1_000 + i, "stone " * 399, "en", "small") for i in range(4)]
    found = mixture_packing.mixture_windows(documents(rows), tokenizer_path, weights={"big": 0.7, "small": 0.3}).toPandas()
    first = found[found["sequence_id"] == 0].groupby("source")["length"].sum()
    assert abs(first["small"] / first.sum() - 0.3) < 0.01


def test_best_fit_sequences(documents, odd, tokenizer_path):
    dice = random.Random(7)
    rows = [(i, " ".join(dice.choices(["the", "of", "stone"], k=dice.randint(0, 900)))) for i in range(90)]
    found = sequence_packing.packed_sequences(documents(rows), tokenizer_path, length=256).collect()
    plain, pieces = Tokenizer.from_file(tokenizer_path), defaultdict(dict)
    for row in found:
        ids, positions, ends = np.frombuffer(row["input_ids"], "<u2"), np.frombuffer(row["position_ids"], "<u2"), row["cu_seqlens"]
        assert len(ids) == 256 and ends[-1] == row["n_tokens"]
        for k, (doc_id, start) in enumerate(zip(row["doc_ids"], row["doc_starts"])):
            pieces[doc_id][start] = ids[ends[k] : ends[k + 1]]
            assert positions[ends[k] : ends[k + 1]].tolist() == list(range(ends[k + 1] - ends[k]))
    for i, text in rows:
        ids = np.concatenate([p for _, p in sorted(pieces[i].items())]).tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, sequence_packing.END_OF_TEXT]
    assert sequence_packing.packed_sequences(odd, tokenizer_path).count() > 0
    assert sequence_packing.packed_sequences(documents([]), tokenizer_path).count() == 0
    assert mixture_packing.mixture_windows(odd, tokenizer_path).count() > 0
    assert mixture_packing.mixture_windows(documents([]), tokenizer_path).count() == 0
