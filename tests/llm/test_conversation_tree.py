"""The tree of shared beginnings against plain versions (chats made up for the tests)."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from portfolio_metrics.llm.conversation_tree import Parentheses, conversation_tree


def test_closing_parentheses_are_found():
    dice = random.Random(2)
    for _ in range(30):
        text, depth = "(", 1
        while depth:
            step = dice.choice("(()))") if len(text) < 200 else ")"
            text, depth = text + step, depth + (1 if step == "(" else -1)
        stack, close = [], {}
        for i, c in enumerate(text):
            if c == "(":
                stack.append(i)
            else:
                close[stack.pop()] = i
        opened = np.array(sorted(close))
        assert Parentheses(np.array([c == "(" for c in text])).find_close(opened).tolist() == [close[i] for i in opened]


def plain_tree(chats):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, path in sorted(chats.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])
        ends[path].append(c)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[c] for c in children[n]) or 1
        saved[n] = (len(members[n]) - 1) * len(n[-1][1].split() if n else ()) + sum(saved[c] for c in children[n])
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("block_turns", [1, 9, 400_000])
def test_blocks_of_any_size_give_one_tree(spark, block_turns):
    dice = random.Random(8)
    chats = {c: tuple((dice.choice("ua"), dice.choice(["hi", "so  what", "", "é"])) for _ in range(dice.choice([1, 2, 3, 5]))) for c in range(150)}
    chats |= {c: (("u", "hi"), ("a", "hello you")) for c in range(1000, 1080)}  # a very common chat
    chats |= {2000: (("u", "hi"),) * 300, 2001: (("u", "hi"),) * 290, 2002: (), 2003: ()}
    rows = [(c, i, *turn, "clash") for c, path in chats.items() for i, turn in enumerate(path)]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string").repartition(7)
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    got = [tuple(r) for r in conversation_tree(turns, everyone, block_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(chats)


def test_odd_rows(spark):
    rows = [(1, 2, "a", "b"), (1, None, None, None), (1, 1, "a", "b"), (1, 1, "a", "b"), (None, 1, "x", "lost"), (2, 0, "", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    chats = {1: (("", ""), ("a", "b"), ("a", "b"), ("a", "b")), 2: (("", ""),)}
    assert {tuple(r) for r in conversation_tree(turns).collect()} == plain_tree(chats)
    assert conversation_tree(turns.limit(0)).collect() == []
