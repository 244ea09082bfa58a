"""Periodic runs, the prefix trie and language labels against brute force, on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtally.llm import language_id, mixing
from tagtally.llm.periodic_runs import find_runs, periodic_runs, repetitive_stretches, runs_of_text
from tagtally.llm.prefix_trie import prefix_trie


def plain_runs(words):
    """Every stretch that keeps a period, found by comparing words one by one."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_runs_equal_plain_comparison(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = []
        while len(words) < draw.randrange(70):
            unit = [b"abcd"[k:k + 1] for k in (draw.randrange(letters) for _ in range(draw.randrange(1, 7)))]
            words += unit * draw.choice([1, 1, 3, 5]) + unit[:draw.randrange(len(unit))]
        want = plain_runs(words)
        assert find_runs(words) == want
        count, runs, kept = runs_of_text(b" ".join(words))
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (count, runs) == (len(words), want)
        assert kept.split() == [w for i, w in enumerate(words) if i not in dropped]


def test_ordinary_prose_is_not_searched():
    draw = random.Random(0)
    words = [b"%d" % draw.randrange(300) for _ in range(5000)]
    assert repetitive_stretches(words) == []
    assert repetitive_stretches(words[:100] * 9) == [(0, 900)]


def test_runs_take_odd_texts(spark):
    texts = [None, "", " \n", "one", "é é é\té é\n é", "a b " * 4, "x " * 30_000]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, runs string")
    got = [(r["f"]["n_words"], [tuple(x) for x in r["f"]["runs"]], r["f"]["collapsed"], r["runs"])
           for r in docs.select("id", "runs", periodic_runs(F.col("text")).alias("f")).orderBy("id").collect()]
    assert got == [(0, [], "", "mine")] * 3 + [
        (1, [], "one", "mine"), (6, [(0, 6, 1)], "é", "mine"), (8, [(0, 8, 2)], "a b", "mine"),
        (30_000, [(0, 30_000, 1)], "x", "mine")]
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def plain_trie(conversations):
    """All beginnings with their members, children, leaves and saved words."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for top, convs in members.items():
        under = [n for n in members if n[:len(top)] == top]
        rows.append((min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs),
                     sum(len(n) == len(top) + 1 for n in under),
                     sum(not any(m[:len(n)] == n and len(m) > len(n) for m in under) for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)))
    return sorted(rows, key=str)


def trie_rows(trie):
    return sorted((tuple(r) for r in trie.nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()), key=str)


def test_trie_equals_brute_force(spark):
    draw = random.Random(3)
    # Made-up chats that share long beginnings, part inside blocks and at their ends, or hold no turn.
    stems = [[(draw.choice(["user", ""]), " ".join("hi" * draw.randrange(3))) for _ in range(11)] for _ in range(3)]
    chats = {}
    for conv in range(60):
        turns = draw.choice(stems)[:draw.randrange(12)]
        chats[conv - 20] = turns + [("user", f"end {draw.randrange(3)}")] * draw.randrange(3)
    rows = [(c, k or None, role or None, text or None, 5) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in [*chats, *chats]], "conv_id long")
    trie = prefix_trie(turns, every)
    assert trie_rows(trie) == plain_trie(chats)
    ends = {r["conv_id"]: r["node"] for r in trie.ends.collect()}
    assert set(ends) == set(chats)
    assert all((ends[a] == ends[b]) == (chats[a] == chats[b]) for a in chats for b in chats)
    assert trie_rows(prefix_trie(turns.limit(0))) == []


def test_network_slopes_equal_differences():
    draw = np.random.default_rng(0)
    reader = language_id.ByteReader.start(3, draw)
    names = ["embed", "recur", "label", "bias"]
    for name in names:
        setattr(reader, name, getattr(reader, name).astype(np.float64))
    text, language = draw.integers(0, 4, (5, 7)).astype(np.uint8) * 60, draw.integers(0, 3, 5)

    def loss():
        said = text.T != 0
        return -(np.log(reader.read(text)[:, language, np.arange(5)]) * said).sum() / said.sum()

    for name, slope in zip(names, reader.slopes(text, language)):
        weights = getattr(reader, name)
        for at in (np.unravel_index(i, slope.shape) for i in np.argsort(-abs(slope), axis=None)[:5]):
            kept = weights[at]
            weights[at] = kept + 1e-4
            above = loss()
            weights[at] = kept - 1e-4
            assert (above - loss()) / 2e-4 == pytest.approx(slope[at], rel=1e-3, abs=1e-7)
            weights[at] = kept


def test_languages_of_unseen_and_odd_texts(spark):
    draw = random.Random(1)
    # Made-up languages: each has its own syllables, and both share the letters.
    syllables = {"aa": ["ban", "tor", "mi"], "bb": ["nab", "rot", "im"]}

    def say(lang):
        return " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(draw.randrange(5, 60)))

    rows = [(i, say(lang), lang) for i, lang in enumerate([*syllables] * 120)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, say("aa"), None)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    odd = [None, "", "12 + 3 = ?!", say("bb") * 500]
    unseen = [(say(lang), lang) for _ in range(40) for lang in syllables] + [(t, "bb" if t and len(t) > 99 else "und") for t in odd]
    tested = spark.createDataFrame(unseen, "text string, lang string")
    found = tested.select("lang", model.predictions(F.col("text")).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in found) >= len(found) - 2
    assert all(0 <= r["found"]["score"] <= 1 for r in found)
    assert [r["found"]["lang"] for r in found[-4:]] == ["und", "und", "und", "bb"]
    nothing = language_id.learn_languages(tested.limit(0).withColumn("doc_id", F.lit(1)))
    assert {r[0]["lang"] for r in tested.select(nothing.predictions(F.col("text"))).collect()} == {"und"}


def test_a_weight_of_zero_leaves_a_language_out(spark):
    rows = [(i, "some words here", "en" if i % 2 else "de", "s") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    taken = mixing.mixed(docs, mixing.Mix(weights={"lang": {"de": 0.0}})).groupBy("lang").count().collect()
    assert [(r["lang"], r["count"]) for r in taken] == [("en", 40)]
