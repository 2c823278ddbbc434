"""Collocations against plain counting of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from costlens.llm import collocations as module
from costlens.llm.collocations import collocations


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    good = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    holders = defaultdict(int)
    for (lang, *words), n in good.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    holders[(lang, *words[i:j])] = max(n, holders[(lang, *words[i:j])])
    by_lang = defaultdict(list)
    for (lang, *words), a in good.items():
        if 100 * holders[(lang, *words)] < 80 * a:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((2000000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            by_lang[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in by_lang.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


@pytest.mark.parametrize("bits, held", [(1 << 25, 400_000), (64, 50)])
def test_collocations_match_plain_counting(spark, monkeypatch, bits, held):
    monkeypatch.setattr(module, "PAIR_BITS", bits)
    monkeypatch.setattr(module, "HELD", held)
    # Several sorted partitions, so that phrases and what they begin with are parted.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    r = random.Random(2)
    parts = ["the", "The", "a", "a a a a a", "new york city", "New York", "of the", "état\tmajor", "x\x01", "x", "x y", "end.", "stop, go", "b\nc", "b c d e f", "\U0001f600 ok"]
    rows = [(i, r.choice(["en", "de", None, "und"]), " ".join(r.choices(parts, k=r.randint(0, 60)))) for i in range(200)]
    rows += [(900, "en", None), (901, "en", ""), (902, None, " \n. "), (903, "fr", "one two " * 500)]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, lang string, text string, n int")
    got = collocations(docs, min_count=12, top=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(x) for x in got.collect()} == expected(rows, 12, 25)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_each_different_pair_is_judged_once():
    judged = []

    def is_frequent(pairs):
        judged.extend(pairs.to_pylist())
        return np.array([p != b"c a" for p in judged])

    words = module._words([b"A b c " * 1000, b"a b. c"])
    found = {(size, p): n for size, phrases, counts in module._phrases(words, len(words), range(3, 5), is_frequent) for p, n in zip(phrases.to_pylist(), counts.tolist())}
    assert sorted(judged) == [b"a b", b"b c", b"c a"]
    assert found == {(3, b"a b c"): 1000}
