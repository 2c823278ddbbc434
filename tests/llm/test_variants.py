"""Spelling variants against a comparison of all pairs of words, on texts made up for the test."""

import random
import re
import zlib
from collections import Counter

from costlens.llm.variants import group_variants


def edits(word):
    letters = sorted({c for c in "abcdefghijklmnopqrstuvwxyzé÷"})
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    swap = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (cut | put | swap) - {word}


def expected(rows, one_in):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{word}".encode())
            if h % one_in == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in edits(w) if v in words] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_comparison_of_all_words(spark):
    r = random.Random(5)
    base = ["aaabbb", "aabbb", "aaabb", "balloon", "baloon", "ballon", "café÷x", "cafée÷x", "Éclair", "éclair", "zzzzz", "zzzzzz", "zzzzzzz", "abcde", "bcdea"]
    base += ["".join(r.choices("ab", k=r.randint(5, 7))) for _ in range(60)]
    rows = [(i, " ".join(r.choices(base, weights=[1 + i % 9 * (i % 4) * 3 for i in range(len(base))], k=60)) + ", 'Balloon'") for i in range(60)]
    rows += [(100, None), (101, ""), (102, " 12 _ "), (103, "long " * 3000)]
    docs = spark.createDataFrame([(*x, "w", 1) for x in rows], "doc_id long, text string, word string, n int")
    got = group_variants(docs, slips_one_in=7)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(rows, 7)
    assert {tuple(x) for x in got.collect()} == want
    assert any(form and form != root for _, form, root, *_ in want)


def test_variants_of_nothing(spark):
    assert group_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    lone = spark.createDataFrame([(None, "lonely lonely lonely")], "doc_id long, text string")
    assert [tuple(x) for x in group_variants(lone).collect()] == [("lonely", None, "lonely", 3, 0, None)]
