"""Each operator against plain code on small rows made up for the test."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costlens.llm import decontaminate, jaccard_join, neighbours, quality, secrets, suffix_sort, token_files, toxicity
from costlens.llm.components import components
from costlens.llm.jaccard_join import one_of_each_group, similar_groups
from costlens.llm.mixing import mix_sources, mixed_documents
from costlens.llm.neighbours import near_vectors
from costlens.llm.repeats import remove_repeats
from costlens.llm.token_files import write_token_files
from costlens.llm.url_filter import Rule, judge_urls

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu".split()


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))


def frame(spark, texts, extra="source"):
    """Documents with a clashing extra column."""
    return spark.createDataFrame([(i, t, f"s{i % 2}" if i % 5 else None, 1) for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string, size int")


def copies():
    base = prose(1, 200).split()
    near = [" ".join(base[:i] + ["xx"] + base[i + 1 :]) for i in (3, 90, 150)]
    return [None, "", "  \n", "one", "one", "two words", " ".join(base), " ".join(base), *near, prose(2, 200), prose(3, 60) + " " + " ".join(base[:100]), prose(4, 3000)]


def test_secrets_in_layers():
    key = "AKIA" + "Z9" * 8  # made up
    inner = base64.b64encode(zlib.compress(f"say password={'k' * 14} end".encode())).decode()
    text = f"x {key} token%3D%22{'a1' * 8}%22 \\u0070assword:{'q' * 12} {inner} %2541"
    found, oversize = secrets.scan(text)
    by_layers = {(kind, layers): text[a:b] for kind, a, b, layers in found}
    assert by_layers["access", ""] == key and by_layers["hex", ""] == "22" + "a1" * 8
    assert by_layers["assign", "url"] == f"token%3D%22{'a1' * 8}"
    assert by_layers["assign", "unicode"] == f"\\u0070assword:{'q' * 12}"
    assert by_layers["assign", "base64/compressed"] == inner and oversize == 0
    assert secrets.scan("") == ([], 0) and secrets.scan("password=short secret:tiny") == ([], 0)


def test_repeated_encoded_secret_is_found_at_each_place():
    coded = base64.b64encode(f"password={'k' * 14}".encode()).decode()  # made up
    text = f"one {coded} two {coded} %41 three"
    found, _ = secrets.scan(text)
    assert [text[a:b] for _, a, b, _ in found] == [coded, coded] and found[0][1] < found[1][1]


@pytest.mark.parametrize("pack", [bytes, zlib.compress])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\\n"])
def test_secrets_in_base64_of_several_lines(pack, end):
    for seed in range(40):
        secret = f"password={'k' * 30}"  # made up
        coded = base64.b64encode(pack(f"{prose(seed, 25 + seed)} {secret} {prose(-seed, 30)}".encode())).decode()
        lines = end.join(coded[i : i + 76] for i in range(0, len(coded), 76))
        text = f"see:{end}{lines}{end}Regards{end}and more"
        found, _ = secrets.scan(text)
        assert [(kind, text[a:b].removesuffix(f"{end}Regards")) for kind, a, b, _ in found] == [("assign", lines)]


@pytest.mark.parametrize("coded", [
    lambda x: base64.b64encode(x.encode("utf-16-le")).decode(),
    lambda x: base64.b64encode(x.encode("utf-16")).decode(),
    lambda x: base64.b64encode(gzip.compress(b"first member, ") + gzip.compress(x.encode())).decode(),
    lambda x: "".join(f"%{b:02X}" for b in b"\xff" + x.encode()),
])
def test_secrets_in_less_common_encodings(coded):
    part = coded('password = "Made0up1Value2"')  # invented for this test
    found, _ = secrets.scan(f"x {part} y")
    assert [f[:3] for f in found] == [("assign", 2, 2 + len(part))]


def test_similar_groups_equal_brute_force(spark):
    texts = copies()
    for words, percent in ((4, 85), (5, 80)):
        sets = []
        for t in texts:
            w = (t or "").split()
            sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
        group = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if a and b and 100 * len(a & b) >= percent * len(a | b):
                        group[i] = group[j] = min(group[i], group[j])
        got = similar_groups(frame(spark, texts), words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    docs = frame(spark, texts)
    kept = one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert len({r.doc_id for r in kept.collect()} - {0, 1, 2}) == len(set(group) - {0, 1, 2}) == kept.where("doc_id > 2").count()


def test_many_nearly_similar_texts_equal_brute_force(spark):
    """Made-up copies of a text with two to five words replaced: most pairs lie just below the threshold."""
    pick = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for n in range(160):
        words = list(base)
        for at in pick.sample(range(90), pick.randint(2, 5)):
            words[at] = f"x{n}-{at}"
        texts.append(" ".join(words[: pick.randint(80, 90)]))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(group)
    got = {r.doc_id: r.component_id for r in similar_groups(frame(spark, texts), 4, 85).collect()}
    assert got == dict(enumerate(group))


def test_a_passage_spread_thinly_over_many_texts_is_common(spark):
    """Made-up texts, one to a task, that share a passage and are otherwise different."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = spark.range(0, 12, 1, 12).selectExpr(f"concat_ws(' ', '{passage}', transform(sequence(1, 60), i -> concat('t', id, '-', i))) as text")
    shingles, steps = jaccard_join._common_shingles(texts, 4, 85, 1 << 10)
    smallest = [x for x in jaccard_join.shingle_set(passage, 4).tolist() if x < 0.22 * 2**64]
    assert smallest and shingles.tolist() == smallest
    assert set(steps.tolist()) == {int(8 * np.log2(12))}


def test_texts_are_paired_where_they_first_meet(spark):
    """Two made-up groups that share all but the first of 30 shingles, in different parts."""
    rows = [(shingle, group, 100, 100 - shingle, group) for group in (101, 102) for shingle in range(30) if shingle or group == 101]
    lists = jaccard_join._with_earlier(spark.createDataFrame(rows, "shingle long, group long, size long, rest long, part long"))
    earlier = {(r.group, r.shingle): set(r.earlier) for r in lists.collect()}
    assert [s for s in range(1, 30) if not earlier[101, s] & earlier[102, s]] == [1]


def test_sketches_rule_out_only_pairs_that_are_not_similar(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 900, dtype=np.uint64)
    sets = [base]
    for changed in (10, 60, 70, 72, 73, 100, 200, 400, 900):
        sets.append(np.concatenate((base[changed:], random.integers(0, 1 << 63, changed, dtype=np.uint64))))
    rows = [(i, len(x), jaccard_join.sketch(x).tolist()) for i, x in enumerate(sets)]
    members = spark.createDataFrame(rows, "set long, size long, sketch array<long>")
    pairs = spark.createDataFrame([(0, i) for i in range(1, len(sets))], "a long, b long")
    left = {r.b for r in jaccard_join._not_ruled_out(pairs, members, 85).collect()}
    similar = {i for i, x in enumerate(sets) if i and 100 * len(np.intersect1d(base, x)) >= 85 * len(np.union1d(base, x))}
    assert similar == {1, 2, 3, 4}
    assert similar <= left and not left & {7, 8, 9}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7)], "a long, b long")
    assert {r.id: r.component_id for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


@pytest.mark.parametrize("most_sorted", [250, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, most_sorted):
    monkeypatch.setattr("costlens.llm.repeats.MOST_SORTED", most_sorted)
    texts, length = [*copies(), "ab" * 150, "ü" * 90, prose(9, 40) + prose(1, 200)[100:420]], 100
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for i in range(len(d) - length + 1):
            count[d[i : i + length]] = count.get(d[i : i + length], 0) + 1
    got = {r.doc_id: r for r in remove_repeats(frame(spark, texts), length).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for a in range(len(d) - length + 1):
            if count[d[a : a + length]] > 1:
                gone[a : a + length] = True
        assert bytes(got[i].kept) == np.frombuffer(d, np.uint8)[~gone].tobytes(), i
        assert sum(s.end - s.start for s in got[i].removed) == gone.sum() and got[i].n_bytes == len(d)


def test_deep_shallow_sort():
    r = random.Random(1)
    for _ in range(300):
        x = [b"q" * r.choice((0, 40)) + bytes(r.choices(b"ab", k=r.randint(0, 6))) for _ in range(r.randint(0, 12))]
        assert [x[i] for i in suffix_sort.deep_shallow_sort(x)] == sorted(x)


def test_mix_reaches_targets(spark):
    texts = [prose(i, 1 + i % 37) for i in range(600)] + [None, ""]
    rows = mix_sources(frame(spark, texts)).collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 3 for r in rows)
    for target in {r.target for r in rows}:
        taken = sum(r.copies * r.size for r in rows if r.target == target)
        assert abs(taken - target) <= 40
    assert abs(sum({r.target for r in rows}) - sum(r.size for r in rows)) < 1e-6
    assert sorted(rows) == sorted(mix_sources(frame(spark, texts)).collect())
    mixed = mixed_documents(frame(spark, texts))
    assert mixed.columns == ["doc_id", "text", "source", "size"] and mixed.count() == sum(r.copies for r in rows)


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*copies(), "a\t\n\nb  c \x85 it's 42ª! 漢字 <|endoftext|>"]
    got = {r.id: r for r in write_token_files(frame(spark, texts), path, 2).read(spark).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_encoder_forgets_late_pieces_first(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "MOST_KNOWN", 60)
    encoder, tokenizer = token_files.Encoder(path, 2), Tokenizer.from_file(path)
    texts = ["early", *(" ".join(f"made{i}up{j}" for j in range(10)) for i in range(40)), "early"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert len(encoder.known) <= 80
    assert next(iter(encoder.known)) == "early"



def test_urls(spark):
    urls = {"http://A.x.net/en/": "block", "https://example.net/en/1": "allow", "http://knet/casino": "block", "http://q.org/casinos": "allow",
            "http://q.org/free-bets": "block", "http://q.org/free/free": "allow", None: "allow", "casino": "block"}
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: r.verdict for r in got} == dict(enumerate(urls.values()))
    assert {r.page_id: (r.host, r.path, r.rule) for r in got}[0] == ("a.x.net", "/en/", "net/")


def test_least_edits_and_leaks(spark):
    r = random.Random(2)
    for _ in range(200):
        a, t = ("".join(r.choices("abc", k=r.randint(1, n))) for n in (9, 14))
        row = [0] * (len(t) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(t, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        masks = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in a}
        assert decontaminate.least_edits(masks, len(a), t)[0] == min(row)
    item = prose(7, 30)
    docs = frame(spark, [None, prose(8, 300), f"{prose(5, 50)}\n{item.upper()} {prose(6, 9)}", f"y {item[:50]}#{item[51:]}"])
    bench = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_test_items(docs, bench).collect()} == {(2, 5, 0), (3, 5, 1)}
    assert {r.doc_id for r in decontaminate.without_test_items(docs, bench).collect()} == {0, 1}


def test_items_found_equal_brute_force(spark):
    """Every item against every place of every text, by the plain table of edit distances."""
    r = random.Random(9)
    items = [prose(i, 9)[:46].strip() for i in range(12)] + ["la lu", "dodo", "(ba)"]
    texts = [prose(50 + i, 12) for i in range(30)]
    for i in range(45):
        letters = list(items[i % 15])
        for _ in range(i // 15 * 2):
            letters[r.randrange(len(letters))] = r.choice(["", "z", "zz"])
        texts.append(f"{prose(i, 3)}{' ' * (i % 2)}{''.join(letters)}{' ' * (i % 3)}{prose(i + 1, 3)}")

    def fewest(item, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row)

    wanted = set()
    for n, item in enumerate(items):
        for d, text in enumerate(texts):
            if len(item) < 40:
                left, right = (r"(?<!\w)", r"(?!\w)") if item[0].isalpha() else ("", "")
                edits = 0 if re.search(left + re.escape(item) + right, text) else None
            else:
                edits = fewest(item, text)
            if edits is not None and edits <= len(item) * 0.08:
                wanted.add((d, n, edits))
    assert len({e for _, _, e in wanted}) > 2 and any(n > 11 for _, n, _ in wanted)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = frame(spark, texts)
    assert {(x.doc_id, x.item_id, x.edits) for x in decontaminate.find_test_items(docs, bench).collect()} == wanted
    assert {x.doc_id for x in decontaminate.without_test_items(docs, bench).collect()} == set(range(len(texts))) - {d for d, _, _ in wanted}


def test_toxicity_knows_new_spellings():
    bad = ["blockhead", "numbskull", "dimwit"]  # stand-ins for insults
    texts = [prose(i, 60) + (f" {bad[i % 3]}{'s' * (i % 2)} {prose(-i, 30)}" if i % 4 == 0 else "") for i in range(2000)]
    model = toxicity.train(texts, np.array([int(i % 4 == 0) for i in range(2000)]))
    score = toxicity.Scorer(*model.margins())
    assert score(prose(5000, 80) + " blockheadz " + prose(5001, 80)) > 0.3
    assert np.mean([score(prose(i, 150)) < 0.3 for i in range(6000, 6100)]) > 0.95 and score("") < 0.3 and score(None) == score("")


def test_quality_learns_from_rules(spark):
    good = [re.sub(r"(\w+ \w+ \w+) (\w+)", r"\1 de \2 la", prose(i, 80)) for i in range(150)]
    junk = [" ".join([w] * 60) for w in prose(1, 20).split()] + [" | ".join(prose(i, 60).split()) for i in range(20)] + [prose(i, 60).upper().replace(" ", "!! ") for i in range(20)]
    rows = {r.doc_id: r.keep for r in quality.score_quality(frame(spark, [*good, *junk, None, ""])).collect()}
    kept = [rows[i] for i in range(len(rows))]
    assert np.mean(kept[:150]) > 0.97 and np.mean(kept[150:210]) < 0.05 and kept[210:] == [0, 0]


def test_rare_kind_of_junk_is_not_outvoted():
    """Repeated words, which two rules notice and five praise, among far more texts full of signs."""
    order = list(quality.RULES)
    votes = lambda bad: [quality.BAD if name in bad else quality.GOOD for name in order]
    patterns = np.array([votes(()), votes(("signs", "letters", "bare_signs", "capitals")), votes(("signs", "bare_signs")), votes(("repeats", "variety"))])
    good = quality.trust(patterns, np.array([900.0, 60, 30, 5]))
    assert good[0] > 0.95 and good[1:].max() < 0.1


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *base[:5], *(base[7] + rng.normal(0, 0.05, (30, 16)))]
    rows = [(i, [float(x) for x in v], int(i % 60 % 2)) for i, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None)]
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(200, 204))


def test_audit_of_near_copies_tells_small_groups_apart(spark):
    rng = np.random.default_rng(1)
    hot, pairs = np.repeat(rng.normal(size=(1, 16)), 60, 0), np.repeat(rng.normal(size=(10, 16)), 2, 0)
    vectors = np.concatenate((hot, pairs)) + rng.normal(0, 0.01, (80, 16))
    # The large group is found as a whole, the pairs are not found at all.
    rows = [(i, "x", bytearray(neighbours.unit(v).tobytes()), 0 if i < 60 else i) for i, v in enumerate(vectors)]
    nodes = spark.createDataFrame(rows, "node long, label string, unit binary, part long")
    assert neighbours._recalls(nodes, 0.93, 500, 10) == {"small groups": 0.0, "large groups": 1.0}


def test_near_vectors_from_a_poor_start(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 4)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 24))
    pairs, hot = base + rng.normal(0, 0.3, base.shape), rng.normal(size=24) + rng.normal(0, 0.1, (120, 24))
    units = np.array([v / np.linalg.norm(v) for v in (*base, *pairs, *hot)])
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(units)]
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    true = (units @ units.T >= 0.93).sum(1) - 1
    linked = np.flatnonzero(true)
    assert np.mean([got[i] == true[i] for i in linked]) > 0.995


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (similar_groups(docs), remove_repeats(docs), mix_sources(docs), quality.score_quality(docs), secrets.find_secrets(docs), write_token_files(docs, path, 2).read(spark)):
        assert out.count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert hashlib.sha256(b"").hexdigest() == secrets.secret_digest(secrets.find_secrets(frame(spark, [None]))).first().base_sha256
