"""Tell prose from junk without labelled texts.

Several rough rules look at a text, and each says good, bad or nothing.  Rules overlap and
err, so expectation maximisation estimates from their agreement how far each can be
trusted, and what a text probably is given all that was said about it.  Junk is of several
kinds, each with its own group of overlapping rules: that many rules about signs praise a
text does not outweigh that its words repeat.  These posterior
labels train a linear scorer over hashed character patterns, which also judges texts on
which the rules are silent or split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.hashing import mix

BAD, GOOD, SILENT = 0, 1, 2
#: No rule is thought to condemn a larger share of good texts.  Without this bound, a kind of junk that
#: few rules notice would pass for good.
MOST_FALSE_ALARMS = 0.01
#: A rule condemns at least this share of the junk of its own kind that it has a say on.
LEAST_CAUGHT = 0.5
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"#$%&*+<=>@[]^_`{|}~!\\")] = True


def measures(text: str) -> dict[str, float]:
    """What the rules look at."""
    count, words = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256), text.split()
    n, letters, spaced = max(1, len(words)), max(1, count[_LETTERS].sum()), max(1, count.sum())
    return {
        "n": len(words),
        "capitals": count[65:91].sum() / letters,
        "signs": count[_SIGNS].sum() / spaced,
        "letters": letters / spaced,
        "bare_signs": sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        "repeats": sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        "variety": len(set(words)) / n**0.9,
        "short": sum(len(w) <= 3 for w in words) / n,
    }


def _between(name: str, good: Callable[[float], bool], bad: Callable[[float], bool], words: int = 1) -> Callable[[dict], int]:
    return lambda m: SILENT if m["n"] < words else GOOD if good(m[name]) else BAD if bad(m[name]) else SILENT


#: Each rule maps the measures of a text to GOOD, BAD or SILENT.
RULES = {
    "capitals": _between("capitals", lambda x: x < 0.08, lambda x: x > 0.3, 8),
    "signs": _between("signs", lambda x: x < 0.01, lambda x: x > 0.05, 8),
    "letters": _between("letters", lambda x: x > 0.75, lambda x: x < 0.7, 8),
    "bare_signs": _between("bare_signs", lambda x: x < 0.03, lambda x: x > 0.1, 8),
    "repeats": _between("repeats", lambda x: x < 0.05, lambda x: x > 0.2, 8),
    "variety": _between("variety", lambda x: x > 0.8, lambda x: x < 0.5, 30),
    "short": _between("short", lambda x: 0.2 < x < 0.5, lambda x: x < 0.1, 30),
}

#: The rules that notice each kind of junk: scattered signs, repeated words, odd word lengths.
JUNK_KINDS = (("capitals", "signs", "letters", "bare_signs"), ("repeats", "variety"), ("short",))


def votes(text: str) -> int:
    """What all rules say, as one number to the base of three."""
    seen = measures(text)
    return sum(rule(seen) * 3**i for i, rule in enumerate(RULES.values()))


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each pattern of votes, by expectation maximisation.

    ``patterns`` has a row per pattern and a column per rule.  A text is good or of one kind of
    junk.  At first it is doubted if any rule says bad, as the kind that the rule is for; then the
    rules' accuracies on each kind and the texts' kinds are estimated in turn.  A silent rule says
    nothing for or against a text.
    """
    says_bad, says_good = ((patterns == v).astype(float) for v in (BAD, GOOD))
    own = np.array([[name in kind for name in RULES] for kind in JUNK_KINDS], float)
    hints = (says_bad @ own.T > 0) + 1e-3
    good = np.where(says_bad.any(1), 0.2, 0.95)[:, None]
    kinds = np.hstack((good, (1 - good) * hints / hints.sum(1, keepdims=True)))
    least = np.vstack((np.zeros(len(RULES)), own * LEAST_CAUGHT))
    most = np.vstack((np.full(len(RULES), MOST_FALSE_ALARMS), np.ones_like(own)))
    for _ in range(rounds):
        weight = kinds.T * counts
        bad, fine = weight @ says_bad + 1, weight @ says_good + 1  # a vote of each sort is assumed
        share = np.clip(bad / (bad + fine), least, most)
        logs = says_bad @ np.log(share).T + says_good @ np.log(1 - share).T + np.log(weight.sum(1) + 1)
        before, kinds = kinds, np.exp(logs - logs.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
        if np.abs(kinds - before).max() < 1e-6:
            break
    return kinds[:, 0]


_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 65, 48, 97
_SHAPE[97:123] = 97
_SHAPE[9:14] = 32
FEATURES = 1 << 12


def features(text: str) -> np.ndarray:
    """Hashed shares of patterns of four characters (kinds of letters, signs) and of repeated words."""
    shape = _SHAPE[np.frombuffer(f"  {text}  ".encode(), np.uint8)]
    codes = shape[:-3] << np.uint64(24) | shape[1:-2] << np.uint64(16) | shape[2:-1] << np.uint64(8) | shape[3:]
    out = np.bincount((mix(codes) % np.uint64(FEATURES - 16)).astype(np.int64), minlength=FEATURES).astype(np.float32)
    out /= len(codes)
    words = text.split()
    again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, len(words))
    out[FEATURES - 16 + min(15, int(again * 32))] = 1.0
    return np.sqrt(out)


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on soft labels; both classes weigh the same."""
    weight = np.where(good > 0.5, 0.5 / max(1e-9, (good > 0.5).mean()), 0.5 / max(1e-9, (good <= 0.5).mean())) / len(good)
    w, offset, speed = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        error = ((1 / (1 + np.exp(-(x @ w + offset))) - good) * weight).astype(np.float32)
        step = np.append(error @ x + decay * w, error.sum())
        speed += step**2
        step = 0.3 * step / np.sqrt(speed + 1e-12)
        w, offset = w - step[:-1].astype(np.float32), offset - step[-1]
    return w, float(offset)


def quality_scorer(texts: DataFrame, most_fitted: int = 5000) -> Callable[[str], Column]:
    """Learn from a table with ``id`` and ``text``; the result maps a text column to its score.

    What the rules say is counted over all texts; the scorer is fitted on a sample of about
    ``most_fitted`` of them.
    """

    @F.pandas_udf("int")
    def voted(texts: pd.Series) -> pd.Series:
        return texts.map(votes)

    written = texts.where("trim(text) <> ''")
    counts = written.select(voted("text").alias("votes")).groupBy("votes").count().toPandas()  # 3**7 rows at most
    weights, offset = np.zeros(FEATURES, np.float32), 0.0
    if len(counts):
        patterns = counts["votes"].to_numpy()[:, None] // 3 ** np.arange(len(RULES)) % 3
        good = dict(zip(counts["votes"], trust(patterns, counts["count"].to_numpy(float)), strict=True))
        weights, offset = _fitted(written, good, most_fitted / counts["count"].sum())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-float(features(t) @ weights + offset))) if t and t.strip() else 0.0 for t in texts], dtype=float)

    return score


def score_quality(docs: DataFrame, threshold: float = 0.25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``score`` from 0 (junk) to 1 (prose), ``keep`` (0 or 1).

    A text is kept if it scores ``threshold`` or more: in doubt, it stays.  Null, empty and blank
    texts score 0.  Repeated rows each get their row; other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.select(F.col("id").alias(id_col), quality_scorer(rows)("text").alias("score"))
    return scored.withColumn("keep", (F.col("score") >= threshold).cast("int"))


def keep_prose(docs: DataFrame, threshold: float = 0.25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with their columns."""
    score = quality_scorer(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return docs.where(score(F.col(text_col)) >= threshold)


def _fitted(rows: DataFrame, good: dict[int, float], share: float) -> tuple[np.ndarray, float]:
    """The scorer, fitted to a share of the texts that depends on nothing but their hashes."""

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": [good[votes(t)] for t in batch["text"]], "x": [features(t).astype("f2").tobytes() for t in batch["text"]]})

    picked = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30)))
    sample = picked.mapInPandas(featured, "good double, x binary").toPandas().sort_values(["good", "x"])
    if sample.empty:
        return np.zeros(FEATURES, np.float32), 0.0
    return fit_scorer(np.stack([np.frombuffer(x, "f2") for x in sample["x"]]).astype("f4"), sample["good"].to_numpy())
