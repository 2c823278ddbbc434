"""Score texts for toxicity from the parts of their words.

A word is the bag of its character n-grams and itself.  Each of these parts has a small
vector, a passage of a few words is the average of its parts' vectors, and a linear softmax
on top of that tells toxic from clean.  Vectors and softmax are trained together, in numpy,
so a misspelt or inflected word is known by the n-grams it shares with words seen before.

One insult makes a long text toxic, so a text scores as its worst passage.  Training follows
the same rule: of a toxic text only the worst passages count as toxic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
BUCKETS, SIZE, PASSAGE = 1 << 17, 8, 5


def parts(word: str) -> list[int]:
    """Buckets of the word itself and of its n-grams of 4 and 5 bytes, with marks at both ends."""
    data = f"<{word}>".encode()
    grams = [data[i : i + n] for n in (4, 5) for i in range(len(data) - n + 1)]
    return [zlib.crc32(g) % BUCKETS for g in (data, *grams)]


@dataclass
class Model:
    """``vectors`` of word parts and the softmax's ``weights`` (size x 2) and ``offsets``."""

    vectors: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """What each part adds to the toxic side; the softmax of two classes needs only that."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0]), float(self.offsets[1] - self.offsets[0])


class Scorer:
    """Scores texts; what a word adds is worked out once."""

    def __init__(self, margins: np.ndarray, offset: float, most_known: int = 1_000_000):
        self.margins, self.offset, self.most, self.known = margins.tolist(), offset, most_known, {}

    def __call__(self, text: str | None) -> float:
        words = WORD.findall((text or "").lower())
        if len(self.known) > self.most:
            self.known.clear()
        for word in set(words).difference(self.known):
            found = parts(word)
            self.known[word] = sum(map(self.margins.__getitem__, found)) / len(found)
        if not words:
            return 0.0
        each = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        margin = self.offset + (np.add.reduceat(each, np.arange(0, len(words), PASSAGE)) / PASSAGE).max()
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


class _Bags:
    """Training passages as ragged arrays: words of passages, parts of words."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        numbers: dict[str, int] = {}
        words, self.text, self.label = [], [], []
        for i, text in enumerate(texts):
            found = [numbers.setdefault(w, len(numbers)) for w in WORD.findall(text.lower())]
            found += [-1] * (-len(found) % PASSAGE)
            words += found
            self.text += [i] * (len(found) // PASSAGE)
        self.words = np.array(words, np.int64).reshape(-1, PASSAGE)
        self.text = np.array(self.text, np.int64)
        self.label = toxic[self.text].astype(np.int64) if len(self.text) else self.text
        each = [parts(w) for w in numbers]
        self.n_parts = np.array([*map(len, each), 1])
        self.starts = np.concatenate(([0], np.cumsum(self.n_parts)[:-1]))
        self.flat = np.fromiter((p for x in each for p in x), np.int64, int(self.n_parts[:-1].sum()))

    def margins(self, model: Model) -> np.ndarray:
        """Every passage's margin, as the scorer sees it."""
        by_part, offset = model.margins()
        each = np.add.reduceat(np.append(by_part[self.flat], 0), self.starts) / self.n_parts
        each[-1] = 0  # the padding
        return each[self.words].mean(1) + offset

    def batch(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of the chosen passages, which passage each belongs to, and its share in the average."""
        passage, words = np.repeat(np.arange(len(chosen)), PASSAGE), self.words[chosen].ravel()
        passage, words = passage[words >= 0], words[words >= 0]
        n = self.n_parts[words]
        places = np.repeat(self.starts[words] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        return self.flat[places], np.repeat(passage, n), np.repeat(1 / (n * PASSAGE), n)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 8, speed: float = 0.3, seed: int = 0) -> Model:
    """Fit vectors and softmax by Adagrad; in each round the worst passages of toxic texts are chosen anew."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 0.1, (BUCKETS, SIZE)), rng.normal(0, 0.5, (SIZE, 2)), np.zeros(2))
    bags = _Bags(texts, toxic)
    if not len(bags.text):
        return model
    seen = [np.full_like(x, 1e-3) for x in (model.vectors, model.weights, model.offsets)]
    for turn in range(rounds):
        margins = bags.margins(model)
        # Per text its passages from worst to best, and each one's place in that order.
        order = np.lexsort((-margins if turn else rng.random(len(margins)), bags.text))
        first = np.searchsorted(bags.text, bags.text)
        place = np.arange(len(order)) - first
        toxic_place, clean_place = (len(order), 6) if turn == 0 else (max(1, 3 - turn // 2), 6)
        label = bags.label[order]
        chosen = order[place < np.where(label == 1, toxic_place, clean_place)]
        chosen = np.concatenate((chosen, rng.choice(np.flatnonzero(bags.label == 0), len(chosen) // 2))) if (bags.label == 0).any() else chosen
        rng.shuffle(chosen)
        for batch in np.array_split(chosen, len(chosen) // 256 + 1):
            _step(model, seen, bags, batch, speed)
    return model


def _step(model: Model, seen: list[np.ndarray], bags: _Bags, batch: np.ndarray, speed: float) -> None:
    part, passage, share = bags.batch(batch)
    mean = np.stack([np.bincount(passage, share * model.vectors[part, d], len(batch)) for d in range(SIZE)], 1)
    logits = mean @ model.weights + model.offsets
    chance = np.exp(logits - logits.max(1, keepdims=True))
    error = chance / chance.sum(1, keepdims=True)
    error[np.arange(len(batch)), bags.label[batch]] -= 1
    to_mean = error @ model.weights.T
    used, index = np.unique(part, return_inverse=True)
    to_vectors = np.stack([np.bincount(index, share * to_mean[passage, d], len(used)) for d in range(SIZE)], 1)
    for values, past, rows, slope in (
        (model.vectors, seen[0], used, to_vectors),
        (model.weights, seen[1], slice(None), mean.T @ error / len(batch)),
        (model.offsets, seen[2], slice(None), error.mean(0)),
    ):
        past[rows] += slope**2
        values[rows] -= speed * slope / np.sqrt(past[rows])


def held_out(doc_id) -> F.col:
    """Whether a document is kept from training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, most_fitted: int = 5000, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``held_out``, ``score`` from 0 to 1, ``predicted`` (0 or 1).

    ``labels`` has the id and ``toxic`` (0 or 1).  The model is fitted on a sample of at most about
    ``most_fitted`` labelled documents that are not held out.  Only the text decides the score; one
    that is null or has no words scores 0.  Without labels scores mean nothing.  Repeated rows each get their row; other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), "toxic").where("toxic is not null").where(~held_out(F.col("id"))).distinct()
    part = min(1.0, most_fitted / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(part * (1 << 30)))
    sample = rows.where("text is not null").join(F.broadcast(picked), "id").toPandas()  # most_fitted rows
    sample = sample.sort_values(["id", "text"])
    margins, offset = train(sample["text"].tolist(), sample["toxic"].to_numpy(np.int64)).margins()
    shared = docs.sparkSession.sparkContext.broadcast((margins.astype("f4"), offset))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(*shared.value)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype=float)

    return (
        rows.select("id", held_out(F.col("id")).alias("held_out"), score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .withColumnRenamed("id", id_col)
    )
