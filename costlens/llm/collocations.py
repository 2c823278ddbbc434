"""Find phrases whose words stand together far more often than apart.

Phrases are counted once and kept in two orders, as external language-model estimation does: by
their words from the first on, and from the last on.  In the first order a phrase follows all
its beginnings and precedes all its continuations, so one pass over the sorted stream gives the
counts of its left parts and of what extends it to the right; the second order gives the same
for right parts and extensions to the left.  The two streams are then merged by phrase.

A phrase is only as frequent as its rarest pair of words.  So longer phrases are counted where
all pairs are frequent, which a bitmap of fixed size tells; it may let others pass, never miss one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.storage import keep
from costlens.plans.workspace import ensure_checkpoint_dir

#: Bits of the map of frequent word pairs that every task gets.
PAIR_BITS = 1 << 25
#: Characters of text whose phrases are counted in memory before the counts are passed on.
HELD = 4_000_000
#: Parts that the candidates of one language are dealt to before they are ranked together.
RANK_PARTS = 128

_TABLE = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _words(texts: list[bytes]) -> pa.Array:
    """All words in turn, lower-cased (A-Z); a full stop stands where punctuation, a line or a text ends."""
    marked = [text.translate(_TABLE).replace(b".", b" . ") + b" ." for text in texts]
    found = pc.ascii_split_whitespace(pa.array(marked, pa.large_binary()).view(pa.large_string())).flatten()
    return found.filter(pc.not_equal(found, "")).view(pa.large_binary())


def _phrases(words: pa.Array, starts: int, sizes: range, is_frequent: Callable[[pa.Array], np.ndarray] | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each of ``sizes``, the phrases that start at the first ``starts`` words, and how often each does.

    A phrase is numbered by the number of its beginning and its last word.  With ``is_frequent``,
    which judges pairs, all pairs of words in a phrase must be frequent.
    """
    coded = pa.concat_arrays([words, pa.array([b"."], words.type)]).dictionary_encode()
    vocabulary, ids = coded.dictionary, coded.indices.to_numpy().astype("i8")
    is_word, frequent = ids != vocabulary.index(b".").as_py(), np.ones(len(ids), bool)
    at = np.flatnonzero(is_word)
    phrases, numbers = vocabulary, ids[at]
    for size in range(1, sizes.stop):
        if size > 1:
            last = at + size - 1
            goes_on = is_word[last] & frequent[last - 1]
            at, numbers, last = at[goes_on], numbers[goes_on], last[goes_on]
            coded = pa.array(numbers * len(vocabulary) + ids[last]).dictionary_encode()
            numbers, (begins, ends) = coded.indices.to_numpy().astype("i8"), np.divmod(coded.dictionary.to_numpy(), len(vocabulary))
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(begins)), vocabulary.take(pa.array(ends)), pa.scalar(b" ", words.type))
        if size == 2 and is_frequent:
            good = is_frequent(phrases)[numbers]
            frequent[:] = False
            frequent[at[good]] = True
            at, numbers = at[good], numbers[good]
        if size in sizes:
            n = np.bincount(numbers[at < starts], minlength=len(phrases))
            yield size, phrases.filter(pa.array(n > 0)), n[n > 0]


def _count(docs: DataFrame, sizes: range, is_frequent: Callable[[bytes, pa.Array], np.ndarray] | None = None) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces), ``size`` and ``n`` of the phrases of these sizes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[bytes]] = {}
        seen = 0

        def out() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                words, judge = _words(texts), is_frequent and partial(is_frequent, lang)
                for i in range(0, len(words), HELD):  # a phrase may go on in the next part
                    for size, phrases, n in _phrases(words[i : i + HELD + sizes.stop], HELD, sizes, judge):
                        columns = [pa.repeat(pa.scalar(lang, pa.binary()), len(n)), phrases.cast(pa.binary()), pa.repeat(pa.scalar(size, pa.int32()), len(n)), pa.array(n, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if text := text.as_py():
                    held.setdefault(lang.as_py(), []).append(text)
                    seen += len(text)
                    if seen >= HELD:
                        yield from out()
                        seen = 0
        yield from out()

    rows = docs.select(F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(counted, "lang binary, phrase binary, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _pair_map(pairs: DataFrame) -> bytes:
    """A bitmap with the places of all ``pairs``; the driver gets no more rows than it has 64-bit words."""
    bit = F.crc32(F.concat("lang", F.lit(b" "), "phrase")) % PAIR_BITS
    words = pairs.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("bits")).toPandas()
    out = np.zeros(PAIR_BITS // 64, "<i8")
    out[words["at"].to_numpy("i8")] = words["bits"].to_numpy("i8")
    return out.tobytes()


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with ``min_count`` occurrences or more, and each language's ``total`` of words."""
    short = keep(_count(docs, range(1, 3)), "short-phrases")
    totals = short.where("size = 1").groupBy(F.col("lang").cast("string").alias("lang")).agg(F.sum("n").alias("total"))
    short = short.where(F.col("n") >= min_count)
    shared = docs.sparkSession.sparkContext.broadcast(_pair_map(short.where("size = 2")))

    def is_frequent(lang: bytes, pairs: pa.Array) -> np.ndarray:
        before = crc32(lang + b" ")
        at = np.fromiter((crc32(pair, before) for pair in pairs.to_pylist()), "i8", len(pairs)) % PAIR_BITS
        return (np.frombuffer(shared.value, np.uint8)[at >> 3] >> (at & 7) & 1).astype(bool)

    phrases = short.union(_count(docs, range(3, longest + 1), is_frequent).where(F.col("n") >= min_count))
    return keep(phrases.select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "size", "n"), "phrases"), totals


def _stream(phrases: DataFrame, backwards: bool) -> DataFrame:
    """For every phrase, counts read off the phrases sorted by their words, from the last on if ``backwards``.

    ``parts`` has the counts of its first (last) 1, 2, ... words; ``extended`` is the highest count
    of a phrase that goes on by one word, null if there is none.
    """
    words = F.split("phrase", " ")
    words = F.reverse(words) if backwards else words
    ensure_checkpoint_dir(phrases.sparkSession)
    # The checkpoint keeps the sorted partitions as they are.
    ordered = phrases.select("lang", words.alias("words"), "n").repartitionByRange("lang", "words").sortWithinPartitions("lang", "words").checkpoint()
    # What a partition's first phrase begins with may stand in the partition before: a few counts each.
    first = ordered.groupBy(F.spark_partition_id()).agg(F.min(F.struct("lang", "words")).alias("f")).select("f.*")
    begins = first.select("lang", F.explode(F.transform(F.sequence(F.lit(1), F.size("words")), lambda k: F.slice("words", F.lit(1), k))).alias("words")).distinct()
    known = {(r["lang"], tuple(r["words"])): r["n"] for r in ordered.join(F.broadcast(begins), ["lang", "words"]).collect()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The open phrases: each begins the next.  [words, count, counts of its parts or None, extended]
        lang, stack, out = None, [], []

        def close(depth: int) -> None:
            while len(stack) > depth:
                words, n, parts, extended = stack.pop()
                if parts is not None or extended is not None:
                    out.append((lang, " ".join(reversed(words) if backwards else words), n, parts, extended))

        for batch in batches:
            for at, words, n in zip(batch["lang"], batch["words"], batch["n"]):
                words = tuple(words)
                if at != lang:
                    close(0)
                    lang = at
                shared = 0
                while shared < min(len(stack), len(words) - 1) and stack[shared][0][-1] == words[shared]:
                    shared += 1
                close(shared)
                for k in range(shared + 1, len(words)):
                    stack.append([words[:k], known[at, words[:k]], None, None])
                if stack:
                    stack[-1][3] = max(n, stack[-1][3] or 0)
                stack.append([words, n, [s[1] for s in stack], None])
            yield pd.DataFrame(out, columns=names)
            out.clear()
        close(0)
        yield pd.DataFrame(out, columns=names)

    names = ["lang", "phrase", "n", "parts", "extended"]
    found = ordered.mapInPandas(scan, "lang string, phrase string, n long, parts array<long>, extended long")
    # A phrase whose continuations fill several partitions has a row from each.
    return found.groupBy("lang", "phrase").agg(F.max("n").alias("n"), F.max("parts").alias("parts"), F.max("extended").alias("extended"))


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts stand together.

    Cut after its first words, a phrase with ``a`` occurrences scores ``2000000 * a`` over the sum
    of its parts' occurrences ``l`` and ``r``, rounded down; the lowest-scoring cut counts, the
    first among equals.  Phrases with fewer than ``min_count`` occurrences are left out, and so are
    those with ``covered_percent`` or more of their occurrences inside one longer such phrase.  Ties
    go to the more frequent phrase, then to the first in byte order.  ``n`` is the language's
    number of words.

    Null and empty texts have no words, a null language is ``und``; empty tables give an empty result.
    """
    phrases, totals = count_phrases(docs, longest, min_count)
    ahead = _stream(phrases, backwards=False).withColumnRenamed("parts", "heads")
    back = _stream(phrases, backwards=True).select("lang", "phrase", F.col("parts").alias("tails"), F.col("extended").alias("extended_left"))
    both = ahead.join(back, ["lang", "phrase"]).where(F.size("heads") > 0)
    # Decimals, as the products may exceed 64 bits.
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    inside = F.coalesce(F.greatest(wide("extended"), wide("extended_left")) * 100 >= wide("n") * covered_percent, F.lit(False))
    cuts = F.expr("""
        array_min(transform(sequence(1, size(heads)), k -> struct(
            CAST(n AS DECIMAL(20,0)) * 2000000 div (CAST(heads[k - 1] AS DECIMAL(20,0)) + tails[size(heads) - k]) AS score,
            k AS k, heads[k - 1] AS l, tails[size(heads) - k] AS r)))""")
    scored = both.where(~inside).select("lang", "phrase", F.col("n").alias("a"), cuts.alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    scored = scored.withColumn("rank", place("lang", "part")).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", place("lang").cast("long")).where(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
