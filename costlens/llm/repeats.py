"""Remove long passages that stand in more than one place of a corpus.

A byte goes if a string of ``length`` bytes around it also starts anywhere else.  Such strings
are found by sorting suffixes, but only where a repeat is possible:

1. In every string of that length, the short piece with the smallest hash is its anchor.
   Equal strings have equal anchors, and neighbouring strings mostly share theirs, so a text
   has one anchor in about 150 bytes.  An anchor's context is the text of all its strings.
2. A context that stands in several places is repeated as a whole.  Contexts with a common
   anchor piece that differ elsewhere are repeated in part, at the ends of copied passages.
3. The latter are compared by deep-shallow sorting, outwards from the anchor in both
   directions.  Where very many contexts have an anchor piece in common, they are told apart by
   longer pieces first, down to whole strings, so no task sorts more than a bounded number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.hashing import SpanHashes
from costlens.llm.storage import keep
from costlens.llm.suffix_sort import shared_parts

#: Most contexts that are sorted together.
MOST_SORTED = 250
#: Size of the bitmap of contexts that is sent to every task.
CONTEXT_BITS = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of a text: ``piece`` and ``context`` hashes, ``first`` and ``last`` start of its strings, and ``at``."""
    piece = length // 4
    hashes, n = SpanHashes(data), len(data) - length + 1
    if n < 1:
        return {k: np.empty(0, np.int64) for k in ("piece", "context", "first", "last", "at")}
    width, found = length - piece + 1, hashes.windows(piece)
    # The lowest bits tell places apart, so that the first of equal pieces is the smallest.
    ranked = found & ~_PLACE | np.arange(len(found), dtype=np.uint64) & _PLACE
    blocks = np.full(-(-len(ranked) // width) * width, ~np.uint64(0))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + n]
    starts = np.arange(n)
    at = starts + ((np.minimum(to_end, from_start) - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.append(first[1:], n) - 1
    return {
        "piece": found[at[first]].view(np.int64),
        "context": hashes.of(first, last + length).view(np.int64),
        "first": first,
        "last": last,
        "at": at[first],
    }


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _all_anchors(rows: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [anchors(_bytes(text), length) for text in batch["text"]]
            columns = {k: np.concatenate([x[k] for x in each]) for k in ("piece", "context", "first", "last")}
            yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy("i8"), [len(x["first"]) for x in each]), **columns})

    return rows.select("doc", "text").mapInPandas(found, "doc long, piece long, context long, first int, last int")


def _contexts(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The texts of the contexts in ``wanted`` (piece, context), once each, with ``at`` in them.

    A bitmap of fixed size, which may let others pass, keeps most others from being sent.
    """
    bits = np.zeros(CONTEXT_BITS, bool)
    bits[wanted.select(F.pmod("context", F.lit(CONTEXT_BITS)).alias("bit")).distinct().toPandas()["bit"].to_numpy("i8")] = True
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            out = []
            for text in batch["text"]:
                data = _bytes(text)
                x = anchors(data, length)
                for i in np.flatnonzero(bits[x["context"] % CONTEXT_BITS]):
                    a, b = x["first"][i], x["last"][i]
                    out.append((x["context"][i], x["at"][i] - a, data[a : b + length].tobytes()))
            yield pd.DataFrame(out, columns=["context", "at", "text"])

    texts = rows.select("text").mapInPandas(found, "context long, at int, text binary")
    return texts.join(wanted, "context").dropDuplicates(["piece", "context"])


def _groups(contexts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Contexts to sort together (``cell``), and strings that are known to be repeated.

    ``near`` and ``far`` say how many bytes before the anchor the strings in question start.  Cells
    with too many contexts are split by that distance and by the text that all strings of a
    distance range have in common, until a range is a single distance and that text the string.
    """
    items = contexts.select(
        F.col("piece").alias("cell"), "context", "at", "text", (F.col("at") - F.length("text") + length).alias("near"), F.col("at").alias("far")
    ).withColumn("near", F.greatest("near", F.lit(0)))
    small, width = [], 1 << (length - 1).bit_length()
    large = keep(items.groupBy("cell").count().where(F.col("count") > MOST_SORTED).select("cell"), "large-cells")
    while not large.isEmpty() and width > 1:
        small.append(items.join(large, "cell", "left_anti"))
        width //= 2
        part = F.explode(F.sequence(F.floor(F.col("near") / width), F.floor(F.col("far") / width))).alias("part")
        common = F.expr(f"substring(text, int(at - part * {width} + 1), {length - width + 1})")
        items = keep(
            items.join(large, "cell", "left_semi").select("*", part)
            .select(
                F.xxhash64("cell", "part", common).alias("cell"), "context", "at", "text",
                F.greatest("near", F.col("part") * width).cast("int").alias("near"),
                F.least("far", F.col("part") * width + width - 1).cast("int").alias("far"),
            ),
            "split-cells",
        )
        large = keep(items.groupBy("cell").count().where(F.col("count") > MOST_SORTED).select("cell"), "large-cells")
    small.append(items.join(large, "cell", "left_anti"))
    repeated = items.join(large, "cell", "left_semi").select("context", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("far") + length).alias("end"))
    out = small[0]
    for part in small[1:]:
        out = out.union(part)
    return out, repeated


def _compared(groups: DataFrame, length: int) -> DataFrame:
    """Parts of contexts that other contexts of their cell share."""

    def compare(items: list[tuple]) -> Iterator[tuple[int, int, int]]:
        lefts = [text[at - far : at][::-1] for _, at, text, _, far in items]
        rights = [text[at : at - near + length] for _, at, text, near, _ in items]
        for (context, at, *_), parts in zip(items, shared_parts(lefts, rights, length), strict=True):
            for left, right in set(parts):
                yield context, at - left, at + right

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, items = None, []
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row[0] != cell:
                    out += compare(items)
                    cell, items = row[0], []
                items.append(row[1:])
            yield pd.DataFrame(out, columns=["context", "start", "end"])
        yield pd.DataFrame(list(compare(items)), columns=["context", "start", "end"])

    rows = groups.select("cell", "context", "at", "text", "near", "far").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInPandas(compared, "context long, start int, end int")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``removed`` spans (start, end), ``kept`` bytes.

    Texts are UTF-8 bytes and repeats are judged on the input, within a text as well as between
    texts; they may overlap.  Spans are as long as possible.  A null text is an empty one; texts
    shorter than ``length`` are kept whole.  A repeated row repeats its text.  What is kept may
    begin or end within a character.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    places = keep(_all_anchors(rows.where(F.octet_length("text") >= length), length), "anchors")
    contexts = keep(places.groupBy("piece", "context").agg(F.count("*").alias("n")), "contexts")
    several = contexts.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece")
    wanted = keep(contexts.join(several, "piece").select("piece", "context"), "open-contexts")

    groups, repeated = _groups(keep(_contexts(rows, wanted, length), "context-texts"), length)
    parts = _compared(groups, length).union(repeated)
    whole = contexts.where("n > 1").select("context", F.lit(0).alias("start"), F.lit(None).cast("int").alias("end"))
    parts = keep(parts.join(whole, "context", "left_anti").distinct().union(whole), "parts")

    end = F.coalesce(F.col("first") + F.col("end"), F.col("last") + length)
    spans = places.join(parts, "context").select("doc", F.struct((F.col("first") + F.col("start")).alias("start"), end.alias("end")).alias("span"))
    spans = spans.groupBy("doc").agg(F.sort_array(F.collect_set("span")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, removed = (text or "").encode(), []
                for span in spans if spans is not None else ():
                    if removed and span["start"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                    else:
                        removed.append({"start": span["start"], "end": span["end"]})
                edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(data)]
                out.append((len(data), removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [x[0] for x in out], "removed": [x[1] for x in out], "kept": [x[2] for x in out]})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return rows.join(spans, "doc", "left").select("id", "text", "spans").mapInPandas(cut, schema).withColumnRenamed("id", id_col)
