"""Find near copies among embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours so far.  The lists start from random
hyperplanes: vectors on the same sides of them are sorted next to each other and compared
in small blocks.  Then the neighbours of each vector, which are likely to be near each other
too, are compared among themselves, until the lists hardly change.  The search works in half
precision and only has to join near copies to groups; inside a group all pairs are compared in
double precision at the end.  Before that, a sample of vectors is compared with all others; if
too few of their near copies are in their group, more hyperplanes are drawn and the search
goes on from there.

Equal vectors are one node with a count, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.components import components
from costlens.llm.storage import keep

BLOCK = 64
#: About how many vectors of a group are compared with as many others in one step.
GROUP_BLOCK = 1000
#: More than half precision can change a cosine.
HALF_ERROR = 0.002
PAIRS = "a long, b long, cosine float"


def unit(vector) -> np.ndarray | None:
    """The vector at length one, in double precision; None if it has no direction."""
    if vector is None:
        return None
    values = np.array([np.nan if x is None else x for x in vector], float)
    if not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return values / np.sqrt((values * values).sum())


def _nodes(rows: DataFrame) -> DataFrame:
    """The rows that can have near copies: ``node`` (the same for equal vectors of a group), ``label``, ``unit``, ``id``."""

    @F.pandas_udf("binary")
    def units(vectors: pd.Series) -> pd.Series:
        return pd.Series([None if (u := unit(v)) is None else u.tobytes() for v in vectors], dtype=object)

    usable = rows.withColumn("unit", units("vector")).where("label is not null and unit is not null")
    node = F.xxhash64("label", "unit").alias("node")
    return usable.select(node, "label", "unit", "id")


def _with_half(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the vector in half precision as ``half``."""

    @F.pandas_udf("binary")
    def half(units: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(u).astype("f2").tobytes() for u in units], dtype=object)

    return nodes.withColumn("half", half("unit"))


def _first_linked(close: np.ndarray) -> np.ndarray:
    """For each place the first one that it is connected to by ``close``, a symmetric matrix."""
    first = np.arange(len(close))
    while close.any():
        least = np.minimum(first, np.where(close, first, len(close)).min(axis=1))
        least = least[least]
        if (least == first).all():
            break
        first = least
    return first


def _compare(names: np.ndarray, halves: list[bytes], fresh: np.ndarray, least: np.ndarray, nearest: int, threshold: float) -> pd.DataFrame:
    """Compare a few vectors, if one of the two is ``fresh``.

    Gives each vector's ``nearest`` others with a cosine above its ``least``, and for near copies
    a row without a cosine that joins them to the first of their group.
    """
    vectors = np.frombuffer(b"".join(halves), "f2").reshape(len(names), -1).astype("f4")
    cosines = vectors @ vectors.T
    cosines[~(fresh[:, None] | fresh)] = -3
    np.fill_diagonal(cosines, -3)
    best = np.argsort(-cosines, axis=1)[:, :nearest]
    i, j = np.nonzero(np.take_along_axis(cosines, best, 1) > least[:, None])
    j, first = best[i, j], _first_linked(cosines >= threshold - HALF_ERROR)
    tied = np.flatnonzero(first != np.arange(len(first)))
    found = np.concatenate((cosines[i, j], np.full(len(tied), np.nan, "f4")))
    return pd.DataFrame({"a": names[np.concatenate((i, tied))], "b": names[np.concatenate((j, first[tied]))], "cosine": found})


def _blocks(nodes: DataFrame, seeds: range, planes: int, nearest: int, threshold: float) -> DataFrame:
    """First neighbours: the nearest ones in blocks of vectors that lie on the same sides of random planes."""

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["half"].str.len()):
                vectors = np.stack([np.frombuffer(u, "f2") for u in part["half"]]).astype(float)
                for seed in seeds:
                    # Vectors on the same sides of all planes are sorted along one more direction.
                    away = vectors @ np.random.default_rng(seed).normal(size=(size // 2, planes + 1))
                    yield part.assign(seed=seed, size=size, code=(away[:, 1:] > 0) @ (1 << np.arange(planes)), along=away[:, 0])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(["seed", "label", "size"]):
                names, halves = part["node"].to_numpy(), part["half"].tolist()
                for start in range(0, len(part), BLOCK // 2):
                    block = slice(start, start + BLOCK)
                    n = len(names[block])
                    yield _compare(names[block], halves[block], np.ones(n, bool), np.full(n, -2.0), nearest, threshold)

    order = ["seed", "label", "size", "code", "along"]
    by_code = nodes.select("node", "label", "half").mapInPandas(coded, "node long, label string, half binary, seed int, size int, code long, along double")
    return by_code.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compared, PAIRS)


def _nearest(edges: DataFrame, nearest: int) -> DataFrame:
    """Each vector's list: its nearest neighbours, and the ``turn`` that found them."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    edges = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("turn").alias("turn"))
    return edges.withColumn("place", place).where(F.col("place") <= nearest).drop("place")


def _next(lists: DataFrame, nodes: DataFrame, turn: int, nearest: int, threshold: float) -> DataFrame:
    """Compare the neighbours of each vector, in either direction, if the last turn found one of the two."""
    fresh = (F.col("turn") == turn - 1).alias("fresh")
    both = lists.select(F.col("a").alias("via"), F.col("b").alias("node"), fresh).union(lists.select(F.col("b").alias("via"), F.col("a").alias("node"), fresh))
    both = both.groupBy("via", "node").agg(F.max("fresh").alias("fresh"))
    drawn = F.row_number().over(Window.partitionBy("via").orderBy(F.desc("fresh"), F.xxhash64("via", "node", F.lit(turn))))
    some = both.withColumn("draw", drawn).where(F.col("draw") <= 2 * nearest)
    last = lists.groupBy("a").agg(F.when(F.count("*") >= nearest, F.min("cosine")).otherwise(-2.0).alias("least"))
    known = nodes.select("node", "half").join(last.withColumnRenamed("a", "node"), "node")
    lists_of = [F.collect_list(c).alias(c) for c in ("node", "half", "fresh", "least")]
    groups = some.join(known, "node").groupBy("via").agg(*lists_of).where(F.exists("fresh", lambda x: x) & (F.size("node") > 1))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["node"], batch["half"], batch["fresh"], batch["least"], strict=True)
            yield pd.concat([_compare(np.array(n), list(h), np.array(f, bool), np.array(x), nearest, threshold) for n, h, f, x in rows])

    return groups.drop("via").mapInPandas(compared, PAIRS)


def _recalls(nodes: DataFrame, threshold: float, audited: int, few: int) -> dict[str, float]:
    """Mean share of a vector's near copies that are in its ``part``.

    Vectors with up to ``few`` near copies and those with more have a mean each, so that a large
    group cannot hide what small ones lack.  Vectors are sampled until ``audited`` of the first
    kind have been compared with all others, or every vector has.
    """
    slices = nodes.count() // (4 * audited) + 1
    seen, at, width = pd.DataFrame({"near": [], "found": []}), 0, 1
    while at < slices and (seen["near"] <= few).sum() < audited:
        some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(slices)).between(at, at + width - 1)).select("node", "label", "unit", "part").toPandas()  # a bounded number
        at, width = at + width, min(2 * width, 16)

        def compared(batches: Iterator[pd.DataFrame], some: pd.DataFrame = some) -> Iterator[pd.DataFrame]:
            stack = lambda x: np.stack([np.frombuffer(u) for u in x["unit"]])
            groups = {k: (x, stack(x)) for k, x in some.groupby([some["label"], some["unit"].str.len()])}
            for batch in batches:
                for k, part in batch.groupby([batch["label"], batch["unit"].str.len()]):
                    if k in groups:
                        own, vectors = groups[k]
                        other = lambda c, own=own, part=part: own[c].to_numpy()[:, None] != part[c].to_numpy()
                        close = (vectors @ stack(part).T >= threshold) & other("node")
                        yield pd.DataFrame({"node": own["node"], "near": close.sum(1), "found": (close & ~other("part")).sum(1)}).query("near > 0")

        counts = nodes.select("node", "label", "unit", "part").mapInPandas(compared, "node long, near long, found long")
        seen = pd.concat([seen, counts.groupBy("node").agg(F.sum("near").alias("near"), F.sum("found").alias("found")).drop("node").toPandas()])
    share, small = seen["found"] / seen["near"], seen["near"] <= few
    return {k: float(x.mean()) for k, x in (("small groups", share[small]), ("large groups", share[~small])) if len(x)}


def _linked(nodes: DataFrame) -> DataFrame:
    """Blocks of each ``part`` with more than one node, each with each: ``part``, ``i``, ``j`` and ``block``, one of the two."""
    sizes = nodes.groupBy("part").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    placed = nodes.join(sizes, "part").select("part", "node", "unit", "copies", "blocks", block)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return placed.select("*", other).select("part", "node", "unit", "copies", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def _links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors of a ``part``: ``node``, how many rows are linked to it (``others``), and a node ``to`` it is connected to."""

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, block, names = np.stack([np.frombuffer(u) for u in rows["unit"]]), rows["block"].to_numpy(), rows["node"].to_numpy()
        close = vectors @ vectors.T >= threshold
        np.fill_diagonal(close, False)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:
            close &= block[:, None] != block
        return pd.DataFrame({"node": names, "others": close @ rows["copies"].to_numpy(), "to": names[_first_linked(close)]})

    return _linked(nodes).groupBy("part", "i", "j").applyInPandas(compared, "node long, others long, to long")


def near_vectors(
    table: DataFrame,
    threshold: float = 0.93,
    nearest: int = 10,
    least_recall: float = 0.98,
    audited: int = 500,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id``, ``kept``.

    Rows of the same group are linked if their cosine, in double precision, is ``threshold`` or
    more.  ``n_links`` counts the other rows that were found so, ``component_id`` is the smallest id
    reachable by links, and ``kept`` tells whether it is the row's own.  A row is linked with nothing
    if its group is null or its vector is null, empty, zero, or has null or non-finite parts.
    No pair below the threshold is linked; a few above it may be missed.  The search ends only when
    sampled vectors have ``least_recall`` of their near copies on average, those with few near copies
    (up to ``nearest``) and those with more each; ``audited`` is how many of the former are sampled.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    placed = keep(_nodes(rows), "vectors")
    nodes = placed.groupBy("node").agg(F.min("label").alias("label"), F.min("unit").alias("unit"), F.count("*").alias("copies"), F.min("id").alias("id"))
    nodes = keep(_with_half(nodes), "nodes")
    most = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    planes = max(1, int(np.log2(most / BLOCK * 4 + 1)))
    # How likely a random plane has two near copies on the same side; pairs further apart than 0.9 are left to the later turns.
    same_side = 1 - np.arccos(np.clip(threshold, 0.9, 0.9999)) / np.pi

    lists, ties, seeds, turn = None, [], 0, 0
    while True:
        draws = int(np.ceil(np.log(1 - min(least_recall, 0.999)) / np.log(1 - same_side**planes)))
        found = keep(_blocks(nodes, range(seeds, seeds + draws), planes, nearest, threshold), "found")
        seeds, planes = seeds + draws, min(planes + 1, 62)
        while True:
            ties.append(found.where("cosine is null").select("a", "b"))
            found = found.where("cosine is not null").withColumn("turn", F.lit(turn))
            lists = keep(_nearest(found if lists is None else lists.union(found), nearest), "lists")
            size, fresh = lists.agg(F.count("*"), F.count_if(F.col("turn") == turn)).first()
            if fresh <= size * 0.01:
                break
            turn += 1
            found = keep(_next(lists, nodes, turn, nearest, threshold), "found")
        turn += 1
        joined = components(reduce(DataFrame.union, ties)).withColumnRenamed("id", "node")
        grouped = keep(nodes.drop("half").join(joined, "node", "left").withColumn("part", F.coalesce("component_id", "node")).drop("component_id"), "grouped")
        if all(x >= least_recall for x in _recalls(grouped, threshold, audited, nearest).values()):
            break

    links = keep(_links(grouped, threshold), "near-copies")
    others = links.groupBy("node").agg(F.sum("others").alias("others"))
    joined = components(links.select(F.col("node").alias("a"), F.col("to").alias("b"))).withColumnRenamed("id", "node")
    by_node = (
        nodes.join(others, "node", "left").join(joined, "node", "left")
        .select("node", "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("part"))
    )
    by_node = keep(by_node, "linked-nodes")
    smallest = by_node.groupBy("part").agg(F.min("id").alias("component_id"))
    by_node = by_node.join(smallest, "part").select("node", "n_links", "component_id")
    linked = placed.select("id", "node").join(by_node, "node").select("id", "n_links", "component_id").distinct()
    own = rows.select("id").join(linked, "id", "left")
    return own.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
