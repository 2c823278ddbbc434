"""Find for every query vector the vectors with the highest inner product, exactly.

Vectors are ordered by length and cut into buckets.  Searching the longest first gives each
query a score that its results must reach.  For a bucket that score becomes a local threshold on
the cosine: above 1 no vector of the bucket, nor of any shorter one, can reach it.  A high
threshold leaves each large coordinate of the query only a narrow range, which tells most
vectors apart by a few coordinates; with a low one the vectors that are long enough are taken.
What remains is verified by its integer product.

Buckets travel in runs and queries in chunks, both of bounded size, and only pairs of a run and
a chunk that can hold a result meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.storage import keep

#: Vectors of one bucket, vectors of one run of buckets, and queries of one chunk.
BUCKET, RUN, CHUNK = 2048, 32768, 2048
#: Local cosine threshold from which coordinates are compared, and how many of them.
COORDINATES_FROM, COORDINATES = 0.3, 4
_SLACK = 1e-9


def _scaled(vectors: DataFrame, is_query: str, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, integer ``vector``, its ``size`` and ``norm``, and whether it is ``asking``, of every sound vector."""
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(v, lambda x: F.floor(x * scale).cast("long"))
    asking = F.coalesce(F.expr(is_query), F.lit(False))
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), asking.alias("asking"))
    rows = rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("asking").alias("asking"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return rows.select("id", "vector", F.size("vector").alias("size"), norm.alias("norm"), "asking")


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    return np.array([np.asarray(v, "i8") for v in vectors], "i8").reshape(len(vectors), size)


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` successive rows of equal vector size in one row, named by the id of the ``first``.

    ``bound`` is that of the first vector; ``least`` keeps a number for each.
    """

    def one(part: pd.DataFrame) -> tuple:
        size = int(part["size"].iloc[0])
        data = part["id"].to_numpy("i8"), _matrix(part["vector"], size), part["least"].to_numpy("f8")
        return (part["id"].iloc[0], size, part["bound"].iloc[0], *(x.tobytes() for x in data))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat((held, batch))
            groups = [g for _, part in held.groupby("size") for g in np.split(part, range(most, len(part), most))]
            held = groups.pop() if groups else None
            yield pd.DataFrame([one(g) for g in groups], columns=names)
        if held is not None:
            yield pd.DataFrame([one(held)], columns=names)

    names = ["first", "size", "bound", "ids", "vectors", "least"]
    schema = "first long, size int, bound double, ids binary, vectors binary, least binary"
    return rows.select("id", "vector", "size", "bound", "least").mapInPandas(pack, schema)


class _Best:
    """The ``k`` best results of one query so far, higher scores first, ties to smaller ids."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, "i8"), np.empty(0, "i8")

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]

    @property
    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf


def candidates(query: np.ndarray, length: float, least: float, unit: np.ndarray, norms: np.ndarray) -> np.ndarray | None:
    """Places in a bucket (by falling norm) whose product with ``query`` may reach ``least``; None if no shorter vector can either."""
    if least <= 0 or not length:
        return np.arange(len(norms)) if least <= 0 else None
    if not norms[0] or least > length * norms[0] * (1 + _SLACK):
        return None
    cosine = least / (length * norms[0])
    if cosine < COORDINATES_FROM:
        return np.arange(np.searchsorted(-norms, -least / length * (1 - _SLACK), side="right"))
    direction = query / length
    left, room = np.arange(len(norms)), np.sqrt(max(0.0, 1 - cosine * cosine))
    for c in np.argsort(-np.abs(direction))[:COORDINATES]:
        # A unit vector within the threshold's angle of the query has this coordinate in a range.
        q = direction[c]
        spread = room * np.sqrt(max(0.0, 1 - q * q))
        low = q * cosine - spread if q > -cosine else -1.0
        high = q * cosine + spread if q < cosine else 1.0
        values = unit[c][left]
        left = left[(values >= low - _SLACK) & (values <= high + _SLACK)]
    return left


def search(queries: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` of ``vectors`` (by falling length) for each query (ids, vectors, scores to reach)."""
    norms = np.sqrt((vectors.astype("f8") ** 2).sum(axis=1))
    buckets = []
    for a in range(0, len(ids), BUCKET):
        n = norms[a : a + BUCKET]
        buckets.append((a, np.ascontiguousarray((vectors[a : a + BUCKET] / np.where(n, n, 1)[:, None]).T), n))
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")]
    for own, query, least in zip(*queries):
        best, length = _Best(k), float(np.sqrt((query.astype("f8") ** 2).sum()))
        for a, unit, n in buckets:
            to_reach = max(least, best.least)
            found = candidates(query, length, to_reach, unit, n)
            if found is None:
                break
            found = found + a
            found = found[ids[found] != own]
            scores = vectors[found] @ query
            enough = scores >= to_reach
            best.add(ids[found[enough]], scores[enough])
        out.append(pd.DataFrame({"query_id": own, "vec_id": best.ids, "score": best.scores}))
    return pd.concat(out)


def _with_least(rows: DataFrame, k: int) -> DataFrame:
    """The asking rows with ``least``, a score that their results reach, found among the longest vectors."""
    longest = rows.orderBy(F.desc("norm"), "id").limit(BUCKET // 4).toPandas()
    held = {size: (part["id"].to_numpy("i8"), _matrix(part["vector"], size)) for size, part in longest.groupby("size")}

    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for own, vector, size in zip(batch["id"], batch["vector"], batch["size"]):
                ids, longest = held.get(size, (np.empty(0, "i8"), np.empty((0, size), "i8")))
                scores = (longest @ np.asarray(vector, "i8"))[ids != own]
                found.append(float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf)
            yield batch.assign(least=found)

    schema = "id long, vector array<long>, size int, norm double, least double"
    return rows.where("asking").select("id", "vector", "size", "norm").mapInPandas(least, schema)


def top_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row that fulfils ``is_query``.

    Components become ``floor(scale * x)``; scores are exact while they fit 64 bits.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a vector
    is never its own result.

    Vectors that are null or hold null or non-finite components neither ask nor are found, nor do
    rows without an id.  Vectors of different sizes are not compared.  Of rows with the same id,
    the one with the greatest vector counts.
    """
    rows = keep(_scaled(vectors, is_query, id_col, vector_col, scale), "vectors")
    # How long a vector must be to reach the least score; queries that need alike lengths share a chunk.
    need = F.when(F.col("least") > 0, F.col("least") / F.col("norm") * (1 - _SLACK)).otherwise(0.0)
    queries = _with_least(rows, k).withColumn("bound", need)
    queries = keep(queries, "queries").repartitionByRange("size", "bound", "id").sortWithinPartitions("size", "bound", "id")
    by_length = ("size", F.desc("norm"), "id")
    ordered = rows.repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    chunks = keep(_packed(queries, CHUNK), "chunks")
    runs = keep(_packed(ordered.withColumn("bound", F.col("norm")).withColumn("least", F.lit(0.0)), RUN), "runs")
    # Only names and bounds meet here; the vectors follow for the pairs that can hold a result.
    pairs = chunks.select("size", F.col("first").alias("chunk"), F.col("bound").alias("need")).join(
        runs.select("size", F.col("first").alias("run"), F.col("bound").alias("longest")), "size"
    )
    asked = chunks.select(F.col("first").alias("chunk"), F.struct("ids", "vectors", "least").alias("asked"))
    given = runs.select(F.col("first").alias("run"), F.struct("ids", "vectors").alias("given"))
    met = pairs.where("longest >= need").select("size", "chunk", "run").join(asked, "chunk").join(given, "run")

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        size, asked, given = int(pair["size"].iloc[0]), pair["asked"].iloc[0], pair["given"].iloc[0]
        sides = []
        for side in (asked, given):
            ids = np.frombuffer(side["ids"], "i8")
            sides.append((ids, np.frombuffer(side["vectors"], "i8").reshape(len(ids), size)))
        return search((*sides[0], np.frombuffer(asked["least"], "f8")), *sides[1], k)

    found = met.groupBy("chunk", "run").applyInPandas(compare, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
