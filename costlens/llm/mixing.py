"""Mix the documents of several sources so that each gives its share of the words.

Every source has a weight; its target is its share of all words, but no more than
``most_copies`` times what it has, and what it cannot take goes to the others by
weight.  A source whose target is ``f`` times its words gives every document
``floor(f)`` whole copies.  The rest is drawn by Pareto order sampling: documents are
ranked by random odds divided by inclusion odds, and the first ones are taken until
their words fill what is missing.  Inclusion odds grow with a document's length, so
that very short texts are repeated less often.

Everything is declared with DataFrame functions.  The cut in the ranking is found by
narrowing a grid over the ranks, so no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.storage import keep

WORD = r"[^\x20\x09-\x0D]+"
#: Cells of the rank grid per level, and levels: 2048**3 cells tell billions of documents apart.
GRID, LEVELS = 2048, 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Per source: ``source_size``, ``weight``, ``target``, whole ``copies``, words ``missing``.

    Sources take the weights in turn, ordered by code point with null last.  With ``level`` the
    words per unit of weight, a source gets ``min(its cap, level * weight)``.  Capping sources in
    the order in which they fill up raises the level until the next one no longer fills up, and
    lowers it after, so the level is the highest that occurs.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, every = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    total = lambda c: F.sum(c).over(every)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(named))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * most_copies)
        .withColumn("level", (total("source_size") - past("cap")) / (total("weight") - past("weight")))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(every) * F.col("weight")))
        .withColumn("share", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("copies", F.floor("share"))
        .withColumn("missing", F.col("target") - F.col("copies") * F.col("source_size"))
        .select("source", "source_no", "source_size", "target", "copies", "missing")
    )


def pareto_rank(doc_id: Column, size: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1) in the same order.

    Within a source, inclusion odds are proportional to ``log2(2 + size)``.
    """
    chance = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rank = chance / (1 - chance) / F.log2(size + 2)
    return rank / (1 + rank)


def _cell(level: int) -> Column:
    return F.floor(F.col("rank") * float(GRID**level)).cast("long")


def _cuts(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source that misses words: the grid cell in which its ranking is cut, and whether it is taken."""
    cuts = sources.where("missing > 0").select(
        "source_no", "missing", F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("words_before")
    )
    running = Window.partitionBy("source_no").orderBy("cell")
    for level in range(1, LEVELS + 1):
        cells = (
            ranked.join(cuts, "source_no")
            .where(_cell(level - 1) == F.col("cut"))
            .groupBy("source_no", _cell(level).alias("cell"))
            .agg(F.sum("size").alias("words"), F.max("missing").alias("missing"), F.max("words_before").alias("start"))
            .withColumn("upto", F.col("start") + F.sum("words").over(running))
            .where("upto >= missing")
        )
        first = F.min(F.struct("cell", (F.col("upto") - F.col("words")).alias("before"), F.col("upto").alias("after")))
        cuts = keep(
            cells.groupBy("source_no")
            .agg(F.max("missing").alias("missing"), first.alias("first"))
            .select("source_no", "missing", F.col("first.cell").alias("cut"), F.col("first.before").alias("words_before"), F.col("first.after").alias("words_after")),
            "mixing-cuts",
        )
    nearer = F.col("words_after") - F.col("missing") < F.col("missing") - F.col("words_before")
    return cuts.select("source_no", "cut", nearer.alias("cut_taken"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float], most_copies: int, seed: int) -> DataFrame:
    """Per source what decides its documents' copies; ``sizes`` has id, source and size."""
    sources = keep(source_targets(sizes, weights, most_copies), "mixing-sources")
    ranked = _with_source(sizes, sources).select("source_no", "size", pareto_rank(F.col("id"), F.col("size"), seed).alias("rank"))
    return keep(sources.join(_cuts(ranked, sources), "source_no", "left"), "mixing-plan")


def _with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The tables per source are read from files, so Spark broadcasts them only if they are small."""
    return rows.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def _with_copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    cell, extra = _cell(LEVELS), (F.col("cell") < F.col("cut")) | ((F.col("cell") == F.col("cut")) & F.col("cut_taken"))
    return (
        _with_source(rows, plan)
        .withColumn("rank", pareto_rank(F.col("id"), F.col("size"), seed))
        .withColumn("cell", cell)
        .withColumn("copies", F.col("copies") + F.coalesce(extra, F.lit(False)).cast("long"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: id, ``size`` in words, ``source_size``, ``target``, ``copies``.

    A null or empty text has no words and a source without words gets none.  Documents without
    a source form a source of their own.  The draw depends only on ``seed``, the ids and the
    sizes, so reruns agree; rows with the same id and text get the same number of copies.
    """
    sizes = keep(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mixing-sizes",
    )
    plan = mixing_plan(sizes, weights, most_copies, seed)
    return _with_copies(sizes, plan, seed).select(F.col("id").alias(id_col), "size", "source_size", "target", "copies")


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes it, with their columns."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.struct("*").alias("row")
    )
    plan = mixing_plan(keep(rows.drop("row"), "mixing-sizes"), weights, most_copies, seed)
    return _with_copies(rows, plan, seed).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
