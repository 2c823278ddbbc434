"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import keep


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it is connected to, for every id in ``links``.

    ``links`` has two columns, ``a`` and ``b``.  In each round every node joins its smallest
    neighbour, and links inside a merged node vanish; the smallest node of a component never
    moves.  At least half of the linked nodes merge per round, so the table soon is empty.
    """
    links = keep(links.select("a", "b").where("a <> b").distinct(), "links")
    found = None
    while found is None or not links.isEmpty():
        least = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        joined = least.select(F.col("a").alias("id"), F.least("a", "b").alias("to"))
        joined = keep(joined, "merged")
        far = joined.select(F.col("id").alias("to"), F.col("to").alias("further"))
        joined = keep(joined.join(far, "to").select("id", F.col("further").alias("to")), "merged")
        if found is None:
            found = joined.withColumnRenamed("to", "component_id")
        else:
            moved = joined.select(F.col("id").alias("component_id"), "to")
            found = found.join(moved, "component_id", "left").select("id", F.coalesce("to", "component_id").alias("component_id"))
            found = keep(found, "components")
        end = lambda c, to: joined.select(F.col("id").alias(c), F.col("to").alias(to))
        links = links.join(end("a", "x"), "a").join(end("b", "y"), "b").where("x <> y")
        links = keep(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return found
