"""Who a cost belongs to: official team names, and owners recovered through shared resources.

Team names arrive with stray spaces and in other cases, or not at all.  A name is matched with the
official names first.  What stays open takes the owner that the other records of the same
resource agree on.  Few records are open, so only they are joined with the resources' owners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.plans.joins import attach

STORED, MATCHED, RESOURCE, NONE = "stored", "matched", "resource", "none"


def folded(name: Column) -> Column:
    """A name without its case and the white space around it, for comparison."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def with_official_team(costs: DataFrame, names: DataFrame) -> DataFrame:
    """Replace ``team`` by the one official name it stands for, else NULL; ``team_source`` tells how it was found.

    A stored team is the official name equal to it, or else the only one equal to it but for case
    and white space around it.  The few different stored texts are matched, not every record.
    """
    stored = costs.select("team").where(F.col("team").isNotNull()).distinct()
    official = names.select(F.col("team").alias("official")).distinct()
    alike = official.groupBy(folded(F.col("official")).alias("folded")).agg(F.min("official").alias("only"), F.count("*").alias("names"))
    alike = alike.where("names = 1").select("folded", "only")
    found = stored.join(official, F.col("team") == F.col("official"), "left").withColumn("folded", folded(F.col("team"))).join(alike, "folded", "left")
    source = F.when(F.col("official").isNotNull(), STORED).when(F.col("only").isNotNull(), MATCHED)
    found = found.select("team", F.coalesce("official", "only").alias("_official"), source.alias("team_source")).where("_official IS NOT NULL")
    return attach(costs, found, ["team"], "left").withColumn("team", F.col("_official")).drop("_official")


def _only(c: str) -> Column:
    """The one value of a group, NULL if there are several or none."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def with_recovered_owner(costs: DataFrame) -> DataFrame:
    """Fill a missing ``team`` or ``resource_category`` with the only one among the records of the same resource.

    ``costs`` is read three times, so give a stored table.
    """
    open_ = F.col("team").isNull() | F.col("resource_category").isNull()
    lacking = costs.where(open_)
    named = costs.where(F.col("resource_name").isNotNull())
    in_question = named.where(open_).select("resource_name").distinct()
    owners = attach(named, in_question, ["resource_name"], "left_semi").groupBy("resource_name").agg(
        _only("team").alias("_team"), _only("resource_category").alias("_category")
    )
    filled = attach(lacking, owners, ["resource_name"], "left")
    source = F.when(F.col("team").isNotNull(), F.col("team_source")).when(F.col("_team").isNotNull(), RESOURCE).otherwise(NONE)
    filled = filled.withColumns(
        {
            "team_source": source,
            "team": F.coalesce("team", "_team"),
            "resource_category": F.coalesce("resource_category", "_category"),
        }
    )
    return costs.where(~open_).unionByName(filled.select(*costs.columns))
