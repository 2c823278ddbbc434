"""The spend digest: insight rows rendered as lines of text, then one brief.

Lines are built with Spark string functions; a brief is one grouped aggregate
that collects each section's ``(position, line)`` pairs, sorts them by
position and joins them.  With ``by`` there is one brief per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.text import fixed, signed_fixed, whole_dollars

# Section keys, headings and fallback lines, in the order of the brief.
SECTIONS = (
    ("mom", "Month-over-Month Cost Changes:", "  - No MoM data available"),
    ("top_teams", "Top Spending Teams:", ""),
    ("critical_anomalies", "Critical Cost Anomalies:", "  - No critical anomalies"),
    ("overprovisioned", "Overprovisioned Resources (high cost, low utilization):", "  - No overprovisioned resources"),
)

LINE_COLUMNS = ("section", "position", "line")


def _text(c: str) -> Column:
    """Text of a value; a NULL prints as ``None``."""
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def _num(formatted: Column) -> Column:
    return F.coalesce(formatted, F.lit("None"))


def _numbered(
    df: DataFrame, section: str, line: Column, order: list[Column], by: Sequence[str]
) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.select(
        *by,
        F.lit(section).alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        line.alias("line"),
    )


def digest_lines(
    mom: DataFrame,
    teams: DataFrame,
    anomalies: DataFrame,
    waste: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per line of the brief: ``(*by, section, position, line)``.

    Positions follow each insight's own order and count from 1 within a
    section; month-over-month rows with a NULL change are skipped.
    """

    def asc(c: str) -> Column:
        return F.col(c).asc_nulls_last()

    mom_rows = mom.where(F.col("mom_pct_change").isNotNull())
    parts = [
        _numbered(
            mom_rows,
            "mom",
            F.concat(
                F.lit("  - "), _text("resource_category"), F.lit(" Cost "),
                _num(signed_fixed(F.col("mom_pct_change"), 1)), F.lit("%"),
            ),
            [asc("resource_category"), asc("total_cost"), asc("mom_pct_change")],
            by,
        ),
        _numbered(
            teams,
            "top_teams",
            F.concat(F.lit("  - "), _text("team"), F.lit(": $"), _num(whole_dollars(F.col("total")))),
            [F.col("total").desc_nulls_last(), asc("team")],
            by,
        ),
        _numbered(
            anomalies,
            "critical_anomalies",
            F.concat(
                F.lit("  - "), _text("team"), F.lit(" / "), _text("resource_name"),
                F.lit(": $"), _num(whole_dollars(F.col("cost"))),
                F.lit(" (z-score: "), _num(fixed(F.col("z_score"), 1)), F.lit(", "),
                _text("severity"), F.lit(")"),
            ),
            [F.col("cost").desc_nulls_last(), asc("team"), asc("resource_category"), asc("resource_name"), asc("z_score")],
            by,
        ),
        _numbered(
            waste,
            "overprovisioned",
            F.concat(
                F.lit("  - "), _text("resource_name"), F.lit(" ("), _text("team"),
                F.lit("): avg cost $"), _num(whole_dollars(F.col("avg_daily_cost"))),
                F.lit("/day, utilization "), _num(fixed(F.col("avg_utilization"), 0)), F.lit("%"),
            ),
            [F.col("avg_daily_cost").desc_nulls_last(), asc("resource_name"), asc("team"), asc("avg_utilization")],
            by,
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spend_digest(lines: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Join digest lines into the brief: four sections, each a heading and its lines.

    Sections are separated by a blank line; an empty section shows its
    fallback line.  Without ``by`` there is always exactly one row, even for
    empty input.  With ``by``, ``groups`` (distinct group keys) makes groups
    without any line still get a brief.
    """
    aggs = []
    for key, _, _ in SECTIONS:
        picked = F.collect_list(
            F.when(F.col("section") == key, F.struct(F.col("position"), F.col("line")))
        )
        aggs.append(picked.alias(key))
    collected = lines.groupBy(*by).agg(*aggs)
    if by and groups is not None:
        collected = groups.select(*by).distinct().join(collected, list(by), "left")
    texts = []
    for key, heading, fallback in SECTIONS:
        items = F.col(key)
        body = F.array_join(F.transform(F.array_sort(items), lambda s: s["line"]), "\n")
        body = F.when(F.size(items) > 0, body).otherwise(F.lit(fallback))
        texts.append(F.concat(F.lit(heading + "\n"), body))
    return collected.select(*by, F.concat_ws("\n\n", *texts).alias("digest"))
