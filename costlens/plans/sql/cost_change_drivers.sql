WITH m AS (
    SELECT team, resource_category, resource_name, strftime(date, '%Y-%m') AS ym,
        sum(coalesce(round(cost::DECIMAL(28,10), 2), 0))::DOUBLE AS c, count(DISTINCT date) AS d
    FROM cost_usage WHERE date IS NOT NULL GROUP BY ALL
), months AS (
    SELECT team, resource_category, ym, lag(ym) OVER (PARTITION BY team, resource_category ORDER BY ym) AS prev
    FROM (SELECT DISTINCT team, resource_category, ym FROM m)
), now AS (
    SELECT s.team, s.resource_category, s.ym, m.resource_name, m.c, m.d FROM months s JOIN m
      ON s.team IS NOT DISTINCT FROM m.team AND s.resource_category IS NOT DISTINCT FROM m.resource_category AND s.ym = m.ym
    WHERE s.prev IS NOT NULL
), before AS (
    SELECT s.team, s.resource_category, s.ym, m.resource_name, m.c AS c0, m.d AS d0 FROM months s JOIN m
      ON s.team IS NOT DISTINCT FROM m.team AND s.resource_category IS NOT DISTINCT FROM m.resource_category AND s.prev = m.ym
), pairs AS (
    SELECT coalesce(a.team, b.team) AS team, coalesce(a.resource_category, b.resource_category) AS resource_category,
        coalesce(a.ym, b.ym) AS ym, c, d, c0, d0
    FROM now a FULL JOIN before b ON a.team IS NOT DISTINCT FROM b.team AND a.ym = b.ym
     AND a.resource_category IS NOT DISTINCT FROM b.resource_category AND a.resource_name IS NOT DISTINCT FROM b.resource_name
)
SELECT team, resource_category, ym AS year_month, round(coalesce(sum(c), 0), 6) AS total_cost,
    round(coalesce(sum(c0), 0), 6) AS prev_month_cost,
    round(coalesce(sum(c) FILTER (c0 IS NULL), 0), 6) AS started_cost,
    round(coalesce(-sum(c0) FILTER (c IS NULL), 0), 6) AS stopped_cost,
    round(coalesce(sum((d - d0) * c0 / d0), 0), 6) AS billed_days_cost,
    round(coalesce(sum(c - d * c0 / d0), 0), 6) AS daily_rate_cost
FROM pairs GROUP BY team, resource_category, ym
