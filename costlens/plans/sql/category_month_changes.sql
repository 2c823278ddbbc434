-- category month changes
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
mt AS (SELECT resource_category, strftime(date, '%Y-%m') AS year_month, sum(cents)::DOUBLE / 100 AS total_cost FROM facts WHERE date IS NOT NULL GROUP BY ALL),
ch AS (SELECT *, lag(total_cost) OVER (PARTITION BY resource_category ORDER BY year_month) AS prev FROM mt)
SELECT resource_category, year_month, total_cost,
       CASE WHEN prev <> 0 THEN round(((total_cost - prev) * 100 / prev)::DECIMAL(38,10), 2)::DOUBLE END AS mom_pct_change
FROM ch WHERE year_month = (SELECT max(year_month) FROM mt)
