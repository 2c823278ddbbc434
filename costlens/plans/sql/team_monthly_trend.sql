-- team monthly trend
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
mt AS (SELECT team, date_trunc('month', date)::DATE AS month_start, sum(cents)::DOUBLE / 100 AS total_cost, avg(utilization) AS avg_utilization FROM facts GROUP BY ALL),
ch AS (SELECT *, lag(total_cost) OVER (PARTITION BY team ORDER BY month_start ASC NULLS LAST) AS prev_month_cost FROM mt)
SELECT team, month_start, strftime(month_start, '%Y-%m') AS year_month, total_cost, avg_utilization, prev_month_cost,
       CASE WHEN prev_month_cost <> 0 THEN round(((total_cost - prev_month_cost) * 100 / prev_month_cost)::DECIMAL(38,10), 2)::DOUBLE END AS mom_pct_change
FROM ch
