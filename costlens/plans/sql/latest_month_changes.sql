-- latest month changes
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
monthly_trend AS (
    SELECT date_trunc('month', date)::DATE AS month_start, strftime(date, '%Y-%m') AS year_month,
           quarter, team, resource_category, sum(cents)::DOUBLE / 100 AS total_cost, avg(utilization) AS avg_utilization
    FROM facts GROUP BY ALL
),
trend AS (
    SELECT *, CASE WHEN prev_month_cost <> 0 THEN round(((total_cost - prev_month_cost) * 100 / prev_month_cost)::DECIMAL(38,10), 2)::DOUBLE END AS mom_pct_change
    FROM (SELECT *, lag(total_cost) OVER (PARTITION BY team, resource_category ORDER BY month_start ASC NULLS LAST, quarter ASC NULLS LAST) AS prev_month_cost
          FROM monthly_trend)
)
SELECT DISTINCT resource_category, year_month, total_cost, mom_pct_change
FROM trend WHERE year_month = (SELECT max(year_month) FROM trend)
ORDER BY resource_category ASC NULLS LAST, total_cost ASC NULLS LAST, mom_pct_change ASC NULLS LAST
