-- Monthly spend per team and category with the previous present month and the change.
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
monthly AS (
    SELECT date_trunc('month', date)::DATE AS month_start,
           strftime(date, '%Y-%m') AS year_month,
           quarter, team, resource_category,
           sum(cents)::DOUBLE / 100 AS total_cost,
           avg(utilization) AS avg_utilization
    FROM facts
    GROUP BY ALL
),
lagged AS (
    SELECT *, lag(total_cost) OVER (PARTITION BY team, resource_category
                                    ORDER BY month_start ASC NULLS LAST, quarter ASC NULLS LAST)
              AS prev_month_cost
    FROM monthly
)
SELECT month_start, year_month, quarter, team, resource_category, total_cost,
       avg_utilization, prev_month_cost,
       CASE WHEN prev_month_cost <> 0 THEN
           round(((total_cost - prev_month_cost) * 100 / prev_month_cost)::DECIMAL(38,10), 2)::DOUBLE
       END AS mom_pct_change
FROM lagged
