-- Efficiency label of each resource from its mean cost per row and mean utilization.
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
agg AS (
    SELECT team, resource_category, resource_name,
           sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS avg_daily_cost,
           avg(utilization) AS avg_utilization,
           sum(cents)::DOUBLE / 100 AS total_cost
    FROM facts
    GROUP BY ALL
)
SELECT *,
       CASE WHEN avg_utilization < 40 AND avg_daily_cost > 300 THEN 'Overprovisioned'
            WHEN avg_utilization > 80 AND avg_daily_cost > 500 THEN 'Optimized-HighLoad'
            WHEN avg_utilization > 80 AND avg_daily_cost <= 500 THEN 'Efficient'
            ELSE 'Normal' END AS efficiency_label
FROM agg
