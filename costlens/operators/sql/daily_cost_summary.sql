-- Daily spend, mean utilization and running total per team and category.
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
daily AS (
    SELECT date, team, resource_category, quarter,
           sum(cents) AS tc, avg(utilization) AS avg_utilization
    FROM facts
    GROUP BY ALL
)
SELECT date, team, resource_category, quarter,
       tc::DOUBLE / 100 AS total_cost,
       avg_utilization,
       (sum(tc) OVER (PARTITION BY team, resource_category
                      ORDER BY date ASC NULLS LAST, quarter ASC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 100
           AS running_total_cost
FROM daily
