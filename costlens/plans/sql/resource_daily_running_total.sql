-- resource daily running total
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
d AS (SELECT team, resource_category, resource_name, date, sum(cents) AS tc, avg(utilization) AS avg_utilization FROM facts GROUP BY ALL)
SELECT team, resource_category, resource_name, date, tc::DOUBLE / 100 AS total_cost, avg_utilization,
       (sum(tc) OVER (PARTITION BY team, resource_category, resource_name ORDER BY date ASC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 100 AS running_total_cost
FROM d
