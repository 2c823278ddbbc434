-- monthly total spend
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
)
SELECT month, round((sum(cents)::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE AS total_cost FROM facts GROUP BY month
