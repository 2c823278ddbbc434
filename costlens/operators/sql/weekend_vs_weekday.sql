-- Mean and total cost and row count per team and category, by the stored weekend flag.
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
)
SELECT team, resource_category, is_weekend,
       round((sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE))::DECIMAL(38,10), 2)::DOUBLE AS avg_cost,
       round((sum(cents)::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE AS total_cost,
       count(*)::BIGINT AS record_count
FROM facts
GROUP BY ALL
