-- team cost profile
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
)
SELECT team, round((min(cents)::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE AS min_cost, round((sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE))::DECIMAL(38,10), 2)::DOUBLE AS mean_cost,
       round((max(cents)::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE AS max_cost, round((sum(cents)::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE AS total_cost
FROM facts GROUP BY team
