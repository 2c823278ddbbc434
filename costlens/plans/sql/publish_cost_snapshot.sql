-- publish cost snapshot
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
)
SELECT strftime(date, '%Y-%m') AS year_month, count(*)::BIGINT AS record_count, sum(cents)::DOUBLE / 100 AS total_cost
FROM facts GROUP BY ALL
