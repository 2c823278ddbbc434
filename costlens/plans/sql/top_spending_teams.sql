-- top spending teams
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
)
SELECT team, sum(cents)::DOUBLE / 100 AS total FROM facts GROUP BY team
ORDER BY total DESC NULLS LAST, team ASC NULLS LAST LIMIT 3
