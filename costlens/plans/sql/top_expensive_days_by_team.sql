-- top expensive days by team
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
d AS (SELECT team, date, sum(cents)::DOUBLE / 100 AS total_daily_spend, count(*)::BIGINT AS resource_count FROM facts GROUP BY ALL)
SELECT * FROM (
  SELECT team, row_number() OVER (PARTITION BY team ORDER BY total_daily_spend DESC NULLS LAST, date ASC NULLS LAST)::INTEGER AS day_rank,
         date, total_daily_spend, resource_count FROM d) WHERE day_rank <= 10
