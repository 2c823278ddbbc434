-- top spending teams by account
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
t AS (SELECT billing_account, team, sum(cents)::DOUBLE / 100 AS total FROM facts GROUP BY ALL)
SELECT * FROM (
  SELECT billing_account, row_number() OVER (PARTITION BY billing_account ORDER BY total DESC NULLS LAST, team ASC NULLS LAST)::INTEGER AS team_rank, team, total
  FROM t) WHERE team_rank <= 3
