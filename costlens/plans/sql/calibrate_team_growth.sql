-- calibrate team growth
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
d AS (SELECT team, date, sum(cents) AS c FROM facts WHERE team IS NOT NULL AND date IS NOT NULL AND cents IS NOT NULL GROUP BY ALL HAVING sum(cents) > 0),
p AS (SELECT team, (date - DATE '2023-01-01') / 365.0 AS x, ln(c::DOUBLE / 100) AS y FROM d)
SELECT team, count(*)::BIGINT AS days_used,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN exp(regr_slope(y, x)) - 1 END AS annual_growth
FROM p GROUP BY team
