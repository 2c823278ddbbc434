-- calibrate seasonal factors
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
), f AS (SELECT *, month(date)::INTEGER AS m FROM facts WHERE date IS NOT NULL AND cents IS NOT NULL),
w AS (SELECT m AS month, sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS mean_cost FROM f GROUP BY m),
o AS (SELECT sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS om FROM f)
SELECT month, mean_cost, CASE WHEN (SELECT om FROM o) <> 0 THEN round((mean_cost / (SELECT om FROM o))::DECIMAL(38,12), 4)::DOUBLE END AS factor FROM w
