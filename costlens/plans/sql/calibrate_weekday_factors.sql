-- calibrate weekday factors
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
), f AS (SELECT *, (isodow(date) - 1)::INTEGER AS weekday FROM facts WHERE date IS NOT NULL AND cents IS NOT NULL),
w AS (SELECT weekday, sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS mean_cost FROM f GROUP BY weekday),
mon AS (SELECT sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS mm FROM f WHERE weekday = 0)
SELECT weekday, mean_cost, CASE WHEN (SELECT mm FROM mon) <> 0 THEN round((mean_cost / (SELECT mm FROM mon))::DECIMAL(38,12), 4)::DOUBLE END AS factor FROM w
