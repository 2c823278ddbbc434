-- Cost rows above mean + 2 sample deviations of their team and category.
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
stats AS (
    SELECT team, resource_category,
           sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS m,
           stddev_samp(cost) AS s
    FROM facts
    WHERE cents IS NOT NULL AND team IS NOT NULL AND resource_category IS NOT NULL
    GROUP BY ALL
)
SELECT f.date, f.team, f.resource_category, f.resource_name, f.cost,
       round(m::DECIMAL(38,10), 2)::DOUBLE AS baseline_mean,
       round((m + 2 * s)::DECIMAL(38,10), 2)::DOUBLE AS anomaly_threshold,
       round(((f.cost - m) / s)::DECIMAL(38,10), 2)::DOUBLE AS z_score,
       CASE WHEN f.cost > m + 3 * s THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM facts f
JOIN stats USING (team, resource_category)
WHERE s > 0 AND f.cost > m + 2 * s
ORDER BY f.cost DESC
