-- resource cost anomalies
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
stats_anoms AS (
    SELECT team, resource_category, resource_name, sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS m, stddev_samp(cost) AS s
    FROM facts WHERE cents IS NOT NULL AND team IS NOT NULL AND resource_category IS NOT NULL AND resource_name IS NOT NULL GROUP BY ALL
),
anoms AS (
    SELECT f.*, round((m)::DECIMAL(38,10), 2)::DOUBLE AS baseline_mean, round((m + 2 * s)::DECIMAL(38,10), 2)::DOUBLE AS anomaly_threshold,
           round(((f.cost - m) / s)::DECIMAL(38,10), 2)::DOUBLE AS z_score,
           CASE WHEN f.cost > m + 3 * s THEN 'CRITICAL' ELSE 'WARNING' END AS severity
    FROM facts f JOIN stats_anoms USING (team, resource_category, resource_name)
    WHERE s > 0 AND f.cost > m + 2 * s
)
SELECT date, team, resource_category, resource_name, cost, baseline_mean, anomaly_threshold, z_score, severity
FROM anoms ORDER BY cost DESC
