-- load summary
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
stats_anoms AS (
    SELECT team, resource_category, sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS m, stddev_samp(cost) AS s
    FROM facts WHERE cents IS NOT NULL AND team IS NOT NULL AND resource_category IS NOT NULL GROUP BY ALL
),
anoms AS (
    SELECT f.*, round((m)::DECIMAL(38,10), 2)::DOUBLE AS baseline_mean, round((m + 2 * s)::DECIMAL(38,10), 2)::DOUBLE AS anomaly_threshold,
           round(((f.cost - m) / s)::DECIMAL(38,10), 2)::DOUBLE AS z_score,
           CASE WHEN f.cost > m + 3 * s THEN 'CRITICAL' ELSE 'WARNING' END AS severity
    FROM facts f JOIN stats_anoms USING (team, resource_category)
    WHERE s > 0 AND f.cost > m + 2 * s
),
agg_eff AS (
    SELECT team, resource_category, resource_name,
           sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS avg_daily_cost, avg(utilization) AS avg_utilization, sum(cents)::DOUBLE / 100 AS total_cost
    FROM facts GROUP BY ALL
),
eff AS (
    SELECT *, CASE WHEN avg_utilization < 40 AND avg_daily_cost > 300 THEN 'Overprovisioned'
                   WHEN avg_utilization > 80 AND avg_daily_cost > 500 THEN 'Optimized-HighLoad'
                   WHEN avg_utilization > 80 AND avg_daily_cost <= 500 THEN 'Efficient'
                   ELSE 'Normal' END AS efficiency_label
    FROM agg_eff
)
SELECT 'Raw records' AS metric, (SELECT count(*) FROM facts)::BIGINT AS value
UNION ALL SELECT 'Anomalies (WARN+)', (SELECT count(*) FROM anoms)::BIGINT
UNION ALL SELECT 'Anomalies CRITICAL', (SELECT count(*) FROM anoms WHERE severity = 'CRITICAL')::BIGINT
UNION ALL SELECT 'Overprovisioned', (SELECT count(*) FROM eff WHERE efficiency_label = 'Overprovisioned')::BIGINT
