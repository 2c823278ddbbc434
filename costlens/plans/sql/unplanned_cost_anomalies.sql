-- unplanned cost anomalies
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
), ev AS (
    SELECT spike_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day,
           team, resource_category, multiplier
    FROM planned_spikes WHERE end_date >= start_date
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
tagged AS (SELECT r.*, greatest(1.0, coalesce((
        SELECT max(e.multiplier) FROM ev e
        WHERE e.day = r.date AND (e.team IS NULL OR e.team = r.team)
          AND (e.resource_category IS NULL OR e.resource_category = r.resource_category)), 1.0)) AS event_multiplier
    FROM anoms r)
SELECT date, team, resource_category, resource_name, cost, baseline_mean, anomaly_threshold, z_score, severity
FROM tagged WHERE event_multiplier = 1.0 ORDER BY cost DESC
