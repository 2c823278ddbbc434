-- spend digest: the four sections of the brief, each a heading and its lines in order or a fallback line
WITH mom AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    ),
    monthly_trend AS (
        SELECT date_trunc('month', date)::DATE AS month_start, strftime(date, '%Y-%m') AS year_month,
               quarter, team, resource_category, sum(cents)::DOUBLE / 100 AS total_cost, avg(utilization) AS avg_utilization
        FROM facts GROUP BY ALL
    ),
    trend AS (
        SELECT *, CASE WHEN prev_month_cost <> 0 THEN round(((total_cost - prev_month_cost) * 100 / prev_month_cost)::DECIMAL(38,10), 2)::DOUBLE END AS mom_pct_change
        FROM (SELECT *, lag(total_cost) OVER (PARTITION BY team, resource_category ORDER BY month_start ASC NULLS LAST, quarter ASC NULLS LAST) AS prev_month_cost
              FROM monthly_trend)
    )
    SELECT DISTINCT resource_category, year_month, total_cost, mom_pct_change
    FROM trend WHERE year_month = (SELECT max(year_month) FROM trend)
    ORDER BY resource_category ASC NULLS LAST, total_cost ASC NULLS LAST, mom_pct_change ASC NULLS LAST
),
teams AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    )
    SELECT team, sum(cents)::DOUBLE / 100 AS total FROM facts GROUP BY team
    ORDER BY total DESC NULLS LAST, team ASC NULLS LAST LIMIT 3
),
anomalies AS (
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
    )
    SELECT team, resource_category, resource_name, cost, severity, z_score FROM anoms
    WHERE severity = 'CRITICAL'
    ORDER BY cost DESC, team, resource_category, resource_name ASC NULLS LAST, z_score LIMIT 5
),
waste AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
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
    SELECT resource_name, team, avg_daily_cost, avg_utilization FROM eff
    WHERE efficiency_label = 'Overprovisioned'
    ORDER BY avg_daily_cost DESC, resource_name ASC NULLS LAST, team ASC NULLS LAST, avg_utilization LIMIT 3
),
lines AS (
    SELECT 'mom' AS section,
           row_number() OVER (ORDER BY resource_category ASC NULLS LAST, total_cost ASC NULLS LAST, mom_pct_change ASC NULLS LAST)::INTEGER AS position,
           '  - ' || coalesce(resource_category, 'None') || ' Cost '
               || coalesce(CASE WHEN mom_pct_change > 0 THEN '+' ELSE '' END || format('{:.1f}', mom_pct_change), 'None') || '%' AS line
    FROM mom WHERE mom_pct_change IS NOT NULL
    UNION ALL
    SELECT 'top_teams',
           row_number() OVER (ORDER BY total DESC NULLS LAST, team ASC NULLS LAST)::INTEGER,
           '  - ' || coalesce(team, 'None') || ': $' || coalesce(format('{:,.0f}', total), 'None')
    FROM teams
    UNION ALL
    SELECT 'critical_anomalies',
           row_number() OVER (ORDER BY cost DESC NULLS LAST, team ASC NULLS LAST, resource_category ASC NULLS LAST,
                              resource_name ASC NULLS LAST, z_score ASC NULLS LAST)::INTEGER,
           '  - ' || coalesce(team, 'None') || ' / ' || coalesce(resource_name, 'None') || ': $' || coalesce(format('{:,.0f}', cost), 'None')
               || ' (z-score: ' || coalesce(format('{:.1f}', z_score), 'None') || ', ' || coalesce(severity, 'None') || ')'
    FROM anomalies
    UNION ALL
    SELECT 'overprovisioned',
           row_number() OVER (ORDER BY avg_daily_cost DESC NULLS LAST, resource_name ASC NULLS LAST, team ASC NULLS LAST,
                              avg_utilization ASC NULLS LAST)::INTEGER,
           '  - ' || coalesce(resource_name, 'None') || ' (' || coalesce(team, 'None') || '): avg cost $'
               || coalesce(format('{:,.0f}', avg_daily_cost), 'None') || '/day, utilization '
               || coalesce(format('{:.0f}', avg_utilization), 'None') || '%'
    FROM waste
),
sections AS (
    SELECT string_agg(line, chr(10) ORDER BY position) FILTER (WHERE section = 'mom') AS mom,
           string_agg(line, chr(10) ORDER BY position) FILTER (WHERE section = 'top_teams') AS top_teams,
           string_agg(line, chr(10) ORDER BY position) FILTER (WHERE section = 'critical_anomalies') AS critical_anomalies,
           string_agg(line, chr(10) ORDER BY position) FILTER (WHERE section = 'overprovisioned') AS overprovisioned
    FROM lines
)
SELECT 'Month-over-Month Cost Changes:' || chr(10) || coalesce(mom, '  - No MoM data available')
       || chr(10) || chr(10) || 'Top Spending Teams:' || chr(10) || coalesce(top_teams, '')
       || chr(10) || chr(10) || 'Critical Cost Anomalies:' || chr(10) || coalesce(critical_anomalies, '  - No critical anomalies')
       || chr(10) || chr(10) || 'Overprovisioned Resources (high cost, low utilization):' || chr(10)
       || coalesce(overprovisioned, '  - No overprovisioned resources') AS digest
FROM sections
