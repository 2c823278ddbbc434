-- export views: the row count of each of the seven cost views written as CSV
WITH vw_daily_cost_summary AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    ),
    daily AS (
        SELECT date, team, resource_category, quarter,
               sum(cents) AS tc, avg(utilization) AS avg_utilization
        FROM facts
        GROUP BY ALL
    )
    SELECT date, team, resource_category, quarter,
           tc::DOUBLE / 100 AS total_cost,
           avg_utilization,
           (sum(tc) OVER (PARTITION BY team, resource_category
                          ORDER BY date ASC NULLS LAST, quarter ASC NULLS LAST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 100
               AS running_total_cost
    FROM daily
),
vw_monthly_cost_trend AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    ),
    monthly AS (
        SELECT date_trunc('month', date)::DATE AS month_start,
               strftime(date, '%Y-%m') AS year_month,
               quarter, team, resource_category,
               sum(cents)::DOUBLE / 100 AS total_cost,
               avg(utilization) AS avg_utilization
        FROM facts
        GROUP BY ALL
    ),
    lagged AS (
        SELECT *, lag(total_cost) OVER (PARTITION BY team, resource_category
                                        ORDER BY month_start ASC NULLS LAST, quarter ASC NULLS LAST)
                  AS prev_month_cost
        FROM monthly
    )
    SELECT month_start, year_month, quarter, team, resource_category, total_cost,
           avg_utilization, prev_month_cost,
           CASE WHEN prev_month_cost <> 0 THEN
               round(((total_cost - prev_month_cost) * 100 / prev_month_cost)::DECIMAL(38,10), 2)::DOUBLE
           END AS mom_pct_change
    FROM lagged
),
vw_team_cost_share AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    ),
    agg AS (
        SELECT team, resource_category, quarter, sum(cents) AS tc
        FROM facts
        GROUP BY ALL
    ),
    shares AS (
        SELECT *, sum(tc) OVER (PARTITION BY quarter) AS qc FROM agg
    )
    SELECT team, resource_category, quarter, tc::DOUBLE / 100 AS total_cost,
           CASE WHEN qc <> 0 THEN
               round(((tc * 100)::DOUBLE / qc::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE
           END AS pct_of_quarter_spend
    FROM shares
),
vw_cost_anomalies AS (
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
),
vw_utilization_efficiency AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    ),
    agg AS (
        SELECT team, resource_category, resource_name,
               sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE) AS avg_daily_cost,
               avg(utilization) AS avg_utilization,
               sum(cents)::DOUBLE / 100 AS total_cost
        FROM facts
        GROUP BY ALL
    )
    SELECT *,
           CASE WHEN avg_utilization < 40 AND avg_daily_cost > 300 THEN 'Overprovisioned'
                WHEN avg_utilization > 80 AND avg_daily_cost > 500 THEN 'Optimized-HighLoad'
                WHEN avg_utilization > 80 AND avg_daily_cost <= 500 THEN 'Efficient'
                ELSE 'Normal' END AS efficiency_label
    FROM agg
),
vw_weekend_vs_weekday AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    )
    SELECT team, resource_category, is_weekend,
           round((sum(cents)::DOUBLE / (count(cents) * 100.0::DOUBLE))::DECIMAL(38,10), 2)::DOUBLE AS avg_cost,
           round((sum(cents)::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE AS total_cost,
           count(*)::BIGINT AS record_count
    FROM facts
    GROUP BY ALL
),
vw_top_expensive_days AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    )
    SELECT date, sum(cents)::DOUBLE / 100 AS total_daily_spend, count(*)::BIGINT AS resource_count
    FROM facts
    GROUP BY date
    ORDER BY total_daily_spend DESC NULLS LAST, date ASC NULLS LAST
    LIMIT 10
)
SELECT 'VW_DAILY_COST_SUMMARY' AS view_name, count(*) AS row_count FROM vw_daily_cost_summary
UNION ALL SELECT 'VW_MONTHLY_COST_TREND', count(*) FROM vw_monthly_cost_trend
UNION ALL SELECT 'VW_TEAM_COST_SHARE', count(*) FROM vw_team_cost_share
UNION ALL SELECT 'VW_COST_ANOMALIES', count(*) FROM vw_cost_anomalies
UNION ALL SELECT 'VW_UTILIZATION_EFFICIENCY', count(*) FROM vw_utilization_efficiency
UNION ALL SELECT 'VW_WEEKEND_VS_WEEKDAY', count(*) FROM vw_weekend_vs_weekday
UNION ALL SELECT 'VW_TOP_EXPENSIVE_DAYS', count(*) FROM vw_top_expensive_days
