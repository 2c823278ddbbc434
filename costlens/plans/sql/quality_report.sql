-- quality report: violations of each rule the cost table and its views must keep
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost)
    FROM cost_usage
),
shares AS (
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
anomalies AS (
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
efficiency AS (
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
weekend AS (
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
table_rules AS (
    SELECT count_if(date IS NULL) AS date_null,
           count_if(team IS NULL) AS team_null,
           count_if(resource_category IS NULL) AS resource_category_null,
           count_if(resource_name IS NULL) AS resource_name_null,
           count_if(cost IS NULL) AS cost_null,
           count_if(cost <= 0) AS cost_not_positive,
           count_if(utilization < 0 OR utilization > 100) AS utilization_out_of_range,
           count_if(month IS NULL OR month NOT BETWEEN 1 AND 12) AS month_out_of_range,
           count_if(quarter IS NULL OR quarter NOT IN ('Q1', 'Q2', 'Q3', 'Q4')) AS quarter_invalid
    FROM facts
)
UNPIVOT table_rules ON COLUMNS(*) INTO NAME rule VALUE violations
UNION ALL SELECT 'share_out_of_range', count_if(pct_of_quarter_spend < 0 OR pct_of_quarter_spend > 100) FROM shares
UNION ALL SELECT 'severity_invalid', count_if(severity NOT IN ('WARNING', 'CRITICAL')) FROM anomalies
UNION ALL SELECT 'label_invalid', count_if(efficiency_label NOT IN ('Overprovisioned', 'Optimized-HighLoad', 'Efficient', 'Normal')) FROM efficiency
UNION ALL SELECT 'weekend_flag_invalid', count_if(is_weekend IS NULL) FROM weekend
