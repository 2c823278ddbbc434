-- reconcile view totals: each view's total against the cost table, and each series' running total at its end
WITH facts AS (
    SELECT CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
daily AS (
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
monthly AS (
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
grand AS (
    SELECT sum(cents) / 100.0 AS total, count(*)::DOUBLE AS n FROM facts
),
last_rows AS (
    SELECT team, resource_category, round(running_total_cost * 100)::BIGINT AS last_running,
           row_number() OVER (PARTITION BY team, resource_category
                              ORDER BY date IS NULL DESC, date DESC, quarter IS NULL DESC, quarter DESC) AS k
    FROM daily
),
ends AS (
    SELECT l.last_running, s.summed
    FROM last_rows l
    JOIN (SELECT team, resource_category, sum(round(total_cost * 100)::BIGINT) AS summed
          FROM daily GROUP BY ALL) s
      ON l.team IS NOT DISTINCT FROM s.team AND l.resource_category IS NOT DISTINCT FROM s.resource_category
    WHERE l.k = 1
),
checks AS (
    SELECT 'daily_total' AS check_name, (SELECT sum(round(total_cost * 100)::BIGINT) / 100.0 FROM daily) AS left_value, (SELECT total FROM grand) AS right_value
    UNION ALL SELECT 'monthly_total', (SELECT sum(round(total_cost * 100)::BIGINT) / 100.0 FROM monthly), (SELECT total FROM grand)
    UNION ALL SELECT 'share_total', (SELECT sum(round(total_cost * 100)::BIGINT) / 100.0 FROM shares), (SELECT total FROM grand)
    UNION ALL SELECT 'efficiency_total', (SELECT sum(round(total_cost * 100)::BIGINT) / 100.0 FROM efficiency), (SELECT total FROM grand)
    UNION ALL SELECT 'weekend_count', (SELECT sum(record_count)::DOUBLE FROM weekend), (SELECT n FROM grand)
    UNION ALL SELECT 'running_total_end', (SELECT count_if(last_running IS DISTINCT FROM summed)::DOUBLE FROM ends), 0.0
)
SELECT check_name, left_value::DOUBLE AS left_value, right_value::DOUBLE AS right_value,
       coalesce(abs(left_value - right_value) <= 1e-6 * greatest(1.0, abs(right_value)),
                left_value IS NULL AND right_value IS NULL) AS matches
FROM checks
