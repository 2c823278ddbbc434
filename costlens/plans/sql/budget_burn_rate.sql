-- budget burn rate: month-to-date actual against planned spend per budgeted series and day
WITH daily AS (
    WITH facts AS (
        SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
               CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
        FROM cost_usage
    ), ev AS (
        SELECT spike_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day,
               team, resource_category, multiplier
        FROM planned_spikes WHERE end_date >= start_date
    ),
    grid AS (
        SELECT b.team, b.resource_category, b.monthly_base, i AS day_index, (DATE '2023-01-01' + i::INTEGER)::DATE AS date
        FROM team_budgets b, range(0, 731) t(i)
    ),
    rows AS (SELECT * FROM grid),
    withm AS (SELECT r.*, greatest(1.0, coalesce((
            SELECT max(e.multiplier) FROM ev e
            WHERE e.day = r.date AND (e.team IS NULL OR e.team = r.team)
              AND (e.resource_category IS NULL OR e.resource_category = r.resource_category)), 1.0)) AS event_multiplier
        FROM rows r),
    expected AS (
        SELECT w.date, w.team, w.resource_category,
               round((w.monthly_base / 30.0 * pow(1 + g.annual_growth, w.day_index / 365.0) * s.factor * d.factor * w.event_multiplier)::DECIMAL(38,10), 2)::DOUBLE AS expected_cost
        FROM withm w
        JOIN team_growth g ON g.team = w.team
        JOIN seasonal_factors s ON s.month = month(w.date)
        JOIN weekday_factors d ON d.weekday = isodow(w.date) - 1
    ),
    actual AS (SELECT date, team, resource_category, sum(cents) AS ac FROM facts GROUP BY ALL)
    SELECT e.date, e.team, e.resource_category, coalesce(a.ac, 0)::DOUBLE / 100 AS actual_cost, e.expected_cost,
           CASE WHEN e.expected_cost <> 0 THEN round((((coalesce(a.ac, 0) - round(e.expected_cost * 100)::BIGINT) * 100)::DOUBLE / round(e.expected_cost * 100)::BIGINT::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE END AS deviation_pct
    FROM expected e LEFT JOIN actual a ON a.date = e.date AND a.team = e.team AND a.resource_category = e.resource_category
),
cents AS (
    SELECT date, team, resource_category, strftime(date, '%Y-%m') AS year_month,
           round(actual_cost * 100)::BIGINT AS ac, round(expected_cost * 100)::BIGINT AS ec
    FROM daily
),
sums AS (
    SELECT *,
           sum(ac) OVER (PARTITION BY team, resource_category, year_month ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_a,
           sum(ec) OVER (PARTITION BY team, resource_category, year_month ORDER BY date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd_e,
           sum(ec) OVER (PARTITION BY team, resource_category, year_month) AS month_e
    FROM cents
)
SELECT date, team, resource_category, year_month,
       mtd_a::DOUBLE / 100 AS mtd_actual,
       mtd_e::DOUBLE / 100 AS mtd_expected,
       month_e::DOUBLE / 100 AS month_expected,
       CASE WHEN mtd_e <> 0 THEN round(((mtd_a * 100)::DOUBLE / mtd_e::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE END AS burn_pct,
       CASE WHEN mtd_e <> 0 THEN round(((mtd_a * month_e)::DOUBLE / mtd_e::DOUBLE / 100)::DECIMAL(38,10), 2)::DOUBLE END AS projected_month_cost
FROM sums
