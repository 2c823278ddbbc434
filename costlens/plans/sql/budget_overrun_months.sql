-- budget overrun months: runs of consecutive months with a series' spend over plan by more than 10%
WITH monthly AS (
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
    em AS (SELECT team, resource_category, strftime(date, '%Y-%m') AS year_month, sum(round(expected_cost * 100)::BIGINT) AS ec FROM expected GROUP BY ALL),
    am AS (SELECT team, resource_category, strftime(date, '%Y-%m') AS year_month, sum(cents) AS ac FROM facts GROUP BY ALL)
    SELECT e.team, e.resource_category, e.year_month, coalesce(a.ac, 0)::DOUBLE / 100 AS actual_cost, e.ec::DOUBLE / 100 AS expected_cost,
           (coalesce(a.ac, 0) - e.ec)::DOUBLE / 100 AS variance,
           CASE WHEN e.ec <> 0 THEN round((((coalesce(a.ac, 0) - e.ec) * 100)::DOUBLE / e.ec::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE END AS variance_pct
    FROM em e LEFT JOIN am a ON a.team = e.team AND a.resource_category = e.resource_category AND a.year_month = e.year_month
),
cents AS (
    SELECT team, resource_category, year_month,
           round(actual_cost * 100)::BIGINT AS ac, round(expected_cost * 100)::BIGINT AS ec
    FROM monthly
),
over AS (
    SELECT *,
           CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER)
               - row_number() OVER (PARTITION BY team, resource_category ORDER BY year_month) AS run,
           CASE WHEN ec <> 0 THEN round((((ac - ec) * 100)::DOUBLE / ec::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE END AS pct
    FROM cents WHERE ac * 100 > ec * 110
)
SELECT team, resource_category, min(year_month) AS first_month, max(year_month) AS last_month, count(*) AS months,
       (sum(ac) - sum(ec))::DOUBLE / 100 AS overrun_cost, max(pct) AS max_overrun_pct
FROM over GROUP BY team, resource_category, run
