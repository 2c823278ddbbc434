-- expected daily cost
WITH ev AS (
    SELECT spike_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day,
           team, resource_category, multiplier
    FROM planned_spikes WHERE end_date >= start_date
),
grid AS (
    SELECT b.team, b.resource_category, b.monthly_base, i AS day_index, (DATE '2024-01-01' + i::INTEGER)::DATE AS date
    FROM team_budgets b, range(0, 365) t(i)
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
)
SELECT * FROM expected
