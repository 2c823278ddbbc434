-- event multiplier
WITH ev AS (
    SELECT spike_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day,
           team, resource_category, multiplier
    FROM planned_spikes WHERE end_date >= start_date
),
rows AS (SELECT record_id, date, team, resource_category FROM cost_usage)
SELECT r.*, greatest(1.0, coalesce((
        SELECT max(e.multiplier) FROM ev e
        WHERE e.day = r.date AND (e.team IS NULL OR e.team = r.team)
          AND (e.resource_category IS NULL OR e.resource_category = r.resource_category)), 1.0)) AS event_multiplier
    FROM rows r
