-- planning tables check
WITH ev AS (
    SELECT spike_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day,
           team, resource_category, multiplier
    FROM planned_spikes WHERE end_date >= start_date
)
SELECT 'budget_without_growth' AS rule, (SELECT count(*) FROM team_budgets b WHERE NOT EXISTS (SELECT 1 FROM team_growth g WHERE g.team = b.team))::BIGINT AS violations
UNION ALL SELECT 'duplicate_budget', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM team_budgets GROUP BY team, resource_category))::BIGINT
UNION ALL SELECT 'month_without_factor', (SELECT count(*) FROM range(1, 13) t(m) WHERE m NOT IN (SELECT month FROM seasonal_factors WHERE month IS NOT NULL))::BIGINT
UNION ALL SELECT 'weekday_without_factor', (SELECT count(*) FROM range(0, 7) t(d) WHERE d NOT IN (SELECT weekday FROM weekday_factors WHERE weekday IS NOT NULL))::BIGINT
UNION ALL SELECT 'spike_reversed', (SELECT count(*) FROM planned_spikes WHERE end_date < start_date)::BIGINT
UNION ALL SELECT 'spike_below_one', (SELECT count(*) FROM planned_spikes WHERE multiplier < 1)::BIGINT
UNION ALL SELECT 'spike_overlap', (SELECT count(*) FROM planned_spikes a JOIN planned_spikes b ON a.spike_id < b.spike_id
     AND a.start_date <= a.end_date AND b.start_date <= b.end_date
     AND a.start_date <= b.end_date AND b.start_date <= a.end_date
     AND (a.team IS NULL OR b.team IS NULL OR a.team = b.team)
     AND (a.resource_category IS NULL OR b.resource_category IS NULL OR a.resource_category = b.resource_category))::BIGINT
UNION ALL SELECT 'series_without_budget', (SELECT count(*) FROM (SELECT DISTINCT team, resource_category FROM cost_usage WHERE team IS NOT NULL AND resource_category IS NOT NULL) s
     WHERE NOT EXISTS (SELECT 1 FROM team_budgets b WHERE b.team = s.team AND b.resource_category = s.resource_category))::BIGINT
