-- planned event impact
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
f AS (SELECT * FROM facts WHERE date IS NOT NULL),
m AS (
  SELECT p.spike_id, p.start_date, p.end_date, f.date, f.cents
  FROM planned_spikes p JOIN f ON (p.team IS NULL OR p.team = f.team) AND (p.resource_category IS NULL OR p.resource_category = f.resource_category)
)
SELECT p.spike_id,
       (CASE WHEN p.end_date >= p.start_date THEN p.end_date - p.start_date + 1 ELSE 0 END)::INTEGER AS covered_days,
       count(m.spike_id) FILTER (WHERE m.date BETWEEN p.start_date AND p.end_date)::BIGINT AS matched_rows,
       coalesce(sum(m.cents) FILTER (WHERE m.date BETWEEN p.start_date AND p.end_date), 0)::DOUBLE / 100 AS matched_cost,
       sum(m.cents) FILTER (WHERE m.date BETWEEN p.start_date AND p.end_date)::DOUBLE
         / (count(m.cents) FILTER (WHERE m.date BETWEEN p.start_date AND p.end_date) * 100.0::DOUBLE) AS mean_cost_during,
       sum(m.cents) FILTER (WHERE NOT (m.date BETWEEN p.start_date AND p.end_date))::DOUBLE
         / (count(m.cents) FILTER (WHERE NOT (m.date BETWEEN p.start_date AND p.end_date)) * 100.0::DOUBLE) AS mean_cost_outside
FROM planned_spikes p LEFT JOIN m ON m.spike_id = p.spike_id
GROUP BY p.spike_id, p.start_date, p.end_date
