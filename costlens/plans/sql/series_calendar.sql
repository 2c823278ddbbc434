-- series calendar
WITH s AS (SELECT DISTINCT team, resource_category FROM cost_usage WHERE team IS NOT NULL AND resource_category IS NOT NULL)
SELECT (DATE '2024-01-01' + i::INTEGER)::DATE AS date, i::INTEGER AS day_index, team, resource_category
FROM s, range(0, 365) t(i)
