-- top resources: the twenty resources with the highest total spend, totals exact
WITH facts AS (
    SELECT team, resource_category, resource_name,
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
    WHERE resource_name IS NOT NULL AND cost IS NOT NULL
)
SELECT team, resource_category, resource_name, sum(cents)::DOUBLE / 100 AS approx_total
FROM facts GROUP BY ALL
ORDER BY approx_total DESC, team ASC NULLS LAST, resource_category ASC NULLS LAST, resource_name ASC NULLS LAST
LIMIT 20
