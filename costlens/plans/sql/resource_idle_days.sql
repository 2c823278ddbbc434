-- resource idle days: billed days of a resource below 5% mean utilization, per usage month
WITH facts AS (
    SELECT team, resource_category, resource_name, date, utilization,
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
    WHERE date IS NOT NULL
),
daily AS (
    SELECT team, resource_category, resource_name, date, avg(utilization) AS util, sum(cents) AS cents
    FROM facts GROUP BY ALL
)
SELECT team, resource_category, resource_name, strftime(date, '%Y-%m') AS year_month,
       count(*) AS idle_days, coalesce(sum(cents), 0)::DOUBLE / 100 AS idle_cost
FROM daily WHERE util < 5
GROUP BY team, resource_category, resource_name, year_month
