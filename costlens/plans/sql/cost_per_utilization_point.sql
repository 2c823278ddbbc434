-- cost per utilization point: monthly spend of each resource per percent point of its mean valid utilization
WITH facts AS (
    SELECT team, resource_category, resource_name, date,
           CASE WHEN utilization BETWEEN 0 AND 100 THEN utilization END AS util,
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
    WHERE date IS NOT NULL
),
agg AS (
    SELECT team, resource_category, resource_name, strftime(date, '%Y-%m') AS year_month,
           sum(cents) AS cents, avg(util) AS avg_utilization, count(*) AS record_count
    FROM facts GROUP BY ALL
)
SELECT team, resource_category, resource_name, year_month, cents::DOUBLE / 100 AS total_cost, avg_utilization, record_count,
       CASE WHEN avg_utilization > 0 THEN round(((cents::DOUBLE / 100) / avg_utilization)::DECIMAL(38,10), 2)::DOUBLE END AS cost_per_point
FROM agg
