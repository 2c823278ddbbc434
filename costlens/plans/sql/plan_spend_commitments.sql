-- Tries every day's usage, and 0, as the commitment and keeps the cheapest.
WITH current AS (
    SELECT * FROM cost_usage QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1
), spent AS (
    SELECT billing_account, resource_category, date, greatest(sum(coalesce(round(cost::DECIMAL(28,10), 2), 0)), 0) AS u
    FROM current WHERE year(date) = 2024 GROUP BY ALL
), groups AS (SELECT DISTINCT billing_account, resource_category FROM spent),
days AS (
    SELECT g.*, coalesce(s.u, 0) AS u
    FROM groups g CROSS JOIN range(366) r(i) LEFT JOIN spent s
      ON s.billing_account = g.billing_account AND s.resource_category IS NOT DISTINCT FROM g.resource_category
     AND s.date = DATE '2024-01-01' + i::INT
), tried AS (
    SELECT c.billing_account, c.resource_category, c.u AS c,
        sum(0.7 * c.u + greatest(d.u - c.u, 0)) AS total, sum(d.u) AS list
    FROM (SELECT DISTINCT * FROM days UNION SELECT *, 0 FROM groups) c JOIN days d
      ON d.billing_account = c.billing_account AND d.resource_category IS NOT DISTINCT FROM c.resource_category
    GROUP BY ALL
)
SELECT billing_account, resource_category, c::DOUBLE AS daily_commitment, round(list, 2)::DOUBLE AS list_cost,
    round(total, 2)::DOUBLE AS committed_cost, round(list - total, 2)::DOUBLE AS savings
FROM tried QUALIFY row_number() OVER (PARTITION BY billing_account, resource_category ORDER BY total, c) = 1
