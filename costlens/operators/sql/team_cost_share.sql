-- Each team and category's percent of its quarter's spend (quarter without year).
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
agg AS (
    SELECT team, resource_category, quarter, sum(cents) AS tc
    FROM facts
    GROUP BY ALL
),
shares AS (
    SELECT *, sum(tc) OVER (PARTITION BY quarter) AS qc FROM agg
)
SELECT team, resource_category, quarter, tc::DOUBLE / 100 AS total_cost,
       CASE WHEN qc <> 0 THEN
           round(((tc * 100)::DOUBLE / qc::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE
       END AS pct_of_quarter_spend
FROM shares
