-- account monthly chargeback
WITH facts AS (
    SELECT * REPLACE (CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT)::DOUBLE / 100 AS cost),
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
mt AS (SELECT billing_account, strftime(date, '%Y-%m') AS year_month, sum(cents)::DOUBLE / 100 AS total_cost, count(*)::BIGINT AS record_count FROM facts GROUP BY ALL),
ch AS (SELECT *, lag(total_cost) OVER (PARTITION BY billing_account ORDER BY year_month ASC NULLS LAST) AS prev_month_cost FROM mt)
SELECT billing_account, year_month, total_cost, record_count, prev_month_cost,
       CASE WHEN prev_month_cost <> 0 THEN round(((total_cost - prev_month_cost) * 100 / prev_month_cost)::DECIMAL(38,10), 2)::DOUBLE END AS mom_pct_change
FROM ch
