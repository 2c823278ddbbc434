-- restatement impact: per usage month, total spend of the records' first arrivals against their latest arrivals
WITH r AS (
    SELECT record_id, date, ingested_at,
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY record_id ORDER BY ingested_at ASC NULLS FIRST, cents ASC NULLS FIRST, date ASC NULLS FIRST) AS f,
           row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC NULLS LAST, cents DESC NULLS LAST, date DESC NULLS LAST) AS l
    FROM r
),
per AS (
    SELECT record_id,
           max(CASE WHEN f = 1 THEN cents END) AS first_cents,
           max(CASE WHEN l = 1 THEN cents END) AS latest_cents,
           max(CASE WHEN l = 1 THEN date END) AS date,
           min(ingested_at) AS first_at, max(ingested_at) AS last_at
    FROM ranked GROUP BY record_id
)
SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS records, count_if(last_at > first_at) AS restated_records,
       sum(first_cents)::DOUBLE / 100 AS first_total, sum(latest_cents)::DOUBLE / 100 AS latest_total,
       (sum(latest_cents) - sum(first_cents))::DOUBLE / 100 AS change,
       CASE WHEN sum(first_cents) <> 0
            THEN round((((sum(latest_cents) - sum(first_cents)) * 100)::DOUBLE / sum(first_cents)::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE END AS change_pct
FROM per GROUP BY 1
