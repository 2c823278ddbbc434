WITH versions AS (
    SELECT DISTINCT ON (record_id, ingested_at) *, coalesce(round(cost::DECIMAL(28,10), 2), 0)::DOUBLE AS amount FROM cost_usage
), ordered AS (
    SELECT *, lead(ingested_at) OVER (PARTITION BY record_id ORDER BY ingested_at) AS replaced_at FROM versions
), entries AS (
    SELECT record_id, ingested_at AS posted_at, 'charge' AS entry, date, billing_account, team, resource_category, resource_name, amount FROM ordered
    UNION ALL
    SELECT record_id, replaced_at, 'reversal', date, billing_account, team, resource_category, resource_name, -amount FROM ordered
    WHERE replaced_at IS NOT NULL
), open AS (
    SELECT *, CASE WHEN day(posted_at) <= 5 THEN date_trunc('month', posted_at) - INTERVAL 1 MONTH ELSE date_trunc('month', posted_at) END AS earliest
    FROM entries
)
SELECT record_id, posted_at, entry, strftime(greatest(date_trunc('month', date), earliest), '%Y-%m') AS booking_month,
    date, billing_account, team, resource_category, resource_name, amount
FROM open
