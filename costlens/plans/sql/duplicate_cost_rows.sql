-- duplicate cost rows
SELECT record_id, count(*)::BIGINT AS copies, count(DISTINCT ingested_at)::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM cost_usage GROUP BY record_id HAVING count(*) > 1
