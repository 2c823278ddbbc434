WITH current AS (
    SELECT * FROM cost_usage
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1
), folded AS (
    SELECT lower(trim(team)) AS f, min(team) AS only_name
    FROM (SELECT DISTINCT team FROM team_growth) GROUP BY 1 HAVING count(*) = 1
), matched AS (
    SELECT c.*, coalesce(g.team, f.only_name) AS official,
        CASE WHEN g.team IS NOT NULL THEN 'stored' WHEN f.only_name IS NOT NULL THEN 'matched' END AS how
    FROM current c LEFT JOIN (SELECT DISTINCT team FROM team_growth) g ON c.team = g.team
    LEFT JOIN folded f ON lower(trim(c.team)) = f.f
), owners AS (
    SELECT resource_name,
        CASE WHEN count(DISTINCT official) = 1 THEN min(official) END AS owner,
        CASE WHEN count(DISTINCT resource_category) = 1 THEN min(resource_category) END AS category
    FROM matched WHERE resource_name IS NOT NULL GROUP BY 1
)
SELECT record_id, date, coalesce(official, owner) AS team,
    coalesce(how, CASE WHEN owner IS NOT NULL THEN 'resource' ELSE 'none' END) AS team_source,
    coalesce(resource_category, category) AS resource_category, resource_name,
    round(cost::DECIMAL(28,10), 2)::DOUBLE AS cost, utilization, is_weekend, month, quarter, billing_account, ingested_at
FROM matched LEFT JOIN owners USING (resource_name)
