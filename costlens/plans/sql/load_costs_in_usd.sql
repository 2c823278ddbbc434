WITH lines AS (
    SELECT DISTINCT ON (line_id) * FROM cost_export_lines
), typed AS (
    SELECT line_id,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_cast(date AS DATE) END AS date,
        CASE WHEN team NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') THEN team END AS team,
        CASE WHEN resource_category NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') THEN resource_category END AS resource_category,
        CASE WHEN resource_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') THEN resource_name END AS resource_name,
        currency,
        CASE WHEN regexp_full_match(trim(cost), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN round(try_cast(trim(cost) AS DECIMAL(28,10)), 2)::DOUBLE END AS cost
    FROM lines
), rated AS (
    SELECT t.*, r.rate_date,
        CASE WHEN t.currency = 'USD' THEN 1.0 ELSE r.usd_per_unit END::DOUBLE AS usd_per_unit
    FROM typed t ASOF LEFT JOIN exchange_rates r ON t.currency = r.currency AND t.date >= r.rate_date
)
SELECT line_id, date, team, resource_category, resource_name, currency, cost,
    rate_date, usd_per_unit, cost * usd_per_unit AS cost_usd
FROM rated
