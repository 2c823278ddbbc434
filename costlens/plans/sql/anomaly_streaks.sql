-- anomaly streaks: runs of consecutive days with a series' daily spend above mean + 2 sample deviations of its daily totals
WITH facts AS (
    SELECT team, resource_category, date,
           CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
    WHERE date IS NOT NULL AND team IS NOT NULL AND resource_category IS NOT NULL
),
daily AS (
    SELECT team, resource_category, date, sum(cents) AS cents
    FROM facts GROUP BY ALL HAVING sum(cents) IS NOT NULL
),
stats AS (
    SELECT team, resource_category, count(*) AS n,
           sum(cents::HUGEINT) AS s1, sum(cents::HUGEINT * cents::HUGEINT) AS s2
    FROM daily GROUP BY ALL
),
lines AS (
    SELECT team, resource_category,
           s1::DOUBLE / (n * 100.0) AS m,
           sqrt(greatest(((n * s2 - s1 * s1)::DOUBLE / (n * (n - 1))::DOUBLE) / 10000.0, 0.0)) AS sd
    FROM stats WHERE n >= 2
),
flagged AS (
    SELECT d.*, l.m + 2 * l.sd AS line,
           (d.date - DATE '1970-01-01') - row_number() OVER (PARTITION BY d.team, d.resource_category ORDER BY d.date) AS run
    FROM daily d JOIN lines l USING (team, resource_category)
    WHERE l.sd > 0 AND d.cents / 100.0 > l.m + 2 * l.sd
)
SELECT team, resource_category, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       sum(cents)::DOUBLE / 100 AS streak_cost, round(max(line)::DECIMAL(38,10), 2)::DOUBLE AS daily_line
FROM flagged
GROUP BY team, resource_category, run
