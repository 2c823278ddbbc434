-- iterative clean baseline: moments of each series after repeatedly removing its rows above mean + 3 sample deviations of the rows still kept
WITH RECURSIVE vals AS (
    SELECT team, resource_category, CAST(round(round(cost::DECIMAL(38,10), 2) * 100) AS BIGINT) AS cents
    FROM cost_usage
    WHERE team IS NOT NULL AND resource_category IS NOT NULL AND cost IS NOT NULL
),
-- each step computes the line of the rows at or below the cutoff; a step that removes rows lowers the cutoff to its line
walk(team, resource_category, cutoff, passes, done) AS (
    SELECT DISTINCT team, resource_category, NULL::DOUBLE, 0, false FROM vals
    UNION ALL
    SELECT team, resource_category,
           CASE WHEN removed > 0 THEN line ELSE cutoff END,
           passes + CASE WHEN removed > 0 THEN 1 ELSE 0 END,
           removed = 0
    FROM (
        SELECT s.*,
               (SELECT count(*) FROM vals v
                WHERE v.team = s.team AND v.resource_category = s.resource_category
                  AND (s.cutoff IS NULL OR v.cents::DOUBLE / 100.0 <= s.cutoff)
                  AND v.cents::DOUBLE / 100.0 > s.line) AS removed
        FROM (
            SELECT team, resource_category, cutoff, passes,
                   CASE WHEN n >= 2 AND sd > 0 THEN m + 3 * sd END AS line
            FROM (
                SELECT w.team, w.resource_category, w.cutoff, w.passes, count(*) AS n,
                       sum(v.cents::HUGEINT)::DOUBLE / (count(*) * 100.0) AS m,
                       sqrt(greatest(((count(*) * sum(v.cents::HUGEINT * v.cents::HUGEINT) - sum(v.cents::HUGEINT) * sum(v.cents::HUGEINT))::DOUBLE
                                      / (count(*) * (count(*) - 1))::DOUBLE) / 10000.0, 0.0)) AS sd
                FROM walk w
                JOIN vals v ON v.team = w.team AND v.resource_category = w.resource_category
                           AND (w.cutoff IS NULL OR v.cents::DOUBLE / 100.0 <= w.cutoff)
                WHERE NOT w.done
                GROUP BY w.team, w.resource_category, w.cutoff, w.passes
            )
        ) s
    )
),
final AS (SELECT * FROM walk WHERE done),
kept AS (
    SELECT f.team, f.resource_category, f.passes,
           count_if(f.cutoff IS NULL OR v.cents::DOUBLE / 100.0 <= f.cutoff) AS n,
           count(*) AS total,
           sum(CASE WHEN f.cutoff IS NULL OR v.cents::DOUBLE / 100.0 <= f.cutoff THEN v.cents::HUGEINT END) AS s1,
           sum(CASE WHEN f.cutoff IS NULL OR v.cents::DOUBLE / 100.0 <= f.cutoff THEN v.cents::HUGEINT * v.cents::HUGEINT END) AS s2
    FROM final f JOIN vals v ON v.team = f.team AND v.resource_category = f.resource_category
    GROUP BY ALL
)
SELECT team, resource_category, n AS rows_kept, total - n AS rows_removed, passes::INTEGER AS passes,
       s1::DOUBLE / (n * 100.0) AS clean_mean,
       CASE WHEN n >= 2 THEN sqrt(greatest(((n * s2 - s1 * s1)::DOUBLE / (n * (n - 1))::DOUBLE) / 10000.0, 0.0)) END AS clean_stddev
FROM kept
