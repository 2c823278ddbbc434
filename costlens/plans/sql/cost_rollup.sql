SELECT ym AS year_month, billing_account, team, resource_category,
    grouping(ym) = 1 AS all_months, grouping(billing_account) = 1 AS all_accounts,
    grouping(team) = 1 AS all_teams, grouping(resource_category) = 1 AS all_categories,
    coalesce(sum(round(cost::DECIMAL(28,10), 2)), 0)::DOUBLE AS total_cost,
    count(*) AS record_count, count(DISTINCT resource_name) AS resource_count
FROM (SELECT *, strftime(date, '%Y-%m') AS ym FROM cost_usage)
GROUP BY CUBE (ym, billing_account, team, resource_category)
