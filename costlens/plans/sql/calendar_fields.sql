-- calendar fields
SELECT record_id, date, isodow(date) >= 6 AS is_weekend, month(date)::INTEGER AS month,
       CASE WHEN date IS NOT NULL THEN 'Q' || quarter(date) END AS quarter
FROM cost_usage
