-- The stored failures with their month and day.
SELECT *, (year(log_date) * 100 + month(log_date))::INT AS year_month, log_date::DATE AS log_day
FROM failures
