WITH samples AS (
    SELECT group_name, reading, reading_value, unnest([true, false]) AS is_current,
           unnest([log_date, log_date + INTERVAL 1 MONTH]) AS compared_in
    FROM {{group_readings}}
    WHERE log_date IS NOT NULL
), ranks AS (
    SELECT group_name, reading, (year(compared_in) * 100 + month(compared_in))::INT AS year_month,
           count(*) FILTER (is_current) OVER up_to AS a,
           count(*) FILTER (NOT is_current) OVER up_to AS b
    FROM samples
    WINDOW up_to AS (PARTITION BY group_name, reading, year_month ORDER BY reading_value)
), sized AS (
    SELECT *, max(a) OVER whole AS n_values, max(b) OVER whole AS n_previous
    FROM ranks
    WINDOW whole AS (PARTITION BY group_name, reading, year_month)
)
SELECT group_name, reading, year_month, n_values, n_previous,
       max(abs(a / n_values - b / n_previous)) AS distance
FROM sized
WHERE n_values > 0 AND n_previous > 0
GROUP BY ALL
