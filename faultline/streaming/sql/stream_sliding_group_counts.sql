SELECT group_name, window_start, count(*) AS failures,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, log_date) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM {{group_failures}}
    WHERE loaded_at BETWEEN log_date AND log_date + INTERVAL 48 HOUR
)
GROUP BY ALL
