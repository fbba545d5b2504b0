-- Each usable reading once for every group that its sensor reaches.
SELECT * FROM (
    SELECT group_name, log_date, unnest(['temperature', 'vibration']) AS reading,
           unnest([temperature, vibration]) AS reading_value
    FROM {{group_failures}}
)
WHERE isfinite(reading_value)
