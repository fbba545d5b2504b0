WITH pairs AS (
    SELECT unnest(['log_date', 'temperature', 'vibration']) AS column_name,
        unnest([epoch(log_date), temperature, vibration]) AS corrected,
        unnest([epoch(scrubbed_date),
                try_cast(regexp_extract(scrubbed_temperature, '^[+-]?\d+$') AS DOUBLE),
                try_cast(regexp_extract(scrubbed_vibration, '^[+-]?\d+$') AS DOUBLE)]) AS scrubbed
    FROM {{cleaned_lines}}
)
SELECT column_name,
    CASE WHEN corrected = scrubbed THEN 'equal'
         WHEN corrected <> scrubbed THEN 'different'
         WHEN corrected IS NOT NULL THEN 'only_corrected'
         WHEN scrubbed IS NOT NULL THEN 'only_as_written'
         ELSE 'both_missing' END AS outcome,
    count(*) AS n_lines
FROM pairs
GROUP BY ALL
