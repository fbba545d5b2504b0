WITH days AS (
    SELECT loaded_at::DATE AS load_day, count(*) AS n_rows,
           count(*) FILTER (log_date IS NULL) AS undated, count(*) FILTER (delay < 0) AS ahead,
           count(*) FILTER (delay > 172800) AS late,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (
        SELECT *, floor((epoch_us(loaded_at) - epoch_us(log_date)) / 1e6)::BIGINT AS delay
        FROM failures
    )
    GROUP BY load_day
)
SELECT * EXCLUDE (delays), delays[ceil(len(delays) / 2)::INT] AS median_delay,
       delays[ceil(99 * len(delays) / 100)::INT] AS p99_delay, delays[-1] AS max_delay
FROM days
