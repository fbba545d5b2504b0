WITH days AS (
    SELECT group_name, log_day, count(*) AS n
    FROM {{group_failures}}
    WHERE log_day IS NOT NULL
    GROUP BY ALL
)
SELECT d.group_name, d.log_day, d.n AS failures,
       (sum(e.n) FILTER (d.log_day - e.log_day < 7))::BIGINT AS last_7_days,
       (sum(e.n) - d.n) / 28 AS baseline,
       d.n >= 10 AND baseline > 0 AND d.n > 4 * baseline AS is_spike
FROM days d
JOIN days e ON e.group_name = d.group_name AND d.log_day - e.log_day BETWEEN 0 AND 28
GROUP BY d.group_name, d.log_day, d.n
