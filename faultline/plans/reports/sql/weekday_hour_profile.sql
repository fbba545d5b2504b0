WITH counts AS (
    SELECT group_name, (isodow(log_date) - 1) * 24 + hour(log_date) AS slot, count(*) AS n
    FROM {{group_failures}}
    WHERE log_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT group_name, sum(n) AS total, unnest(range(168)) AS slot FROM counts GROUP BY group_name
)
SELECT group_name, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day,
       coalesce(n, 0) AS failures, coalesce(n, 0) / total AS share
FROM grid LEFT JOIN counts USING (group_name, slot)
