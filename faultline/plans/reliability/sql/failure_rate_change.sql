-- The least sum of squares has the greatest sum of count * mean over both stretches.
WITH days AS (
    SELECT equipment_id, log_day - DATE '2019-10-01' AS day_no, count(*) AS n
    FROM {{machine_failures}}
    WHERE log_day BETWEEN '2019-10-01' AND '2020-03-31'
    GROUP BY ALL
), splits AS (
    SELECT equipment_id, k, 183 - k AS rest, sum(if(day_no < k, n, 0)) AS a,
           sum(if(day_no < k, 0, n)) AS b
    FROM (SELECT *, unnest(range(14, 170))::INT AS k FROM days)
    GROUP BY ALL
)
SELECT equipment_id, DATE '2019-10-01' + k AS change_day, a / k AS rate_before,
       b / rest AS rate_after
FROM splits
WHERE a + b >= 30
QUALIFY row_number() OVER (
    PARTITION BY equipment_id
    ORDER BY (a * a * rest + b * b * k) * 1000000000 // (k * rest) DESC, k
) = 1
