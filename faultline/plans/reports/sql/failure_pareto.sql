WITH ranked AS (
    SELECT sensor_id, count(*) AS failures, row_number() OVER ranking AS position,
           sum(count(*)) OVER ranking AS so_far, sum(count(*)) OVER () AS total
    FROM failures
    WHERE sensor_id IS NOT NULL
    GROUP BY sensor_id
    WINDOW ranking AS (ORDER BY count(*) DESC, sensor_id)
)
SELECT sensor_id, failures, position, so_far / total AS cumulative_share,
       5 * (so_far - failures) < 4 * total AS is_vital
FROM ranked
