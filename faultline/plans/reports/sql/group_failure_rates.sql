WITH january AS (
    SELECT sensor_id, row_number() OVER () AS failure_no
    FROM {{dated_failures}}
    WHERE year_month = 202001
), counted AS (
    SELECT group_name, count(DISTINCT equipment_id) AS machines,
           count(DISTINCT equipment_id) FILTER (failure_no IS NOT NULL) AS failing_machines,
           count(DISTINCT sensor_id) AS sensors, count(DISTINCT failure_no) AS failures
    FROM {{listed_machines}}
    LEFT JOIN {{assignments}} USING (equipment_id)
    LEFT JOIN january USING (sensor_id)
    GROUP BY group_name
)
SELECT *, failures / machines AS failures_per_machine,
       failures / nullif(sensors, 0) AS failures_per_sensor
FROM counted
