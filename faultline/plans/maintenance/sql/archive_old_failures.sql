SELECT year_month, sensor_id,
       count(*) FILTER (coalesce(log_date, loaded_at) >= '2020-02-01') AS live_rows,
       count(*) - live_rows AS archived_rows, archived_rows AS summarised_rows
FROM {{dated_failures}}
GROUP BY year_month, sensor_id
