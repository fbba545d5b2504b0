"""Ad hoc SQL queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from faultline.functions.months import DEFAULT_MONTH, Month
from faultline.functions.times import timestamp_ntz_literal
from faultline.sinks.layout import LOADED_TABLES
from faultline.sources.dataset import Dataset, FleetTables

# Use this as a template for other queries: pre-aggregate by sensor so that a high-volume sensor
# enters the joins as one row. The hint gives the first join a dedicated shuffle on both sides,
# which lets Spark split skewed partitions when a sensor has very many mapping rows.
FAILURES_PER_CODE_AND_MACHINE = """
WITH per_sensor AS (
    SELECT /*+ REBALANCE */ sensor_id, count(*) AS failures, count(temperature) AS readings
    FROM failures
    WHERE log_date >= :month_start AND log_date < :month_start + INTERVAL 1 MONTH
    GROUP BY sensor_id
), per_machine AS (
    SELECT equipment_id, min(sensor_id) AS sensor_id,
           sum(failures) AS failures, sum(readings) AS readings
    FROM per_sensor JOIN equipment_sensors USING (sensor_id)
    GROUP BY equipment_id
), codes AS (
    SELECT code, equipment_id, min(group_name) AS group_name, count(*) AS records
    FROM equipment
    GROUP BY code, equipment_id
)
SELECT code, equipment_id, group_name, sensor_id,
       failures * records AS failures, readings * records AS temperature_readings
FROM per_machine JOIN codes USING (equipment_id)
"""

GROUPS_BY_MONTH = """
WITH per_sensor AS (
    SELECT /*+ REBALANCE */ year(log_date) * 100 + month(log_date) AS year_month, sensor_id,
           count(*) AS failures
    FROM equipment_failure_sensors
    WHERE log_date IS NOT NULL
    GROUP BY ALL
), per_machine AS (
    SELECT year_month, equipment_id, sum(failures) AS failures
    FROM per_sensor JOIN equipment_sensors USING (sensor_id)
    GROUP BY ALL
), listed AS (
    SELECT equipment_id, group_name, count(*) AS records FROM equipment GROUP BY ALL
), per_group AS (
    SELECT year_month, group_name, sum(failures * records) AS failures, count(*) AS failing_machines
    FROM per_machine JOIN listed USING (equipment_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY failures, group_name) AS position
FROM per_group
ORDER BY year_month, position
"""


def register_views(tables: FleetTables) -> None:
    """Register the three tables as temp views under their table names, plus a ``failures`` alias."""
    for name, df in [*zip(LOADED_TABLES, tables), ("failures", tables.failures)]:
        df.createOrReplaceTempView(name)


def run_sql(
    tables: FleetTables, query: str, month: Month = DEFAULT_MONTH, **params
) -> DataFrame:
    """Run a parameterised SQL query over the three tables.

    The query may reference ``:month_start``, ``:year_month`` and any of ``params``. Parameters are
    bound as literals, never interpolated into the query string.
    """
    register_views(tables)
    month_params = {
        "month_start": timestamp_ntz_literal(month.first_day),
        "year_month": month.number,
    }
    return tables.failures.sparkSession.sql(query, args={**month_params, **params})


def sql_equipment_report(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Count a month's failures and temperature readings per code and machine using SQL."""
    return run_sql(Dataset(spark, data_dir).fleet, FAILURES_PER_CODE_AND_MACHINE, month)
