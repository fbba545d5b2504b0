"""Frequent itemset mining for sensors on one machine that fail in the same hour.

Itemsets grow level by level as in Apriori (Agrawal and Srikant, 1994): a candidate is generated
only from two smaller frequent itemsets, and only in hours where both occur.

A machine's peak hours (those with the most failing sensors) are excluded from candidate generation,
since an outage or clock reset puts all of its sensors into one hour. The result is still exact:
fewer hours are excluded than the minimum support, so every frequent itemset also occurs in another
hour. Each itemset stores its peak hours in the ``full_hours`` bitmask and the rest in the ``hours``
array, whose size is bounded by the time range of the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from faultline.functions.times import HOUR, time_bucket
from faultline.operators.joins import skew_safe_join
from faultline.plans.fleet import filter_attributable_failures, join_machines
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize

_SENSOR_COLUMNS = ("sensor_a", "sensor_b", "sensor_c")
_SUPPORT_HOURS_EXPR = "bigint(size(hours) + bit_count(full_hours))"
_MASK_BITS = 62


def _machine_hours(sensor_hours: DataFrame, n_peak_hours: int) -> DataFrame:
    """Count each machine's ``active_hours`` and list those with the most failing sensors in ``fullest``."""
    ranked_hours = sort_array(collect_list(struct("count", "hour")), asc=False)
    return (
        sensor_hours.select("equipment_id", explode("hours").alias("hour"))
        .groupBy("equipment_id", "hour")
        .count()
        .groupBy("equipment_id")
        .agg(
            count("*").alias("active_hours"),
            F.slice(ranked_hours["hour"], 1, n_peak_hours).alias("fullest"),
        )
    )


def _extend_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size + 1`` by joining itemsets that differ only in their last sensor."""
    *prefix_cols, last_col, new_col = _SENSOR_COLUMNS[: size + 1]
    occurrences = itemsets.withColumn("hour", explode("hours")).drop("hours")
    extensions = occurrences.withColumnsRenamed(
        {last_col: new_col, "full_hours": "partner_hours"}
    )
    return (
        skew_safe_join(occurrences, extensions, ["equipment_id", "hour", *prefix_cols])
        .filter(col(last_col) < col(new_col))
        .withColumn("full_hours", expr("full_hours & partner_hours"))
        .groupBy("equipment_id", *prefix_cols, last_col, new_col, "full_hours")
        .agg(collect_list("hour").alias("hours"))
    )


def frequent_sensor_sets(
    failures: DataFrame, sensor_map: DataFrame, min_support_hours: int = 5
) -> DataFrame:
    """Find sensor pairs and triples per machine that fail together in at least ``min_support_hours`` hours."""
    is_frequent = f"{_SUPPORT_HOURS_EXPR} >= {min_support_hours}"
    hours = collect_set(time_bucket("log_date", HOUR)).alias("hours")
    per_sensor = filter_attributable_failures(failures).groupBy("sensor_id").agg(hours)
    sensor_hours = materialize(join_machines(per_sensor, sensor_map))
    machine_hours = materialize(
        _machine_hours(sensor_hours, min(min_support_hours - 1, _MASK_BITS))
    )

    singletons = skew_safe_join(sensor_hours, machine_hours, "equipment_id").selectExpr(
        "equipment_id",
        "sensor_id AS sensor_a",
        "array_except(hours, fullest) AS hours",
        "reduce(fullest, 0L, (bits, h) -> 2 * bits + int(array_contains(hours, h))) AS full_hours",
    )
    pairs = materialize(
        _extend_itemsets(materialize(singletons.filter(is_frequent)), 1).filter(
            is_frequent
        )
    )
    itemsets = pairs.unionByName(
        _extend_itemsets(pairs, 2).filter(is_frequent), allowMissingColumns=True
    )
    support_counts = itemsets.selectExpr(
        "equipment_id", *_SENSOR_COLUMNS, f"{_SUPPORT_HOURS_EXPR} AS hours_together"
    )
    return skew_safe_join(
        materialize(support_counts), machine_hours, "equipment_id"
    ).selectExpr(*support_counts.columns, "hours_together / active_hours AS support")


def co_failing_sensor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs and triples of sensors on one machine that often fail in the same hour."""
    dataset = Dataset(spark, data_dir)
    return frequent_sensor_sets(dataset.failures, dataset.sensor_map)
