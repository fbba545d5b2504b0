"""Process the sensor move feed, whose events can be late, duplicated or out of order.

A move assigns a sensor exclusively to one machine, or unassigns it if ``equipment_id`` is null.
Conflicts are resolved by the latest ``moved_at``, with ties broken by the highest ``move_id``.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from faultline.functions.months import year_month
from faultline.functions.times import (
    DAY,
    HOUR,
    to_calendar_date,
    interval_to_units,
    is_plausible_timestamp,
    timestamp_ntz_literal,
)
from faultline.operators.joins import skew_safe_join, skew_safe_anti_join
from faultline.operators.parts import PartitionPlan
from faultline.operators.ranking import with_running_totals
from faultline.operators.timelines import as_of_join, equal_runs
from faultline.plans.fleet import (
    get_sensor_assignments,
    filter_attributable_failures,
    count_failures,
    sum_failures,
)
from faultline.sinks.versioned import VersionedTable
from faultline.sources.archive import delivery_number
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize, new_folder


def _get_latest_moves(moves: DataFrame, *keys: str) -> DataFrame:
    """Return the latest move per key, ignoring moves with a null sensor ID or timestamp."""
    move = struct("moved_at", "move_id", "sensor_id", "equipment_id")
    valid_moves = moves.filter("sensor_id IS NOT NULL AND moved_at IS NOT NULL")
    return valid_moves.groupBy(*keys).agg(F.max(move).alias("move")).select("move.*")


class IncrementalSensorMap:
    """A persisted sensor map with idempotent, order-independent upserts.

    The latest move is stored for each moved sensor. Unassignments are kept as tombstones so that
    a late-arriving older move cannot restore the assignment.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def start_from(self, sensor_map: DataFrame) -> None:
        """Initialize the table from ``sensor_map`` if it does not exist."""
        if not self._table.exists:
            null_move_exprs = (
                "CAST(NULL AS BIGINT) AS move_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS moved_at",
            )
            assignments = get_sensor_assignments(sensor_map).selectExpr(
                "sensor_id", "equipment_id", *null_move_exprs
            )
            self._table.replace(assignments)

    def apply(self, moves: DataFrame) -> None:
        """Upsert a batch of moves into the table."""
        stored = self._table.read()
        latest_moves = _get_latest_moves(
            stored.union(moves.select(*stored.columns)), "sensor_id"
        )
        unmoved = skew_safe_anti_join(
            stored.filter("move_id IS NULL"), latest_moves.select("sensor_id")
        )
        self._table.replace(unmoved.unionByName(latest_moves))

    def read(self) -> DataFrame:
        """Return the current assignments, each with the move that created it, if any."""
        return self._table.read().filter("equipment_id IS NOT NULL")


def build_assignment_periods(moves: DataFrame) -> DataFrame:
    """Build each moved sensor's assignment history as ``[valid_from, valid_to)`` intervals."""
    timeline = _get_latest_moves(moves, "sensor_id", "moved_at")
    return (
        equal_runs(timeline, "sensor_id", "moved_at", ["equipment_id"])
        .filter("equipment_id IS NOT NULL")
        .selectExpr(
            "sensor_id",
            "started_at AS valid_from",
            "next_started_at AS valid_to",
            "equipment_id",
        )
    )


def _sum_failures_partitioned(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``failures`` per key when there are too many keys to fit in a scan task's memory."""
    return PartitionPlan(counts, *keys).fold(
        counts, keys, F.sum("failures").alias("failures")
    )


def attribute_failures_to_machines(
    failures: DataFrame, moves: DataFrame, sensor_map: DataFrame
) -> DataFrame:
    """Count monthly failures per machine using point-in-time sensor assignments.

    Failures before a sensor's first move are attributed using the stored map. These are the vast
    majority, so they are counted without sorting, by subtracting the post-move failures from the
    sensor's monthly total.
    """
    dated_failures = failures.filter("log_date IS NOT NULL")
    dated_failures = dated_failures.selectExpr(
        "sensor_id", "log_date", "1L AS failures"
    )
    changes = materialize(
        _get_latest_moves(moves, "sensor_id", "moved_at").selectExpr(
            "sensor_id", "moved_at AS log_date", "struct(equipment_id) AS move"
        )
    )
    first_moves = changes.groupBy("sensor_id").agg(
        F.min("log_date").alias("first_move")
    )
    moved_sensor_failures = skew_safe_join(
        dated_failures, first_moves, "sensor_id", in_parts=True
    )
    post_move_failures = materialize(
        moved_sensor_failures.filter("log_date >= first_move").drop("first_move")
    )
    timestamp_counts = materialize(
        _sum_failures_partitioned(post_move_failures, "sensor_id", "log_date")
    )
    counts_with_move = as_of_join(
        timestamp_counts, changes, "sensor_id", "log_date", "move"
    )
    attributed_by_move = materialize(
        sum_failures(
            counts_with_move, year_month("log_date"), "sensor_id", "move.equipment_id"
        )
    )

    all_counts = dated_failures.select(year_month("log_date"), "sensor_id", "failures")
    deductions = attributed_by_move.selectExpr("year_month", "sensor_id", "-failures")
    pre_move_counts = _sum_failures_partitioned(
        all_counts.union(deductions), "year_month", "sensor_id"
    )
    attributed_by_map = skew_safe_join(
        pre_move_counts.filter("failures > 0"),
        get_sensor_assignments(sensor_map),
        "sensor_id",
        "left",
        hot="right",
    )
    return (
        attributed_by_move.withColumn("decided_by_move", col("failures"))
        .unionByName(attributed_by_map.withColumn("decided_by_move", lit(0)))
        .groupBy("year_month", "equipment_id")
        .agg(*[F.sum(name).alias(name) for name in ("failures", "decided_by_move")])
    )


def find_assignment_changes(moves: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Return the moves that change a sensor's assignment, with the ``previous_equipment_id``.

    ``sensor_map`` provides the initial assignment. ``previous_equipment_id`` is null if the sensor
    was unassigned or shared by several machines. ``since`` and ``until`` are the timestamps of the
    sensor's previous and next changes, if any.
    """
    deduplicated_moves = _get_latest_moves(moves, "sensor_id", "moved_at").drop(
        "move_id"
    )
    assignments_by_sensor = get_sensor_assignments(sensor_map).groupBy("sensor_id")
    initial_assignments = assignments_by_sensor.agg(
        expr("if(count(*) = 1, min(equipment_id), NULL) AS equipment_id"),
        expr("if(count(*) > 1, true, NULL) AS is_shared"),
    )
    # Treat the map as a synthetic earliest move. A shared sensor's first move is always a change.
    min_timestamp = timestamp_ntz_literal(date.min)
    periods = materialize(
        deduplicated_moves.select("sensor_id")
        .distinct()
        .join(initial_assignments, "sensor_id", "left")
        .withColumn("moved_at", min_timestamp - DAY)
        .unionByName(deduplicated_moves, allowMissingColumns=True)
        .transform(equal_runs, "sensor_id", "moved_at", ["equipment_id", "is_shared"])
    )

    period_starts = periods.selectExpr(
        "sensor_id",
        "started_at AS moved_at",
        "equipment_id",
        "next_started_at AS until",
    )
    period_ends = periods.select(
        "sensor_id",
        col("next_started_at").alias("moved_at"),
        col("equipment_id").alias("previous_equipment_id"),
        when(col("started_at") >= min_timestamp, col("started_at")).alias("since"),
    )
    return period_ends.join(period_starts, ["sensor_id", "moved_at"])


def compare_around_moves(
    failures: DataFrame,
    moves: DataFrame,
    sensor_map: DataFrame,
    span: timedelta = 14 * DAY,
) -> DataFrame:
    """Count a sensor's failures within ``span`` before and after each assignment change.

    Changes come from :func:`find_assignment_changes`; a failure at the time of a change counts as
    after it. Windows are clipped at adjacent changes so that each covers a single assignment.
    ``hours_before`` and ``hours_after`` give each window's overlap with the log's date range; use
    them as denominators when comparing failure rates.
    """
    moved_at = col("moved_at")
    changes = find_assignment_changes(moves, sensor_map).withColumns(
        {
            "since": greatest("since", moved_at - span),
            "until": least("until", moved_at + span),
        }
    )
    boundary_columns = ("since", "moved_at", "until")
    boundary_rows = changes.select(
        "*", explode(array(*boundary_columns)).alias("log_date")
    )
    timestamp_counts = count_failures(
        filter_attributable_failures(failures), "sensor_id", "log_date"
    )
    moved_sensor_counts = skew_safe_join(
        timestamp_counts, moves.select("sensor_id").distinct(), "sensor_id"
    )
    timeline = boundary_rows.unionByName(
        moved_sensor_counts, allowMissingColumns=True
    ).fillna(0)
    # Boundary rows have zero failures and sort first on ties, so they total only earlier failures.
    running_totals = with_running_totals(
        timeline, ["sensor_id"], ["log_date", "failures"], ["failures"]
    )
    total_at_start, total_at_move, total_at_end = (
        F.max(when(col("log_date") == col(name), col("failures_so_far")))
        for name in boundary_columns
    )

    valid_failures = failures.filter(
        is_plausible_timestamp("log_date") & expr("log_date <= loaded_at")
    )
    date_bounds = F.min(to_calendar_date("log_date")), date_add(
        F.max(to_calendar_date("log_date")), 1
    )
    log_range = valid_failures.agg(
        array(*date_bounds).cast("array<timestamp_ntz>")
    ).scalar()

    def overlap_hours(start: str, end: str) -> Column:
        log_start, log_end = (coalesce(log_range[i], moved_at) for i in (0, 1))
        return greatest(
            interval_to_units(least(end, log_end) - greatest(start, log_start), HOUR),
            lit(0.0),
        )

    return (
        running_totals.filter("failures = 0")
        .groupBy(
            "sensor_id",
            "moved_at",
            "previous_equipment_id",
            "equipment_id",
            "since",
            "until",
        )
        .agg(
            (total_at_move - total_at_start).alias("failures_before"),
            (total_at_end - total_at_move).alias("failures_after"),
        )
        .withColumn("hours_before", overlap_hours("since", "moved_at"))
        .withColumn("hours_after", overlap_hours("moved_at", "until"))
        .drop("since", "until")
    )


def apply_sensor_moves(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Apply moves to a copy of the stored sensor map, in batches ordered by arrival time."""
    dataset = Dataset(spark, data_dir)
    current_map = IncrementalSensorMap(spark, new_folder(spark, "current_sensor_map"))
    current_map.start_from(dataset.sensor_map)
    moves = dataset.sensor_moves
    batch_col = delivery_number(moves, "received_at", num_batches)
    for batch_id in range(num_batches):
        current_map.apply(moves.filter(batch_col == batch_id))
    return current_map.read()


def sensor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the assignment history table for moved sensors."""
    table = VersionedTable(spark, new_folder(spark, "assignment_history"))
    table.replace(build_assignment_periods(Dataset(spark, data_dir).sensor_moves))
    return table.read()


def failures_by_assignment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly failures by the machine each sensor was assigned to at failure time."""
    dataset = Dataset(spark, data_dir)
    return attribute_failures_to_machines(
        dataset.failures, dataset.sensor_moves, dataset.sensor_map
    )


def sensor_move_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failures two weeks before and after each move to see if faults follow the sensor."""
    dataset = Dataset(spark, data_dir)
    return compare_around_moves(
        dataset.failures, dataset.sensor_moves, dataset.sensor_map
    )
