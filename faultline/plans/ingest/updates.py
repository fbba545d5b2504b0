"""Incremental updates that apply a delivery to all three stored tables atomically."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from faultline.functions.times import timestamp_ntz_literal
from faultline.plans.ingest.etl import Delivery, restore_delivery
from faultline.plans.maintenance.failure_tables import (
    insert_new_failures,
    open_monthly_table,
    with_month,
)
from faultline.plans.maintenance.master_data import (
    overwrite_sensor_map,
    upsert_machines,
)
from faultline.plans.reports.monthly import answers
from faultline.sinks.filesystem import Folder
from faultline.sinks.versioned import VersionedTable
from faultline.sources.archive import with_archived_file_id
from faultline.sources.dataset import Dataset, FleetTables
from faultline.sources.equipment_list import parse_equipment_lists
from faultline.sources.failure_log import clean_lines
from faultline.sources.files import read_lines, read_whole_files
from faultline.sources.sensor_map import parse_sensor_maps
from faultline.workspace import materialize, new_folder, run_concurrently


class FleetStore:
    """The three fleet tables under ``folder``. Each delivery becomes visible atomically.

    A release is a manifest that pins one version of each table. It is written last, as the commit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._releases = Folder(spark, f"{folder}/releases")
        self.tables = (
            open_monthly_table(spark, f"{folder}/failures"),
            VersionedTable(spark, f"{folder}/equipment_sensors"),
            VersionedTable(spark, f"{folder}/equipment"),
        )

    def start_from(self, tables: FleetTables) -> None:
        """Initialize the store with a copy of ``tables``, unless a release already exists."""
        if not self._release_names():
            initial_tables = tables._replace(failures=with_month(tables.failures))
            writes = (
                partial(table.replace, df)
                for table, df in zip(self.tables, initial_tables)
            )
            run_concurrently(self._spark, *writes)
            self._release()

    def read(self) -> FleetTables:
        """Return a snapshot of the latest release."""
        return FleetTables(
            *[table.read(version=version) for table, version in self._released()]
        )

    def apply(
        self,
        delivery: Delivery,
        loaded_at: datetime,
        audit_dir: str,
        order_lists: Callable[[DataFrame], DataFrame] = lambda files: files,
    ) -> None:
        """Insert the new failures, replace the sensor map and upsert the equipment list.

        Equipment list files with a higher ``file_id`` are treated as newer. The id is the file path
        unless ``order_lists`` overrides it. Applying a delivery is idempotent.
        """
        spark, (failures, sensor_map, equipment) = self._spark, self.tables
        for table, version in self._released():
            table.revert(version)

        def load_failures() -> None:
            cleaned = with_month(clean_lines(read_lines(spark, delivery.logs)))
            incoming = materialize(cleaned).withColumn(
                "loaded_at", timestamp_ntz_literal(loaded_at)
            )
            insert_new_failures(failures, incoming)

        def load_sensor_maps() -> None:
            export = parse_sensor_maps(read_whole_files(spark, delivery.sensor_maps))
            overwrite_sensor_map(sensor_map, export, f"{audit_dir}/sensor_maps")

        def load_equipment_lists() -> None:
            files = order_lists(read_whole_files(spark, delivery.equipment_lists))
            upsert_machines(
                equipment, parse_equipment_lists(files), f"{audit_dir}/equipment_lists"
            )

        run_concurrently(spark, load_failures, load_sensor_maps, load_equipment_lists)
        self._release()

    def _release_names(self) -> list[str]:
        return [name for name in self._releases.children() if name.endswith(".json")]

    def _released(self) -> list[tuple[VersionedTable, int]]:
        names = self._release_names()
        if not names:
            raise FileNotFoundError("The store has no release yet")
        return list(zip(self.tables, json.loads(self._releases.read_text(names[-1]))))

    def _release(self) -> None:
        manifest = json.dumps([table.version for table in self.tables])
        self._releases.publish_text(f"{len(self._release_names()):09}.json", manifest)


def compare_answers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two sets of monthly report results, recording the change type in ``outcome``."""
    result = struct("position", "label", "amount")
    group_key = when(col("report") == "avg_failures_by_group", col("label"))
    is_unchanged = expr("old.label <=> new.label AND old.amount <=> new.amount")
    outcome = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    fields = [
        (side, name)
        for name in ("position", "label", "amount")
        for side in ("old", "new")
    ]
    return (
        old.withColumn("old", result)
        .unionByName(new.withColumn("new", result), allowMissingColumns=True)
        .groupBy("year_month", "report", group_key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select(
            "year_month",
            "report",
            *[col(side)[name].alias(f"{side}_{name}") for side, name in fields],
            outcome.alias("outcome"),
        )
    )


def apply_and_compare(
    store: FleetStore,
    delivery: Delivery,
    loaded_at: datetime,
    audit_dir: str,
    **options,
) -> DataFrame:
    """Apply a delivery to the store and diff every month's report results before and after."""
    snapshot = store.read()
    old_results, _ = run_concurrently(
        snapshot.failures.sparkSession,
        lambda: answers(snapshot, month=None),
        lambda: store.apply(delivery, loaded_at, audit_dir, **options),
    )
    return compare_answers(old_results, answers(store.read(), month=None))


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the archived delivery to a copy of the stored tables and diff the report results."""
    dataset = Dataset(spark, data_dir)
    folder = new_folder(spark, "update")
    store = FleetStore(spark, f"{folder}/store")
    _, delivery, (received_at,) = run_concurrently(
        spark,
        lambda: store.start_from(dataset.fleet),
        lambda: restore_delivery(
            spark, data_dir, f"{folder}/delivery", keep_list_ids=True
        ),
        dataset.log_lines.agg(F.max("received_at")).first,
    )
    loaded_at = received_at or datetime.now()
    audit_dir = f"{folder}/audit"
    return apply_and_compare(
        store, delivery, loaded_at, audit_dir, order_lists=with_archived_file_id
    )
