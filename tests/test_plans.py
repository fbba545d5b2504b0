"""Tests for physical plan and shared directory properties that only matter at scale."""

from types import SimpleNamespace

import pytest

from faultline.plans.ingest.deliveries import clean_log
from faultline.plans.quality.profiles import profile_missing_zero
from faultline.plans.reports.rankings import top_equipment_per_group
from faultline.plans.reports.trends import level_mix_by_equipment
from faultline.workspace import materialize, session_settings, shared_folder


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_avoids_shuffles_and_python_udfs(plan_of):
    plan = plan_of(clean_log)
    assert "Exchange" not in plan and "Python" not in plan


def test_filters_and_joins_do_not_reparse_lines(plan_of):
    assert plan_of(level_mix_by_equipment).count("split(") == 1


def test_profile_scans_each_dataset_once(plan_of):
    assert plan_of(profile_missing_zero).count("FileScan") == 2


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of(top_equipment_per_group)


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
