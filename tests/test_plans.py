"""Test the query plan properties that the jobs need in order to scale to large tables."""

from __future__ import annotations

import re

import pytest

from quadrangle.plans.analysis import institutions, outcomes, tuition
from quadrangle.plans.audits import batch_losses, stored
from quadrangle.plans.dashboard import charts, reports
from quadrangle.plans.dashboard.publish import REPORTS, YEAR_TABLES
from quadrangle.plans.intake import previews, profile, quarantine
from quadrangle.plans.loads.files import load_scorecard
from quadrangle.plans.loads.maintenance import create_warehouse
from quadrangle.sources.scratch import Scratch
from tests.support import physical_plan


@pytest.fixture(scope="module")
def location(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    create_warehouse(spark, awkward_dir, warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize("report", YEAR_TABLES)
def test_single_year_report_prunes_partitions(spark, location, configure, report):
    configure("spark.sql.maxMetadataStringLength", 1000)
    year_df = report(spark, location, 2020)
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2020", physical_plan(year_df)
    )
    assert year_df.collect() == [
        r for r in report(spark, location).collect() if r.year == 2020
    ]


def test_report_prunes_unused_columns(spark, location):
    plan = physical_plan(reports.institution_counts(spark, location))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "unitid:bigint,control:smallint",
        "unitid:bigint,stabbr:string",
    ]


def test_top_ten_limit_is_applied_before_shuffle(spark, location):
    plan = physical_plan(reports.best_repayment(spark, location))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        *REPORTS,
        charts.chart_axis_ranges,
        stored.audit_warehouse,
        stored.fact_coverage,
        batch_losses.batch_outcomes,
        quarantine.rule_violation_summary,
        previews.correction_changes,
        previews.restated_counts,
        outcomes.repayment_peer_ranks,
        outcomes.selectivity_outcomes,
        tuition.tuition_as_of_year,
        tuition.tuition_subtotals,
    ],
)
def test_no_forced_broadcast_cross_join_or_python_udf(
    spark, awkward_dir, no_broadcast, job
):
    assert not re.search(
        "Broadcast|Cartesian|Python", physical_plan(job(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", [outcomes.repayment_peer_ranks, outcomes.selectivity_outcomes]
)
def test_rankings_do_not_join_on_group_key_alone(
    spark, sample_dir, configure, monkeypatch, job
):
    def get_final_plan(df) -> str:
        df.collect()
        return physical_plan(df).partition("== Initial Plan ==")[0]

    def spy_store(scratch, rows):
        plans.append(get_final_plan(rows))
        return original_store(scratch, rows)

    plans, original_store = [], Scratch.store
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    monkeypatch.setattr(Scratch, "store", spy_store)
    plan = get_final_plan(job(spark, sample_dir)) + "".join(plans)
    assert not re.search(r"Join \[(year|peers)#\d+\]", plan)
    # Only the per-block totals, which feed a window, are shuffled on the group key alone.
    for downstream in re.split(
        r"Exchange hashpartitioning\((?:year|peers)#\d+, \d+\)", plan
    )[:-1]:
        assert re.findall("Join|Window", downstream)[-1] == "Window"


def test_hot_key_is_aggregated_before_join(spark, awkward_dir, no_broadcast):
    plan = physical_plan(profile.orphan_institutions(spark, awkward_dir))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.rindex("partial_count") > plan_above_scan.rindex("Exchange")
