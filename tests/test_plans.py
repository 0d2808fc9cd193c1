"""Check the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from aforo.catalog import JOBS
from aforo.operators.merge import find_new_rows
from aforo.runtime import CHECKPOINT_DIR, get_checkpoint_dir
from aforo.sources.tables import read_consumption, read_table
from aforo.warehouse import members
from tests.support import get_query_plan


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_period_summary_prunes_columns_and_pushes_down_filters(spark, awkward_data):
    plan = get_query_plan(JOBS["period_summary"](spark, awkward_data))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))
    )
    assert sorted(scanned_columns) == sorted(
        "fecha_referencia alcaldia colonia indice_des consumo_total consumo_prom"
        " fecha_hora temperatura lluvia".split()
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(colonia\)", plan)


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("borough_by_period", 1, 1),
        ("use_type_mix", 1, 1),
        ("neighbourhood_year_over_year", 1, 2),
        ("period_summary", 2, 4),
        ("dashboard_kpis", 2, 4),
        ("weather_gaps", 2, 3),
        ("foreign_key_violations", 8, 1),
    ],
)
def test_partial_aggregation_runs_in_jvm_before_first_shuffle(
    spark, awkward_data, name, scans, shuffles
):
    operators = get_plan_operators(JOBS[name](spark, awkward_data))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert not [op for op in operators if re.search("Python|Cartesian|NestedLoop", op)]


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_data):
    operators = get_plan_operators(
        JOBS["top_neighbourhoods_per_borough"](spark, awkward_data)
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_members_are_deduplicated_before_joining_existing_dimension(
    spark, awkward_data
):
    incoming_df = members.tiers(read_consumption(spark, awkward_data))
    existing_df = read_table(spark, awkward_data, "old_dim_indice_des")
    operators = get_plan_operators(
        find_new_rows(existing_df, incoming_df, ["indice_des"])
    )
    assert "HashAggregate" not in operators[operators.index("BroadcastHashJoin") :]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
