"""Tests that check each query against its reference SQL on sample, edge-case and empty datasets.

The edge-case ("awkward") dataset uses the large-scale plans: salted, sliced and without broadcasts.
"""

import re
import threading
from contextlib import nullcontext

import pytest

from cambista.catalog import all_queries, get_reference_sql
from cambista.settings import SHUFFLE_PARTITIONS
from tests.ahead import submit_selected_cases
from tests.builders import LARGE_SCALE_CONF
from tests.comparison import get_physical_plan
from tests.plans import LABEL_KEY, recorded_plans

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

CONF_BY_DATASET = {
    "sample": {SHUFFLE_PARTITIONS: "3"},
    "awkward": LARGE_SCALE_CONF,
    "empty": {SHUFFLE_PARTITIONS: "1"},
}

# These queries register their table under a fixed name, so they must not run concurrently.
TABLE_REGISTERING_QUERIES = {
    "convert_donations_live_broker",
    "convert_donations_stream",
    "inspect_converted_table",
    "registered_output",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parametrize_cases(names: list[str], *datasets: str) -> pytest.MarkDecorator:
    cases = [(name, dataset) for dataset in datasets for name in names]
    return pytest.mark.parametrize("case", cases, ids="-".join)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    catalog_lock = threading.Lock()

    def run_query(case):
        name, dataset = case
        session = spark.newSession()
        for setting in (CONF_BY_DATASET[dataset] | {LABEL_KEY: str(case)}).items():
            session.conf.set(*setting)
        with catalog_lock if name in TABLE_REGISTERING_QUERIES else nullcontext():
            result_df = QUERIES[name](session, folders[dataset])
        return result_df.toArrow(), "\n".join(
            [*plans[str(case)], get_physical_plan(result_df)]
        )

    with recorded_plans(spark) as plans:
        yield submit_selected_cases(request, run_query)


@parametrize_cases(QUERIES_WITHOUT_SQL, "empty")
def test_query_without_sql_returns_no_rows_for_empty_input(case, results):
    table, _ = results[case].result()
    assert table.num_rows == 0


@parametrize_cases(list(QUERIES), "awkward")
def test_plan_has_no_unscalable_operators(case, results):
    _, plan = results[case].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "case, operator",
    [
        (("convert_donations_stream", "awkward"), "StreamingSymmetricHashJoin"),
        (("convert_asof_stream", "awkward"), "Window"),
        (("upsert_donation_ledger", "awkward"), "FullOuter"),
    ],
)
def test_recorded_plans_include_operators_upstream_of_stored_results(
    case, operator, results
):
    _, plan = results[case].result()
    assert operator in plan


@parametrize_cases(["refresh_daily_totals"], "sample")
def test_archive_is_scanned_once_for_all_weeks(case, results):
    _, plan = results[case].result()
    assert len(re.findall(r"FileScan.*amount_ars", plan)) == 1
