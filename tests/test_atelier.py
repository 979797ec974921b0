"""Atelier reports against DuckDB SQL over the same Parquet tables."""

import pytest

from weft.plans import atelier

from .conftest import compare_with_sql

CASES = [
    (atelier.order_current_state_job, atelier.ORDER_CURRENT_STATE_SQL, False),
    (atelier.client_directory_job, atelier.CLIENT_DIRECTORY_SQL, True),
    (atelier.experienced_masters_job, atelier.EXPERIENCED_MASTERS_SQL, False),
    (atelier.models_by_season_job, atelier.MODELS_BY_SEASON_SQL, False),
    (atelier.order_details_job, atelier.ORDER_DETAILS_SQL, True),
    (atelier.orders_by_fabric_colour_job, atelier.ORDERS_BY_FABRIC_COLOUR_SQL, False),
    (atelier.client_payment_summary_job, atelier.CLIENT_PAYMENT_SUMMARY_SQL, True),
    (atelier.master_workload_job, atelier.MASTER_WORKLOAD_SQL, False),
    (atelier.premium_clients_job, atelier.PREMIUM_CLIENTS_SQL, False),
    (atelier.payroll_by_city_job, atelier.PAYROLL_BY_CITY_SQL, False),
    (atelier.assign_cost_ids_job, atelier.ASSIGN_COST_IDS_SQL, True),
    (atelier.master_efficiency_job, atelier.MASTER_EFFICIENCY_SQL, True),
    (atelier.model_popularity_job, atelier.MODEL_POPULARITY_SQL, True),
    (atelier.top_clients_job, atelier.TOP_CLIENTS_SQL, True),
    (atelier.order_lead_times_job, atelier.ORDER_LEAD_TIMES_SQL, False),
    (atelier.receivables_ageing_job, atelier.RECEIVABLES_AGEING_SQL, True),
    (atelier.fabric_requirements_job, atelier.FABRIC_REQUIREMENTS_SQL, True),
    (atelier.order_history_job, atelier.ORDER_HISTORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, ordered, scale):
    from .conftest import data_root
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root, ordered=ordered)
