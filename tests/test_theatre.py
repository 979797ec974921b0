"""Theatre reports and batch changes against DuckDB SQL over the same tables."""

import datetime as dt

import pytest
from pyspark.sql import Row

from weft.plans import theatre

from .conftest import compare_with_sql, data_root, rows_of

CASES = [
    (theatre.performances_by_genre_job, theatre.PERFORMANCES_BY_GENRE_SQL, False),
    (theatre.performance_schedule_job, theatre.PERFORMANCE_SCHEDULE_SQL, True),
    (theatre.ticket_details_job, theatre.TICKET_DETAILS_SQL, False),
    (theatre.ticket_sales_job, theatre.TICKET_SALES_SQL, True),
    (theatre.undersold_performances_job, theatre.UNDERSOLD_PERFORMANCES_SQL, False),
    (theatre.active_spectators_job, theatre.ACTIVE_SPECTATORS_SQL, False),
    (theatre.actor_popularity_job, theatre.ACTOR_POPULARITY_SQL, False),
    (theatre.reprice_tickets_job, theatre.REPRICE_TICKETS_SQL, False),
    (theatre.minmax_scale_job, theatre.MINMAX_SCALE_SQL, False),
    (theatre.ticket_dedup_job, theatre.TICKET_DEDUP_SQL, False),
    (theatre.cascade_delete_job, theatre.CASCADE_DELETE_SQL, False),
    (theatre.book_seats_job, theatre.BOOK_SEATS_SQL, False),
    (theatre.double_booked_seats_job, theatre.DOUBLE_BOOKED_SEATS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, ordered, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root, ordered=ordered)


def _perf(pid, scheduled):
    return Row(performance_id=pid, title=f"show {pid}", genre="drama", duration=90, premier_date=dt.date(2024, 1, pid),
               base_price=10.0, producer="x", age_restriction=0, is_scheduled=scheduled)


def _ticket(tid, spectator, perf, seat, sector=1, price=100.0, used=False):
    return Row(ticket_id=tid, spectator_id=spectator, performance_id=perf, seat_num=seat, seat_row=1, sector=sector,
               pay_date=dt.date(2024, 1, 1), price=price, is_used=used, payment_type="card")


def test_booking_rules(spark):
    perfs = spark.createDataFrame([_perf(1, True), _perf(2, False), _perf(3, None)])
    specs = spark.createDataFrame([Row(spectator_id=1, full_name="a", email=None, phone=None, last_visit_date=None,
                                       registration_date=None, visits_count=None)],
                                  "spectator_id long, full_name string, email string, phone string, "
                                  "last_visit_date date, registration_date date, visits_count int")
    reqs = spark.createDataFrame([
        _ticket(10, 1, 1, 5),            # accepted
        _ticket(11, 1, 1, 5),            # same seat, later: seat
        _ticket(12, 1, 1, 6, sector=None),  # null sector is sector 1
        _ticket(9, 1, 1, 6),             # lower id wins seat 6
        _ticket(13, 99, 1, 7),           # unknown spectator
        _ticket(14, 1, 2, 1),            # cancelled show
        _ticket(15, 1, 3, 1),            # unknown schedule flag
        _ticket(16, 1, 4, 1),            # missing show
        _ticket(8, 99, 1, 5),            # invalid request does not hold the seat
    ])
    result = theatre.book_seats(reqs, perfs, specs, dt.date(2025, 5, 5))
    got = {r[0]: (r[1], r[2]) for r in rows_of(result.decisions)}
    assert got == {10: (True, None), 11: (False, "seat"), 12: (False, "seat"), 9: (True, None),
                   13: (False, "spectator"), 14: (False, "show"), 15: (False, "show"), 16: (False, "show"),
                   8: (False, "spectator")}
    nxt = result.spectators.collect()[0]
    assert nxt.visits_count == 2 and nxt.last_visit_date == dt.date(2025, 5, 5)


def test_reprice_rounds_half_even_in_decimals(spark):
    t = spark.createDataFrame([_ticket(1, 1, 1, 1, price=10.01), _ticket(2, 1, 1, 2, price=10.03),
                               _ticket(3, 1, 1, 3, sector=None), _ticket(4, 1, 1, 4, used=True),
                               _ticket(5, 1, 1, 5, sector=2)])
    got = {r.ticket_id: r.price for r in theatre.reprice_tickets(t).collect()}
    assert got == {1: 15.02, 2: 15.04, 3: 100.0, 4: 100.0, 5: 100.0}


def test_append_keeps_existing_ids(spark):
    specs = spark.createDataFrame([Row(spectator_id=1, full_name="a", email="e", phone="p",
                                       last_visit_date=dt.date(2024, 1, 1), registration_date=dt.date(2023, 1, 1),
                                       visits_count=3)])
    batch = spark.createDataFrame([Row(spectator_id=1, full_name="b", email=None, phone="q")],
                                  "spectator_id long, full_name string, email string, phone string")
    out = theatre.append_spectators(specs, batch, dt.date(2025, 1, 2)).orderBy("full_name").collect()
    assert len(out) == 2
    assert out[1].registration_date == dt.date(2025, 1, 2) and out[1].visits_count == 0
    assert out[1].last_visit_date is None and out[0].visits_count == 3
