"""Patrons merged into persons, and quotes from transfer answers, also from made-up odd ones."""

import datetime

import pytest

from weft.plans import atelier, weather

from .conftest import compare_with_sql, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, scale):
    root = data_root(scale)
    compare_with_sql(weather.transfer_quotes_job(spark, root), weather.TRANSFER_QUOTES_SQL, root)
    if scale != "odd":
        compare_with_sql(atelier.merge_patrons_job(spark, root), atelier.MERGE_PATRONS_SQL, root)


def test_odd_answers(spark):
    # made-up answers: wrong types, no list, cut off, odd case
    rows = [(1, 200, '{"dispatchDate": "2024-02-30", "currency": 7, "routes": [{"destinationId": "4", "days": 2.5, "price": "9"}, 5, null]}'),
            (2, 200, '{"routes": {"price": 1}}'), (3, 200, '{"routes": [{"price": 1'), (4, 202, '{"routes": [{"price": 1}]}'), (5, 200, None),
            (6, 200, '{"Routes": [{"price": 1}]}'), (7, 200, '{"routes": []}'), (8, 200, "<html>"),
            (9, 200, '{"dispatchDate": "2024-02-03", "routes": [{"price": 3}, {"price": 2.5, "carrier": " \\u00e9 "}, {"price": 2.5}, '
                     '{"destinationId": 1, "price": 8, "days": 4}, {"destinationId": 1}]}')]
    found = sorted(map(tuple, weather.transfer_quotes(spark.createDataFrame(rows, "request_id long, status int, response string")).collect()))
    day = datetime.date(2024, 2, 3)
    assert found == [*((1, i, None, None, None, None, None, None, False) for i in range(3)),
                     (9, 0, day, None, None, None, 3.0, None, False), (9, 1, day, None, " é ", None, 2.5, None, True),
                     (9, 2, day, None, None, None, 2.5, None, True), (9, 3, day, 1, None, 4, 8.0, None, True),
                     (9, 4, day, 1, None, None, None, None, False)]


def test_persons_and_their_orders(spark):
    # made-up patrons
    day = datetime.date(2024, 1, 1)
    patrons = spark.createDataFrame([
        (5, " Ann  Lee", None, "8 (900) 1", None, day), (3, "ann lee ", None, "+7-900-1", "a@x", None), (9, "ANN LEE", "street", "7 900 1", "b@x", None),
        (2, "Ann Lee", None, None, None, None), (4, "Ann Lee", None, "no phone", None, None), (6, "Ann Lee", None, None, None, None)],
        "patron_id long, full_name string, address string, phone string, email string, registered_on date")
    when = datetime.datetime(2024, 1, 1)
    orders = spark.createDataFrame([(i, "pending", day, None, p, 1, 1, when + datetime.timedelta(i + later)) for i, p, later in
                                    ((1, 5, 0), (1, 9, 1), (2, 3, 0), (3, 77, 0))],
                                   "order_id long, status string, start_date date, end_date date, patron_id long, tailor_id long, model_id long, "
                                   "updated_at timestamp")
    people = atelier.person_ids(patrons)
    found = {r["patron_id"]: tuple(r)[1:] for r in atelier.merge_patrons(patrons, orders, people).collect()}
    assert found[3] == ("ann lee ", "+7-900-1", "street", "a@x", day, [5, 9], 2)
    assert set(found) == {2, 3, 4, 6} and found[2][-2:] == ([], 0)
    assert sorted(r["patron_id"] for r in atelier.move_orders(orders, people).collect()) == [3, 3, 3, 77]
