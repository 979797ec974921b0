"""Theatre box-office reports and batch table changes.

Tables: performances (``is_scheduled`` false means cancelled, null means unknown), cast_roles,
spectators and tickets. Ticket rows equal in ``ticket_id`` are re-sent copies, so reports count
distinct ticket ids. One performance can hold a large share of all tickets, so every per-show
figure is aggregated map-side before any join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import norm
from ..operators import relational as rel
from ..session import cut_lineage, work_dir
from ..sources.tables import Tables

TICKET_COLUMNS = ["ticket_id", "spectator_id", "performance_id", "seat_num", "seat_row", "sector", "pay_date",
                  "price", "is_used", "payment_type"]


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket id (repeated rows of one id are copies)."""
    return tickets.select(*TICKET_COLUMNS).dropDuplicates(["ticket_id"])


def _sales(tickets: DataFrame) -> DataFrame:
    """Distinct tickets sold and their revenue per performance id."""
    return (distinct_tickets(tickets).groupBy("performance_id")
            .agg(F.count(F.lit(1)).alias("tickets_sold"), F.sum("price").alias("total_revenue")))


def scheduled(performances: DataFrame) -> DataFrame:
    return performances.where(F.col("is_scheduled") == F.lit(True))


def performances_by_genre(performances: DataFrame, genre: str = "drama") -> DataFrame:
    """Scheduled performances whose genre matches, compared trimmed and case-insensitive."""
    return (scheduled(performances).where(norm("genre") == genre.strip().lower())
            .select("performance_id", "title", "genre", "premier_date", "base_price"))


def performances_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return performances_by_genre(Tables(spark, root).performances)


PERFORMANCES_BY_GENRE_SQL = """
SELECT performance_id, title, genre, premier_date, base_price FROM performances
WHERE is_scheduled AND lower(trim(genre)) = 'drama'
"""


def performance_schedule(performances: DataFrame) -> DataFrame:
    """Scheduled performances by premiere date (nulls last), with dd.MM.yyyy text and a Y/N flag."""
    return (scheduled(performances)
            .select("performance_id", "title", "genre", "premier_date",
                    F.date_format("premier_date", "dd.MM.yyyy").alias("date_text"),
                    F.when(F.col("is_scheduled"), F.lit("Y")).otherwise(F.lit("N")).alias("flag"))
            .orderBy(F.col("premier_date").asc_nulls_last(), "performance_id"))


def performance_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return performance_schedule(Tables(spark, root).performances)


PERFORMANCE_SCHEDULE_SQL = """
SELECT performance_id, title, genre, premier_date, strftime(premier_date, '%d.%m.%Y') AS date_text,
       CASE WHEN is_scheduled THEN 'Y' ELSE 'N' END AS flag
FROM performances WHERE is_scheduled
ORDER BY premier_date ASC NULLS LAST, performance_id
"""


def ticket_details(tickets: DataFrame, spectators: DataFrame, performances: DataFrame) -> DataFrame:
    """Distinct tickets with spectator name and show title, latest payment first (nulls first)."""
    return (distinct_tickets(tickets)
            .join(spectators.select("spectator_id", F.col("full_name").alias("spectator_name")), "spectator_id")
            .join(performances.select("performance_id", "title"), "performance_id")
            .select("ticket_id", "spectator_name", "title", "seat_row", "seat_num", "sector", "price", "pay_date",
                    "payment_type")
            .orderBy(F.col("pay_date").desc_nulls_first(), "ticket_id"))


def ticket_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ticket_details(t.tickets, t.spectators, t.performances)


DISTINCT_TICKETS_CTE = """
dt AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id) = 1)"""

TICKET_DETAILS_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}
SELECT dt.ticket_id, s.full_name AS spectator_name, p.title, dt.seat_row, dt.seat_num, dt.sector, dt.price,
       dt.pay_date, dt.payment_type
FROM dt JOIN spectators s ON s.spectator_id = dt.spectator_id JOIN performances p ON p.performance_id = dt.performance_id
ORDER BY dt.pay_date DESC NULLS FIRST, dt.ticket_id
"""


def ticket_sales(performances: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets sold and revenue per scheduled performance; unsold shows give 0 and null."""
    return (scheduled(performances).select("performance_id", "title", "premier_date")
            .join(_sales(tickets), "performance_id", "left")
            .select("performance_id", "title", "premier_date",
                    F.coalesce("tickets_sold", F.lit(0)).alias("tickets_sold"), "total_revenue")
            .orderBy(F.col("tickets_sold").desc(), "performance_id"))


def ticket_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ticket_sales(t.performances, t.tickets)


TICKET_SALES_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}
SELECT p.performance_id, p.title, p.premier_date, count(dt.ticket_id) AS tickets_sold, sum(dt.price) AS total_revenue
FROM performances p LEFT JOIN dt ON dt.performance_id = p.performance_id
WHERE p.is_scheduled
GROUP BY p.performance_id, p.title, p.premier_date
ORDER BY tickets_sold DESC, p.performance_id
"""


def undersold_performances(performances: DataFrame, tickets: DataFrame, threshold: int = 5) -> DataFrame:
    """Every performance, cancelled ones included, with fewer than ``threshold`` distinct tickets."""
    counted = (performances.select("performance_id", "title").join(_sales(tickets), "performance_id", "left")
               .select("performance_id", "title", F.coalesce("tickets_sold", F.lit(0)).alias("tickets_sold")))
    return counted.where(F.col("tickets_sold") < threshold)


def undersold_performances_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return undersold_performances(t.performances, t.tickets)


UNDERSOLD_PERFORMANCES_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}
SELECT p.performance_id, p.title, count(dt.ticket_id) AS tickets_sold
FROM performances p LEFT JOIN dt ON dt.performance_id = p.performance_id
GROUP BY p.performance_id, p.title HAVING count(dt.ticket_id) < 5
"""


def active_spectators(spectators: DataFrame, tickets: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Spectators holding at least ``min_tickets`` distinct tickets, with what they spent."""
    per = (distinct_tickets(tickets).groupBy("spectator_id")
           .agg(F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("total_spent"))
           .where(F.col("tickets") >= min_tickets))
    return (spectators.select("spectator_id", "full_name").join(per, "spectator_id")
            .select("spectator_id", "full_name", "tickets", "total_spent"))


def active_spectators_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_spectators(t.spectators, t.tickets)


ACTIVE_SPECTATORS_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}
SELECT s.spectator_id, s.full_name, count(*) AS tickets, sum(dt.price) AS total_spent
FROM dt JOIN spectators s ON s.spectator_id = dt.spectator_id
GROUP BY s.spectator_id, s.full_name HAVING count(*) >= 3
"""


def actor_popularity(roles: DataFrame, performances: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per actor over scheduled shows: role-ticket rows, mean role weight, revenue, distinct shows.

    The rows are those of roles joined to the show's distinct tickets (one row without a ticket
    for an unsold show). Instead of materialising that product, each role is weighted by its
    show's ticket count, which gives the same figures with one row per role.
    """
    sales = _sales(tickets)
    per_role = (roles.select("actor_id", "actor_name", "performance_id", "value")
                .join(scheduled(performances).select("performance_id"), "performance_id")
                .join(sales, "performance_id", "left")
                .withColumn("_rows", F.greatest(F.coalesce("tickets_sold", F.lit(0)), F.lit(1))))
    return (per_role.groupBy("actor_id")
            .agg(F.min("actor_name").alias("actor_name"),
                 F.sum("_rows").alias("performances_count"),
                 (F.sum(F.col("value") * F.col("_rows")) / F.sum("_rows")).alias("avg_role_value"),
                 F.sum("total_revenue").alias("total_revenue"),
                 F.countDistinct("performance_id").alias("distinct_performances")))


def actor_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return actor_popularity(t.cast_roles, t.performances, t.tickets)


ACTOR_POPULARITY_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}
SELECT r.actor_id, min(r.actor_name) AS actor_name, count(*) AS performances_count, avg(r.value) AS avg_role_value,
       sum(dt.price) AS total_revenue, count(DISTINCT r.performance_id) AS distinct_performances
FROM cast_roles r JOIN performances p ON p.performance_id = r.performance_id AND p.is_scheduled
LEFT JOIN dt ON dt.performance_id = r.performance_id
GROUP BY r.actor_id
"""


def reprice_tickets(tickets: DataFrame, sectors: Sequence[int] = (1,), multiplier: float = 1.5) -> DataFrame:
    """Next ticket state: unused tickets in ``sectors`` cost ``multiplier`` times more.

    The product is taken exactly in decimals and rounded half-even to cents. A null sector or
    null ``is_used`` is left alone.
    """
    hit = F.col("sector").isin(list(sectors)) & (F.col("is_used") == F.lit(False))
    new_price = F.bround(F.col("price").cast("decimal(20,4)") * F.lit(multiplier).cast("decimal(10,4)"), 2)
    return (distinct_tickets(tickets)
            .select("ticket_id", "sector", "is_used",
                    F.when(F.coalesce(hit, F.lit(False)), new_price.cast("double")).otherwise(F.col("price")).alias("price")))


def reprice_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    return reprice_tickets(Tables(spark, root).tickets)


REPRICE_TICKETS_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}
SELECT ticket_id, sector, is_used,
       CASE WHEN sector IN (1) AND is_used = false
            THEN CAST(round_even(CAST(price AS DECIMAL(20,4)) * CAST(1.5 AS DECIMAL(10,4)), 2) AS DOUBLE)
            ELSE price END AS price
FROM dt
"""


def minmax_prices(tickets: DataFrame) -> DataFrame:
    """Each distinct ticket's price scaled to [0, 1] over all tickets (0 when all prices are equal)."""
    dist = distinct_tickets(tickets).select("ticket_id", "price")
    lo, hi = dist.agg(F.min("price"), F.max("price")).first()
    span = (hi - lo) if hi is not None else 0.0
    scaled = F.lit(0.0) if not span else (F.col("price") - F.lit(lo)) / F.lit(span)
    return dist.select("ticket_id", "price", scaled.cast("double").alias("scaled"))


def minmax_scale_job(spark: SparkSession, root: str) -> DataFrame:
    return minmax_prices(Tables(spark, root).tickets)


MINMAX_SCALE_SQL = f"""
WITH {DISTINCT_TICKETS_CTE}, b AS (SELECT min(price) lo, max(price) hi FROM dt)
SELECT ticket_id, price, CASE WHEN hi = lo THEN 0.0 ELSE (price - lo) / (hi - lo) END AS scaled FROM dt, b
"""


def ticket_dedup(tickets: DataFrame) -> DataFrame:
    """One row per distinct whole ticket row; nulls compare equal."""
    return rel.drop_exact_duplicates(tickets.select(*TICKET_COLUMNS))


def ticket_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_dedup(Tables(spark, root).tickets)


TICKET_DEDUP_SQL = "SELECT DISTINCT " + ", ".join(TICKET_COLUMNS) + " FROM tickets"


# -- batch changes -----------------------------------------------------------------------------

def append_spectators(spectators: DataFrame, batch: DataFrame, as_of: _dt.date) -> DataFrame:
    """Next spectators table: existing rows plus the batch, registered ``as_of`` with no visits."""
    return rel.append_rows(
        spectators.select("spectator_id", "full_name", "email", "phone", "last_visit_date", "registration_date",
                          "visits_count"),
        batch.select("spectator_id", "full_name", "email", "phone"),
        {"registration_date": F.lit(as_of), "visits_count": F.lit(0)})


@dataclass
class CascadeResult:
    report: DataFrame
    performances: DataFrame
    tickets: DataFrame
    cast_roles: DataFrame


def cascade_delete(performances: DataFrame, tickets: DataFrame, roles: DataFrame) -> CascadeResult:
    """Delete cancelled performances (``is_scheduled`` false; null is kept) with their tickets and roles.

    The report counts, per deleted show, the ticket rows (repeats included) and role rows removed.
    """
    cancelled = performances.where(F.col("is_scheduled") == F.lit(False)).select("performance_id", "title")
    ids = cancelled.select("performance_id")
    t_counts = tickets.join(ids, "performance_id", "left_semi").groupBy("performance_id").agg(
        F.count(F.lit(1)).alias("tickets_deleted"))
    r_counts = roles.join(ids, "performance_id", "left_semi").groupBy("performance_id").agg(
        F.count(F.lit(1)).alias("roles_deleted"))
    report = (cancelled.join(t_counts, "performance_id", "left").join(r_counts, "performance_id", "left")
              .select("performance_id", "title",
                      F.coalesce("tickets_deleted", F.lit(0)).alias("tickets_deleted"),
                      F.coalesce("roles_deleted", F.lit(0)).alias("roles_deleted")))
    return CascadeResult(report,
                         performances.join(ids, "performance_id", "left_anti"),
                         tickets.join(ids, "performance_id", "left_anti"),
                         roles.join(ids, "performance_id", "left_anti"))


def cascade_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the next performances, tickets and cast_roles tables to a new folder; return the report."""
    t = Tables(spark, root)
    result = cascade_delete(t.performances, t.tickets, t.cast_roles)
    out = work_dir(spark, "cascade_delete")
    result.performances.write.mode("overwrite").parquet(f"{out}/performances")
    result.tickets.write.mode("overwrite").parquet(f"{out}/tickets")
    result.cast_roles.write.mode("overwrite").parquet(f"{out}/cast_roles")
    return result.report


CASCADE_DELETE_SQL = """
SELECT p.performance_id, p.title,
       (SELECT count(*) FROM tickets t WHERE t.performance_id = p.performance_id) AS tickets_deleted,
       (SELECT count(*) FROM cast_roles r WHERE r.performance_id = p.performance_id) AS roles_deleted
FROM performances p WHERE p.is_scheduled = false
"""


@dataclass
class BookingResult:
    decisions: DataFrame
    accepted_tickets: DataFrame
    spectators: DataFrame


def book_seats(requests: DataFrame, performances: DataFrame, spectators: DataFrame, as_of: _dt.date) -> BookingResult:
    """Replay booking requests (ticket rows) against the seat map.

    Checks, in order: the show exists and is scheduled (reason ``show``); no lower valid request
    holds the same seat (``seat``); the spectator exists (``spectator``). A null sector is the
    default sector 1 before the seat check. Spectators gain one visit per accepted request and
    a last visit date of ``as_of``.
    """
    req = (distinct_tickets(requests).withColumn("sector", F.coalesce("sector", F.lit(1))))
    shows = scheduled(performances).select("performance_id").withColumn("_show_ok", F.lit(True))
    people = spectators.select("spectator_id").withColumn("_spec_ok", F.lit(True))
    checked = (req.join(shows, "performance_id", "left").join(people, "spectator_id", "left")
               .withColumn("_show_ok", F.coalesce("_show_ok", F.lit(False)))
               .withColumn("_spec_ok", F.coalesce("_spec_ok", F.lit(False))))
    seat = ["performance_id", "sector", "seat_row", "seat_num"]
    winners = (checked.where(F.col("_show_ok") & F.col("_spec_ok"))
               .groupBy(*seat).agg(F.min("ticket_id").alias("_winner")))
    decided = checked.join(winners, seat, "left")
    taken = F.col("_winner").isNotNull() & (F.col("_winner") < F.col("ticket_id"))
    reason = (F.when(~F.col("_show_ok"), F.lit("show"))
              .when(taken, F.lit("seat"))
              .when(~F.col("_spec_ok"), F.lit("spectator")))
    # decisions, accepted tickets and the next spectators all read the decided rows: materialise
    # them once so the replay (dedup, existence joins, seat contest) runs a single time
    decided = cut_lineage(decided.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    decisions = decided.select("ticket_id", "accepted", "reason")
    accepted = decided.where(F.col("accepted")).select(*TICKET_COLUMNS)
    visits = accepted.groupBy("spectator_id").agg(F.count(F.lit(1)).alias("_new_visits"))
    nxt = (spectators.join(visits, "spectator_id", "left")
           .withColumn("visits_count", (F.coalesce("visits_count", F.lit(0)) + F.coalesce("_new_visits", F.lit(0)))
                       .cast("int"))
           .withColumn("last_visit_date", F.when(F.col("_new_visits") > 0, F.lit(as_of)).otherwise(F.col("last_visit_date")))
           .select(*spectators.columns))
    return BookingResult(decisions, accepted, nxt)


BOOKING_DATE = _dt.date(2026, 1, 1)


def book_seats_job(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted tickets and the next spectators table; return every request's decision."""
    t = Tables(spark, root)
    result = book_seats(t.tickets, t.performances, t.spectators, BOOKING_DATE)
    out = work_dir(spark, "book_seats")
    result.accepted_tickets.write.mode("overwrite").parquet(f"{out}/tickets")
    result.spectators.write.mode("overwrite").parquet(f"{out}/spectators")
    return result.decisions


BOOK_SEATS_SQL = f"""
WITH {DISTINCT_TICKETS_CTE},
req AS (
  SELECT dt.ticket_id, dt.performance_id, coalesce(dt.sector, 1) AS sector, dt.seat_row, dt.seat_num,
         EXISTS (SELECT 1 FROM performances p WHERE p.performance_id = dt.performance_id AND p.is_scheduled) AS show_ok,
         EXISTS (SELECT 1 FROM spectators s WHERE s.spectator_id = dt.spectator_id) AS spec_ok
  FROM dt
),
win AS (
  SELECT performance_id, sector, seat_row, seat_num, min(ticket_id) AS winner
  FROM req WHERE show_ok AND spec_ok GROUP BY 1, 2, 3, 4
),
dec AS (
  SELECT r.ticket_id,
         CASE WHEN NOT r.show_ok THEN 'show'
              WHEN w.winner IS NOT NULL AND w.winner < r.ticket_id THEN 'seat'
              WHEN NOT r.spec_ok THEN 'spectator' END AS reason
  FROM req r LEFT JOIN win w USING (performance_id, sector, seat_row, seat_num)
)
SELECT ticket_id, reason IS NULL AS accepted, reason FROM dec
"""


# -- seats sold twice ------------------------------------------------------------------------

def double_booked_seats(tickets: DataFrame) -> DataFrame:
    """Seats (performance, sector, row, number) held by more than one distinct ticket.

    A null sector is the default sector 1. Grouping is per seat, so a performance holding a
    large share of all tickets still spreads over many groups, combined map-side first.
    """
    seats = distinct_tickets(tickets).select(
        "performance_id", F.coalesce("sector", F.lit(1)).alias("sector"), "seat_row", "seat_num", "ticket_id")
    return (seats.groupBy("performance_id", "sector", "seat_row", "seat_num")
            .agg(F.count(F.lit(1)).alias("tickets"), F.min("ticket_id").alias("first_ticket_id"),
                 F.max("ticket_id").alias("last_ticket_id"))
            .where(F.col("tickets") > 1))


def double_booked_seats_job(spark: SparkSession, root: str) -> DataFrame:
    return double_booked_seats(Tables(spark, root).tickets)


DOUBLE_BOOKED_SEATS_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, performance_id, coalesce(sector, 1) AS sector, seat_row, seat_num FROM tickets)
SELECT performance_id, sector, seat_row, seat_num, count(*), min(ticket_id), max(ticket_id)
FROM t GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""


# -- returning spectators ------------------------------------------------------------------------

def spectator_retention(tickets: DataFrame) -> DataFrame:
    """Of the spectators who first bought a ticket in a month, how many bought again in each later month.

    Tickets without a payment date are left out. Months without buyers have no row.
    """
    months = (tickets.where("pay_date IS NOT NULL")
              .select("spectator_id", F.trunc("pay_date", "month").alias("month")).distinct())
    cohorts = months.groupBy("spectator_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.months_between("month", "cohort_month")).cast("int")
    return (months.join(cohorts, "spectator_id").groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("buyers")).join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("share")))


def spectator_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return spectator_retention(Tables(spark, root).tickets)


SPECTATOR_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT spectator_id, CAST(date_trunc('month', pay_date) AS DATE) AS month FROM tickets WHERE pay_date IS NOT NULL),
f AS (SELECT spectator_id, min(month) AS cohort FROM m GROUP BY 1), s AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER), size, count(*), count(*) / size
FROM m JOIN f USING (spectator_id) JOIN s USING (cohort) GROUP BY 1, 2, 3
"""
