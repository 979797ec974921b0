"""Data-quality jobs over the atelier and theatre tables: references, constraints and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import integrity as ig
from ..session import work_dir
from ..sources.tables import Tables

REFERENCES = [
    ig.Reference("tailoring_orders", "patron_id", "patrons", "patron_id"),
    ig.Reference("tailoring_orders", "tailor_id", "tailors", "tailor_id"),
    ig.Reference("tailoring_orders", "model_id", "garment_models", "model_id"),
    ig.Reference("order_costs", "order_id", "tailoring_orders", "order_id"),
    ig.Reference("material_uses", "order_id", "tailoring_orders", "order_id"),
    ig.Reference("material_uses", "fabric_id", "fabrics", "fabric_id"),
    ig.Reference("tickets", "spectator_id", "spectators", "spectator_id"),
    ig.Reference("tickets", "performance_id", "performances", "performance_id"),
    ig.Reference("cast_roles", "performance_id", "performances", "performance_id"),
]


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = {r.child_table for r in REFERENCES} | {r.parent_table for r in REFERENCES}
    return ig.orphan_references({n: getattr(t, n) for n in names}, REFERENCES)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.child_table}' AS child_table, '{r.child_column}' AS child_column, "
    f"CAST(c.{'order_id' if r.child_table == 'tailoring_orders' else _k} AS BIGINT) AS child_key, "
    f"CAST(c.{r.child_column} AS BIGINT) AS missing_value FROM {r.child_table} c "
    f"WHERE c.{r.child_column} IS NOT NULL AND c.{r.child_column} NOT IN "
    f"(SELECT {r.parent_column} FROM {r.parent_table} WHERE {r.parent_column} IS NOT NULL)"
    for r, _k in [(r, {"order_costs": "cost_id", "material_uses": "use_id", "tickets": "ticket_id",
                       "cast_roles": "role_id", "tailoring_orders": "order_id"}[r.child_table]) for r in REFERENCES])

SEASONS = ["wn", "sp", "sm", "au"]
COST_STATUSES = ["paid", "partial", "unpaid"]
PAYMENT_TYPES = ["card", "cash"]


def constraint_rules(t: Tables) -> list[tuple[str, DataFrame, list[ig.Rule]]]:
    return [
        ("tailors", t.tailors, [ig.not_null("tailor_id"), ig.in_range("exp", 0, 255)]),
        ("garment_models", t.garment_models, [ig.not_null("model_id"), ig.allowed("season", SEASONS)]),
        ("fabrics", t.fabrics, [ig.not_null("fabric_id"), ig.in_range("amount", 0, 4294967295)]),
        ("order_costs", t.order_costs, [ig.not_null("cost_id"), ig.allowed("status", COST_STATUSES)]),
        ("tickets", t.tickets, [ig.not_null("ticket_id"), ig.not_null("spectator_id"), ig.not_null("performance_id"),
                                ig.not_null("seat_num"), ig.not_null("seat_row"), ig.not_null("price"),
                                ig.allowed("payment_type", PAYMENT_TYPES)]),
        ("performances", t.performances, [ig.not_null("performance_id")]),
    ]


def check_constraints_job(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One line per violating row and rule of the atelier and theatre tables.

    The full rows go with the rule they break to one folder per table under ``quarantine``, by
    default a new one in the work folder; the report is read from there.
    """
    folder, parts = quarantine or work_dir(spark, "quarantine"), []
    for name, df, rules in constraint_rules(Tables(spark, root)):
        rows = ig.violating_rows(df, rules, df.columns[0])
        rows.write.parquet(f"{folder}/{name}")
        parts.append(ig.constraint_violations(name, spark.read.schema(rows.schema).parquet(f"{folder}/{name}"), df.columns[0]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unique_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, 'unique' AS rule, '{key}' AS column_name, CAST({key} AS BIGINT) AS row_key "
            f"FROM {table} WHERE {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)")


def _rule_sql(table: str, key: str, rule: str, column: str, cond: str) -> str:
    return (f"SELECT '{table}', '{rule}', '{column}', CAST({key} AS BIGINT) FROM {table} WHERE {cond}")


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join([
    _unique_sql("tailors", "tailor_id"), _rule_sql("tailors", "tailor_id", "not_null", "tailor_id", "tailor_id IS NULL"),
    _rule_sql("tailors", "tailor_id", "range", "exp", "exp < 0 OR exp > 255"),
    _unique_sql("garment_models", "model_id"),
    _rule_sql("garment_models", "model_id", "not_null", "model_id", "model_id IS NULL"),
    _rule_sql("garment_models", "model_id", "allowed_values", "season", "season NOT IN ('wn', 'sp', 'sm', 'au')"),
    _unique_sql("fabrics", "fabric_id"), _rule_sql("fabrics", "fabric_id", "not_null", "fabric_id", "fabric_id IS NULL"),
    _rule_sql("fabrics", "fabric_id", "range", "amount", "amount < 0 OR amount > 4294967295"),
    _unique_sql("order_costs", "cost_id"), _rule_sql("order_costs", "cost_id", "not_null", "cost_id", "cost_id IS NULL"),
    _rule_sql("order_costs", "cost_id", "allowed_values", "status", "status NOT IN ('paid', 'partial', 'unpaid')"),
    _unique_sql("tickets", "ticket_id"),
    *[_rule_sql("tickets", "ticket_id", "not_null", c, f"{c} IS NULL")
      for c in ["ticket_id", "spectator_id", "performance_id", "seat_num", "seat_row", "price"]],
    _rule_sql("tickets", "ticket_id", "allowed_values", "payment_type", "payment_type NOT IN ('card', 'cash')"),
    _unique_sql("performances", "performance_id"),
    _rule_sql("performances", "performance_id", "not_null", "performance_id", "performance_id IS NULL"),
])

PROFILED = ["patrons", "tailoring_orders", "tickets", "observations"]


def profile_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [ig.profile(name, getattr(t, name)) for name in PROFILED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOGUE_TABLES = ["patrons", "tailors", "garment_models", "fabrics", "tailoring_orders", "order_costs",
                    "material_uses"]


def catalogue_tables_job(spark: SparkSession, root: str, database: str = "atelier") -> DataFrame:
    """Load the atelier tables into managed tables sorted by their first column; report row counts."""
    from ..sources import catalogue

    t = Tables(spark, root)
    for name in CATALOGUE_TABLES:
        catalogue.load_sorted(spark, database, name, getattr(t, name))
    listed = set(catalogue.list_tables(spark, database))
    return catalogue.row_counts(spark, database, [n for n in CATALOGUE_TABLES if n in listed])


CATALOGUE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in CATALOGUE_TABLES)
