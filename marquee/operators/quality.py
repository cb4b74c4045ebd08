"""Audit of the marketplace and flight snapshots against their database rules.

Each rule becomes a filter, a grouped count or an anti join; the result lists one row per
(table, rule, key) violated, so a rule broken by many rows never collects them in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns each table must fill (the rest may be NULL).
REQUIRED = {
    "products": ["id", "name", "price", "stock", "category", "status", "created_at", "updated_at"],
    "promo_codes": ["id", "code", "discount_type", "discount_value", "max_uses", "valid_from", "valid_until"],
    "market_orders": ["id", "user_id", "status", "total_amount"],
    "order_items": ["id", "order_id", "product_id", "quantity", "price_at_order"],
    "user_operations": ["id", "user_id", "operation_type"],
    "flights": ["id", "flight_number", "airline", "origin", "destination", "departure_time", "arrival_time",
                "total_seats", "available_seats", "price", "status"],
    "seat_reservations": ["id", "flight_id", "booking_id", "seat_count", "status", "created_at", "updated_at"],
    "bookings": ["id", "user_id", "flight_id", "passenger_name", "passenger_email", "seat_count", "total_price",
                 "status", "created_at", "updated_at"],
}
# Row checks: (table, rule name, condition that must hold when its inputs are not NULL).
CHECKS = [
    ("products", "price_positive", "price > 0"),
    ("products", "stock_nonneg", "stock >= 0"),
    ("flights", "price_positive", "price > 0"),
    ("flights", "total_seats_positive", "total_seats > 0"),
    ("flights", "available_nonneg", "available_seats >= 0"),
    ("flights", "available_le_total", "available_seats <= total_seats"),
    ("seat_reservations", "seat_count_positive", "seat_count > 0"),
    ("bookings", "seat_count_positive", "seat_count > 0"),
    ("bookings", "total_price_positive", "total_price > 0"),
]
# Unique keys beyond each table's first column.
UNIQUE = [("promo_codes", ["code"]), ("flights", ["flight_number", "departure_time"]),
          ("seat_reservations", ["booking_id"])]
# Foreign keys: (table, column, referenced table); the referenced column is its id.
FOREIGN = [("order_items", "order_id", "market_orders"), ("order_items", "product_id", "products"),
           ("market_orders", "promo_code_id", "promo_codes"), ("seat_reservations", "flight_id", "flights")]


def _rows(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), key.cast("string").alias("key"))


def _row_rules(table: str, df: DataFrame) -> DataFrame:
    """NOT NULL and CHECK rules of one table in a single scan: one row per (row, failed rule)."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table]]
    rules += [(f"check:{name}", F.coalesce(F.expr(f"NOT ({cond})"), F.lit(False)))
              for t, name, cond in CHECKS if t == table]
    failed = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]), lambda x: x.isNotNull())
    return df.select(F.col(df.columns[0]).cast("string").alias("key"), F.explode(failed).alias("rule")).select(
        F.lit(table).alias("table"), "rule", "key")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violated NOT NULL, CHECK, UNIQUE or foreign-key rule.

    ``key`` is the offending row's first column, or the duplicated value for unique rules
    (columns joined by ``|``).  NULL never breaks a check and a NULL foreign key passes.
    """
    parts = [_row_rules(table, tables[table]) for table in REQUIRED]
    uniques = [(t, [tables[t].columns[0]]) for t in REQUIRED] + UNIQUE
    for table, columns in uniques:
        df = tables[table].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in columns])
        dup = df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(_rows(dup, table, "unique:" + "|".join(columns), F.col("key")))
    for table, column, target in FOREIGN:
        df = tables[table]
        ids = tables[target].select(F.col("id").alias(column)).where(F.col(column).isNotNull()).distinct()
        orphans = df.where(F.col(column).isNotNull()).join(ids, column, "left_anti")
        parts.append(_rows(orphans, table, f"fk:{column}", F.col(df.columns[0])))
    return reduce(DataFrame.unionByName, parts).distinct()


def _audit_sql() -> str:
    """DuckDB SQL for the audit, one SELECT per rule over the tables registered by name."""
    first = {"products": "id", "promo_codes": "id", "market_orders": "id", "order_items": "id",
             "user_operations": "id", "flights": "id", "seat_reservations": "id", "bookings": "id"}
    parts = []
    for table, columns in REQUIRED.items():
        for column in columns:
            parts.append(f"SELECT '{table}' AS \"table\", 'not_null:{column}' AS rule, "
                         f"CAST({first[table]} AS VARCHAR) AS key FROM {table} WHERE {column} IS NULL")
    for table, rule, cond in CHECKS:
        parts.append(f"SELECT '{table}', 'check:{rule}', CAST({first[table]} AS VARCHAR) FROM {table} "
                     f"WHERE NOT ({cond})")
    for table, columns in [(t, [first[t]]) for t in REQUIRED] + UNIQUE:
        key = " || '|' || ".join(
            f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c.endswith("_time") else f"CAST({c} AS VARCHAR)" for c in columns)
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in columns)
        parts.append(f"SELECT '{table}', 'unique:{'|'.join(columns)}', {key} FROM {table} WHERE {not_null} "
                     f"GROUP BY {', '.join(columns)} HAVING count(*) > 1")
    for table, column, target in FOREIGN:
        parts.append(f"SELECT '{table}', 'fk:{column}', CAST({first[table]} AS VARCHAR) FROM {table} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


# Reference SQL (DuckDB) over the tables registered under their own names.
CHECK_CONSTRAINTS_SQL = _audit_sql()
