"""Column predicates shared by the request validators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col: Column) -> Column:
    """NULL-safe test for an empty or all-white-space text (NULL counts as blank)."""
    return F.coalesce(col.rlike(r"^\s*$"), F.lit(True))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The code of the first check whose condition holds, else NULL."""
    out = F.lit(None).cast("string")
    for cond, code in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def explode_failures(df, id_columns: list[str], checks: list[tuple[str, Column]], name: str = "field"):
    """One row per (row, named check) whose value is a non-NULL problem text or true flag.

    ``checks`` pairs a name with either a boolean column (broken when true) or a string column
    (broken when not NULL, the string saying how).
    """
    entries = [F.struct(F.lit(n).alias(name), c.alias("problem")) for n, c in checks]
    kept = F.filter(F.array(*entries), lambda x: x["problem"].isNotNull())
    return df.select(*id_columns, F.explode(kept).alias("_f")).select(*id_columns, f"_f.{name}", "_f.problem")


def half_up_cents(col: Column) -> Column:
    """Round a decimal amount once to cents, halves away from zero, as decimal(12,2).

    An amount of ten billion or more does not fit that type and becomes NULL.
    """
    return F.round(col, 2).try_cast("decimal(12,2)")


def same_key_sets(a, b, key) -> bool:
    """Whether two small keyed sets are equal, in one job (a full outer join finds any difference)."""
    keys = [key] if isinstance(key, str) else list(key)
    left = a.select(*keys).withColumn("_a", F.lit(True))
    right = b.select(*keys).withColumn("_b", F.lit(True))
    return left.join(right, keys, "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()
