"""Batches of one kind of order request: creates, cancellations or amendments, as if one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.checks import first_failure
from marquee.operators import orders as od
from marquee.plans.order_batch import TABLES, BatchInputs, order_batch_state, order_state_rows, priced_verdicts
from marquee.session import checkpoint_root, new_work_dir
from marquee.sources.tables import read_table, write_tables


def place_orders(requests: DataFrame, products: DataFrame, promos: DataFrame, orders: DataFrame,
                 operations: DataFrame) -> tuple[DataFrame, BatchInputs]:
    """Verdicts and amounts of a batch of creates applied one at a time in ``seq`` order."""
    no_items = requests.sparkSession.createDataFrame([], "order_id string, product_id string, quantity int")
    inputs = BatchInputs(requests.where("kind = 'create'"), products, promos, orders, no_items, operations)
    return priced_verdicts(inputs).drop("order_id", "promo_dropped"), inputs


def placement_state(result: DataFrame, inputs: BatchInputs, products: DataFrame, promos: DataFrame,
                    orders: DataFrame, items: DataFrame, operations: DataFrame) -> dict[str, DataFrame]:
    """New orders, lines, stock, promo uses and operations after the accepted creates."""
    return order_batch_state(result.withColumn("promo_dropped", F.lit(False)), inputs, products, promos, orders, items, operations)


def cancel_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Verdict per cancel: the first valid cancel of an open order wins, later ones find it closed."""
    reqs = od.distinct_requests(requests, ["cancel"])
    target = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("_owner"), F.col("status").alias("_st"))
    j = reqs.join(target, "order_id", "left")
    static = first_failure(
        (F.col("order_id").isNull() | F.col("user_id").isNull(), od.VALIDATION_ERROR),
        (F.col("_owner").isNull(), od.ORDER_NOT_FOUND),
        (F.col("_owner") != F.col("user_id"), od.ORDER_OWNERSHIP_VIOLATION))
    j = j.withColumn("_static", static)
    first = (j.where(F.col("_static").isNull()).groupBy("order_id")
             .agg(F.min(F.struct("seq", "request_id")).alias("_first")))
    j = j.join(first, "order_id", "left")
    is_first = (F.col("_first.seq") == F.col("seq")) & (F.col("_first.request_id") == F.col("request_id"))
    error = F.coalesce(F.col("_static"), F.when(~(F.col("_st").isin(od.OPEN_ORDER_STATUSES) & is_first),
                                                F.lit(od.INVALID_STATE_TRANSITION)))
    return j.select("request_id", "seq", "order_id", error.alias("error_code"), "requested_at")


def cancellation_state(verdicts: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                       promos: DataFrame) -> dict[str, DataFrame]:
    """Orders set to CANCELED, their lines' quantities restocked and promo uses returned (floor 0)."""
    ok = verdicts.where(F.col("error_code").isNull()).select("order_id", F.col("requested_at").alias("_at"))
    new_orders = (orders.join(ok.withColumnRenamed("order_id", "id"), "id", "left")
                  .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("CANCELED")).otherwise(F.col("status")))
                  .withColumn("updated_at", F.coalesce("_at", "updated_at")).drop("_at"))
    back = (items.join(ok, "order_id", "left_semi").groupBy(F.col("product_id").alias("id"))
            .agg(F.sum("quantity").alias("_back")))
    new_products = (products.join(back, "id", "left")
                    .withColumn("stock", (F.col("stock") + F.coalesce("_back", F.lit(0))).cast("int")).drop("_back"))
    returned = (orders.join(ok.withColumnRenamed("order_id", "id"), "id", "left_semi")
                .where(F.col("promo_code_id").isNotNull())
                .groupBy(F.col("promo_code_id").alias("id")).agg(F.count(F.lit(1)).alias("_n")))
    new_promos = (promos.join(returned, "id", "left")
                  .withColumn("current_uses", F.when(F.col("_n").isNotNull(),
                                                     F.greatest(F.coalesce("current_uses", F.lit(0)) - F.col("_n"), F.lit(0)))
                              .otherwise(F.col("current_uses")).cast("int")).drop("_n"))
    return {"market_orders": new_orders, "products": new_products, "promo_codes": new_promos}


def amend_orders(requests: DataFrame, products: DataFrame, promos: DataFrame, orders: DataFrame,
                 items: DataFrame, operations: DataFrame) -> tuple[DataFrame, BatchInputs]:
    """Verdicts and new amounts of a batch of amendments applied one at a time in ``seq`` order.

    An accepted amendment returns the order's current lines to stock, takes its new lines
    (unmerged, at current prices), keeps the order's promo only while it is marked active and still
    usable (its own use counts toward the cap; a NULL minimum is 0) and otherwise drops it and
    returns the use.
    """
    inputs = BatchInputs(requests.where("kind = 'amend'"), products, promos, orders, items, operations)
    return priced_verdicts(inputs), inputs


def _place(spark: SparkSession, root: str, output: str | None) -> tuple[DataFrame, dict[str, DataFrame]]:
    requests, products, promos, orders, items, operations = (read_table(spark, root, n) for n in TABLES)
    result, inputs = place_orders(requests, products, promos, orders, operations)
    state = placement_state(result, inputs, products, promos, orders, items, operations)
    return result, write_tables(state, output or new_work_dir(spark, "order-state"))


def place_orders_job(spark, root, output=None):
    """Verdicts of the batch; the new tables go to the new folder ``output``."""
    return _place(spark, root, output)[0]


def order_state_after_placement_job(spark, root, output=None):
    """The marketplace tables after the batch of creates, stacked into one."""
    return order_state_rows(_place(spark, root, output)[1])


def cancel_orders_job(spark, root, output=None):
    """Verdicts of the cancellations; the changed tables go to the new folder ``output``."""
    requests, products, promos, orders, items, _ = (read_table(spark, root, n) for n in TABLES)
    checkpoint_root(spark)
    verdicts = cancel_orders(requests, orders).checkpoint()
    write_tables(cancellation_state(verdicts, orders, items, products, promos), output or new_work_dir(spark, "order-state"))
    return verdicts.drop("requested_at")


def amend_orders_job(spark, root, output=None):
    """Verdicts and new amounts of the amendments; the new tables go to the new folder ``output``."""
    requests, *snapshots = (read_table(spark, root, n) for n in TABLES)
    verdicts, inputs = amend_orders(requests, *snapshots)
    write_tables(order_batch_state(verdicts, inputs, *snapshots), output or new_work_dir(spark, "order-state"))
    return verdicts


def amend_orders_verdicts_job(spark, root):
    """Verdicts and new amounts of the batch's amendments."""
    return amend_orders(*(read_table(spark, root, n) for n in TABLES))[0]


# Reference SQL (DuckDB) over the tables registered under their own names.
CANCEL_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM order_requests WHERE kind = 'cancel'),
j AS (SELECT r.request_id, r.seq, r.order_id, o.status,
             CASE WHEN r.order_id IS NULL OR r.user_id IS NULL THEN 'VALIDATION_ERROR'
                  WHEN o.id IS NULL THEN 'ORDER_NOT_FOUND'
                  WHEN o.user_id <> r.user_id THEN 'ORDER_OWNERSHIP_VIOLATION' END AS static_error
      FROM r LEFT JOIN market_orders o ON o.id = r.order_id),
f AS (SELECT request_id, row_number() OVER (PARTITION BY order_id ORDER BY seq, request_id) AS rn
      FROM j WHERE static_error IS NULL)
SELECT j.request_id, j.seq, j.order_id,
       coalesce(j.static_error, CASE WHEN j.status IN ('CREATED', 'PAYMENT_PENDING') AND f.rn = 1 THEN NULL
                                     ELSE 'INVALID_STATE_TRANSITION' END) AS error_code
FROM j LEFT JOIN f USING (request_id)
"""
