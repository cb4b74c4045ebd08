"""Creates, cancellations and amendments of orders applied together, as if one at a time.

Requests affect each other only through something they share: a user, an order, or a product or promo
code that can run out within the batch.  A product whose stock covers all demand couples nobody.
So the batch is split into conflict groups, and each task settles whole groups one request after the
other (``order_fold``).

A group too large for a task, such as all orders of one scarce product, is cut into slices of consecutive
requests.  Rounds settle them in order; each takes over what earlier ones changed of the users, orders,
products and promos that its own requests name.  So the number of rounds depends on the size of the
group, not on how long a chain of requests hang on each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.checks import half_up_cents
from marquee.operators import orders as od
from marquee.operators.components import connected_components
from marquee.operators.order_fold import FOLD_SCHEMA, SLICE_SCHEMA, fold_orders, fold_slice
from marquee.operators.prefix import prefix_totals
from marquee.session import checkpoint_root, new_work_dir
from marquee.sources.storage import make_folder
from marquee.sources.tables import read_table, stack_tables, stored, write_tables

KINDS = ["create", "cancel", "amend"]
# Requests and their lines that one task settles in a few seconds.
GROUP_ROWS = 200_000
# The same of larger groups, which are settled slice by slice.
SLICE_ROWS = 200_000


class BatchInputs:
    """Everything about the requests that does not depend on other requests' verdicts.

    ``requests`` has one row per request: its own lines, the order it names as that stands before the
    batch, the terms of that order's promo (a create's order is its own), and the user's open orders.
    """

    def __init__(self, requests: DataFrame, products: DataFrame, promos: DataFrame, orders: DataFrame,
                 items: DataFrame, operations: DataFrame):
        checkpoint_root(requests.sparkSession)
        create, cancel, amend = (F.col("kind") == kind for kind in KINDS)
        broken = reduce(lambda left, right: left | right, [F.coalesce(rule, F.lit(False)) for _, rule in od.request_rules()])
        codes = promos.select(F.col("code").alias("promo_code"), F.col("id").alias("_code_promo"))
        reqs = stored(od.distinct_requests(requests, KINDS).withColumn(
            "_invalid", F.when(cancel, F.col("order_id").isNull() | F.col("user_id").isNull()).otherwise(broken))
            .join(codes, "promo_code", "left"), "order-requests")
        users = reqs.where("user_id is not null").select("user_id").distinct()
        last = od.last_operation_before(reqs.where(~cancel & F.col("user_id").isNotNull()),
                                        operations.join(users, "user_id", "left_semi"))
        open_orders = (orders.where(F.col("status").isin(od.OPEN_ORDER_STATUSES)).join(users, "user_id", "left_semi")
                       .groupBy("user_id").agg(F.count("*").alias("_open0")))

        catalog = products.select(F.col("id").alias("product_id"), F.col("status").alias("_pstatus"),
                                  F.col("stock").cast("long").alias("stock"), "price")
        lines = (reqs.where(~cancel & ~F.col("_invalid")).select("request_id", "kind", F.posexplode("items").alias("line", "it"))
                 .select("request_id", "kind", "line", "it.product_id", F.col("it.quantity").cast("long").alias("quantity"))
                 .join(catalog, "product_id", "left")
                 .withColumn("_reason", F.when(F.col("_pstatus").isNull(), F.lit(od.PRODUCT_NOT_FOUND))
                             .when(F.col("_pstatus") != "ACTIVE", F.lit(od.PRODUCT_INACTIVE))))
        # The first bad line of an amendment decides its error, the smallest bad product id that of a create.
        place = F.when(amend, F.col("line")).alias("place")
        ordered = lines.groupBy("request_id").agg(
            F.min(F.when(F.col("_reason").isNotNull(), F.struct(place, "product_id", "_reason"))).alias("_bad"),
            F.sum(F.col("price") * F.col("quantity")).cast(od.SUBTOTAL).alias("subtotal"),
            F.sort_array(F.collect_list(F.struct("line", "product_id", "quantity", "stock", "price"))).alias("lines"))

        # The order that a cancel or amendment names: one of the snapshot, or one that a create of this batch makes.
        named = reqs.where(~create & F.col("order_id").isNotNull()).select("order_id").distinct()
        snapshot = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("_held_by"), F.col("status").alias("_status"),
                                 F.col("promo_code_id").alias("_held_promo"))
        held = (items.join(named, "order_id", "left_semi").groupBy("order_id", "product_id")
                .agg(F.sum("quantity").cast("long").alias("quantity"))
                .groupBy("order_id").agg(F.collect_list(F.struct("product_id", "quantity")).alias("held")))
        made = reqs.where(create & ~F.col("_invalid")).select(
            F.col("request_id").alias("order_id"), F.col("user_id").alias("_made_by"), F.col("_code_promo").alias("_made_promo"))
        targets = (named.join(snapshot, "order_id", "left").join(made, "order_id", "left").join(held, "order_id", "left"))
        is_made = F.col("_held_by").isNull() & F.col("_made_by").isNotNull()
        terms = promos.select(F.col("id").alias("_promo0"), "discount_type", "discount_value", "min_order_amount", "max_uses",
                              "current_uses", "valid_from", "valid_until", "active")
        since_last = F.unix_micros("requested_at") - F.unix_micros("last_operation_at")
        self.requests = stored(
            reqs.join(last, "request_id", "left").join(ordered, "request_id", "left").join(open_orders, "user_id", "left")
            .join(targets.withColumn("_is_target", F.lit(True)), "order_id", "left")
            .withColumn("_promo0", F.when(create, F.col("_code_promo")).otherwise(F.coalesce("_held_promo", "_made_promo")))
            .join(terms, "_promo0", "left")
            .select("request_id", "seq", "kind", "requested_at", "user_id", "order_id", "_invalid", "_promo0",
                    F.when(create, F.col("request_id")).otherwise(F.col("order_id")).alias("_target"),
                    F.when(create, F.col("user_id")).otherwise(F.coalesce("_held_by", "_made_by")).alias("_owner"),
                    (create | is_made).alias("_made_here"), F.coalesce("_status", F.lit("CREATED")).alias("_status0"),
                    F.coalesce(since_last < od.RATE_LIMIT_SECONDS * 1_000_000, F.lit(False)).alias("_recent"),
                    F.coalesce("_open0", F.lit(0)).alias("_open0"), F.col("_bad._reason").alias("_product_error"),
                    "subtotal", "lines", "held", "discount_type", "discount_value", "max_uses",
                    F.coalesce("current_uses", F.lit(0)).alias("_uses0"), self._promo_error().alias("_promo_error")),
            "order-facts")

    @staticmethod
    def _promo_error() -> F.Column:
        """What is wrong with the promo of a create or amendment, however often it was used."""
        found, subtotal, at = F.col("_promo0").isNotNull(), F.col("subtotal"), F.col("requested_at")
        # An order keeps its promo only while every condition is known to hold.
        lost = (~F.coalesce("active", F.lit(False)) | F.col("max_uses").isNull() | (at < F.col("valid_from"))
                | (at > F.col("valid_until")) | (subtotal < F.coalesce("min_order_amount", F.lit(0).cast("decimal(12,2)"))))
        return (F.when(F.col("kind") == "amend", F.when(found & F.coalesce(lost, F.lit(True)), F.lit(od.PROMO_CODE_INVALID)))
                .when(F.col("promo_code").isNotNull(), od.promo_verdict(subtotal, at, F.lit(0), found)))

    @property
    def new_lines(self) -> DataFrame:
        """Lines of creates and amendments as listed, with the stock and price of their products."""
        return self.requests.select("request_id", "kind", F.inline("lines"))


def _size() -> F.Column:
    """A request and its lines, old and new."""
    return F.lit(1) + F.greatest(F.size("lines"), F.lit(0)) + F.greatest(F.size("held"), F.lit(0))


def _fold_rows(grouped: DataFrame) -> DataFrame:
    """Requests with their ``group`` and facts as ``order_fold`` reads them."""
    rows = grouped.select(
        "group", "request_id", "seq", "kind", "user_id", F.unix_micros("requested_at").alias("at"), F.col("_invalid").alias("invalid"),
        F.col("_recent").alias("recent"), F.col("_open0").alias("open_orders"), F.col("_product_error").alias("product_error"),
        F.col("_target").alias("target"), F.col("_owner").alias("owner"), F.col("_made_here").alias("made_here"),
        F.col("_status0").alias("status"), F.col("_promo0").alias("promo"), F.col("_promo_error").alias("promo_error"),
        "max_uses", F.col("_uses0").alias("uses"), "lines", "held")
    return rows.withColumn("lines", F.transform("lines", lambda x: x.dropFields("price", "line")))


def _settle_in_tasks(grouped: DataFrame) -> DataFrame:
    """Verdicts of groups (column ``group``) that each fit a task."""
    rows = _fold_rows(grouped)
    return rows.repartition("group").sortWithinPartitions("group", "seq", "request_id").mapInArrow(fold_orders, FOLD_SCHEMA)


def _judge_round(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Verdicts of one slice of each group and what it changes, given the ``changes`` of all earlier slices."""
    named = F.array(*[F.struct(F.lit(thing).alias("thing"), F.col(column).alias("name"))
                      for thing, column in (("user", "user_id"), ("order", "target"), ("promo", "promo"))])
    products = F.transform("lines", lambda x: F.struct(F.lit("product").alias("thing"), x["product_id"].alias("name")))
    asked = requests.select("group", F.inline(F.flatten(F.array_compact(F.array(named, products))))).distinct()
    carried = changes.join(asked, ["group", "thing", "name"], "left_semi").select("group", "thing", "name", "value", "slice")
    return requests.groupBy("group").cogroup(carried.groupBy("group")).applyInArrow(fold_slice, SLICE_SCHEMA)


def _settle_by_rounds(grouped: DataFrame) -> DataFrame:
    """Verdicts of groups too large for a task: each round settles the next slice of every group."""
    spark = grouped.sparkSession
    sliced = prefix_totals(grouped.withColumn("_rows", _size()), ["group"], "seq", [("_rows", "_before", "sum")], tie="request_id")
    place = sliced.select("request_id", F.floor(F.coalesce("_before", F.lit(0)) / F.lit(SLICE_ROWS)).cast("int").alias("slice"))
    slices = stored(_fold_rows(grouped).join(place, "request_id"), "order-slices", ["slice"])
    folder = new_work_dir(spark, "order-rounds")
    make_folder(spark, folder)
    read = spark.read.schema(f"{SLICE_SCHEMA}, slice int")
    for number in range(slices.agg(F.max("slice")).first()[0] + 1):
        changes = read.parquet(folder).where("request_id is null")
        _judge_round(slices.where(F.col("slice") == number).drop("slice"), changes).write.parquet(f"{folder}/slice={number}")
    return read.parquet(folder).where("request_id is not null").select("request_id", "seq", "kind", "error_code", "dropped", "keeps_promo")


def _conflicts(requests: DataFrame) -> DataFrame:
    """``(request_id, thing)`` for everything through which requests can change each other's verdicts.

    A request that is refused whatever the others do, and for the same reason, needs no link.  A product or
    promo binds requests if it can run out, but isn't certain to be gone all along.
    """
    create, cancel, _ = (F.col("kind") == kind for kind in KINDS)
    undecided = requests.where(~F.col("_invalid") & ~F.col("_recent"))
    able = undecided.where(F.col("_product_error").isNull() & (F.col("_owner") == F.col("user_id")))
    takes = able.select("request_id", F.inline(F.transform(
        "lines", lambda x: F.struct(x["product_id"].alias("product_id"), x["quantity"].alias("takes"), x["stock"].alias("stock")))))
    gives = able.select("request_id", F.inline("held")).withColumnRenamed("quantity", "gives")
    most = takes.select("product_id", "stock").distinct().join(
        gives.groupBy("product_id").agg(F.sum("gives").alias("back")), "product_id", "left").select(
        "product_id", (F.col("stock") + F.coalesce("back", F.lit(0))).alias("most"))
    hopeless = takes.join(most, "product_id").where("takes > most").select("request_id").distinct()
    able = able.join(hopeless, "request_id", "left_anti")
    takes = takes.join(hopeless, "request_id", "left_anti")
    scarce = takes.groupBy("product_id").agg(F.sum("takes").alias("takes"), F.max("stock").alias("stock")).where("takes > stock")
    moves = takes.select("request_id", "product_id").unionByName(gives.select("request_id", "product_id"))
    promos = able.where(F.col("_promo0").isNotNull() & (~create | F.coalesce(F.col("_promo_error") != od.PROMO_CODE_INVALID, F.lit(True))))
    uses = promos.groupBy("_promo0").agg(
        F.sum(create.cast("long")).alias("more"), F.sum((~create).cast("long")).alias("less"),
        F.max("_uses0").alias("uses"), F.max("max_uses").alias("most"))
    limited = uses.where("uses + more >= most and uses - less < most")
    things = [
        undecided.select("request_id", F.lit("user").alias("kind"), F.col("user_id").alias("name")),
        undecided.select("request_id", F.lit("order").alias("kind"), F.col("_target").alias("name")),
        moves.join(scarce, "product_id", "left_semi").select("request_id", F.lit("product").alias("kind"), F.col("product_id").alias("name")),
        promos.join(limited, "_promo0", "left_semi").select("request_id", F.lit("promo").alias("kind"), F.col("_promo0").alias("name"))]
    return reduce(DataFrame.unionByName, things).where("name is not null").select("request_id", F.struct("kind", "name").alias("thing"))


def with_conflict_groups(requests: DataFrame) -> DataFrame:
    """Add ``group``, the same for requests that affect each other, directly or through others."""
    things = stored(_conflicts(requests), "order-conflicts")
    shared = things.groupBy("thing").agg(F.min("request_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = things.join(shared, "thing").select(F.col("request_id").alias("a"), "b")
    groups = connected_components(links).withColumnsRenamed({"node": "request_id", "component": "group"})
    return requests.join(groups, "request_id", "left").withColumn("group", F.coalesce("group", "request_id"))


def settle(inputs: BatchInputs) -> DataFrame:
    """Verdict of every request, with the flags ``dropped`` and ``keeps_promo`` for its order's promo.

    A batch that fits a task is settled there as one group.
    """
    rows = F.sum(_size())
    if (inputs.requests.agg(rows).first()[0] or 0) <= GROUP_ROWS:
        return stored(_settle_in_tasks(inputs.requests.withColumn("group", F.lit(""))), "order-verdicts")
    grouped = stored(with_conflict_groups(inputs.requests), "order-groups")
    large = stored(grouped.groupBy("group").agg(rows.alias("rows")).where(F.col("rows") > GROUP_ROWS), "large-groups")
    settled = _settle_in_tasks(grouped.join(large, "group", "left_anti"))
    if not large.isEmpty():
        settled = settled.unionByName(_settle_by_rounds(grouped.join(large, "group", "left_semi")))
    return stored(settled, "order-verdicts")


def apply_order_requests(requests: DataFrame, products: DataFrame, promos: DataFrame, orders: DataFrame,
                         items: DataFrame, operations: DataFrame) -> tuple[DataFrame, BatchInputs]:
    """One verdict per create, cancel and amendment of the batch, applied in ``seq`` order."""
    inputs = BatchInputs(requests, products, promos, orders, items, operations)
    dropped = F.when(F.col("error_code").isNull() & (F.col("kind") == "amend"), F.col("dropped"))
    return settle(inputs).select("request_id", "seq", "kind", "error_code", dropped.alias("promo_dropped")), inputs


def priced_verdicts(inputs: BatchInputs) -> DataFrame:
    """Verdicts with the order's new amounts; those of rejected requests are NULL."""
    d = F.when(F.col("keeps_promo"), od.discount_amount(F.col("subtotal"), F.col("discount_type"), F.col("discount_value"))).otherwise(
        F.lit(0).cast("decimal(24,6)"))
    ok = F.col("error_code").isNull()
    facts = inputs.requests.select("request_id", "order_id", "subtotal", "discount_type", "discount_value")
    return settle(inputs).join(facts, "request_id").select(
        "request_id", "seq", "order_id", "error_code", F.when(ok, F.col("dropped")).alias("promo_dropped"),
        F.when(ok, half_up_cents(F.col("subtotal"))).alias("subtotal"), F.when(ok, half_up_cents(d)).alias("discount_amount"),
        F.when(ok, half_up_cents(F.col("subtotal") - d)).alias("total_amount"))


def order_batch_state(verdicts: DataFrame, inputs: BatchInputs, products: DataFrame, promos: DataFrame,
                      orders: DataFrame, items: DataFrame, operations: DataFrame) -> dict[str, DataFrame]:
    """The marketplace tables after the accepted requests of ``apply_order_requests``.

    Each touched order is summed up in one row: who made it, the request that set its lines last,
    whether it lost its promo and whether it was cancelled.
    """
    accepted = (verdicts.where(F.col("error_code").isNull()).select("request_id", "promo_dropped")
                .join(inputs.requests, "request_id").checkpoint())
    create, cancel, amend = (F.col("kind") == k for k in KINDS)
    touched = accepted.groupBy(F.col("_target").alias("id")).agg(
        F.max(F.when(create, F.struct("user_id", "requested_at", "_promo0"))).alias("_made"),
        F.max(F.when(~cancel, F.struct("seq", "request_id", "subtotal"))).alias("_set"),
        F.max(F.struct("seq", "requested_at")).alias("_last"),
        F.max(amend & F.col("promo_dropped")).alias("_lost"), F.max(cancel).alias("_cancelled")).checkpoint()
    lost = F.coalesce("_lost", F.lit(False))

    made = touched.where(F.col("_made").isNotNull()).select(
        "id", "_made.user_id", F.lit("CREATED").alias("status"), F.col("_made._promo0").alias("promo_code_id"),
        F.lit(0).cast("decimal(12,2)").alias("total_amount"), F.lit(0).cast("decimal(12,2)").alias("discount_amount"),
        F.col("_made.requested_at").alias("created_at"), F.col("_made.requested_at").alias("updated_at"))
    terms = promos.select(F.col("id").alias("promo_code_id"), "discount_type", "discount_value")
    changed = (orders.select(*made.columns).unionByName(made).join(touched, "id", "left")
               .withColumn("promo_code_id", F.when(~lost, F.col("promo_code_id"))).join(terms, "promo_code_id", "left"))
    is_set, has_promo, subtotal = F.col("_set").isNotNull(), F.col("promo_code_id").isNotNull(), F.col("_set.subtotal")
    discount = F.when(has_promo, od.discount_amount(subtotal, F.col("discount_type"), F.col("discount_value"))).otherwise(
        F.lit(0).cast("decimal(24,6)"))
    new_orders = changed.select(
        "id", "user_id", F.when(F.col("_cancelled"), F.lit("CANCELED")).otherwise(F.col("status")).alias("status"),
        "promo_code_id", F.when(is_set, half_up_cents(subtotal - discount)).otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(is_set & (has_promo | lost), half_up_cents(discount)).otherwise(F.col("discount_amount")).alias("discount_amount"),
        "created_at", F.coalesce("_last.requested_at", "updated_at").alias("updated_at"))

    # Lines of creates are merged by product, those of amendments stay as listed.
    setters = touched.where(is_set).select(F.col("id").alias("order_id"), F.col("_set.request_id").alias("request_id"))
    set_lines = (inputs.new_lines.join(setters, "request_id")
                 .groupBy("order_id", "product_id", F.col("price").alias("price_at_order"), F.when(amend, F.col("line")).alias("_line"))
                 .agg(F.sum("quantity").cast("int").alias("quantity"))
                 .withColumn("id", F.sha2(F.concat_ws("|", "order_id", "product_id", "_line"), 256)).drop("_line"))
    new_items = items.join(setters, "order_id", "left_anti").select(*set_lines.columns).unionByName(set_lines)

    # Stock and the lines of orders that aren't cancelled add up to the same before and after.
    still_open = touched.where(~F.col("_cancelled")).select(F.col("id").alias("order_id"))
    back = items.join(touched.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    out = new_items.join(still_open, "order_id", "left_semi")
    moved = (back.select("product_id", F.col("quantity").cast("long").alias("_q"))
             .unionByName(out.select("product_id", (-F.col("quantity").cast("long")).alias("_q")))
             .groupBy(F.col("product_id").alias("id")).agg(F.sum("_q").alias("_moved")))
    new_products = (products.join(moved, "id", "left")
                    .withColumn("stock", (F.col("stock") + F.coalesce("_moved", F.lit(0))).cast("int")).drop("_moved"))

    # A counter never falls below 0, so its lowest running total decides how far it is lifted.
    uses = accepted.join(touched.select(F.col("id").alias("_target"), "_lost"), "_target").select(
        "request_id", "seq", F.when(create, F.col("_promo0")).when(amend & F.col("promo_dropped"), F.col("_promo0"))
        .when(cancel & ~lost, F.col("_promo0")).alias("id"), F.when(create, 1).otherwise(-1).alias("_step"))
    uses = prefix_totals(uses.where(F.col("id").isNotNull()), ["id"], "seq", [("_step", "_before", "sum")], tie="request_id")
    uses = uses.groupBy("id").agg(F.sum("_step").alias("_sum"),
                                  F.min(F.coalesce("_before", F.lit(0)) + F.col("_step")).alias("_lowest"))
    start = F.coalesce("current_uses", F.lit(0))
    counted = start + F.col("_sum") - F.least(F.lit(0), start + F.col("_lowest"))
    new_promos = promos.join(uses, "id", "left").withColumn(
        "current_uses", F.coalesce(counted, "current_uses").cast("int")).drop("_sum", "_lowest")

    logged = accepted.where(~cancel).select(
        F.sha2(F.concat_ws("|", "kind", "request_id"), 256).alias("id"), "user_id",
        F.when(create, F.lit(od.OPERATION_OF_KIND["create"])).otherwise(F.lit(od.OPERATION_OF_KIND["amend"])).alias("operation_type"),
        F.col("requested_at").alias("created_at"))
    return {"market_orders": new_orders, "order_items": new_items, "products": new_products, "promo_codes": new_promos,
            "user_operations": operations.select(*logged.columns).unionByName(logged)}


TABLES = ["order_requests", "products", "promo_codes", "market_orders", "order_items", "user_operations"]


def order_state_rows(state: dict[str, DataFrame]) -> DataFrame:
    """The rows of the five marketplace tables in one, without the ids that a run makes up."""
    columns = {
        "market_orders": {"amount": "total_amount"} | {c: c for c in (
            "id", "user_id", "status", "promo_code_id", "discount_amount", "created_at", "updated_at")},
        "order_items": {"order_id": "order_id", "product_id": "product_id", "quantity": "quantity", "amount": "price_at_order"},
        "products": {"id": "id", "quantity": "stock"},
        "promo_codes": {"id": "id", "quantity": "current_uses"},
        "user_operations": {"user_id": "user_id", "status": "operation_type", "created_at": "created_at"},
    }
    return stack_tables(state, columns, {
        "id": "string", "user_id": "string", "order_id": "string", "product_id": "string", "status": "string",
        "quantity": "int", "amount": "decimal(12,2)", "discount_amount": "decimal(12,2)", "promo_code_id": "string",
        "created_at": "timestamp", "updated_at": "timestamp"})


def _apply(spark: SparkSession, root: str, output: str | None) -> tuple[DataFrame, dict[str, DataFrame]]:
    requests, *snapshots = (read_table(spark, root, n) for n in TABLES)
    verdicts, inputs = apply_order_requests(requests, *snapshots)
    state = order_batch_state(verdicts, inputs, *snapshots)
    return verdicts, write_tables(state, output or new_work_dir(spark, "order-state"))


def apply_order_requests_job(spark, root, output=None):
    """Verdicts of the mixed batch; the new tables go to the new folder ``output``."""
    return _apply(spark, root, output)[0]


def order_state_after_requests_job(spark, root, output=None):
    """The marketplace tables after the mixed batch, stacked into one."""
    return order_state_rows(_apply(spark, root, output)[1])
