"""Order rules applied to whole tables of order requests against marketplace snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.checks import first_failure, half_up_cents
from marquee.operators.prefix import prefix_totals
from marquee.schemas import OPEN_ORDER_STATUSES

VALIDATION_ERROR = "VALIDATION_ERROR"
ORDER_LIMIT_EXCEEDED = "ORDER_LIMIT_EXCEEDED"
ORDER_HAS_ACTIVE = "ORDER_HAS_ACTIVE"
PRODUCT_NOT_FOUND = "PRODUCT_NOT_FOUND"
PRODUCT_INACTIVE = "PRODUCT_INACTIVE"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
PROMO_CODE_INVALID = "PROMO_CODE_INVALID"
PROMO_CODE_MIN_AMOUNT = "PROMO_CODE_MIN_AMOUNT"
ORDER_NOT_FOUND = "ORDER_NOT_FOUND"
ORDER_OWNERSHIP_VIOLATION = "ORDER_OWNERSHIP_VIOLATION"
INVALID_STATE_TRANSITION = "INVALID_STATE_TRANSITION"

RATE_LIMIT_SECONDS = 60
PROMO_CODE_PATTERN = r"\A[A-Z0-9_]{4,20}\z"
MAX_LINES, MAX_QUANTITY = 50, 999
PERCENT_CAP = "0.70"
# Wide enough for 50 lines of 999 units at the highest price; stored amounts are decimal(12,2).
SUBTOTAL = "decimal(18,2)"
OPERATION_OF_KIND = {"create": "CREATE_ORDER", "amend": "UPDATE_ORDER"}


def distinct_requests(requests: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per request id (retries are identical copies) of the given kinds."""
    return requests.where(F.col("kind").isin(kinds)).dropDuplicates(["request_id"])


def request_rules() -> list[tuple[str, F.Column]]:
    """The rules for a create or amend request, each with the condition that breaks it."""
    items = F.col("items")
    return [
        ("user_id", F.col("user_id").isNull()),
        ("order_id", (F.col("kind") == "amend") & F.col("order_id").isNull()),
        ("items", items.isNull() | ~F.size(items).between(1, MAX_LINES)),
        ("product_id", F.coalesce(F.exists(items, lambda x: x.isNull() | x["product_id"].isNull()), F.lit(False))),
        ("quantity", F.coalesce(F.exists(items, lambda x: x.isNull() | x["quantity"].isNull()
                                         | ~x["quantity"].between(1, MAX_QUANTITY)), F.lit(False))),
        ("promo_code", F.col("promo_code").isNotNull() & ~F.col("promo_code").rlike(PROMO_CODE_PATTERN)),
    ]


def order_request_problems(requests: DataFrame) -> DataFrame:
    """One row per (request, broken rule) for create and amend requests."""
    reqs = distinct_requests(requests, ["create", "amend"])
    kept = F.filter(F.array(*[F.struct(F.lit(n).alias("rule"), c.alias("bad")) for n, c in request_rules()]),
                    lambda x: x["bad"])
    return reqs.select("request_id", "seq", F.explode(kept).alias("_r")).select("request_id", "seq", "_r.rule")


def valid_requests(requests: DataFrame, kinds: list[str]) -> DataFrame:
    """Distinct requests of the given kinds that break no request rule."""
    bad = order_request_problems(requests).select("request_id").distinct()
    return distinct_requests(requests, kinds).join(bad, "request_id", "left_anti")


def merge_order_lines(requests: DataFrame) -> DataFrame:
    """Valid create requests' items with repeated products merged by summing quantities."""
    reqs = valid_requests(requests, ["create"])
    return (reqs.select("request_id", F.explode("items").alias("it"))
            .groupBy("request_id", F.col("it.product_id").alias("product_id"))
            .agg(F.sum(F.col("it.quantity").cast("long")).alias("quantity")))


MINUTE_MICROS = 60_000_000


def last_operation_before(requests: DataFrame, operations: DataFrame) -> DataFrame:
    """For each request, the user's latest operation of the matching kind at or before it.

    This is an as-of join written as a running maximum: requests and operations are unioned per
    (user, operation kind), ordered by time with operations first on ties, and the latest
    operation time is carried forward.  The running maximum is computed per minute chunk and then
    across chunks (``prefix_totals``), so no request is paired with every operation of a busy
    user and a busy user's history is never one window partition.
    """
    reqs = requests.select("request_id", "user_id", F.unix_micros("requested_at").alias("_at"),
                           F.when(F.col("kind") == "create", F.lit(OPERATION_OF_KIND["create"]))
                           .otherwise(F.lit(OPERATION_OF_KIND["amend"])).alias("op"),
                           F.lit(None).cast("long").alias("_op_at"), F.lit(1).alias("_is_request"))
    ops = (operations.where(F.col("created_at").isNotNull())
           .select(F.lit(None).cast("string").alias("request_id"), "user_id",
                   F.unix_micros("created_at").alias("_at"), F.col("operation_type").alias("op"),
                   F.unix_micros("created_at").alias("_op_at"), F.lit(0).alias("_is_request")))
    stream = reqs.unionByName(ops).withColumn("_order", F.col("_at") * 2 + F.col("_is_request"))
    carried = prefix_totals(stream, ["user_id", "op"], "_order", [("_op_at", "_last", "max")],
                            chunk_size=2 * MINUTE_MICROS, tie="request_id")
    return carried.where(F.col("_is_request") == 1).select(
        "request_id", F.timestamp_micros(F.col("_last")).alias("last_operation_at"))


def crowded_requests(requests: DataFrame) -> DataFrame:
    """Ids of requests under a minute after an accepted one of the same user and kind with a smaller ``seq``.

    ``requests`` has request_id, user_id, kind, seq, requested_at and the flag ``_acc``.  Times need not follow
    ``seq``; accepted requests that lie later in time don't count.  Each request looks into two minutes
    of the clock: in its own the earliest accepted time decides, in the one before the latest does.
    """
    at = F.unix_micros("requested_at")
    looks = requests.where(F.col("user_id").isNotNull() & F.col("requested_at").isNotNull()).select(
        "request_id", "user_id", "kind", "seq", at.alias("_at"), "_acc", F.explode(F.array(F.lit(0), F.lit(1))).alias("_back"))
    looks = looks.select("request_id", "user_id", "kind", "seq", "_at", "_back",
                         (F.floor(F.col("_at") / MINUTE_MICROS) - F.col("_back")).alias("_minute"),
                         F.when(F.col("_acc") & (F.col("_back") == 0), F.col("_at")).alias("_taken"))
    looks = prefix_totals(looks, ["user_id", "kind", "_minute"], "seq",
                          [("_taken", "_earliest", "min"), ("_taken", "_latest", "max")], tie="request_id")
    crowded = F.when(F.col("_back") == 0, F.col("_earliest") <= F.col("_at")).otherwise(
        F.col("_at") - F.col("_latest") < RATE_LIMIT_SECONDS * 1_000_000)
    return looks.where(crowded).select("request_id").distinct()


def order_rate_limit_check(requests: DataFrame, operations: DataFrame) -> DataFrame:
    """ORDER_LIMIT_EXCEEDED when the user's last accepted operation of the kind is under 60 s old."""
    reqs = distinct_requests(requests, ["create", "amend"]).where(F.col("user_id").isNotNull())
    last = last_operation_before(reqs, operations)
    gap = F.unix_micros("requested_at") - F.unix_micros("last_operation_at")
    return reqs.join(last, "request_id", "left").select(
        "request_id", "last_operation_at",
        F.when(gap < RATE_LIMIT_SECONDS * 1_000_000, F.lit(ORDER_LIMIT_EXCEEDED)).alias("error_code"))


def users_with_open_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status").isin(OPEN_ORDER_STATUSES)).select("user_id").distinct()


def active_order_check(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """ORDER_HAS_ACTIVE for creates from users holding a CREATED or PAYMENT_PENDING order."""
    reqs = distinct_requests(requests, ["create"]).where(F.col("user_id").isNotNull())
    open_users = users_with_open_orders(orders).withColumn("_open", F.lit(True))
    return reqs.join(open_users, "user_id", "left").select(
        "request_id", F.when(F.col("_open"), F.lit(ORDER_HAS_ACTIVE)).alias("error_code"))


def product_check(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per request: the bad line with the smallest product id decides the error, else NULLs."""
    catalog = products.select(F.col("id").alias("product_id"), F.col("status").alias("_status"))
    judged = lines.join(catalog, "product_id", "left").withColumn(
        "_reason", F.when(F.col("_status").isNull(), F.lit(PRODUCT_NOT_FOUND))
        .when(F.col("_status") != "ACTIVE", F.lit(PRODUCT_INACTIVE)))
    worst = judged.groupBy("request_id").agg(
        F.min(F.when(F.col("_reason").isNotNull(), F.struct("product_id", "_reason"))).alias("_bad"))
    return worst.select("request_id", F.col("_bad._reason").alias("error_code"),
                        F.col("_bad.product_id").alias("product_id"))


def _good_lines(lines: DataFrame, checked: DataFrame) -> DataFrame:
    ok = checked.where(F.col("error_code").isNull()).select("request_id")
    return lines.join(ok, "request_id", "left_semi")


def stock_shortages(lines: DataFrame, products: DataFrame, checked: DataFrame) -> DataFrame:
    """Every merged line of a product-checked request asking for more than the product's stock."""
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").alias("available"))
    return (_good_lines(lines, checked).join(stock, "product_id")
            .where(F.col("quantity") > F.col("available"))
            .select("request_id", "product_id", F.col("quantity").alias("requested"), "available"))


def price_order_requests(lines: DataFrame, products: DataFrame, checked: DataFrame) -> DataFrame:
    """Subtotal per product-checked request at current catalog prices, exact in decimal."""
    price = products.select(F.col("id").alias("product_id"), "price")
    return (_good_lines(lines, checked).join(price, "product_id")
            .groupBy("request_id")
            .agg(F.sum(F.col("price") * F.col("quantity")).cast(SUBTOTAL).alias("subtotal")))


def promo_verdict(subtotal, requested_at, uses, promo_found=None) -> F.Column:
    """PROMO_CODE_INVALID / PROMO_CODE_MIN_AMOUNT / NULL for a matched promo row."""
    found = F.col("_promo_id").isNotNull() if promo_found is None else promo_found
    return first_failure(
        (~found, PROMO_CODE_INVALID),
        (~F.coalesce(F.col("active"), F.lit(True)), PROMO_CODE_INVALID),
        (uses >= F.col("max_uses"), PROMO_CODE_INVALID),
        (requested_at < F.col("valid_from"), PROMO_CODE_INVALID),
        (requested_at > F.col("valid_until"), PROMO_CODE_INVALID),
        (subtotal < F.coalesce(F.col("min_order_amount"), F.lit(0).cast("decimal(12,2)")), PROMO_CODE_MIN_AMOUNT),
    )


def promo_columns(promos: DataFrame) -> DataFrame:
    return promos.select(F.col("id").alias("_promo_id"), F.col("code").alias("promo_code"), "discount_type",
                         "discount_value", "min_order_amount", "max_uses", "current_uses", "valid_from",
                         "valid_until", "active")


def promo_code_check(priced: DataFrame, requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Whether each priced request's promo code may be used, against the promo snapshot."""
    reqs = distinct_requests(requests, ["create"]).select("request_id", "promo_code", "requested_at")
    with_code = priced.join(reqs, "request_id").where(F.col("promo_code").isNotNull())
    joined = with_code.join(promo_columns(promos), "promo_code", "left")
    verdict = promo_verdict(F.col("subtotal"), F.col("requested_at"), F.coalesce(F.col("current_uses"), F.lit(0)))
    return joined.select("request_id", F.col("_promo_id").alias("promo_code_id"), verdict.alias("error_code"))


def discount_amount(subtotal, discount_type, discount_value) -> F.Column:
    """Unrounded discount: a percentage capped at 70% of the subtotal, or a fixed amount capped at it."""
    pct = F.least(subtotal * discount_value / F.lit(100), subtotal * F.lit(PERCENT_CAP).cast("decimal(3,2)"))
    fixed = F.least(discount_value.cast("decimal(24,6)"), subtotal.cast("decimal(24,6)"))
    return (F.when(discount_type == "PERCENTAGE", pct.cast("decimal(24,6)"))
            .when(discount_type == "FIXED_AMOUNT", fixed)
            .otherwise(F.lit(0).cast("decimal(24,6)")))


def order_discounts(priced: DataFrame, requests: DataFrame, promos: DataFrame,
                    checked_promos: DataFrame) -> DataFrame:
    """Discount and total per priced request with no promo or a usable one; each rounded once."""
    reqs = distinct_requests(requests, ["create"]).select("request_id", "promo_code")
    verdicts = checked_promos.select("request_id", F.col("error_code").alias("_promo_error"), "promo_code_id")
    joined = (priced.join(reqs, "request_id").join(verdicts, "request_id", "left")
              .where(F.col("promo_code").isNull() | (F.col("promo_code_id").isNotNull() & F.col("_promo_error").isNull())))
    terms = promos.select(F.col("id").alias("promo_code_id"), "discount_type", "discount_value")
    with_terms = joined.join(terms, "promo_code_id", "left")
    d = F.when(F.col("promo_code").isNull(), F.lit(0).cast("decimal(24,6)")).otherwise(
        discount_amount(F.col("subtotal"), F.col("discount_type"), F.col("discount_value")))
    return with_terms.select("request_id", half_up_cents(F.col("subtotal")).alias("subtotal"), half_up_cents(d).alias("discount_amount"),
                             half_up_cents(F.col("subtotal") - d).alias("total_amount"))


def monthly_category_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and product category, at the prices charged.

    Lines of canceled or unknown orders don't count.  Categories are compared in lower case; an unknown
    product has none.  Lines are summed per order first, so a popular category is no hot key.
    """
    month = F.trunc(F.col("created_at").cast("date"), "month")
    sold = (items.join(orders.where("status <> 'CANCELED'").select(F.col("id").alias("order_id"), month.alias("month")), "order_id")
            .join(products.select(F.col("id").alias("product_id"), F.lower("category").alias("category")), "product_id", "left"))
    revenue = F.sum(F.col("price_at_order").cast("decimal(20,2)") * F.col("quantity"))
    return (sold.groupBy("month", "category", "order_id").agg(F.sum("quantity").alias("units"), revenue.alias("revenue"))
            .groupBy("month", "category").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                                              F.sum("revenue").cast("decimal(38,2)").alias("revenue")))


def list_orders(orders: DataFrame, summary: bool = True) -> DataFrame:
    """All orders in any status, or their (id, status, total_amount) summary."""
    return orders.select("id", "status", "total_amount") if summary else orders


def promo_usage_reconciliation(promos: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored use counter of each promo against the non-cancelled orders that hold it."""
    holding = (orders.where((F.col("status") != "CANCELED") & F.col("promo_code_id").isNotNull())
               .groupBy(F.col("promo_code_id")).agg(F.count(F.lit(1)).alias("orders_using")))
    return (promos.select(F.col("id").alias("promo_code_id"), "code", "current_uses")
            .join(holding, "promo_code_id", "left")
            .select("promo_code_id", "code", "current_uses",
                    F.coalesce("orders_using", F.lit(0)).cast("long").alias("orders_using"),
                    (F.coalesce(F.col("current_uses"), F.lit(0)) - F.coalesce("orders_using", F.lit(0)))
                    .cast("long").alias("difference")))


def amend_targets(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid amend requests whose order exists, belongs to the sender and is still CREATED."""
    reqs = valid_requests(requests, ["amend"])
    target = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("_owner"), F.col("status").alias("_st"))
    return (reqs.join(target, "order_id")
            .where((F.col("_owner") == F.col("user_id")) & (F.col("_st") == "CREATED")).drop("_owner", "_st"))


def amend_stock_shortages(requests: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Short lines of amendments against stock restocked with the order's own lines.

    Lines are walked in list order without merging: each sees the stock left after earlier lines
    of the same product in that request, short or not, so availability can turn negative.
    """
    reqs = amend_targets(requests, orders)
    lines = reqs.select("request_id", "order_id", F.posexplode("items").alias("line", "it")).select(
        "request_id", "order_id", F.col("line").cast("int").alias("line"),
        F.col("it.product_id").alias("product_id"), F.col("it.quantity").alias("quantity"))
    catalog = products.select(F.col("id").alias("product_id"), "stock", F.col("status").alias("_status"))
    judged = lines.join(catalog, "product_id", "left")
    bad = judged.where(F.col("_status").isNull() | (F.col("_status") != "ACTIVE")).select("request_id").distinct()
    held = items.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("_held"))
    good = judged.join(bad, "request_id", "left_anti").join(held, ["order_id", "product_id"], "left")
    start = F.col("stock") + F.coalesce(F.col("_held"), F.lit(0))
    before = F.coalesce(F.sum("quantity").over(
        Window.partitionBy("request_id", "product_id").orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    walked = good.withColumn("available", (start - before).cast("int"))
    return (walked.where(F.col("quantity") > F.col("available"))
            .select("request_id", "line", "product_id", F.col("quantity").alias("requested"), "available"))


# Reference SQL (DuckDB) over the tables registered under their own names.
_DISTINCT_ORDER_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM order_requests)"

VALIDATE_ORDER_REQUESTS_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_ORDER_REQUESTS} WHERE kind IN ('create','amend')),
f AS (
  SELECT request_id, seq, 'user_id' AS rule, user_id IS NULL AS bad FROM r
  UNION ALL SELECT request_id, seq, 'order_id', kind = 'amend' AND order_id IS NULL FROM r
  UNION ALL SELECT request_id, seq, 'items', items IS NULL OR NOT len(items) BETWEEN 1 AND 50 FROM r
  UNION ALL SELECT request_id, seq, 'product_id',
    coalesce(len(list_filter(items, lambda x: x IS NULL OR x.product_id IS NULL)) > 0, false) FROM r
  UNION ALL SELECT request_id, seq, 'quantity',
    coalesce(len(list_filter(items, lambda x: x IS NULL OR x.quantity IS NULL OR NOT x.quantity BETWEEN 1 AND 999)) > 0, false) FROM r
  UNION ALL SELECT request_id, seq, 'promo_code',
    promo_code IS NOT NULL AND NOT regexp_full_match(promo_code, '[A-Z0-9_]{{4,20}}') FROM r)
SELECT request_id, seq, rule FROM f WHERE bad
"""

MERGE_ORDER_LINES_SQL = f"""
WITH bad AS (SELECT DISTINCT request_id FROM ({VALIDATE_ORDER_REQUESTS_SQL})),
r AS (SELECT * FROM {_DISTINCT_ORDER_REQUESTS} WHERE kind = 'create' AND request_id NOT IN (SELECT request_id FROM bad)),
l AS (SELECT request_id, unnest(items) AS it FROM r)
SELECT request_id, it.product_id AS product_id, CAST(sum(it.quantity) AS BIGINT) AS quantity
FROM l GROUP BY request_id, it.product_id
"""

ORDER_RATE_LIMIT_CHECK_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_ORDER_REQUESTS} WHERE kind IN ('create','amend') AND user_id IS NOT NULL),
l AS (SELECT r.request_id, max(o.created_at) AS last_operation_at FROM r
      LEFT JOIN user_operations o ON o.user_id = r.user_id AND o.created_at IS NOT NULL
       AND o.created_at <= r.requested_at
       AND o.operation_type = CASE WHEN r.kind = 'create' THEN 'CREATE_ORDER' ELSE 'UPDATE_ORDER' END
      GROUP BY r.request_id)
SELECT r.request_id, l.last_operation_at,
       CASE WHEN epoch_us(r.requested_at) - epoch_us(l.last_operation_at) < 60000000
            THEN 'ORDER_LIMIT_EXCEEDED' END AS error_code
FROM r JOIN l USING (request_id)
"""

ACTIVE_ORDER_CHECK_SQL = f"""
SELECT r.request_id, CASE WHEN r.user_id IN (SELECT user_id FROM market_orders
        WHERE status IN ('CREATED','PAYMENT_PENDING')) THEN 'ORDER_HAS_ACTIVE' END AS error_code
FROM {_DISTINCT_ORDER_REQUESTS} r WHERE r.kind = 'create' AND r.user_id IS NOT NULL
"""

ORDER_PRODUCT_CHECK_SQL = f"""
WITH m AS ({MERGE_ORDER_LINES_SQL}),
j AS (SELECT m.request_id, m.product_id, CASE WHEN p.id IS NULL THEN 'PRODUCT_NOT_FOUND'
        WHEN p.status <> 'ACTIVE' THEN 'PRODUCT_INACTIVE' END AS reason
      FROM m LEFT JOIN products p ON p.id = m.product_id),
b AS (SELECT request_id, min(product_id) AS product_id FROM j WHERE reason IS NOT NULL GROUP BY request_id)
SELECT r.request_id, j.reason AS error_code, b.product_id
FROM (SELECT DISTINCT request_id FROM m) r LEFT JOIN b USING (request_id)
LEFT JOIN j ON j.request_id = b.request_id AND j.product_id = b.product_id
"""

_GOOD_LINES = f"""
SELECT m.* FROM ({MERGE_ORDER_LINES_SQL}) m
WHERE m.request_id IN (SELECT request_id FROM ({ORDER_PRODUCT_CHECK_SQL}) WHERE error_code IS NULL)
"""

STOCK_SHORTAGES_SQL = f"""
SELECT g.request_id, g.product_id, g.quantity AS requested, p.stock AS available
FROM ({_GOOD_LINES}) g JOIN products p ON p.id = g.product_id WHERE g.quantity > p.stock
"""

PRICE_ORDER_REQUESTS_SQL = f"""
SELECT g.request_id, CAST(sum(p.price * g.quantity) AS DECIMAL(12,2)) AS subtotal
FROM ({_GOOD_LINES}) g JOIN products p ON p.id = g.product_id GROUP BY g.request_id
"""

PROMO_CODE_CHECK_SQL = f"""
SELECT pr.request_id, c.id AS promo_code_id,
  CASE WHEN c.id IS NULL OR NOT coalesce(c.active, true) OR coalesce(c.current_uses, 0) >= c.max_uses
            OR r.requested_at < c.valid_from OR r.requested_at > c.valid_until THEN 'PROMO_CODE_INVALID'
       WHEN pr.subtotal < coalesce(c.min_order_amount, 0) THEN 'PROMO_CODE_MIN_AMOUNT' END AS error_code
FROM ({PRICE_ORDER_REQUESTS_SQL}) pr JOIN {_DISTINCT_ORDER_REQUESTS} r USING (request_id)
LEFT JOIN promo_codes c ON c.code = r.promo_code
WHERE r.promo_code IS NOT NULL
"""

ORDER_DISCOUNTS_SQL = f"""
WITH pr AS ({PRICE_ORDER_REQUESTS_SQL}), pc AS ({PROMO_CODE_CHECK_SQL}),
x AS (SELECT pr.request_id, pr.subtotal, r.promo_code, c.discount_type, c.discount_value
      FROM pr JOIN {_DISTINCT_ORDER_REQUESTS} r USING (request_id)
      LEFT JOIN pc USING (request_id) LEFT JOIN promo_codes c ON c.id = pc.promo_code_id
      WHERE r.promo_code IS NULL OR (pc.promo_code_id IS NOT NULL AND pc.error_code IS NULL)),
d AS (SELECT request_id, subtotal, CASE WHEN promo_code IS NULL THEN 0
        WHEN discount_type = 'PERCENTAGE' THEN least(subtotal * discount_value * 0.01, subtotal * 0.7)
        WHEN discount_type = 'FIXED_AMOUNT' THEN least(discount_value, subtotal) ELSE 0 END AS d FROM x)
SELECT request_id, subtotal, CAST(round(d, 2) AS DECIMAL(12,2)) AS discount_amount,
       CAST(round(subtotal - d, 2) AS DECIMAL(12,2)) AS total_amount FROM d
"""

LIST_ORDERS_SQL = "SELECT id, status, total_amount FROM market_orders"

PROMO_USAGE_RECONCILIATION_SQL = """
SELECT c.id AS promo_code_id, c.code, c.current_uses, CAST(count(o.id) AS BIGINT) AS orders_using,
       CAST(coalesce(c.current_uses, 0) - count(o.id) AS BIGINT) AS difference
FROM promo_codes c LEFT JOIN market_orders o ON o.promo_code_id = c.id AND o.status <> 'CANCELED'
GROUP BY c.id, c.code, c.current_uses
"""

AMEND_STOCK_SHORTAGES_SQL = f"""
WITH bad AS (SELECT DISTINCT request_id FROM ({VALIDATE_ORDER_REQUESTS_SQL})),
r AS (SELECT q.* FROM {_DISTINCT_ORDER_REQUESTS} q JOIN market_orders o ON o.id = q.order_id
      WHERE q.kind = 'amend' AND q.request_id NOT IN (SELECT request_id FROM bad)
        AND o.user_id = q.user_id AND o.status = 'CREATED'),
l AS (SELECT request_id, order_id, CAST(pos - 1 AS INTEGER) AS line, items[pos].product_id AS product_id,
             items[pos].quantity AS quantity FROM r, range(1, len(items) + 1) t(pos)),
j AS (SELECT l.*, p.stock, p.status FROM l LEFT JOIN products p ON p.id = l.product_id),
okr AS (SELECT request_id FROM j GROUP BY request_id HAVING bool_and(status IS NOT NULL AND status = 'ACTIVE')),
h AS (SELECT order_id, product_id, sum(quantity) AS held FROM order_items GROUP BY order_id, product_id),
w AS (SELECT j.*, j.stock + coalesce(h.held, 0) - coalesce(sum(j.quantity) OVER (PARTITION BY j.request_id, j.product_id
        ORDER BY j.line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS available
      FROM j LEFT JOIN h ON h.order_id = j.order_id AND h.product_id = j.product_id
      WHERE j.request_id IN (SELECT request_id FROM okr))
SELECT request_id, line, product_id, quantity AS requested, CAST(available AS INTEGER) AS available
FROM w WHERE quantity > available
"""
