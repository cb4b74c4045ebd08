"""Product catalog rules applied to whole tables of catalog requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.checks import explode_failures
from marquee.operators.prefix import prefix_totals
from marquee.schemas import PRODUCT_COLUMNS, PRODUCT_STATUSES
from marquee.sources.tables import stored

VALIDATION_ERROR = "VALIDATION_ERROR"
PRODUCT_NOT_FOUND = "PRODUCT_NOT_FOUND"
_FIELDS = ["name", "description", "price", "stock", "category", "status"]
VERSIONED = ["name", "price", "category", "status"]
_REQUIRED_ON_CREATE = ["name", "price", "stock", "category", "status"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Retried requests arrive as identical copies; keep one row per request id."""
    return requests.dropDuplicates(["request_id"])


def _invalid(field: str):
    c = F.col(field)
    rules = {
        "name": F.length(c).between(1, 255),
        "description": F.length(c) <= 4000,
        "price": c >= F.lit(0.01).cast("decimal(12,2)"),
        "stock": c >= 0,
        "category": F.length(c).between(1, 100),
        "status": c.isin(PRODUCT_STATUSES),
    }
    return c.isNotNull() & ~rules[field]


def validate_product_requests(requests: DataFrame) -> DataFrame:
    """One row per (request, field) breaking a field rule: ``missing`` or ``invalid``.

    Creates must give every field but the description; patches require nothing.  Lengths count
    characters without trimming.  Archive requests are not checked.
    """
    reqs = distinct_requests(requests).where(F.col("kind").isin("create", "patch"))
    checks = []
    for field in _FIELDS:
        missing = F.col(field).isNull() & (F.col("kind") == "create") if field in _REQUIRED_ON_CREATE else F.lit(False)
        checks.append((field, F.when(missing, "missing").when(_invalid(field), "invalid")))
    return explode_failures(reqs, ["request_id", "seq"], checks)


def product_request_verdicts(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Verdict per request when applied in ``seq`` order: VALIDATION_ERROR, PRODUCT_NOT_FOUND or NULL.

    Products are never deleted, so a patch or archive finds its product when it is in the
    snapshot or was created by an earlier valid create of the batch; no fold is needed.
    """
    reqs = distinct_requests(requests)
    invalid = validate_product_requests(reqs).select("request_id").distinct().withColumn("_invalid", F.lit(True))
    reqs = reqs.join(invalid, "request_id", "left")
    creates = (reqs.where((F.col("kind") == "create") & F.col("_invalid").isNull())
               .select(F.col("request_id").alias("product_id"), F.col("seq").alias("_created_seq")))
    known = products.select(F.col("id").alias("product_id")).withColumn("_created_seq", F.lit(None).cast("long"))
    existing = known.unionByName(creates).groupBy("product_id").agg(
        F.max(F.col("_created_seq").isNull()).alias("_in_snapshot"), F.min("_created_seq").alias("_created_seq"))
    joined = reqs.join(existing, "product_id", "left")
    found = F.col("_in_snapshot") | (F.col("_created_seq") < F.col("seq"))
    verdict = (F.when(F.col("_invalid"), F.lit(VALIDATION_ERROR))
               .when(F.col("kind").isin("patch", "archive") & ~F.coalesce(found, F.lit(False)),
                     F.lit(PRODUCT_NOT_FOUND)))
    return joined.select("request_id", "seq", "kind", verdict.alias("error_code"), "product_id", "requested_at",
                         *_FIELDS)


def _accepted_changes(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The products that accepted creates make, and the non-NULL fields that accepted patches and archives set."""
    accepted = verdicts.where(F.col("error_code").isNull())
    created = (accepted.where(F.col("kind") == "create")
               .select(F.col("request_id").alias("id"), *_FIELDS, F.lit(None).cast("string").alias("seller_id"),
                       F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at")))
    archives = F.col("kind") == "archive"
    changes = accepted.where(F.col("kind").isin("patch", "archive")).withColumns(
        {field: F.when(~archives, F.col(field)) for field in _FIELDS}
        | {"status": F.when(archives, F.lit("ARCHIVED")).otherwise(F.col("status"))})
    return created, changes.withColumnRenamed("product_id", "id")


def apply_product_requests(products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply catalog creates, patches and archives; returns (new catalog, verdicts).

    A patch overwrites each non-NULL field, so the final value of a field is the last non-NULL
    value among accepted changes, which ``max_by`` over ``seq`` finds per product with partial
    aggregation; an archive is a change of status.  Accepted changes stamp ``updated_at``.
    """
    verdicts = product_request_verdicts(products, requests)
    created, changes = _accepted_changes(verdicts)
    base = products.select(*PRODUCT_COLUMNS).unionByName(created.select(*PRODUCT_COLUMNS))
    last = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}") for f in _FIELDS]
    latest = changes.groupBy("id").agg(
        *last, F.max_by("requested_at", "seq").alias("_new_updated_at"))
    merged = base.join(latest, "id", "left")
    catalog = merged.select(
        "id", *[F.coalesce(f"_new_{f}", f).alias(f) for f in _FIELDS], "seller_id", "created_at",
        F.coalesce("_new_updated_at", "updated_at").alias("updated_at"))
    return catalog.select(*PRODUCT_COLUMNS), verdicts.select("request_id", "seq", "kind", "error_code")


def product_history(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of each product's name, price, category and status, with the time it held.

    Requests apply in ``seq`` order by the rules of ``apply_product_requests``.  The first version is the
    product's snapshot row or its create; a later change that alters one of the four fields starts the next.
    A field's value before a change is the last one that an earlier change gave, found with running
    maxima, so a product with very many changes isn't one window partition.
    """
    created, changes = _accepted_changes(stored(product_request_verdicts(products, requests), "catalog-verdicts"))
    base = products.select("id", *VERSIONED, F.col("updated_at").alias("valid_from"))
    base = base.unionByName(created.select("id", *VERSIONED, F.col("updated_at").alias("valid_from")))
    given = changes.select("id", "seq", F.col("requested_at").alias("valid_from"), *[
        F.when(F.col(field).isNotNull(), F.struct("seq", field)).alias(field) for field in VERSIONED])
    steps = prefix_totals(given, ["id"], "seq", [(field, f"before_{field}", "max") for field in VERSIONED])
    steps = steps.join(base.select("id", *[F.col(field).alias(f"base_{field}") for field in VERSIONED]), "id")
    before = {field: F.coalesce(F.col(f"before_{field}")[field], F.col(f"base_{field}")) for field in VERSIONED}
    after = {field: F.coalesce(F.col(field)[field], before[field]) for field in VERSIONED}
    altered = reduce(Column.__or__, [~after[field].eqNullSafe(before[field]) for field in VERSIONED])
    later = steps.where(altered).select("id", "seq", "valid_from", *[after[field].alias(field) for field in VERSIONED])
    later = prefix_totals(later.withColumn("one", F.lit(1)), ["id"], "seq", [("one", "earlier", "sum")])
    versions = stored(base.select("id", *VERSIONED, "valid_from", F.lit(1).alias("version")).unionByName(later.select(
        "id", *VERSIONED, "valid_from", (F.coalesce("earlier", F.lit(0)) + 2).cast("int").alias("version"))), "product-versions")
    ends = versions.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["id", "version"], "left").select(F.col("id").alias("product_id"), "version", *VERSIONED, "valid_from", "valid_to")


def lookup_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Products by id, archived ones included; unknown ids give PRODUCT_NOT_FOUND and NULLs."""
    wanted = ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    found = products.select(F.col("id").alias("product_id"), "name", "price", "stock", "status",
                            F.lit(True).alias("_found"))
    return wanted.join(found, "product_id", "left").select(
        "product_id", F.when(F.col("_found").isNull(), F.lit(PRODUCT_NOT_FOUND)).alias("error_code"),
        "name", "price", "stock", "status")


# Reference SQL (DuckDB) over the tables registered under their own names.
VALIDATE_PRODUCT_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM product_requests WHERE kind IN ('create','patch')),
f AS (
  SELECT request_id, seq, 'name' AS field, CASE WHEN name IS NULL AND kind='create' THEN 'missing'
         WHEN name IS NOT NULL AND NOT length(name) BETWEEN 1 AND 255 THEN 'invalid' END AS problem FROM r
  UNION ALL SELECT request_id, seq, 'description', CASE WHEN description IS NOT NULL AND length(description) > 4000
         THEN 'invalid' END FROM r
  UNION ALL SELECT request_id, seq, 'price', CASE WHEN price IS NULL AND kind='create' THEN 'missing'
         WHEN price IS NOT NULL AND price < 0.01 THEN 'invalid' END FROM r
  UNION ALL SELECT request_id, seq, 'stock', CASE WHEN stock IS NULL AND kind='create' THEN 'missing'
         WHEN stock IS NOT NULL AND stock < 0 THEN 'invalid' END FROM r
  UNION ALL SELECT request_id, seq, 'category', CASE WHEN category IS NULL AND kind='create' THEN 'missing'
         WHEN category IS NOT NULL AND NOT length(category) BETWEEN 1 AND 100 THEN 'invalid' END FROM r
  UNION ALL SELECT request_id, seq, 'status', CASE WHEN status IS NULL AND kind='create' THEN 'missing'
         WHEN status IS NOT NULL AND status NOT IN ('ACTIVE','INACTIVE','ARCHIVED') THEN 'invalid' END FROM r)
SELECT request_id, seq, field, problem FROM f WHERE problem IS NOT NULL
"""

LOOKUP_PRODUCTS_SQL = """
SELECT i.product_id, CASE WHEN p.id IS NULL THEN 'PRODUCT_NOT_FOUND' END AS error_code,
       p.name, p.price, p.stock, p.status
FROM (SELECT DISTINCT product_id FROM product_requests WHERE product_id IS NOT NULL) i
LEFT JOIN products p ON p.id = i.product_id
"""

LIST_KITCHEN_PRODUCTS_SQL = """
WITH f AS (SELECT id, name, price, stock, category, status FROM products
           WHERE status = 'ACTIVE' AND category = 'kitchen'),
t AS (SELECT count(*) AS total FROM f),
p AS (SELECT * FROM f ORDER BY id LIMIT 20 OFFSET 40)
SELECT p.id, p.name, p.price, p.stock, p.category, p.status, t.total FROM t LEFT JOIN p ON true
"""

APPLY_PRODUCT_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM product_requests),
bad AS (SELECT DISTINCT request_id FROM ({VALIDATE_PRODUCT_REQUESTS_SQL})),
creates AS (SELECT * FROM r WHERE kind = 'create' AND request_id NOT IN (SELECT request_id FROM bad)),
known AS (SELECT id, CAST(NULL AS BIGINT) AS cseq FROM products UNION ALL SELECT request_id, seq FROM creates),
ch AS (SELECT r.* FROM r WHERE kind IN ('patch', 'archive') AND request_id NOT IN (SELECT request_id FROM bad)
       AND product_id IS NOT NULL
       AND EXISTS (SELECT 1 FROM known k WHERE k.id = r.product_id AND (k.cseq IS NULL OR k.cseq < r.seq))),
l AS (SELECT product_id,
        arg_max(name, seq) FILTER (WHERE name IS NOT NULL AND kind = 'patch') AS name,
        arg_max(description, seq) FILTER (WHERE description IS NOT NULL AND kind = 'patch') AS description,
        arg_max(price, seq) FILTER (WHERE price IS NOT NULL AND kind = 'patch') AS price,
        arg_max(stock, seq) FILTER (WHERE stock IS NOT NULL AND kind = 'patch') AS stock,
        arg_max(category, seq) FILTER (WHERE category IS NOT NULL AND kind = 'patch') AS category,
        arg_max(CASE WHEN kind = 'archive' THEN 'ARCHIVED' ELSE status END, seq)
          FILTER (WHERE kind = 'archive' OR status IS NOT NULL) AS status,
        arg_max(requested_at, seq) AS updated_at
      FROM ch GROUP BY product_id),
b AS (SELECT id, name, description, price, stock, category, status, seller_id, created_at, updated_at FROM products
      UNION ALL SELECT request_id, name, description, price, stock, category, status, CAST(NULL AS VARCHAR),
                       requested_at, requested_at FROM creates)
SELECT b.id, coalesce(l.name, b.name) AS name, coalesce(l.description, b.description) AS description,
       coalesce(l.price, b.price) AS price, coalesce(l.stock, b.stock) AS stock,
       coalesce(l.category, b.category) AS category, coalesce(l.status, b.status) AS status, b.seller_id,
       b.created_at, coalesce(l.updated_at, b.updated_at) AS updated_at
FROM b LEFT JOIN l ON l.product_id = b.id
"""

PRODUCT_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM product_requests),
bad AS (SELECT DISTINCT request_id FROM ({VALIDATE_PRODUCT_REQUESTS_SQL})),
steps AS (
  SELECT id, -1 AS seq, name, price, category, status, updated_at AS valid_from FROM products
  UNION ALL SELECT request_id, seq, name, price, category, status, requested_at FROM r
            WHERE kind = 'create' AND request_id NOT IN (SELECT request_id FROM bad)),
changes AS (
  SELECT * FROM steps
  UNION ALL SELECT product_id, r.seq, CASE WHEN kind = 'patch' THEN r.name END, CASE WHEN kind = 'patch' THEN r.price END,
                   CASE WHEN kind = 'patch' THEN r.category END, CASE WHEN kind = 'patch' THEN r.status ELSE 'ARCHIVED' END, requested_at
            FROM r JOIN steps s ON s.id = r.product_id AND s.seq < r.seq
            WHERE kind IN ('patch', 'archive') AND request_id NOT IN (SELECT request_id FROM bad)),
states AS (
  SELECT id, seq, valid_from, last_value(name IGNORE NULLS) OVER w AS name, last_value(price IGNORE NULLS) OVER w AS price,
         last_value(category IGNORE NULLS) OVER w AS category, last_value(status IGNORE NULLS) OVER w AS status
  FROM changes WINDOW w AS (PARTITION BY id ORDER BY seq)),
versions AS (
  SELECT * FROM states
  QUALIFY row(name, price, category, status) IS DISTINCT FROM lag(row(name, price, category, status)) OVER (PARTITION BY id ORDER BY seq))
SELECT id AS product_id, row_number() OVER w AS version, name, price, category, status, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY seq)
"""
