"""Marketplace jobs over the catalog, promo, order and request tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marquee.functions.checks import half_up_cents
from marquee.operators import catalog as cat
from marquee.operators import orders as od
from marquee.plans.catalog_pages import CatalogPages
from marquee.session import new_work_dir
from marquee.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name)


def validate_product_requests_job(spark, root):
    return cat.validate_product_requests(_t(spark, root, "product_requests"))


def apply_product_requests_job(spark, root):
    catalog, _ = cat.apply_product_requests(_t(spark, root, "products"), _t(spark, root, "product_requests"))
    return catalog


def product_request_verdicts_job(spark, root):
    _, verdicts = cat.apply_product_requests(_t(spark, root, "products"), _t(spark, root, "product_requests"))
    return verdicts


def product_history_job(spark, root):
    """All versions of the products, from the snapshot through the batch of catalog requests."""
    return cat.product_history(_t(spark, root, "products"), _t(spark, root, "product_requests"))


def monthly_category_sales_job(spark, root):
    return od.monthly_category_sales(_t(spark, root, "market_orders"), _t(spark, root, "order_items"), _t(spark, root, "products"))


def lookup_products_job(spark, root):
    return cat.lookup_products(_t(spark, root, "products"), _t(spark, root, "product_requests"))


def list_products_job(spark, root, status="ACTIVE", category="kitchen", page=2, size=20, stored_pages=None):
    """One page of the catalog, from the folder ``stored_pages`` of an earlier ``CatalogPages.write`` if given."""
    pages = (CatalogPages(spark, stored_pages) if stored_pages else
             CatalogPages.write(_t(spark, root, "products"), new_work_dir(spark, "catalog-pages")))
    return pages.page(status, category, page, size)


def validate_order_requests_job(spark, root):
    return od.order_request_problems(_t(spark, root, "order_requests"))


def order_rate_limit_check_job(spark, root):
    return od.order_rate_limit_check(_t(spark, root, "order_requests"), _t(spark, root, "user_operations"))


def active_order_check_job(spark, root):
    return od.active_order_check(_t(spark, root, "order_requests"), _t(spark, root, "market_orders"))


def merge_order_lines_job(spark, root):
    return od.merge_order_lines(_t(spark, root, "order_requests"))


def _checked(spark, root):
    requests, products = _t(spark, root, "order_requests"), _t(spark, root, "products")
    lines = od.merge_order_lines(requests)
    return requests, products, lines, od.product_check(lines, products)


def order_product_check_job(spark, root):
    _, _, _, checked = _checked(spark, root)
    return checked


def stock_shortages_job(spark, root):
    _, products, lines, checked = _checked(spark, root)
    return od.stock_shortages(lines, products, checked)


def price_order_requests_job(spark, root):
    _, products, lines, checked = _checked(spark, root)
    priced = od.price_order_requests(lines, products, checked)
    return priced.select("request_id", half_up_cents(F.col("subtotal")).alias("subtotal"))


def promo_code_check_job(spark, root):
    requests, products, lines, checked = _checked(spark, root)
    priced = od.price_order_requests(lines, products, checked)
    return od.promo_code_check(priced, requests, _t(spark, root, "promo_codes"))


def order_discounts_job(spark, root):
    requests, products, lines, checked = _checked(spark, root)
    promos = _t(spark, root, "promo_codes")
    priced = od.price_order_requests(lines, products, checked)
    return od.order_discounts(priced, requests, promos, od.promo_code_check(priced, requests, promos))


def list_orders_job(spark, root):
    return od.list_orders(_t(spark, root, "market_orders"))


def promo_usage_reconciliation_job(spark, root):
    return od.promo_usage_reconciliation(_t(spark, root, "promo_codes"), _t(spark, root, "market_orders"))


def amend_stock_shortages_job(spark, root):
    return od.amend_stock_shortages(_t(spark, root, "order_requests"), _t(spark, root, "market_orders"),
                                    _t(spark, root, "order_items"), _t(spark, root, "products"))
