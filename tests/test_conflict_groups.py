"""Order batches split into groups of requests that affect each other."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from marquee.operators.order_fold import fold_orders
from marquee.plans import order_batch, order_ledger
from tests import serial

START = dt.datetime(2026, 5, 30, 12)
SCHEMAS = {
    "requests": "request_id string, seq long, requested_at timestamp, kind string, user_id string, order_id string, "
                "items array<struct<product_id:string,quantity:int>>, promo_code string",
    "products": "id string, status string, stock int, price decimal(12,2)",
    "promos": "id string, code string, discount_type string, discount_value decimal(12,2), min_order_amount decimal(12,2), "
              "max_uses int, current_uses int, valid_from timestamp, valid_until timestamp, active boolean",
    "orders": "id string, user_id string, status string, promo_code_id string, total_amount decimal(12,2), "
              "discount_amount decimal(12,2), created_at timestamp, updated_at timestamp",
    "items": "id string, order_id string, product_id string, quantity int, price_at_order decimal(12,2)",
    "operations": "id string, user_id string, operation_type string, created_at timestamp",
}


def frames(spark, tables):
    return [spark.createDataFrame(tables[name], schema) for name, schema in SCHEMAS.items()]


def made_up_batch(seed):
    """A made-up shop with scarce and plentiful products, tight promo codes, and 300 mixed requests."""
    draw = random.Random(seed)
    days = (START - dt.timedelta(days=9), START + dt.timedelta(days=9))
    money = lambda most: Decimal(draw.randrange(100, most)) / 100
    products = [(f"p{i}", draw.choice(["ACTIVE"] * 9 + ["ARCHIVED"]), draw.choice([0, 3, 9, 9999]), money(5000)) for i in range(40)]
    promos = [(f"c{i}", f"CODE{i}", draw.choice(["PERCENTAGE", "FIXED_AMOUNT"]), money(3000), draw.choice([None, money(3000)]),
               draw.choice([0, 2, 4, 999]), draw.choice([None, 0, 1, 5]), *days, draw.choice([True, True, None, False])) for i in range(8)]
    orders = [(f"o{i}", f"u{i % 50}", draw.choice(["CREATED", "CREATED", "PAID", "PAYMENT_PENDING"]), draw.choice([None, "c1", "c2", "c5"]),
               money(9000), None, START, START) for i in range(60)]
    items = [(f"i{i}", f"o{draw.randrange(60)}", f"p{draw.randrange(40)}", draw.randrange(1, 4), money(5000)) for i in range(150)]
    requests = []
    for i in range(300):
        kind = draw.choice(["create", "create", "cancel", "amend"])
        goods = [(f"p{draw.randrange(41)}", draw.randrange(1, 5)) for _ in range(draw.randrange(1, 4))]
        named = draw.randrange(62)
        target = f"o{named}" if draw.random() < 0.7 else f"r{draw.randrange(i + 1)}"
        user = f"u{named % 50}" if kind != "create" and draw.random() < 0.8 else f"u{draw.randrange(90)}"
        requests.append((f"r{i}", i, START + dt.timedelta(seconds=20 * i), kind, user, None if kind == "create" else target,
                         None if kind == "cancel" else goods, f"CODE{draw.randrange(9)}" if draw.random() < 0.4 else None))
    return {"requests": requests, "products": products, "promos": promos, "orders": orders, "items": items, "operations": []}


@pytest.mark.parametrize("seed, rows", [(1, 10**6), (2, 60), (3, 0)])
def test_groups_settle_like_one_request_after_the_other(spark, monkeypatch, seed, rows):
    monkeypatch.setattr(order_batch, "GROUP_ROWS", rows)
    tables = frames(spark, made_up_batch(seed))
    found = {row.request_id: (row.kind, row.error_code, row.promo_dropped)
             for row in order_batch.apply_order_requests(*tables)[0].collect()}
    expected = serial.apply_orders(*(table.toPandas().astype(object).where(lambda t: t.notna(), None) for table in tables))
    assert found == expected
    assert len({verdict[1] for verdict in expected.values()}) > 8


@pytest.mark.parametrize("seed", [4, 5])
def test_large_groups_settle_slice_by_slice(spark, monkeypatch, seed):
    """The number of rounds follows from the size of the groups, and later slices see what earlier ones changed."""
    rounds, judge = [], order_batch._judge_round
    monkeypatch.setattr(order_batch, "_judge_round", lambda *args: rounds.append(args) or judge(*args))
    monkeypatch.setattr(order_batch, "GROUP_ROWS", 20)
    monkeypatch.setattr(order_batch, "SLICE_ROWS", 250)
    tables = frames(spark, made_up_batch(seed))
    found = {row.request_id: (row.kind, row.error_code, row.promo_dropped)
             for row in order_batch.apply_order_requests(*tables)[0].collect()}
    assert found == serial.apply_orders(*(table.toPandas().astype(object).where(lambda t: t.notna(), None) for table in tables))
    assert 3 <= len(rounds) <= 6


def test_products_that_cannot_run_out_bind_nobody(spark):
    goods = [("lamp", "ACTIVE", 5, Decimal(1)), ("book", "ACTIVE", 1000, Decimal(1)), ("gone", "ACTIVE", 0, Decimal(1))]
    wishes = ["lamp", "lamp", "lamp", "book", "book", "gone", "gone"]
    requests = [(f"r{i}", i, START, "create", f"u{i}", None, [(product, 2)], None) for i, product in enumerate(wishes)]
    tables = frames(spark, {name: [] for name in SCHEMAS} | {"requests": requests, "products": goods})
    groups = order_batch.with_conflict_groups(order_batch.BatchInputs(*tables).requests)
    groups = {row.request_id: row.group for row in groups.collect()}
    assert [groups[f"r{i}"] for i in range(7)] == ["r0", "r0", "r0", "r3", "r4", "r5", "r6"]


def test_a_long_chain_is_settled_in_one_pass(spark, monkeypatch):
    """Each request takes what the one before it would have needed, so every second one succeeds."""
    rounds = []
    monkeypatch.setattr(order_batch, "_judge_round", lambda *args: rounds.append(args))
    products = [(f"p{i}", "ACTIVE", 1, Decimal(1)) for i in range(101)]
    requests = [(f"r{i:03}", i, START, "create", f"u{i}", None, [(f"p{i}", 1), (f"p{i + 1}", 1)], None) for i in range(100)]
    tables = frames(spark, {name: [] for name in SCHEMAS} | {"requests": requests, "products": products})
    monkeypatch.setattr(order_batch, "GROUP_ROWS", 300)
    verdicts = order_batch.apply_order_requests(*tables)[0].orderBy("seq").collect()
    assert [row.error_code for row in verdicts] == [None, "INSUFFICIENT_STOCK"] * 50
    assert not rounds


def test_fold_of_nothing():
    assert list(fold_orders(iter([]))) == []


def in_slices(monkeypatch, settle, size):
    """Sorted rows of each table that ``settle`` gives, with all groups in one task and then in slices."""
    rounds, judge = [], order_batch._judge_round
    monkeypatch.setattr(order_batch, "_judge_round", lambda *args: rounds.append(args) or judge(*args))
    monkeypatch.setattr(order_batch, "SLICE_ROWS", size)
    for rows in (10**6, 0):
        monkeypatch.setattr(order_batch, "GROUP_ROWS", rows)
        yield {name: sorted(map(str, table.collect())) for name, table in settle().items()}
    assert len(rounds) > 1


def test_placed_orders_are_the_same_in_slices(spark, monkeypatch):
    tables = dict(zip(SCHEMAS, frames(spark, made_up_batch(6))))
    del tables["items"]
    whole, sliced = in_slices(monkeypatch, lambda: {"verdicts": order_ledger.place_orders(*tables.values())[0]}, 50)
    assert whole == sliced


def test_state_after_placement_is_the_same_in_slices(spark, monkeypatch):
    requests, products, promos, orders, items, operations = frames(spark, made_up_batch(7))

    def settle():
        result, inputs = order_ledger.place_orders(requests, products, promos, orders, operations)
        return order_ledger.placement_state(result, inputs, products, promos, orders, items, operations)
    whole, sliced = in_slices(monkeypatch, settle, 50)
    assert whole == sliced


def test_state_after_mixed_requests_is_the_same_in_slices(spark, monkeypatch):
    requests, *snapshots = frames(spark, made_up_batch(8))

    def settle():
        return order_batch.order_batch_state(*order_batch.apply_order_requests(requests, *snapshots), *snapshots)
    whole, sliced = in_slices(monkeypatch, settle, 250)
    assert whole == sliced
