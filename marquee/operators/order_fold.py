"""Order requests settled one at a time inside a task, over the part of the marketplace that they share."""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from marquee.operators import orders as od
from marquee.schemas import OPEN_ORDER_STATUSES

FOLD_SCHEMA = "request_id string, seq long, kind string, error_code string, dropped boolean, keeps_promo boolean"
# Verdicts of a slice, and in rows of their own what it leaves for later slices; ``value`` is JSON.
SLICE_SCHEMA = f"{FOLD_SCHEMA}, group string, thing string, name string, value string"
_VERDICT = ["request_id", "seq", "kind", "error_code", "dropped", "keeps_promo"]
_CARRIED = ["group", "thing", "name", "value"]
_MINUTE = od.RATE_LIMIT_SECONDS * 1_000_000


@dataclass
class Order:
    status: str
    promo: str | None
    lines: list[tuple[str, int]]


class Marketplace:
    """What accepted requests changed so far; the rows of requests bring the state before the batch."""

    def __init__(self) -> None:
        self.moved: defaultdict[str, int] = defaultdict(int)
        self.moved_before: defaultdict[str, int] = defaultdict(int)
        self.uses: dict[str, int] = {}
        self.opened: defaultdict[str, int] = defaultdict(int)
        self.times: defaultdict[tuple[str, str], list[int]] = defaultdict(list)
        self.orders: dict[str, Order] = {}

    def recall(self, thing: str, name: str, value: str) -> None:
        """Take over what an earlier slice changed; of the same thing, the latest comes last."""
        known = json.loads(value)
        if thing == "product":
            self.moved[name] += known
            self.moved_before[name] += known
        elif thing == "promo":
            self.uses[name] = known
        elif thing == "user":
            self.opened[name], self.times[name, "create"], self.times[name, "amend"] = known
        else:
            self.orders[name] = Order(known[0], known[1], [tuple(line) for line in known[2]])

    def changes(self) -> Iterator[tuple[str, str, str]]:
        """Thing, name and value for ``recall``.  Stock comes as the quantity that this slice moved, since a
        cancellation returns products that no request of the slice asks for."""
        for name, moved in self.moved.items():
            if moved != self.moved_before[name]:
                yield "product", name, json.dumps(moved - self.moved_before[name])
        for name, uses in self.uses.items():
            yield "promo", name, json.dumps(uses)
        for name in self.opened.keys() | {user for user, _ in self.times}:
            if name is not None:
                yield "user", name, json.dumps([self.opened[name], self.times[name, "create"], self.times[name, "amend"]])
        for name, order in self.orders.items():
            yield "order", name, json.dumps([order.status, order.promo, order.lines])

    def judge(self, row: dict) -> tuple[str | None, bool, bool]:
        """Error code, whether the order lost its promo, and whether it holds one afterwards."""
        if row["invalid"]:
            return od.VALIDATION_ERROR, False, False
        if row["kind"] == "cancel":
            return self._cancel(row), False, False
        if row["recent"] or self._just_before(row):
            return od.ORDER_LIMIT_EXCEEDED, False, False
        error, dropped, keeps = self._create(row) if row["kind"] == "create" else self._amend(row)
        if error is None and row["at"] is not None:
            insort(self.times[row["user_id"], row["kind"]], row["at"])
        return error, dropped, keeps

    def _just_before(self, row: dict) -> bool:
        """Whether the user had a request of this kind accepted less than a minute before."""
        times = self.times[row["user_id"], row["kind"]]
        before = 0 if row["at"] is None else bisect_right(times, row["at"])
        return before > 0 and row["at"] - times[before - 1] < _MINUTE

    def _create(self, row: dict) -> tuple[str | None, bool, bool]:
        if row["open_orders"] + self.opened[row["user_id"]] > 0:
            return od.ORDER_HAS_ACTIVE, False, False
        if row["product_error"]:
            return row["product_error"], False, False
        wanted: defaultdict[str, int] = defaultdict(int)
        for line in row["lines"]:
            wanted[line["product_id"]] += line["quantity"]
        stock = {line["product_id"]: line["stock"] for line in row["lines"]}
        if any(quantity > stock[product] + self.moved[product] for product, quantity in wanted.items()):
            return od.INSUFFICIENT_STOCK, False, False
        if row["promo_error"] == od.PROMO_CODE_INVALID or self._used_up(row):
            return od.PROMO_CODE_INVALID, False, False
        if row["promo_error"]:
            return row["promo_error"], False, False
        if row["promo"]:
            self._count_use(row, row["promo"], 1)
        self.opened[row["user_id"]] += 1
        self.orders[row["request_id"]] = Order("CREATED", row["promo"], list(wanted.items()))
        self._move(wanted.items(), -1)
        return None, False, bool(row["promo"])

    def _amend(self, row: dict) -> tuple[str | None, bool, bool]:
        order, error = self._named_order(row)
        if error is None and order.status != "CREATED":
            error = od.INVALID_STATE_TRANSITION
        error = error or row["product_error"]
        if error:
            return error, False, False
        left = defaultdict(int)
        for product, quantity in order.lines:
            left[product] += quantity
        for line in row["lines"]:
            product = line["product_id"]
            if line["quantity"] > line["stock"] + self.moved[product] + left[product]:
                return od.INSUFFICIENT_STOCK, False, False
            left[product] -= line["quantity"]
        self._move(left.items(), 1)
        order.lines = [(line["product_id"], line["quantity"]) for line in row["lines"]]
        dropped = order.promo is not None and (row["promo_error"] is not None or self._used_up(row))
        if dropped:
            self._count_use(row, order.promo, -1)
            order.promo = None
        return None, dropped, order.promo is not None

    def _cancel(self, row: dict) -> str | None:
        order, error = self._named_order(row)
        if error is None and order.status not in OPEN_ORDER_STATUSES:
            error = od.INVALID_STATE_TRANSITION
        if error:
            return error
        order.status = "CANCELED"
        self._move(order.lines, 1)
        self.opened[row["user_id"]] -= 1
        if order.promo is not None:
            self._count_use(row, order.promo, -1)
        return None

    def _named_order(self, row: dict) -> tuple[Order | None, str | None]:
        order = self.orders.get(row["target"])
        if order is None and row["owner"] is not None and not row["made_here"]:
            held = [(line["product_id"], line["quantity"]) for line in row["held"] or []]
            order = self.orders[row["target"]] = Order(row["status"], row["promo"], held)
        if order is None:
            return None, od.ORDER_NOT_FOUND
        return order, None if row["owner"] == row["user_id"] else od.ORDER_OWNERSHIP_VIOLATION

    def _move(self, lines: Iterator[tuple[str, int]], sign: int) -> None:
        for product, quantity in lines:
            self.moved[product] += sign * quantity

    def _used_up(self, row: dict) -> bool:
        most = row["max_uses"]
        return row["promo"] is not None and most is not None and self.uses.get(row["promo"], row["uses"]) >= most

    def _count_use(self, row: dict, promo: str, step: int) -> None:
        self.uses[promo] = max(0, self.uses.get(promo, row["uses"]) + step)


def _columns(rows: list[tuple]) -> list[pa.Array]:
    """Verdict rows as columns of ``FOLD_SCHEMA``."""
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]
    return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]


def fold_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdicts of whole groups of requests, sorted by ``group`` and then in the order to apply them."""
    group, market = None, Marketplace()
    for batch in batches:
        done: list[tuple] = []
        for row in batch.to_pylist():
            if row["group"] != group:
                group, market = row["group"], Marketplace()
            done.append((row["request_id"], row["seq"], row["kind"], *market.judge(row)))
        if done:
            yield pa.record_batch(_columns(done), _VERDICT)


def fold_slice(requests: pa.Table, carried: pa.Table) -> pa.Table:
    """Verdicts of the next slice of a group, followed by what the slice changed (``SLICE_SCHEMA``).

    ``carried`` holds what earlier slices changed of the things that this one asks for.
    """
    market = Marketplace()
    for row in carried.sort_by("slice").to_pylist():
        market.recall(row["thing"], row["name"], row["value"])
    done: list[tuple] = []
    for batch in requests.sort_by([("seq", "ascending"), ("request_id", "ascending")]).to_batches(max_chunksize=10_000):
        done += [(row["request_id"], row["seq"], row["kind"], *market.judge(row)) for row in batch.to_pylist()]
    changed = [(requests["group"][0].as_py(), *change) for change in market.changes()]
    verdicts = _columns(done + [(None,) * len(_VERDICT)] * len(changed))
    state = zip(*([(None,) * len(_CARRIED)] * len(done) + changed))
    return pa.table(verdicts + [pa.array(column, pa.string()) for column in state], _VERDICT + _CARRIED)
