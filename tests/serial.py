"""Plain one-at-a-time models of the booking and order rules, used as brute-force checks."""

import re

import pandas as pd


def distinct(df, kinds):
    df = df[df["kind"].isin(kinds)].drop_duplicates("request_id")
    return df.sort_values(["seq", "request_id"], kind="stable")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def blank(v):
    v = _none(v)
    return v is None or re.fullmatch(r"\s*", v) is not None


def booking_invalid(r):
    email = _none(r.passenger_email)
    seats = _none(r.seat_count)
    return (blank(r.user_id) or _none(r.flight_id) is None or blank(r.passenger_name) or email is None
            or len(email) > 255 or re.fullmatch(r"[^@\s]+@[^@\s]+", email) is None or seats is None or seats < 1)


def reserve(flights, reservations, requests):
    avail = dict(zip(flights["id"], flights["available_seats"]))
    known_res = set(reservations["booking_id"])
    out = {}
    for r in distinct(requests, ["create"]).itertuples():
        fid, seats = _none(r.flight_id), _none(r.seat_count)
        fid = None if fid is None else int(fid)
        if seats is None or seats < 1:
            v = "INVALID_ARGUMENT"
        elif r.request_id in known_res:
            v = "REPLAY"
        elif fid is None or fid not in avail:
            v = "NOT_FOUND"
        elif avail[fid] < seats:
            v = "RESOURCE_EXHAUSTED"
        else:
            v = "OK"
            avail[fid] -= int(seats)
        out[r.request_id] = (v, avail.get(fid) if fid is not None else None)
    return out


def apply_bookings(flights, reservations, bookings, requests):
    avail = dict(zip(flights["id"], flights["available_seats"]))
    price = dict(zip(flights["id"], flights["price"]))
    res = {b: [s, f, n] for b, s, f, n in zip(reservations["booking_id"], reservations["status"],
                                              reservations["flight_id"], reservations["seat_count"])}
    book = dict(zip(bookings["id"], bookings["status"]))
    out = {}
    for r in distinct(requests, ["create", "cancel"]).itertuples():
        if r.kind == "create":
            fid = _none(r.flight_id)
            if booking_invalid(r):
                out[r.request_id] = ("create", "VALIDATION_ERROR", None)
            elif int(fid) not in avail:
                out[r.request_id] = ("create", "FLIGHT_NOT_FOUND", None)
            elif avail[int(fid)] < r.seat_count:
                out[r.request_id] = ("create", "NOT_ENOUGH_SEATS", None)
            else:
                fid = int(fid)
                avail[fid] -= int(r.seat_count)
                res[r.request_id] = ["ACTIVE", fid, int(r.seat_count)]
                book[r.request_id] = "CONFIRMED"
                out[r.request_id] = ("create", None, price[fid] * int(r.seat_count))
        else:
            b = _none(r.booking_id)
            if b is None or b not in book:
                out[r.request_id] = ("cancel", "NOT_FOUND", None)
            elif book[b] != "CONFIRMED":
                out[r.request_id] = ("cancel", "CONFLICT", None)
            else:
                book[b] = "CANCELLED"
                rel = "NOT_FOUND"
                if b in res and res[b][0] == "ACTIVE":
                    res[b][0] = "RELEASED"
                    avail[res[b][1]] = avail.get(res[b][1], 0) + res[b][2]
                    rel = "OK"
                out[r.request_id] = ("cancel", None, rel)
    return out, avail


PROMO = re.compile(r"[A-Z0-9_]{4,20}")


def order_invalid(r):
    items = r.items
    if _none(r.user_id) is None or (r.kind == "amend" and _none(r.order_id) is None):
        return True
    if items is None or not 1 <= len(items) <= 50:
        return True
    for it in items:
        if it is None or _none(it["product_id"]) is None or _none(it["quantity"]) is None \
                or not 1 <= it["quantity"] <= 999:
            return True
    code = _none(r.promo_code)
    return code is not None and PROMO.fullmatch(code) is None


def place(requests, products, promos, orders, ops):
    from decimal import ROUND_HALF_UP, Decimal

    stock = dict(zip(products["id"], products["stock"]))
    status = dict(zip(products["id"], products["status"]))
    price = dict(zip(products["id"], products["price"]))
    promo = {p.code: p for p in promos.itertuples()}
    uses = {p.id: (0 if pd.isna(p.current_uses) else int(p.current_uses)) for p in promos.itertuples()}
    open_users = set(orders[orders["status"].isin(["CREATED", "PAYMENT_PENDING"])]["user_id"])
    op_times = {}
    for o in ops.itertuples():
        if o.operation_type == "CREATE_ORDER" and not pd.isna(o.created_at):
            op_times.setdefault(o.user_id, []).append(o.created_at)
    out = {}
    for r in distinct(requests, ["create"]).itertuples():
        if order_invalid(r):
            out[r.request_id] = ("VALIDATION_ERROR", None, None, None)
            continue
        before = [t for t in op_times.get(r.user_id, []) if t <= r.requested_at]
        if before and (r.requested_at - max(before)).total_seconds() < 60:
            out[r.request_id] = ("ORDER_LIMIT_EXCEEDED", None, None, None)
            continue
        if r.user_id in open_users:
            out[r.request_id] = ("ORDER_HAS_ACTIVE", None, None, None)
            continue
        merged = {}
        for it in r.items:
            merged[it["product_id"]] = merged.get(it["product_id"], 0) + int(it["quantity"])
        bad = sorted(p for p in merged if p not in status or status[p] != "ACTIVE")
        if bad:
            out[r.request_id] = ("PRODUCT_NOT_FOUND" if bad[0] not in status else "PRODUCT_INACTIVE", None, None, None)
            continue
        if any(q > stock[p] for p, q in merged.items()):
            out[r.request_id] = ("INSUFFICIENT_STOCK", None, None, None)
            continue
        subtotal = sum(price[p] * q for p, q in merged.items())
        d = Decimal(0)
        code = _none(r.promo_code)
        if code is not None:
            p = promo.get(code)
            if (p is None or p.active is False or uses[p.id] >= p.max_uses or r.requested_at < p.valid_from
                    or r.requested_at > p.valid_until):
                out[r.request_id] = ("PROMO_CODE_INVALID", None, None, None)
                continue
            if subtotal < (p.min_order_amount if p.min_order_amount is not None else 0):
                out[r.request_id] = ("PROMO_CODE_MIN_AMOUNT", None, None, None)
                continue
            if p.discount_type == "PERCENTAGE":
                d = min(subtotal * p.discount_value / 100, subtotal * Decimal("0.7"))
            else:
                d = min(p.discount_value, subtotal)
            uses[p.id] += 1
        for p_id, q in merged.items():
            stock[p_id] -= q
        open_users.add(r.user_id)
        op_times.setdefault(r.user_id, []).append(r.requested_at)
        cents = Decimal("0.01")
        out[r.request_id] = (None, subtotal.quantize(cents), d.quantize(cents, ROUND_HALF_UP),
                             (subtotal - d).quantize(cents, ROUND_HALF_UP))
    return out


def cancel(requests, orders):
    state = {o.id: [o.user_id, o.status] for o in orders.itertuples()}
    out = {}
    for r in distinct(requests, ["cancel"]).itertuples():
        oid, uid = _none(r.order_id), _none(r.user_id)
        if oid is None or uid is None:
            out[r.request_id] = "VALIDATION_ERROR"
        elif oid not in state:
            out[r.request_id] = "ORDER_NOT_FOUND"
        elif state[oid][0] != uid:
            out[r.request_id] = "ORDER_OWNERSHIP_VIOLATION"
        elif state[oid][1] not in ("CREATED", "PAYMENT_PENDING"):
            out[r.request_id] = "INVALID_STATE_TRANSITION"
        else:
            state[oid][1] = "CANCELED"
            out[r.request_id] = None
    return out


def amend(requests, products, promos, orders, items, ops):
    from decimal import ROUND_HALF_UP, Decimal

    stock = dict(zip(products["id"], products["stock"]))
    status = dict(zip(products["id"], products["status"]))
    price = dict(zip(products["id"], products["price"]))
    order = {o.id: [o.user_id, o.status, _none(o.promo_code_id)] for o in orders.itertuples()}
    held = {}
    for it in items.itertuples():
        held.setdefault(it.order_id, []).append((it.product_id, int(it.quantity)))
    promo = {p.id: p for p in promos.itertuples()}
    uses = {p.id: (0 if pd.isna(p.current_uses) else int(p.current_uses)) for p in promos.itertuples()}
    op_times = {}
    for o in ops.itertuples():
        if o.operation_type == "UPDATE_ORDER" and not pd.isna(o.created_at):
            op_times.setdefault(o.user_id, []).append(o.created_at)
    out = {}
    cents = Decimal("0.01")
    for r in distinct(requests, ["amend"]).itertuples():
        if order_invalid(r):
            out[r.request_id] = ("VALIDATION_ERROR",)
            continue
        before = [t for t in op_times.get(r.user_id, []) if t <= r.requested_at]
        if before and (r.requested_at - max(before)).total_seconds() < 60:
            out[r.request_id] = ("ORDER_LIMIT_EXCEEDED",)
            continue
        if r.order_id not in order:
            out[r.request_id] = ("ORDER_NOT_FOUND",)
            continue
        owner, st, pid = order[r.order_id]
        if owner != r.user_id:
            out[r.request_id] = ("ORDER_OWNERSHIP_VIOLATION",)
            continue
        if st != "CREATED":
            out[r.request_id] = ("INVALID_STATE_TRANSITION",)
            continue
        new = [(it["product_id"], int(it["quantity"])) for it in r.items]
        bad = [p for p, _ in new if p not in status or status[p] != "ACTIVE"]
        if bad:
            out[r.request_id] = ("PRODUCT_NOT_FOUND" if bad[0] not in status else "PRODUCT_INACTIVE",)
            continue
        avail = dict(stock)
        for p, q in held.get(r.order_id, []):
            avail[p] = avail.get(p, 0) + q
        short = False
        for p, q in new:
            if q > avail[p]:
                short = True
            avail[p] -= q
        if short:
            out[r.request_id] = ("INSUFFICIENT_STOCK",)
            continue
        stock = avail
        held[r.order_id] = new
        subtotal = sum(price[p] * q for p, q in new)
        d, dropped = Decimal(0), False
        if pid is not None:
            p = promo[pid]
            if (p.active is not True or uses[pid] >= p.max_uses or r.requested_at < p.valid_from
                    or r.requested_at > p.valid_until
                    or subtotal < (p.min_order_amount if p.min_order_amount is not None else 0)):
                dropped = True
                order[r.order_id][2] = None
                uses[pid] = max(0, uses[pid] - 1)
            elif p.discount_type == "PERCENTAGE":
                d = min(subtotal * p.discount_value / 100, subtotal * Decimal("0.7"))
            else:
                d = min(p.discount_value, subtotal)
        op_times.setdefault(r.user_id, []).append(r.requested_at)
        out[r.request_id] = (None, dropped, subtotal.quantize(cents), d.quantize(cents, ROUND_HALF_UP),
                             (subtotal - d).quantize(cents, ROUND_HALF_UP))
    return out


FIELDS = ["name", "description", "price", "stock", "category", "status"]


def product_invalid(r):
    from decimal import Decimal

    v = {f: _none(getattr(r, f)) for f in FIELDS}
    if r.kind == "create" and any(v[f] is None for f in ("name", "price", "stock", "category", "status")):
        return True
    return ((v["name"] is not None and not 1 <= len(v["name"]) <= 255)
            or (v["description"] is not None and len(v["description"]) > 4000)
            or (v["price"] is not None and v["price"] < Decimal("0.01"))
            or (v["stock"] is not None and v["stock"] < 0)
            or (v["category"] is not None and not 1 <= len(v["category"]) <= 100)
            or (v["status"] is not None and v["status"] not in ("ACTIVE", "INACTIVE", "ARCHIVED")))


def apply_products(products, requests):
    catalog = {p.id: {**{f: _none(getattr(p, f)) for f in FIELDS}, "updated_at": p.updated_at}
               for p in products.itertuples()}
    verdicts = {}
    for r in distinct(requests, ["create", "patch", "archive"]).itertuples():
        pid = _none(r.product_id)
        if r.kind in ("create", "patch") and product_invalid(r):
            verdicts[r.request_id] = "VALIDATION_ERROR"
        elif r.kind in ("patch", "archive") and (pid is None or pid not in catalog):
            verdicts[r.request_id] = "PRODUCT_NOT_FOUND"
        elif r.kind == "create":
            catalog[r.request_id] = {**{f: _none(getattr(r, f)) for f in FIELDS}, "updated_at": r.requested_at}
            verdicts[r.request_id] = None
        else:
            row = catalog[pid]
            if r.kind == "patch":
                for f in FIELDS:
                    if _none(getattr(r, f)) is not None:
                        row[f] = getattr(r, f)
            else:
                row["status"] = "ARCHIVED"
            row["updated_at"] = r.requested_at
            verdicts[r.request_id] = None
    return catalog, verdicts


def apply_orders(requests, products, promos, orders, items, ops, final=None):
    """Creates, cancels and amendments over one shared state, one at a time in seq order.

    ``final`` receives the state after the last request.
    """
    from decimal import ROUND_HALF_UP, Decimal

    stock = dict(zip(products["id"], products["stock"]))
    status = dict(zip(products["id"], products["status"]))
    price = dict(zip(products["id"], products["price"]))
    order = {o.id: [o.user_id, o.status, _none(o.promo_code_id)] for o in orders.itertuples()}
    held = {}
    for it in items.itertuples():
        held.setdefault(it.order_id, []).append((it.product_id, int(it.quantity)))
    promo_by_code = {p.code: p for p in promos.itertuples()}
    promo = {p.id: p for p in promos.itertuples()}
    uses = {p.id: (0 if pd.isna(p.current_uses) else int(p.current_uses)) for p in promos.itertuples()}
    amounts = {o.id: (o.total_amount, _none(o.discount_amount)) for o in orders.itertuples()}
    times = {}
    for o in ops.itertuples():
        if not pd.isna(o.created_at):
            times.setdefault((o.user_id, o.operation_type), []).append(o.created_at)

    def limited(user, kind, at):
        before = [t for t in times.get((user, kind), []) if t <= at]
        return bool(before) and (at - max(before)).total_seconds() < 60

    def amount(subtotal, p):
        if p is None:
            d = Decimal(0)
        elif p.discount_type == "PERCENTAGE":
            d = min(subtotal * p.discount_value / 100, subtotal * Decimal("0.7"))
        else:
            d = min(p.discount_value, subtotal)
        return tuple(x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in (subtotal - d, d))

    def bad_product(products_named):
        bad = [p for p in products_named if p not in status or status[p] != "ACTIVE"]
        return None if not bad else ("PRODUCT_NOT_FOUND" if bad[0] not in status else "PRODUCT_INACTIVE")

    def promo_ok(p, at, subtotal, n_uses):
        return not (p.active is False or n_uses >= p.max_uses or at < p.valid_from or at > p.valid_until), \
            subtotal >= (p.min_order_amount if p.min_order_amount is not None else 0)

    out = {}
    for r in distinct(requests, ["create", "cancel", "amend"]).itertuples():
        if r.kind == "cancel":
            oid, uid = _none(r.order_id), _none(r.user_id)
            if oid is None or uid is None:
                v = "VALIDATION_ERROR"
            elif oid not in order:
                v = "ORDER_NOT_FOUND"
            elif order[oid][0] != uid:
                v = "ORDER_OWNERSHIP_VIOLATION"
            elif order[oid][1] not in ("CREATED", "PAYMENT_PENDING"):
                v = "INVALID_STATE_TRANSITION"
            else:
                v = None
                order[oid][1] = "CANCELED"
                for p, q in held.get(oid, []):
                    stock[p] += q
                if order[oid][2] is not None:
                    uses[order[oid][2]] = max(0, uses[order[oid][2]] - 1)
            out[r.request_id] = (r.kind, v, None)
            continue
        if order_invalid(r):
            out[r.request_id] = (r.kind, "VALIDATION_ERROR", None)
            continue
        op = "CREATE_ORDER" if r.kind == "create" else "UPDATE_ORDER"
        if limited(r.user_id, op, r.requested_at):
            out[r.request_id] = (r.kind, "ORDER_LIMIT_EXCEEDED", None)
            continue
        lines = [(it["product_id"], int(it["quantity"])) for it in r.items]
        if r.kind == "create":
            if any(o[0] == r.user_id and o[1] in ("CREATED", "PAYMENT_PENDING") for o in order.values()):
                out[r.request_id] = (r.kind, "ORDER_HAS_ACTIVE", None)
                continue
            merged = {}
            for p, q in lines:
                merged[p] = merged.get(p, 0) + q
            v = bad_product(sorted(merged))
            if v is None and any(q > stock[p] for p, q in merged.items()):
                v = "INSUFFICIENT_STOCK"
            subtotal = sum(price[p] * q for p, q in merged.items()) if v is None else None
            pid = None
            if v is None and _none(r.promo_code) is not None:
                p = promo_by_code.get(r.promo_code)
                usable, enough = (False, False) if p is None else promo_ok(p, r.requested_at, subtotal, uses[p.id])
                v = "PROMO_CODE_INVALID" if not usable else (None if enough else "PROMO_CODE_MIN_AMOUNT")
                pid = None if p is None else p.id
            if v is None:
                for p, q in merged.items():
                    stock[p] -= q
                if pid is not None:
                    uses[pid] += 1
                order[r.request_id] = [r.user_id, "CREATED", pid]
                held[r.request_id] = list(merged.items())
                amounts[r.request_id] = amount(subtotal, promo.get(pid))
                times.setdefault((r.user_id, op), []).append(r.requested_at)
            out[r.request_id] = (r.kind, v, None)
            continue
        if r.order_id not in order:
            v = "ORDER_NOT_FOUND"
        elif order[r.order_id][0] != r.user_id:
            v = "ORDER_OWNERSHIP_VIOLATION"
        elif order[r.order_id][1] != "CREATED":
            v = "INVALID_STATE_TRANSITION"
        else:
            v = bad_product([p for p, _ in lines])
        if v is not None:
            out[r.request_id] = (r.kind, v, None)
            continue
        avail = dict(stock)
        for p, q in held.get(r.order_id, []):
            avail[p] = avail.get(p, 0) + q
        short = False
        for p, q in lines:
            if q > avail[p]:
                short = True
            avail[p] -= q
        if short:
            out[r.request_id] = (r.kind, "INSUFFICIENT_STOCK", None)
            continue
        stock = avail
        held[r.order_id] = lines
        subtotal = sum(price[p] * q for p, q in lines)
        dropped = False
        pid = order[r.order_id][2]
        if pid is not None:
            usable, enough = promo_ok(promo[pid], r.requested_at, subtotal, uses[pid])
            if not (usable and enough and promo[pid].active is True):
                dropped = True
                order[r.order_id][2] = None
                uses[pid] = max(0, uses[pid] - 1)
        total, discount = amount(subtotal, promo.get(order[r.order_id][2]))
        amounts[r.order_id] = (total, discount if pid is not None else amounts[r.order_id][1])
        times.setdefault((r.user_id, op), []).append(r.requested_at)
        out[r.request_id] = (r.kind, None, dropped)
    if final is not None:
        final.update(stock=stock, uses=uses, held=held, times=times,
                     orders={k: (*v, *amounts[k]) for k, v in order.items()})
    return out
