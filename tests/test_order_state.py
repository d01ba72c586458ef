"""Stored order state, line repair, companions, transfers and ordered reports, against brute force on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gearwise.functions.columns import discount_amount, net_amount
from gearwise.plans import baskets, repairs
from gearwise.sources.bundle import ShopSources
from gearwise.sources.schemas import RAW_SCHEMAS
from gearwise.sources.tables import VersionedTable, with_position, write_in_order

T = dt.datetime
CUT = T(2022, 1, 1)


def made_up_shop(seed, orders=60, lines=150):
    """Orders in several versions and lines that come before or after them, as rows of the extracts."""
    draw = random.Random(seed)

    def day():
        return T(2021, 9, 1) + dt.timedelta(days=draw.randrange(240))

    log = []
    for _ in range(orders):
        number = draw.choice([None, *range(1, 41)])
        placed = day()
        log.append(dict(order_id=number, customer_id=draw.randrange(5), order_status=draw.randrange(1, 3), order_date=placed,
                        required_date=draw.choice(["2022-02-03", "02/03/2022", "NULL", None]), shipped_date=None,
                        store_id=draw.randrange(3), staff_id=draw.randrange(4),
                        extracted_at=placed + dt.timedelta(days=draw.randrange(60))))
    log = list({(r["order_id"], r["extracted_at"]): r for r in log}.values())
    log += draw.sample(log, 8)
    items = [dict(item_id=draw.choice([None, 1, 2, 3, 4]), order_id=draw.randrange(1, 45), product_id=draw.randrange(8),
                  quantity=draw.randrange(-1, 6), list_price=draw.choice([10.0, 19.99]), discount=draw.choice([0.0, 0.07, 5.0]),
                  extracted_at=day()) for _ in range(lines)]
    return log, items + draw.sample(items, 20)


def frame(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)


def shop(spark, log, items):
    return ShopSources(spark, raw={"shop_orders": frame(spark, "shop_orders", log),
                                   "shop_order_items": frame(spark, "shop_order_items", items)})


def latest(log):
    found = {}
    for r in sorted(log, key=lambda r: r["extracted_at"]):
        if r["order_id"] is not None:
            found[r["order_id"]] = r
    return found


def net(r):
    return r["quantity"] * r["list_price"] * (1 - r["discount"])


def metrics_by_hand(log, items):
    orders, sums, dates = latest(log), defaultdict(lambda: [set(), 0, 0.0]), defaultdict(list)
    for r in orders.values():
        for entity, column in (("customer", "customer_id"), ("store", "store_id"), ("employee", "staff_id")):
            sums[entity, r[column]][0].add(r["order_id"])
            dates[entity, r[column]].append(r["order_date"])
    for r in items:
        order = orders.get(r["order_id"])
        if order is None or r["item_id"] is None:
            continue
        sums["product", r["product_id"]][0].add(r["order_id"])
        dates["product", r["product_id"]].append(order["order_date"])
        for key in (("product", r["product_id"]), ("customer", order["customer_id"]), ("store", order["store_id"]),
                    ("employee", order["staff_id"])):
            sums[key][1] += r["quantity"]
            sums[key][2] += net(r)
    return {(*key, len(ids), units, round(amount, 4), min(dates[key]), max(dates[key])) for key, (ids, units, amount) in sums.items()}


def as_set(metrics):
    return {(r.entity, r.entity_id, r.total_orders, r.units, round(r.net_revenue, 4), r.first_order_date, r.last_order_date)
            for r in metrics.collect()}


def history_by_hand(log):
    out = []
    versions = {(r["order_id"], r["extracted_at"]): r for r in log if r["order_id"] is not None}
    for order, rows in groupby(sorted(versions.values(), key=lambda r: (r["order_id"], r["extracted_at"])), lambda r: r["order_id"]):
        periods = []
        for r in rows:
            state = (r["customer_id"], r["store_id"], r["staff_id"], r["order_date"], str(r["order_status"]),
                     dt.date(2022, 2, 3) if r["required_date"] == "2022-02-03" else None)
            if not periods or periods[-1][0] != state:
                periods.append((state, r["extracted_at"]))
        ends = [start for _, start in periods[1:]] + [None]
        out += [(order, k, *state, start, end, end is None) for k, ((state, start), end) in enumerate(zip(periods, ends), 1)]
    return sorted(out, key=lambda row: row[:2])


def test_companions_match_brute_force(spark):
    draw = random.Random(4)
    bought = [(order, product) for order in range(200) for product in draw.choices(range(12), k=draw.randrange(5))]
    bought += [(999, product) for product in range(60)] + [(7777, 1), (7777, 2), (3, 500)]  # one huge order, and unknown ids
    log = frame(spark, "shop_orders", [dict(order_id=o, customer_id=1, order_status=4, order_date=CUT, required_date=None, shipped_date=None,
                                            store_id=1, staff_id=1, extracted_at=CUT) for o in [*range(200), 5, 999]])
    items = spark.createDataFrame(bought, "order_id bigint, product_id bigint")
    products = spark.createDataFrame([(p, f"bike {p % 3}") for p in range(60)], "product_id bigint, product_name string")
    sets = defaultdict(set)
    for order, product in bought:
        if order != 7777 and product < 60:
            sets[order].add(product)
    single, pairs = Counter(), Counter()
    for basket in sets.values():
        single.update(basket)
        pairs.update((a, b) for a in basket for b in basket if a != b)
    expected = {}
    for a in {a for a, _ in pairs}:
        best = sorted((-n, single[b], b) for (x, b), n in pairs.items() if x == a)[:5]
        for rank, (n, holding, b) in enumerate(best, 1):
            expected[a, rank] = (b, f"bike {b % 3}", -n, -n / single[a], -n / single[a] / (holding / len(sets)))
    got = {(r.product_id, r.companion_rank): (r.companion_id, r.companion_name, r.orders_together, r.confidence, r.lift)
           for r in baskets.companion_products(log, items, products).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:3] == expected[k][:3] and got[k][3:] == pytest.approx(expected[k][3:]) for k in got)


def test_repaired_lines_list_all_problems(spark, tmp_path):
    day = T(2024, 1, 1)
    lines = [(1, 1, 1, 2, 10.0, 20.0, day), (1, 1, 1, 2, 10.0, 20.0, day), (None, 1, 1, 1, 10.0, 0.1, day), (None, 1, 1, 1, 10.0, 0.1, day),
             (2, 1, 1, 1, 10.0, 0.0, day), (2, 1, 2, 1, 10.0, 0.0, day), (3, 9, 9, -1, 10.0, 101.0, day), (4, 1, 1, 1, 10.0, 1.0, day)]
    names = ["item_id", "order_id", "product_id", "quantity", "list_price", "discount", "extracted_at"]
    expected = {(1, 1, 2, 0.2, 2, 16.0): [], (None, 1, 1, 0.1, 2, 9.0): ["missing line number"], (2, 1, 1, 0.0, 1, 10.0): ["repeated line number"],
                (3, 9, -1, 101.0, 1, 1000.0): ["unknown order", "unknown product", "negative amount", "bad discount"], (4, 1, 1, 1.0, 1, 0.0): []}
    known = spark.createDataFrame([(1, 1), (1, 2)], "order_id bigint, product_id bigint")

    def repaired(rows):
        return repairs.repaired_order_lines(frame(spark, "shop_order_items", [dict(zip(names, r)) for r in rows]), known, known)

    accepted, quarantined = repairs.store_repaired_lines(repaired(lines), str(tmp_path))
    got = [r for side in (accepted, quarantined) for r in side.collect()]
    assert len(got) == 6 and accepted.count() == 2
    assert {(r.item_id, r.order_id, r.quantity, r.discount, r.copies, round(r.net_amount, 6)): r.problems for r in got} == expected
    twice = repaired(lines * 2).withColumn("copies", (F.col("copies") / 2).cast("bigint")).collect()
    assert sorted(map(str, twice)) == sorted(map(str, got))


def test_an_ordered_table_is_sorted_across_its_files(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id", "CASE WHEN id % 9 > 0 THEN id % 3 END AS level").repartition(6)
    stored = write_in_order(VersionedTable(spark, str(tmp_path)), rows, [F.col("level").desc_nulls_last(), F.col("id").asc()])
    in_files = []
    for path in sorted(tmp_path.glob("v-*/part-*.parquet")):
        in_files += [(r.level is None, -(r.level or 0), r.id) for r in spark.read.parquet(str(path)).coalesce(1).collect()]
    assert in_files == sorted(in_files) and len(in_files) == 5000
    places = {r.id: r.position for r in with_position(stored).collect()}
    assert [places[key] for *_, key in in_files] == list(range(1, 5001))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_are_exact_for_any_discount(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = spark.createDataFrame([(1, 1000.0, 100.0), (1, 1000.0, 0.12345), (3, 9.99, 1234.5)], "quantity int, list_price double, discount double")
        assert [float(r[0]) for r in lines.select(net_amount()).collect()] == [-99000.0, 876.55, -36967.995]
        assert [float(r[0]) for r in lines.select(discount_amount()).collect()] == [100000.0, 123.45, 36997.965]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
