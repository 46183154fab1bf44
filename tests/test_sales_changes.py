"""Combined views, restated months and stored tables on small shops worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import profiles as P
from shoplens.operators.cube import sales_cube
from shoplens.operators.loading import loaded_tables
from shoplens.operators.sales_changes import monthly_restatements, revenue_change_drivers
from shoplens.plans import jobs, queries as Q
from shoplens.schemas import RAW_ORDER_BATCHES, RAW_ORDER_ITEM_BATCHES, RAW_ORDER_ITEMS, RAW_ORDERS
from shoplens.sources.store import current_folder, read_table, replace_tables
from shoplens.tables import ShopTables

from shop_fixture import raw_shop


@pytest.fixture(scope="module")
def t(spark):
    return loaded_tables(raw_shop(spark))


def test_customer_profile(t):
    assert {tuple(r) for r in P.customer_profile(t).collect()} == {
        (1, "REGULAR", "2024-01", 2, 10090.0, "Platinum", "At Risk", "Home", "Clothing", True),
        (2, "PREMIUM", "2024-01", 2, 5000.0, "Gold", "Active", "Home", "Clothing", False),
        (3, "VIP", "2024-02", 1, -600.0, "Silver", None, "Home", "Home", False),
        (4, "REGULAR", "2024-01", 0, None, None, None, None, None, False)}
    assert {tuple(r) for r in P.customer_risk_by_quartile(t).collect()} == {
        ("Platinum", "At Risk", 1), ("Gold", "Active", 1), ("Silver", "Single Order", 1)}


def test_sales_cube(t):
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in sales_cube(t).collect()}
    assert cube[None, None, None] == (5, 3, 6, 14690.0)
    assert cube["2024-01", None, None] == (3, 2, 8, 15200.0)  # order 102 has two categories and counts once
    assert cube["2024-01", "SOUTH", "Home"] == (1, 1, 1, 3000.0)
    assert cube[None, None, "Home"] == (4, 3, 1, 12600.0)
    assert sales_cube(ShopTables(t.customers, t.products, t.orders.limit(0), t.order_items)).count() == 0


def test_sales_cube_repeats_no_customer_before_a_shuffle(t):
    plan = sales_cube(t)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "RepartitionByExpression [customer" in plan


def test_drivers(t):
    # January 2024 against the 31 days before it, then February and March 2024 against the 60 days before
    january = {r.category: tuple(r)[1:] for r in revenue_change_drivers(t, "2024-01-01", "2024-01-31").collect()}
    assert january == {"Home": (0.0, 13200.0, 0.0, 0.0, 13200.0), "Clothing": (0.0, 2000.0, 0.0, 0.0, 2000.0)}
    spring = {r.category: tuple(r)[1:] for r in revenue_change_drivers(t, "2024-02-01", "2024-03-31").collect()}
    assert spring["Clothing"] == (2000.0, 90.0, -1500.0, -410.0, 0.0)  # from 4 at 500 to 1 at 90
    assert spring["Home"] == (13200.0, 0.0, 0.0, 0.0, -13200.0)


def restated(orders, lines, order_changes, line_changes, batches):
    """Totals per month after every batch, by rebuilding all tables each time."""
    totals, out = [], set()
    for batch in range(batches + 1):
        now, sold = dict(orders), dict(lines)
        for change, no, order, date, good in sorted(order_changes):
            if no <= batch and good:
                now[order] = date
        for change, no, item, row in sorted(line_changes):
            if no <= batch:
                sold[item] = row
        month = {}
        for date in now.values():
            month.setdefault(date[:7], [0, 0])[0] += 1
        for order, quantity in sold.values():
            if order in now:
                month[now[order][:7]][1] += 5 * quantity
        totals.append(month)
        if batch:
            old = totals[-2]
            out |= {(batch, m, *[x for pair in zip(old.get(m, [0, 0]), month.get(m, [0, 0])) for x in pair])
                    for m in {*old, *month} if old.get(m, [0, 0]) != month.get(m, [0, 0])}
    return out


def test_restatements_equal_rebuilding_every_version(spark):
    rng = random.Random(5)
    day = lambda: str(dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(150)))
    orders, lines = {i: day() for i in range(40)}, {i: (rng.randrange(50), rng.randrange(-2, 5)) for i in range(90)}
    changes = list(range(1, 121))
    rng.shuffle(changes)  # a later batch may hold an older change
    order_changes = [(c, rng.randrange(1, 5), rng.randrange(60), day(), rng.random() < 0.8) for c in changes[:60]]
    line_changes = [(c, rng.randrange(1, 5), rng.randrange(120), (rng.randrange(60), rng.randrange(4))) for c in changes[60:]]
    raw = raw_shop(spark)
    price = (Decimal("5.00"), Decimal("0.0"))
    raw = ShopTables(raw.customers, raw.products,
                     spark.createDataFrame([(i, "1", d, "PLACED", "NORTH") for i, d in orders.items()], RAW_ORDERS),
                     spark.createDataFrame([(i, o, 10, q, *price) for i, (o, q) in lines.items()] * 2, RAW_ORDER_ITEMS))
    batches = spark.createDataFrame([(c, b, i, "1", d, "PLACED" if good else "LOST", "NORTH") for c, b, i, d, good in order_changes] * 2, RAW_ORDER_BATCHES)
    line_batches = spark.createDataFrame([(c, b, i, o, 10, q, *price) for c, b, i, (o, q) in line_changes], RAW_ORDER_ITEM_BATCHES)
    found = {tuple(r) for r in monthly_restatements(raw, batches, line_batches).collect()}
    assert found == restated(orders, lines, order_changes, line_changes, 4)


def test_readers_see_whole_tables(spark, scratch):
    numbers = lambda n: spark.range(n).toDF("n")
    with pytest.raises(FileNotFoundError):
        current_folder(spark, scratch)
    replace_tables({"a": numbers(3), "b": numbers(4)}, scratch)
    old = read_table(spark, f"{current_folder(spark, scratch)}/a")
    broken = numbers(5).select(F.raise_error(F.lit("stopped")).alias("n"))
    with pytest.raises(Exception, match="stopped"):
        replace_tables({"a": numbers(5), "b": broken}, scratch)
    assert read_table(spark, f"{current_folder(spark, scratch)}/a").count() == 3
    replace_tables({"a": old.union(old), "b": numbers(1)}, scratch)
    assert read_table(spark, f"{current_folder(spark, scratch)}/a").count() == 6 and old.count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_exports_load_like_the_raw_tables(spark, data_root, folder):
    raw = {name: df.replace("", None) for name, df in jobs.read_raw_tables(spark, f"{data_root}/{folder}").as_dict().items()}
    want = jobs.I.loaded_lines(loaded_tables(ShopTables(**raw))).collect()
    assert want and sorted(map(str, Q.load_csv_exports(spark, f"{data_root}/{folder}").collect())) == sorted(map(str, want))
