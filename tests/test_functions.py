"""Column functions on rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import (clean_product_name, email_is_valid, is_blank, line_revenue,
                                rounded_ratio, strip_space, with_parsed_order_date,
                                with_typed_date)


def test_strip_and_title_case(spark):
    rows = [("  \tmen's 4k x-ray\n",), ("CAFÉ edition",), ("DSLR over-ear",), (" a  b　",),
            (None,), ("",), ("Steel Kettle",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(clean_product_name("s")).collect()]
    assert got == ["Men'S 4K X-Ray", "Café Edition", "Dslr Over-Ear", "A  B", None, "", "Steel Kettle"]
    again = df.select(clean_product_name("s").alias("s")).select(clean_product_name("s")).collect()
    assert [r[0] for r in again] == got
    assert [r[0] for r in df.select(strip_space("s")).collect()][:4] == [
        "men's 4k x-ray", "CAFÉ edition", "DSLR over-ear", "a  b"]


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t \n",), (" 7",), ("x",)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, True, False, False]


def test_order_dates(spark):
    rows = ["05-03-2024", "31-02-2024", "2024-03-05", " 2024-3-5 7:8:9\t", "2024-02-30 10:00:00",
            "2024-01-01T10:00:00", "01/02/2024", "n/a", "", "2024-01-01 24:00:00", "2024-01-01 10:60:00"]
    df = spark.createDataFrame([(r,) for r in rows], "raw string")
    got = with_parsed_order_date(df, "raw", "ts", "fixed").collect()
    assert [(r.ts, r.fixed) for r in got] == [
        (dt.datetime(2024, 3, 5), True), (None, False), (None, False),
        (dt.datetime(2024, 3, 5, 7, 8, 9), False), (None, False), (None, False), (None, False),
        (None, False), (None, False), (None, False), (None, False)]


def test_typed_dates(spark):
    df = spark.createDataFrame([("2025-3-7",), ("  2025-06-24 ",), ("2025-02-29",), ("07-03-2025",), (None,)],
                               "s string")
    got = [r.d for r in with_typed_date(df, "s", "d").collect()]
    assert got == [dt.date(2025, 3, 7), dt.date(2025, 6, 24), None, None, None]


def test_emails(spark):
    rows = ["a@.", "a@b@c.d", " a@b.c ", "@b.c", "a@b", "a.b@c", "a@", None, "ann@shop.test"]
    df = spark.createDataFrame([(r,) for r in rows], "e string")
    assert [r[0] for r in df.select(email_is_valid("e")).collect()] == [
        True, True, True, False, False, False, False, False, True]


def test_line_revenue(spark):
    rows = [(0, Decimal("999.99"), Decimal("10.0")), (-3, Decimal("200.00"), Decimal("0.0")),
            (2, Decimal("10.00"), Decimal("100.0")), (1, Decimal("10.00"), Decimal("150.0")),
            (3, Decimal("0.50"), Decimal("12.5"))]
    df = spark.createDataFrame(rows, "quantity int, unit_price decimal(12,2), discount_percent decimal(4,1)")
    got = [r[0] for r in df.select(line_revenue()).collect()]
    assert got == [Decimal("0"), Decimal("-600"), Decimal("0"), Decimal("-5"), Decimal("1.3125")]


def test_rounded_ratio_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (0, 7), (-5, -8)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 0.33, 0.67, None, 0.0, 0.63]


def test_seconds_ignore_the_session_time_zone(spark):
    from shoplens.functions import from_epoch_seconds, seconds_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 30)),   # inside the DST gap there
                (dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(2025, 1, 1, 0, 0, 1))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(seconds_between("a", "b")).collect()] == [3600, 2]
        back = df.select(from_epoch_seconds(seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                                            F.col("b")))).collect()
        assert [r[0] for r in back] == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 1, 1, 0, 0, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
