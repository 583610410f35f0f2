"""Hand-computed cases for the shared expressions: rounding, bands, labels and names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from spokewise.functions.measures import (
    full_name,
    net,
    rounded_money,
    rounded_ratio,
    shipment_status,
    status_label,
    stock_band,
)


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (3, 8), (-1, 8), (-3, 8), (5, 0), (None, 3), (2, 3), (-2, 3), (7, -2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()]
    assert got == [
        Decimal("0.13"),
        Decimal("0.38"),
        Decimal("-0.13"),
        Decimal("-0.38"),
        None,
        None,
        Decimal("0.67"),
        Decimal("-0.67"),
        Decimal("-3.50"),
    ]
    tie = spark.createDataFrame([(1, 40)], "n long, d long").select(rounded_ratio("n", "d", 2)).first()[0]
    assert tie == Decimal("0.03")  # 0.025 goes up


def test_money_rounding_is_exact_on_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(rounded_money("x")).collect()] == [Decimal("1.01"), Decimal("-1.01")]


def test_net_is_exact_and_null_with_a_missing_term(spark):
    df = spark.createDataFrame(
        [(Decimal("999.99"), 3, Decimal("0.07")), (Decimal("10.00"), None, Decimal("0.10"))],
        "list_price decimal(10,2), quantity int, discount decimal(4,2)",
    )
    got = df.select(net().alias("n")).collect()
    assert got[0]["n"] == Decimal("2789.9721")
    assert got[1]["n"] is None
    assert df.select(net().alias("n")).schema["n"].dataType.simpleString() == "decimal(27,4)"


def test_stock_bands_on_both_scales(spark):
    df = spark.createDataFrame([(q,) for q in (-1, 0, 1, 4, 5, 9, 10, 19, 20, None)], "quantity int")
    sql = [r[0] for r in df.select(stock_band("quantity", "sql")).collect()]
    nb = [r[0] for r in df.select(stock_band("quantity", "notebook")).collect()]
    assert sql == ["Critical", "Out of Stock", "Critical", "Critical", "Low", "Low", "Adequate", "Adequate",
                   "Adequate", "Adequate"]
    assert nb == ["Low Stock", "Out of Stock", "Low Stock", "Low Stock", "Moderate", "Moderate", "Moderate",
                  "Moderate", "Well Stocked", "Well Stocked"]


def test_labels_names_and_shipment_status(spark):
    df = spark.createDataFrame(
        [(1, "Ana", "Ruiz ", "2018-01-05", "2018-01-03"), (9, None, "X", None, "2018-01-03"),
         (4, " Bo", "Li", "2018-01-02", None), (None, "A", "B", "2018-01-02", "2018-01-02")],
        "s int, f string, l string, shipped string, required string",
    ).select("s", "f", "l", F.to_date("shipped").alias("shipped"), F.to_date("required").alias("required"))
    out = df.select(
        status_label("s"), full_name("f", "l"), shipment_status("shipped", "required")
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Pending", "Ana Ruiz ", "Delayed"),
        (None, None, "Not Shipped"),
        ("Completed", " Bo Li", "On Time"),
        (None, "A B", "On Time"),
    ]


def test_ratio_of_sums_beyond_a_long(spark):
    df = spark.sql("select cast(3e24 as decimal(38,0)) n, cast(8e24 as decimal(38,0)) d")
    assert str(df.select(rounded_ratio("n", "d", 2)).first()[0]) == "0.38"
