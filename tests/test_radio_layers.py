"""Radio classes, choropleth breaks, heat weights, grids and pages."""

from __future__ import annotations

import json

import pytest

from covergrid.functions import radio as R
from covergrid.functions.choropleth import SCALES, choropleth_class
from covergrid.operators import prepare
from covergrid.operators.grid import bbox_grid, cell_pages
from covergrid.operators.layers import heat_weight

TRUTH = [
    ("NR", "5G", "OTHER"), ("nr", "5G", "OTHER"), ("5G", "5G", "5G"), ("NSA5G", "5G", "5G"),
    ("5G_NR", "5G", "5G"), ("NR5G", "5G", "5G"), ("5G-NSA", "OTHER", "5G"), ("LTE-NR", "5G", "LTE"),
    ("LTE", "LTE", "LTE"), ("lte-a", "LTE", "LTE"), ("UMTS", "3G", "3G"), ("WCDMA", "3G", "OTHER"),
    ("HSPA", "3G", "OTHER"), ("HSPA+", "3G", "OTHER"), ("3G", "3G", "OTHER"), ("GSM", "2G", "2G"),
    ("EDGE", "2G", "OTHER"), ("2G", "2G", "OTHER"), ("GSM-R", "OTHER", "2G"), ("CDMA", "OTHER", "OTHER"),
    ("NBIOT", "OTHER", "OTHER"), ("UNRATED", "OTHER", "OTHER"), ("", "OTHER", "OTHER"), (None, "OTHER", "OTHER"),
    ("5G\n", "OTHER", "5G"), ("UMTS ", "OTHER", "3G"), (" LTE", "LTE", "LTE"), ("ＬＴＥ", "OTHER", "OTHER"),
]


def test_radio_truth_table(spark):
    df = spark.createDataFrame([(t[0],) for t in TRUTH], "radio string")
    got = [(r.radio, r.a, r.b) for r in df.select("radio", R.radio_class("radio").alias("a"),
                                                  R.radio_class_substring("radio").alias("b")).collect()]
    assert got == TRUTH


def test_existing_class_is_only_filled(spark):
    df = spark.createDataFrame([("LTE", "KEEP"), ("LTE", None)], "radio string, radio_norm string")
    assert [r.radio_norm for r in prepare.normalize_radio(df).collect()] == ["KEEP", "LTE"]


def test_choropleth_breaks_are_strict(spark):
    df = spark.createDataFrame([(None,), (5,), (6,), (40,), (41,)], "v bigint")
    got = [r.c for r in df.select(choropleth_class("v", SCALES["all"]["breaks"]).alias("c")).collect()]
    assert got == [0, 0, 1, 4, 5]


def test_heat_weight_fallbacks(spark):
    # Property values as the GeoJSON reader gives them, made up for the test.
    df = spark.createDataFrame([(None,), ("0",), ("abc",), ("2.5",), ("-3",), ("NaN",), (" 4 ",), ("",)], "w string")
    assert [r.x for r in df.select(heat_weight("w").alias("x")).collect()] == [1.0, 1.0, 1.0, 2.5, -3.0, 1.0, 4.0, 1.0]


def test_grid_and_pages(spark):
    region = spark.createDataFrame([(1, -59.95, 13.03, -59.35, 13.40)],
                                   "region_id bigint, xmin double, ymin double, xmax double, ymax double")
    grid = bbox_grid(region).orderBy("cell_id")
    assert grid.count() == 2220
    assert grid.first().label == "13.03000,-59.95000,13.04000,-59.94000"
    bbox = prepare.BBox(-59.95, 13.03, -59.35, 13.40)
    pts = ([(-59.945, 13.035)] * 50) + ([(-59.935, 13.035)] * 51) + [(-59.35, 13.40), (-60.5, 13.1), (None, 13.1)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    pages = sorted((r.label, r.offset, r.cell_count, r.page_rows) for r in cell_pages(df, region, bbox).collect())
    assert pages == [
        ("13.03000,-59.94000,13.04000,-59.93000", 0, 51, 50),
        ("13.03000,-59.94000,13.04000,-59.93000", 50, 51, 1),
        ("13.03000,-59.95000,13.04000,-59.94000", 0, 50, 50),
        ("13.39000,-59.36000,13.40000,-59.35000", 0, 1, 1),
    ]


def test_country_filter_prefers_first_column(spark):
    df = spark.createDataFrame([("A", "XA"), ("B", "XC")], "country string, iso_country string")
    assert [r.country for r in prepare.filter_country(df, "A", "XC").collect()] == ["A"]
    with pytest.raises(KeyError):
        prepare.filter_country(spark.createDataFrame([(1,)], "x int"), "A", "XC")


def test_mcc_filter_compares_text(spark):
    df = spark.createDataFrame([("342",), ("0342",), (" 342",), (None,)], "mcc string")
    assert prepare.filter_mcc(df, "342").count() == 1
