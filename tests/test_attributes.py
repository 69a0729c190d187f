"""Tests that attaching property attributes yields the Cartesian product of their versions via arrays, joins or both."""

from itertools import product

import pytest

from hearthline.operators.attributes import NUMERIC_COLUMN, Attribute, attach_attributes
from tests.support import assert_same_rows, settings

ATTRIBUTES = [
    Attribute("GDN", "has_garden", value=None),
    Attribute("MAN", "manager"),
    Attribute("BED", "beds", NUMERIC_COLUMN),
]
MANAGERS = [f"M{i % 30}" for i in range(40)]
ELEMENTS = [
    *[(1, "MAN", manager, None) for manager in MANAGERS],
    *[
        (property_ref, "BED", None, beds)
        for property_ref, beds in ((1, 1.0), (1, None), (2, 3.0), (9, 4.0))
    ],
    *[(2, "GDN", None, None)] * 2,
]


@pytest.mark.parametrize(
    ("rows_per_slice", "joins"), [(200_000, 1), (2_000, 2), (1, 3)]
)
def test_returns_cartesian_product_of_attribute_versions(
    spark, capsys, rows_per_slice, joins
):
    properties_df = spark.createDataFrame(
        [(1,), (1,), (2,), (3,), (None,)], "property_ref bigint"
    )
    elements_df = spark.createDataFrame(
        ELEMENTS,
        "property_ref bigint, element_code string, attribute_code string, element_numeric_value double",
    )
    with settings(spark, {"spark.hearthline.rowsPerSlice": str(rows_per_slice)}):
        result_df = attach_attributes(properties_df, elements_df, ATTRIBUTES, None)
    result_df.explain()
    assert (
        sum(
            "LeftOuter" in line and "_hot_key" not in line
            for line in capsys.readouterr().out.splitlines()
        )
        == joins
    )
    assert result_df.columns == ["property_ref", "has_garden", "manager", "beds"]
    unmatched_rows = [(3, 0, None, None), (None, 0, None, None)]
    expected = [
        *product([1, 1], [0], MANAGERS, [1.0, None]),
        *[(2, 1, None, 3.0)] * 2,
        *unmatched_rows,
    ]
    assert_same_rows(result_df.collect(), expected)
