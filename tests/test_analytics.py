"""Test analytics reports on edge cases that typical data does not cover."""

import math

from factloom import Model
from factloom.analytics import catalogue, series
from factloom.analytics.outliers import outliers
from factloom.analytics.relations import find_similar_names
from factloom.plans import analysing_sql
from factloom.plans.warehouse import read_table
from tests.building import a, e, records, tables, value
from tests.comparing import assert_matches_sql, assert_same_rows


def make_time_series(spark, *points):
    return records(spark, [(time, e(1), a(1), cell) for time, cell in points])


def test_long_series_outliers_match_sql_reference(spark, warehouse):
    result_df = outliers(read_table(spark, warehouse, "model_records"), long_above=20)
    assert_matches_sql(result_df, warehouse, analysing_sql.VALUE_OUTLIERS)


def test_year_over_year_growth_is_null_after_gap_or_zero(spark):
    points = [
        ("2018", -2),
        ("2019", 0),
        ("2020", 3.0),
        ("2021", 4),
        ("2021", "n/a"),
        ("2022", 5),
        ("2023", math.inf),
    ]
    result_df = series.compute_year_over_year(
        make_time_series(spark, *((time, value(cell)) for time, cell in points))
    )
    expected = [
        (2018, -2.0, None, None),
        (2019, 0.0, -2.0, 1.0),
        (2020, 3.0, 0.0, None),
        (2022, 5.0, None, None),
    ]
    assert_same_rows(result_df.drop("entity_uuid", "attribute_uuid"), expected)


def test_forward_fills_across_year_boundary(spark):
    points = [
        ("0099-11", 1),
        ("0099-13", 9),
        ("0100-01", 9),
        ("0100-01", 0.5),
        ("0100-01-05", 9),
        ("0100-02", 2),
    ]
    model = Model(
        *tables(spark)[:2],
        make_time_series(spark, *((time, value(cell)) for time, cell in points))
    )
    expected = [
        ("0099-11", 1, 0),
        ("0099-12", 1, 1),
        ("0100-01", 1, 2),
        ("0100-02", 2, 0),
    ]
    assert_same_rows(
        series.forward_fill_months(model, "Revenue", "int").drop("entity_uuid"),
        expected,
    )


def test_aggregates_only_top_level_strings_of_valid_json_arrays(spark):
    texts = [
        '["7", 7, "7", "", null, ["x"], {"k": "v"}]',
        r' ["7"] ',
        '["cut"',
        '["more"] x',
        '"text"',
        "[]",
        "{}",
    ]
    result_df = catalogue.aggregate_list_elements(
        make_time_series(spark, *(("2024", value(text, "list")) for text in texts))
    )
    assert_same_rows(result_df.drop("attribute_uuid"), [("7", 3, 2, 1), ("", 1, 1, 1)])


def test_trigrams_use_code_points_and_collapse_spaces_but_not_tabs(spark):
    names = [
        "😀😁😂😃😄😅",
        "😀😁😂😃😄😅😆",
        " ÉCOLE   Nord ",
        "école nord",
        "école\tnord",
        "ab",
        "AB ",
        "",
    ]
    result_df = find_similar_names(
        tables(spark, entity=[(e(1), name, "") for name in names]).entity
    )
    assert_same_rows(result_df.drop("name_a", "name_b"), [(1, 2, 0.8), (3, 4, 1.0)])
