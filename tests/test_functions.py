import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType

from modulelake import Field, Layout
from modulelake.functions import casts, loose_json, names, text, urls
from tests.brute_force import as_int


def evaluate(spark, expression, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def check(spark, expression, expected: dict, data_type="STRING"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_is_lenient_and_never_raises(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    sevens = ["7", " 7", "07", "+7", "6.5", "\t7\r\n", "0" * 60 + "7", "7.4" + "9" * 60]
    edge_cases = {
        "-2.5": -3,
        "-0.4": 0,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "3a",
        "1,5",
        "7.",
        ".5",
        "1e2",
        "٣",
        "7\x00",
        "2147483647.5",
        "9" * 60,
    ]
    check(
        spark,
        casts.parse_int("x"),
        dict.fromkeys(sevens, 7) | edge_cases | dict.fromkeys(invalid),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(" \t+-.0123456789e", max_size=12), min_size=100, max_size=100))
def test_parse_int_matches_decimal_arithmetic(spark, values):
    assert evaluate(spark, casts.parse_int("x"), values) == [
        as_int(value) for value in values
    ]


def test_double_to_int_cast_rounds_half_away_from_zero(spark):
    expected = {
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        4.0: 4,
        1e10: None,
        float("inf"): None,
    }
    check(spark, casts.cast_value("x", "int", DoubleType()), expected, "DOUBLE")


def test_parse_boolean(spark):
    expected = (
        dict.fromkeys(["1", "ON", " t", "Tru", "ye\n"], True)
        | dict.fromkeys(["0", "of", "OFF", "f", "No"], False)
        | dict.fromkeys([None, "", "o", "2", "truee", "01"])
    )
    check(spark, casts.parse_boolean("x"), expected)


def test_parses_abbreviation_module_type_and_catalog_type(spark):
    expression = f"({names.abbreviation('x')}, {names.module_type('x')}, {names.catalog_type('x')})"
    expected = {
        "007": ("007", "bible", "bible"),
        "dictionary": ("dictionary", "bible", "bible"),
        "A.commentaries": ("A", "commentaries", "commentaries"),
        "A.v2.dictionary": ("A", "dictionary", "v2"),
        "A.Bible": ("A", None, "Bible"),
        "A.": ("A", None, "bible"),
    }
    check(spark, expression, expected)


def test_is_module_file(spark):
    included = dict.fromkeys(["A.SQLite3", "_A.SQLite3", "B'B+(б)思.SQLite3"], True)
    excluded = dict.fromkeys(
        [".A.SQLite3", ".SQLite3", "old/A.SQLite3", "A.sqlite3"], False
    )
    check(spark, names.is_module_file("x"), included | excluded)


def test_url_masks_split_at_first_closing_brace(spark):
    expected = {
        "{a}X": ("a", "X"),
        "{a}X}Y": ("a", "X"),
        "plain": ("lain", ""),
        "": ("", ""),
    }
    check(spark, f"({urls.mask_alias('x')}, {urls.mask_name('x')})", expected)


def test_escape_url_encodes_only_space_and_diamond(spark):
    check(spark, urls.escape_url("x"), {"h/a b◇ю+%": "h/a%20b%E2%97%87ю+%"})


def test_is_json_object_requires_exactly_one_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"end_mark": [1]}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '{"a": NaN}'], False
    )
    check(spark, loose_json.is_json_object("x"), expected)


def test_string_literal_preserves_quotes_and_backslashes(spark):
    assert evaluate(spark, text.string_literal("it's \\n"), [None]) == ["it's \\n"]


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Field("drop table"),
        lambda: Field("module"),
        lambda: Field("size", "float"),
        lambda: Layout("plan", "days", (Field("day"), Field("day"))),
        lambda: Layout("plan", "days", (Field("day"),), key=("week",)),
    ],
)
def test_rejects_invalid_schema_definitions(declare):
    with pytest.raises(ValueError):
        declare()
