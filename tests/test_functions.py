import json
import math
import sys
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql.functions import ntile

from editlens import schemas
from editlens.functions import times
from editlens.functions.json_values import IS_OBJECT, field, with_fields
from editlens.functions.numbers import rounded_percent, rounded_ratio, tile
from editlens.functions.text import WHITE_SPACE, has_bot_name, is_blank, stripped
from tests.builders import make_df, values


def make_single_column_df(spark, dtype, items):
    return make_df(spark, [{"x": item} for item in items], schemas.record(x=dtype))


def test_whitespace_characters_match_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_strips_only_leading_and_trailing_whitespace(spark):
    texts = [
        WHITE_SPACE.join(["", "a", "b", ""]),
        WHITE_SPACE,
        "",
        "\N{ZERO WIDTH SPACE}",
    ]
    result = make_single_column_df(spark, schemas.TEXT, [*texts, None]).select(
        stripped("x").alias("stripped"), is_blank("x").alias("blank")
    )
    assert values(result) == [
        *((text.strip(), not text.strip()) for text in texts),
        (None, None),
    ]


def test_bot_name_uses_case_insensitive_substring_match(spark):
    names = make_single_column_df(
        spark, schemas.TEXT, ["TidyBOT", "Abbott", "a\nbOt", "bo t", "", None]
    )
    assert (
        values(names.select(has_bot_name("x").alias("bot")), "bot")
        == [True] * 3 + [False] * 3
    )


def test_ratios_use_exact_half_away_from_zero_rounding(spark):
    pairs = [
        (num, denom) for num in range(-60, 61) for denom in (-200, -7, 3, 8, 40, 200)
    ]
    pairs += [(10**17 + offset, 2 * 10**18) for offset in (-1, 0, 1)] + [(2**62, 1)]
    schema = schemas.record(top=schemas.INTEGER, bottom=schemas.INTEGER)
    df = make_df(spark, [{"top": num, "bottom": denom} for num, denom in pairs], schema)

    def round_half_up(ratio: Fraction, scale: int) -> float:
        unscaled = math.floor(abs(ratio) * 10**scale + Fraction(1, 2))
        return math.copysign(unscaled / 10**scale, ratio)

    for scale in (1, 2, 4):
        result = df.select(rounded_ratio("top", "bottom", scale).alias("ratio"))
        assert values(result, "ratio") == [
            round_half_up(Fraction(*pair), scale) for pair in pairs
        ]


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    undefined_ratios = [rounded_ratio("1", "0", 2), rounded_ratio("1", "NULL", 2)]
    undefined_ratios.append(rounded_percent("0", "0", 1))
    assert tuple(spark.range(1).select(*undefined_ratios).first()) == (None, None, None)


def test_tile_matches_ntile_for_small_groups(spark):
    ranks = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS rank"
    )
    for num_tiles in (3, 4):
        builtin = ntile(num_tiles).over(Window.partitionBy("size").orderBy("rank"))
        compared = ranks.select(
            (tile("rank", "size", num_tiles) == builtin).alias("same")
        )
        assert all(values(compared, "same"))


def test_floors_timestamps_in_dst_gap_and_before_epoch(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 1, 500_000),
        datetime(1969, 12, 31, 23, 59, 59, 900_000),
    ]
    result = make_single_column_df(spark, schemas.TIMESTAMP, timestamps).select(
        times.hour_of("x").alias("hour"),
        times.week_of("x").alias("week"),
        times.to_whole_seconds("x").alias("seconds"),
    )
    seconds = [
        (timestamp - datetime.min) // timedelta(seconds=1) for timestamp in timestamps
    ]
    assert values(result) == [
        (datetime(2026, 3, 8, 2), date(2026, 3, 2), seconds[0]),
        (datetime(1969, 12, 31, 23), date(1969, 12, 29), seconds[1]),
    ]


def test_time_literal_converts_to_utc(spark):
    timestamp = datetime(
        2026, 1, 5, 9, 30, tzinfo=timezone(timedelta(hours=5, minutes=45))
    )
    result = spark.range(1).select(times.time_literal(timestamp))
    assert result.first()[0] == datetime(2026, 1, 5, 3, 45)


def test_is_object_accepts_only_single_well_formed_json_object(spark):
    valid = ["{}", ' \n{"a": 1}\t ', '{"a": "]"}']
    # Intentionally malformed or non-object JSON.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}']
    parsed = with_fields(
        make_single_column_df(spark, schemas.TEXT, valid + invalid), "x", ["a"]
    )
    result = values(parsed.selectExpr(f"{IS_OBJECT} AS whole"), "whole")
    assert result == [True] * len(valid) + [False] * len(invalid)


def test_json_types_are_preserved_across_literal_formats(spark):
    literals = ["0", "-0", "0.00", "-0.0", "0e0", "-0e3", '"0"']
    literals += ["0.001", "1.0", "1e2", "12", '"12"']
    literals += [
        "-9223372036854775808",
        "true",
        "false",
        '"false"',
        "null",
        '""',
        '"[]"',
        "[ ]",
    ]
    literals += ["{ }", "[0]", '[1, "a", {"b": 0.5}]', '{"b": null}']
    df = make_single_column_df(
        spark, schemas.TEXT, [f'{{"a": {literal}}}' for literal in literals]
    )
    value = field("a")
    expressions = (value.is_falsy, value.is_zero, value.integer, value.text, value.flag)
    result = with_fields(df, "x", ["a"]).selectExpr(*expressions).collect()

    for literal, row in zip(literals, result):
        parsed = json.loads(literal)
        typed = [
            parsed if type(parsed) is dtype else None for dtype in (int, str, bool)
        ]
        assert tuple(row) == (
            not parsed,
            type(parsed) in (int, float) and parsed == 0,
            *typed,
        )
