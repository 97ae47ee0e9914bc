import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import lit

from starmart.functions import amounts, dates, geo, parsing, text
from starmart.plans.dimensions import dim_date
from tests.helpers import collect_sorted_rows, settings, create_df

# Raw strings and their expected parsed values, by type. The unparseable inputs are synthetic.
PARSE_CASES = {
    "smallint": {
        " 12 ": 12,
        "+007": 7,
        "-32768": -32768,
        "32768": None,
        "12.0": None,
        "\t1": None,
    },
    "int": {"70000": 70000}
    | dict.fromkeys(["2147483648", "1e3", "\u0663", " ", "1\n"]),
    "number": {
        "99999999.999999999999999999": Decimal("99999999.999999999999999999"),
        "-0.005": Decimal("-0.005"),
        "0.1234567890123456789": None,
        "123456789": None,
        "12,90": None,
        ".5": None,
        "NaN": None,
    },
    "money": {
        " 1.005 ": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "-99999999.9951": None,
    },
    "time": {
        " 2018-03-01 ": datetime(2018, 3, 1),
        "2017-10-15T00:30:00": datetime(2017, 10, 15, 0, 30),
        "0001-01-01": datetime(1, 1, 1),
        "0000-01-01": None,
        "2018-02-30": None,
        "2018-01-01 24:00:00": None,
        "2018-01-01 10:00:00Z": None,
        "2018": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parsing_accepts_only_strict_formats(spark, kind, ansi):
    expected = PARSE_CASES[kind] | {"": None, None: None}
    raw_df = create_df(
        spark, [(value, value) for value in expected], "text string, value string"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = (
            raw_df.withColumn("value", parsing.parse("text", kind))
            .toArrow()
            .to_pydict()
        )
        valid = parsing.parse_valid_rows(raw_df, {"value": kind}).toArrow().to_pydict()
        unparseable = (
            raw_df.filter(parsing.is_unparseable("text", kind)).toArrow().to_pydict()
        )
    expected_valid = {
        raw: value for raw, value in expected.items() if value is not None
    }
    assert dict(zip(parsed["text"], parsed["value"])) == expected
    assert dict(zip(valid["text"], valid["value"])) == expected_valid
    assert set(unparseable["text"]) == PARSE_CASES[kind].keys() - expected_valid.keys()


def test_length_counts_code_points_without_trailing_spaces(spark):
    states = create_df(
        spark, [("SP  ",), (" SP",), ("ç\U0001f4e6",), ("SPX",)], "state string"
    )
    assert collect_sorted_rows(states.filter(parsing.exceeds_length("state", 2))) == [
        (" SP",),
        ("SPX",),
    ]


def test_ratios_round_half_up_without_double_rounding(spark):
    rng = random.Random(1)
    cents = [(rng.randint(-999, 999), rng.randint(-40, 40)) for _ in range(500)]
    cents += [(1225 * 10**14 - 1, 10**18), (2450, 20000), (-2450, 20000)]
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    df = create_df(spark, pairs, "part decimal(20,2), whole decimal(20,2)")
    ratios = [
        amounts.average("part", "whole"),
        amounts.percent("part", "whole", amounts.PERCENT_TYPE),
    ]
    for numerator, denominator, average, percent in df.select("*", *ratios).collect():
        if not denominator:
            assert (average, percent) == (None, None)
            continue
        with localcontext() as context:
            context.prec = 60
            assert average == (numerator / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            assert percent == (100 * numerator / denominator).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )


def test_dim_date_has_every_day_with_iso_weeks_and_sunday_as_zero(spark):
    days = collect_sorted_rows(dim_date(spark, dates.DEFAULT_CALENDAR))
    assert len(days) == 1096
    assert days[2] == (
        20160103,
        date(2016, 1, 3),
        2016,
        1,
        1,
        "January",
        3,
        0,
        "Sunday",
        True,
        53,
    )
    assert days[-1][2:] == (2018, 4, 12, "December", 31, 1, "Monday", False, 1)


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before"):
        dates.Calendar(date(2018, 1, 2), date(2018, 1, 1))


def test_time_arithmetic_ignores_dst_gap_in_session_time_zone(spark):
    start = datetime(2017, 10, 14, 23, 59, 59, 500000)
    end = datetime(2017, 10, 15, 0, 30)
    df = create_df(spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz")
    result = df.select(
        dates.seconds_between("start", "end"),
        dates.seconds_between("end", "start"),
        dates.days_between("start", "end"),
        dates.truncate_to_hour("end").cast("string"),
    )
    assert collect_sorted_rows(result) == [(1800, -1801, 1, "2017-10-15 00:00:00")]


def test_name_variants_normalize_to_same_key_and_tokens(spark):
    names = ["São Bento", "SÃO  BENTO ", " sa\u0303o bento", "sao bento"]
    df = create_df(spark, [(name,) for name in names], "name string")
    keys = df.select(
        text.normalize_name("name"), text.tokenize_words("name")
    ).distinct()
    assert collect_sorted_rows(keys) == [("sao bento", ["sao", "bento"])]


def test_distances_are_correct_at_poles_and_across_date_line(spark):
    km_per_degree = geo.EARTH_RADIUS_KM * 3.141592653589793 / 180
    cases = {
        (0, 179.5, 0, -179.5): 1,
        (90, 0, -90, 77): 180,
        (89, 0, 89, 180): 2,
        (5, 5, 5, 5): 0,
    }
    distances = [
        geo.distance_km(
            geo.position(lit(lat1), lit(lng1)), geo.position(lit(lat2), lit(lng2))
        )
        for lat1, lng1, lat2, lng2 in cases
    ]
    expected = [degrees * km_per_degree for degrees in cases.values()]
    assert list(spark.range(1).select(distances).first()) == pytest.approx(
        expected, abs=1e-9
    )
