"""Unit tests for column expressions. The malformed values are synthetic."""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import VariantType

from tallyhouse.functions import clock, money, parsing
from tallyhouse.functions.json_text import is_json, member_as_json, read_json
from tallyhouse.operators.frames import literal_frame, project
from tallyhouse.sources.schemas import make_struct
from tests.support import collect_rows, session_settings


def evaluate(spark, function, inputs, data_type="string"):
    df = literal_frame(spark, ((value,) for value in inputs), f"value {data_type}")
    return dict(collect_rows(project(df, "value", result=function("value"))))


PARSER_CASES = {
    parsing.read_date: {
        "2026-03-09": date(2026, 3, 9),
        "2024/02/29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2026-02-30", "2026-13-01", "0000-01-01", "2026-03/09", "2026"]
        ),
        **dict.fromkeys(
            ["2026-3-9", " 2026-03-09", "2026-03-09\n", "2026-03-09T10:00", "", None]
        ),
    },
    parsing.read_instant: {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T10:00:00-08:00": datetime(2026, 3, 8, 18),
        "2026-03-08T10:00:00+0530": datetime(2026, 3, 8, 4, 30),
        "2026-03-08T10:00:00.250Z": datetime(2026, 3, 8, 10, 0, 0, 250_000),
        **dict.fromkeys(
            ["2026-03-08", "2026-02-30T10:00:00Z", "10:00:00", "now", "", None]
        ),
    },
    parsing.read_clock_time: {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T10:00:00-08:00": datetime(2026, 3, 8, 10),
        **dict.fromkeys(["2026-03-08T25:00:00", "pending", None]),
    },
    parsing.read_number: {
        **{" 21.5 ": 21.5, "+19": 19.0, "2e1": 20.0, ".5": 0.5, "5.": 5.0},
        **{"INF": math.inf, "-Infinity": -math.inf},
        **dict.fromkeys(
            ["12d", "7f", "20,5", "1,250.00", "1_000", "0x1p3", "\t5", ".", "", None]
        ),
    },
    parsing.read_flag: {
        **dict.fromkeys(["true", "T", "Yes", "y", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "0"], False),
        **dict.fromkeys([" true ", "maybe", "2", "", None]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES)
def test_lenient_parsers(spark, reader, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, reader, PARSER_CASES[reader]) == PARSER_CASES[reader]


def test_nan_is_parsed_but_not_finite(spark):
    assert math.isnan(evaluate(spark, parsing.read_number, ["NaN"])["NaN"])
    expected = {"nan": False, "-inf": False, "1e308": True, "x": None}
    actual = evaluate(
        spark, lambda text: parsing.is_finite(parsing.read_number(text)), expected
    )
    assert actual == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("stamp", ["2026-08-31", "20260231T000000Z", None])
def test_malformed_ingest_timestamp_raises(spark, stamp, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            Exception, match="Malformed ingest stamp|CANNOT_PARSE_TIMESTAMP"
        ):
            evaluate(spark, parsing.read_stamp, [stamp])


def generate_json_mutations(count):
    rng = random.Random(5)
    base_json = json.dumps(
        {"a": 'x"é', "n": {"k": "v", "z": [1, 2.5e3, None, {}]}, "b": True}
    )
    for _ in range(count):
        document = rng.choice([base_json, base_json.replace('"z"', '"k"')])
        start = rng.randrange(len(document) + 1)
        end = start + rng.choice([0, 0, 1, 2, 100])
        yield document[:start] + rng.choice(["", *" ,:{}[]\"'\\\n0a"]) + document[end:]
    yield from [
        "",
        " ",
        "null",
        "5",
        '"x"',
        "1,2",
        "1],[2",
        "{'a': 1}",
        '{"a": "1", "a": "2"}',
    ]
    yield from [
        '{"a":1},"end of text"] junk',
        "1,0] [1",
        "1] [1",
        "[01]",
        "[1.]",
        "[truefalse]",
    ]


def test_json_validation_and_parsing_match_python(spark):
    def try_parse(text):
        try:
            return [json.loads(text)]
        except ValueError:
            return []

    texts = set(generate_json_mutations(8000))
    assert evaluate(spark, is_json, texts) == {
        text: bool(try_parse(text)) for text in texts
    }

    def extract_field(text):
        value = next(
            (doc.get("a") for doc in try_parse(text) if isinstance(doc, dict)), None
        )
        return value if isinstance(value, str | None) else json.dumps(value)

    schema = make_struct("a", n=make_struct("k"))
    actual = evaluate(spark, lambda text: read_json(text, schema)["a"], texts)
    assert actual == {text: extract_field(text) for text in texts}


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    def extract_field(text):
        return read_json(text, make_struct("a", n=make_struct("k")))["a"]

    expected = {
        '{"n": "flat", "a": 1}': "1",
        '{"n": [1], "a": ""}': "",
        '{"a": null}': None,
    }
    assert evaluate(spark, extract_field, expected) == expected


def test_json_exceeding_variant_parser_limits_is_valid(spark):
    long_string = expr("""'{"a": "' || repeat('x', 21000000 + id) || '"}'""")
    df = project(spark.range(1), text=long_string)
    length = F.length(read_json("text", make_struct("a"))["a"])
    truncated = expr("left(text, 21000003)")
    assert tuple(df.select(is_json("text"), is_json(truncated), length).first()) == (
        True,
        False,
        21_000_000,
    )


def test_json_exceeding_max_depth_raises_only_if_well_formed(spark):
    def make_nested_json(depth):
        return "[" * depth + "]" * depth

    expected = {
        make_nested_json(999): True,
        make_nested_json(1500)[:-1]: False,
        f'["{make_nested_json(1500)}",]': False,
    }
    assert evaluate(spark, is_json, expected) == expected
    with pytest.raises(Exception, match="nested more than 999 deep"):
        evaluate(spark, is_json, [make_nested_json(1000)])


def test_member_as_json_is_compact_and_unescaped(spark):
    values = [[{"z": "é🎁", "a": "\\uD83C\\uDF81"}], [], "[text", 5, {"tags": "inner"}]
    expected = {
        json.dumps({"tags": value}): json.dumps(
            value, separators=(",", ":"), ensure_ascii=False
        )
        for value in values
    } | dict.fromkeys(['{"tags": null}', "{}", '{"tags": "cut"} off'])

    def extract_tags(text):
        return member_as_json(
            text, "tags", read_json(text, make_struct(tags=VariantType()))["tags"]
        )

    assert evaluate(spark, extract_tags, expected) == expected


def test_milliunits_round_trip_through_units(spark):
    amounts = [0, 1, -1, 1_005, -3_000_340_001, 999_999_999_999_999]
    actual = evaluate(
        spark, lambda m: money.to_milliunits(money.to_units(m)), amounts, "bigint"
    )
    assert actual == {amount: amount for amount in amounts}


def test_totals_do_not_overflow(spark):
    amounts_df = literal_frame(
        spark, [(2**63 - 1,), (2**63 - 1,), (None,)], "amount bigint"
    )
    assert amounts_df.agg(money.exact_sum("amount")).first()[0] == 2**64 - 2


def test_cents_are_rounded_and_finite(spark):
    expected = {
        0.1: Decimal("0.10"),
        -2.675: Decimal("-2.68"),
        math.inf: None,
        1e27: 10**27,
    }
    assert evaluate(spark, money.to_cents, expected, "double") == expected
    with pytest.raises(Exception, match="Amount too large"):
        evaluate(spark, money.to_cents, [1e300], "double")


@pytest.mark.parametrize(
    ("start", "stop", "minutes"),
    [
        ("2026-01-01T10:00:59", "2026-01-01T10:01:01", 1),
        ("2026-01-01T10:00:00", "2026-01-01T10:00:59", 0),
        ("2026-01-01T10:01:01", "2026-01-01T10:00:59", -1),
        ("2026-03-08T01:30:00", "2026-03-08T02:30:00", 60),
        ("1969-12-31T23:59:59", "1970-01-01T00:00:00", 1),
    ],
)
def test_minute_boundaries(spark, start, stop, minutes):
    times = (parsing.read_clock_time(lit(text)) for text in (start, stop))
    assert (
        spark.range(1).select(clock.count_minute_boundaries(*times)).first()[0]
        == minutes
    )


def test_date_and_hour_truncation_use_utc(spark):
    texts = ["2026-07-01T00:10:00Z", "1969-12-31T23:59:59.999999Z"]
    days = evaluate(
        spark, lambda text: clock.to_utc_date(parsing.read_instant(text)), texts
    )
    hours = evaluate(
        spark,
        lambda text: clock.truncate_to_utc_hour(parsing.read_instant(text)),
        texts,
    )
    assert [days[text] for text in texts] == [date(2026, 7, 1), date(1969, 12, 31)]
    assert [hours[text] for text in texts] == [
        datetime(2026, 7, 1),
        datetime(1969, 12, 31, 23),
    ]
