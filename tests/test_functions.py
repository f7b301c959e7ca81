"""Tests for column functions against Python's own parsers. All malformed inputs are synthetic."""

import datetime
import json
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from pricetide.functions.payloads import (
    parse_catalog_items,
    parse_price_pairs,
    reject_reason,
)
from pricetide.functions.text import normalize_text, parse_coin_list, parse_strict_date
from pricetide.functions.times import midnight_s, next_boundary_ms, utc_date
from pricetide.schemas import CATALOG_PAGES
from pricetide.session import session_settings
from pricetide.sources.catalog_pages import parse_catalog_entries
from pricetide.sources.responses import decode_responses
from tests.support import (
    DAY_MS,
    HOUR_MS,
    assert_rows_equal,
    day,
    create_df,
    epoch_ms_at,
    collect_rows,
)


def evaluate_column(spark, column, cases: dict, data_type: str = "string") -> dict:
    input_df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
    return dict(collect_rows(input_df.select("x", column)))


def test_parse_strict_date(spark):
    cases = {
        "2024-06-01": day(1),
        "2024-6-1": day(1),
        "2024-2-29": datetime.date(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-06",
        "20240601",
        "24-6-1",
        "0000-01-01",
        "",
    ]
    invalid += [
        " 2024-06-01",
        "2024-06-01\n",
        "2024-06-01 00:00",
        "２０２４-06-01",
        None,
    ]
    cases |= dict.fromkeys(invalid)
    assert evaluate_column(spark, parse_strict_date("x"), cases) == cases


def test_parse_coin_list(spark):
    coin_ids = [f"coin-{i}" for i in range(20_000)]
    cases = {
        "['a', 'b']": ["a", "b"],
        """ [ "a",\n'A ' , 'a', ] """: ["a", "A "],
        "['a,b', '[c]', '']": ["a,b", "[c]", ""],
        "[]": [],
        str(coin_ids): coin_ids,
    }
    invalid = [
        "[a]",
        "['a'",
        "['a' 'b']",
        "['a',,]",
        "[,]",
        "('a',)",
        "['a\\b']",
        "['a\"]",
        "",
    ]
    cases |= dict.fromkeys([*invalid, "['a'] x", None])
    assert evaluate_column(spark, parse_coin_list("x"), cases) == cases


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(spark):
    cases = {"  Big Coin ": "big coin", "ÉCU": "Écu", "\tA ": "\ta "}
    assert evaluate_column(spark, normalize_text("x"), cases) == cases


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    dates = {
        epoch_ms_at(0): day(1),
        epoch_ms_at(24) - 1: day(1),
        epoch_ms_at(24): day(2),
        -1: datetime.date(1969, 12, 31),
    }
    midnights = {day(1): 1_717_200_000, datetime.date(2100, 1, 1): 4_102_444_800}
    boundaries = {0: 0, 1: HOUR_MS, -1: 0, -DAY_MS: -DAY_MS}
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        assert evaluate_column(spark, utc_date("x"), dates, "bigint") == dates
        assert evaluate_column(spark, midnight_s("x"), midnights, "date") == midnights
        assert (
            evaluate_column(spark, next_boundary_ms("x", HOUR_MS), boundaries, "bigint")
            == boundaries
        )


def normalize_price_pair(epoch_ms: int, price: float | None) -> dict:
    is_finite = price is not None and abs(price) <= sys.float_info.max
    fits_int64 = -(2**63) <= epoch_ms < 2**63
    return {
        "epoch_ms": epoch_ms if fits_int64 else None,
        "price": price if is_finite else None,
    }


def parse_in_python(body: str | None) -> tuple[list | None, str | None]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if not body:
        return None, "no_body"
    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None, "malformed"
    if not isinstance(document, dict) or not isinstance(document.get("prices"), list):
        return None, "no_prices"
    valid_types = ([int, int], [int, float], [int, type(None)])
    if all(
        isinstance(pair, list) and [*map(type, pair)] in valid_types
        for pair in document["prices"]
    ):
        return [normalize_price_pair(*pair) for pair in document["prices"]], None
    return None, "bad_pair"


def assert_matches_python_parser(spark, bodies: list) -> None:
    parsed = create_df(spark, "body string", [(body,) for body in bodies]).withColumn(
        "pairs", parse_price_pairs("body")
    )
    parsed = parsed.withColumn(
        "reason", when(col("pairs").isNull(), reject_reason("body"))
    )
    for body, *actual in collect_rows(parsed):
        assert tuple(actual) == parse_in_python(body), body


def test_price_bodies_are_fully_parsed_or_rejected(spark):
    entries = [
        "[1,2]",
        "[-1,null]",
        "[1,3e-07]",
        "[1]",
        "[1,2,3]",
        "[]",
        "null",
        "7",
        '"[1,2]"',
    ]
    entries += [
        "[null,2]",
        '["1",2]',
        '[1,"2"]',
        '[1,"NaN"]',
        '[1,""]',
        "[1,NaN]",
        "[1,true]",
    ]
    entries += [
        "[1.0,2]",
        "[ 1e3,2]",
        "[1.5,2]",
        "[1,[2]]",
        "[1,{}]",
        '{"0":1,"1":2}',
        "[01,2]",
    ]
    bodies = [f'{{"prices":[[5,6],{entry}]}}' for entry in entries]
    bodies += [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        '[{"prices":[]}]',
        "{}",
        "<html>",
    ]
    bodies += [
        '{"prices":[]}',
        '{"prices":[]} x',
        '{"prices":[]}{}',
        '{"prices":[]},{}',
    ]
    bodies += ['{"prices":[]}]', "{'prices':[]}", '{"prices":[],}', '{"prices":[[1,2]']
    bodies += ['{"Prices":[]}', '{"prices":null}', '{"prices":"[]"}', '{"prices":{}}']
    bodies += ['{"a":{"prices":[]}}', '{"volumes":[[1.5,"e"]],"prices":[[1,2]]}']
    bodies += [
        '\n{ "pr\\u0069ces" : [ [ 1 , 2 ] ] }\n',
        '{"prices":[],"damage":1,"items":2}',
    ]
    assert_matches_python_parser(spark, bodies)


def test_body_cannot_escape_json_wrapper(spark):
    suffixes = [
        '],"x":[0',
        '],"complete":true}junk',
        "]}}",
        ']},"x":{"y":[0',
        '],"x":[]}}',
    ]
    suffixes += [']},"parts":{"x":[{"prices":[]}', '],"items":[{"prices":[]}', ',"x":1']
    assert_matches_python_parser(
        spark, ['{"prices":[[1,2]]}' + suffix for suffix in suffixes]
    )


def test_out_of_range_numbers_become_null_without_dropping_rows(spark):
    max_epoch_ms = 253_402_300_799_999
    huge_number = "9" * 1500
    cases = {
        f"[{epoch_ms_at(0)},1.5]": (epoch_ms_at(0), day(1), 1.5),
        "[1717200000000000001,2]": (1_717_200_000_000_000_001, None, 2.0),
        f"[{max_epoch_ms},1e999]": (max_epoch_ms, datetime.date.max, None),
        f"[{max_epoch_ms + 1},-{huge_number}]": (max_epoch_ms + 1, None, None),
        f"[{-(2**63)},3]": (-(2**63), None, 3.0),
        f"[{2**63},4]": (None, None, 4.0),
        f"[{huge_number},5]": (None, None, 5.0),
    }
    response = (1, "a", f'{{"prices":[{",".join(cases)}]}}')
    responses = create_df(
        spark, "response_id int, coin_id string, body string", [response]
    )
    decoded = decode_responses(responses).select("epoch_ms", "price_date", "price")
    assert_rows_equal(decoded, cases.values())


_NUMBER_STRATEGY = st.integers(-(10**14), 10**14) | st.floats(-1e12, 1e12)
_JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | _NUMBER_STRATEGY | st.text('[]1.e,"', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.just("prices"), children),
    max_leaves=4,
)
_PRICE_PAIR_STRATEGY = st.tuples(
    st.integers(-(10**14), 10**14), st.none() | _NUMBER_STRATEGY
)
_BODY_STRATEGY = st.builds(
    lambda other, prices, max_length: json.dumps({"other": other, "prices": prices})[
        :max_length
    ],
    _JSON_VALUE_STRATEGY,
    st.lists(_PRICE_PAIR_STRATEGY, max_size=3)
    | st.lists(_PRICE_PAIR_STRATEGY | _JSON_VALUE_STRATEGY, max_size=3)
    | _JSON_VALUE_STRATEGY,
    st.none() | st.integers(0, 200),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_BODY_STRATEGY, min_size=25, max_size=25))
def test_generated_price_bodies(spark, bodies):
    assert_matches_python_parser(spark, bodies)


def test_catalog_entries_must_be_objects_with_string_id(spark):
    valid_bodies = [
        '[{"id":"a","name":"\\u00c9 ","extra":{"id":"x"}},{"id":"b","symbol":null},{"name":"n"}]',
        '[5,null,"{\\"id\\":\\"x\\"}",[{"id":"x"}],{"id":7},{"ID":"x"},{"id":"c","symbol":"s"}]',
        '[{"id":"x","id":"d"}]',
        '[1,{"id":"e\\"","x":{"k":1,"k":2}},{"id":{"k":1,"k":2}},"{\\u0022id\\u0022:1}"]',
        "[]",
    ]
    malformed_bodies = [
        '{"id":"x"}',
        '[{"id":"x"},{"id"',
        '[{"id":"x"}] x',
        "null",
        "",
        None,
    ]
    malformed_bodies += ['[{"id":"x"}]],"x":[0', '[1,{"id":"x\\q"}]']
    pages = create_df(
        spark,
        CATALOG_PAGES,
        [(0, day(1), body) for body in valid_bodies + malformed_bodies],
    )
    assert_rows_equal(
        parse_catalog_entries(pages).select("coin_id", "symbol", "coin_name"),
        [
            ("a", None, "É "),
            ("c", "s", None),
            *((coin_id, None, None) for coin_id in ("b", "d", 'e"')),
        ],
    )
    assert_rows_equal(
        pages.filter(parse_catalog_items("body").isNull()).select("body"),
        zip(malformed_bodies),
    )
