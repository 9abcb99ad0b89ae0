"""Tests for strict JSON decoding against Python's parser. The malformed lines are synthetic."""

import json

from airtally.operators.decoding import decode, decode_stages, with_json_shape
from airtally.schema import LOG_FIELDS, Stage
from tests.builders import make_df, line
from tests.compare import collect_sorted_rows

VALID_JSON = '{"orderId":"a\\"}b","x":{"orderId":"no","y":[1,{}]},"chargefee":10.50}'
EDGE_CASE_LINES = [
    None,
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "{}",
    f"[{VALID_JSON}]",
    f"\t {VALID_JSON} \r\n",
    VALID_JSON + VALID_JSON,
    f"{VALID_JSON},{VALID_JSON}",
    f"{VALID_JSON},",
    f"{VALID_JSON}]}}",
    f'{VALID_JSON}],"items":[{VALID_JSON}',
    f'{VALID_JSON},{{}}],"more":[1',
    "{'orderId':'a'}",
    '{orderId:"a"}',
    '{"orderId":"a",}',
    '{"orderId":"a"} // note',
    '{"orderId":"tab\there"}',
    '{"x":"\\q"}',
    '{"x":NaN}',
    '{"x":01}',
    '{"orderid":"wrong case"}',
    '{"orderId":"first","orderId":"last"}',
    '{"orderId":"first","orderId":null}',
    '{"orderId":"\\u8ba2\\ud83d\\ude00 ","broken":1,"items":2}',
    '{"orderId":true,"chargefee":1000}',
    '{"orderId":"","chargefee":12345678.5}',
    '{"chargefee" : 1e3}',
    '{"chargefee":1234567890123456.78}',
    '{"chargefee":"10.5","x":{"chargefee":99.50}}',
    '{"chargefee":"10.5","x":{"chargefee":10.500}}',
    '{"x":{"chargefee":1},"chargefee":12345678.5}',
    '{"chargefee":1,"chargefee":12345678.5}',
    '{"orderId":12345678.5,"chargefee":-0}',
    '{"orderId":true,"chargefee":1E+999}',
    '{"orderId":"say \\"x\\":1.50 \\\\","x":[false,null,-1.0e-2],"chargefee":0.10}',
    '{"orderId":"' + 50_000 * '\\"' + '","chargefee":1.50}',
    '{"orderId":"a"},{"airtally_end_of_line":""}]} junk',
]


def reference_decode_record(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text or "", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return False, None, None
    if not isinstance(value, dict):
        return False, None, None
    order_id = value.get("orderId")
    return True, "true" if order_id is True else order_id, value.get("chargefee")


def make_text_df(spark, lines):
    return make_df(spark, "text string", [(text,) for text in lines])


def test_decode_matches_python_json_parser(spark):
    prefixes = [VALID_JSON[:end] for end in range(len(VALID_JSON) + 1)]
    lines = EDGE_CASE_LINES + prefixes + [prefix + VALID_JSON for prefix in prefixes]
    decoded = collect_sorted_rows(
        decode(make_text_df(spark, lines), "text", ["orderid", "chargefee"])
    )
    assert {row[0]: row[1:] for row in decoded} == {
        text: reference_decode_record(text) for text in lines
    }


def test_decode_preserves_numeric_literals_in_all_fields(spark):
    numbers = [f"{i}2345678.50" for i in range(1, len(LOG_FIELDS) + 1)]
    text = ",".join(f'"{key}": {number}' for key, number in zip(LOG_FIELDS, numbers))
    nested = '{"orderId":{"a":[1,2.5]},"chargefee":2.50}'
    assert collect_sorted_rows(decode(make_text_df(spark, [f"{{{text}}}"]), "text"))[0][
        2:
    ] == tuple(numbers)
    decoded_df = decode(make_text_df(spark, [nested]), "text", ["orderid", "chargefee"])
    assert collect_sorted_rows(decoded_df) == [(nested, True, '{"a":[1,2.5]}', "2.50")]


def test_stage_filter_keeps_all_matching_records(spark):
    notifications = [
        line(),
        '{"serviceName"\t:\n"RECHARGENOTIFYREQ"}',
        '{"\\u0073erviceName":"reChargeNotifyRe\\u0071"}',
        '{"serviceName":"sendPayReq","serviceName":"reChargeNotifyReq"}',
    ]
    other_lines = [
        line(Stage.PAYMENT),
        '{"x":{"serviceName":"reChargeNotifyReq"}}',
        line()[:-1],
        None,
    ]
    lines_df = make_text_df(spark, notifications + other_lines)
    filtered_df = decode_stages(lines_df, "text", [Stage.NOTIFICATION], ["servicename"])
    assert collect_sorted_rows(filtered_df.select("text")) == sorted(
        (text,) for text in notifications
    )


def test_json_shape_distinguishes_all_types(spark):
    text = '{"a":"1","b":1,"c":"true","d":false,"e":null,"f":{},"g":"[","h":[],"a\\"":"","a":-1}'
    ((_, keys, types, service),) = collect_sorted_rows(
        with_json_shape(make_text_df(spark, [text, "[]"]), "text")
    )
    assert keys == [*"abcdefgh", 'a"', "a"]
    assert (
        types
        == "string number string boolean null object string array string number".split()
    )
    assert service is None
