"""Seeded generator for a dataset with a high rate of edge cases.

All data is synthetic, and the invalid values are intentional. Timestamps use coarse intervals so
that ties and exact window boundaries occur often.
"""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from airtally.schema import Stage
from tests.builders import to_log_line, compact, message, record, write_data_folder

ORDER_COUNT = 260
BASE_TIMES = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 28, 23),
    datetime(2024, 3, 6, 23),
]
PROVINCES = [
    "1 Old",
    "1 Ab",
    "\t01  ab more ",
    "2 Ab",
    "3 𝒜",
    "4 ｚ",
    "5",
    "",
    "6 *",
    "7 x",
]
FILES = [
    "a.log",
    "b c.log",
    "日志 100%.log",
    "_hidden",
    "x/y=z.log",
    "",
    "a+b.log",
    "7",
    "07",
]
PARTITIONS = [("topup-log", 0), ("topup-log", 2), ("topup-log-2", 0), ("Topup-log", 0)]
OFFSETS = [
    ("reports", "topup-log-0", 700),
    ("reports", "topup-log-2-0", -5),
    ("reports", "topup-log-02", 0),
    ("reports", "Topup-log-0", 2**40),
    ("Reports", "topup-log-2", 3),
    ("idle", "gone-1", 3),
]

INVALID_TIMES = [
    None,
    "",
    "2024030112000000",
    "20230229120000000",
    "20240301240000000",
    "0" * 17,
]
INVALID_FEES = [None, "", "1e3", "1.234", ".5", "5.", "１０", "10\n", "1" * 17]
EDGE_CASE_FEES = [" +10.5 ", "-3", "0", "0010.50", "9" * 16 + ".99"]
DIRTY_VALUES = {
    "servicename": [
        None,
        "RECHARGENOTIFYREQ",
        "payNotifyReq ",
        "ma\N{KELVIN SIGN}eNewOrder",
    ],
    "orderid": [None, "", " ", "HOT"],
    "requestid": INVALID_TIMES,
    "logouttime": INVALID_TIMES,
    "endreqtime": INVALID_TIMES,
    "startreqtime": INVALID_TIMES,
    "receivenotifytime": INVALID_TIMES,
    "bussinessrst": [None, "", "0", "0000 "],
    "interfacrst": [None, "9"],
    "chargefee": INVALID_FEES + 3 * EDGE_CASE_FEES,
    "shouldfee": INVALID_FEES + EDGE_CASE_FEES,
    "provincecode": [None, "", " 1", "5", "6", "7"],
    "channelcode": [None, "", "*"],
    "gateway_id": [None, "", "*", "gw"],
    "serverip": [None, ""],
    "clientip": [None, ""],
    "phoneno": [None, "", "𝒜", "ｚ"],
    "payphoneno": [None, ""],
}


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write the five input tables for one generated set of orders."""
    rng = random.Random(seed)
    log_records = [
        row
        for index in range(ORDER_COUNT)
        for row in _generate_order_records(rng, index)
    ]
    log_records += rng.choices(log_records, k=60)
    records = [{**row, "record_id": rng.getrandbits(62)} for row in log_records]
    records += rng.choices(records, k=60)

    log_entries = [
        (_generate_log_line(rng, row), row["loaded_at"]) for row in log_records
    ]
    lines = [(rng.choice(FILES), text) for text, _ in log_entries]
    sent_entries = rng.choices(log_entries, k=len(log_entries)) + [
        (None, BASE_TIMES[-1] + timedelta(days=3))
    ]
    messages = []
    for index, (text, sent_at) in enumerate(sent_entries):
        topic, partition_no = rng.choice(PARTITIONS)
        metadata = {
            "topic": topic,
            "partition_no": partition_no,
            "msg_offset": index**2,
        }
        messages.append(message(text, sent_at, **metadata))
    return write_data_folder(folder, records, lines, messages, OFFSETS, PROVINCES)


def _generate_order_records(rng: random.Random, order_number: int) -> Iterator[dict]:
    start = rng.choice(BASE_TIMES) + timedelta(
        minutes=10 * rng.choice([0, 0, 0, 1, 1, 4, 6, 7, 10, 12, 144]),
        milliseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    order_fields = {
        "orderid": "HOT" if rng.random() < 0.1 else f"order-{order_number}",
        "phoneno": f"phone-{rng.choice([0, rng.randrange(60), rng.randrange(60)])}",
        "payphoneno": rng.choice(["", "", "phone-0", f"phone-{rng.randrange(90)}"]),
        "clientip": f"client-{rng.choice([0, rng.randrange(8)])}",
        "provincecode": rng.choice(["1", "01", "2", "3", "4"]),
        "channelcode": rng.choice(["web", "shop"]),
        "gateway_id": rng.choice(["GW", "GX"]),
        "rateoperateid": rng.choice([None, "", "sale"]),
        "chargefee": rng.choice(["10.5", "500", "5000"]),
        "shouldfee": "9.99",
        "interfacrst": "0000",
        "startreqtime": compact(start),
    }
    for stage in Stage:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            latency_ms = rng.choice([-45_000, 0, 1, 4095, 4096, 600_000, 3_600_000])
            row = record(stage, start, latency_ms, **order_fields)
            row["bussinessrst"] = rng.choice(["0000", "0000", "0000", "E1"])
            row["serverip"] = rng.choice(["server-1", "server-2"])
            row["retmsg"] = rng.choice([None, "", "ok", 'say "no" \\', "忙\x85", "}{"])
            row["loaded_at"] = start + timedelta(
                minutes=rng.choice([0, 0, 0, 30, 30, 60, 48 * 60, 49 * 60]),
                microseconds=rng.choice([0, 0, 1]),
            )
            for field, values in DIRTY_VALUES.items():
                if rng.random() < 0.05:
                    row[field] = rng.choice(values)
            yield row


def _generate_log_line(rng: random.Random, row: dict) -> str:
    json_line = to_log_line(row, separators=(",", ":"), ensure_ascii=False)
    if rng.random() < 0.8:
        return json_line
    return rng.choice(
        [
            "",
            "null",
            "{}",
            json_line[:-1],
            json_line + json_line,
            f"{json_line},{json_line}",
            f"{json_line} trailing words",
            f"[{json_line}]",
            f" \t{json_line} ",
            to_log_line(row, separators=(" , ", " : ")),
            json_line.replace("Req", "R\\u0065q").replace(
                "serviceName", "servic\\u0065Name"
            ),
            json_line.replace("serviceName", "servicename"),
            json_line.replace('"chargefee":"500"', '"chargefee":500'),
            '{"serviceName":"x","chargefee":[1],' + json_line[1:],
            json_line[:-1]
            + ',"bussinessRst":null,"extra":{"serviceName":"x","a":1,"a":2},"":true}',
        ]
    )
