"""Small test tables with many edge cases, ties and duplicates. All rows, including malformed lines, are synthetic."""

import json
import random
from decimal import Decimal

from tests.support import START_EPOCH_SECONDS, epoch_to_datetime, make_review_rows

_JUNE_24_EPOCH_SECONDS = 1_719_187_200
_HOT_TITLE = "联想(Lenovo) 轻薄本"
TITLES = [
    None,
    "",
    " ",
    "null",
    "7",
    "true",
    '{"$oid":"x"}',
    "[官翻] dell",
    "DELL XPS",
    "dell  xps\r\n",
    "ＤＥＬＬ　ＸＰＳ",
    "HP 对比 Lenovo",
    "华为 对比 MacBook Apple",
    "Xiaomi Air",
    "Xiaomi TouchPad",
    "hp15",
    'Racer (15,"6") it\'s',
    "back\\slash: 'q', 100%_",
    "🔥 Zorvan 笔记本",
    "￮ Zorvan 游戏本",
    "wide " * 900 + "hasee",
]
_REVIEW_TIMESTAMPS = [None, -(2**31), -86_401, -1, 0, 1, 2**31 - 1]
# The last timestamp falls in the hour skipped by New York's spring DST transition.
_CRAWL_TIMESTAMPS = [
    None,
    epoch_to_datetime(-0.0005),
    epoch_to_datetime(_JUNE_24_EPOCH_SECONDS),
    epoch_to_datetime(_JUNE_24_EPOCH_SECONDS - 1e-6),
    epoch_to_datetime(1_710_037_800.25),
]

MALFORMED_LINES = [
    "",
    " ",
    "null",
    "42",
    '"ping"',
    "}",
    "connection reset",
    '{"reference_name":',
    '{"reference_name":"hp"',
    '{"reference_name":"hp",}',
    '{"comment_id":[[x1],{}],"reference_name":"hp"}',
    '{"reference_name":"hp"} and more',
    '{"reference_name":"hp"}{"reference_name":"hp"}',
    '{"reference_name":"hp","price":NaN}',
    '[{"reference_name":"hp"}]',
    '{"reference_name":"hp"},null]} junk',
    '],"items":[{"reference_name":"dell"}',
    '{"reference_name":"hp"},null],"x":[1',
]
EDGE_CASE_LINES = [
    "{}",
    ' { "reference_name" : "hp" , "comment_id" : 7 } ',
    "{reference_name:'say \"hp\"', comment_id:'7', time_stamp:5}",
    '{"Reference_Name":"hp"}',
    '{"reference\\u005fname":"\\u0068p"}',
    '{"reference_name":"hp","reference_name":"dell"}',
    '{"reference_name":"hp","reference_name":null}',
    '{"reference_name":7,"reference_name":"7"}',
    '{"reply_to":{"reference_name":"hp","comment_id":1,"comment_id":2},"body":"{\\"comment_id\\": 3}"}',
]
_JSON_VALUES = {
    "comment_id": [
        *(
            "null",
            '"null"',
            "7",
            '"7"',
            "7.0",
            "7.00",
            "1e3",
            '"007"',
            '" 7"',
            '""',
            "-7",
            "false",
            "[]",
        ),
        *(
            '{"$numberLong":"7"}',
            '{"$oid":"ab"}',
            '{"$numberLong":"9223372036854775808"}',
            "123456789012345678901",
        ),
    ],
    "time_stamp": [
        *(
            "null",
            '"100"',
            "100.0",
            "2147483647",
            "2147483648",
            "-2147483648",
            '{"$numberLong":"100"}',
        ),
        *(
            str(START_EPOCH_SECONDS + offset)
            for offset in (
                -300_000,
                -200_000,
                -86_401,
                -86_400,
                -86_390,
                -5,
                0,
                3,
                12,
                40,
            )
        ),
    ],
    "crawled_at": [
        "null",
        '"just now"',
        "{}",
        '{"$date":1710037800250}',
        '{"$date":-1}',
        '{"$date":"1"}',
    ],
    "price": [
        *("null", '"12"', "12", "1.005", "-1.005", "99999999.995", "[1]"),
        *(
            f'{{"$numberDecimal":"{text}"}}'
            for text in ("4849.50", "2.675", "NaN", "1E+12", "1E+2")
        ),
    ],
}


def _reviews(rng: random.Random) -> list[dict]:
    def generate_title() -> str | None:
        return _HOT_TITLE if rng.random() < 1 / 3 else rng.choice(TITLES)

    def generate_timestamp() -> int | None:
        typical_timestamp = (
            _JUNE_24_EPOCH_SECONDS
            + rng.choice([-40, -8, -7, -1, 0, 1]) * 86_400
            + rng.choice([0, 600, 1_200, 1_801, 3_600])
        )
        return (
            rng.choice(_REVIEW_TIMESTAMPS) if rng.random() < 0.15 else typical_timestamp
        )

    random_rows = [
        {
            "comment_id": (
                rng.choice([None, -5, 2**63 - 1])
                if rng.random() < 0.1
                else rng.randrange(600)
            ),
            "reference_name": generate_title(),
            "time_stamp": generate_timestamp(),
            "crawled_at": rng.choice(
                [
                    *_CRAWL_TIMESTAMPS,
                    epoch_to_datetime(_JUNE_24_EPOCH_SECONDS + 86_400.5),
                ]
            ),
            "score": rng.choice([None, 1, 5]),
            "body": rng.choice(
                [None, "", 'line\nbreak\r  \\ "quoted" {"a": 1} 🔥\x00']
            ),
            "price": rng.choice(
                [None, Decimal("0.00"), Decimal("-0.50"), Decimal("99999999.99")]
            ),
            "is_mobile": rng.choice([None, True, False]),
            "tags": rng.choice([None, [], [None], ["轻", "轻"], ["null", None, ""]]),
            "spec": rng.choice(
                [
                    None,
                    {},
                    {"color": "null"},
                    {"color": "黑", "memory_gb": 8, "screen_in": 13.3},
                ]
            ),
        }
        for _ in range(400)
    ]
    hot_key_rows = [
        {
            "comment_id": 7,
            "reference_name": _HOT_TITLE,
            "time_stamp": _JUNE_24_EPOCH_SECONDS,
        }
    ] * 200
    title_chain = ["ASUS start", *(f"link {step}" for step in range(5)), "Dell end"]
    linked_rows = [
        {"comment_id": 1_000 + step, "reference_name": name}
        for step in range(len(title_chain) - 1)
        for name in title_chain[step : step + 2]
    ]
    return make_review_rows(random_rows + hot_key_rows + linked_rows)


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    def generate_json_line() -> str:
        title = (
            _HOT_TITLE
            if rng.random() < 0.3
            else rng.choice([*TITLES, "brand new", 7, 1.5, True, ["hp"], {}])
        )
        fields = {name: rng.choice(values) for name, values in _JSON_VALUES.items()}
        fields["reference_name"] = json.dumps(title, ensure_ascii=rng.random() < 0.2)
        fields["_id"] = rng.choice(
            [f'{{"$oid":"{rng.randrange(300, 700):024x}"}}'] * 8
            + ['"plain"', '{"$oid":5}']
        )
        members = [
            f'"{name}": {value}' for name, value in fields.items() if rng.random() < 0.9
        ]
        return "{" + ", ".join(rng.sample(members, len(members))) + "}"

    raw_lines = [
        *MALFORMED_LINES,
        *EDGE_CASE_LINES,
        *(generate_json_line() for _ in range(300)),
    ]
    raw_lines += rng.sample(raw_lines, 60)
    arrival_offsets = [
        rng.choice([0, 1, 2, 3, 7, 12, 13, 22, 35, 1_000])
        + rng.choice([0, 0.25, 0.999999])
        for _ in raw_lines
    ]
    # Add one-second batches at the start, middle and end that contain only a malformed line.
    lines = [*zip(arrival_offsets, raw_lines), (-2, "}"), (5, "}"), (1_002, "")]
    return [
        {
            "line_id": line_id,
            "received_at": epoch_to_datetime(START_EPOCH_SECONDS + offset),
            "raw_line": text,
        }
        for line_id, (offset, text) in zip(rng.sample(range(10_000), len(lines)), lines)
    ]


_BRAND_RULES = [
    (90, "惠普", ["hp"]),
    (-3, "odd", ["%_", "(15,", "\\", "."]),
    (5, "Zorvan", ["ZORVAN", "zorvan", None, "", "🔥"]),
    (7, "nothing", None),
    (8, "nothing", []),
    (20, "戴尔", ["dell", " xps"]),
    (21, "shadowed", ["dell xps"]),
    (40, "戴尔", ["lenovo", "never seen", "s\r\n"]),
]
_TITLE_LABELS = [
    *[("DELL XPS", "戴尔")] * 2,
    ("DELL XPS", "联想"),
    ("Xiaomi Air", "小米"),
    ("Xiaomi TouchPad", "小米"),
    ("hp15", "惠普"),
    ("", "其他"),
    ("only checked, never stored", None),
    (None, "联想"),
]

TABLES = {
    "stored_reviews": _reviews(random.Random(1)),
    "feed_lines": _generate_feed_rows(random.Random(2)),
    "brand_rules": [
        dict(zip(("priority", "brand", "aliases"), rule)) for rule in _BRAND_RULES
    ],
    "title_labels": [
        dict(zip(("reference_name", "checked_brand"), label)) for label in _TITLE_LABELS
    ],
}
