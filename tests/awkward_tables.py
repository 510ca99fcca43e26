"""Small input tables full of edge cases.

All data is synthetic, including the IP addresses, accounts, and deliberately malformed text.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import MIDNIGHT, epoch_to_datetime, time_text

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
HOT_IP = "10.0.0.1"

NETWORKS = {
    "0.0.0.0/5": "Aland",
    "10.0.0.0/25": "Aland",
    "10.0.0.128/25": "Aland",
    "10.0.1.0/24": None,
    "10.0.2.0/31": None,
    "10.0.2.2/32": "B, Côte d'",
    "10.0.2.4/32": "B, Côte d'",
    "10.128.0.0/9": "Unlisted Isles",
    "255.255.255.254/31": "Aland",
    "::/96": "Aland",
    "2001:db8::/47": "Zed",
    "2001:db8:2::/110": "Zed",
    "2001:db8:2::4:0/128": "Zed",
    "ffff::/16": "Unknown",
}
VALID_ADDRESSES = [
    *(
        "0.0.0.0",
        "7.255.255.255",
        "8.0.0.0",
        HOT_IP,
        "010.000.0.001",
        "10.0.0.127",
        "10.0.0.128",
    ),
    *("10.0.0.200", "10.0.1.9", "10.0.2.1", "10.0.2.2", "10.0.2.3", "10.255.255.255"),
    *(
        "255.255.255.255",
        "::",
        "::10.0.0.1",
        "::ffff:10.0.0.1",
        "::FFFF:a00:202",
        "2001:db8::",
    ),
    *("2001:0DB8:0:0:0:0:0:0", "2001:db8::7", "2001:db8:1:ffff:ffff:ffff:ffff:ffff"),
    *(
        "2001:db8:2::3:ffff",
        "2001:db8:2::0.4.0.0",
        "2001:db8:2::4:1",
        "1:2:3:4:5:6:7::",
    ),
    "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
]
INVALID_ADDRESSES = [
    *(
        None,
        "",
        "-",
        " 10.0.0.1",
        "10.0.0.1 ",
        "10.0.0",
        "10.0.0.256",
        "10.0.0.0001",
        "10..0.1",
    ),
    *(
        "10.0.0.1:80",
        "10.0.0.1, 10.0.0.2",
        "host.example",
        "١٠.0.0.1",
        "[::1]",
        "fe80::1%eth0",
    ),
    *(
        ":::",
        "1::2::3",
        "1:2:3:4:5:6:7",
        "1:2:3:4:5:6:7:8:9",
        "1:2:3:4::5:6:7:8",
        "12345::",
    ),
    *("::ffff:10.0.0", "1.2.3.4::", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:1.2.3.4", "::g"),
]
UNPARSEABLE_TIMES = [
    *(
        None,
        "",
        "-",
        "2025-10-26T00:00:00Z",
        "26/Oct/2025:00:00:00",
        "6/Oct/2025:00:00:00 +0000",
    ),
    *(
        "31/Nov/2025:00:00:00 +0000",
        "29/Feb/2025:00:00:00 +0000",
        "00/Oct/2025:00:00:00 +0000",
    ),
    *(
        "26/Okt/2025:00:00:00 +0000",
        "26/Oct/2025:24:00:00 +0000",
        "26/Oct/2025:23:59:60 +0000",
    ),
    *(
        "26/Oct/2025:00:00:00 +1801",
        "26/Oct/2025:00:00:00 +0060",
        "26/Oct/2025:00:00:00 +00:00",
    ),
    *(
        " 26/Oct/2025:00:00:00 +0000",
        "26/Oct/2025:00:00:00 +0000 ",
        "26/Oct/0000:00:00:00 +0000",
    ),
]
URIS = [
    *(
        None,
        "",
        "?",
        "/",
        "/a",
        "/A?x=?",
        "/b/1",
        "/b/2",
        "/static/x.css",
        "/é",
        "/search",
    ),
    *(
        "/search?q=Ab+cd%2Cef%zz",
        "/search?aq=no&q=%41b%2541%C3%A9z&q=no",
        "/search?q=&q=no",
    ),
    *(
        "/search?x=?q=no",
        "/search?&q=100%+%4",
        "/Search?q=no",
        "/search?q=" + "long%20" * 3000,
    ),
]
USER_AGENTS = [
    None,
    "",
    "-",
    "Fox/1",
    "GoodBOT",
    "a Crawler",
    "ſpider",
    "spİder",
    "spider 거미",
]
LOG_LINES = [
    *(
        "",
        "   ",
        "\t",
        "10.0.0.1",
        "[notice] log reopened",
        '10.0.0.1 - - [x] "GET / H" 200',
    ),
    '10.0.0.1\t-\t-\t[x]\t"GET / H"\t200\t1',
    ' 10.0.0.1 - - [x] "GET / H" 200 1',
    '10.0.0.1 - - [x] "GET / H" 200 1 ',
    '10.0.0.1 - - [x] "GET / H" 2000 1',
    '10.0.0.1 - - [x] "GET / H" 200 1234567890123456789',
    '10.0.0.1 - - [x] "GET / H" 200 1 "only a referer"',
    '10.0.0.1 - - [x] "GET / H\\" 200 1',
    '- - - [] "" - - "" ""',
    '10.0.0.1 id ann [-] "-" 000 123456789012345678 "-" "-"',
    '10.0.0.1 - - [x] "GET  / H" 200 1',
    '10.0.0.1 - - [x] "GET /a b H" 200 1',
    '10.0.0.1 - $1 [x] "get /\\"q\\"\\\\\\x41 H" 200 1 "\\-" "é\u2028\\\u2028 \\\\\\""',
    '10.0.0.1 - - [x] "GET /' + 'a\\"' * 20_000 + ' H" 200 1',
]
JSON_LINES = [
    *(
        "",
        "  ",
        "\t",
        "[]",
        "[ ]",
        "{}",
        "[{}]",
        "null",
        "7",
        '"text"',
        "notice",
        "[1]",
        "[[]]",
    ),
    *(
        '[{"ip":"a"},null]',
        '[{"ip":"a"},1]',
        '{"ip":"a"',
        '{"ip":"a"} x',
        '{"ip":"a"},{"ip":"b"}',
    ),
    *(
        '[{"ip":"a"}]]',
        '[{"ip":"a"}],[{}]',
        "{'ip':'a'}",
        '{"ip":"a\\x"}',
        '{"ip":"a"}{"ip":"b"}',
    ),
    ' {"IP":"a","upstream":{"ip":"b"},"status":"200","bytes":1.0} ',
    '{"\\u0069p":"\\u0031\\/","status":2147483648,"bytes":9223372036854775807,"":true,"a.b":[1]}',
    '[{"status":-2147483648,"bytes":9223372036854775808,"ip":null},{"status":2e2,"ip":"é"}]',
]
TEXTS = [
    *(
        "",
        "\n",
        "\r\n\r\n",
        "\r",
        "no end",
        "a a a\nb\r\n\rA b\n\n",
        "a a a\nb\r\n\rA b\n\n",
    ),
    "Dem's x_1\tKelvin \u212a İx été 홍길동 a\x0bb\x0cc\x85d\u2028e 007",
    " ".join(f"w{number * number % 131}" for number in range(5000)),
]


def _make_requests(rng: random.Random) -> list[dict]:
    """Generate request bursts around midnight, the DST change and the Unix epoch.

    The data is skewed: one IP address sends about a third of the requests.
    """
    visits = [(HOT_IP, MIDNIGHT - 400 + rng.randrange(900)) for _ in range(900)]
    visits += [
        ("10.0.0.127", MIDNIGHT + 1800 + hour) for hour in (0, 3600) for _ in range(10)
    ]
    visits += [("10.0.0.128", MIDNIGHT + 3595 + step) for step in range(10)]
    visits += [
        ("10.0.1.9", MIDNIGHT - 300 + 30 * step + step % 2) for step in range(200)
    ]
    visits += [
        ("10.0.1.8", MIDNIGHT - 300 + 30 * step + (step % 5 == 0)) for step in range(60)
    ]
    visits += [("10.0.2.1", MIDNIGHT + gap) for gap in (-1800, 0, 1800, 3601)]
    visits += [(ip, step) for ip in (None, "", "::") for step in range(-12, 12)]
    visits += [
        (fmt.format(n), MIDNIGHT) for fmt in ("10.9.9.{}", "a::{}") for n in range(11)
    ]
    for _ in range(220):
        ip = rng.choice(VALID_ADDRESSES + INVALID_ADDRESSES)
        start = (
            MIDNIGHT + rng.choice([-1, 0, 1, 3]) * 86400 + rng.randrange(-4000, 4000)
        )
        visits += [
            (ip, start + rng.randrange(50)) for _ in range(rng.choice([1, 2, 6, 15]))
        ]
    rows = []
    ids = rng.sample(range(-1000, 5000), len(visits))
    for base_id, (ip, second) in zip(ids, visits):
        text = time_text(second, rng.choice([0, 540, -210, -30, 1080, -1080]))
        delay = rng.choice(
            [0, 0, 0.5, 1, 2, 3, -0.5, -9000, 59.9, 60, 600, 659, 3600, 86400]
        )
        rows.append(
            {
                "request_id": base_id * rng.choice([1, 1, 1, 1 << 23, 1 << 50]),
                "ip": ip,
                "time_text": rng.choice(
                    [text] * 30 + [text.upper(), rng.choice(UNPARSEABLE_TIMES)]
                ),
                "http_method": rng.choice([None, "GET", "POST", "get"]),
                "uri": rng.choice([rng.choice(URIS), f"/probe/{rng.randrange(40)}"]),
                "status": rng.choice(
                    [None, 0, 99, 100, 200, 200, 399, 400, 499, 500, 599, 600]
                ),
                "user_agent": rng.choice(USER_AGENTS),
                "bytes_sent": rng.choice([None, 0, -5, 7, 2**40, rng.randrange(2**41)]),
                "referer": rng.choice(
                    [
                        None,
                        "-",
                        "https://www.shop.example",
                        "https://www.shop.example.org/a",
                    ]
                    + [
                        f"https://www.shop.example{path}"
                        for path in ("/", "/?a", "/a", "/z?/")
                    ]
                ),
                "remote_user": rng.choice(
                    [None] * 40 + ["", "-", f"u{rng.randrange(60)}", HOT_IP]
                ),
                "web_host": rng.choice(["web1", "WEB1", ""]),
                "received_at": epoch_to_datetime(second + delay),
            }
        )
    rows += rng.choices(rows, k=150) + rows[:1] * 40
    rng.shuffle(rows)
    return rows + [{**rows[0], **login} for login in _make_logins()]


def _make_logins() -> list[dict]:
    """Generate login attempts.

    Two accounts have failed logins from three IP addresses, and a third from only two. One account
    logs in from two countries.
    """
    accounts = [None, "", "-", "ann", "ann", "Ann"]
    failures = [("10.0.2.2", 401), ("10.0.2.3", 403), ("10.0.2.4", 401)]
    attempts = [(ip, name, status) for ip, status in failures for name in accounts]
    attempts += [
        (ip, "bo", status) for ip, status in failures[:2] * 2 + [("10.0.2.4", 500)]
    ]
    attempts += [
        (ip, "ann", 302) for ip in ("10.0.2.2", "10.0.2.1", "10.0.2.3", "2001:db8::7")
    ]
    return [
        {
            "request_id": 7000 + index,
            "ip": ip,
            "time_text": time_text(MIDNIGHT + index * 70),
            "http_method": ["POST", "post"][index % 2],
            "uri": ["/login", "/login", "/login?next=/"][index % 3],
            "status": status,
            "remote_user": account,
            "received_at": epoch_to_datetime(MIDNIGHT + index * 70),
        }
        for index, (ip, account, status) in enumerate(attempts)
    ]


def _make_updates() -> list[tuple]:
    changes = [
        ("10.0.0.0/30", "Inner", False, 0),
        ("10.0.0.0/30", None, False, 100.5),
        ("10.0.0.0/30", None, True, 200),
        ("10.0.0.0/25", "Early", False, -200),
        ("10.0.0.0/25", None, True, 300),
        ("10.0.0.0/25", "Back", False, 400),
        ("10.0.1.0/24", "First", False, 3600),
        ("10.0.1.0/24", "Second", False, 3600),
        ("10.0.2.2/32", "Kept", False, 0),
        ("10.0.2.2/32", "Gone", True, 0),
        ("11.0.0.0/8", "Never", True, 0),
        ("::/0", "Everywhere", False, 86400),
    ]
    rows = [
        (n, *change, epoch_to_datetime(MIDNIGHT + offset))
        for n, (*change, offset) in enumerate(changes)
    ]
    return rows[::-1] + rows[:3]


def _make_learners(rng: random.Random) -> list[tuple]:
    arrays = [
        None,
        [],
        [None],
        [7],
        [1, 2, 3, 4, 5],
        [10, None, 5, 2],
        [INT_MAX] * 40 + [0],
    ]
    arrays += [
        [INT_MIN, INT_MIN, 2, -1],
        [INT_MIN, INT_MIN, 2],
        [INT_MIN] * 3,
        [-4, 0, -3],
    ]
    pairs = [
        ("a", "x"),
        ("A", None),
        (None, "y"),
        None,
        ("a", None),
        ("é ", "z"),
        ("", ""),
    ]
    numbers = [None, 0, 2, -1, -7, 79, 80, 89, 90, INT_MIN, INT_MAX]
    names = [None, "", " 홍길동 ", "100%s"]
    rows = [
        (
            rng.choice([None, *range(25)]),
            *rng.choices(names, k=2),
            rng.choice([None, -3, 25]),
            score,
            attempts,
            rng.choice(arrays),
            rng.choice([None, rng.choices(pairs, k=rng.randrange(7))]),
        )
        for score in numbers
        for attempts in numbers
    ]
    overflow_cases = (
        [(100, INT_MIN)] * 41 + [(101, INT_MAX)] * 40 + [(101, 0), (102, None)]
    )
    rows += [
        (class_id, None, None, None, score, 1, None, None)
        for class_id, score in overflow_cases
    ]
    return [(learner_id, *row) for learner_id, row in enumerate(rows)]


def _make_table(rows, **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def _make_lines_table(lines: list[str]) -> pa.Table:
    return _make_table(enumerate(lines), line_id=pa.int64(), raw_line=pa.string())


def _make_files_table(bodies: list[str]) -> pa.Table:
    rows = [(-index, f"file-{index % 5}", body) for index, body in enumerate(bodies)]
    return _make_table(
        rows, file_id=pa.int64(), file_name=pa.string(), body=pa.string()
    )


def make_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    string = pa.string()
    int32 = pa.int32()
    int64 = pa.int64()
    requests = _make_requests(rng)
    records = [
        {"ip": row["ip"], "timestamp": row["time_text"], "status": row["status"]}
        for row in requests
    ]
    json_records = [json.dumps(record) for record in records]
    log_types = dict.fromkeys(requests[0], string)
    log_types.update(
        request_id=int64, status=int32, bytes_sent=int64, received_at=TIMESTAMP_TYPE
    )
    bodies = [
        json.dumps(records[start::9], indent=start % 3 or None) for start in range(8)
    ]
    bodies += [
        bodies[1].replace("\n", "\r\n"),
        bodies[0],
        bodies[0],
        bodies[2][:-40],
        "[\n]\n",
    ]
    bodies += ["\n \r\n".join(json_records[:30]), "\r".join(json_records[:3]) + "\r"]
    bodies += [
        '{"ip":"a"}\n[{"ip":"b"}]',
        '{"ip":"a"}\n{"ip":',
        "\n[{}]\n",
        "{\n}",
        "<html>",
    ]
    labels = [
        (
            label_id,
            rng.choice(VALID_ADDRESSES),
            rng.choice([None, True, False]),
            epoch_to_datetime(label_id % 2),
        )
        for label_id in range(-20, 60)
    ]
    documents = [*TEXTS, None, "ΟΔΟΣ οδος e\u0301 É é ٣٤ ½ ẞ_ß İstanbul 𐐀𐐨"]
    return {
        "access_log": _make_table((row.values() for row in requests), **log_types),
        "log_text_lines": _make_lines_table(
            LOG_LINES
            + [
                f'{r["ip"]} - - [{r["time_text"]}] "GET / H" 200 -'
                for r in requests[9:]
            ]
        ),
        "log_json_lines": _make_lines_table(
            JSON_LINES + json_records[:-30] + [json.dumps(records[-20:])]
        ),
        "log_json_files": _make_files_table(
            bodies + JSON_LINES[:16] + JSON_LINES[-3:] + [""]
        ),
        "text_files": _make_files_table(TEXTS),
        "documents": _make_table(
            [(n, body, [None, "en", "EN"][n % 3]) for n, body in enumerate(documents)],
            doc_id=int64,
            text=string,
            lang=string,
        ),
        "geo_networks": _make_table(NETWORKS.items(), network=string, country=string),
        "geo_countries": _make_table(
            [
                ("Aland", "North"),
                ("B, Côte d'", "North"),
                ("Zed", "Unknown"),
                ("Void", "South"),
            ]
            + [("Unknown", "South")],
            country=string,
            continent=string,
        ),
        "geo_updates": _make_table(
            _make_updates(),
            update_id=int64,
            network=string,
            country=string,
            is_removed=pa.bool_(),
            effective_at=TIMESTAMP_TYPE,
        ),
        "ip_labels": _make_table(
            labels,
            label_id=int64,
            ip=string,
            is_bot=pa.bool_(),
            labeled_at=TIMESTAMP_TYPE,
        ),
        "learners": _make_table(
            _make_learners(rng),
            learner_id=int64,
            class_id=int64,
            full_name=string,
            nickname=string,
            age=int32,
            score=int32,
            attempts=int32,
            scores=pa.list_(int32),
            capitals=pa.list_(pa.struct({"country": string, "city": string})),
        ),
    }


def write(output_dir: Path, seed: int = 0) -> str:
    for name, table in make_tables(seed).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write every table with no rows, except ``geo_networks``, which must never be empty."""
    for name, table in make_tables().items():
        pq.write_table(
            table if name == "geo_networks" else table[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
