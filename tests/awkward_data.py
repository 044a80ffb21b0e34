"""Small raw tables covering edge cases. All content, including the malformed text, is synthetic test data.

Values have low cardinality so that ties, duplicates and collisions are common. The data is skewed:
one user and one video each account for about a third of the rows.
"""

import json
import random

from tests.support import OPEN_END, utc_datetime

DAY = 86_400
# Two days before daylight saving time starts in the test session's time zone.
START = 1_709_856_000
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HOT_USER, HOT_VIDEO = 7, 5_000_000_007

TAGS = [
    "art",
    "party",
    "Art",
    "jazz",
    "how,to",
    "how",
    "to",
    "ice",
    "",
    None,
    " art",
    "é",
    "é",
    "🎈",
    "～",
]
NAMES = ["", " ", None, "Lee, Jr.", 'Al "Z"', " pad ", "a\\", "Zoë", "#x"]
EMAILS = [
    None,
    "",
    "a@host",
    "see a@example.test",
    "éa@example.testé",
    "a@example.t|t",
    " U1@Example.test ",
    "nobody",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -1000,
    4_102_444_799,
    4_102_444_800,
    4_133_395_799,
    4_133_395_800,
    LARGEST,
    SMALLEST,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 7 ",
    "+7",
    "007",
    "-7",
    "7.0",
    "7.5",
    "1.",
    "1e0",
    "1d",
    "u7",
    "\t7",
    str(2**63),
]
EDGE_CASE_JSON_VALUES = [
    None,
    "1",
    1.5,
    True,
    2**63,
    SMALLEST,
    [1],
    {"user_id": 1},
    "",
    "[]",
    ["a", 2, None, {"b": [1]}],
]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "7",
    "[]",
    "{}",
    '{"user_id":1,"vid',
    "timed out",
    '{"user_id":1} x',
    "{}{}",
]
LOAD_NUMBERS = [1, 2, 10, 11]


def make_edge_case_tables(seed):
    """Return rows for every raw table."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    stored_users = generator.stored_users()
    return {
        "activity_log": [generator.log_row() for _ in range(2500)]
        + generator.patterns(),
        "site_users": [{"seq": seq, **generator.user()} for seq in range(150)],
        "user_updates": [{"seq": seq, **generator.user()} for seq in range(-10, 40)],
        "user_changes": [
            {
                "seq": seq,
                **generator.change(),
                "load_no": generator.pick(LOAD_NUMBERS[:3]),
            }
            for seq in range(500)
        ],
        "video_uploads": [
            {**generator.upload(), "load_no": generator.pick(LOAD_NUMBERS[1:])}
            for _ in range(300)
        ],
        "stored_users": stored_users,
        "stored_videos": [generator.stored_video(stored_users) for _ in range(30)] * 2,
        "user_lines": generator.files(
            "csv", generator.change, header_only=LOAD_NUMBERS[1]
        ),
        "video_lines": generator.files("csv", generator.upload),
        "event_lines": generator.files("jsonl", generator.json_line),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng):
        self.rng = rng
        self.pick = rng.choice

    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.pick(edge_cases) if self.rng.random() < edge_case_rate else default

    def user_id(self):
        return self.mostly(
            self.pick([HOT_USER] * 30 + list(range(-3, 60))),
            [None, LARGEST, SMALLEST],
            0.05,
        )

    def video_id(self, n_videos=60):
        ids = [HOT_VIDEO] * (n_videos // 2) + list(range(-3, n_videos))
        return self.mostly(self.pick(ids), [None, LARGEST, SMALLEST], 0.05)

    def second(self):
        return START + 1800 * self.rng.randrange(240) + self.pick([-1, 0, 0, 1, 59, 60])

    def event(self):
        event_types = (
            ["like"] * 12 + ["commented", "add_tags", "remove_tags"] * 2 + ["created"]
        )
        event_type = self.mostly(
            self.pick(event_types), [None, "", "Like", "like ", "tags"], 0.05
        )
        tags = self.rng.choices(TAGS, k=self.rng.randrange(3))
        return {
            "user_id": self.user_id(),
            "video_id": self.video_id(),
            "event": event_type,
            "timestamp": self.mostly(self.second(), EDGE_CASE_TIMESTAMPS),
            "tags": (
                self.mostly(None, [tags])
                if event_type in ("like", "commented")
                else self.mostly(tags, [None])
            ),
            "comment": self.mostly(None, ["", "two\nlines", 'say "é"']),
        }

    def log_row(self):
        row = self.mostly(self.event(), [{}], 0.01)
        event_time = row.get("timestamp") or START
        event_time = event_time if abs(event_time - START) < 9 * DAY else START
        nested_events = [
            self.mostly(self.event(), [None, {}, row])
            for _ in range(self.rng.randrange(4))
        ]
        delay = self.pick(
            [
                0,
                0.5,
                -0.5,
                -1,
                10_800,
                10_800.5,
                10_801,
                DAY - 1,
                DAY - 0.5,
                DAY,
                3 * DAY,
            ]
        )
        return {
            **row,
            "events": self.mostly(None, [nested_events]),
            "landed_at": utc_datetime(event_time + delay),
        }

    def patterns(self):
        """Return a burst across an hour boundary, a like ring and a repeatedly toggled tag, each delivered twice."""
        burst = [
            (8, 100 + step, "like", START + 3560 + 3 * step, None) for step in range(25)
        ]
        like_ring = [
            (user_id, video_id, "like", START, None)
            for video_id in range(200, 208)
            for user_id in range(100, 105 + video_id % 4)
        ]
        tag_toggles = [
            (
                9,
                HOT_VIDEO,
                ("add_tags", "remove_tags")[n % 2],
                START + 900 * n,
                ["jazz"],
            )
            for n in range(400)
        ]
        fields = ("user_id", "video_id", "event", "timestamp", "tags")
        return [
            {**dict(zip(fields, values)), "landed_at": utc_datetime(values[3] + delay)}
            for values in burst + like_ring + tag_toggles
            for delay in (60, self.pick([DAY - 1, 4 * DAY]))
        ]

    def user(self):
        user_id = self.user_id()
        return {
            "id": user_id,
            "fname": self.mostly("Ann", NAMES),
            "lname": self.mostly("Lee", NAMES),
            "email": self.mostly(
                f"u{(user_id or 0) + self.mostly(0, [1], 0.2)}@example.test",
                EMAILS,
                0.06,
            ),
            "country": self.mostly(
                self.pick(["US", "UK", "BH"]), [None, "", "us", "B", "ZZ", "NA"]
            ),
            "subscription": self.mostly(self.pick("01"), [None, "", "2", " 1"]),
            "categories": self.mostly(
                ";".join(tag or "" for tag in self.rng.sample(TAGS, 2)),
                [None, "", ";", "t,h"],
            ),
        }

    def change(self):
        return {
            **self.user(),
            "timestamp": self.mostly(self.second(), EDGE_CASE_TIMESTAMPS),
        }

    def upload(self):
        boundary_timestamps = [
            "-62135596800",
            "-62135596801",
            "253402300799",
            "253402300800",
        ]
        urls = [
            None,
            "",
            "httpfoo",
            "https://my-site.test",
            "HTTP://ab.test",
            "see http://ab.testé",
            "http://ab.test_",
        ]
        return {
            "id": self.video_id(400),
            "name": self.mostly("Clip", NAMES),
            "url": self.mostly("https://example.test/v", urls),
            "creation_timestamp": self.mostly(
                str(self.second()), EDGE_CASE_NUMBERS + boundary_timestamps, 0.2
            ),
            "creator_id": self.mostly(str(self.user_id()), EDGE_CASE_NUMBERS),
            "private": self.mostly(self.pick([0, 1]), [None, 2]),
        }

    def stored_users(self):
        versions = {}
        for _ in range(500):
            start = self.second() + self.mostly(
                0, [0.25, -40 * DAY, -7 * DAY, 70 * DAY], 0.2
            )
            row = {
                key: value if key == "email" or value is not None else ""
                for key, value in self.user().items()
            }
            row["id"] = row["id"] or 0
            end = self.pick(
                [
                    utc_datetime(start + 1800),
                    utc_datetime(start + 3600),
                    utc_datetime(self.second()),
                    utc_datetime(start + 40 * DAY),
                    OPEN_END,
                ]
            )
            validity = {
                "is_active": end == OPEN_END,
                "effective_start": utc_datetime(start),
                "effective_end": end,
            }
            versions[row["id"], start] = {
                "user_key": f"{row['id']}/{start}",
                **row,
                **validity,
            }
        return list(versions.values())

    def stored_video(self, stored_users):
        creator = self.pick(stored_users)
        return {
            "id": self.rng.randrange(100),
            "name": "Old clip",
            "url": "https://example.test/old",
            "creation_timestamp": self.pick(
                [
                    creator["effective_start"],
                    creator["effective_end"],
                    utc_datetime(self.second()),
                ]
            ),
            "creator_id": self.mostly(creator["id"], [999]),
            "creator_key": self.pick([creator["user_key"], None, "gone"]),
            "private": 0,
        }

    def json_line(self):
        def make_record():
            fields = {
                key: self.mostly(value, EDGE_CASE_JSON_VALUES, 0.05)
                for key, value in self.event().items()
            }
            included_fields = {
                key: value
                for key, value in fields.items()
                if value is not None or self.rng.random() < 0.2
            }
            return {
                **included_fields,
                **self.mostly(
                    {}, [{"a.b": 1}, {"Event": "like"}, {"": None}, {"events": []}]
                ),
            }

        nested_events = [
            self.mostly(
                make_record(), [*EDGE_CASE_JSON_VALUES, json.dumps(make_record())], 0.2
            )
            for _ in range(self.rng.randrange(4))
        ]
        payload = {
            **make_record(),
            **self.mostly(
                {},
                [
                    {"events": nested_events},
                    {"events": self.pick(EDGE_CASE_JSON_VALUES)},
                ],
                0.4,
            ),
        }
        return self.mostly(
            json.dumps(payload, ensure_ascii=self.pick([True, False])), MALFORMED_LINES
        )

    def csv_line(self, row):
        values = ["" if value is None else str(value) for value in row.values()]
        values[0], values[-1] = (
            self.mostly(value, EDGE_CASE_NUMBERS) or ""
            for value in (values[0], values[-1])
        )
        values = self.mostly(
            values,
            [values[:-1], [*values, ""], [""] * len(values), list(row), [], [" "]],
        )
        return ",".join(map(self.csv_field, values))

    def csv_field(self, value):
        is_quoted = set(value) & set('",') or self.rng.random() < 0.05
        return '"' + value.replace('"', '""') + '"' if is_quoted else value

    def files(self, suffix, make_record, header_only=None):
        """Return raw lines with edge-case file names, gaps in line numbers and one file spanning multiple loads."""
        rows = []
        for load_no in LOAD_NUMBERS[:3]:
            file_names = [
                f"b {load_no}+%20.{suffix}",
                f"_é[{load_no}]{{x}}:.{suffix}",
                f"spread.{suffix}",
                f"{load_no}.{suffix}.tmp",
            ]
            for file_name in file_names:
                first_line_no = 1 + 100 * (load_no - 1) * file_name.startswith("spread")
                line_numbers = [
                    first_line_no,
                    *sorted(
                        self.rng.sample(
                            range(first_line_no + 1, first_line_no + 50), 40
                        )
                    ),
                ]
                for line_no in (
                    line_numbers
                    if load_no != header_only
                    else [1] * (first_line_no == 1)
                ):
                    line = make_record()
                    if suffix == "csv":
                        line = (
                            ",".join(line)
                            if line_no == 1 and load_no != LOAD_NUMBERS[0]
                            else self.csv_line(line)
                        )
                    line += self.pick(["", "\r"])
                    rows.append(
                        {
                            "file_name": file_name,
                            "line_no": line_no,
                            "line": line,
                            "load_no": load_no,
                        }
                    )
        return rows
