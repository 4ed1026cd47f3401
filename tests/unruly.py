"""Generate random input tables with a high rate of edge cases and invalid data.

Values are sampled from short lists to produce duplicate keys and tied timestamps. Any field or
array element may be null. The malformed response bodies and corrupted titles are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from random import Random

from tests.inputs import make_provider

FILM_IDS = [*range(1, 40), 0, -5, 406563, 999_999_999_999_999_999]
PERSON_IDS = [*range(1, 14), 0, -2]
NAMES = ["Ana", "ana", "Ana ", "Zoë", "Édu", "", "null", "Ｚ", "𝔅ia"]
TITLES = [
    *["Untitled Feature"] * 3,
    *["Night Train", "night  train ", "NIGHT TRAIN", "Nigt Train", "Night Trains 2"],
    *["Café", "Café", "Cafe", "Зима", "зимы", "🎬", "夜", "", " ", "null", "winner"],
    *[
        'Say "hi", Jo',
        '"',
        '""',
        "a\\",
        'a\\"b',
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\tTab\t",
    ],
    *["#1", "\\N", "﻿Marked", "Zero\x00byte"],
]
DATES = [
    *[
        "1999-12-31",
        "2000-02-29",
        "2001-01-05",
        "2001-07-07",
        "2002-03-01",
        "2006-01-01",
    ]
    * 2,
    *[
        "2001-02-29",
        "2001-1-5",
        "2001",
        "200",
        "",
        "1799-12-31",
        "0000-00-00",
        "1800-01-01",
    ],
    *["2001-01-05\n", " 2001-01-05", "2001-01-05T10:00", "٢٠٠١-01-05", "9999-12-31"],
]
YEARS = [
    *["1999", "2000", "2001", "2002"] * 2,
    "1999/00",
    "",
    "200",
    "0000",
    "2001\n",
    "20011",
]
GENRES = ["Drama", "drama", "Comedy", "Ação", "", "unknown"]
PROVIDER_IDS = ["14", "207", "9", "007", "55", "", "a/b=c", " 14", "São+1", "夜"]
INTEGER_VALUES = [0, 0, -1, 1, 90, 90, 120, 5_000, 3_000_000_000, 10**15]
SCORES = [0.0, -0.0, -1.0, 0.1, 5.5, 7.25, 7.25, 10.0, 11.0, 1e-7, 123456789.125]
HTTP_STATUS_CODES = [*[200] * 8, 404, 429, 500]
INGESTION_DATES = [
    date(2024, 2, 25),
    date(2024, 3, 1),
    date(2024, 3, 10),
    date(2024, 3, 12),
]
LISTED_IDS = ["id", "007", " 7", "7\n", "7.0", "", "a piece", "٧", "1" * 19]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "<html>Busy</html>",
    "{'id': 1}",
]
ERROR_BODY = (
    '{"success": false, "status_code": 34, "status_message": "No such \\u00edtem"}'
)

# 02:00 does not exist in New York on the second date (daylight saving time transition).
BASE_TIMESTAMPS = [
    datetime(2024, 2, 28, 23, 50),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 1, 3),
]
TIMESTAMP_OFFSETS = [
    timedelta(days=days, minutes=minutes, microseconds=microseconds)
    for days in (0, 1, 2)
    for minutes in (0, 10, 20, 75)
    for microseconds in (0, 1)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return random rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "providers": [
            make_provider(provider_id, price)
            for provider_id, price in {
                "14": 9.9,
                "207": 18.4,
                "9": 18.4,
                "007": 8.5,
                "3": 0.07,
            }.items()
        ],
        "list_responses": generator.redelivered(
            generator.landed(400, generator.list_response)
        ),
        "detail_responses": generator.redelivered(
            generator.landed(150, lambda: generator.response(generator.details))
        ),
        "credit_responses": generator.redelivered(
            generator.landed(100, lambda: generator.response(generator.credits))
        ),
        "film_list": generator.redelivered([generator.listing() for _ in range(150)]),
        "film_details": generator.landed(130, generator.details)
        + [{"landing_id": 0, "fetched_at": BASE_TIMESTAMPS[0]}],
        "film_credits": generator.landed(80, generator.credits)
        + [{"landing_id": 0, "fetched_at": BASE_TIMESTAMPS[0]}],
        "award_nominations": generator.redelivered(
            [generator.nomination() for _ in range(250)]
        ),
        "provider_prices": [
            {"entry_id": entry_id, **generator.price()} for entry_id in range(120)
        ],
    }


class _RandomDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def one(self, values: Sequence) -> object:
        return None if self.random.random() < 0.1 else self.random.choice(values)

    def record(self, **choices: Sequence) -> dict:
        return {name: self.one(values) for name, values in choices.items()}

    def records(self, max_size: int, **choices: Sequence) -> list | None:
        size = self.random.randint(0, max_size)
        return self.one([[self.one([self.record(**choices)]) for _ in range(size)]])

    def landed(self, num_rows: int, make_row: Callable[[], dict]) -> list[dict]:
        timestamps = (
            self.random.choice(BASE_TIMESTAMPS) + self.random.choice(TIMESTAMP_OFFSETS)
            for _ in range(num_rows)
        )
        return [
            {"landing_id": landing_id, "fetched_at": ts, **make_row()}
            for landing_id, ts in enumerate(timestamps, 1)
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def details(self) -> dict:
        return {
            **self.record(
                id=FILM_IDS, imdb_id=["", "", *(f"tt{n}" for n in range(400))]
            ),
            **self.record(
                original_title=TITLES, title=TITLES, overview=TITLES, poster_path=NAMES
            ),
            **self.record(original_language=["en", "pt", ""], release_date=DATES),
            **self.record(
                runtime=INTEGER_VALUES,
                budget=INTEGER_VALUES,
                revenue=INTEGER_VALUES,
                vote_count=INTEGER_VALUES,
            ),
            **self.record(popularity=SCORES, vote_average=SCORES),
            "genres": self.records(4, id=PERSON_IDS, name=GENRES),
            "production_companies": self.records(
                3, id=PERSON_IDS, name=NAMES, origin_country=NAMES
            ),
        }

    def credits(self) -> dict:
        departments = ["Directing", "Directing", "Sound"]
        jobs = ["Director", "Director", "director"]
        return {
            "id": self.one(FILM_IDS),
            "cast": self.records(
                14, id=PERSON_IDS, name=NAMES, character=TITLES, order=[0, 1, 2, 3]
            ),
            "crew": self.records(
                5, id=PERSON_IDS[:4], name=NAMES, department=departments, job=jobs
            ),
        }

    def listing(self) -> dict:
        return self.record(
            _c0=[*map(str, FILM_IDS), "77", *LISTED_IDS], _c1=TITLES, _c2=PROVIDER_IDS
        )

    def price(self) -> dict:
        return self.record(
            id_streaming=PROVIDER_IDS[1:],
            valid_from=[
                *INGESTION_DATES[1:],
                date(2023, 1, 1),
                date(2024, 3, 11),
                date(2030, 1, 1),
            ],
            nome_streaming=NAMES[:2],
            valor_streaming=[9.9, 9.9, 18.4, 0.0, -1.0],
        )

    def nomination(self) -> dict:
        winner_flags = [
            "True",
            "True",
            "False",
            "true",
            "false",
            "winner",
            "",
            "Night Train",
        ]
        return self.record(
            _c0=YEARS,
            _c1=YEARS,
            _c2=YEARS,
            _c3=GENRES,
            _c4=NAMES,
            _c5=TITLES,
            _c6=winner_flags,
        )

    def response(self, make_payload: Callable[[], dict]) -> dict:
        film_id = self.random.choice(FILM_IDS)
        payload = make_payload()
        if self.random.random() < 0.85:
            payload["id"] = film_id
        return {
            "film_id": film_id,
            "http_status": self.one(HTTP_STATUS_CODES),
            "body": self.body(payload),
        }

    def list_response(self) -> dict:
        pagination = self.record(
            page=[1, 2], total_pages=[-1, 0, 1, 2, 3, 3, 4, 501, 1700]
        )
        pagination |= self.record(total_results=[0, 3, 5, 8, 34_000])
        results = self.records(
            12,
            id=FILM_IDS[20:],
            title=TITLES,
            original_language=NAMES,
            release_date=DATES,
            genre_ids=[[], [3, 1, 3], [None, 2]],
            popularity=SCORES,
            vote_average=[7, 7.5],
        )
        return {
            "harvest_date": self.random.choice(INGESTION_DATES),
            "provider": self.random.choice(PROVIDER_IDS),
            "segment_id": self.random.choice([0, -7]),
            "page": self.random.choice([1, 1, 1, 2, 2, 3, 0, 501]),
            "http_status": self.one(HTTP_STATUS_CODES),
            "body": self.body({**pagination, "results": results}),
        }

    def body(self, payload: dict) -> str | None:
        """Serialize the payload as an API response, or return a malformed or error body."""
        extra_fields = self.record(
            ID=[1.5, "x", True], añadido=[[1, [2]], {"id": 1}, 10**30, 1e300]
        )
        fields = [
            field
            for field in (payload | extra_fields).items()
            if self.random.random() < 0.95
        ]
        self.random.shuffle(fields)
        indent = self.random.choice([None, 1])
        ensure_ascii = self.random.choice([True, False])
        text = json.dumps(dict(fields), indent=indent, ensure_ascii=ensure_ascii)
        truncated = text[: self.random.randrange(len(text))]
        corrupted_bodies = [
            truncated,
            text[:-1],
            f"{text}x",
            f"{text}{text}",
            f"{text},{text}",
            f"[{text}]",
        ]
        if self.random.random() < 0.25:
            return self.random.choice(
                [*corrupted_bodies, *MALFORMED_BODIES, ERROR_BODY, ERROR_BODY]
            )
        return self.random.choice([text, f" \n{text}\r\n"])
