"""Generate small input tables by sampling from pools of edge-case values.

All data is synthetic, including the users and the malformed CSV lines and JSON. The pools are
deliberately small so that ties, duplicates and boundary cases occur frequently.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

from farecraft import schemas
from farecraft.functions.values import camel_case
from farecraft.operators.users import PERSONAS
from tests.support import write_table

NAN, INF = float("nan"), float("inf")
AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
EDGE_CASE_AIRPORTS = [None, "", "aaa", "AAA ", "NA", 'E,"E', "#FF", "Ａ", "\U0001f6eb"]
AIRLINES = [
    ("A1", "Alpha"),
    ("B1", "Beta"),
    ("G1", "Gamma"),
    ("NA", "Nomad"),
    ("A2", "Alpha"),
]
EDGE_CASE_AIRLINES = [
    ("", ""),
    ("S1", "Solo"),
    ("Q1", ' Quote "Q", Ltd'),
    ("A1", "alpha"),
    ("Z|", "Z\\"),
]
AIRCRAFT = ["Jet 1", "Jet 2", "Prop", "None"]
EDGE_CASE_AIRCRAFT = [
    "",
    " ",
    "\u3000Jet\xa03",
    "jet 1",
    "é" * 255,
    "x" * 256,
    "two\nlines",
    "\tTab ",
]
FARES = [99.0, 99.0, 100.1, 100.104, 150.25, 199.9, 248.6, 300.0]
EDGE_CASE_FARES = [None, NAN, INF, 0.0, -5.0, 4999.5]
DURATIONS = ["PT2H", "PT120M", "PT2H5M", "PT5H", "P1DT40M"]
EDGE_CASE_DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "P1D",
    "P1DT",
    "PT2H5",
    "2h",
    "pt2h",
    "PT2H\n",
    "PT1M2H",
]
EDGE_CASE_TIMES = [
    "TBD",
    "",
    "2024-04-30T10:00:00.000",
    "2024-04-30T10:00:00.000Z",
    "2024-02-30T10:00:00.000+00:00",
    "2024-04-30T24:00:00.000+00:00",
    " 2024-04-30T10:00:00.000+00:00",
    "1969-12-31T23:59:59.500+00:00",
]
EDGE_CASE_DISTANCES = ["None", "", "-5", "1234567", "007", " 12", "１２"]
DAYS = [date(2024, 4, 29) + timedelta(days) for days in (0, 1, 2, 3, 5, 14, 15)]
MIDNIGHT = datetime(2024, 4, 30, tzinfo=UTC)
PREFERENCE_VALUES = ["任意", "直飞", "Alpha", "Jet 1", "", "None", "不限\u3000", None]
USERS = [*range(1, 25), 2**40, -5]


class _RandomDataGenerator(random.Random):
    def usually(self, value, edge_cases: list, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def among(self, typical_values: list, edge_cases: list):
        return self.usually(self.choice(typical_values), edge_cases)

    def instant(self) -> datetime | None:
        offset = timedelta(
            minutes=30 * self.randint(-100, 100), microseconds=self.choice([0, 0, 1])
        )
        return self.usually(MIDNIGHT + offset, [None, MIDNIGHT], 0.2)

    def packed(self, entries: list[str]) -> str | None:
        joined = "||".join(entries)
        return self.usually(
            joined, [None, "", joined + "||", entries[0], joined + "|||x"], 0.05
        )

    def local_time(self, timestamp: datetime) -> str:
        tz = timezone(timedelta(minutes=self.choice([0, -300, 330])))
        text = timestamp.astimezone(tz).isoformat(timespec="milliseconds")
        return self.usually(text, EDGE_CASE_TIMES, 0.04)

    def trip(self) -> dict:
        num_segments = self.choice([1, 1, 1, 2, 3])
        airports = [
            self.usually(code, EDGE_CASE_AIRPORTS, 0.06)
            for code in self.sample(AIRPORTS, num_segments + 1)
        ]
        flight_date = self.choice(DAYS)
        timestamp = datetime(
            flight_date.year,
            flight_date.month,
            flight_date.day,
            self.randint(0, 20),
            tzinfo=UTC,
        )
        times = []
        for _ in range(2 * num_segments):
            times.append(self.local_time(timestamp))
            timestamp += timedelta(
                hours=self.among([1, 2], [0, -1]), milliseconds=self.usually(0, [1])
            )
        airline_codes, airline_names = zip(
            *(self.among(AIRLINES, EDGE_CASE_AIRLINES) for _ in range(num_segments))
        )
        segment_lists = (
            times[::2],
            times[1::2],
            [code or "" for code in airports[:-1]],
            [self.usually(code or "", AIRPORTS, 0.05) for code in airports[1:]],
            airline_codes,
            airline_names,
            [self.among(AIRCRAFT, EDGE_CASE_AIRCRAFT) for _ in range(num_segments)],
            [
                self.among(["100", "101", "900", "1000"], EDGE_CASE_DISTANCES)
                for _ in range(num_segments)
            ],
        )
        return {
            "flight_date": self.usually(flight_date, [None], 0.04),
            "starting_airport": airports[0],
            "destination_airport": self.usually(airports[-1], [airports[0]], 0.04),
            "travel_duration": self.among(DURATIONS, EDGE_CASE_DURATIONS),
            "is_non_stop": self.usually(num_segments == 1, [None, True, False]),
            "total_travel_distance": self.usually(900, [None, None, None, 0, -1], 0.3),
            **dict(zip(schemas.SEGMENT_LIST_COLUMNS, map(self.packed, segment_lists))),
        }

    def offer(self, trips: list[dict]) -> dict:
        return self.choice(trips) | {"total_fare": self.among(FARES, EDGE_CASE_FARES)}

    def ticket(self, trips: list[dict]) -> dict:
        offer = self.offer(trips)
        return {
            "ticket_ref": self.usually(f"T{self.randint(0, 99)}", [None, ""]),
            "departure_date": self.usually(
                str(offer["flight_date"]), ["2024/04/30", "2024-4-30"]
            ),
            "start_airport": offer["starting_airport"],
            "dest_airport": offer["destination_airport"],
            "travel_duration": offer["travel_duration"],
            "not_stop": self.among([0, 1], [None, 2, -1]),
            "total_fare": offer["total_fare"],
            "segment_departure_time": offer["segments_departure_time_raw"],
            "segment_arrival_time": offer["segments_arrival_time_raw"],
            "segment_aircraft_type": offer["segments_equipment_description"],
            "segment_distance": offer["segments_distance"],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 5) + rows[:1] * 20
        return self.sample(rows, len(rows))


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ")


def _generate_itinerary_lines(
    rng: _RandomDataGenerator, trips: list[dict]
) -> list[dict]:
    edge_cases_by_column = {
        "flight_date": ["2024-02-30", "2024-4-30", " 2024-04-30"],
        "is_non_stop": ["TRUE", "fAlSe", "1", "yes", " true"],
        "total_fare": ["$99.10", "1,204.60", "+5", "-.5", "5.", "1e3", "99d", " 99"],
        "total_travel_distance": ["2147483648", "-2147483648", "+7", "1.0"],
    }
    columns = list(schemas.OFFER_COLUMNS)
    headers = [
        columns,
        ["note", *rng.sample(columns, len(columns))],
        columns[:-2],
        columns,
    ]
    rows = []
    for file_index, header in enumerate(headers):
        lines = [_format_csv_line([camel_case(name) for name in header])]
        for _ in range(70):
            offer = rng.offer(trips) | {"note": 'a "quoted", remark'}
            offer |= {
                name: rng.usually(offer[name], edge_cases)
                for name, edge_cases in edge_cases_by_column.items()
            }
            line = _format_csv_line([offer[name] for name in header])
            corrupt_lines = ["", lines[0], lines[-1], line[:30], line + ",", '"' + line]
            lines.append(rng.usually(line, corrupt_lines))
        numbered_lines = list(enumerate(lines, start=1))
        omit_header = file_index == len(headers) - 1
        rows += [
            {
                "file_name": f"part_{file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in numbered_lines[omit_header:]
        ]
    return rng.sample(rows, len(rows))


def _generate_location_responses() -> list[dict]:
    def make_body(*locations) -> str:
        return json.dumps({"meta": {}, "data": list(locations)})

    def make_location(name, code, city, latitude=41.0, longitude=-0.0005) -> dict:
        fields = {"name": name, "iataCode": code, "address": {"cityName": city}}
        return fields | {"geoCode": {"latitude": latitude, "longitude": longitude}}

    responses = [
        ("AIRPORT", "AAA", 200, make_body(make_location("Old", "AAA", "Nowhere"))),
        (
            "AIRPORT",
            "AAA",
            200,
            make_body(
                make_location('Alpha "Intl"', "AAA", "Étown"), 7, {"geoCode": []}
            ),
        ),
        ("AIRPORT", "AAA", 500, "<p>error</p>"),
        (
            "AIRPORT",
            "aaa",
            200,
            make_body(make_location('Alpha "Intl"', "AAA", "Étown")),
        ),
        ("AIRPORT", "BBB", 200, make_body(make_location(None, None, "Etown", None))),
        ("AIRPORT", "CCC", 200, make_body(make_location("", "", "Stored"))),
        ("AIRPORT", "DDD", 200, make_body(make_location("Delta", "DDD", "Vague"))),
        ("AIRPORT", "NA", 200, make_body(make_location("Nomad", "NA", "Stored"))),
        ("AIRPORT", "NA", 200, make_body()),
        ("AIRPORT", "", 200, make_body(make_location("Blank", "BLK", "Another"))),
        ("AIRPORT", "#FF", 200, make_body({})),
        ("AIRPORT", "AAA ", 200, make_body(make_location("Cut", "CUT", "Stored"))[:-1]),
        (
            "AIRPORT",
            "Ａ",
            200,
            make_body(make_location("Trailing", "TRL", "Stored")) + "]",
        ),
        (
            "AIRPORT",
            'E,"E',
            200,
            make_body(None, make_location("Second", "SND", "Stored")),
        ),
        (
            "AIRPORT",
            "\U0001f6eb",
            None,
            make_body(make_location("Unsure", "UNS", "Stored")),
        ),
        ("AIRPORT", None, 200, make_body(make_location("Unasked", "UNA", "Stored"))),
        ("airport", "DDD", 200, make_body(make_location("Lower", "LOW", "Stored"))),
        ("CITY", "Etown", 200, make_body(make_location("Newtown", "NW2", None, 2.5))),
        ("CITY", "Étown", 200, make_body(make_location("Newtown", None, None, 41))),
        ("CITY", "Another", 200, make_body(make_location("Another", "ANO", "Another"))),
        ("CITY", "Stored", 200, make_body(make_location("Stored", "STO", "Stored"))),
        ("CITY", "Vague", 200, make_body(make_location("Vague", "VAG", "Vague", None))),
        ("CITY", "Null", 200, None),
    ]
    columns = schemas.LOCATION_RESPONSES.columns
    return [
        dict(zip(columns, (response_id, *response)))
        for response_id, response in enumerate(responses)
    ][::-1]


def _generate_flight_records(rng: _RandomDataGenerator) -> list[dict]:
    flights = [
        {
            "user_id": rng.usually(rng.choice(USERS[2:]), [3], 0.33),
            "flight_date": rng.among(DAYS, [None]),
            "starting_airport": rng.among(AIRPORTS, EDGE_CASE_AIRPORTS),
            "destination_airport": rng.among(AIRPORTS, EDGE_CASE_AIRPORTS),
            "travel_duration": rng.among(DURATIONS, EDGE_CASE_DURATIONS),
            "is_non_stop": rng.among([True, False], [None]),
            "base_fare": rng.among([80.0, 1 / 3], EDGE_CASE_FARES),
            "total_fare": rng.among(FARES, [*EDGE_CASE_FARES, -0.0]),
            "segments_departure_time_epoch": rng.among(
                [900, 1000, 1714471200], [None, -1, 2**40]
            ),
            "segments_arrival_time_epoch": rng.among(
                [1714474800, 1714478400], [None, 0]
            ),
            "segments_airline_name": rng.among(
                ["Alpha", "Beta", "Gamma"], [None, "", "任意"]
            ),
            "segments_aircraft_description": rng.among(
                AIRCRAFT, [*EDGE_CASE_AIRCRAFT, None]
            ),
            "segments_duration_in_seconds": 7200,
            "segments_distance": rng.among([100, 900, 1000], [None, 0, -5]),
        }
        for _ in range(200)
    ]
    flights = rng.with_copies(flights)
    record_ids = rng.sample([*range(-3, 3 * len(flights), 3), 2**60], len(flights))
    return [
        flight | {"record_id": record_id}
        for record_id, flight in zip(record_ids, flights)
    ]


def _generate_request_bodies(
    rng: _RandomDataGenerator, trips: list[dict]
) -> list[str | None]:
    def make_ticket_payload() -> dict:
        ticket = {camel_case(name): value for name, value in rng.ticket(trips).items()}
        ticket["totalFare"] = rng.among(
            FARES, ["99.0", "1e2", "NaN", "free", 99, None, [1], "99d"]
        )
        ticket["notStop"] = rng.usually(
            ticket["notStop"], ["1", 0.5, True, 2**31, "", " 1"]
        )
        ticket["segmentDistance"] = rng.usually(ticket["segmentDistance"], [900, 12.5])
        ticket["ticketRef"] = rng.usually(
            ticket["ticketRef"], [True, "true", {"a": 1}, "[x]", [1]]
        )
        ticket["perks"] = {"bags": 1, "notes": ["含餐", None, "\U0001f6eb"]}
        return dict(
            rng.sample(sorted(ticket.items()), len(ticket) - rng.choice([0, 0, 1]))
        )

    def make_request_body() -> str:
        user_id = rng.among(USERS, [None, "3", "guest", 3.5, 2**63, {"id": 3}])
        tickets = [
            make_ticket_payload() for _ in range(rng.randint(0, 4))
        ] * rng.choice([1, 1, 2])
        payload = {"candidate_tickets": tickets, "user_id": user_id}
        return json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    valid_body = '{"user_id": 3, "candidate_tickets": [{}]}'
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "{}",
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
    ]
    malformed_bodies += [
        valid_body + suffix
        for suffix in (" x", "}", "]", ",0]", f",{valid_body}", valid_body)
    ]
    malformed_bodies += [
        valid_body.replace("[{}]", replacement)
        for replacement in ("null", "{}", '"[]"', '["{}"]', "[{}, null]")
    ]
    return [
        valid_body,
        f"\n {valid_body}\n",
        *malformed_bodies,
        *(make_request_body() for _ in range(60)),
    ]


def _generate_model_weights(
    rng: _RandomDataGenerator, categories: dict[str, dict[str, list[str]]]
) -> list[dict]:
    rows = []
    for tower, fields in categories.items():
        vocabulary = [
            (field, category) for field, values in fields.items() for category in values
        ]
        features = [("bias", ""), *rng.sample(vocabulary, len(vocabulary))]
        for idx, (field, category) in enumerate(features, start=-1):
            weights = [rng.randint(-200, 200) / 1024 for _ in range(64)]
            row = (len(rows), tower, field, category, idx, weights)
            rows.append(dict(zip(schemas.MODEL_WEIGHTS.columns, row)))
    return rng.sample(rows, len(rows))


def _generate_tables() -> list[tuple[schemas.TableSpec, list[dict]]]:
    rng = _RandomDataGenerator(7)
    trips = [rng.trip() for _ in range(220)]
    offers = [
        rng.offer(trips) | {"itinerary_id": itinerary_id, "searched_at": rng.instant()}
        for itinerary_id in rng.sample(range(-5, 5000), 900)
    ]
    requests = [
        {
            "request_id": request_id,
            "user_id": rng.usually(rng.among(USERS, [None, 999]), [3], 0.5),
            "received_at": rng.instant(),
            "candidate_tickets": rng.usually(
                [rng.usually(rng.ticket(trips), [None], 0.05) for _ in range(3)]
                * rng.randint(1, 2),
                [None, []],
            ),
        }
        for request_id in range(200)
    ]
    request_bodies = [
        {"request_id": request_id, "body": body}
        for request_id, body in enumerate(_generate_request_bodies(rng, trips))
    ]
    accounts = [
        {
            "user_id": user_id,
            "age": rng.among([25, 40, 60], [None, 0, 199]),
            "user_type": rng.usually(
                rng.choice(PERSONAS), [None, f"{PERSONAS[0]} ", "学生"], 0.3
            ),
        }
        for user_id in USERS
        if user_id % 7
    ]
    preferences = [
        {name: rng.choice(PREFERENCE_VALUES) for name in schemas.PREFERENCE_FIELDS}
        | {"user_id": user_id}
        for user_id in USERS
        if user_id % 6
    ]
    flight_categories = (
        [*map(str, DAYS[:4]), "None"],
        ["AAA", "BBB", "", "None"],
        ["AAA", "CCC", "aaa"],
        ["PT2H", "PT5H", "None"],
        ["True", "False"],
        ["99", "100.10", "2.486e2", "0.0", "None"],
        ["1714471200", "900.0", "1000.5"],
        ["1714474800", "0", "None"],
        ["Jet 1", "", "None"],
        ["100", "9e2", "-5", "None"],
    )
    categories = {
        "user": dict.fromkeys(
            schemas.PREFERENCE_FIELDS, ["任意", "直飞", "", "None", "不限"]
        ),
        "flight": dict(zip(schemas.HISTORY_FIELDS, flight_categories)),
    }

    def make_table(
        spec: schemas.TableSpec, *rows: tuple
    ) -> tuple[schemas.TableSpec, list[dict]]:
        return spec, [dict(zip(spec.columns, row)) for row in rows]

    return [
        (schemas.ITINERARIES, rng.with_copies(offers)),
        (schemas.ITINERARY_LINES, _generate_itinerary_lines(rng, trips)),
        (schemas.LOCATION_RESPONSES, _generate_location_responses()),
        make_table(
            schemas.STORED_CITIES,
            (9, "Stored"),
            (4, "Stored", ""),
            (40, "newtown"),
            (2, None),
        ),
        make_table(
            schemas.AIRLINE_LOOKUP,
            ("Alpha", "Aland", "one"),
            ("Beta", None, "one"),
            ("Gamma", "Gland", "two"),
            ("Nomad", "", "Alliance One"),
            ("Solo", "Sland", None),
        ),
        make_table(
            schemas.ALLIANCE_LOOKUP, ("one", 1, "Alliance One"), ("two", 2, "one")
        ),
        (schemas.USER_INFO, accounts),
        (schemas.USER_PREFERENCE, preferences),
        (schemas.USER_FLIGHT_RECORDS, _generate_flight_records(rng)),
        (schemas.RANKING_REQUESTS, rng.with_copies(requests)),
        (schemas.REQUEST_BODIES, rng.with_copies(request_bodies)),
        (schemas.MODEL_WEIGHTS, _generate_model_weights(rng, categories)),
    ]


def write_all_tables(data_dir: Path) -> None:
    for spec, rows in _generate_tables():
        write_table(data_dir, spec, rows)


def write_empty_tables(data_dir: Path) -> None:
    for spec, _ in _generate_tables():
        write_table(data_dir, spec, [])
    write_table(
        data_dir,
        schemas.MODEL_WEIGHTS,
        _generate_model_weights(_RandomDataGenerator(7), {"user": {}, "flight": {}}),
    )
