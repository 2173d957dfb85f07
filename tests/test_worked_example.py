"""Worked example using a CSV of seven synthetic offers, small enough to verify by hand."""

from datetime import date

import pytest

from farecraft.functions.values import camel_case
from farecraft.operators import code_lists, dimensions, fares, flight_info
from farecraft.sources.csv_files import scan_itineraries
from tests.support import assert_same_rows

COLUMNS = (
    *(
        "flight_date",
        "starting_airport",
        "destination_airport",
        "is_non_stop",
        "total_fare",
    ),
    *("segments_departure_airport_code", "segments_arrival_airport_code"),
    *(
        "segments_airline_code",
        "segments_airline_name",
        "segments_equipment_description",
    ),
)
# Row 2 duplicates row 1 except for the airline, and rows 3 and 4 tie on fare. Missing values:
# row 5 (non-stop flag, fare, aircraft), row 6 (one airline name), row 7 (airline codes and names).
OFFERS_CSV = """\
2022-04-17,ATL,BOS,True,248.60,ATL,BOS,DL,Delta,Airbus A321
2022-04-17,ATL,BOS,True,248.60,ATL,BOS,B6,JetBlue Airways,Airbus A321
2022-04-17,ATL,BOS,False,199.00,ATL||CLT,CLT||BOS,AA||UA,American Airlines||United,Boeing 737-800||
2022-04-17,ATL,BOS,True,199.00,ATL,BOS,DL,Delta,Airbus A321
2022-04-17,ATL,BOS,,,ATL,BOS,DL,Delta,
2022-04-17,BOS,LAX,False,410.10,BOS||DEN,DEN||LAX,ZZ||DL,Example Air,Airbus A321||Airbus A321
2022-04-18,LAX,BOS,True,305.00,LAX,BOS,,,Embraer 175
"""


@pytest.fixture(scope="module")
def offers(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "offers.csv"
    path.write_text(",".join(map(camel_case, COLUMNS)) + "\n" + OFFERS_CSV)
    return scan_itineraries(spark, str(path))


def values(df) -> list:
    return sorted(row[0] for row in df.collect())


def test_deduplicates_flights_across_airlines(offers):
    flights = flight_info.dedup_flight_info(offers).collect()
    assert len(flights) == 6
    assert sum(flight.is_not_stop for flight in flights) == 3
    assert [
        flight.total_fare for flight in flights if flight.segment_aircraft_type == ""
    ] == [None]


def test_stopovers_are_listed_as_airports_but_excluded_from_traffic(offers):
    assert values(code_lists.distinct_endpoint_airports(offers)) == [
        "ATL",
        "BOS",
        "LAX",
    ]
    assert values(code_lists.segment_airports(offers)) == [
        "ATL",
        "BOS",
        "CLT",
        "DEN",
        "LAX",
    ]
    assert_same_rows(
        code_lists.top_airports(code_lists.airport_traffic(offers)),
        [(1, "BOS", 1, 6, 7), (2, "ATL", 5, 0, 5), (3, "LAX", 1, 1, 2)],
    )


def test_minimum_fare_ignores_nulls(offers):
    expected = [
        ("ATL", "BOS", "199.0", date(2022, 4, 17)),
        ("BOS", "LAX", "410.1", date(2022, 4, 17)),
        ("LAX", "BOS", "305.0", date(2022, 4, 18)),
    ]
    assert_same_rows(fares.build_price_info(offers), expected)
    assert_same_rows(fares.build_price_info(offers, airports=2), expected[:1])


def test_airline_codes_and_names_are_zipped_by_segment_or_cross_joined_by_itinerary(
    offers,
):
    zipped_pairs = [
        ("AA", "American Airlines"),
        ("B6", "JetBlue Airways"),
        ("DL", "Delta"),
        ("UA", "United"),
        ("ZZ", "Example Air"),
    ]
    cross_pairs = [("AA", "United"), ("UA", "American Airlines"), ("DL", "Example Air")]
    assert_same_rows(
        code_lists.distinct_airlines(offers),
        [*zipped_pairs, ("DL", None), (None, None)],
    )
    assert_same_rows(
        code_lists.airline_code_name_combinations(offers), zipped_pairs + cross_pairs
    )


def test_extracts_aircraft_types_when_airlines_are_null(offers):
    aircraft_types_df = code_lists.distinct_aircraft_types(offers)
    assert values(aircraft_types_df) == [
        "",
        "Airbus A321",
        "Boeing 737-800",
        "Embraer 175",
    ]
    assert_same_rows(
        dimensions.extract_aircraft_manufacturers(aircraft_types_df),
        [
            ("Airbus A321", "Airbus"),
            ("Boeing 737-800", "Boeing"),
            ("Embraer 175", "Embraer"),
        ],
    )
