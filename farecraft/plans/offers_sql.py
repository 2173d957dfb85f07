"""DuckDB SQL reference queries for the offer jobs."""

from farecraft.plans import shared_sql as sql
from farecraft.plans.shared_sql import DISTINCT_OFFERS, split_segments, epoch_millis


def _csv_field(header_name: str) -> str:
    return f"nullif(fields[list_position(names, '{header_name}')], '')"


# A comma is a field delimiter only when an even number of quotes precedes it.
_VALIDATED_LINES = """(
    WITH pieces AS (
        SELECT *, unnest(string_split(line_text, ',')) AS piece,
               generate_subscripts(string_split(line_text, ','), 1) AS place
        FROM itinerary_lines
    ), opening AS (
        SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
            PARTITION BY file_name, line_no ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS opens_field
        FROM pieces
    ), numbered AS (
        SELECT *, sum(opens_field::INTEGER) OVER (
            PARTITION BY file_name, line_no ORDER BY place) AS field_no
        FROM opening
    ), raw AS (
        SELECT file_name, line_no, line_text, field_no,
               string_agg(piece, ',' ORDER BY place) AS field
        FROM numbered GROUP BY ALL
    ), split AS (
        SELECT file_name, line_no, line_text, list(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            ORDER BY field_no) AS fields
        FROM raw GROUP BY ALL
    )
    SELECT line.*, header.fields AS names, CASE
        WHEN header.line_text IS NULL THEN 'no_header'
        WHEN line.line_text = '' THEN 'empty_line'
        WHEN len(string_split(line.line_text, '"')) % 2 = 0 THEN 'unclosed_quote'
        WHEN line.line_text = header.line_text THEN 'repeated_header'
        WHEN len(line.fields) <> len(header.fields) THEN 'field_count'
    END AS reason
    FROM split line
    LEFT JOIN (FROM split WHERE line_no = 1) header USING (file_name)
    WHERE line.line_no <> 1
)"""

DELIVERED_OFFERS = f"""
SELECT file_name, line_no,
       {sql.date(_csv_field("flightDate"))} AS flight_date,
       {_csv_field("startingAirport")} AS starting_airport,
       {_csv_field("destinationAirport")} AS destination_airport,
       {_csv_field("travelDuration")} AS travel_duration,
       CASE lower({_csv_field("isNonStop")}) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_non_stop,
       {sql.cast_if_matches(_csv_field("totalFare"), "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", "DOUBLE")}
           AS total_fare,
       {sql.cast_if_matches(_csv_field("totalTravelDistance"), "[+-]?[0-9]+", "INTEGER")}
           AS total_travel_distance,
       {_csv_field("segmentsDepartureTimeRaw")} AS segments_departure_time_raw,
       {_csv_field("segmentsArrivalTimeRaw")} AS segments_arrival_time_raw,
       {_csv_field("segmentsDepartureAirportCode")} AS segments_departure_airport_code,
       {_csv_field("segmentsArrivalAirportCode")} AS segments_arrival_airport_code,
       {_csv_field("segmentsAirlineCode")} AS segments_airline_code,
       {_csv_field("segmentsAirlineName")} AS segments_airline_name,
       {_csv_field("segmentsEquipmentDescription")} AS segments_equipment_description,
       {_csv_field("segmentsDistance")} AS segments_distance
FROM {_VALIDATED_LINES} WHERE reason IS NULL
"""

BROKEN_LINES = f"""
SELECT file_name, line_no, line_text, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""


def validated_flights_query(offers: str) -> str:
    """Build a subquery of the offers' distinct ``flight_info`` rows with any rejection reason."""
    return f"""(
    SELECT *, CASE
        WHEN start_airport IS NULL OR dest_airport IS NULL OR departure_date IS NULL
            THEN 'missing_key'
        WHEN list_max(list_transform([
            start_airport, dest_airport, travel_duration, arrival_date, segment_departure_time,
            segment_arrival_time, segment_departure_airport, segment_arrival_airport,
            segment_aircraft_type, segment_distance
        ], lambda item: length(item))) > 255 THEN 'too_long'
        WHEN total_fare < 0 OR isinf(total_fare) OR total_distance < 0 THEN 'out_of_range'
    END AS reason
    FROM (
        SELECT DISTINCT starting_airport AS start_airport, destination_airport AS dest_airport,
               travel_duration, flight_date AS departure_date,
               {sql.nan_to_null("total_fare")} AS total_fare,
               total_travel_distance AS total_distance,
               coalesce(is_non_stop, false)::INTEGER AS is_not_stop,
               segments_arrival_time_raw AS arrival_date,
               coalesce(segments_departure_time_raw, '') AS segment_departure_time,
               coalesce(segments_arrival_time_raw, '') AS segment_arrival_time,
               coalesce(segments_departure_airport_code, '') AS segment_departure_airport,
               coalesce(segments_arrival_airport_code, '') AS segment_arrival_airport,
               coalesce(segments_equipment_description, '') AS segment_aircraft_type,
               coalesce(segments_distance, '') AS segment_distance
        FROM {offers}
    ))"""


def accepted_flights_query(offers: str) -> str:
    return f"SELECT * EXCLUDE (reason) FROM {validated_flights_query(offers)} WHERE reason IS NULL"


FLIGHT_INFO = accepted_flights_query("itineraries")

DELIVERED_FLIGHT_INFO = accepted_flights_query(f"({DELIVERED_OFFERS})")

REJECTED_FLIGHTS = (
    f"SELECT * FROM {validated_flights_query('itineraries')} WHERE reason IS NOT NULL"
)

FLIGHT_COUNTS = f"""
SELECT count(*) AS total_rows, count(*) - count(reason) AS accepted_rows,
       count(reason) AS rejected_rows
FROM {validated_flights_query("itineraries")}
"""

FLIGHT_BATCHES = f"""
SELECT row_id, row_id // 1000 AS batch_no, * EXCLUDE (row_id, reason)
FROM (
    SELECT *, row_number() OVER (ORDER BY
        start_airport NULLS FIRST, dest_airport NULLS FIRST, travel_duration NULLS FIRST,
        departure_date NULLS FIRST, total_fare NULLS FIRST, total_distance NULLS FIRST, is_not_stop,
        arrival_date NULLS FIRST, segment_departure_time, segment_arrival_time,
        segment_departure_airport, segment_arrival_airport, segment_aircraft_type, segment_distance
    ) - 1 AS row_id
    FROM {validated_flights_query("itineraries")}
)
"""

TYPED_LEGS = f"""
SELECT itinerary_id, leg_no, departure_airport, arrival_airport,
       {sql.epoch_seconds("departure_time")} AS departure_epoch,
       {sql.epoch_seconds("arrival_time")} AS arrival_epoch,
       airline_code, airline_name, aircraft_type, {sql.parse_distance("distance_text")} AS distance
FROM {sql.explode_legs(DISTINCT_OFFERS)}
"""

_CONSECUTIVE_LEGS = f"""(
    SELECT *, lead(departure_airport) OVER trip AS next_airport,
           lead(departure_time) OVER trip AS next_time
    FROM {sql.explode_legs(DISTINCT_OFFERS)} WINDOW trip AS (PARTITION BY itinerary_id ORDER BY leg_no)
)"""

OFFER_INCONSISTENCIES = f"""
SELECT DISTINCT * FROM (
    SELECT itinerary_id, unnest([
        CASE WHEN starting_airport IS NULL OR destination_airport IS NULL OR flight_date IS NULL
            THEN 'missing_key' END,
        CASE WHEN NOT coalesce({sql.is_valid_fare()}, false) THEN 'bad_fare' END,
        CASE WHEN list_unique(list_transform([
            segments_departure_time_raw, segments_arrival_time_raw, segments_departure_airport_code,
            segments_arrival_airport_code, segments_airline_code, segments_airline_name,
            segments_equipment_description, segments_distance
        ], lambda packed: len({split_segments("packed")}))) > 1 THEN 'uneven_lists' END,
        CASE WHEN is_non_stop <> (len({split_segments("segments_departure_airport_code")}) = 1)
            THEN 'wrong_flag' END,
        CASE WHEN (leg_no = 1 AND departure_airport <> starting_airport)
            OR {split_segments("segments_arrival_airport_code")}[-1] <> destination_airport
            OR arrival_airport <> next_airport THEN 'broken_route' END,
        CASE WHEN (departure_time IS NOT NULL AND {epoch_millis("departure_time")} IS NULL)
            OR (arrival_time IS NOT NULL AND {epoch_millis("arrival_time")} IS NULL)
            THEN 'unreadable_time' END,
        CASE WHEN {epoch_millis("arrival_time")} < {epoch_millis("departure_time")}
            OR {epoch_millis("next_time")} < {epoch_millis("arrival_time")} THEN 'time_order' END
    ]) AS fault
    FROM {_CONSECUTIVE_LEGS}
) WHERE fault IS NOT NULL
"""

ESTIMATED_DISTANCES = f"""
WITH leg AS (
    SELECT itinerary_id, departure_airport, arrival_airport, {sql.parse_distance("distance_text")} AS own
    FROM {sql.explode_legs(DISTINCT_OFFERS)} WHERE departure_airport IS NOT NULL
), link AS (
    SELECT departure_airport, arrival_airport, median(own::DOUBLE) AS usual
    FROM leg WHERE departure_airport <> '' AND arrival_airport <> '' GROUP BY ALL
)
SELECT itinerary_id,
       CASE WHEN bool_and(coalesce(own, usual) IS NOT NULL) THEN sum(coalesce(own, usual)) END
           AS estimated_distance,
       (count(usual) FILTER (own IS NULL))::INTEGER AS filled_legs
FROM {DISTINCT_OFFERS} LEFT JOIN leg USING (itinerary_id)
LEFT JOIN link USING (departure_airport, arrival_airport)
WHERE total_travel_distance IS NULL GROUP BY itinerary_id
"""

LAYOVER_SUMMARY = f"""
SELECT arrival_airport AS airport_code, count(*) AS layovers, min(wait) AS min_minutes,
       median(wait) AS median_minutes, max(wait) AS max_minutes,
       count(*) FILTER (arrival_time[:10] <> next_time[:10]) AS overnight
FROM (
    SELECT *, ({epoch_millis("next_time")} - {epoch_millis("arrival_time")}) / 60000 AS wait
    FROM {_CONSECUTIVE_LEGS}
)
WHERE arrival_airport = next_airport AND arrival_airport <> '' AND wait >= 0 GROUP BY ALL
"""
