"""Record shapes of the current (V3) and legacy (V2) feeds, and the station tables.

Each shape is declared once with ``railfeed.functions.shapes``; the Spark
types, strict fit predicates and typed values are generated from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

from railfeed.functions.shapes import BOOLEAN, DOUBLE, INT, STRING, Arr, Fld, Struct

# ---------------------------------------------------------------------------
# Current feed (V3)

COORDINATE = Struct("Coordinate", (Fld("lat", DOUBLE), Fld("lng", DOUBLE)))

STATION_REFERENCE = Struct(
    "StationReference",
    (
        Fld("uicCode", STRING),
        Fld("stationCode", STRING, required=False),
        Fld("name", STRING),
        Fld("coordinate", COORDINATE, required=False),
        Fld("countryCode", STRING),
    ),
)

SECTION = Struct("Section", (Fld("stations", Arr(STATION_REFERENCE)), Fld("direction", STRING)))

CONSEQUENCE = Struct(
    "Consequence",
    (
        Fld("section", SECTION),
        Fld("description", STRING, required=False),
        Fld("level", STRING),
    ),
)

PUBLICATION_SECTION = Struct(
    "PublicationSections",
    (
        Fld("section", SECTION),
        Fld("consequence", CONSEQUENCE, required=False),
        Fld("sectionType", STRING),
    ),
)

IMPACT = Struct("Impact", (Fld("value", INT),))

SUMMARY_ADDITIONAL_TRAVEL_TIME = Struct(
    "SummaryAdditionalTravelTime",
    (
        Fld("label", STRING),
        Fld("shortLabel", STRING, required=False),
        Fld("minimumDurationInMinutes", INT, required=False),
        Fld("maximumDurationInMinutes", INT, required=False),
    ),
)

LABEL = Struct("Label", (Fld("label", STRING),))

ALTERNATIVE_TRANSPORT_SUMMARY = Struct(
    "AlternativeTransportSummary",
    (Fld("label", STRING), Fld("shortLabel", STRING, required=False)),
)

TIMESPAN = Struct(
    "Timespans",
    (
        Fld("start", STRING),
        Fld("end", STRING, required=False),
        Fld("period", STRING, required=False),
        Fld("situation", LABEL),
        Fld("cause", LABEL, required=False),
        Fld("additionalTravelTime", SUMMARY_ADDITIONAL_TRAVEL_TIME, required=False),
        Fld("advices", Arr(STRING)),
        Fld("alternativeTransport", ALTERNATIVE_TRANSPORT_SUMMARY, required=False),
    ),
)

LOCATION = Struct("Location", (Fld("station", STATION_REFERENCE), Fld("description", STRING)))

ALTERNATIVE_TRANSPORT = Struct(
    "AlternativeTransport",
    (
        Fld("location", Arr(LOCATION)),
        Fld("label", STRING),
        Fld("shortLabel", STRING, required=False),
    ),
)

ALTERNATIVE_TRANSPORT_TIMESPAN = Struct(
    "AlternativeTransportTimespans",
    (
        Fld("start", STRING),
        Fld("end", STRING, required=False),
        Fld("alternativeTransport", ALTERNATIVE_TRANSPORT),
    ),
)

DISRUPTION_V3 = Struct(
    "DisruptionV3",
    (
        Fld("id", STRING),
        Fld("title", STRING),
        Fld("topic", STRING, required=False),
        Fld("type", STRING),
        Fld("isActive", BOOLEAN),
        Fld("registrationTime", STRING, required=False),
        Fld("releaseTime", STRING, required=False),
        Fld("local", BOOLEAN),
        Fld("start", STRING),
        Fld("end", STRING, required=False),
        Fld("period", STRING, required=False),
        Fld("impact", IMPACT, required=False),
        Fld("summaryAdditionalTravelTime", SUMMARY_ADDITIONAL_TRAVEL_TIME, required=False),
        Fld("publicationSections", Arr(PUBLICATION_SECTION)),
        Fld("timespans", Arr(TIMESPAN)),
        Fld("alternativeTransportTimespans", Arr(ALTERNATIVE_TRANSPORT_TIMESPAN)),
    ),
)

# What a disruption needs for its station rows; other members may hold anything.
STATION_SOURCE = Struct(
    "StationSource",
    (
        Fld("id", STRING),
        Fld("start", STRING),
        Fld("end", STRING, required=False),
        Fld("publicationSections", Arr(Struct("SectionSource", (
            Fld("section", Struct("StationList", (
                Fld("direction", STRING),
                Fld("stations", Arr(Struct("StationCodes", (
                    Fld("uicCode", STRING), Fld("countryCode", STRING), Fld("stationCode", STRING, required=False))))),
            ))),
        )))),
    ),
)

ITEM = Struct(
    "Items",
    (
        Fld("label", STRING),
        Fld("type", STRING),
        Fld("accessibilityLabel", STRING),
        Fld("url", STRING),
    ),
)

BUTTONS = Struct("Buttons", (Fld("position", Arr(STRING)), Fld("items", Arr(ITEM))))

CALAMITY = Struct(
    "Calamity",
    (
        Fld("id", STRING),
        Fld("title", STRING),
        Fld("topic", STRING, required=False),
        Fld("description", STRING, required=False),
        Fld("priority", STRING),
        Fld("lastUpdated", STRING, required=False),
        Fld("buttons", BUTTONS),
        Fld("url", STRING),
        Fld("type", STRING),
        Fld("isActive", BOOLEAN),
    ),
)

# Tags of the two record kinds on internal topics; a record fitting both
# shapes is a disruption.
KIND_DISRUPTION = "DisruptionV3"
KIND_CALAMITY = "Calamity"

# ---------------------------------------------------------------------------
# Legacy feed (V2): Dutch JSON keys, English field names.

FROM = Struct("From", (Fld("code", STRING), Fld("empty", BOOLEAN)))

LANE_RESTRICTION = Struct(
    "LaneRestriction",
    (
        Fld("from", FROM, key="van"),
        Fld("to", FROM, key="tot"),
        Fld("via", Arr(FROM)),
        Fld("direction", STRING, key="richting"),
    ),
)

DISRUPTION_TRAVEL_ADVICE = Struct(
    "DisruptionTravelAdvice",
    (Fld("title", STRING, key="titel"), Fld("advice", Arr(STRING), key="advies")),
)

TRAVEL_ADVICE = Struct(
    "TravelAdvice",
    (
        Fld("title", STRING, key="titel"),
        Fld("disruptionTravelAdvice", Arr(DISRUPTION_TRAVEL_ADVICE), key="reisadvies"),
    ),
)

VALIDITY = Struct(
    "ValidityList",
    (
        Fld("startDate", STRING, key="startDatum"),
        Fld("endDate", STRING, key="eindDatum"),
        Fld("startTime", STRING, required=False, key="startTijd"),
        Fld("endTime", STRING, required=False, key="eindTijd"),
    ),
)

TRACK_SECTION = Struct("TrackSections", (Fld("stations", Arr(STRING)),))

PRICE_ROUTE = Struct(
    "PriceRoute",
    (
        Fld("idSaleCombination", DOUBLE, key="idVerkoopcombinatie"),
        Fld("amount", DOUBLE, key="bedrag"),
        Fld("boardingRate", DOUBLE, key="opstaptarief"),
    ),
)

TRAJECTORY = Struct(
    "Trajectories",
    (
        Fld("stations", Arr(STRING)),
        Fld("beginTime", STRING, key="begintijd"),
        Fld("endTime", STRING, key="eindtijd"),
        Fld("direction", STRING, required=False, key="richting"),
        Fld("carriers", DOUBLE, required=False, key="vervoerders"),
        Fld("TransportName", STRING, required=False, key="naamVervoer"),
        Fld("cdFarePointFrom", DOUBLE, required=False, key="cdTariefpuntVan"),
        Fld("cdTariffPointTo", DOUBLE, required=False, key="cdTariefpuntNaar"),
        Fld("Distance1stClass", DOUBLE, required=False, key="afstand1eKlasse"),
        Fld("Distance2ndClass", DOUBLE, required=False, key="afstand2eKlasse"),
        Fld("indFull2ndClass", BOOLEAN, required=False, key="indVolledig2eKlasse"),
        Fld("priceRoute", Arr(PRICE_ROUTE), required=False, key="prijsTraject"),
    ),
)

# The type code is a string on the wire; it is mapped to an English name
# after validation (see railfeed.operators.legacy).
DISRUPTION_V2 = Struct(
    "Disruption",
    (
        Fld("id", STRING),
        Fld("laneRestriction", Arr(LANE_RESTRICTION), required=False, key="baanvakBeperking"),
        Fld("reason", STRING, required=False, key="reden"),
        Fld("extraTravelTime", STRING, required=False, key="extraReistijd"),
        Fld("leafletUrl", STRING, required=False),
        Fld("travelAdvice", TRAVEL_ADVICE, required=False, key="reisadviezen"),
        Fld("validityList", Arr(VALIDITY), key="geldigheidsLijst"),
        Fld("expectation", STRING, required=False, key="verwachting"),
        Fld("consequence", STRING, required=False, key="gevolg"),
        Fld("consequenceType", STRING, required=False, key="gevolgType"),
        Fld("phase", STRING, required=False, key="fase"),
        Fld("impact", DOUBLE, required=False),
        Fld("society", DOUBLE, required=False, key="maatschappij"),
        Fld("alternativeTransportation", STRING, required=False, key="alternatiefVervoer"),
        Fld("rural", BOOLEAN, key="landelijk"),
        Fld("cause", STRING, key="oorzaak"),
        Fld("header", STRING),
        Fld("reportingTime", STRING, required=False, key="meldtijd"),
        Fld("period", STRING, required=False, key="periode"),
        Fld("type", STRING),
        Fld("trackSections", Arr(TRACK_SECTION), required=False, key="baanvakken"),
        Fld("trajectories", Arr(TRAJECTORY), key="trajecten"),
        Fld("version", STRING, required=False, key="versie"),
        Fld("serialNumber", STRING, required=False, key="volgnummer"),
        Fld("priority", DOUBLE, key="prioriteit"),
    ),
)

DISRUPTION_WRAPPER_V2 = Struct(
    "DisruptionWrapperV2",
    (
        Fld("id", STRING),
        Fld("type", STRING),
        Fld("title", STRING, key="titel"),
        Fld("topic", STRING, required=False),
        Fld("disruption", DISRUPTION_V2, key="verstoring"),
    ),
)

# Legacy disruption type codes and their English names, in declaration order.
V2_TYPE_CODES = {
    "MELDING_PRIO_1": "NOTIFICATION_PRIO_1",
    "MELDING_PRIO_2": "NOTIFICATION_PRIO_2",
    "MELDING_PRIO_3": "NOTIFICATION_PRIO_3",
    "STORING": "FAULT",
    "WERKZAAMHEID": "ACTIVITY",
    "EVENEMENT": "EVENT",
}
V2_TYPE_NAMES = tuple(V2_TYPE_CODES.values())

# ---------------------------------------------------------------------------
# Stored tables

STATION_COLUMNS = (
    "station_code",
    "start_time",
    "end_time",
    "disruption_id",
    "station_uic_code",
    "country_code",
    "direction",
)
STATION_KEY = ("station_uic_code", "disruption_id", "start_time", "direction")
STATION_REQUIRED = ("start_time", "disruption_id", "station_uic_code", "country_code", "direction")
STATION_LIMITED = ("station_code", "start_time", "end_time")  # at most 100 characters
STATION_TEXT_LIMIT = 100

STATION_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STATION_COLUMNS])

LEGACY_STATION_COLUMNS = ("station_code", "start_time", "end_time")
LEGACY_STATION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LEGACY_STATION_COLUMNS]
)
