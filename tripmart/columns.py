"""Column names shared by all layers, and the schemas that raw files are conformed to."""

from collections.abc import Mapping

Schema = Mapping[str, str]

VENDOR = "vendorid"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
AMOUNT = "total_amount"
DISTANCE = "trip_distance"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"

FLEET = "taxi_type"
FILE_NAME = "file_name"
FILE_MONTH = "file_month"
MONTH = "pickup_month"
DATE = "pickup_date"
HOUR = "pickup_hour"
REJECT_REASON = "reject_reason"
COPIES = "copies"
TOTAL_TRIPS = "total_trips"
# Lineage bitmask: bit m is set if the fleet's file for month m contains the trip.
HOLDING_FILES = "holding_files"

TIME_SCHEMA = {PICKUP: "timestamp_ntz", DROPOFF: "timestamp_ntz"}
# Trips have no unique ID, so these five columns form the natural key within a fleet.
TRIP_SCHEMA = {VENDOR: "int", **TIME_SCHEMA, PASSENGERS: "int", AMOUNT: "double"}
DISTANCE_SCHEMA = {DISTANCE: "double"}
PICKUP_ZONE_SCHEMA = {PICKUP_ZONE: "bigint"}
ROUTE_SCHEMA = {**PICKUP_ZONE_SCHEMA, DROPOFF_ZONE: "bigint"}
# The charges that make up a metered trip's total.
METERED_CHARGES = {
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "ehail_fee": "double",
}
