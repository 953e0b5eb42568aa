"""Declared schemas of the landed (raw) resources and of the clean tables.

Declaring every raw schema avoids an inference pass over the input and keeps
types stable on days that carry no points.
"""

from pyspark.sql import types as T

FACETS = ("service", "offering", "feature", "procedure", "phenomenon", "category")

FACET = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])

STATION_FEATURE = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("timeseries", T.MapType(T.StringType(), T.MapType(T.StringType(), FACET))),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.FloatType())),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("type", T.StringType()),
])

SERIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("uom", T.StringType()),
    T.StructField("station", T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("label", T.StringType()),
        ])),
        T.StructField("geometry", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.StringType())),
            T.StructField("type", T.StringType()),
        ])),
        T.StructField("type", T.StringType()),
    ])),
])

CATEGORY = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])

POINT = T.StructType([T.StructField("timestamp", T.LongType()), T.StructField("value", T.DoubleType())])
POINTS = T.ArrayType(POINT)

READINGS_BATCH = T.StructType([
    T.StructField("timeseriesdata_id", T.StringType()),
    T.StructField("values", POINTS),
])

LANDED_READINGS = T.StructType([
    T.StructField("ds", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("timeseriesdata_id", T.StringType()),
    T.StructField("values", POINTS),
])

CLEAN_READINGS = T.StructType([
    T.StructField("timeseriesdata_id", T.IntegerType()),
    T.StructField("epoch_milliseconds", T.LongType()),
    T.StructField("value", T.FloatType()),
    T.StructField("epoch_seconds", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("ds", T.StringType()),
])

CLEAN_STATION_COLUMNS = (
    "station_id", "station_label", "station_native_city",
    "station_geopy_postal_code", "station_geopy_county", "station_geopy_city",
    "station_geopy_state", "station_geopy_region", "station_geopy_country",
    "station_native_city_lon", "station_native_city_lat",
    "station_coordinates_type", "station_type", "timeseries_id",
    "station_services_id", "station_services_label",
    "station_offering_id", "station_offering_label",
    "station_feature_id", "station_feature_label",
    "station_procedure_id", "station_procedure_label",
    "station_phenomenon_id", "station_phenomenon_label",
    "station_category_id", "station_category_label",
    "station_coordinates_lon", "station_coordinates_lat", "station_coordinates_z",
    "ds",
)

STATION_AVERAGE_COLUMNS = CLEAN_STATION_COLUMNS + ("average_value",)


def _clean_station_type(name: str) -> T.DataType:
    if name == "station_id":
        return T.LongType()
    if name in ("station_native_city_lon", "station_native_city_lat", "station_coordinates_lon",
                "station_coordinates_lat", "station_coordinates_z"):
        return T.FloatType()
    return T.StringType()


CLEAN_STATIONS = T.StructType([T.StructField(c, _clean_station_type(c)) for c in CLEAN_STATION_COLUMNS])

STATION_AVERAGE = T.StructType(CLEAN_STATIONS.fields + [T.StructField("average_value", T.DoubleType())])

CLEAN_CATEGORIES = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ds", T.StringType()),
])

CLEAN_SERIES = T.StructType([
    T.StructField("timeseries_id", T.IntegerType()),
    T.StructField("timeseries_label", T.StringType()),
    T.StructField("timeseries_uom", T.StringType()),
    T.StructField("timeseries_station_id", T.LongType()),
    T.StructField("timeseries_station_label", T.StringType()),
    T.StructField("timeseries_station_type", T.StringType()),
    T.StructField("timeseries_station_coordinates_x", T.FloatType()),
    T.StructField("timeseries_station_coordinates_y", T.FloatType()),
    T.StructField("timeseries_station_coordinates_z", T.FloatType()),
    T.StructField("timeseries_station_coordinates_type", T.StringType()),
    T.StructField("ds", T.StringType()),
])

CITY_POLLUTION = T.StructType([
    T.StructField("station_native_city", T.StringType()),
    T.StructField("station_category_id", T.StringType()),
    T.StructField("ds", T.StringType()),
    T.StructField("city_average_value", T.DoubleType()),
])

STATIONS_PER_CITY = T.StructType([
    T.StructField("station_geopy_county", T.StringType()),
    T.StructField("station_geopy_city", T.StringType()),
    T.StructField("station_geopy_state", T.StringType()),
    T.StructField("ds", T.StringType()),
    T.StructField("number_of_stations", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("ds", T.StringType()),
    T.StructField("timeseriesdata_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("epoch_milliseconds", T.LongType()),
    T.StructField("value", T.DoubleType()),
])
