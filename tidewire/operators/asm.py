"""Binary application messages (types 6 and 8) with a known application id.

``asm_dispatch`` labels each binary record with the decoder that applies;
unknown identifiers and data too short for the decoder pass through with no
label (never a dead letter).  Readings are bit fields counted from the first
data bit of ``binary_data`` (hex, two digits per byte, either case).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import sint, uint

METEO_MIN_BYTES = 37
ROUTE_MIN_BYTES = 2

# Meteorological and hydrographic readings (DAC 1, FID 11), in output order:
# name, bit offset, width, not-available sentinel, scale, signed, result type.
WEATHER_READINGS = [
    ("wind_speed", 65, 7, 127, None, False, "int"),
    ("wind_gust", 72, 7, 127, None, False, "int"),
    ("wind_direction", 79, 9, 360, None, False, "int"),
    ("wind_gust_direction", 88, 9, 360, None, False, "int"),
    ("air_temp", 97, 11, -1024, "tenths", True, "double"),
    ("humidity", 108, 7, 101, None, False, "int"),
    ("dew_point", 115, 10, -1024, "tenths", False, "double"),
    ("air_pressure", 125, 9, 511, "plus799", False, "int"),
    ("air_pressure_tendency", 134, 2, 3, None, False, "int"),
    ("wave_height", 216, 8, 255, None, False, "int"),
    ("wave_period", 224, 6, 63, None, False, "int"),
    ("wave_direction", 230, 9, 360, None, False, "int"),
    ("swell_height", 239, 8, 255, None, False, "int"),
    ("swell_period", 247, 6, 63, None, False, "int"),
    ("swell_direction", 253, 9, 360, None, False, "int"),
    ("sea_state", 262, 4, 13, None, False, "int"),
    ("water_temp", 266, 10, 601, "tenths", False, "double"),
    ("precipitation", 276, 3, 7, None, False, "int"),
    ("salinity", 279, 9, 511, "tenths", False, "double"),
    ("ice", 288, 2, 3, None, False, "int"),
]

ASM_COORDS = ["source_topic", "source_partition", "source_offset"]


def _data_hex() -> Column:
    return F.concat(F.upper(F.col("binary_data")), F.lit("000"))


def asm_type() -> Column:
    dac, fid = F.col("asm_dac"), F.col("asm_fid")
    nbytes = F.floor(F.length("binary_data") / 2)
    return (
        F.when((dac == 1) & (fid == 11) & (nbytes >= METEO_MIN_BYTES), "meteo")
        .when((dac == 1) & (fid == 28) & (nbytes >= ROUTE_MIN_BYTES), "route_suggestion")
    )


def asm_dispatch(records: DataFrame) -> DataFrame:
    binary = records.filter(F.col("message_id").isin(6, 8))
    return binary.withColumn("asm_type", asm_type())


def weather_readings() -> dict[str, Column]:
    hx = _data_hex()
    out: dict[str, Column] = {}
    for name, offset, width, sentinel, scale, signed, typ in WEATHER_READINGS:
        raw = sint(hx, offset, width) if signed else uint(hx, offset, width)
        if scale == "tenths":
            value = raw / F.lit(10.0)
        elif scale == "plus799":
            value = raw + 799
        else:
            value = raw
        out[name] = F.when(raw != sentinel, value).cast(typ)
    return out


def asm_weather(records: DataFrame) -> DataFrame:
    meteo = asm_dispatch(records).filter(F.col("asm_type") == "meteo")
    return meteo.select(*ASM_COORDS, "mmsi", *[c.alias(n) for n, c in weather_readings().items()])


def asm_route(records: DataFrame) -> DataFrame:
    route = asm_dispatch(records).filter(F.col("asm_type") == "route_suggestion")
    return route.select(*ASM_COORDS, "mmsi", "asm_type", uint(_data_hex(), 0, 10).cast("int").alias("route_type"))


def asm_json() -> Column:
    """JSON text of the decoded application data (nulls kept), or null."""
    weather = F.struct(F.lit("meteo").alias("asm_type"), *[c.alias(n) for n, c in weather_readings().items()])
    route = F.struct(F.lit("route_suggestion").alias("asm_type"), uint(_data_hex(), 0, 10).cast("int").alias("route_type"))
    kind = asm_type()
    return (
        F.when(kind == "meteo", F.to_json(weather, {"ignoreNullFields": "false"}))
        .when(kind == "route_suggestion", F.to_json(route, {"ignoreNullFields": "false"}))
    )
