"""Decoding of assembled messages into typed records, or dead letters.

A message is checked in this order, the first failure naming its dead
letter: ``BAD_SENTENCE`` (structure, talker, field count, fill or checksum
digits), ``BAD_CHECKSUM``, ``FRAGMENT_MISMATCH`` (fragment numbers are not
exactly 1..total), ``BAD_PAYLOAD`` (empty, or a character outside the
armoured alphabet), ``UNKNOWN_TYPE`` (outside 1-27) and ``SHORT_PAYLOAD``
(fewer bits than the type's layout needs).

Field layouts follow ITU-R M.1371: ``offset:width`` in payload bits, most
significant bit first; ``s`` marks two's complement and ``t`` six-bit text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.fence import fence
from tidewire.functions.payload import (
    LEGAL_PAYLOAD,
    bit_length,
    hex_bytes,
    payload_hex,
    sixbit_text,
    with_payload_words,
    word_bit,
    word_sint,
    word_text,
    word_uint,
)
from tidewire.functions.text import clean_name, strip_trailing_at

# Minimum payload bits per message type: the end of the last field decoded.
MIN_BITS = {1: 149, 2: 149, 3: 149, 4: 134, 5: 423, 6: 88, 8: 56, 9: 128, 12: 72, 14: 40, 17: 75, 18: 148,
            19: 271, 21: 260, 27: 95}
# Type 24 needs 160 bits for part A (part number 0) and 162 for part B.
MIN_BITS_24A, MIN_BITS_24B = 160, 162
MIN_BITS_OTHER = 38
HEADER_ONLY_TYPES = [7, 10, 11, 13, 15, 16, 20, 22, 23, 25, 26]

MESSAGE_COORDS = ["source_topic", "partition", "offset", "arrival_ts"]


def _hx() -> Column:
    return F.col("_hex")


def _bits() -> Column:
    return F.col("bit_length")


def _min_bits(msg_type: Column) -> Column:
    expr = F.when(msg_type == 24, F.when(word_uint(38, 2) == 0, MIN_BITS_24A).otherwise(MIN_BITS_24B))
    for t, n in MIN_BITS.items():
        expr = expr.when(msg_type == t, n)
    return expr.otherwise(MIN_BITS_OTHER)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``error`` (null when valid), header fields and ``_hex``."""
    payload = F.col("payload")
    out = messages.withColumn("_hex", payload_hex(payload)).withColumn(
        "bit_length", bit_length(payload, F.col("fill")).cast("int")
    )
    msg_type = word_uint(0, 6).cast("int")
    error = (
        F.when(F.col("bad_sentence"), "BAD_SENTENCE")
        .when(F.col("bad_checksum"), "BAD_CHECKSUM")
        .when(F.col("bad_fragments"), "FRAGMENT_MISMATCH")
        .when(payload.isNull() | ~payload.rlike(LEGAL_PAYLOAD), "BAD_PAYLOAD")
        .when((msg_type < 1) | (msg_type > 27), "UNKNOWN_TYPE")
        .when(_bits() < _min_bits(msg_type), "SHORT_PAYLOAD")
    )
    return fence(with_payload_words(out)).withColumns(
        {
            "error": error,
            "message_id": msg_type,
            "repeat_indicator": word_uint(6, 2).cast("int"),
            "mmsi": word_uint(8, 30),
        }
    )


def valid_messages(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("error").isNull())




def dead_letters(classified: DataFrame) -> DataFrame:
    """One row per failed message: time (ms), topic, reason and its lines."""
    return classified.filter(F.col("error").isNotNull()).select(
        "source_topic",
        "partition",
        "offset",
        F.unix_millis("arrival_ts").alias("ts"),
        F.col("source_topic").alias("topic"),
        "error",
        "lines",
    )


def decode_headers(classified: DataFrame) -> DataFrame:
    return valid_messages(classified).select(
        *MESSAGE_COORDS,
        "message_id",
        "repeat_indicator",
        "mmsi",
        "bit_length",
        "received_timestamp",
        "source_station",
    )


def _deg(raw: Column, divisor: float) -> Column:
    return raw / F.lit(float(divisor))


def _tenths(raw: Column) -> Column:
    return raw / F.lit(10.0)


def class_a_fields() -> dict[str, Column]:
    return {
        "nav_status": word_uint(38, 4).cast("int"),
        "rate_of_turn_raw": word_sint(42, 8).cast("int"),
        "sog": _tenths(word_uint(50, 10)),
        "position_accuracy": word_uint(60, 1).cast("int"),
        "longitude": _deg(word_sint(61, 28), 600000),
        "latitude": _deg(word_sint(89, 27), 600000),
        "cog": _tenths(word_uint(116, 12)),
        "true_heading": word_uint(128, 9).cast("int"),
        "utc_second": word_uint(137, 6).cast("int"),
        "maneuver_indicator": word_uint(143, 2).cast("int"),
        "raim_flag": word_bit(148),
    }


def base_station_fields() -> dict[str, Column]:
    return {"longitude": _deg(word_sint(79, 28), 600000), "latitude": _deg(word_sint(107, 27), 600000)}


def static_voyage_fields() -> dict[str, Column]:
    return {
        "imo_number": word_uint(40, 30),
        "call_sign": clean_name(word_text(70, 7)),
        "vessel_name": clean_name(word_text(112, 20)),
        "ship_type": word_uint(232, 8).cast("int"),
        "dimension_to_bow": word_uint(240, 9).cast("int"),
        "dimension_to_stern": word_uint(249, 9).cast("int"),
        "dimension_to_port": word_uint(258, 6).cast("int"),
        "dimension_to_starboard": word_uint(264, 6).cast("int"),
        "position_fix_type": word_uint(270, 4).cast("int"),
        "eta_month": word_uint(274, 4).cast("int"),
        "eta_day": word_uint(278, 5).cast("int"),
        "eta_hour": word_uint(283, 5).cast("int"),
        "eta_minute": word_uint(288, 6).cast("int"),
        "draught": _tenths(word_uint(294, 8)),
        "destination": clean_name(word_text(302, 20)),
        "dte_flag": word_uint(422, 1) == 0,
    }


def binary_fields() -> dict[str, Column]:
    t6 = F.col("message_id") == 6
    start6, start8 = 88, 56
    return {
        "asm_dac": F.when(t6, word_uint(72, 10)).otherwise(word_uint(40, 10)).cast("int"),
        "asm_fid": F.when(t6, word_uint(82, 6)).otherwise(word_uint(50, 6)).cast("int"),
        "binary_data": F.when(t6, hex_bytes(_hx(), start6, _bits())).otherwise(hex_bytes(_hx(), start8, _bits())),
    }


def sar_fields() -> dict[str, Column]:
    lon = _deg(word_sint(61, 28), 600000)
    lat = _deg(word_sint(89, 27), 600000)
    valid = lat.between(-90, 90) & lon.between(-180, 180)
    return {
        "sog": word_uint(50, 10).cast("double"),
        "cog": _tenths(word_uint(116, 12)),
        "longitude": F.when(valid, lon),
        "latitude": F.when(valid, lat),
    }


def safety_text_fields() -> dict[str, Column]:
    start = F.when(F.col("message_id") == 12, 72).otherwise(40)
    chars = F.floor((_bits() - start) / 6).cast("int")
    return {"safety_text": strip_trailing_at(sixbit_text(_hx(), start, chars))}


def dgnss_fields(divisor: float = 600000) -> dict[str, Column]:
    return {"longitude": _deg(word_sint(40, 18), divisor), "latitude": _deg(word_sint(58, 17), divisor)}


def class_b_fields() -> dict[str, Column]:
    return {
        "sog": _tenths(word_uint(46, 10)),
        "position_accuracy": word_uint(56, 1).cast("int"),
        "longitude": _deg(word_sint(57, 28), 600000),
        "latitude": _deg(word_sint(85, 27), 600000),
        "cog": _tenths(word_uint(112, 12)),
        "true_heading": word_uint(124, 9).cast("int"),
        "utc_second": word_uint(133, 6).cast("int"),
        "cs_unit": word_bit(141),
        "display_flag": word_bit(142),
        "dsc_flag": word_bit(143),
        "band_flag": word_bit(144),
        "message22_flag": word_bit(145),
        "assigned_mode": word_bit(146),
        "raim_flag": word_bit(147),
    }


def class_b_extended_fields() -> dict[str, Column]:
    return {
        "sog": _tenths(word_uint(46, 10)),
        "position_accuracy": word_uint(56, 1).cast("int"),
        "longitude": _deg(word_sint(57, 28), 600000),
        "latitude": _deg(word_sint(85, 27), 600000),
        "cog": _tenths(word_uint(112, 12)),
        "true_heading": word_uint(124, 9).cast("int"),
        "vessel_name": clean_name(word_text(143, 20)),
        "ship_type": word_uint(263, 8).cast("int"),
    }


def nav_aid_fields() -> dict[str, Column]:
    return {
        "type_of_aids_to_nav": word_uint(38, 5).cast("int"),
        "vessel_name": clean_name(word_text(43, 20)),
        "position_accuracy": word_uint(163, 1).cast("int"),
        "longitude": _deg(word_sint(164, 28), 600000),
        "latitude": _deg(word_sint(192, 27), 600000),
        "off_position": word_bit(259),
    }


def class_b_static_fields() -> dict[str, Column]:
    part = word_uint(38, 2).cast("int")
    a = part == 0
    b = part != 0
    return {
        "part_number": part,
        "vessel_name": F.when(a, clean_name(word_text(40, 20))),
        "ship_type": F.when(b, word_uint(40, 8).cast("int")),
        "vendor_id": F.when(b, word_text(48, 7)),
        "call_sign": F.when(b, clean_name(word_text(90, 7))),
        "dimension_to_bow": F.when(b, word_uint(132, 9).cast("int")),
        "dimension_to_stern": F.when(b, word_uint(141, 9).cast("int")),
        "dimension_to_port": F.when(b, word_uint(150, 6).cast("int")),
        "dimension_to_starboard": F.when(b, word_uint(156, 6).cast("int")),
    }


def long_range_fields() -> dict[str, Column]:
    return {
        "position_accuracy": word_uint(38, 1).cast("int"),
        "raim_flag": word_bit(39),
        "nav_status": word_uint(40, 4).cast("int"),
        "longitude": _deg(word_sint(44, 18), 600),
        "latitude": _deg(word_sint(62, 17), 600),
        "sog": word_uint(79, 6).cast("double"),
        "cog": word_uint(85, 9).cast("double"),
        "gnss_position_status": word_bit(94),
    }


# Message types of each layout, and the layout's field builder.
LAYOUTS = [
    ([1, 2, 3], class_a_fields),
    ([4], base_station_fields),
    ([5], static_voyage_fields),
    ([6, 8], binary_fields),
    ([9], sar_fields),
    ([12, 14], safety_text_fields),
    ([17], dgnss_fields),
    ([18], class_b_fields),
    ([19], class_b_extended_fields),
    ([21], nav_aid_fields),
    ([24], class_b_static_fields),
    ([27], long_range_fields),
]


def decode_layout(valid: DataFrame, types: list[int], fields: dict[str, Column], keep: list[str]) -> DataFrame:
    """Rows of the given types with the layout's typed columns."""
    rows = valid.filter(F.col("message_id").isin(types))
    return rows.select(*keep, *[c.alias(n) for n, c in fields.items()])


# Columns of a decoded record, in table order.
RECORD_COLUMNS = [
    ("source_topic", "string"), ("source_partition", "int"), ("source_offset", "long"), ("arrival_ts", "timestamp"),
    ("message_id", "int"), ("repeat_indicator", "int"), ("mmsi", "long"), ("latitude", "double"),
    ("longitude", "double"), ("sog", "double"), ("cog", "double"), ("true_heading", "int"), ("nav_status", "int"),
    ("rate_of_turn_raw", "int"), ("position_accuracy", "int"), ("utc_second", "int"), ("maneuver_indicator", "int"),
    ("raim_flag", "boolean"), ("communication_state", "int"), ("imo_number", "long"), ("call_sign", "string"),
    ("vessel_name", "string"), ("ship_type", "int"), ("dimension_to_bow", "int"), ("dimension_to_stern", "int"),
    ("dimension_to_port", "int"), ("dimension_to_starboard", "int"), ("position_fix_type", "int"),
    ("eta_month", "int"), ("eta_day", "int"), ("eta_hour", "int"), ("eta_minute", "int"), ("draught", "double"),
    ("destination", "string"), ("dte_flag", "boolean"), ("cs_unit", "boolean"), ("display_flag", "boolean"),
    ("dsc_flag", "boolean"), ("band_flag", "boolean"), ("message22_flag", "boolean"), ("assigned_mode", "boolean"),
    ("part_number", "int"), ("vendor_id", "string"), ("unit_model_code", "int"), ("serial_number", "int"),
    ("gnss_position_status", "boolean"), ("received_timestamp", "long"), ("source_station", "string"),
    ("asm_dac", "int"), ("asm_fid", "int"), ("binary_data", "string"), ("safety_text", "string"),
    ("type_of_aids_to_nav", "int"), ("off_position", "boolean"),
]


def to_records(valid: DataFrame, dgnss_divisor: float = 600000) -> DataFrame:
    """Valid messages as decoded records: every layout's fields merged into
    one wide row, null outside the message type's layout."""
    per_column: dict[str, list[tuple[list[int], Column]]] = {}
    for types, builder in LAYOUTS:
        fields = builder(dgnss_divisor) if builder is dgnss_fields else builder()
        for name, expr in fields.items():
            per_column.setdefault(name, []).append((types, expr))
    base = {
        "source_topic": F.col("source_topic"),
        "source_partition": F.col("partition"),
        "source_offset": F.col("offset"),
        "arrival_ts": F.col("arrival_ts"),
        "message_id": F.col("message_id"),
        "repeat_indicator": F.col("repeat_indicator"),
        "mmsi": F.col("mmsi"),
        "received_timestamp": F.col("received_timestamp"),
        "source_station": F.col("source_station"),
    }
    cols = []
    mid = F.col("message_id")
    for name, typ in RECORD_COLUMNS:
        if name in base:
            expr = base[name]
        elif name in per_column:
            choices = per_column[name]
            expr = F.when(mid.isin(choices[0][0]), choices[0][1])
            for types, e in choices[1:]:
                expr = expr.when(mid.isin(types), e)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(typ).alias(name))
    return valid.select(*cols)
