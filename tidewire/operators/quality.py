"""Validation: code tables, per-field checks and record grades.

Validation annotates and never drops.  A null value passes every check
except the MMSI check.  Each check yields an ordered array of violation
codes; ``grade_records`` concatenates them in a fixed order (repeats kept)
and grades the record ``ERROR``, ``WARN`` or ``GOOD``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



# Codes that make a record unusable; any other code is a warning.
ERROR_CODES = ["MSG_ID_CONST", "MMSI_FORMAT", "MMSI_RANGE", "LAT_RANGE", "LON_RANGE"]
# Record columns checked against code tables, with the enum each must belong to.
ENUM_COLUMNS = {"nav_status": "nav_status", "maneuver_indicator": "maneuver_indicator", "ship_type": "ship_type"}


def code_tables(rules: DataFrame) -> DataFrame:
    """One row per (enum_name, code): single codes and expanded ``lo-hi`` ranges.

    Other specs (such as ``default``) give nothing; overlapping specs keep
    the smallest label.
    """
    spec = F.regexp_replace("code_spec", r"^\s+|\s+$", "")
    single = spec.rlike(r"^[+-]?[0-9]+$")
    ranged = spec.rlike(r"^[0-9]+-[0-9]+$")
    lo = F.when(single, spec).otherwise(F.regexp_extract(spec, r"^([0-9]+)-", 1)).try_cast("int")
    hi = F.when(single, spec).otherwise(F.regexp_extract(spec, r"-([0-9]+)$", 1)).try_cast("int")
    rows = rules.filter((single | ranged) & lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    rows = rows.select("enum_name", "label", F.explode(F.sequence(lo, hi)).alias("code"))
    return rows.groupBy("enum_name", "code").agg(F.min("label").alias("label"))


def with_enum_flags(records: DataFrame, codes: DataFrame, checks: list[str]) -> DataFrame:
    """Add ``_known_<column>``: true when the column's value is in its enum.

    Only columns that one of ``checks`` looks up are joined.
    """
    for column in sorted({column for name in checks for column in LOOKED_UP.get(name, ())}):
        enum = ENUM_COLUMNS[column]
        known = codes.filter(F.col("enum_name") == enum).select(F.col("code").alias(f"_code_{column}"))
        records = records.join(known, records[column] == known[f"_code_{column}"], "left")
        records = records.withColumn(f"_known_{column}", F.col(f"_code_{column}").isNotNull()).drop(
            f"_code_{column}"
        )
    return records


def _codes(*pairs: tuple[Column, str]) -> Column:
    """Array of the codes whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def _bad(value: Column, ok: Column) -> Column:
    """A non-null value failing ``ok``; nulls pass."""
    return value.isNotNull() & ~ok


def _sog_bad() -> Column:
    sog = F.col("sog")
    return _bad(sog, sog.between(0.0, 102.2) | (sog == 102.3))


def _enum_bad(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(f"_known_{column}")


def _empty() -> Column:
    return F.array().cast("array<string>")


def _for_types(types: list[int], codes: Column) -> Column:
    return F.when(F.col("message_id").isin(types), codes).otherwise(_empty())


def check_mmsi() -> Column:
    mmsi = F.col("mmsi")
    nine_digits = mmsi.cast("string").rlike(r"^[0-9]{9}$")
    fmt = mmsi.isNull() | ~nine_digits
    return _codes((fmt, "MMSI_FORMAT"), (~fmt & ~mmsi.between(100000000, 999999999), "MMSI_RANGE"))


def check_position() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return _codes((_bad(lat, lat.between(-90.0, 90.0)), "LAT_RANGE"), (_bad(lon, lon.between(-180.0, 180.0)), "LON_RANGE"))


def check_motion() -> Column:
    cog, hdg = F.col("cog"), F.col("true_heading")
    return _codes(
        (_sog_bad(), "SOG_RANGE"),
        (_bad(cog, cog.between(0.0, 359.9) | (cog == 360.0)), "COG_RANGE"),
        (_bad(hdg, hdg.between(0, 359) | (hdg == 511)), "HDG_RANGE"),
    )


def check_class_a() -> Column:
    rot, sec = F.col("rate_of_turn_raw"), F.col("utc_second")
    codes = _codes(
        (_bad(rot, rot.between(-128, 127)), "ROT_RAW_RANGE"),
        (_enum_bad("nav_status"), "NAV_STATUS_ENUM"),
        (_enum_bad("maneuver_indicator"), "MANEUVER_ENUM"),
        (_bad(sec, sec.between(0, 63)), "TIMESTAMP_RANGE"),
    )
    return _for_types([1, 2, 3], codes)


def imo_valid(imo: Column) -> Column:
    """IMO check digit rule over the number zero-padded to seven digits."""
    digit = {i: (imo / F.lit(10 ** (7 - i))).cast("long") % 10 for i in range(1, 8)}
    weighted = sum(((8 - i) * digit[i] for i in range(1, 7)), F.lit(0))
    return (imo <= 9999999) & ((weighted % 10) == digit[7])


def check_imo() -> Column:
    imo = F.col("imo_number")
    applies = (F.col("message_id") == 5) & imo.isNotNull() & (imo > 0)
    return F.when(applies & ~imo_valid(imo), F.array(F.lit("IMO_CHECKSUM"))).otherwise(_empty())


def check_voyage() -> Column:
    draught = F.col("draught")
    codes = _codes((_bad(draught, draught.between(0.0, 25.5)), "DRAUGHT_RANGE"), (_enum_bad("ship_type"), "SHIP_TYPE_ENUM"))
    return _for_types([5], codes)


def check_class_b() -> Column:
    sec = F.col("utc_second")
    codes = _codes((_sog_bad(), "SOG_RANGE"), (_bad(sec, sec.between(0, 63)), "TIMESTAMP_RANGE"))
    return _for_types([18], codes)


def check_ship_type() -> Column:
    applies = (F.col("message_id") == 19) | ((F.col("message_id") == 24) & (F.col("part_number") == 1))
    return F.when(applies & _enum_bad("ship_type"), F.array(F.lit("SHIP_TYPE_ENUM"))).otherwise(_empty())


def check_long_range() -> Column:
    return _for_types([27], _codes((_enum_bad("nav_status"), "NAV_STATUS_ENUM")))


# Checks in the order their codes are listed in a record's violations.
CHECKS = {
    "check_mmsi": check_mmsi,
    "check_position": check_position,
    "check_motion": check_motion,
    "check_class_a": check_class_a,
    "check_imo": check_imo,
    "check_voyage": check_voyage,
    "check_class_b": check_class_b,
    "check_ship_type": check_ship_type,
    "check_long_range": check_long_range,
}


# The columns that each check looks up in a code table.
LOOKED_UP = {
    "check_class_a": ("nav_status", "maneuver_indicator"),
    "check_voyage": ("ship_type",),
    "check_ship_type": ("ship_type",),
    "check_long_range": ("nav_status",),
}


def grade(violations: Column) -> Column:
    errors = F.array(*[F.lit(c) for c in ERROR_CODES])
    return (
        F.when(F.arrays_overlap(violations, errors), "ERROR")
        .when(F.size(violations) > 0, "WARN")
        .otherwise("GOOD")
    )


def grade_records(records: DataFrame, codes: DataFrame, checks: list[str] | None = None) -> DataFrame:
    """Add ``violations`` and ``record_quality`` to every record.

    ``checks`` restricts grading to some checks (in their standard order).
    """
    names = [n for n in CHECKS if checks is None or n in checks]
    flagged = with_enum_flags(records, codes, names)
    violations = F.concat(*[CHECKS[n]() for n in names]) if names else _empty()
    out = flagged.withColumn("violations", violations).withColumn("record_quality", grade(F.col("violations")))
    return out.drop(*[c for c in out.columns if c.startswith("_known_")])


def run_check(records: DataFrame, codes: DataFrame, name: str) -> DataFrame:
    """Records with one check's ``codes`` array."""
    flagged = with_enum_flags(records, codes, [name])
    return flagged.withColumn("codes", CHECKS[name]()).drop(*[c for c in flagged.columns if c.startswith("_known_")])
