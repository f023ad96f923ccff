from records import code_rules, records

from tidewire.operators import quality as Q


def _grade(spark, rows):
    graded = Q.grade_records(records(spark, rows), Q.code_tables(code_rules(spark)))
    return [(r.violations, r.record_quality) for r in graded.orderBy("source_offset").collect()]


def test_code_tables(spark):
    codes = Q.code_tables(code_rules(spark))
    ship = {r.code: r.label for r in codes.filter("enum_name = 'ship_type'").collect()}
    assert len(ship) == 100 and ship[30] == "any" and 100 not in ship


def test_boundaries(spark):
    rows = [
        {"mmsi": 100000000}, {"mmsi": 999999999}, {"mmsi": None}, {"mmsi": 99999999}, {"mmsi": 1000000000},
        {"mmsi": -12345678},
        {"latitude": 90.0, "longitude": -180.0}, {"latitude": 90.0001}, {"longitude": -180.0001},
        {"sog": 102.2}, {"sog": 102.3}, {"sog": 102.25}, {"sog": -0.1},
        {"cog": 359.9}, {"cog": 360.0}, {"cog": 359.95},
        {"true_heading": 511}, {"true_heading": 510},
        {"rate_of_turn_raw": 128, "utc_second": 64, "nav_status": 16, "maneuver_indicator": 3},
        {"message_id": 5, "imo_number": 1234567}, {"message_id": 5, "imo_number": 127},
        {"message_id": 5, "imo_number": 123}, {"message_id": 5, "imo_number": 12345678},
        {"message_id": 5, "draught": 25.6, "ship_type": 100},
        {"message_id": 18, "sog": 102.4, "utc_second": 64},
        {"message_id": 24, "part_number": 1, "ship_type": 100}, {"message_id": 24, "part_number": 2, "ship_type": 100},
        {"message_id": 27, "nav_status": 16},
        {"message_id": 4, "mmsi": 2110001},
    ]
    got = _grade(spark, rows)
    assert got[0] == ([], "GOOD") and got[1] == ([], "GOOD")
    for i in (2, 3, 4, 5):
        assert got[i] == (["MMSI_FORMAT"], "ERROR")
    assert got[6] == ([], "GOOD")
    assert got[7] == (["LAT_RANGE"], "ERROR") and got[8] == (["LON_RANGE"], "ERROR")
    assert got[9][0] == [] and got[10][0] == [] and got[11][0] == ["SOG_RANGE"] and got[12][0] == ["SOG_RANGE"]
    assert got[13][0] == [] and got[14][0] == [] and got[15] == (["COG_RANGE"], "WARN")
    assert got[16][0] == [] and got[17][0] == ["HDG_RANGE"]
    assert got[18][0] == ["ROT_RAW_RANGE", "NAV_STATUS_ENUM", "MANEUVER_ENUM", "TIMESTAMP_RANGE"]
    assert got[19][0] == [] and got[20][0] == [] and got[21][0] == ["IMO_CHECKSUM"] and got[22][0] == ["IMO_CHECKSUM"]
    assert got[23][0] == ["DRAUGHT_RANGE", "SHIP_TYPE_ENUM"]
    assert got[24][0] == ["SOG_RANGE", "SOG_RANGE", "TIMESTAMP_RANGE"]
    assert got[25][0] == ["SHIP_TYPE_ENUM"] and got[26][0] == []
    assert got[27][0] == ["NAV_STATUS_ENUM"]
    assert got[28] == (["MMSI_FORMAT"], "ERROR")


def test_null_fields_pass(spark):
    assert _grade(spark, [{"message_id": 5}, {"message_id": 18}, {"message_id": 27}]) == [([], "GOOD")] * 3
