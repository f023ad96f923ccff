from helpers import lines_df, nmea

from tidewire.operators import decode as D
from tidewire.operators.assemble import annotate_lines, assemble_messages
from tidewire.operators.lines import normalize_lines

# Sentences encoded from the published message layouts, with correct checksums.
GOLDEN = [
    "!AIVDM,1,1,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0*0B",
    "!AIVDM,1,1,,A,339>JhgP?w<tSF0l4Q@>M<QqP000,0*57",
    "!AIVDM,2,1,7,A,539>Jhh0Bm`M@E=C400pu9@R1=@5800000000016<PD894t:`EClk3h00000,0*25",
    "!AIVDM,2,2,7,A,00000000000,2*23",
    "!AIVDM,1,1,,A,839>Ji00Bh00000000003?t>e0fJ0t=K00000000000000tRlOwu`BFOGd0,2*13",
    "!AIVDM,1,1,,A,639>Ji@jCVd405hC@800,0*3E",
    "!AIVDM,1,1,,A,91b3iwP02F0eid0ON:@3Q0000000,0*34",
    "!AIVDM,1,1,,A,>39>JihdDE20<hD58,2*1F",
    "!AIVDM,1,1,,A,A020j>05o10M00,4*23",
    "!AIVDM,1,1,,A,B39>Jj@0=je5pHK=C63Q3wV5P000,0*19",
    "!AIVDM,1,1,,A,C39>JjP0AP5f=P8UD@1hQJ004Hb;0`:TL00000000000t0000000,0*36",
    "!AIVDM,1,1,,A,E>j9Ufo7bb2a@1:WdP000000000@BCp0?Li@0000000@00,4*01",
    "!AIVDM,1,1,,A,H39>Jk1<D60h58d000000000000,2*37",
    "!AIVDM,1,1,,A,H39>Jk5p13=5000D5CDj000p5220,0*5D",
    "!AIVDM,1,1,,A,K39>JkQNqd?A8Owv,0*7A",
    "!AIVDM,1,1,,A,:39>JkhjCVd4,0*4E",
]


def _classified(spark, raw):
    df = lines_df(spark, [("t", 0, i, i, l) for i, l in enumerate(raw)])
    messages, _ = assemble_messages(annotate_lines(normalize_lines(df)))
    return D.classify_messages(messages)


def _layout(classified, types, builder):
    valid = D.valid_messages(classified)
    return {r.offset: r.asDict() for r in D.decode_layout(valid, types, builder(), ["offset", "mmsi"]).collect()}


def test_golden_sentences_decode(spark):
    c = _classified(spark, GOLDEN).cache()
    assert c.filter("error is not null").count() == 0
    a = _layout(c, [1, 2, 3], D.class_a_fields)
    assert a[0]["mmsi"] == 211000001 and a[0]["rate_of_turn_raw"] == -8 and a[0]["sog"] == 12.3
    assert (a[0]["longitude"], a[0]["latitude"], a[0]["cog"], a[0]["true_heading"]) == (-70.5, 42.25, 87.5, 88)
    assert a[0]["raim_flag"] is True and a[0]["maneuver_indicator"] == 1
    assert (a[1]["longitude"], a[1]["latitude"], a[1]["sog"], a[1]["utc_second"]) == (181.0, 91.0, 102.3, 60)
    v = _layout(c, [5], D.static_voyage_fields)[3]
    assert (v["imo_number"], v["call_sign"], v["vessel_name"], v["destination"]) == (1234567, "TEST1", "NORTH STAR", "OSLO")
    assert (v["eta_month"], v["eta_day"], v["eta_hour"], v["eta_minute"], v["draught"], v["dte_flag"]) == (3, 24, 10, 40, 8.5, True)
    b = _layout(c, [6, 8], D.binary_fields)
    assert (b[4]["asm_dac"], b[4]["asm_fid"]) == (1, 11) and (b[5]["asm_dac"], b[5]["asm_fid"]) == (1, 28)
    s = _layout(c, [9], D.sar_fields)[6]
    assert (s["sog"], s["longitude"], s["latitude"], s["cog"]) == (150.0, 10.0, 55.0, 90.0)
    assert _layout(c, [12, 14], D.safety_text_fields)[7]["safety_text"] == "KEEP CLEAR"
    g = _layout(c, [17], D.dgnss_fields)[8]
    assert (g["mmsi"], g["longitude"], g["latitude"]) == (2110008, 0.01, 0.055)
    cb = _layout(c, [18], D.class_b_fields)[9]
    assert (cb["sog"], cb["longitude"], cb["latitude"], cb["true_heading"]) == (5.5, 151.25, -33.5, 511)
    assert (cb["cs_unit"], cb["display_flag"], cb["dsc_flag"], cb["band_flag"]) == (True, False, True, True)
    x = _layout(c, [19], D.class_b_extended_fields)[10]
    assert (x["vessel_name"], x["ship_type"]) == ("BLUE TERN", 120)
    n = _layout(c, [21], D.nav_aid_fields)[11]
    assert (n["type_of_aids_to_nav"], n["vessel_name"], n["off_position"]) == (14, "OUTER BUOY", True)
    st = _layout(c, [24], D.class_b_static_fields)
    assert st[12]["vessel_name"] == "SEA LARK" and st[12]["ship_type"] is None
    assert (st[13]["ship_type"], st[13]["vendor_id"], st[13]["call_sign"], st[13]["dimension_to_bow"]) == (120, "ACME@@@", "TEST2", 7)
    lr = _layout(c, [27], D.long_range_fields)[14]
    assert (lr["longitude"], lr["latitude"], lr["sog"], lr["cog"], lr["gnss_position_status"]) == (-30.0, -10.0, 63.0, 511.0, True)


def test_dead_letter_codes(spark):
    # Damaged sentences made up for the test, one per reason code.
    good = "AIVDM,1,1,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0"
    raw = [
        "garbage text",
        "$AIVDM,1,1,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0*0B",
        "!AIVDM,1,1,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0",
        "!AIVDM,1,1,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0*0C",
        nmea("AIVDM,1,2,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0"),
        nmea("AIVDM,1,1,,A,,0"),
        nmea("AIVDM,1,1,,A,13!x,0"),
        nmea("AIVDM,1,1,,A,o39>Jh@v1sruAe0H;?L3JjhtR000,0"),
        nmea("AIVDM,1,1,,A,139>Jh@v1sru,0"),
        nmea(good),
        nmea("BSVDO,1,1,,A,139>Jh@v1sruAe0H;?L3JjhtR000,0"),
    ]
    c = _classified(spark, raw)
    got = {r.offset: r.error for r in c.collect()}
    assert got == {0: "BAD_SENTENCE", 1: "BAD_SENTENCE", 2: "BAD_SENTENCE", 3: "BAD_CHECKSUM",
                   4: "FRAGMENT_MISMATCH", 5: "BAD_PAYLOAD", 6: "BAD_PAYLOAD", 7: "UNKNOWN_TYPE",
                   8: "SHORT_PAYLOAD", 9: None, 10: None}
    letters = {r.offset: r for r in D.dead_letters(c).collect()}
    assert set(letters) == {0, 1, 2, 3, 4, 5, 6, 7, 8}
    assert letters[3].lines == [raw[3] + "\r\n"] and letters[3].topic == "t"
    assert letters[3].ts == 1714521600000 + 3000
