from helpers import lines_df

from tidewire.operators.lines import drop_blank_lines, fragment_headers, normalize_lines, tag_blocks


def _norm(spark, raw_lines):
    df = lines_df(spark, [("t", 0, i, i, l) for i, l in enumerate(raw_lines)])
    return {r.offset: r.line for r in normalize_lines(df).collect()}


def test_blank_lines_are_dropped(spark):
    df = lines_df(spark, [("t", 0, 0, 0, None), ("t", 0, 1, 0, "   "), ("t", 0, 2, 0, "\x00\x00"),
                          ("t", 0, 3, 0, " \u2003\t"), ("t", 0, 4, 0, "\u00a0"), ("t", 0, 5, 0, "!AIVDM")])
    kept = sorted(r.offset for r in drop_blank_lines(df).collect())
    # U+00A0 is a no-break space and is not blank.
    assert kept == [4, 5]


def test_normalize_repairs_vendor_formatting(spark):
    # Vendor-formatted lines made up for the test.
    out = _norm(spark, ["\\\\c:1\\\\!AIVDM", "\\r:9\\c:1\\!AIVDM", "\\r:9\\!AIVDM", "\\c:1*A!AIVDM",
                        "\\c:1*4A!AIVDM", "  !AIVDM\x00 \r\n", "\\c:1*a!AIVDM"])
    assert out[0] == "\\c:1\\!AIVDM\r\n"
    assert out[1] == "\\c:1\\!AIVDM\r\n"
    assert out[2] == "\\r:9\\!AIVDM\r\n"
    assert out[3] == "\\c:1*A\\!AIVDM\r\n"
    assert out[4] == "\\c:1*4A!AIVDM\r\n"
    assert out[5] == "!AIVDM\r\n"
    assert out[6] == "\\c:1*a!AIVDM\r\n"


def test_fragment_headers(spark):
    rows = ["\\c:1,s:x*00\\ !AIVDM, 2 ,+1,7,A,abc,0*00", "!AIVDM,1,1,,B,abc,0*00", "!AIVDM,x,1,,A,p,0*00",
            "!AIVDM,1,1", "!AIVDM,1.0,1,,A,p,0*00", "!AIVDM,99999999999,1,,A,p,0*00"]
    df = normalize_lines(lines_df(spark, [("t", 0, i, 0, l) for i, l in enumerate(rows)]))
    got = {r.offset: (r.total, r.num, r.seq_id, r.channel) for r in fragment_headers(df).collect()}
    assert got[0] == (2, 1, "7", "A")
    assert got[1] == (1, 1, "", "B")
    for bad in (2, 3, 4, 5):
        assert got[bad] == (None, None, None, None)


def test_tag_blocks(spark):
    # Tag blocks made up for the test, including odd and overflowing times.
    rows = ["\\s: quay-1 ,c:1714521761*28\\!AIVDM", "!AIVDM,1", "\\s:st*5C\\!AIVDM", "\\c:-5,c:7\\!X",
            "\\c:99999999999999999999\\!X", "\\abc:12\\!X"]
    df = normalize_lines(lines_df(spark, [("t", 0, i, 100.7, l) for i, l in enumerate(rows)]))
    got = {r.offset: (r.received_timestamp, r.source_station) for r in tag_blocks(df).collect()}
    arrival = 1714521600 + 100
    assert got[0] == (1714521761, "quay-1")
    assert got[1] == (None, None)
    assert got[2] == (arrival, "st")
    assert got[3] == (-5, None)
    assert got[4] == (arrival, None)
    # 'abc:' has no word boundary before 'c:', so there is no receive time.
    assert got[5] == (arrival, None)
