"""Every received line has one fate."""

import os
from collections import Counter

import pytest

from helpers import lines_df, nmea
from tidewire.operators.decode import dead_letters, decode_headers
from tidewire.plans.feed import build_feed, reconcile_feed
from tidewire.sources.tables import read_table


def test_fates_of_lines(spark):
    # Made-up sentences: one whole, one with a wrong checksum, a pair across an hour, a lone fragment.
    whole = nmea("AIVDM,1,1,,A,13u?etPv2;0n:dDPwUM1U1Cb069D,0")
    part = lambda num, seq: nmea(f"AIVDM,2,{num},{seq},A,55?MbV02;H;s<HtKR20EHE:0@T4@Dn2222222216L961O5Gf0NSQEp6ClRp8,0")
    rows = [("t", 0, 0, 0, whole), ("t", 0, 0, 0, whole), ("t", 0, 1, 1, whole[:-2] + "ZZ"), ("t", 0, 2, 2, None), ("t", 0, 3, 3, " \x00 "),
            ("t", 0, 4, 3599, part(1, 3)), ("t", 0, 5, 3601, part(2, 3)), ("t", 0, 6, 3700, part(1, 4)), ("u", 0, 0, 0, "")]
    found = {(r.source_topic, r.hour_start.hour): tuple(r[2:]) for r in reconcile_feed(lines_df(spark, rows)).collect()}
    assert found["u", 0] == (1, 1, 0, 0, 0)
    assert sum(found["t", 0][2:4]) == 3 and found["t", 0][:2] == (5, 2) and found["t", 0][3] >= 1
    assert found["t", 1][0] == 2 and found["t", 1][4] == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fates_equal_the_lists_of_messages(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    lines = read_table(spark, folder, "ais_lines")
    feed = build_feed(lines)
    rows = reconcile_feed(lines).collect()
    totals = Counter()
    for r in rows:
        totals.update({k: r[k] for k in ("received", "decoded", "rejected", "incomplete")})
    assert totals["received"] == lines.dropDuplicates(["source_topic", "partition", "offset"]).count()
    assert totals["incomplete"] == feed.leftovers.count()
    assert totals["rejected"] == sum(len(r.lines) for r in dead_letters(feed.classified).collect())
    valid = decode_headers(feed.classified).count()
    assert totals["decoded"] >= valid > 0
