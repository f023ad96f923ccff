"""Line stages: drop blanks, repair vendor formatting, read headers and tags.

All stages are narrow (no shuffle) column expressions over a raw-line
DataFrame ``source_topic, partition, offset, arrival_ts, line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.payload import nmea_checksum
from tidewire.functions.text import delete_nul, jtrim, strip_ws

LINE_KEY = ["source_topic", "partition", "offset"]
# Arrival order of raw lines: a total order over one feed.
ARRIVAL_ORDER = ["arrival_ts", "source_topic", "partition", "offset"]

# A well-formed sentence: '!', two talker characters, VDM or VDO, seven comma
# fields, the fill digit, '*' and two hex checksum digits.
SENTENCE_PATTERN = r"^![^,]{2}VD[MO],[^,]*,[^,]*,[^,]*,[^,]*,[^,]*,[0-9]\*[0-9A-Fa-f]{2}$"
_INT_PATTERN = r"^[+-]?[0-9]+$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Rows with equal topic, partition and offset are copies; keep one."""
    return lines.dropDuplicates(LINE_KEY)


def is_blank(line: Column) -> Column:
    """Whether a line is null or holds only whitespace and NUL characters."""
    return line.isNull() | (F.length(strip_ws(delete_nul(line))) == 0)


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that hold something besides whitespace and NUL characters."""
    return lines.filter(~is_blank(F.col("line")))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Blank lines dropped; every other line repaired and ended with CR LF.

    1. delete NULs and strip whitespace at both ends;
    2. collapse each pair of backslashes to one, left to right;
    3. drop a ``\\r:`` vendor prefix in front of the first ``\\c:`` tag;
    4. restore the backslash lost between a one-digit tag checksum and
       ``!AIV`` (``*H!AIV`` becomes ``*H\\!AIV``);
    5. end the line with CR LF.

    Each step refers to the previous result exactly once, so the whole
    repair is one linear expression.
    """
    line = F.col("line")
    s = strip_ws(delete_nul(line))
    s = F.replace(s, F.lit("\\\\"), F.lit("\\"))
    s = F.regexp_replace(s, r"(?s)^\\r:.*?(?=\\c:)", "")
    s = F.regexp_replace(s, r"\*([0-9A-F])!AIV", "*$1\\\\!AIV")
    return drop_blank_lines(lines).withColumn("line", F.concat(s, F.lit("\r\n")))


def with_sentence(df: DataFrame, line: str = "line", out: str = "_sentence") -> DataFrame:
    """Add the sentence of ``line``: the line stripped of whitespace and of a
    leading tag block (through the second backslash), stripped again."""
    untagged = F.regexp_replace(strip_ws(F.col(line)), r"^\\[^\\]*\\", "")
    return df.withColumn(out, strip_ws(untagged))


def _strict_int(field: Column) -> Column:
    return F.when(field.rlike(_INT_PATTERN), field.try_cast("int"))


def with_header(df: DataFrame, sentence: str = "_sentence") -> DataFrame:
    """Add the fragment header of a sentence: total, num, seq_id and channel.

    Fields 1-4 of the comma-split sentence, trimmed; total and num must be
    32-bit decimal integers.  All four are null with fewer than 5 fields or
    an unparsable total or num.
    """
    df = df.withColumn("_fields", F.split(F.col(sentence), ",", -1))
    f = F.col("_fields")
    df = df.withColumns({f"_h{i}": jtrim(F.get(f, i)) for i in range(1, 5)})
    df = df.withColumns({"_total": _strict_int(F.col("_h1")), "_num": _strict_int(F.col("_h2"))})
    ok = (F.size(f) >= 5) & F.col("_total").isNotNull() & F.col("_num").isNotNull()
    df = df.withColumns(
        {
            "total": F.when(ok, F.col("_total")),
            "num": F.when(ok, F.col("_num")),
            "seq_id": F.when(ok, F.col("_h3")),
            "channel": F.when(ok, F.col("_h4")),
        }
    )
    return df.drop("_fields", "_h1", "_h2", "_h3", "_h4", "_total", "_num")


def fragment_headers(cleaned: DataFrame) -> DataFrame:
    out = with_header(with_sentence(cleaned))
    return out.select(*LINE_KEY, "total", "num", "seq_id", "channel")


def tag_columns(line: Column, arrival_ts: Column) -> dict[str, Column]:
    """Receive time (epoch seconds) and station from a line's tag block.

    Lines without a leading backslash give nulls.  A tag block without a
    usable ``c:`` falls back to the arrival time in whole seconds.
    """
    tagged = line.startswith("\\")
    c = F.regexp_extract(line, r"\bc:(-?\d+)", 1).try_cast("long")
    fallback = F.floor(F.unix_micros(arrival_ts) / 1_000_000).cast("long")
    station_pattern = r"\bs:([^*,\\]+)"
    station = F.when(line.rlike(station_pattern), jtrim(F.regexp_extract(line, station_pattern, 1)))
    return {
        "received_timestamp": F.when(tagged, F.coalesce(c, fallback)),
        "source_station": F.when(tagged, station),
    }


def tag_blocks(cleaned: DataFrame) -> DataFrame:
    t = tag_columns(F.col("line"), F.col("arrival_ts"))
    return cleaned.select(*LINE_KEY, *[c.alias(n) for n, c in t.items()])


def with_sentence_facts(df: DataFrame, sentence: str = "_sentence", verify_checksum: bool = True) -> DataFrame:
    """Add per-sentence parse results the decoder needs: ``well_formed``,
    ``checksum_ok``, ``payload`` and ``fill``."""
    s = F.col(sentence)
    df = df.withColumn("well_formed", s.rlike(SENTENCE_PATTERN))
    if verify_checksum:
        body = s.substr(F.lit(2), F.length(s) - 4)
        given = F.conv(F.substring(s, -2, 2), 16, 10).cast("int")
        checksum_ok = F.when(F.col("well_formed"), nmea_checksum(body) == given).otherwise(F.lit(False))
    else:
        checksum_ok = F.col("well_formed")
    df = df.withColumn("_fields", F.split(s, ",", -1))
    return df.withColumns(
        {
            "checksum_ok": checksum_ok,
            "payload": F.when(F.col("well_formed"), F.get(F.col("_fields"), 5)),
            "fill": F.when(F.col("well_formed"), F.substring(F.get(F.col("_fields"), 6), 1, 1).cast("int")),
        }
    ).drop("_fields")
