"""Bit-level access to six-bit armoured AIS payloads, as column expressions.

The armoured payload alphabet maps ASCII 48-87 to 0-39 and 96-119 to 40-63.
That is base64 in another alphabet, so a payload is translated to the
standard base64 alphabet, padded to whole 4-character groups, unpacked with
``unbase64`` and rendered as a hex string once.  Every numeric field is then
``conv`` of the hex digits covering it, shifted and masked; text fields walk
six-bit characters with a higher-order ``transform``.  Everything stays in
the JVM, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Armoured payload characters in six-bit value order (0..63).
ARMOR_ALPHABET = "0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVW`abcdefghijklmnopqrstuvw"
# Standard base64 characters in value order (0..63).
BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# A payload is legal when every character is armoured (ASCII 48-87, 96-119).
LEGAL_PAYLOAD = r"^[0-W`-w]+$"


def payload_hex(payload: Column) -> Column:
    """Hex digits of the payload bits, four bits per digit, padded with zeros.

    Three extra ``0`` digits are appended so that fixed-width windows read near
    the end of the payload never run short.
    """
    pad = (F.lit(4) - F.length(payload) % 4) % 4
    b64 = F.translate(F.concat(payload, F.call_function("repeat", F.lit("0"), pad)), ARMOR_ALPHABET, BASE64_ALPHABET)
    return F.concat(F.hex(F.unbase64(b64)), F.lit("000"))


def bit_length(payload: Column, fill: Column) -> Column:
    return F.length(payload) * 6 - fill


def uint(hexcol: Column, offset: int, width: int) -> Column:
    """Unsigned big-endian integer of ``width`` bits starting at bit ``offset``."""
    first = offset // 4
    last = (offset + width - 1) // 4
    digits = last - first + 1
    shift = (last + 1) * 4 - (offset + width)
    raw = F.conv(F.substring(hexcol, first + 1, digits), 16, 10).cast("long")
    value = F.shiftright(raw, shift) if shift else raw
    return value.bitwiseAND(F.lit((1 << width) - 1))


def sint(hexcol: Column, offset: int, width: int) -> Column:
    """Two's complement integer of ``width`` bits starting at bit ``offset``."""
    u = uint(hexcol, offset, width)
    return F.when(u >= (1 << (width - 1)), u - (1 << width)).otherwise(u)


def bit(hexcol: Column, offset: int) -> Column:
    return uint(hexcol, offset, 1) == 1


def sixbit_text(hexcol: Column, offset: int | Column, chars: int | Column) -> Column:
    """Six-bit text of ``chars`` characters starting at bit ``offset``.

    A value v is ASCII v + 64 when v < 32, else v.  Padding is kept; callers
    decide how to clean it.  Zero or negative lengths give ''.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    n = chars if isinstance(chars, Column) else F.lit(chars)

    def one_char(i: Column) -> Column:
        pos = off + i * 6
        window = F.conv(F.substring(hexcol, (pos / 4).cast("int") + 1, 3), 16, 10).cast("int")
        v = F.call_function("shiftright", window, 6 - pos % 4).bitwiseAND(F.lit(63))
        return F.call_function("chr", F.when(v < 32, v + 64).otherwise(v))

    text = F.array_join(F.transform(F.sequence(F.lit(0), n - 1), one_char), "")
    return F.when(n > 0, text).otherwise(F.lit(""))


def hex_bytes(hexcol: Column, start_bit: int, bits: Column) -> Column:
    """Whole bytes of the payload from a byte-aligned bit to ``start_bit + bits``.

    Trailing bits that do not fill a byte are dropped; '' when none.
    """
    nbytes = F.greatest(F.floor((bits - start_bit) / 8), F.lit(0)).cast("int")
    return F.substring(hexcol, start_bit // 4 + 1, nbytes * 2)


def nmea_checksum(body: Column) -> Column:
    """XOR of the characters of ``body`` (the text between '!' and '*')."""
    codes = F.transform(F.split(body, ""), lambda c: F.ascii(c))
    return F.aggregate(codes, F.lit(0), lambda acc, x: acc.bitwiseXOR(x))


# Numeric fields are read from the payload's first WORDS 60-bit words, which
# are unpacked once per message (``with_payload_words``); a field is then
# shifts and masks on one or two of them, with no string work per field.
WORD_BITS = 60
WORD_DIGITS = WORD_BITS // 4
WORDS = 8


def with_payload_words(df, hexcol: str = "_hex", prefix: str = "_w"):
    """Add ``<prefix>0`` .. ``<prefix>7``: the payload's bits 60k..60k+59 as
    longs (null past the end of the payload)."""
    hx = F.col(hexcol)
    words = {
        f"{prefix}{k}": F.when(
            F.length(hx) > k * WORD_DIGITS,
            F.conv(F.rpad(F.substring(hx, k * WORD_DIGITS + 1, WORD_DIGITS), WORD_DIGITS, "0"), 16, 10).cast("long"),
        )
        for k in range(WORDS)
    }
    return df.withColumns(words)


def word_uint(offset: int, width: int, prefix: str = "_w") -> Column:
    """Unsigned field from the unpacked words (``offset + width`` <= 480)."""
    return F.expr(_word_uint_sql(offset, width, prefix))


def word_sint(offset: int, width: int, prefix: str = "_w") -> Column:
    u = _word_uint_sql(offset, width, prefix)
    return F.expr(f"CASE WHEN {u} >= {1 << (width - 1)} THEN {u} - {1 << width} ELSE {u} END")


def word_bit(offset: int, prefix: str = "_w") -> Column:
    return F.expr(f"{_word_uint_sql(offset, 1, prefix)} = 1")


def _word_uint_sql(offset: int, width: int, prefix: str = "_w") -> str:
    """SQL text of an unsigned field: shifts and masks on one word, or on two
    words when the field straddles a word boundary.  Fields are built as SQL
    text so each is one expression to construct."""
    k, start = divmod(offset, WORD_BITS)
    if start + width <= WORD_BITS:
        return f"(shiftright({prefix}{k}, {WORD_BITS - start - width}) & {(1 << width) - 1})"
    high_bits = WORD_BITS - start
    low_bits = width - high_bits
    high = f"({prefix}{k} & {(1 << high_bits) - 1})"
    low = f"shiftright({prefix}{k + 1}, {WORD_BITS - low_bits})"
    return f"(shiftleft({high}, {low_bits}) | {low})"


def word_text(offset: int, chars: int, prefix: str = "_w") -> Column:
    """Fixed-length six-bit text from the unpacked words, padding kept.

    Built as one SQL expression: a text field has many characters, and one
    expression keeps plan construction cheap.
    """
    parts = []
    for i in range(chars):
        v = _word_uint_sql(offset + 6 * i, 6, prefix)
        parts.append(f"chr(CASE WHEN {v} < 32 THEN {v} + 64 ELSE {v} END)")
    return F.expr(f"concat({', '.join(parts)})")
