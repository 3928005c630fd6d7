"""Encoding detection and decoding. Unless an encoding is declared, it is inferred from the whole file."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8_BOM = "utf-8-sig"
UTF_16 = "utf-16"
UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"
UNKNOWN = "unknown"

# IANA names of the single-byte encodings that Spark does not support natively.
_SINGLE_BYTE_ENCODINGS = (
    WINDOWS_1252,
    "iso-8859-15",
    "macintosh",
    "ibm850",
    "ibm437",
    "iso-8859-2",
    "windows-1250",
)
DECLARABLE_ENCODINGS = (UTF_8, LATIN_1, *_SINGLE_BYTE_ENCODINGS)

# windows-1252 differs from Latin-1 only in bytes 80 to 9F, and leaves these five undefined.
_UNDEFINED_IN_1252 = "\x81\x8d\x8f\x90\x9d"

# Byte-level patterns for one well-formed UTF-16 character: a single code unit or a surrogate pair.
_UTF_16_CHAR_PATTERNS = {
    "utf-16le": r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]",
    "utf-16be": r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].",
}
_NON_TEXT_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\ufffd]"

# Any byte sequence decodes in a single-byte encoding, so detection is never certain.
_SINGLE_BYTE_CONFIDENCE = 0.75


def _to_byte_string(data: Column) -> Column:
    """Decode to one character per byte, so that string functions can operate on raw bytes."""
    return F.decode(data, LATIN_1)


def _starts_with(data: Column, prefix: bytes) -> Column:
    return F.substring(data, 1, len(prefix)) == F.lit(prefix)


def infer_encoding(data: Column, declared_encoding: Column) -> Column:
    """Infer the encoding by precedence: BOM, declared encoding, valid UTF-8, then windows-1252 or Latin-1."""
    has_utf_16_bom = _starts_with(data, codecs.BOM_UTF16_LE) | _starts_with(
        data, codecs.BOM_UTF16_BE
    )
    return (
        F.when(_starts_with(data, codecs.BOM_UTF8), UTF_8_BOM)
        .when(has_utf_16_bom, UTF_16)
        .when(
            F.lower(declared_encoding).isin(*DECLARABLE_ENCODINGS),
            F.lower(declared_encoding),
        )
        .when(declared_encoding.isNotNull(), UNKNOWN)
        .when(F.is_valid_utf8(data.cast("string")), UTF_8)
        .when(_to_byte_string(data).rlike(f"[{_UNDEFINED_IN_1252}]"), LATIN_1)
        .otherwise(WINDOWS_1252)
    )


def find_encoding_error(encoding: Column, declared_encoding: Column) -> Column:
    """Return an error message if the file cannot be decoded, otherwise null."""
    return F.when(
        encoding == UNKNOWN,
        F.concat(F.lit("unknown character set: "), declared_encoding),
    )


def resolve_file_encoding(encoding: Column) -> Column:
    """Aggregate the encodings detected in a file's chunks into one encoding for the file."""
    return F.max_by(
        encoding, F.array_position(F.lit([UTF_8, WINDOWS_1252, LATIN_1]), encoding)
    )


def _decode_utf_16(data: Column, charset: str) -> Column:
    """Decode UTF-16, first replacing lone surrogates and an odd trailing byte, on which Spark's decoder raises."""
    invalid_unit_pattern = rf"(?s)\G((?:{_UTF_16_CHAR_PATTERNS[charset]})*+)..?"
    replacement = "$1" + "\ufffd".encode(charset).decode(LATIN_1)
    sanitized = F.regexp_replace(
        _to_byte_string(F.substr(data, F.lit(3))), invalid_unit_pattern, replacement
    )
    return F.decode(F.encode(sanitized, LATIN_1), charset)


def decode_utf_8_bom(data: Column) -> Column:
    return F.make_valid_utf8(
        F.substr(data, F.lit(len(codecs.BOM_UTF8) + 1)).cast("string")
    )


def _redecode_latin_1(latin_1_text: Column, charset: str) -> Column:
    """Remap text that was decoded as Latin-1 to `charset`, which Spark does not support natively."""
    char_map = {
        chr(byte): bytes([byte]).decode(charset, "replace")
        for byte in range(0x80, 0x100)
    }
    chars_to_remap = "".join(
        latin_1_char
        for latin_1_char, target_char in char_map.items()
        if latin_1_char != target_char
    )
    remapped = F.translate(
        latin_1_text, chars_to_remap, "".join(map(char_map.get, chars_to_remap))
    )
    return F.when(
        latin_1_text.rlike(f"[{chars_to_remap[0]}-{chars_to_remap[-1]}]"), remapped
    ).otherwise(latin_1_text)


def decode(data: Column, encoding: Column) -> Column:
    """Decode to text, stripping the BOM and replacing invalid bytes with U+FFFD; null if `encoding` is `UNKNOWN`."""
    is_little_endian = _starts_with(data, codecs.BOM_UTF16_LE)
    latin_1_text = _to_byte_string(data)
    text = (
        F.when(encoding == UTF_8, F.make_valid_utf8(data.cast("string")))
        .when(encoding == UTF_8_BOM, decode_utf_8_bom(data))
        .when((encoding == UTF_16) & is_little_endian, _decode_utf_16(data, "utf-16le"))
        .when(encoding == UTF_16, _decode_utf_16(data, "utf-16be"))
        .when(encoding == LATIN_1, latin_1_text)
    )
    for charset in _SINGLE_BYTE_ENCODINGS:
        text = text.when(encoding == charset, _redecode_latin_1(latin_1_text, charset))
    return text


def encoding_confidence(text: Column, encoding: Column) -> Column:
    """Return a 0 to 1 score: the share of valid text characters, discounted for Latin-1 and windows-1252."""
    valid_char_ratio = 1 - F.try_divide(
        F.regexp_count(text, F.lit(_NON_TEXT_PATTERN)), F.length(text)
    )
    prior = F.when(
        encoding.isin(LATIN_1, WINDOWS_1252), _SINGLE_BYTE_CONFIDENCE
    ).otherwise(1.0)
    return F.coalesce(valid_char_ratio, F.lit(1.0)) * prior
