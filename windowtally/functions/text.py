"""Column expressions that turn raw record bytes into typed values and back.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and runs on executors; nothing is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options that make Spark's JSON reader follow RFC 8259 strictly:
# double quotes only, no NaN/Infinity, no leading zeros, no comments, no
# unquoted names or control characters, and a column for unparsable input.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

# An object without inner braces and with nothing around it.
_PLAIN_OBJECT = r"^\s*\{[^{}]*\}\s*$"

CORRUPT_FIELD = "_unparsed"

# The error of strict decoding.
MALFORMED = "malformed JSON payload"

# Timestamps inside JSON records are written and read as SQL-style text.
JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_WRITE_OPTIONS = {
    "timestampFormat": JSON_TIME_FORMAT,
    "timestampNTZFormat": JSON_TIME_FORMAT,
    "ignoreNullFields": "false",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def _parsed_message(value: Column) -> Column:
    options = dict(STRICT_JSON_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_FIELD)
    schema = f"message STRING, {CORRUPT_FIELD} STRING"
    return F.from_json(value.cast("string"), schema, options)


# A number as the last field "message" of an object without inner braces.
_NUMBER_FIELD = r'(?s)(?<!\\)"message"\s*:\s*(-?\d[0-9.eE+-]*)(?!.*(?<!\\)"message"\s*:)'


def _as_written(text: Column, message: Column) -> Column:
    """Numbers as the payload has them; Spark's reader returns its own notation (1.5 for 1.50)."""
    number = F.regexp_extract(text, _NUMBER_FIELD, 1)
    written = text.rlike(_PLAIN_OBJECT) & (number.try_cast("double") == message.try_cast("double"))
    return F.when((F.ltrim(message, F.lit("-")) >= "0") & (F.ltrim(message, F.lit("-")) < ":"),
                  F.when(written, number).otherwise(message)).otherwise(message)


def has_more_than_one_value(text: Column) -> Column:
    """Whether JSON text goes on after its first value, where Spark's reader stops.

    Such text no longer counts as one element when it is put into an array, at
    its end or with an element after it.
    """
    def elements(array: Column) -> Column:
        return F.coalesce(F.size(F.from_json(array, "array<string>", STRICT_JSON_OPTIONS)), F.lit(0))

    alone, followed = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit("["), text, F.lit(",0]"))
    return F.when(text.rlike(_PLAIN_OBJECT), False).otherwise((elements(alone) != 1) | (elements(followed) != 2))


def _is_bad(value: Column, parsed: Column) -> Column:
    return (
        value.isNull()
        | (F.octet_length(value) == 0)
        | ~F.is_valid_utf8(value.cast("string"))
        | parsed.isNull()
        | parsed[CORRUPT_FIELD].isNotNull()
        | has_more_than_one_value(value.cast("string"))
    )


def json_message(value: Column | str, strict: bool = False) -> Column:
    """Field ``message`` of a payload that is one strict JSON object.

    A string gives its unescaped text, any other non-null JSON value its JSON
    text, and a repeated field its last value. Arrays and objects come back without
    white space, with numbers in their shortest form; nested over 1,000 deep they
    count as malformed. Anything else gives null, or,
    with ``strict=True``, fails the job at the first bad payload.
    """
    value = _col(value)
    parsed = _parsed_message(value)
    bad, message = _is_bad(value, parsed), _as_written(value.cast("string"), parsed["message"])
    if strict:
        return F.when(bad, F.raise_error(F.lit(MALFORMED))).otherwise(message)
    return F.when(~bad, message)


def json_payload_is_bad(value: Column | str) -> Column:
    """True when a payload is null, empty, not strict JSON, not valid UTF-8,
    or a JSON value other than a single object."""
    value = _col(value)
    return _is_bad(value, _parsed_message(value))


def mended_json(text: Column) -> Column:
    """Text of one strict JSON object, mended by the first change that alone makes it one; null if none does.

    The changes: drop a leading byte-order mark, add a closing brace, take the
    object out of an array that holds nothing else, and write single quotes as
    double quotes.
    """
    space = r"[ \t\n\r]*"
    changes = [F.regexp_replace(text, r"\A\ufeff", ""), F.concat(text, F.lit("}")),
               F.regexp_extract(text, rf"(?s)\A{space}\[{space}(\{{.*\}}){space}\]{space}\z", 1), F.replace(text, F.lit("'"), F.lit('"'))]
    return F.coalesce(*[F.when(~json_payload_is_bad(F.encode(change, "UTF-8")), change) for change in [text, *changes]])


def json_text_field(value: Column | str, name: str) -> Column:
    """String field ``name`` of a payload that is one strict JSON object; null for anything else."""
    value = _col(value)
    options = dict(STRICT_JSON_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_FIELD)
    parsed = F.from_json(value.cast("string"), f"`{name}` VARIANT, {CORRUPT_FIELD} STRING", options)
    is_text = F.schema_of_variant(parsed[name]) == "STRING"
    return F.when(~_is_bad(value, parsed) & is_text, F.try_variant_get(parsed[name], "$", "string"))


def json_envelope(message: Column | str) -> Column:
    """Wrap a word as ``{"message":...}`` with only the escapes RFC 8259 requires."""
    return F.to_json(F.struct(_col(message).alias("message")), JSON_WRITE_OPTIONS)


def json_object(columns: list[str]) -> Column:
    """Encode columns, in order, as one compact JSON object with explicit nulls."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_WRITE_OPTIONS)


def format_count(total: Column | str) -> Column:
    """A count as decimal text."""
    return _col(total).cast("string")


def format_word_count(message: Column | str, total: Column | str) -> Column:
    """``word - count``; null when the word is null (``concat`` propagates nulls)."""
    return F.concat(_col(message), F.lit(" - "), _col(total).cast("string"))


def wall_clock_time(text: Column, fraction: bool = False) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` as a zoneless time; null if it is written otherwise or isn't a real time.

    ``fraction`` allows up to six more digits after the seconds.
    """
    pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}" + (r"(\.\d{1,6})?\z" if fraction else r"\z")
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def utc_micros(wall_clock: Column) -> Column:
    """A zoneless UTC time as microseconds since 1970, whatever the session zone."""
    return F.unix_micros(F.concat(wall_clock.cast("string"), F.lit("Z")).cast("timestamp"))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as its zoneless UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
