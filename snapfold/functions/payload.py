"""Strict decoding of snapshot payloads.

A payload must be one JSON array of flat objects.  Spark's JSON reader is
lenient where the payload format is not (it accepts trailing text after the
root value and null array elements) and it re-prints bare floats through a
double, losing their literal text.  The helpers here close those gaps with
built-in expressions only:

* bare number tokens outside strings are quoted first, so every value reaches
  the map as its literal text;
* the text must be exactly one array without a null element, so trailing
  junk and non-objects count as bad JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.casts import MEASURES

# The payload keys a record must carry: the three attributes and five measures.
ATTRIBUTE_KEYS: tuple[str, ...] = ("symbol", "name", "algo")
MEASURE_KEYS: tuple[str, ...] = tuple(m.key for m in MEASURES)
USED_KEYS: tuple[str, ...] = ATTRIBUTE_KEYS + MEASURE_KEYS

# All 23 keys a well-formed record carries: the eight used ones, the positional
# copies "0" to "7", and seven informational keys.
EXPECTED_KEYS: tuple[str, ...] = (
    "symbol", "name", "algo", "currentBlocks", "difficulty", "reward",
    "networkhashrate", "avgHash",
    "0", "1", "2", "3", "4", "5", "6", "7",
    "minBlockTime", "price", "exchange", "exchange_url", "ratio",
    "adjustedratio", "avgProfit",
)

# Maximum lengths in characters: symbol VARCHAR(10), name and algo VARCHAR(255).
MAX_LENGTH = {"symbol": 10, "name": 255, "algo": 255}

RECORD_TYPE = "array<map<string,string>>"

# Strict JSON options: no single quotes, NaN/Infinity, comments, unquoted names,
# leading zeros or raw control characters.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Everything up to the next bare number that is a value, and that number.  Strings are
# passed over whole, so digits inside them are never touched (unrolled, possessive: no deep
# regex recursion on long strings).  A number that is a key stays as it is, and so does one
# beyond the 1,000 characters that a JSON reader takes: both are refused when decoding.
_UP_TO_NUMBER = (
    r'(\G(?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(?![0-9.eE+\-]{1001})"
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=\s*+[,}\]])"
)
_END = "snapfold:end of payload"


def quote_bare_numbers(payload: Column) -> Column:
    """Rewrite bare JSON numbers as JSON strings holding their literal text, in one pass."""
    return F.regexp_replace(payload, _UP_TO_NUMBER, '$1"$2"')


# A measure or price key whose value is a bare number with a fraction or exponent.  Only
# then can Spark's own number printing change a measure's text; the match can
# be a false alarm (inside a string), never a miss.
_BARE_MEASURE_FLOAT = (r'"(currentBlocks|difficulty|reward|networkhashrate|avgHash|price)"'
                       r"\s*:\s*-?[0-9]+[.eE]")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a costly value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _whole(text: Column) -> Column:
    """The records of a text that is one JSON array from start to end; else NULL.

    Spark's reader stops after the first JSON value.  So the text is read as the
    first of two elements; if it closes early or holds more than one value, the end
    mark is not the second.
    """
    framed = F.concat(F.lit("["), text, F.lit(f',[{{"{_END}":""}}]]'))

    def first(parts: Column) -> Column:
        ends = F.map_contains_key(F.get(F.get(parts, F.lit(1)), F.lit(0)), F.lit(_END))
        return F.when((F.size(parts) == 2) & ends, F.get(parts, F.lit(0)))

    return F.when(F.instr(text, _END) == 0, _once(F.from_json(framed, f"array<{RECORD_TYPE}>", JSON_OPTIONS), first))


def _last(record: Column, key: Column) -> Column:
    place = F.size(record) - F.array_position(F.reverse(F.map_keys(record)), key)
    return F.get(F.map_values(record), place.cast("int"))


def field(record: Column, key: str) -> Column:
    """The value of a key, NULL if absent; of a key that comes several times, the last one."""
    return _last(record, F.lit(key))


def without_repeated_keys(record: Column) -> Column:
    """The record with every key once, at its first place and with its last value."""
    keys = F.array_distinct(F.map_keys(record))
    values = F.transform(keys, lambda key: _last(record, key))
    return F.when(F.size(keys) < F.size(record), F.map_from_arrays(keys, values)).otherwise(record)


def parse_records(payload: Column, literal_text: str = "always",
                  check_elements: bool = True) -> Column:
    """Decode a payload into ``array<map<string,string>>``; NULL if not strict.

    Keys map to their values as text: strings unescaped, JSON null as NULL,
    bare numbers as written.  A missing key is absent from the map; one that comes
    several times is in it as often.

    ``literal_text`` chooses when bare numbers are quoted first to keep their
    literal text: ``"always"``, or ``"measures"`` - only when a measure or price key
    holds a bare non-integer, which is all that the typed records and the
    validation rules depend on.  Integers keep their text either way.

    With ``check_elements`` off, a null array element is left in place for the
    caller to flag after exploding, which avoids a per-array lambda.
    """
    if literal_text == "always":
        text = quote_bare_numbers(payload)
    else:
        text = F.when(payload.rlike(_BARE_MEASURE_FLOAT), quote_bare_numbers(payload)).otherwise(payload)
    decoded = _once(text, _whole)
    if not check_elements:
        return decoded
    return _once(decoded, lambda records: F.when(~F.exists(records, lambda r: r.isNull()), records))
