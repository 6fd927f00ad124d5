"""Format-preserving pseudonymization of PII, using only built-in DataFrame functions.

Each value is matched by a regex, validated, and parsed into an array of mixed-radix digits. A
keyed Feistel network permutes that array, and the result is rendered in the original format with
recomputed check digits. Pseudonyms are therefore as valid as their originals, distinct values stay
distinct, and equal values get the same pseudonym in every document, regardless of punctuation. No
lookup table or shuffle is needed.

=========== ================================================ ==================================
Format      Validation                                       Preserved
=========== ================================================ ==================================
``email``   a local part, ``@`` and a domain with a dot      domain, case, symbols, non-ASCII
``iban``    mod-97 check digits                              country
``ipv4``    four octets up to 255                            the width of each octet
``date``    a valid date from 1900 to 2100                   layout; whether the day exceeds 12
``ssn``     an area, group and serial that can be issued     hyphens
``card``    13 to 19 digits with a Luhn check digit          first digit, grouping
``phone``   ``+`` and 8 to 15 digits, or a grouped 3-3-4     leading digits of the country code
=========== ================================================ ==================================

Pseudonymization is not anonymization: anyone with the key can reverse it, and value frequencies
remain visible. A digest of the key appears in the query plan, so treat Spark's logs as being as
sensitive as the key itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 10

_FIRST_YEAR = 1900
_N_YEARS = 201
_FIRST_LEAP_YEAR = 1904
_NON_LEAP_YEAR_DATES = [
    date(_FIRST_YEAR, 1, 1) + timedelta(days) for days in range(365)
]
# Days 1 to 12 are ambiguous because they could also be parsed as a month.
_AMBIGUOUS_DAYS = "".join(
    f"{day:%m-%d} " for day in _NON_LEAP_YEAR_DATES if day.day <= 12
)
_UNAMBIGUOUS_DAYS = "".join(
    f"{day:%m-%d} " for day in _NON_LEAP_YEAR_DATES if day.day > 12
)
# Each pair multiplies to the number of ambiguous (early) or unambiguous (late) dates across all
# years. The 49 leap days are unambiguous.
_EARLY_RADICES = [201, 144]
_LATE_RADICES = [10, 4447]
# Minimum value and number of values for octets of one, two and three digits.
_OCTET_FLOORS = [0, 10, 100]
_OCTET_RADICES = [10, 90, 156]
_UNISSUED_SSN_AREA = 666
# Countries whose IBANs end in a full group of four, keyed by IBAN length. Only the length
# separates such an IBAN from a short word or number that follows it.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


class _PiiFormat(NamedTuple):
    """A PII format: how to validate a match, parse it to digits and radices, and render it back."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], tuple[Column, Column]]
    write: Callable[[Column, Column], Column]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` with the elements of ``replacements``, in order."""
    parts = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(parts, "")


def _extract_int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return F.floor(dividend / divisor).cast("int")


def _extract_digits(text: Column) -> Column:
    return _extract_all(text, "[0-9]").cast("array<int>")


def _with_decimal_radices(digits: Column) -> tuple[Column, Column]:
    return digits, F.array_repeat(F.lit(10), F.size(digits))


def _replace_digits(text: Column, digits: Column) -> Column:
    return _replace_matches(text, "[0-9]", digits.cast("array<string>"))


def _parse_alphanumerics(text: Column) -> tuple[Column, Column]:
    """Parse ASCII digits as base 10 and letters as base 26, returning the digits and radices."""
    codes = F.transform(
        _extract_all(text, "[0-9A-Za-z]"), lambda char: F.ascii(F.upper(char))
    )
    return (
        F.transform(
            codes, lambda c: c - F.when(c < ord("A"), ord("0")).otherwise(ord("A"))
        ),
        F.transform(codes, lambda c: F.when(c < ord("A"), 10).otherwise(26)),
    )


def _replace_alphanumerics(text: Column, digits: Column) -> Column:
    def to_char(original: Column, digit: Column) -> Column:
        base_code = (
            F.when(original < "A", ord("0"))
            .when(original < "a", ord("A"))
            .otherwise(ord("a"))
        )
        return F.char(base_code + digit)

    return _replace_matches(
        text,
        "[0-9A-Za-z]",
        F.zip_with(_extract_all(text, "[0-9A-Za-z]"), digits, to_char),
    )


def _email_format() -> _PiiFormat:
    def get_local_part(value: Column) -> Column:
        return F.substring_index(value, "@", 1)

    def write(value: Column, digits: Column) -> Column:
        domain = F.substring_index(value, "@", -1)
        return F.concat_ws(
            "@", _replace_alphanumerics(get_local_part(value), digits), domain
        )

    pattern = r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}"
    return _PiiFormat(
        "email",
        pattern,
        F.isnotnull,
        lambda v: _parse_alphanumerics(get_local_part(v)),
        write,
    )


def _iban_format() -> _PiiFormat:
    def get_bban(value: Column) -> Column:
        return F.substring(value, 5, 64)

    def compute_check_digits(value: Column, bban: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            shifted = remainder * F.when(char < "A", 10).otherwise(100)
            return (shifted + F.conv(char, 36, 10).cast("int")) % 97

        chars = _extract_all(
            F.concat(bban, F.substring(value, 1, 2), F.lit("00")), "[0-9A-Z]"
        )
        return 98 - F.aggregate(chars, F.lit(0), update_remainder)

    def write(value: Column, digits: Column) -> Column:
        country = F.substring(value, 1, 2)
        return _let(
            _replace_alphanumerics(get_bban(value), digits),
            lambda bban: F.format_string(
                "%s%02d%s", country, compute_check_digits(value, bban), bban
            ),
        )

    fixed_length_patterns = [
        rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ]
    generic_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
    )
    return _PiiFormat(
        "iban",
        "|".join([*fixed_length_patterns, generic_pattern]),
        lambda value: _extract_int(value, 3, 2)
        == compute_check_digits(value, get_bban(value)),
        lambda value: _parse_alphanumerics(get_bban(value)),
        write,
    )


def _ipv4_format() -> _PiiFormat:
    def lookup_by_width(value: Column, table: list[int]) -> Column:
        return F.transform(
            F.split(value, r"\."), lambda n: F.get(F.lit(table), F.length(n) - 1)
        )

    def read(value: Column) -> tuple[Column, Column]:
        octets = F.split(value, r"\.").cast("array<int>")
        digits = F.zip_with(
            octets, lookup_by_width(value, _OCTET_FLOORS), lambda a, b: a - b
        )
        return digits, lookup_by_width(value, _OCTET_RADICES)

    def write(value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            digits, lookup_by_width(value, _OCTET_FLOORS), lambda a, b: a + b
        )
        return F.array_join(octets.cast("array<string>"), ".")

    octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    return _PiiFormat(
        "ipv4", rf"(?<!\d\.)(?:{octet}\.){{3}}{octet}(?!\.\d)", F.isnotnull, read, write
    )


def _date_format(layout: str) -> _PiiFormat:
    """Build the format for a date layout such as ``dd.MM.yyyy``. All layouts share one permutation.

    Ambiguous dates (day <= 12) and unambiguous dates are permuted separately. A date that can only
    be parsed day-first therefore stays that way, and its pseudonym never collides with that of a
    month-first date. Ordinals are assigned year by year, with leap days after all other dates.
    """
    stride = len("01-01 ")

    def get_field(value: Column, name: str) -> Column:
        return F.substring(value, layout.index(name) + 1, len(name))

    def select_by_day(value: Column, ambiguous: object, unambiguous: object) -> Column:
        return F.when(get_field(value, "dd") <= "12", F.lit(ambiguous)).otherwise(
            F.lit(unambiguous)
        )

    def get_calendar(value: Column) -> tuple[Column, Column, Column]:
        days = select_by_day(value, _AMBIGUOUS_DAYS, _UNAMBIGUOUS_DAYS)
        return (
            days,
            _floor_div(F.length(days), stride),
            select_by_day(value, _EARLY_RADICES, _LATE_RADICES),
        )

    def is_valid(value: Column) -> Column:
        parsed = F.concat_ws(
            "-", *(get_field(value, f) for f in ("yyyy", "MM", "dd"))
        ).try_cast("date")
        return F.year(parsed).between(_FIRST_YEAR, _FIRST_YEAR + _N_YEARS - 1)

    def read(value: Column) -> tuple[Column, Column]:
        days, days_per_year, radices = get_calendar(value)
        year = get_field(value, "yyyy").try_cast("int")
        position = F.instr(
            days, F.concat_ws("-", get_field(value, "MM"), get_field(value, "dd"))
        )
        regular_ordinal = (year - _FIRST_YEAR) * days_per_year + _floor_div(
            position, stride
        )
        leap_ordinal = _N_YEARS * days_per_year + _floor_div(year - _FIRST_LEAP_YEAR, 4)
        ordinal = F.when(position > 0, regular_ordinal).otherwise(leap_ordinal)
        return (
            _let(ordinal, lambda n: F.array(_floor_div(n, radices[1]), n % radices[1])),
            radices,
        )

    def write(value: Column, digits: Column) -> Column:
        days, days_per_year, radices = get_calendar(value)

        def to_iso_date(ordinal: Column) -> Column:
            month_and_day = F.substring(
                days, ordinal % days_per_year * stride + 1, stride - 1
            )
            regular_date = F.concat_ws(
                "-", _FIRST_YEAR + _floor_div(ordinal, days_per_year), month_and_day
            )
            leap_index = ordinal - _N_YEARS * days_per_year
            leap_date = F.format_string("%d-02-29", _FIRST_LEAP_YEAR + 4 * leap_index)
            return F.when(leap_index < 0, regular_date).otherwise(leap_date)

        template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        iso_date = _let(digits[0] * radices[1] + digits[1], to_iso_date)
        return F.regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", template)

    return _PiiFormat(
        "date", re.sub("[yMd]", r"\\d", re.escape(layout)), is_valid, read, write
    )


def _ssn_format() -> _PiiFormat:
    def read(value: Column) -> tuple[Column, Column]:
        area = _extract_int(value, 1, 3)
        group = _extract_int(value, 5, 2)
        serial = _extract_int(value, 8, 4)
        area = area - (area > _UNISSUED_SSN_AREA).cast("int")
        return F.array(area - 1, group - 1, serial - 1), F.lit([898, 99, 9999])

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] + 1 >= _UNISSUED_SSN_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = rf"(?!000|{_UNISSUED_SSN_AREA}|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}"
    return _PiiFormat("ssn", pattern, F.isnotnull, read, write)


def _luhn_checksum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    terms = F.transform(F.reverse(digits), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _card_format() -> _PiiFormat:
    def read(value: Column) -> tuple[Column, Column]:
        return _with_decimal_radices(
            _let(_extract_digits(value), lambda ds: F.slice(ds, 2, F.size(ds) - 2))
        )

    def write(value: Column, digits: Column) -> Column:
        payload = F.concat(F.array(_extract_int(value, 1, 1)), digits)
        check_digit = (10 - _luhn_checksum(F.concat(payload, F.lit([0])))) % 10
        return _replace_digits(value, F.concat(payload, F.array(check_digit)))

    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    return _PiiFormat(
        "card",
        pattern,
        lambda value: _luhn_checksum(_extract_digits(value)) == 0,
        read,
        write,
    )


def _phone_format() -> _PiiFormat:
    def get_prefix_length(value: Column) -> Column:
        has_one_digit_code = value.rlike(r"^(?:\+[17]|1\D)")
        return F.when(has_one_digit_code, 1).when(value.startswith("+"), 2).otherwise(0)

    def write(value: Column, digits: Column) -> Column:
        return _replace_digits(
            value,
            F.concat(
                F.slice(_extract_digits(value), 1, get_prefix_length(value)), digits
            ),
        )

    grouped = r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    international = r"\+[1-9](?:[ .()-]{0,2}\d){7,14}"
    return _PiiFormat(
        "phone",
        f"{grouped}|{international}",
        F.isnotnull,
        lambda value: _with_decimal_radices(
            F.slice(_extract_digits(value), get_prefix_length(value) + 1, 15)
        ),
        write,
    )


_DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
_PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _ipv4_format(),
    *map(_date_format, _DATE_LAYOUTS),
    _ssn_format(),
    _card_format(),
    _phone_format(),
)

_START = r"(?<![\p{L}0-9])"
_END = r"(?![\p{L}0-9])"
_NON_CARD_PATTERN = "|".join(fmt.pattern for fmt in _PII_FORMATS if fmt.name != "card")
# A card number next to other four-digit groups, such as a year, is identified by its check digit.
_DIGIT_GROUPS_PATTERN = (
    rf"\d{{4}}(?:[ -](?!(?:{_NON_CARD_PATTERN}){_END})\d{{4}}{_END}){{4,}}+"
)
_PII_PATTERN = f"{_START}(?:{_DIGIT_GROUPS_PATTERN}|{'|'.join(fmt.pattern for fmt in _PII_FORMATS)}){_END}"


def feistel_permute(digits: Column, radices: Column, tweak: Column, key: str) -> Column:
    """Apply a keyed permutation over all digit arrays whose elements are less than ``radices``.

    The even and odd positions form the two Feistel halves. Rounds alternate between them, adding a
    keyed hash of the other half to each digit, modulo its radix. Each ``tweak`` selects a different
    permutation.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_number: Column) -> Column:
        def shift_half(digest: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                position_digest = F.sha2(F.concat_ws(":", digest, index), 256)
                offset = F.conv(F.substring(position_digest, 1, 12), 16, 10)
                shifted = (digit + offset.cast("bigint")) % F.get(radices, index)
                return F.when(
                    index % 2 == round_number % 2, shifted.cast("int")
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, i: i % 2 != round_number % 2).cast(
            "array<string>"
        )
        message = F.concat_ws(
            ":", key_digest, tweak, round_number, F.size(state), fixed_half
        )
        return _let(F.sha2(message, 256), shift_half)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), digits, apply_round
    )


def _find_format_index(value: Column) -> Column:
    """Return the index in ``_PII_FORMATS`` of the first format that accepts the value, or null."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{fmt.pattern})$") & fmt.is_valid(value), index)
            for index, fmt in enumerate(_PII_FORMATS)
        )
    )


def _pseudonymize_value(value: Column, key: str) -> Column:
    def replace(format_index: Column) -> Column:
        def dispatch(func: Callable[[_PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, func(fmt))
                    for i, fmt in enumerate(_PII_FORMATS)
                )
            )

        def parse_value(fmt: _PiiFormat) -> Column:
            digits, radices = fmt.read(value)
            name = F.lit(fmt.name).alias("kind")
            return F.struct(digits.alias("digits"), radices.alias("radices"), name)

        permuted = _let(
            dispatch(parse_value),
            lambda f: feistel_permute(f.digits, f.radices, f.kind, key),
        )
        pseudonym = _let(
            permuted, lambda digits: dispatch(lambda fmt: fmt.write(value, digits))
        )
        return F.when(format_index.isNull(), value).otherwise(pseudonym)

    return _let(_find_format_index(value), replace)


def _split_card_numbers(run: Column) -> Column:
    """Split a run of four-digit groups at card number boundaries.

    If candidate card numbers overlap, the leftmost takes precedence.
    """
    stride = len("0000 ")
    card_length = len("0000 0000 0000 0000")

    def find_boundaries(checksums: Column) -> Column:
        def add_card_bounds(acc: Column, group_index: Column) -> Column:
            is_card = sum(F.get(checksums, group_index + n) for n in range(4)) % 10 == 0
            start = group_index * stride
            with_card = F.concat(acc, F.array(start, start + card_length))
            return F.when(
                is_card & (start >= F.element_at(acc, -1)), with_card
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.lit(0), F.size(checksums) - 4), F.lit([0]), add_card_bounds
        )

    def split_at(starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.length(run))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(run, start + 1, end - start)
        )

    checksums = F.transform(
        F.split(run, "[ -]"), lambda group: _luhn_checksum(_extract_digits(group))
    )
    return _let(_let(checksums, find_boundaries), split_at)


def _extract_pii_candidates(text: Column) -> Column:
    """Return the PII matches in a text, each as an array of candidates to validate individually.

    Every pattern requires a digit or an ``@``, so a cheap prefilter skips most texts.
    """

    def split_match(match: Column) -> Column:
        is_digit_run = match.rlike(r"^\d{4}(?:[ -]\d{4}){4,}+$")
        return F.when(is_digit_run, _split_card_numbers(match)).otherwise(
            F.array(match)
        )

    matches = F.when(text.rlike("[0-9@]"), _extract_all(text, _PII_PATTERN)).otherwise(
        F.array()
    )
    return F.transform(matches, split_match)


def pseudonymize_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replacement count ``n_replaced``."""

    def pseudonymize_match(candidates: Column) -> Column:
        return F.array_join(
            F.transform(candidates, lambda value: _pseudonymize_value(value, key)), ""
        )

    def rewrite(matches: Column) -> Column:
        replaced = _replace_matches(
            text, _PII_PATTERN, F.transform(matches, pseudonymize_match)
        )
        new_text = F.when(F.size(matches) > 0, replaced).otherwise(text)
        valid = F.filter(
            F.flatten(matches), lambda value: _find_format_index(value).isNotNull()
        )
        return F.struct(new_text.alias("text"), F.size(valid).alias("n_replaced"))

    if not key:
        raise ValueError("the key must not be empty")
    return _let(_extract_pii_candidates(text), rewrite)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in the ``text`` column with pseudonyms, leaving other columns unchanged.

    Text length and nulls are preserved, and values that fail validation are left as they are.
    Rows are processed independently, so duplicate rows produce identical output.
    """
    return docs.withColumn("text", pseudonymize_text(F.col("text"), key)["text"])
