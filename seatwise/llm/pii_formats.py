"""PII formats: the regex, validator and mixed-radix encoding for each type of personal data.

Each valid value encodes to exactly one array of mixed-radix digits, and every such array decodes to a valid value of
the same format. Permuting the digit arrays therefore permutes the valid values.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    find_in_set,
    format_string,
    get,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    pmod,
    position,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from seatwise.llm.corpus import let

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# At most 1 step in 29 yields an invalid date, so cycle walking fails with probability below 10^-23 at this limit.
MAX_CYCLE_WALK_STEPS = 16
# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Calling codes by national number length, for countries with fixed-length numbers (ITU-T E.164).
PHONE_LENGTHS = {
    8: "45 47 65 356 357 370 371 852",
    9: "27 31 33 34 40 41 48 56 61 256 351 380 420 421",
    10: "7 30 44 52 57 90 91",
}
# Inclusive code point ranges for Latin-1 letters, Latin Extended-A, Greek and Cyrillic.
LETTER_BLOCKS = ((0xC0, 0xFF), (0x100, 0x17F), (0x386, 0x3CE), (0x400, 0x45F))

ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
NON_ASCII_ALPHABETS = tuple(
    "".join(filter(has_case, map(chr, range(first, last + 1))))
    for first, last in LETTER_BLOCKS
    for has_case in (str.islower, str.isupper)
)

# Match certainty, lowest to highest: plain digit groups, distinctive punctuation, and almost no false positives.
LOOSE, PUNCTUATED, MARKED = range(3)


class Permutation(Protocol):
    """A permutation of digit arrays with the given radices. Each ``context`` selects a different permutation."""

    def __call__(self, digits: Column, radices: Column, *context: Column) -> Column: ...


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``rewrite`` returns the pseudonym for a value that matches ``pattern`` and passes ``is_valid``.

    The pseudonym is also valid and has the same format, and therefore the same ``certainty``.
    """

    kind: str
    certainty: int
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def _rewrite_email(value: Column, permute: Permutation) -> Column:
    """Permute the local part and preserve the domain. Letters keep their script and case, and digits remain digits."""
    local_part = _permute_symbols(
        substring_index(value, "@", 1), ALPHANUMERIC + NON_ASCII_ALPHABETS, permute
    )
    return concat(local_part, lit("@"), substring_index(value, "@", -1))


def _with_luhn_digit(body: Column) -> Column:
    weighted = transform(
        reverse(_to_digit_array(body)), lambda digit, index: digit * (2 - index % 2)
    )
    total = aggregate(
        weighted, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
    )
    return concat(body, pmod(-total, lit(10)).cast("string"))


def _card_body(value: Column) -> Column:
    return regexp_replace(value, r"\D|\d$", "")


def _is_valid_card(value: Column) -> Column:
    return _with_luhn_digit(_card_body(value)) == _extract_digits(value)


def _rewrite_card(value: Column, permute: Permutation) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    return _replace_symbols(
        value,
        let(_permute_after_prefix(_card_body(value), 1, permute), _with_luhn_digit),
    )


def _with_check_digits(value: Column, account: Column) -> Column:
    """Build an IBAN from ``account`` and the country code of ``value``, with ISO 7064 mod-97 check digits."""
    country = substring(value, 1, 2)
    symbols = split(concat(account, country, lit("00")), "")
    digits = array_join(transform(symbols, lambda symbol: conv(symbol, 36, 10)), "")
    remainder = aggregate(
        _to_digit_array(digits), lit(0), lambda acc, digit: (acc * 10 + digit) % 97
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _iban_account(value: Column) -> Column:
    return regexp_replace(value, "^.{4}| ", "")


def _is_valid_iban(value: Column) -> Column:
    return _with_check_digits(value, _iban_account(value)) == replace(value, lit(" "))


def _rewrite_iban(value: Column, permute: Permutation) -> Column:
    """Permute the account number, preserving the country code and recomputing the two check digits."""
    permuted = _permute_symbols(_iban_account(value), ALPHANUMERIC, permute)
    return _replace_symbols(
        value, let(permuted, lambda account: _with_check_digits(value, account)), r"\w"
    )


def _rewrite_ssn(value: Column, permute: Permutation) -> Column:
    """Permute an SSN within the valid ranges: no part is zero, and the area is below 900 and not 666."""

    def format_ssn(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    parts = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(permute(parts, lit([898, 99, 9999])), format_ssn)


def _is_valid_north_american_phone(value: Column) -> Column:
    return value.startswith("+1") | _extract_digits(value).rlike(
        r"[2-9]\d\d[2-9]\d{6}$"
    )


def _rewrite_north_american_phone(value: Column, permute: Permutation) -> Column:
    """Permute a number, keeping the area code and exchange each in its range: 200-999, or 0-199 (only after ``+1``)."""

    def format_phone(new: Column) -> Column:
        country = left(digits, length(digits) - 10)
        return _replace_symbols(
            value,
            format_string(
                "%s%03d%03d%04d",
                country,
                new[0] + offsets[0],
                new[1] + offsets[1],
                new[2],
            ),
        )

    digits = _extract_digits(value)
    area, exchange, line = (
        substring(digits, *span).cast("int") for span in ((-10, 3), (-7, 3), (-4, 4))
    )
    offsets = [when(code >= 200, 200).otherwise(0) for code in (area, exchange)]
    radices = [when(code >= 200, 800).otherwise(200) for code in (area, exchange)]
    return let(
        permute(
            array(area - offsets[0], exchange - offsets[1], line),
            array(*radices, lit(10_000)),
        ),
        format_phone,
    )


def _rewrite_fixed_length_phone(value: Column, permute: Permutation) -> Column:
    """Permute all but the first three digits, which contain the country code."""
    return _replace_symbols(
        value, _permute_after_prefix(_extract_digits(value), 3, permute)
    )


def _rewrite_variable_length_phone(value: Column, permute: Permutation) -> Column:
    """Permute digits after the ninth individually, so matching extra trailing digits does not alter the pseudonym."""
    digits = _extract_digits(value)
    head = substring(digits, 1, 9)
    tail = F.slice(_to_digit_array(digits), 10, 6)

    def append_tail(new_head: Column) -> Column:
        context = sort_array(array(head, new_head))
        new_tail = transform(
            tail,
            lambda digit, index: permute(array(digit), lit([10]), context, index)[0],
        )
        return concat_ws("", new_head, new_tail.cast("array<string>"))

    return _replace_symbols(
        value, let(_permute_after_prefix(head, 3, permute), append_tail)
    )


def _rewrite_ipv4_address(value: Column, permute: Permutation) -> Column:
    """Permute the octets. Each keeps its digit count, is at most 255 and has no leading zero."""
    octets = split(value, r"\.")
    offsets = transform(
        octets, lambda octet: element_at(lit([0, 10, 100]), length(octet))
    )
    radices = transform(
        octets, lambda octet: element_at(lit([10, 90, 156]), length(octet))
    )
    return array_join(
        _permute_with_offsets(
            octets.cast("array<int>"), offsets, radices, permute
        ).cast("array<string>"),
        ".",
    )


def _is_valid_ipv6_address(value: Column) -> Column:
    return regexp_count(value, lit(":")) <= 7


def _rewrite_ipv6_address(value: Column, permute: Permutation) -> Column:
    """Permute a public address in full or ``::`` form, preserving the first group, which does not identify a host."""
    return concat(
        substring(value, 1, 4),
        _permute_symbols(substr(value, lit(5)), HEXADECIMAL, permute),
    )


def _rewrite_mac_address(value: Column, permute: Permutation) -> Column:
    """Permute a MAC address written as six colon-separated or six hyphen-separated hex pairs."""
    return _permute_symbols(value, HEXADECIMAL, permute)


def _parse_date_layout(value: Column) -> tuple[Column, Column]:
    """Return a date's three fields and the indices of its year, month and day.

    Slash-separated dates are parsed as day-first only if the first field cannot be a month.
    """
    year_first = value.rlike(r"^\d{4}")
    month_first = value.rlike(r"^(?:[A-Z]|(?:0?\d|1[0-2])/)")
    order = (
        when(year_first, lit([0, 1, 2]))
        .when(month_first, lit([2, 0, 1]))
        .otherwise(lit([2, 1, 0]))
    )
    return split(value, r"\W+"), order


def _parse_year_month_day(value: Column) -> Column:
    fields, order = _parse_date_layout(value)
    month_names = lit(",".join(MONTHS))
    return transform(
        order,
        lambda i: coalesce(
            fields[i].try_cast("int"), find_in_set(fields[i], month_names)
        ),
    )


def _is_valid_year_month_day(numbers: Column) -> Column:
    parsed_date = array_join(numbers.cast("array<string>"), "-").try_cast("date")
    return parsed_date.between(FIRST_DAY, LAST_DAY).eqNullSafe(True)


def _is_valid_date(value: Column) -> Column:
    return let(_parse_year_month_day(value), _is_valid_year_month_day)


def _rewrite_date(value: Column, permute: Permutation) -> Column:
    """Map a valid date to another valid date, consistently across date formats.

    The month and day keep their digit counts, and days after the 12th stay after the 12th, so the new date is
    formatted, padded and parsed exactly like the original. An invalid date is permuted again until it is valid, which
    still gives a permutation (cycle walking; Black and Rogaway, 2002).
    """

    def cycle_walk(ymd: Column, step: Column) -> Column:
        month_range = when(ymd[1] < 10, lit([1, 9])).otherwise(lit([10, 3]))
        day_range = (
            when(ymd[2] < 10, lit([1, 9]))
            .when(ymd[2] < 13, lit([10, 3]))
            .otherwise(lit([13, 19]))
        )
        year_range = lit([FIRST_DAY.year, LAST_DAY.year - FIRST_DAY.year + 1])
        offsets, radices = (
            array(year_range[i], month_range[i], day_range[i]) for i in (0, 1)
        )
        return when((step > 1) & _is_valid_year_month_day(ymd), ymd).otherwise(
            _permute_with_offsets(ymd, offsets, radices, permute)
        )

    def format_date(new_ymd: Column) -> Column:
        def format_field(original: Column, index: Column) -> Column:
            number = new_ymd[array_position(order, index) - 1]
            padded = lpad(number.cast("string"), length(original), "0")
            return when(original.rlike(r"\d"), padded).otherwise(
                lit(list(MONTHS))[number - 1]
            )

        return _interleave(split(value, r"\w+"), transform(fields, format_field))

    fields, order = _parse_date_layout(value)
    return let(
        aggregate(
            sequence(lit(1), lit(MAX_CYCLE_WALK_STEPS)),
            _parse_year_month_day(value),
            cycle_walk,
        ),
        format_date,
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _to_digit_array(digits: Column) -> Column:
    return split(digits, "").cast("array<int>")


def _permute_with_offsets(
    numbers: Column, offsets: Column, radices: Column, permute: Permutation
) -> Column:
    permuted = permute(
        zip_with(numbers, offsets, lambda number, offset: number - offset), radices
    )
    return zip_with(permuted, offsets, lambda digit, offset: digit + offset)


def _permute_after_prefix(
    digits: Column, prefix_length: int, permute: Permutation
) -> Column:
    suffix = substr(digits, lit(prefix_length + 1))
    permuted = permute(_to_digit_array(suffix), array_repeat(lit(10), length(suffix)))
    return concat(
        substring(digits, 1, prefix_length),
        array_join(permuted.cast("array<string>"), ""),
    )


def _permute_symbols(
    text: Column, alphabets: tuple[str, ...], permute: Permutation
) -> Column:
    """Permute each symbol within its own alphabet, leaving symbols outside ``alphabets`` unchanged."""

    def find_alphabet(symbol: Column) -> Column:
        return coalesce(
            get(
                F.filter(lit(list(alphabets)), lambda chars: chars.contains(symbol)), 0
            ),
            symbol,
        )

    def permute_in_alphabets(symbol_alphabets: Column) -> Column:
        indices = zip_with(
            symbols, symbol_alphabets, lambda symbol, chars: position(symbol, chars) - 1
        )
        permuted = permute(
            indices, transform(symbol_alphabets, lambda chars: length(chars))
        )
        return array_join(
            zip_with(
                symbol_alphabets, permuted, lambda chars, i: substring(chars, i + 1, 1)
            ),
            "",
        )

    symbols = split(text, "")
    return let(transform(symbols, find_alphabet), permute_in_alphabets)


def _replace_symbols(value: Column, symbols: Column, pattern: str = r"\d") -> Column:
    """Replace each match of ``pattern`` (a digit by default) in ``value`` with the next character of ``symbols``."""
    return _interleave(split(value, pattern), split(symbols, ""))


def _interleave(separators: Column, fields: Column) -> Column:
    return array_join(
        zip_with(
            separators, fields, lambda separator, field: concat_ws("", separator, field)
        ),
        "",
    )


def _build_pattern_by_length(
    codes_by_length: dict[int, str], infix: str, symbol: str, prefix_length: int = 0
) -> str:
    alternatives = (
        f"(?:{codes.replace(' ', '|')}){infix}(?:{symbol}){{{n - prefix_length}}}"
        for n, codes in codes_by_length.items()
    )
    return "|".join(alternatives)


_EMAIL_CHARS = "A-Za-z0-9" + "".join(
    f"{chr(first)}-{chr(last)}" for first, last in LETTER_BLOCKS
)
_EMAIL = rf"[{_EMAIL_CHARS}][{_EMAIL_CHARS}_.%+-]{{0,63}}+@(?:[{_EMAIL_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
_IBAN = _build_pattern_by_length(IBAN_LENGTHS, r"\d\d", r" ?[A-Z\d]", 4)
_PHONE_DIGIT = r"[ .-]?\d"
_NORTH_AMERICAN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
_CARD = r"(?:\d{12,18}(?!\.\d)|\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5}))"
_HEX = "[0-9A-Fa-f]"
_GROUP = f"(?::{_HEX}{{1,4}})"
_IPV6 = f"[23]{_HEX}{{3}}(?:{_GROUP}{{7}}|{_GROUP}{{0,5}}:{_GROUP}{{1,6}})"
_MAC = rf"(?=..[:-])(?=[A-Fa-f:-]{{0,16}}\d){_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = f"(?:{'|'.join(MONTHS)})"
DATE_STYLES = (
    r"\d{4}-\d\d?-\d\d?",
    r"\d{4}/\d\d?/\d\d?",
    r"\d\d?/\d\d?/\d{4}",
    r"\d\d?\.\d\d?\.\d{4}(?!\.\d)",
    rf"\d\d? {_MONTH} \d{{4}}",
    rf"{_MONTH} \d\d?, \d{{4}}",
)

# In priority order: if several formats are valid at the same position, the first is used.
FORMATS = (
    PiiFormat("email", MARKED, _EMAIL, _rewrite_email),
    PiiFormat(
        "iban", MARKED, rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})", _rewrite_iban, _is_valid_iban
    ),
    PiiFormat("ipv6", PUNCTUATED, _IPV6, _rewrite_ipv6_address, _is_valid_ipv6_address),
    PiiFormat("mac", PUNCTUATED, _MAC, _rewrite_mac_address),
    PiiFormat(
        "phone",
        LOOSE,
        _NORTH_AMERICAN,
        _rewrite_north_american_phone,
        _is_valid_north_american_phone,
    ),
    PiiFormat(
        "phone",
        MARKED,
        rf"\+(?:{_build_pattern_by_length(PHONE_LENGTHS, '', _PHONE_DIGIT)})",
        _rewrite_fixed_length_phone,
    ),
    PiiFormat(
        "phone",
        MARKED,
        rf"\+[2-9](?:{_PHONE_DIGIT}){{8,14}}(?![./:-]\d)",
        _rewrite_variable_length_phone,
    ),
    PiiFormat("card", MARKED, f"[3-6]{_CARD}", _rewrite_card, _is_valid_card),
    PiiFormat("card", LOOSE, f"[2789]{_CARD}", _rewrite_card, _is_valid_card),
    PiiFormat(
        "ssn",
        PUNCTUATED,
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}",
        _rewrite_ssn,
    ),
    PiiFormat(
        "ipv4", PUNCTUATED, rf"{_BYTE}(?:\.{_BYTE}){{3}}(?!\.\d)", _rewrite_ipv4_address
    ),
    PiiFormat("date", PUNCTUATED, "|".join(DATE_STYLES), _rewrite_date, _is_valid_date),
)
