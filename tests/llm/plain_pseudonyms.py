"""Pure-Python reference for pseudonymizing numeric formats. Checks every candidate span against every format."""

import hashlib
import re
from datetime import date, datetime
from itertools import combinations

IBAN_LENGTHS = {"BE": 16, "DE": 22, "ES": 24}
# Maps each date format to the order of its year, month and day fields.
DATE_STYLES = {
    "%Y-%m-%d": "ymd",
    "%Y/%m/%d": "ymd",
    "%m/%d/%Y": "mdy",
    "%d/%m/%Y": "dmy",
    "%d.%m.%Y": "dmy",
}


def feistel_encrypt(
    digits: list[int], radices: list[int], key: str, tweak: str
) -> list[int]:
    """Encrypt the digits with ten Feistel rounds, alternating between even and odd positions."""
    state = list(digits)
    for round_index in range(10):
        round_input = str(radices + state[1 - round_index % 2 :: 2])
        for position in range(round_index % 2, len(state), 2):
            digest = hashlib.sha256(
                f"{key}|{tweak}|{round_index}|{position}|{round_input}".encode()
            ).hexdigest()
            state[position] = (state[position] + int(digest[:15], 16)) % radices[
                position
            ]
    return state


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def pseudonymize_date(original: date, key: str) -> date:
    months = next(
        bucket for bucket in (range(1, 10), range(10, 13)) if original.month in bucket
    )
    days = next(
        bucket
        for bucket in (range(1, 10), range(10, 13), range(13, 32))
        if original.day in bucket
    )
    ranges = [range(1900, 2100), months, days]
    state = list(
        map(range.index, ranges, (original.year, original.month, original.day))
    )
    while True:
        state = feistel_encrypt(state, list(map(len, ranges)), key, "date")
        try:
            return date(*map(range.__getitem__, ranges, state))
        except ValueError:
            continue


def pseudonymize_value(value: str, key: str) -> tuple[int, str] | None:
    """Return the format confidence and the pseudonym, or None if the value is not valid in any format."""
    digits = re.sub(r"\D", "", value)

    def encrypt_digits(plaintext: str, tweak: str) -> str:
        return "".join(
            map(
                str,
                feistel_encrypt(
                    list(map(int, plaintext)), [10] * len(plaintext), key, tweak
                ),
            )
        )

    def replace_digits(new_digits: str) -> str:
        return re.sub(r"\d", "{}", value).format(*new_digits)

    if (
        re.fullmatch(r"[A-Z]{2}\d\d( ?\d)+", value)
        and IBAN_LENGTHS[value[:2]] == len(digits) + 2
    ):
        candidates = (
            replace_digits(f"{checksum:02d}{encrypt_digits(digits[2:], 'iban')}")
            for checksum in range(2, 99)
        )
        return (
            (2, next(filter(passes_mod_97, candidates)))
            if passes_mod_97(value)
            else None
        )
    if re.fullmatch(r"(1[ .-]?)?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}", value):
        parts = [int(digits[-10:-7]) - 200, int(digits[-7:-4]) - 200, int(digits[-4:])]
        area, exchange, line = feistel_encrypt(parts, [800, 800, 10_000], key, "phone")
        return 0, replace_digits(
            f"{digits[:-10]}{area + 200}{exchange + 200}{line:04d}"
        )
    if re.fullmatch(r"\+44( ?\d){10}", value):
        return 2, replace_digits(digits[:3] + encrypt_digits(digits[3:], "phone"))
    if re.fullmatch(
        r"(?=[2-9])(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4})", value
    ) and passes_luhn(value):
        candidates = (
            replace_digits(
                f"{digits[0]}{encrypt_digits(digits[1:-1], 'card')}{checksum}"
            )
            for checksum in range(10)
        )
        return 2 * (value[0] in "3456"), next(filter(passes_luhn, candidates))
    for date_format, field_order in DATE_STYLES.items():
        try:
            parsed = datetime.strptime(value, date_format)
        except ValueError:
            continue
        if 1900 <= parsed.year < 2100 and " " not in value:
            new_fields, widths = dict(
                zip("ymd", pseudonymize_date(parsed, key).timetuple())
            ), map(len, re.findall(r"\d+", value))
            return 1, replace_digits(
                "".join(
                    str(new_fields[field]).zfill(width)
                    for field, width in zip(field_order, widths)
                )
            )
    return None


def pseudonymize_text(text: str, key: str) -> str:
    boundaries = [match.start() for match in re.finditer(r"\b|\+", text)]
    spans = combinations(sorted(set(boundaries)), 2)
    matches = [
        (start, stop, *replacement)
        for start, stop in spans
        if (replacement := pseudonymize_value(text[start:stop], key))
    ]
    result, cursor = "", 0
    for start, stop, confidence, pseudonym in matches:
        if start >= cursor and not any(
            start < other_start < stop and other_confidence > confidence
            for other_start, _, other_confidence, _ in matches
        ):
            result = result + text[cursor:start] + pseudonym
            cursor = stop
    return result + text[cursor:]
