"""Column expressions that generate surrogates preserving a value's kind, script and format."""

from __future__ import annotations

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.llm.entities import CASE_INSENSITIVE_KINDS, GROUPED_KINDS
from tilth.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Maps each pattern, matched against a lowercased character, to its replacement alphabet.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстш",
    "[αεηιουωά-ίό-ώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρστφ",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHangul}": _char_range("가", "힣")[::112],
    r"\p{IsHan}": _char_range("一", "龥")[::200],
    r"\p{L}": string.ascii_lowercase,
}
_HEX_DIGITS = string.hexdigits[:16]

# Prefixes and suffixes to preserve per kind, as they identify an entity's type, not its owner.
_PRESERVED_PREFIXES = {
    "phone": r"^(?:[17]|\d\d)",
    "card": r"^(?:3[47]|\d)",
    "iban": "^.{4}",
    "access_key": "^.{4}",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "surname": f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$",
}


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def surrogate_given_name(key: bytes, name: Column) -> Column:
    """Map a name to its successor in a keyed cycle of names with the same script and gender."""
    names, successors = [], []
    for pool in GIVEN_NAMES.values():
        cycle = sorted(pool, key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.try_element_at(F.map_from_arrays(F.lit(names), F.lit(successors)), name)


def extract_preserved_affixes(entity: Column, kind: Column) -> tuple[Column, Column]:
    """Return the prefix and suffix a surrogate keeps, such as a country code or gendered ending."""

    def extract_affix(patterns: dict[str, str]) -> Column:
        cases = [
            F.when(kind == k, F.regexp_extract(entity, p, 0))
            for k, p in patterns.items()
        ]
        return F.coalesce(*cases, F.lit(""))

    return extract_affix(_PRESERVED_PREFIXES), extract_affix(_PRESERVED_SUFFIXES)


def scramble_characters(value: Column, seed: Column) -> Column:
    """Randomize letters and digits, preserving script, case and class. Hex values remain hex."""

    def replace_character(character: Column, index: Column, alphabet: Column) -> Column:
        replacement = F.substring(
            alphabet, _draw(seed, index, F.length(alphabet)) + 1, 1
        )
        return F.coalesce(_match_case(character, replacement), character)

    def scramble_hex(character: Column, index: Column) -> Column:
        return replace_character(
            character, index, F.when(character != ":", _HEX_DIGITS)
        )

    def scramble_text(character: Column, index: Column) -> Column:
        cases = [
            F.when(F.lower(character).rlike(p), letters)
            for p, letters in _ALPHABETS.items()
        ]
        return replace_character(character, index, F.coalesce(*cases))

    characters = _split_characters(value)
    is_hex = value.rlike(r"(?i)^(?=.*\d)(?=.*[a-f:])[\da-f:]+$")
    scrambled = F.when(is_hex, F.transform(characters, scramble_hex))
    return F.array_join(scrambled.otherwise(F.transform(characters, scramble_text)), "")


def surrogate_ipv4(address: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address with the same number of digits per octet as ``address``."""

    def replace_octet(octet: Column, index: Column) -> Column:
        min_value = F.element_at(F.lit([1, 10, 100]), F.length(octet))
        n_choices = F.element_at(F.lit([9, 90, 155]), F.length(octet))
        return (min_value + _draw(seed, index, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with the Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(_split_characters(F.reverse(payload)), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def with_iban_check_digits(iban: Column) -> Column:
    """Recompute the check digits so that the IBAN passes mod-97 validation."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the grouping and case of the mention it replaces."""
    separators = F.split(mention, "[0-9A-Z]")
    characters = _split_characters(F.right(surrogate, F.size(separators) - 1))
    grouped = F.zip_with(
        separators, characters, lambda sep, char: F.concat_ws("", sep, char)
    )
    case_matched = F.zip_with(
        _split_characters(mention), _split_characters(surrogate), _match_case
    )
    return (
        F.when(kind.isin(GROUPED_KINDS), F.array_join(grouped, ""))
        .when(
            ~kind.isin(CASE_INSENSITIVE_KINDS) | (mention == F.lower(mention)),
            surrogate,
        )
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.array_join(case_matched, ""))
    )


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _draw(seed: Column, index: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), n_choices).cast("int")


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)
