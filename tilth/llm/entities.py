"""Column expressions that detect, classify and normalize PII mentions in text.

Structured values are detected by regex. A person's name is detected by a title or known given name
followed by a capitalised word; the words of that name, and all known given names, are then also
matched individually in the same text. Names with neither cue, and names in scripts without capital
letters, are not detected.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.llm.person_names import GIVEN_NAMES, TITLES

ALL_GIVEN_NAMES = list(chain.from_iterable(GIVEN_NAMES.values()))

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"

# Java regexes for structured values. The first match determines the entity kind. Check digits and
# issuers are not validated, since a mistyped number leaks nearly as much information.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "ipv6": rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}"
    rf"|(?:{_HEXTET}:){{0,4}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}{_WORD_END}",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "ssn": r"\d{3}-\d\d-\d{4}(?!\d)",
    "phone": r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ .()-]{0,2}\d){7,14})(?!\d)",
    "iban": rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_WORD_END}",
    "access_key": r"A[KS]IA[A-Z\d]{16}|gh[opsu]_[A-Za-z\d]{36}",
}

# Entity kinds normalized by stripping separators (spaces, dashes, brackets) or by lowercasing.
GROUPED_KINDS = ["card", "ssn", "phone", "iban"]
CASE_INSENSITIVE_KINDS = ["email", "ipv6", "given_name", "surname"]

_SECRET_PATTERN = (
    r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?)"""
    r"""[^\s"']{5,}[\p{L}\p{N}]"""
)
_STRUCTURED_ENTITY_PATTERN = "|".join([_SECRET_PATTERN, *ENTITY_PATTERNS.values()])
_NAME_PATTERN = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,39}+"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME_PATTERN = "|".join(name.title() for name in ALL_GIVEN_NAMES)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{_TITLE_PATTERN}){{1,3}}|(?:{_GIVEN_NAME_PATTERN}) )"
    rf"{_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}{_WORD_END}"
)


def contains_pii(text: Column) -> Column:
    """Return whether ``text`` contains any PII, or false if it is null."""
    return F.coalesce(
        text.rlike(f"{_WORD_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{_PERSON_PATTERN})"),
        F.lit(False),
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex matching structured values and each word of the names in ``text``.

    If the text contains a name, every known given name is matched for replacement. Otherwise, an
    unreplaced name could collide with another name's surrogate, conflating two people.
    """
    person_names = F.regexp_extract_all(text, F.lit(_WORD_START + _PERSON_PATTERN), 0)
    name_parts = F.flatten(
        F.transform(person_names, lambda name: F.split(name, r"\.? |-"))
    )
    name_parts = F.array_join(F.array_except(name_parts, F.lit(TITLES)), "|")
    given_names_pattern = F.lit(
        f"|{_GIVEN_NAME_PATTERN}|{_GIVEN_NAME_PATTERN.upper()}){_WORD_END}"
    )
    names_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?:"),
        name_parts,
        F.lit("|"),
        F.upper(name_parts),
        given_names_pattern,
    )
    pattern_prefix = F.lit(f"{_WORD_START}(?:{_STRUCTURED_ENTITY_PATTERN}")
    return F.concat_ws(
        "", pattern_prefix, F.when(name_parts != "", names_pattern), F.lit(")")
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as an ``ENTITY_PATTERNS`` key, ``given_name``, ``surname`` or ``secret``."""
    structured_kinds = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in ENTITY_PATTERNS.items()
    ]
    name_kind = F.when(F.lower(mention).isin(ALL_GIVEN_NAMES), "given_name").otherwise(
        "surname"
    )
    is_name = mention.rlike(rf"^(?:{_NAME_PATTERN}|[\p{{Lu}}']+)$")
    return F.coalesce(*structured_kinds, F.when(is_name, name_kind), F.lit("secret"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by all mentions of the same entity."""
    stripped = F.regexp_replace(mention, "[^0-9A-Z]", "")
    return (
        F.when(
            (kind == "phone") & ~mention.startswith("+"), F.concat(F.lit("1"), stripped)
        )
        .when(kind.isin(GROUPED_KINDS), stripped)
        .when(kind.isin(CASE_INSENSITIVE_KINDS), F.lower(mention))
        .otherwise(mention)
    )
