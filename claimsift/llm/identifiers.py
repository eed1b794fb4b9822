"""Detect direct identifiers (PII) in text: e-mail addresses, IPv4 addresses, card numbers and phone numbers.

Matches of each identifier type are leftmost and non-overlapping, and those that fail validation are dropped.
The possessive quantifiers and look-behinds do not change the matches. They prevent quadratic run time
and stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsift.llm.expressions import let, find_match_spans

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


class IdentifierType(NamedTuple):
    """A detection rule. ``hint`` is a cheap prefilter regex that must match; ``identity`` normalises matched values."""

    name: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        F.lower,
    ),
    IdentifierType(
        "ip",
        r"\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        F.lower,
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11}",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def identifier_type_from_phrases(name: str, phrases: Sequence[str]) -> IdentifierType:
    """Create an identifier type that matches the given names or phrases as whole words, ignoring case."""
    if not phrases or not all(phrases):
        raise ValueError("List at least one phrase, and no empty ones")
    longest_first = sorted(phrases, key=len, reverse=True)
    literals = "|".join(
        "".join(f"\\x{{{ord(character):x}}}" for character in phrase)
        for phrase in longest_first
    )
    pattern = f"(?iu)(?<![{TERM_CHARACTERS}])(?:{literals})(?![{TERM_CHARACTERS}])"
    return IdentifierType(name, pattern, pattern, _always_valid, F.lower)


def find_identifiers(
    text: Column, identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return an array of ``(start, rank, end, kind, entity)`` matches, sorted by start, then ``identifier_types`` order."""

    def find_matches(rank: int, identifier_type: IdentifierType) -> Column:
        def to_identifier_struct(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(identifier_type.name).alias("kind"),
                F.concat(
                    F.lit(f"{identifier_type.name}:"),
                    identifier_type.identity(match["value"]),
                ).alias("entity"),
            )

        valid_matches = F.filter(
            find_match_spans(text, identifier_type.pattern),
            lambda match: identifier_type.is_valid(match["value"]),
        )
        return F.when(
            text.rlike(identifier_type.hint),
            F.transform(valid_matches, to_identifier_struct),
        ).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                find_matches(rank, identifier_type)
                for rank, identifier_type in enumerate(identifier_types)
            )
        )
    )
