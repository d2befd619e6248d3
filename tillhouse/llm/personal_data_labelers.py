"""Candidate patterns for personal data, and the regex, gazetteer and context labelers.

Patterns use Java regex syntax. They use possessive quantifiers and start only at run boundaries, so
matching a long run of digits or letters takes linear time and does not grow the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret", "name")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(character: Column, position: Column) -> Column:
        product = (F.ascii(character) - ord("0")) * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    octet_pattern = r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d?)$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card(value: Column) -> Column:
    """Apply the Luhn check. Valid numbers under 16 digits return null, deferring to the labelers."""
    return when(~_passes_luhn(value), False).when(
        length(_extract_digits(value)) >= 16, True
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


class CandidatePattern(NamedTuple):
    """A regex whose leftmost non-overlapping matches are candidates of the given kind."""

    kind: str
    pattern: str
    # Cheap prefilter regex; text that does not match it cannot contain a candidate.
    hint: str = "[0-9]"
    # Definitively labels a candidate as personal data or not; null defers to the labelers.
    rule: Callable[[Column], Column] = lambda _: lit(None).cast("boolean")


_AT = r" ?[\[({](?i:at)[\])}] ?"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_TITLE = (
    r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Dear|Hello|Contact|Signed)"
)
_NAME_WORD = rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLE})"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        rule=lambda _: lit(True),
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", rule=_is_ip),
    CandidatePattern(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        rule=_is_card,
    ),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", rule=_is_phone),
    CandidatePattern(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        hint=r"[\[({]",
    ),
    CandidatePattern(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){3,7}+\p{XDigit}{1,4}+(?![\w:])",
        hint=":",
    ),
    CandidatePattern(
        "phone",
        r"(?=[(0-9])(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?!\w)",
    ),
    CandidatePattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidatePattern("ssn", r"[0-9](?<!\w.)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?!\w)"),
    CandidatePattern(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
    CandidatePattern("name", rf"{_NAME_WORD} {_NAME_WORD}(?:-{_NAME_WORD})?", hint=" "),
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names in English, Spanish, French and German.
GIVEN_NAMES = """Alice Ana Andreas Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles
    Claire Daniel David Elena Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier
    Jean Jennifer John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Maria
    María Marie Mary Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Peter
    Pierre Richard Robert Sabine Sarah Sofía Sophie Stefan Susan Thomas Ursula William Wolfgang"""
# Words indicating that a capitalised word pair is a place or an organisation.
PLACE_WORDS = """Airport Avenue Bank Bay City College Company Corp County GmbH Hospital Hotel Inc
    Island Lake Ltd Museum Park River Road School Square Station Street University"""
# Top-level domains common in email addresses.
MAIL_DOMAINS = "ar at be ca ch com de edu es eu fr gov info io it mx net nl org uk"
# Common IBAN country codes.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE TR"
# Well-known access key prefixes.
KEY_PREFIXES = "AIza AKIA ASIA gh[opsu]_ github_pat_ glpat- hf_ sk- sk_live_ xox[abp]-"

# Strict formats of real values, by kind.
STRICT_PATTERNS = {
    "email": _AT,
    "ip": r"^(?:\p{XDigit}++:){7}\p{XDigit}++$|^\p{XDigit}{4}:.*::",
    "card": r"^(?:[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}|[0-9]{4}(?:[ -][0-9]{4}){3})$",
    "phone": r"^(?:\+|\([0-9]++\) ?[0-9]++[ -]|[0-9]{3}([.-])[0-9]{3}\1)",
    "iban": r"^(?:\w{4} ){3}",
    "ssn": r"^[0-9]{3}-[0-9]{2}-",
    "secret": r"^\p{XDigit}{32,}+$|^[A-Z0-9]{20}$|^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z]).{32}",
}
# Gazetteer patterns for known personal and non-personal values, by kind.
KNOWN_VALUE_PATTERNS = {
    "email": rf"\b{_any_of(MAIL_DOMAINS)}$",
    "ip": r"^[23]\p{XDigit}{3}:",
    "card": r"^(?:4|5[1-5]|3[04678]|6011|65)",
    "phone": r"^\+(?:1|3[0-9]|4[0-9]|5[1-8])",
    "iban": f"^{_any_of(IBAN_COUNTRIES)}",
    "secret": f"^{_any_of(KEY_PREFIXES)}",
    "name": f"^{_any_of(GIVEN_NAMES)} ",
}
NON_PERSONAL_PATTERNS = {
    "ip": r"(?i)^(?:fe80|ff0.|2001:db8):",
    "phone": r"^\(?0?8(?:00|88|77|66)\b",
    "ssn": r"^(?:000|666|9)|[ -]00[ -]|0000$",
    "name": rf"\b{_any_of(PLACE_WORDS)}\b",
}


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})[^\n]{{0,16}}\z"


# Context keywords that precede or follow a value, by kind.
CUES_BEFORE = {
    "email": _preceding_cue_pattern("contact correo courriel e-?mail mail reach write"),
    "ip": _preceding_cue_pattern("address client host ip ipv6 server"),
    "card": _preceding_cue_pattern(
        "amex card carte karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _preceding_cue_pattern(
        "call cell fax mobile phone tel telefon teléfono téléphone"
    ),
    "iban": _preceding_cue_pattern("account compte cuenta iban konto"),
    "ssn": _preceding_cue_pattern("security ssn taxpayer"),
    "secret": _preceding_cue_pattern(
        "apikey bearer credential key passwd password secret token"
    ),
    "name": rf"\b(?:{_TITLE}\.?|[Nn]ame(?: is|:)|[Rr]egards,|[Ss]incerely,)\s\z",
}
CUES_AFTER = {
    "ip": r"^\]:[0-9]|^ port\b",
    "card": r"(?i)^\W{1,3}(?:cvc|cvv|exp|valid)",
    "phone": r"(?i)^\W{1,3}(?:ext|home|mobile|office|work)\b",
    "name": r"^(?:,? (?:aged|born|said|says|wrote)\b| <\w)",
}
# Context keywords that indicate a non-personal number or identifier, for all kinds.
NEGATIVE_CUE_BEFORE = (
    r"(?i)\b(?:build|checksum|commit|hash|invoice|isbn|md5|order|serial|sha\d*|sku|version)"
    r"(?: no| number| id)?\W{1,4}\z"
)
NEGATIVE_CUE_AFTER = rf"^ (?:{_any_of(PLACE_WORDS)}|bytes|EUR|kg|km|units|USD)\b"
# Placeholder values used in forms and manuals.
PLACEHOLDER = r"(?i)(\w)(?:\W?\1){7}|example|1\W?2\W?3\W?4\W?5\W?6\W?7\W?8\W?9|your[_-]"


def votes(
    kind: Column, value: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 (personal), -1 (non-personal) or 0 (abstain)."""

    def matches(text: Column, patterns: dict[str, str]) -> Column:
        conditions = (
            (kind == name) & text.rlike(pattern) for name, pattern in patterns.items()
        )
        return reduce(lambda acc, condition: acc | condition, conditions)

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    in_longer_number = before.rlike(r"[0-9][./-]\z") | after.rlike(r"^[./-][0-9]")
    passes_checksum = when(kind == "card", _passes_luhn(value)).when(
        kind == "iban", _passes_mod_97(value)
    )
    return {
        "form": vote(
            matches(value, STRICT_PATTERNS), value.rlike(PLACEHOLDER) | in_longer_number
        ),
        "checksum": vote(passes_checksum, ~passes_checksum),
        "gazetteer": vote(
            matches(value, KNOWN_VALUE_PATTERNS), matches(value, NON_PERSONAL_PATTERNS)
        ),
        "words_before": vote(
            matches(before, CUES_BEFORE), before.rlike(NEGATIVE_CUE_BEFORE)
        ),
        "words_after": vote(
            matches(after, CUES_AFTER), after.rlike(NEGATIVE_CUE_AFTER)
        ),
    }


def traits(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """Return a candidate's additional classifier features, each encoded as 1 or 0."""
    features = {
        "constant": lit(True),
        "long": length(value) > 18,
        "grouped": value.rlike("[ -]"),
        "quoted": before.rlike("[\"']\\z") & after.rlike("^[\"']"),
        "assigned": before.rlike("[:=] ?[\"']?\\z"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
