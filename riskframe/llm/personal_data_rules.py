"""Regex recognizers that find PII candidates in text, and labeling functions that vote on them.

A candidate is a struct with its ``kind``, the matched ``text``, and the context ``before`` and ``after`` it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from riskframe.llm.expressions import let

# Gazetteers of common values in English, French, German and Spanish.
_GIVEN_NAMES = (
    "alice ana andrew anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma "
    "george hans helen isabel jacques james jane javier jean jennifer jessica john jose josé joseph juan julia "
    "karen klaus laura linda lisa luis manuel maria maría marie mary matthew michael michel nancy olivia patricia "
    "paul peter petra pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
_SURNAMES = (
    "anderson becker bernard brown clark davis doe dubois dupont durand fernandez fernández fischer garcia garcía "
    "gonzalez gonzález harris hernandez jackson johnson jones lee leroy lopez lópez martin martinez martínez meyer "
    "miller moore moreau müller nguyen patel perez pérez robinson rodriguez rodríguez sanchez schmidt schneider "
    "smith taylor thompson wagner walker wang weber williams wilson"
)
_NON_PERSON_WORDS = (
    "airport association avenue bank bridge city college company corporation county foundation hospital hotel inc "
    "institute library licence license ltd museum park prize public road school square street university"
)
_STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
_TOP_LEVEL_DOMAINS = "ca ch com de edu es eu fr gov info io it net nl org uk"
_ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support webmaster"
)
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 86 91"
_CARD_ISSUERS = "22 27 34 35 36 37 4 51 52 53 54 55 6011 62 65"

# Preceding words that suggest each kind of PII (positive) or a false positive (negative).
_POSITIVE_CONTEXT_WORDS = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "client host ip logged visitor",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "security ssn taxpayer",
    "iban": "account bank compte cuenta iban konto transfer",
    "address": "address adresse deliver lives resides ship",
    "name": "contact dear dr frau hello herr hi madame monsieur mr mrs ms name patient prof señor señora signed",
}
_NEGATIVE_CONTEXT_WORDS = "build chapter figure invoice isbn order part release section serial sku table ticket version"
_SENTENCE_OPENERS = (
    "a an and ask at but by for from in on the then this to today when with yesterday"
)


def _alternation_pattern(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex whose leftmost matches are PII candidates. It only runs on texts that match the ``hint`` prefilter.

    A base recognizer's match that passes ``is_valid_base`` is treated as PII regardless of the labelers' votes.
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    is_base: bool = False


_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows without changing the matches.
RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        True,
    ),
    PatternRecognizer(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_base=True
    ),
    PatternRecognizer("card", r"[0-9](?:[ -]?[0-9])++", is_base=True),
    PatternRecognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    PatternRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at",
    ),
    PatternRecognizer(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|[ .][0-9])",
    ),
    PatternRecognizer("national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    PatternRecognizer(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    PatternRecognizer(
        "address", rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"
    ),
    PatternRecognizer(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!{_alternation_pattern(_POSITIVE_CONTEXT_WORDS['name'] + ' ' + _SENTENCE_OPENERS)} )"
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}",
        r" (?<=\p{Ll} )\p{Lu}",
    ),
)
KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_base)


def _vote_by_kind(candidate: Column, **votes: Column) -> Column:
    """Return the vote for the candidate's kind, or null if none is given."""
    return coalesce(
        *(when(candidate["kind"] == kind, vote) for kind, vote in votes.items())
    )


def _vote_by_regex(
    text: Column, yes: str | None = None, no: str | None = None
) -> Column:
    """Return false if the ``no`` pattern matches, otherwise true if ``yes`` matches, otherwise null."""
    cases = [
        when(text.rlike(pattern), vote)
        for pattern, vote in ((no, False), (yes, True))
        if pattern
    ]
    return coalesce(*cases)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (1 + index % 2),
            lambda value: when(value > 9, value - 9).otherwise(value),
        )

    weighted_digits = transform(split(reverse(_extract_digits(text)), ""), weight_digit)
    return (
        aggregate(weighted_digits, lit(0), lambda total, value: total + value) % 10 == 0
    )


def _passes_mod_97(text: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char <= "9", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(replace(text, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(text: Column) -> Column:
    return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}+$")


def _has_phone_length(text: Column) -> Column:
    return length(_extract_digits(text)).between(9, 15)


def is_worth_a_vote(candidate: Column) -> Column:
    """Return false for card candidates with too few or too many digits, which are common."""
    return (candidate["kind"] != "card") | length(
        _extract_digits(candidate["text"])
    ).between(12, 19)


def is_valid_base(candidate: Column) -> Column:
    """Check that a candidate comes from a base recognizer and passes validation for its kind.

    Assumes the candidate has already passed ``is_worth_a_vote``.
    """
    text = candidate["text"]
    checks = {
        "ip": _has_valid_octets(text),
        "card": _passes_luhn(text),
        "phone": _has_phone_length(text),
    }
    return when(
        candidate["is_base"], _vote_by_kind(candidate, email=lit(True), **checks)
    ).otherwise(False)


def _vote_on_format(candidate: Column) -> Column:
    text = candidate["text"]
    return _vote_by_kind(
        candidate,
        email=text.rlike("[A-Za-z]{2}$"),
        ip=_has_valid_octets(text),
        card=_vote_by_regex(text, yes="^[0-9]{4}([ -])[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}$"),
        phone=_has_phone_length(text) & _vote_by_regex(text, yes="^[+(0]|-"),
        national_id=~text.rlike("^(?:000|666|9)|-00-|-0000"),
    )


def _vote_on_checksum(candidate: Column) -> Column:
    return _vote_by_kind(
        candidate,
        card=_passes_luhn(candidate["text"]),
        iban=_passes_mod_97(candidate["text"]),
    )


def _vote_on_lookalike(candidate: Column) -> Column:
    text = candidate["text"]
    placeholder_or_date = r"^\W*+([0-9])(?:\W*+\1)++$|^(?:19|20)[0-9]{2}[ .-](?:[01][0-9]|(?:19|20)[0-9]{2})[ .-]|[ .]000$"
    reserved_ip = r"^(?:0|10|127|255|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."
    return when(
        candidate["kind"] == "ip", _vote_by_regex(text, no=reserved_ip)
    ).otherwise(_vote_by_regex(text, no=placeholder_or_date))


def _vote_on_prefix(candidate: Column) -> Column:
    text = candidate["text"]
    return _vote_by_kind(
        candidate,
        email=_vote_by_regex(
            text, no=rf"^{_alternation_pattern(_ROLE_MAILBOXES)}[@ \[(]"
        ),
        card=text.rlike(f"^{_alternation_pattern(_CARD_ISSUERS)}"),
        phone=_vote_by_regex(text, yes=rf"^\+{_alternation_pattern(_CALLING_CODES)}"),
        iban=text.rlike(f"^{_alternation_pattern(_IBAN_COUNTRIES)}"),
        name=_vote_by_regex(text, yes=f"(?:^| ){_alternation_pattern(_GIVEN_NAMES)} "),
    )


def _vote_on_suffix(candidate: Column) -> Column:
    text = candidate["text"]
    return _vote_by_kind(
        candidate,
        email=_vote_by_regex(
            text, yes=rf"\W{_alternation_pattern(_TOP_LEVEL_DOMAINS)}$"
        ),
        address=text.rlike(f" {_alternation_pattern(_STREET_TYPES)}(?: |$)"),
        name=_vote_by_regex(
            text,
            yes=f" {_alternation_pattern(_SURNAMES)}(?: |$)",
            no=f"(?:^| ){_alternation_pattern(_NON_PERSON_WORDS)}(?: |$)",
        ),
    )


def _preceding_context_pattern(words: str) -> str:
    """Build a regex that matches any of ``words`` followed by at most two more words at the end of the text."""
    return rf"(?U)\b{_alternation_pattern(words)}\b(?:\W++\w++){{0,2}}\W*$"


def _vote_on_positive_context(candidate: Column) -> Column:
    before = candidate["before"]
    return _vote_by_kind(
        candidate,
        **{
            kind: _vote_by_regex(before, yes=_preceding_context_pattern(words))
            for kind, words in _POSITIVE_CONTEXT_WORDS.items()
        },
    )


def _vote_on_negative_context(candidate: Column) -> Column:
    return _vote_by_regex(
        candidate["before"], no=_preceding_context_pattern(_NEGATIVE_CONTEXT_WORDS)
    )


@dataclass(frozen=True)
class Labeler:
    """A noisy labeling function that votes on a candidate: true for PII, false for non-PII, null to abstain."""

    name: str
    family: str
    verdict: Callable[[Column], Column]


LABELERS = (
    Labeler("well_formed", "regex", _vote_on_format),
    Labeler("check_digits", "regex", _vote_on_checksum),
    Labeler("lookalike", "regex", _vote_on_lookalike),
    Labeler("known_start", "gazetteer", _vote_on_prefix),
    Labeler("known_end", "gazetteer", _vote_on_suffix),
    Labeler("cue", "context", _vote_on_positive_context),
    Labeler("counter_cue", "context", _vote_on_negative_context),
)
