"""Spans that may be personal data, with features of their form and context. Built-in functions only."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm.spans import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")


class CandidatePattern(NamedTuple):
    """A pattern whose leftmost matches are candidates; those of a ``standard`` one are certain if they are valid.

    It runs only on texts that hold one of the ``hints``, or a digit if there are none.
    """

    kind: str
    pattern: str
    standard: bool = False
    hints: tuple[str, ...] = ()


# Look-behinds and possessive quantifiers change no match here. They keep the search linear, and its stack
# shallow, on very long runs of letters or digits.
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) |\.)"
_COUNTRY_AND_AREA = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
_OBFUSCATED_AT_HINTS = ("at]", "at)", "AT]", "AT)", " at ", " AT ", " @ ")

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"{_EMAIL_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
        ("@",),
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", True),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidatePattern(
        "email",
        rf"{_EMAIL_LOCAL_PART}{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        hints=_OBFUSCATED_AT_HINTS,
    ),
    CandidatePattern(
        "ip", rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidatePattern(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./_-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidatePattern(
        "phone", rf"(?<![0-9]){_COUNTRY_AND_AREA}(?:[ ./-]?[0-9]{{3,4}}){{2}}(?![0-9])"
    ),
    CandidatePattern("phone", r"(?<![0-9])0[0-9](?:[ .-][0-9]{2}){4}(?![0-9])"),
)

# Words that announce each kind of personal data, and words that announce some other number.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": "ip|host|client|address|login",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|telephone|telefon|teléfono|tel|call|mobile|cell|fax",
}
NEGATIVE_KEYWORDS = (
    "order|invoice|isbn|serial|version|ref|tracking|total|price|timestamp|mac"
)
CONTEXT_CHARACTERS = 24


def extract_candidates(text: Column) -> Column:
    """All generators' matches, which may overlap: ``kind``, ``start``, ``stop``, ``certain`` and ``features``."""

    def search(has_digit: Column) -> Column:
        searches = []
        for number, (kind, pattern, standard, hints) in enumerate(CANDIDATE_PATTERNS):
            is_promising = (
                reduce(operator.or_, map(text.contains, hints)) if hints else has_digit
            )
            fields = {
                "number": lit(number),
                "kind": lit(kind),
                "standard": lit(standard),
                "matches": regexp_extract_all(text, lit(pattern), 0),
                "pattern": lit(pattern),
            }
            searches.append(when(is_promising, _struct(**fields)))
        return F.filter(array(*searches), lambda found: size(found.matches) > 0)

    def with_gaps(found: Column) -> Column:
        return found.withField("gaps", split(text, found.pattern))

    return flatten(
        transform(transform(let(text.rlike("[0-9]"), search), with_gaps), _place)
    )


def _place(found: Column) -> Column:
    """Locate one generator's matches by adding up their lengths and those of the gaps before them."""

    def describe(stop: Column, i: Column) -> Column:
        value = found.matches[i]
        before = right(found.gaps[i], lit(CONTEXT_CHARACTERS))
        after = left(found.gaps[i + 1], lit(2))
        return let(
            let(
                lower(before),
                lambda context: _extract_features(found, value, context, after),
            ),
            lambda features: _struct(
                kind=found.kind,
                start=stop - length(value),
                stop=stop,
                certain=found.standard & (features.valid == 1),
                features=features,
            ),
        )

    strides = transform(
        found.matches, lambda value, i: length(found.gaps[i]) + length(value)
    )
    return transform(prefix_scan(strides, operator.add), describe)


def _extract_features(
    found: Column, value: Column, before: Column, after: Column
) -> Column:
    def by_kind(**choices: Column) -> Column:
        return coalesce(
            *(when(found.kind == kind, choice) for kind, choice in choices.items()),
            lit(False),
        )

    def count(pattern: str, most: int) -> Column:
        return least(regexp_count(value, lit(pattern)), lit(most))

    digits = regexp_replace(value, "[^0-9]+", "")
    numbers = regexp_extract_all(value, lit("[0-9]+"), 0)
    features = {
        "generator": found.number,
        "valid": by_kind(
            email=lit(True),
            ip=forall(numbers, lambda number: number.try_cast("int") <= 255),
            card=when(length(digits).between(13, 19), _passes_luhn(digits)),
            phone=length(digits).between(9, 15),
        ),
        "n_digits": count("[0-9]", 20),
        "n_groups": count("[A-Za-z0-9]+", 9),
        "n_dots": count(r"\.", 4),
        "n_spaces": count(" ", 5),
        "has_letters": value.rlike("[A-Za-z]"),
        "has_brackets": value.rlike(r"[\[(]"),
        "has_shorthand": value.rlike("::|dot|DOT"),
        "has_dialling_prefix": value.rlike("^[+0]"),
        "has_issuer_digit": value.rlike("^[3-6]"),
        "continues_left": before.rlike(r"(?:\w|[0-9][.,:/-])\z"),
        "continues_right": after.rlike(r"^(?:\w|[.,:/-][0-9])"),
        "cued": by_kind(
            **{
                kind: before.rlike(rf"\b(?:e-?)?(?:{words})s?\b")
                for kind, words in CONTEXT_KEYWORDS.items()
            }
        ),
        "counter_cued": before.rlike(rf"\b(?:{NEGATIVE_KEYWORDS})\b"),
    }
    return _struct(**{name: feature.cast("int") for name, feature in features.items()})


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), worth), lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
