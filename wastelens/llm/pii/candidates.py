"""Regex-based generators of candidate PII spans. They are tuned for recall, and candidates may overlap."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastelens.llm.pii.expressions import (
    to_code_points,
    slice_code_points,
    let,
    running,
)

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "birthdate")
CONTEXT_CHARACTERS = 40

# _MARK delimits matches. Occurrences in the input are replaced with _STAND_IN, which every pattern treats the same.
_MARK, _STAND_IN = "\x1f", "\x1e"


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern``.

    ``needs`` is a cheap prefilter regex that every match satisfies. A match that passes ``rule`` is marked ``certain``.
    """

    kind: str
    needs: str
    pattern: str
    rule: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a card number: with every second digit doubled, the digit sum must end in 0."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: (F.ascii(digit) - ord("0")) * (1 + i % 2),
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, n: (acc + F.when(n > 9, n - 9).otherwise(n)) % 10,
        )
        == 0
    )


def is_card(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits that pass the Luhn check."""
    return let(
        extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def is_ip(value: Column) -> Column:
    """Check whether every dot-separated part is a valid octet (0 to 255)."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"),
    )


_DIGIT = "[0-9]"
_AT_SIGN = "@"
_ASSIGNMENT = "[:=]"
_OBFUSCATED_AT = r"[\[({ ](?:at|AT)[\])} ]"
_OBFUSCATED_DOT = r" ?[\[({ ](?:dot|DOT)[\])} ] ?"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_UNICODE_LOCAL_PART_CHAR = r"[\p{L}\p{M}\p{N}._%+'-]"
_UNICODE_DOMAIN_CHAR = r"[\p{L}\p{M}\p{N}-]"

# Possessive quantifiers avoid stack overflows on long runs, and lookbehinds avoid retrying a match at every
# character of a run. Neither changes the matches of the four patterns that have a validation rule.
GENERATORS = (
    CandidateGenerator(
        "email",
        _AT_SIGN,
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_ip
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9]){12,}+", is_card),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        _AT_SIGN,
        rf"(?<!{_UNICODE_LOCAL_PART_CHAR}){_UNICODE_LOCAL_PART_CHAR}++@{_UNICODE_DOMAIN_CHAR}++(?:\.{_UNICODE_DOMAIN_CHAR}++)++",
    ),
    CandidateGenerator(
        "email",
        r"[\[({]|dot|DOT",
        rf"(?<![\w.+-])[\w.+-]++ ?{_OBFUSCATED_AT} ?[\w-]++(?:(?:{_OBFUSCATED_DOT}|\.)[A-Za-z][\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        _ASSIGNMENT,
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"[+(0-9](?<![\w.+-].)(?:(?:[ ./-]|\)[ -]?| ?\()?[0-9]){6,15}(?!\w)",
    ),
    CandidateGenerator(
        "ssn", _DIGIT, r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret",
        r"[0-9_]|[A-Z]{4}",
        r"(?<![\w+/-])(?![A-Za-z][a-z]*+\b(?!-))[\w+/-]{20,}+={0,2}",
    ),
    CandidateGenerator(
        "secret", _ASSIGNMENT, r"""[^\s"',;=:](?<=[:=][ ]?["']?.)[^\s"',;]{5,}+"""
    ),
    CandidateGenerator(
        "birthdate",
        _DIGIT,
        r"[0-9](?<![\w./-].)[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![\w/-]|\.[0-9])",
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a text as an array of structs.

    Each struct has ``kind``, ``start`` and ``end`` (in code points), ``value``, a ``certain`` flag, and the
    context ``before`` and ``after`` the span.
    """
    return let(
        F.replace(F.coalesce(text, F.lit("")), F.lit(_MARK), F.lit(_STAND_IN)),
        _find_candidates,
    )


def _find_candidates(text: Column) -> Column:
    prefilters = sorted({generator.needs for generator in GENERATORS})

    def split_on_matches(prefilter_hits: Column) -> Column:
        """Split the text per generator so that odd-indexed pieces are matches; null for a generator with no match."""
        return F.array(
            *(
                F.when(
                    prefilter_hits[prefilters.index(generator.needs)]
                    & text.rlike(generator.pattern),
                    F.split(
                        F.regexp_replace(text, generator.pattern, f"{_MARK}$0{_MARK}"),
                        _MARK,
                    ),
                )
                for generator in GENERATORS
            )
        )

    pieces = let(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)), split_on_matches
    )
    all_matches = F.flatten(F.array_compact(F.transform(pieces, _locate_matches)))
    return let(
        all_matches,
        lambda matches: _add_context(
            matches, F.when(F.size(matches) > 0, to_code_points(text))
        ),
    )


def _locate_matches(pieces: Column, generator: Column) -> Column:
    def build_match(end_offsets: Column, i: Column) -> Column:
        rule_checks = [
            (generator == n) & gen.rule(pieces[i])
            for n, gen in enumerate(GENERATORS)
            if gen.rule
        ]
        return F.struct(
            F.lit([gen.kind for gen in GENERATORS])[generator].alias("kind"),
            end_offsets[i - 1].alias("start"),
            end_offsets[i].alias("end"),
            pieces[i].alias("value"),
            F.array_contains(F.array(*rule_checks), True).alias("certain"),
        )

    def build_matches(end_offsets: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)),
            lambda i: build_match(end_offsets, i),
        )

    lengths = F.transform(pieces, lambda piece: F.length(piece))
    return F.when(
        pieces.isNotNull(), let(running(lengths, operator.add), build_matches)
    )


def _add_context(matches: Column, code_points: Column) -> Column:
    def with_context(encoded: Column, match: Column) -> Column:
        before = slice_code_points(
            encoded,
            F.greatest(match["start"] - CONTEXT_CHARACTERS, F.lit(0)),
            match["start"],
        )
        after = slice_code_points(
            encoded, match["end"], match["end"] + CONTEXT_CHARACTERS
        )
        return match.withField("before", before).withField("after", after)

    return let(
        code_points,
        lambda encoded: F.transform(
            matches, lambda match: with_context(encoded, match)
        ),
    )
