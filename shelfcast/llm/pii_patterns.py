"""Regex detection of standard PII formats, plus validation and augmentation of other formats."""

import random
import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Backtracking is at most linear in all of these. The email pattern also consumes every run that
# could be a local part, so matching is never retried from the middle of one.
PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

# Common obfuscations of "@" and "." used to evade address scrapers.
AT_SPELLINGS = (" [at] ", "[at]", " (at) ", "(at)", " @ ")
DOT_SPELLINGS = (" [dot] ", "[dot]", " (dot) ", "(dot)", "[.]")
PHONE_FORMAT_PATTERN = re.compile(
    r"(\+?[0-9]{1,4}[ .-])?(\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
)


class Span(NamedTuple):
    """A PII span of type `kind`, covering code points `start` to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind, then start."""
    has_digit = DIGIT.search(text)
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = NOT_DIGITS.sub("", value)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and is_luhn_valid(digits)
    )


def is_luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a model-predicted value is valid for `kind`, allowing non-standard formats."""
    for symbol, obfuscations in (("@", AT_SPELLINGS), (".", DOT_SPELLINGS)):
        for obfuscation in obfuscations:
            value = value.replace(obfuscation, symbol)
    if kind == "phone":
        return bool(PHONE_FORMAT_PATTERN.fullmatch(value))
    if kind == "card":
        value = value.replace(".", " ")
    return (
        kind not in PATTERNS
        or bool(PATTERNS[kind].fullmatch(value))
        and _is_valid_match(kind, value)
    )


def augment_format(kind: str, value: str, rng: random.Random) -> str:
    """Rewrite a PII value in an alternative format, for data augmentation."""
    digits = NOT_DIGITS.sub("", value)
    if kind == "email" and "@" in value:
        local_part, _, domain = value.partition("@")
        dot = rng.choice([".", rng.choice(DOT_SPELLINGS)])
        return local_part + rng.choice(AT_SPELLINGS) + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", "[.]")
    if kind == "card" and digits:
        return rng.choice(" -.").join(re.findall(".{1,4}", digits))
    if kind == "phone" and len(digits) >= 10:
        template = rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"])
        return template.format(digits[-10:-7], digits[-7:-4], digits[-4:])
    return value
