"""Synthetic annotated sentences for training a detector when no annotated documents are available.

Each example places a random value in a given format after a PII, non-PII or neutral prefix. The same format
therefore appears with both labels, so the model has to learn when the label depends on context.
"""

import json
import random
import string
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FormatFamily(NamedTuple):
    """Formats labelled as PII ``always``, ``unless`` the prefix is non-PII, only ``if`` it is PII, or ``never``."""

    kind: str
    personal: Literal["always", "unless", "if", "never"]
    formats: tuple[str, ...]


# Each wildcard expands to a random character. "=" is a card's check digit and "??" are an IBAN's check digits.
_WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "|": string.ascii_lowercase + string.digits,
}

FORMAT_FAMILIES = (
    FormatFamily(
        "email",
        "always",
        ("~~é~~.##@~~~~.example.com", "~~~~@~~~~~.org", "~ü~~.~~~~@~~~ñ.es"),
    ),
    FormatFamily(
        "email",
        "always",
        ("~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~.de", "~~~~~ at ~~~~ dot org"),
    ),
    FormatFamily(
        "email",
        "never",
        ("available at ~~~~~.com", "~~~~ at ~~~.~~~~.org", "look at ~~~~~.py"),
    ),
    FormatFamily(
        "ip",
        "always",
        (
            "1##.1##.##.#",
            "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
            "fe80::&&&&:&&&",
            "2a0&:&&::&",
        ),
    ),
    FormatFamily(
        "ip",
        "never",
        ("9##.###.#.##", "#.#.%###.##", "1#:3#:4#", "0#:0#:0#:##", "&&&::&&&"),
    ),
    FormatFamily(
        "card",
        "always",
        (
            "4##############=",
            "5### #### #### ###=",
            "4###.####.####.###=",
            "37############=",
        ),
    ),
    FormatFamily(
        "card", "if", ("################", "#### #### #### ####", "####-####-####-####")
    ),
    FormatFamily(
        "card", "never", ("1############", "19## 19## 20## 20##", "## ## ### ## ### ##")
    ),
    FormatFamily(
        "phone",
        "always",
        (
            "+1 (%##) 555-####",
            "+49 ## ########",
            "+33 # ## ## ## ##",
            "+44 ####/######",
        ),
    ),
    FormatFamily(
        "phone",
        "unless",
        (
            "(###) 555-####",
            "%##-###-####",
            "%##.###.####",
            "1-8##-###-####",
            "0# ## ## ## ##",
        ),
    ),
    FormatFamily(
        "phone",
        "if",
        (
            "%#########",
            "0### #######",
            "%## ### ###",
            "###-####",
            "0##/#######",
            "0#########",
        ),
    ),
    FormatFamily(
        "phone",
        "never",
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "%.#######",
            "%##.###.###",
            "+#.######",
            "9##.###.#.##",
        ),
    ),
    FormatFamily(
        "phone",
        "never",
        ("20##-0#-1# 1#", "# # # # # # # #", "%#############", "978-#-###-#####-#"),
    ),
    FormatFamily("ssn", "unless", ("%##-##-####",)),
    FormatFamily("ssn", "if", ("%########", "%## ## ####")),
    FormatFamily(
        "iban",
        "always",
        (
            "DE??##################",
            "FR?? #### #### #### #### #### ###",
            "GB??^^^^##############",
        ),
    ),
    FormatFamily(
        "iban",
        "if",
        ("DE## #### #### #### #### ##", "^^##!!!!!!!!!!!!", "^^##########"),
    ),
    FormatFamily(
        "secret",
        "always",
        (
            "AKIA" + "!" * 16,
            "ghp_" + "*" * 36,
            "sk_live_" + "*" * 24,
            "xoxb-####-" + "*" * 20,
        ),
    ),
    FormatFamily(
        "secret",
        "if",
        ("&" * 32, "&" * 40, "&" * 64, "*" * 24, "*" * 40, "!" * 20, "!" * 40),
    ),
    FormatFamily(
        "secret", "if", ("*#******", "|#||||||||||", "*#" + "*" * 12, "^~~~~~##")
    ),
    FormatFamily(
        "secret",
        "never",
        (
            "~~~~~~~",
            "~~~~~~~~~~",
            "^~~~~~~",
            "~~~_~~~~()",
            "<~~~~~~>",
            "${^^^^^}",
            "~~~~.~~~~",
        ),
    ),
    FormatFamily(
        "secret",
        "never",
        (
            "~~~~-~~~~~~-~~~-~~~~~~",
            "~~~/~~~~~/~~~~~~/~~~~~",
            "^" * 22,
            "~~~~_~~~~~~~_~~~~~~~~",
        ),
    ),
    FormatFamily(
        "birthdate", "if", ("19##-0%-1#", "1#.0%.19##", "0%/2#/19##", "%/1#/##")
    ),
    FormatFamily("birthdate", "never", ("#.#.###", "%##-##-####")),
)

_PII_PREFIXES = {
    "email": ("E-mail: ", "Please write to ", "Kontakt: "),
    "ip": ("client ", "IP address: ", "Logged in from "),
    "card": ("Card number: ", "Paid with Visa ", "Kreditkarte ", "tarjeta "),
    "phone": ("Tel. ", "Phone: ", "Call me on ", "Téléphone : ", "fax "),
    "ssn": ("SSN: ", "social security number "),
    "iban": ("IBAN ", "Bank account: "),
    "secret": (
        "password=",
        'token = "',
        "API_KEY=",
        "secret: ",
        "Passwort: ",
        "Bearer ",
    ),
    "birthdate": ("Born on ", "Date of birth: ", "geboren am "),
}
_NON_PII_PREFIXES = (
    "Order ",
    "Invoice no. ",
    "Part number: ",
    "serial=",
    "commit ",
    "checksum: ",
    "Tracking code ",
)
_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "It was ",
    "| ",
    "(",
    "Note: ",
    "value=",
    'name = "',
    "und der ",
    "sur les ",
    "\n",
)
_SUFFIXES = ("", ".", ", and so on", " is the one", '"', "\nNext", " |")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate sentences (``text``) annotated with their PII ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    examples_json = json.dumps(
        [
            _generate_example(FORMAT_FAMILIES[i % len(FORMAT_FAMILIES)], rng)
            for i in range(count)
        ]
    )
    schema = "array<struct<text string, spans array<struct<kind string, start int, end int>>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), schema))
    )


def _generate_example(family: FormatFamily, rng: random.Random) -> dict:
    prefixes, positive_modes = rng.choice(
        [
            (_PII_PREFIXES[family.kind], ("always", "unless", "if")),
            (_NEUTRAL_PREFIXES, ("always", "unless")),
            (_NON_PII_PREFIXES, ("always",)),
        ]
    )
    prefix = rng.choice(prefixes)
    value = _fill_wildcards(rng.choice(family.formats), rng)
    span = {"kind": family.kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {
        "text": prefix + value + rng.choice(_SUFFIXES),
        "spans": [span] * (family.personal in positive_modes),
    }


def _fill_wildcards(pattern: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_WILDCARDS.get(character, character)) for character in pattern
    )
    if value.endswith("="):
        digits = [
            int(character) for character in reversed(value) if character.isdigit()
        ]
        return value[:-1] + str(
            -sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
            % 10
        )
    if "??" in value:
        rotated = value[4:].replace(" ", "") + value[:2] + "00"
        return value.replace(
            "??",
            f"{98 - int(''.join(str(int(character, 36)) for character in rotated)) % 97:02}",
        )
    return value
