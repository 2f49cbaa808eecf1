"""Synthetic annotated sentences for training the PII model when no labeled data is available."""

from __future__ import annotations

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallyhouse.llm.pii_candidates import NEGATIVE_KEYWORDS, CONTEXT_KEYWORDS, PII_KINDS

# Template placeholders: # is a digit, N a digit from 2 to 9, I a card issuer digit, L a Luhn check digit,
# O an octet (0-255), H a hexadecimal digit and W a word.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "W@W.W",
        "W.##@W#.W.W",
        "W @ W.W",
        "W [at] W [dot] W",
        "W.W(at)W.W",
        "W at W dot W",
        "W## at W dot W dot W",
    ],
    "ip": [
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "O dot O dot O dot O",
        "2HHH:HHH::HHHH:HH",
        "fe80::HHHH",
        "2HHH" + ":HHHH" * 7,
    ],
    "card": [
        "I##############L",
        "I### #### #### ###L",
        "I###-####-####-###L",
        "I###.####.####.###L",
        "I###/####/####/###L",
        "3###.######.####L",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ### #######",
        "+## ## #### ####",
        "(###) ###-####",
        "(0##) #### ####",
        "N##-###-####",
        "N##.###.####",
        "0## #### ####",
        "0###/#######",
        "0# ## ## ## ##",
    ],
}

# Labeled as PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ["W at W.W"],
    "card": ["################", "#### #### #### ####"],
    "phone": ["N#########", "0##########", "N## ### ####"],
}

NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "1#.0#.20##",
    "0#:##:##",
    "20##-0#-1# 0#:##",
    "N# ### ###",
    "N#.###.###",
    "N.###.###.###,##",
    "978-#-###-#####-#",
    "19##-20##",
    "0.##########",
    "N#######",
    "N##",
    "#.#.#",
    "HH:HH:HH:HH:HH:HH",
    "H" * 40,
    "HHHHa##########bHHHH",
    "HHHHHHHH-####-####-####-HHHHHHHHHHHH",
    "W::W",
    "19## 19## 20##",
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` (kind, start, stop). About half contain one PII span."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "ARRAY<STRUCT<text: STRING, spans: ARRAY<STRUCT<kind: STRING, start: INT, stop: INT>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(examples_json), schema))
    )


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(PII_KINDS)
    separator = rng.choice([" ", ": ", " W "])
    keyword, negative_keyword = (
        rng.choice(keywords.split("|")) + separator
        for keywords in (CONTEXT_KEYWORDS[kind], NEGATIVE_KEYWORDS)
    )
    cases = [
        (UNAMBIGUOUS_TEMPLATES[kind], ["", "", keyword], True),
        (NON_PII_TEMPLATES, ["", "", negative_keyword], False),
    ] * 2
    if kind in AMBIGUOUS_TEMPLATES:
        cases += [
            (AMBIGUOUS_TEMPLATES[kind], [keyword], True),
            (AMBIGUOUS_TEMPLATES[kind], ["", negative_keyword], False),
        ]
    templates, prefixes, is_pii = rng.choice(cases)
    before = _fill_template(
        rng.choice(["", "W ", "W W, ", "W.\n"]) + rng.choice(prefixes), rng
    )
    value = _fill_template(rng.choice(templates), rng)
    after = _fill_template(rng.choice(["", " W", ". W", ", W", "!"]), rng)
    span = {"kind": kind, "start": len(before), "stop": len(before + value)}
    return {"text": before + value + after, "spans": [span] * is_pii}


def _fill_template(template: str, rng: random.Random) -> str:
    charsets, text = {
        "#": string.digits,
        "N": "23456789",
        "I": "3456",
        "H": "0123456789abcdef",
    }, ""
    for char in template:
        if char == "L":
            digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
            text += str(
                -sum(
                    sum(divmod(digit * (2 - position % 2), 10))
                    for position, digit in enumerate(digits)
                )
                % 10
            )
        elif char == "O":
            text += str(rng.randrange(256))
        elif char == "W":
            text += "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        else:
            text += rng.choice(charsets.get(char, char))
    return text
