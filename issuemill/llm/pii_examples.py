"""Synthetic labelled sentences for training the PII detector when no labelled data is available.

Every value is randomly generated from a format template; none comes from a real person. PII values and similar-looking
non-PII values appear both with and without a preceding context keyword.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from issuemill.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_KINDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    passes_luhn,
)

# Format placeholders: # is a digit, N a digit from 2 to 9, X a hexadecimal digit, W a word, and L the Luhn check digit.
UNAMBIGUOUS_FORMATS = {
    "email": "W@W.com|W.W@W.example|Wé@W.fr|W##@Wü.de|W [at] W [dot] com|W(at)W.org|W.W[at]W.net"
    "|W at W dot com|W @ W.es",
    "ip": "2001:db8:XXXX:XXXX:XXXX:XXX:XXXX:XXXX|2001:db8::XXXX:XXX|fe80::XXXX:XXXX:XXXX:XXXX|2a0X:XXXX:XX::X",
    "card": "4##############L|4### #### #### ###L|5###-####-####-###L|37## ###### ####L|34############L"
    "|5###.####.####.###L|6011###########L|5##############L",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|1-N##-N##-####|+1 (N##) N##-####|+N# ### #######|0N ## ## ## ##"
    "|0N# #### ####|0N##/#######|(0N#) ########|00N# ### ### ###|+N#/###/######|(N##)N##-####",
    "iban": "DE00 #### #### #### #### ##|DE00##################|GB00 TEST #### #### #### ##|ES00####################"
    "|FR00 #### #### #### #### #### ###",
    "national_id": "1##-N#-N###|4##-#N-###N|5##-N#-#N##|0N#-N#-##N#|2## N# ##N#|7##-N#-N###",
}
# Labelled as PII only when preceded by a context keyword for that kind.
AMBIGUOUS_FORMATS = {
    "card": "4###############|N### #### #### ####|N###############|4###########L",
    "phone": "N#########|N##-####|N## ### ###|0N#########|N## N## ####|0N## ######",
    "national_id": "1##N#N###|5##N#N###",
}
NON_PII_FORMATS = (
    "20##-0N-1#|1#.0N.20##|0N/2#/19##|20##-0N-1# 1#:3#:4#|1#:2#:3#|19##-20##|19## 19## 20##|N ### ###|N#.###.###"
    "|N.#########|N#.######|N####.##|978-#-###-#####-#|978##########|1#########|1############|N######|N#######"
    "|N#################|#.#.####.###|N.#.#####|## ## # ### ## #|N## N## N## N## N##|# # # # # # # #|N#, N###-N###"
    "|N#(N) ###-###|(19##) ###-###|XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX|XXXa#########fXXXXXXXXXXXXXXXXXX|W@N.#.#"
    "|XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX|XX:XX:XX:XX:XX:XX|W at W.com|W at W.W|W @ N#.##|add::face|AB##########"
    "|RR##############|W/N#########/W|W_N##-N##-####_W|N##.N##.3##.N##|N## - N###|0.########|-N#.#######"
)
_FILLER_WORDS = "the a of and to in is for on with was my our de la le et und der die el los at from".split()
_CONNECTORS = (" ", " ", ": ", " is ", " number ", " no. ", " me on ", " us at ")
_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)], _SCHEMA)
    )


def _generate_example(rng: random.Random) -> dict:
    category_draw = rng.random()
    has_keyword = rng.random() < 0.5
    if category_draw < 0.4:
        kind = rng.choice((*PII_KINDS, "phone"))
        formats = UNAMBIGUOUS_FORMATS[kind]
        keywords = CONTEXT_KEYWORDS[kind]
    elif category_draw < 0.65:
        kind = rng.choice(list(AMBIGUOUS_FORMATS))
        formats = AMBIGUOUS_FORMATS[kind]
        keywords = CONTEXT_KEYWORDS[kind]
        if not has_keyword:
            kind = None
            keywords = NON_PII_KEYWORDS
            has_keyword = rng.random() < 0.4
    else:
        kind = None
        formats = NON_PII_FORMATS
        keywords = NON_PII_KEYWORDS
    value = _fill_pattern(rng.choice(formats.split("|")), rng)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )

    prefix = "".join(f"{word} " for word in _generate_words(rng))
    if has_keyword:
        prefix += rng.choice(keywords.split()) + rng.choice(_CONNECTORS)
    suffix = (
        rng.choice(("", "", "", ".", ",", "!", f" {rng.randrange(100)}"))
        + " "
        + " ".join(_generate_words(rng))
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix.rstrip(), "spans": spans}


def _fill_pattern(pattern: str, rng: random.Random) -> str:
    alphabets = {"#": string.digits, "N": string.digits[2:], "X": string.hexdigits[:16]}
    value = re.sub(
        "[#NXW]",
        lambda match: (
            _word(rng) if match[0] == "W" else rng.choice(alphabets[match[0]])
        ),
        pattern,
    )
    if value.endswith("L"):
        payload_digits = re.sub(r"\D", "", value)
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload_digits + digit)
        )
    return value


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _generate_words(rng: random.Random) -> list[str]:
    return [
        rng.choice((_word(rng), rng.choice(_FILLER_WORDS)))
        for _ in range(rng.randrange(5))
    ]
