"""Synthetic sentences with and without PII, used to train the default tagger.

Annotated PII can rarely be shared, so the examples are generated from format strings. In a format, ``#``
is a random digit and placeholders such as ``{word}`` take random values. If a format includes surrounding
context, guillemets delimit the entity.
"""

from __future__ import annotations

import re
import string
from random import Random

from forgepulse.llm.segments import Entity

PII_FORMATS = {
    "email": (
        "{word} at {word} dot {tld}",
        "{word} dot {word} at {word} dot {tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}[at]{word}[dot]{tld}",
        "{word} (at) {word} (dot) {tld}",
        "{word}(at){word}(dot){tld}",
        "{word} [at] {word}.{tld}",
        "{word}[at]{word}.{tld}",
        "{word} (at) {word}.{tld}",
        "{word}(at){word}.{tld}",
        "{word}.{word} [at] {word}.{tld}",
        "{word} @ {word}.{tld}",
        "{word}.{word} @ {word}.{tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        ":".join(["{hex4}"] * 8),
        "2001:db8::{hex4}:{hex4}",
        "fe80::{hex4}:{hex4}:{hex4}:{hex4}",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "0# ## ## ## ##",
        "{call} «0### #######»",
        "{call} «###-####»",
        "{call} «##########»",
    ),
    "ssn": (
        "###-##-####",
        "SSN: «###-##-####»",
        "SSN «### ## ####»",
        "SSN: «#########»",
    ),
    "iban": (
        "{country}## #### #### #### #### ##",
        "{country}## #### #### #### #### ####",
        "{country}## {capitals} #### #### #### ##",
        "{country}####################",
        "IBAN «{country}##{capitals}##############»",
    ),
    "secret": (
        '{key} = "«{value}»"',
        "{key} = '«{value}»'",
        "{key} = «{value}»",
        "{key}: «{value}»",
        "{key}=«{value}»",
        "AKIA{code}",
        "ghp_{secret}",
    ),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
    "name": (
        *(
            "{title}. {Word} {Word}",
            "{title} {Word} {Word}",
            "{title}. {Word}",
            "{title}. {given} {Word}",
        ),
        *(
            "{given} {Word}",
            "{given} {Word}-{Word}",
            "{named} «{given} {Word}»",
            "{named} «{Word} {Word}»",
        ),
    ),
    "birthdate": ("{born} «19##-0#-1#»", "{born} «1#/0#/19##»", "{born} «2#.0#.19##»"),
}

# Hard negatives: formats that resemble PII but are not.
NON_PII_FORMATS = (
    *PII_FORMATS["card"],
    *(
        "{number}",
        "{number} {number}",
        "{number}, {number}",
        "{number}%",
        "${number}.##",
        "#,###,###",
    ),
    *(
        "19##",
        "20##-0#-1#",
        "1#/0#/20##",
        "2#.0#.20##",
        "1#:##",
        "1#:##:##",
        "19##-20##",
    ),
    *("{dated} 20##-0#-1#", "{dated} 1#/0#/20##", "{dated} 2#.0#.20##"),
    *(
        "Version #.#",
        "version #",
        "v#.#.##",
        "#.##.#",
        "{capitals} {capitals}-{capitals} #.#",
        "({number})",
    ),
    *(
        "order ##########",
        "#########",
        "ISBN ###-#-###-#####-#",
        "pages ###-###",
        "#############",
    ),
    *(
        "9##.{byte}.7##.{byte}.#",
        "{number} {Word}",
        "{number} {Word} {Word}",
        "{Word} {Word}",
        "{word}#",
    ),
    *(
        "commit {secret}",
        "{secret}",
        '{word} = "{secret}"',
        "{key} = {number}",
        "@{word}",
        "{number} @ {number}",
    ),
    *(
        "dot",
        "the dot {word}",
        "at the dot",
        "{number} ms",
        "{number} ms. {Word}",
        "dr {word}",
        "dr. {Word}",
    ),
    *(
        "prof{word}",
        "Prof{word} {Word}",
        "Prof{word}. {Word}",
        "akia{word}",
        "{capitals}{code}",
    ),
    *(
        "{phrase}",
        '{word} = "{phrase}"',
        "{word}: {word}",
        "{word}={word}",
        "the {key} {word}",
        "{word}.{tld}",
    ),
    *(
        "{word} {word} {word} {word} {tld}",
        "{word} at {word} {word} {tld}",
        "{word}{signs} {street}",
    ),
    *("{word} {street}", "{Word} {Common} {Word}", "{Common} {Common} {Word} {Common}"),
)

PLACEHOLDER_VALUES = {
    "tld": ("com", "org", "net", "edu", "de", "fr", "es", "io"),
    "call": ("call", "phone", "phone:", "tel.", "Tel:", "mobile", "fax"),
    "country": ("DE", "FR", "ES", "GB", "NL", "IT"),
    "key": ("token", "secret", "password", "api_key", "apikey", "key"),
    "street": (
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Rd",
        "Lane",
        "Drive",
        "Boulevard",
    ),
    "title": ("Mr", "Mrs", "Ms", "Dr", "Prof"),
    "named": (
        "my name is",
        "My name is",
        "Name:",
        "Dear",
        "signed by",
        "written by",
        "Author:",
        "Regards,",
    ),
    "given": (
        *(
            "James",
            "John",
            "Robert",
            "Michael",
            "David",
            "Thomas",
            "Mary",
            "Sarah",
            "Jane",
            "Emma",
            "Anna",
            "Laura",
        ),
        *(
            "Hans",
            "Peter",
            "Julia",
            "Jean",
            "Pierre",
            "Marie",
            "Sophie",
            "José",
            "Juan",
            "Carlos",
            "Maria",
            "Ana",
        ),
    ),
    "signs": ("***", "$$$", "%%%", "&&&", " |", " -", ";", ")"),
    "dated": ("on", "out on", "due on", "since", "Date:"),
    "born": ("born", "born on", "DOB", "DOB:", "date of birth:"),
}
COMMON_WORDS = (
    "the of and to in is at on for with a or der die und la le de el que".split()
)

ENTITY_SHARE = 0.55


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _sample_placeholder(name: str, rng: Random) -> str:
    match name:
        case "word":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
        case "Word":
            return _sample_placeholder("word", rng).capitalize()
        case "Common":
            return rng.choice(COMMON_WORDS).capitalize()
        case "capitals":
            return "".join(rng.choices(string.ascii_uppercase, k=4))
        case "code":
            return "".join(rng.choices(string.ascii_uppercase + "234567", k=16))
        case "number":
            return str(rng.randint(1, 10 ** rng.randint(1, 4)))
        case "byte":
            return str(rng.randrange(256))
        case "hex4":
            return f"{rng.getrandbits(16):04x}"
        case "secret":
            alphabet = rng.choice(
                ["0123456789abcdef", string.ascii_letters + string.digits]
            )
            return "".join(rng.choices(alphabet, k=rng.choice([20, 24, 32, 40, 64])))
        case "letters":
            return "".join(rng.choices(string.ascii_letters, k=rng.randint(8, 40)))
        case "phrase":
            return "".join(
                _sample_placeholder("word", rng) for _ in range(rng.randint(1, 5))
            )
        case "value":
            return _sample_placeholder(
                rng.choice(["secret", "secret", "letters", "phrase"]), rng
            )
    return rng.choice(PLACEHOLDER_VALUES[name])


def _fill_format(fmt: str, is_entity: bool, rng: Random) -> str:
    """Fill a format with random values. Card numbers pass the Luhn check if and only if ``is_entity`` is true."""
    template = re.sub(
        r"\{(\w+)\}", lambda match: _sample_placeholder(match[1], rng), fmt
    )
    while True:
        text = re.sub(
            "#+",
            lambda match: "".join(rng.choices(string.digits, k=len(match[0]))),
            template,
        )
        if (
            fmt not in PII_FORMATS["card"]
            or passes_luhn(re.sub(r"\D", "", text)) == is_entity
        ):
            return text


def _generate_filler_text(rng: Random) -> str:
    """Generate up to four random words, each followed by optional punctuation and a space."""
    words = (
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.4
            else _sample_placeholder("word", rng)
        )
        for _ in range(rng.randint(0, 4))
    )
    cased_words = (word.capitalize() if rng.random() < 0.12 else word for word in words)
    separators = [" ", ", ", ". ", _sample_placeholder("signs", rng) + " "]
    return "".join(
        word + rng.choices(separators, [8, 1, 1, 0.5])[0] for word in cased_words
    )


def make_examples(
    num_examples: int, seed: int = 0
) -> tuple[list[str], list[list[Entity]]]:
    """Generate sentences and their entity annotations. Each sentence has one or two PII or non-PII samples."""
    rng, texts, annotations = Random(seed), [], []
    for _ in range(num_examples):
        text, entities = _generate_filler_text(rng), []
        for _ in range(rng.randint(1, 2)):
            kind = (
                rng.choice(list(PII_FORMATS)) if rng.random() < ENTITY_SHARE else None
            )
            sample = _fill_format(
                rng.choice(PII_FORMATS.get(kind, NON_PII_FORMATS)),
                kind is not None,
                rng,
            )
            prefix, value, suffix = (
                re.split("[«»]", sample) if "«" in sample else ("", sample, "")
            )
            if kind:
                entities.append(
                    Entity(kind, len(text + prefix), len(text + prefix + value))
                )
            text += (
                prefix
                + value
                + suffix
                + rng.choices([" ", ", ", ". ", "! "], [9, 2, 2, 1])[0]
            )
            text += _generate_filler_text(rng)
        texts.append(text.rstrip())
        annotations.append(entities)
    return texts, annotations
