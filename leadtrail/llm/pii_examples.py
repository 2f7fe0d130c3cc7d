"""Generate synthetic training examples for the PII tagger when the corpus is unlabelled.

Corpus lines serve as background text, labelled with their pattern matches. They are mixed with
sentences containing synthetic names, addresses and numbers, and with hard negatives that resemble
PII. An entity is introduced once with a context cue and then repeated without one, which trains
the model to rely on its skip edges. All names and numbers here are fictitious.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from leadtrail.llm.pii_patterns import Span, pattern_spans

Example = tuple[str, list[Span]]

# Value formats for each PII kind. Placeholders: # is a digit, % a number up to 255, & eight
# hexadecimal digits, ^ a capitalised word and ~ a lowercase word.
_PII_FORMATS = {
    "person": ("^", "^ ^", "^ ^", "^ ^-^", "^ ^ ^"),
    "address": (
        "% ^ Street",
        "% ^ Road",
        "#### ^ Avenue",
        "% ^ Lane",
        "% Rue ^",
        "Calle ^ %",
    ),
    "email": ("~@~.com", "~.~@~.org", "~_##@~", "^.~é@~.net", "~.##@~#.~.com"),
    "ip": ("%.%.%.%",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "###############",
    ),
    "phone": (
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "# (###) ###-####",
        "###-####",
    ),
    "national_id": ("###-##-####",),
}
_PII_TEMPLATES = {
    "person": (
        "Mr. {} agreed.",
        "Ask Mrs. {} about it.",
        "We met Ms. {} there.",
        "It was Dr. {}, as usual.",
        "Prof. {} teaches here.",
        "Dear {},",
        "Hello, my name is {} and I am new.",
        "Name: {}",
        "This letter was signed by {}.",
        "Kind regards, {}",
        "Das sagte Herr {} gestern.",
        "Wir danken Frau {}.",
        "Merci à Madame {} pour tout.",
        "Monsieur {} est là.",
        "Hola, me llamo {}.",
        "Lo dijo la señora {} ayer.",
    ),
    "address": (
        "She lives at {}.",
        "Address: {}",
        "Send it to {}, please.",
        "He moved to {}.",
    ),
    "email": ("Write to {} today.", "Email: {}", "The sender was {}."),
    "ip": ("The login came from {}.", "IP: {}", "Host {} answered."),
    "card": ("Pay with card {} now.", "Card number: {}", "They charged {}."),
    "phone": (
        "Call me on {} tonight.",
        "Phone: {}",
        "Tel. {}",
        "My mobile is {}.",
        "Call {}.",
    ),
    "national_id": (
        "SSN: {}",
        "Her social security number is {}.",
        "The tax id {} is his.",
    ),
}
_UNAMBIGUOUS_KINDS = ("email", "ip", "card")
_NEUTRAL_TEMPLATES = (
    "{} came up again.",
    "We spoke of {} later.",
    "So much for {}.",
    "And {}, of course.",
)
_NON_PII_FORMATS = (
    *("^", "^", "^", "^ ^", "^ ^ ^", "^ %", "% ^"),
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "########",
        "#.#",
        "#.##.#",
        "###.##",
        "#### ####",
    ),
    *("20##-0#-1#", "1#:##", "##-##", "19##-20##", "v#.#", "&", "&&", "&&&&", "&&&&&"),
)
_NON_PII_TEMPLATES = (
    "The train goes to {}.",
    "It was made in {} last year.",
    "See the {} for details.",
    "Licensed under the {} License.",
    "Version {} is out.",
    "On {} it rained.",
    "Title: {}",
    "Order {} has shipped.",
    "The price is {} now.",
    "{}",
)

KINDS = tuple(_PII_FORMATS)


def generate_annotated_examples(
    corpus_lines: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` texts with their spans, deterministically for the same arguments."""
    rng = random.Random(seed)
    background = [(line, pattern_spans(line)) for line in corpus_lines]
    background = [example for example in background if not _has_suspected_pii(*example)]
    return [_generate_example(rng, background) for _ in range(count)]


def _has_suspected_pii(line: str, spans: list[Span]) -> bool:
    """Return whether a line contains likely PII that the patterns did not match."""
    return any(
        not any(span.start <= match.start() < span.end for span in spans)
        for match in re.finditer(r"@|[0-9](?:[ ().-]{0,2}[0-9]){6,}", line)
    )


def _generate_example(rng: random.Random, background: Sequence[Example]) -> Example:
    parts = rng.choices(background, k=3) if background else []
    for kind in ("person", rng.choice(KINDS), None, None, None):
        value = _generate_value(
            rng, rng.choice(_PII_FORMATS.get(kind, _NON_PII_FORMATS))
        )
        if kind not in _UNAMBIGUOUS_KINDS or rng.random() < 0.3:
            parts.append(
                _render_template(
                    rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)),
                    kind,
                    value,
                )
            )
        for _ in range(rng.randrange(4)):
            mention = value.split()[-1] if kind in ("person", None) else value
            mention = rng.choices(
                [mention, value, mention.upper(), mention.lower()], [6, 3, 1, 2]
            )[0]
            parts.append(
                _render_template(
                    _sample_neutral_template(rng, background), kind, mention
                )
            )
    if rng.random() < 0.1:
        keyword = _generate_value(rng, rng.choice(["^ ", "^, ", "^. "]))
        parts.append((keyword * rng.randint(3, 20), []))
    rng.shuffle(parts)

    text, spans = "", []
    for part, part_spans in parts:
        spans += [
            Span(kind, start + len(text), end + len(text))
            for kind, start, end in part_spans
        ]
        text += part + (rng.choice(" \n") if part.endswith(".") else "\n")
    return text, spans


def _sample_neutral_template(rng: random.Random, background: Sequence[Example]) -> str:
    """Sample a template with no context cue, preferring a placeholder between two corpus words."""
    line, spans = rng.choice(background) if background else ("", [])
    words = line.split(" ")
    if spans or len(words) < 2 or rng.random() < 0.2:
        return rng.choice(_NEUTRAL_TEMPLATES)
    pos = rng.randrange(1, len(words))
    return " ".join([*words[:pos][-5:], "{}", *words[pos : pos + 5]])


def _render_template(template: str, kind: str | None, value: str) -> Example:
    prefix, _, suffix = template.partition("{}")
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return prefix + value + suffix, spans


def _generate_value(rng: random.Random, value_format: str) -> str:
    def generate_word() -> str:
        syllables = range(rng.randint(2, 4))
        return "".join(
            rng.choice("bdfghklmnprstvz") + rng.choice("aeiou") for _ in syllables
        )

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randint(1, 255)),
        "&": lambda: rng.randbytes(4).hex(),
        "^": lambda: generate_word().title(),
        "~": generate_word,
    }
    return re.sub("[#%&^~]", lambda match: generators[match[0]](), value_format)
