"""Synthetic labelled PII spans, generated from templates to bootstrap training without labels.

All values are fake. The examples mix PII in many formats with similar-looking negatives, such as
dates, prices, version numbers, ISBNs and bracketed words.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from tablegate.llm.span_tagger import Span

# Template placeholders: <d3> expands to three digits, <l2-9> to two to nine lowercase letters.
_CHAR_CLASSES = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "w": string.ascii_lowercase + "aadeeeinnoorsttuéü",
    "c": "3456",
    "x": "x",
    "h": string.digits + "abcdef",
    "b": string.digits + string.ascii_letters,
    "p": string.punctuation + "—“€😀",
}

_USERNAME_TEMPLATES = (
    "<l2-14>",
    "<l1-9>.<l2-9>",
    "<l1-14>.<d1-4>",
    "<l2-9><d1-4>",
    "<l1-8>_<l2-8>",
)
_HOST_TEMPLATES = (
    "<l3-10>.<l2-3>",
    "<l2-8>.<l3-8>.<l2-3>",
    "<l2-6><d1>.<l3-8>.<l3>",
    "<l2-6>-<l3-7>.<l2-3>",
)
PII_TEMPLATES = {
    "email": (
        *(f"{user}@{host}" for user in _USERNAME_TEMPLATES for host in _HOST_TEMPLATES),
        *(f"{user} [at] <l3-10> [dot] <l2-3>" for user in _USERNAME_TEMPLATES),
        *(f"{user} (at) <l3-10> (dot) <l2-3>" for user in _USERNAME_TEMPLATES),
        *(f"{user}(at)<l3-10>.<l2-3>" for user in _USERNAME_TEMPLATES),
        *["<w2-9> [at] <w3-10> [dot] <w2-3>"] * 5,
    ),
    "ip": (
        *["<d1-3>.<d1-3>.<d1-3>.<d1-3>", "<d2-3>.<d2-3>.<d2-3>.<d2-3>"] * 2,
        "<h4>:<h3-4>:<h1-4>:<h1-4>:<h4>:<h4>:<h3-4>:<h4>",
        "<h4>:<h3-4>:<h4>::<h4>:<h3-4>",
    ),
    "card": (
        "<d15-16>",
        "<d16>",
        "<c1><d3> <d4> <d4> <d4>",
        "<c1><d3>-<d4>-<d4>-<d4>",
        "<c1><d3> <d6> <d5>",
    ),
    "phone": (
        "+<d1-2> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
        "+<d10-13>",
        "(<d2-3>) <d3-4>-<d4>",
        "<d3>-<d3>-<d4>",
        "<d3>.<d3>.<d4>",
        "<d3> <d3-4> <d4>",
    ),
    "secret": ("<h32>", "<h40>", "<h32-64>", "<b28-48>", "<l2-4>_<b28-40>"),
}
NON_PII_TEMPLATES = (
    *["<d1-4>", "<d1-2>.<d1-2>"] * 3,
    "<d5-9>",
    "<d4>-<d2>-<d2>",
    "<d1-2>/<d1-2>/<d4>",
    "<d2>.<d2>.<d4>",
    "<d1-2>:<d2>",
    "<d2>:<d2>:<d2>",
    "<d4>-<d4>",
    "<d1-3>-<d1-3>",
    "(<d4>)",
    "<d1-2> <d4>",
    "<d1>.<d1-2>.<d1-2>",
    "v<d1>.<d1-2>",
    "$<d1-3>,<d3>.<d2>",
    "<d1-3>,<d3>,<d3>",
    "+<d1-2>.<d1>%",
    "<u1-4><d1-4>",
    "<d1-3><l1-2>",
    "<u2> <u2>-<u2> <d1>.<d1>",
    "@<l3-12>",
    "<l3-9>.<l2-4>",
    "<l3-9>-<l3-9>",
    "<l2-8>_<l2-8>(<l1-5>)",
    "[<l2-8>]",
    "(<l2-8>)",
    '<l3-7> = "<l2-12>"',
    "<l3-6><u1><l3-8><u1><l3-8>",
    "https://www.<l3-9>.<l3>/<l2-8>/<d1-4>",
    "<l15-45>",
    "<x4-120>",
    "<u15-30>",
    "<p1-6>",
)
# Hard negatives have the same format as PII and differ only in their letters or digits.
HARD_NEGATIVE_TEMPLATES = (
    *[
        "<w2-9> [<w2-3>] <w3-10> [<w2-4>] <w2-4>",
        "<w2-9> (<w2-3>) <w3-10> (<w2-4>) <w2-4>",
    ]
    * 2,
    "<l2-9>(<l2>)<l3-10>.<l2-3>",
    "19<d2> 19<d2> 19<d2> 19<d2>",
    "20<d2> 20<d2> 20<d2> 20<d2> 20<d2>",
    "1<d3> 1<d3> 2<d3>",
    "978-<d1>-<d2>-<d6>-<d1>",
    "ISBN 978-<d1>-<d3-4>-<d4-5>-<d1>",
    "ISBN <d1>-<d3>-<d5>-<d1>",
    "978<d10>",
)
_WORD_TEMPLATES = (*["<w1-4>", "<w2-12>"] * 4, "<u1><w1-12>", "<w8-20>")
_WORD_SUFFIXES = (*[""] * 12, ".", ".", ",", ",", ":", ";", "?", "!")
_ENCLOSING_PAIRS = (*[("", "")] * 7, ('"', '"'), ('= "', '"'), ("(", ")"), ("<", ">"))


def generate_synthetic_examples(
    n_examples: int, seed: int = 0, background: Sequence[str] = ()
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts of 24 words or values with their PII spans. Some are uppercased or have symbol noise.

    Values are inserted among random words, or among consecutive ``background`` words if provided.
    The background words should not contain PII.
    """
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_CHAR_CLASSES[match[1]], k=length))

    def sample_value(templates: tuple[str, ...]) -> str:
        return re.sub(
            r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, rng.choice(templates)
        )

    for _ in range(n_examples):
        symbol = rng.choice("!#$%&*|~-=")
        noise = rng.choice([*[""] * 9, symbol * 2, symbol * 3, f" {symbol}"])
        text = ""
        spans = []
        offset = rng.randrange(len(background) or 1)
        for word_idx in range(offset, offset + 24):
            if (random_value := rng.random()) < 0.08:
                kind, (prefix, suffix) = rng.choice(list(PII_TEMPLATES)), rng.choice(
                    _ENCLOSING_PAIRS
                )
                start = len(text + prefix)
                value = sample_value(PII_TEMPLATES[kind])
                spans.append(Span(kind, start, start + len(value)))
                text += prefix + value + suffix
            elif random_value < 0.27:
                text += sample_value(
                    HARD_NEGATIVE_TEMPLATES
                    if random_value < 0.13
                    else NON_PII_TEMPLATES
                )
            else:
                text += (
                    background[word_idx % len(background)]
                    if background
                    else sample_value(_WORD_TEMPLATES)
                )
            text += (
                rng.choice(_WORD_SUFFIXES)
                + noise
                + ("\n" if rng.random() < 0.08 else " ")
            )
        yield text.upper() if rng.random() < 0.1 else text, spans
