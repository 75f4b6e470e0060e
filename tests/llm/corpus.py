"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ß".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "It's  done,I'll   go!\n\nWe've 1234 left...  ",
    "before<|endoftext|>after <|endoftext|> <|ENDOFTEXT|><|startoftext|><|endoftext|",
    "wide  spaces \n here　 x\u0085 y   z \x1c \x00 \x0b\x0c",
    "ΟΔΟΣ İstanbul é ́ ǅ 日本語のテキスト 👩‍👩‍👧 à è é ß",
    "a" * 301 + " " + "!" * 77 + " " * 40 + "ab" * 50,
    "a</w> Ġ Ġword",
]


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, tokens = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return shuffled rows with edge-case texts, a very long document, and null, negative and duplicate IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + seed, generate_text(5 + 7 * seed, seed)) for seed in range(40)),
    ]
    rows += [
        (-(2**63), "least"),
        (2**63 - 1, generate_text(30_000, 99)),
        (None, "no id"),
        (None, None),
    ]
    rows += [(50, "twice"), (50, "twice"), (50, "and once more in other words")]
    random.Random(0).shuffle(rows)
    return rows
