"""Small synthetic corpora for tests."""

import os
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_VOCABULARY = [
    prefix + stem + suffix
    for prefix in ("ba", "Ke", "mí", "no", "ßu", "ta", "vo", "zé")
    for stem in ("l", "mar", "n", "rek", "sti", "x")
    for suffix in ("", "a", "en", "ish", "o", "um", "yr")
]

# Texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words ",
    "Ünï cödé 汉字没有空格 🙂🙂 é ﬁ",
    "no\xa0break\u2003and\x1cother\x85spaces \u3000 end\xa0 ",
    "it's we'll 'tis don't x1 2x a_b ... !? a.\n\n b",
    "<s> </s> <unk> <0x0A> a<|endoftext|>b <|endoftext",
    "nul\x00inside ▁own▁▁mark",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def generate_overlapping_documents(seed: int, count: int) -> list[Document]:
    """Generate documents with duplicates, edits, splices and repeated phrases, then append the edge-case texts."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 60)]
    while len(texts) < count:
        words = split_words(rng.choice(texts))
        other_words = split_words(rng.choice(texts))
        pos = rng.randrange(len(words))
        variants = (
            words,
            [*words[:pos], f"edit{len(texts)}", *words[pos + 1 :]],
            words[pos:] + other_words[:pos],
            words[pos : pos + rng.randint(1, 4)] * 25,
            split_words(generate_text(rng.random(), rng.randint(1, 90))),
        )
        texts.append(rng.choice([" ", " ", "\n", "  "]).join(rng.choice(variants)))
    texts += EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def tokenizer_file(name: str) -> str:
    """Return the path of a public tokenizer file in TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
