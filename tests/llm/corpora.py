"""Small synthetic corpora and reference implementations shared across tests."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two  WORDS\n",
    "two words",
    "É é ß İ \u212a no\u00a0break \u2003 \n x\u0085 \x1c \x00",
    "Привет 世界 🙂🙂 \U0010ffff e\u0301 \ufffd",
    "▁marked▁▁ <s></s><unk><0x41> a  <|endoftext|>b it's I'LL 3.14",
    "x" * 5000 + " " * 70 + "=" * 300,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words, with stop words making up about a third."""
    syllables = "an ble con de er in lo ma ne or pre re sta ti un ver".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and", "a"])
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    )


def sha256_hex(text: str) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return sha256(text.encode()).hexdigest()


def reference_components(
    keys: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each key to its degree and the minimum key in its connected component."""
    degrees = dict.fromkeys(keys, 0)
    components = {key: {key} for key in keys}
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {key: (degrees[key], min(components[key])) for key in keys}


def index_by_key(df: DataFrame) -> dict:
    """Collect rows as dictionaries, keyed by the first column."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def load_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample corpus table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def vocabulary_path(name: str) -> Path:
    """Return the path to a public tokenizer vocabulary."""
    return Path(os.environ["TOKENIZER_DIR"]) / name
