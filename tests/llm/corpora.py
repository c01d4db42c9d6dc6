"""Small test corpora and helpers. All text is synthetic, including low-quality and toxic samples."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ra té vo zu pi ßa dor".split()
TOXIC_WORDS = "nitwit dolt buffoon oaf".split()
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "doc id key row record order start end word count score keep tags lot anchor fingerprint"
    " component verdict n_words n_tokens kept_text kept_bytes removed_spans token_ids shard slot"
    " vector cell rank coverage item_id found a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def build_edge_case_corpus(
    long_doc_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with exact duplicates, near-duplicates, shared passages and assorted edge cases."""
    passage = generate_text(1, 90)
    original = generate_text(2, 400)
    return [
        (1, original),
        (2, original),
        (3, apply_random_edits(original, 3)),
        (-4, apply_random_edits(original, 4, n_edits=3).upper()),
        *(
            (
                10 + n,
                f"{generate_text(10 + n, 30 + n)} {passage}\t{generate_text(40 + n, 25)}",
            )
            for n in range(8)
        ),
        (20, None),
        (21, ""),
        (22, " \t\r\n\v\f "),
        (23, "one"),
        (24, "Ünï code  two\x00"),
        (25, "ha " * 700),
        (26, "é" * 900),
        (27, f"{generate_text(27, 100)} and again {generate_text(27, 100)}"),
        (30, generate_text(30, 120)),
        (30, generate_text(30, 120)),
        (31, f"{generate_text(31, 50)} {passage}"),
        (31, generate_text(32, 200)),
        (None, original),
        (None, generate_text(33, 80)),
        (None, None),
        (2**62, f"{generate_text(34, long_doc_words)} {passage}"),
    ]


def read_stored_texts(data_dir: Path) -> list[tuple[int, str]]:
    columns = pq.read_table(data_dir / "documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


def create_documents_df(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return with_conflicting_columns(df.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit("extra").alias(name) for name in names))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def build_labelled_corpus(n_docs: int) -> list[tuple[int, str, int, int]]:
    """Build ``(doc_id, text, quality, toxic)`` rows with binary labels, where quality 1 is good."""
    rows = []
    for doc_id in range(n_docs):
        rng = random.Random(doc_id)
        words = generate_text(1000 + doc_id, rng.randint(40, 300)).split(" ")
        defect_type = rng.randrange(12)
        is_toxic = rng.random() < 0.15
        if defect_type == 0:
            words = [f"{word.upper()}!!" for word in words]
        elif defect_type == 1:
            words = words[:3] * 40
        for toxic_word in rng.sample(TOXIC_WORDS, 3 * is_toxic):
            words.insert(rng.randrange(len(words)), toxic_word)
        rows.append((doc_id, " ".join(words), int(defect_type > 1), int(is_toxic)))
    return rows
