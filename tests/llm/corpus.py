"""Test document builders. All documents are synthetic, including the edge-case and malformed ones."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_df

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "position",
    "lane",
    "size",
    "ids",
    "label",
    "start",
    "text_hash",
    "flips",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "One  two\r\n",
    "a b a b a b",
    "no break space İ ΑΣ ß é \x1c\x85 😀 漢字 <|endoftext|> it's 12,5% \x00",
    "x" * 5000,
]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    num_words=120,
    syllables=("th", "er", "on", "an", "re", "ing", "ed", "st", "ou", "ha"),
):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 20]).capitalize() + "." for i in range(0, num_words, 20)
    )


def with_doc_ids(texts):
    return list(enumerate(texts))


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows and append ``COLLIDING_COLUMNS``."""
    docs = make_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS))


def write_documents(folder, rows):
    """Write ``(doc_id, text, lang)`` rows as the ``documents`` table of a data folder and return the folder path."""
    column_types = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
    records = [
        dict(zip(column_types, (*row, None, None if row[1] is None else len(row[1]))))
        for row in rows
    ]
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        f"{folder}/documents.parquet",
    )
    return str(folder)


def read_stored_rows(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
