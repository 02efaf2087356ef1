"""Synthetic text and edge-case rows for the text operator tests."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ke ki ko ta te ti to na no ru mu sa shi".split(),
    "vo": "vol ber gün dach lopp wex für zim öl bry".split(),
}

# Sentences in languages that no test trains on.
FOREIGN_TEXTS = [
    "Это предложение написано на русском языке, и оно довольно длинное.",
    "これは日本語で書かれた文章で、少し長いです。",
    "هذه جملة مكتوبة باللغة العربية وهي طويلة بعض الشيء",
    "यह वाक्य हिंदी में लिखा गया है और थोड़ा लंबा है।",
    "Szczebrzeszyn jest miastem w województwie lubelskim, przy którym płynie Wieprz.",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row key id size digest node root host score kept overlap secrets shard position length ids draw
    lang_pred held_out n_words signature sequence_id offset count leader virtual_slot measures try
""".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "ka") -> str:
    rng, words = Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        word = word.capitalize() if i % 10 == 0 else word
        words.append(word + (rng.choice([". ", ".\n"]) if i % 10 == 9 else " "))
    return "".join(words).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for i in Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "12345 !!!",
    "\0",
    "\ufeff😀 a\u00a0b\u2003c\u0085d İSTANBUL ǅ 日本語",
    "x" * 70_000,
    "tick tock " * 3_000,
    generate_text(0, 40_000),
]
# Each edge-case text appears twice with the same id, followed by rows with null or colliding ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9_000),
    *enumerate(EDGE_CASE_TEXTS, 9_000),
]
EDGE_CASE_ROWS += [
    (None, generate_text(1)),
    (None, generate_text(1)),
    (None, None),
    (9_000, generate_text(2)),
    (-(2**63), "b"),
]


def write_table(data_dir: Path, name: str, schema: str, rows: list[tuple]) -> str:
    """Write a table as three Parquet files, adding ``CONFLICTING_COLUMNS``. Returns ``data_dir``.

    Rows that are shorter than the schema are padded with nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(3):
        records = [dict(zip(arrow_schema.names, row)) for row in rows[part::3]]
        table = pa.Table.from_pylist(records, arrow_schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def read_sample_rows(sample_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
