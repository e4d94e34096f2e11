"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from petrilake.sql_definitions import load_definition

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row words score count copies stays candidates measures rate token bucket group_id set length "
    "start offset rank place identity keeper payload dims task own stretch turns domain"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefgh") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(texts: Iterable[str | None], lang: str | None = "en") -> pa.Table:
    rows = [
        dict(doc_id=i, text=text, lang=lang, source="web")
        for i, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(rows, DOCUMENTS)


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def make_edge_case_documents() -> pa.Table:
    """Build a corpus with nulls, empty and very long texts, duplicates and conflicting columns."""
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "1234 ... 5",
        "One",
        "ONE",
        "ÉCOLE école İ K ΟΔΟΣ 語 \U0001f600 no break\x1fhere \x00 é ́e",
        "a b c a b c d\n\nsame line\nsame line\nsame line \n \n \n# * $ % & | < >",
        "The MIT-License, apache\nLICENSE; mit licenses, émit license, General Public License",
        "it's <|endoftext|>done",
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(1, 80) + " tail",
        generate_text(2, 30_000) + " mit license",
    ]
    docs = make_documents(texts)
    null_id_docs = pa.Table.from_pylist([{}, {"text": generate_text(1, 80)}], DOCUMENTS)
    return with_conflicting_columns(
        pa.concat_tables([docs, docs[10:11], docs[8:9], null_id_docs])
    )


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def run_sql_definition(name: str, docs: pa.Table) -> list[tuple]:
    """Run the named SQL definition against ``docs`` in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        conn.register("documents", docs.select(["doc_id", "text"]))
        return conn.sql(load_definition(name)).fetchall()
