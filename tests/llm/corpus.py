"""Small test corpora. All texts, insults and credentials in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tthree",
    "one two three",
    " one two three ",
    "no break  em 　wide\u0085next \x1cgroup\x00nul",
    "Ünï İstanbul ǅ ß 漢字かな 🙂🙂 é \U0001d11e",
    "it's we'll they'd I'M 'quoted' 1234 5.67 a1b2 ... !!!\n\n\n  indented\r\nline \n",
    "before<|endoftext|>after  <|endoftext|> <|endoftext",
    "x" * 5000,
    "again " * 3000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """document salt leader group group_size keep_id kept size stratum copies priority counts n_words ids
start row block score key rank fingerprint recipe spans toxic quality component_id n_shingles count weight""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with a skewed word distribution and about twelve words per line."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 3])))
        for _ in range(num_words)
    ]
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).rstrip()


def _create_documents_table(
    texts: list, ids: list | None, langs: list | None, sources: list | None
) -> pa.Table:
    num_docs = len(texts)
    columns = [
        ids or list(range(num_docs)),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
    ]
    return pa.table(columns, schema=SCHEMA)


def create_documents_df(
    spark: SparkSession, texts: list, ids=None, langs=None, sources=None, parts: int = 3
) -> DataFrame:
    """Create a documents DataFrame, defaulting to sequential IDs from 0 and a single language and source."""
    return spark.createDataFrame(
        _create_documents_table(texts, ids, langs, sources)
    ).repartition(parts)


def write_data_folder(path, texts: list, ids=None, langs=None, sources=None) -> str:
    """Write the documents and labels tables to ``path``, with a label row for every second document."""
    table = _create_documents_table(texts, ids, langs, sources)
    lengths = pa.array([len(text or "") for text in texts], pa.int64())
    pq.write_table(table.append_column("n_chars", lengths), path / "documents.parquet")
    labelled_ids = table["doc_id"].to_pylist()[::2]
    label_values = pa.array(
        [[1, 0, None][i % 3] for i in range(len(labelled_ids))], pa.int32()
    )
    labels = pa.table(
        {
            "doc_id": pa.array(labelled_ids, pa.int64()),
            "quality": label_values,
            "toxic": label_values,
        }
    )
    pq.write_table(labels, path / "labels.parquet")
    return str(path)


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
