"""Tables of documents, and the given corpus in pandas and in DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from arealens import llm
from arealens.llm.byte_pairs import BytePairEncoder
from arealens.llm.segments import resolve_tokenizer_path

# Names that the operators use for their results and their working columns.
CONFLICTING_COLUMNS = """
    id size SCORE kept label predicted toxic secrets ids decoded pieces length start shard position
    n_words probability fingerprint buckets component rank host rule verdict vector block _rows a.b
""".split()


@pytest.fixture(scope="session")
def clashing():
    """Add columns whose names an operator might trip over."""
    return lambda df: df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def documents(frame):
    """Build a table from texts, numbered from 0 unless ids are given."""

    def build(texts, ids=None):
        ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
        return frame(doc_id=ids, text=pa.array(texts, pa.string())).coalesce(2)

    return build


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Tables with enough labels to learn from."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def labelled(corpus_dir) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{corpus_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    return docs.merge(labels)


@pytest.fixture(scope="session")
def given_texts(small_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.fixture(scope="session")
def by_sql(small_dir):
    """Run the statement that restates a query."""

    def result(query) -> pd.DataFrame:
        with duckdb.connect() as database:
            for name in ("documents", "pages", "embeddings"):
                database.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
            path = Path(llm.__file__).parent / "sql" / f"{query.__name__}.sql"
            return database.sql(path.read_text()).to_arrow_table().to_pandas()

    return result


@pytest.fixture
def byte_pairs() -> BytePairEncoder:
    return BytePairEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))
