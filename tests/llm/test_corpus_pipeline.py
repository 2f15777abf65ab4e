"""Test the pipeline stages with injected documents. The insults and password are synthetic."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from arealens.llm.segments import resolve_tokenizer_path
from arealens.runtime.storage import stage
from tests.comparing import to_pandas
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PLANTED_ID_OFFSET = 10**6


@pytest.fixture(scope="module")
def clean(labelled) -> pd.DataFrame:
    return labelled.query(
        "quality == 1 and toxic == 0 and lang == 'en' and 1500 < n_chars < 4000"
    )


def test_detects_injected_cases_and_retains_clean_documents(
    spark, corpus_dir, clean, tmp_path
):
    text = clean.text.iloc[0]
    reversed_text = " ".join(text.split(" ")[::-1])
    injected_texts = [
        text,
        f"{text} And one more.",
        text.upper().replace(" ", "!! "),
        f"{text[:700]} You stupid idiot, you worthless scum, pathetic moron.",
        f"{reversed_text} password=hunter2-hunter2",
    ]
    injected_docs = pd.DataFrame(
        {
            "doc_id": PLANTED_ID_OFFSET + np.arange(5),
            "text": injected_texts,
            "n_chars": 0,
        }
    )
    docs = pd.concat(
        [pd.read_parquet(f"{corpus_dir}/documents.parquet"), injected_docs]
    )
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    (tmp_path / "labels.parquet").symlink_to(f"{corpus_dir}/labels.parquet")

    chunks = to_pandas(corpus_pipeline.run(spark, str(tmp_path))).sort_values("start")
    assert set(chunks.doc_id[chunks.doc_id >= PLANTED_ID_OFFSET]) == {
        PLANTED_ID_OFFSET + 4
    }
    assert clean.doc_id.isin(chunks.doc_id).mean() > 0.8
    *token_ids, eos_id = np.frombuffer(
        b"".join(chunks.ids[chunks.doc_id == PLANTED_ID_OFFSET + 4]), "<u4"
    )
    decoded = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).decode(
        token_ids
    )
    assert decoded.endswith(" password=[SECRET]") and eos_id == 1


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, clean, clashing, name, step
):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, f"{LONG_TEXT} password=hunter2-hunter2"], start=1)
    )
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in texts.items()
    ]
    clean_rows = [
        (doc_id, clean.text.iloc[0], "en", None, 7) for doc_id in (0, 0, None)
    ]
    docs_df = spark.createDataFrame(edge_case_rows + clean_rows, SCHEMA).coalesce(1)
    result_df = stage(step(spark, clashing(docs_df), corpus_dir))
    edge_case_pdf = to_pandas(result_df.where("doc_id > 0"))
    if name == "packing":
        assert result_df.where("start = 0").count() == len(edge_case_rows + clean_rows)
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
        token_buffers = (
            edge_case_pdf.sort_values("start").groupby("doc_id").ids.agg(b"".join)
        )
        decoded = [
            tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
            for buffer in token_buffers
        ]
        assert decoded == [text or "" for text in texts.values()]
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.where("lang = 'en'").count() == (
            2 if name == "near_dedup" else 3
        )
        output_texts = dict(zip(edge_case_pdf.doc_id, edge_case_pdf.text))
        if name == "quality_classifier":
            blank_doc_ids = {1, 2, 3}
            assert output_texts.items() <= texts.items() and blank_doc_ids.isdisjoint(
                output_texts
            )
        elif name == "secret_scans":
            assert output_texts == texts | {
                len(texts): f"{LONG_TEXT} password=[SECRET]"
            }
        else:
            assert output_texts == texts
    assert step(spark, docs_df.limit(0), corpus_dir).isEmpty()
