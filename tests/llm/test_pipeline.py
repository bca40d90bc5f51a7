"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm.corpus import get_tokenizer_path
from candlemill.llm.queries import PACKING_TOKENIZER
from candlemill.llm.token_ids import TOKEN_ID_DTYPE
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, write_table

BENCHMARK_ITEM = generate_text(900, 25)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 300) for doc_id in range(40)} | {
    40: generate_text(40, 5000),
    41: None,
}
PII_DOCS = {50: f"{generate_text(50, 30)} ask Mrs Okafor at a.b@example.org"}
REJECTED_DOCS = [
    *[
        (
            doc_id,
            f"{generate_text(doc_id, 30)} worthless idiot {generate_text(-doc_id, 30)}",
        )
        for doc_id in range(60, 70)
    ],
    (3, CLEAN_DOCS[3]),
    (70, CLEAN_DOCS[1].upper()),
    (71, f"{CLEAN_DOCS[40]} more"),
    (72, ""),
    (80, f"{generate_text(80, 200)} {BENCHMARK_ITEM}"),
]


def write_pipeline_inputs(data_dir, rows: list[tuple]) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = dict.fromkeys(
        ["n_chars", *CONFLICTING_COLUMNS], pa.nulls(len(rows), pa.int64())
    )
    write_table(data_dir, "documents", doc_id=ids, text=texts, **extra_columns)
    write_table(
        data_dir,
        "labels",
        doc_id=[*range(20), *range(60, 65)],
        toxic=[0] * 19 + [None] + [1] * 5,
    )
    write_table(data_dir, "benchmark", item_id=[1, 2], text=[BENCHMARK_ITEM, None])
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_pipeline_inputs(
            tmp_path, [*CLEAN_DOCS.items(), *PII_DOCS.items(), *REJECTED_DOCS]
        ),
    )
    token_ids_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(packed_df, "doc_id", "start", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected_texts = CLEAN_DOCS | {
        50: f"{generate_text(50, 30)} ask Mrs [NAME] at [EMAIL]"
    }
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path, [])).isEmpty()
