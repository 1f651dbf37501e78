"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic texts."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stowline.llm.inputs import DOCUMENT_COLUMNS
from stowline.sources.tables import get_table_path
from tests.llm.support import DOCUMENTS_SCHEMA, documents, make_numbered_text
from tests.support import create_arrow_table, records, collect_tuples

EDGE_CASE_ROWS = [
    (1, "some words", "en"),
    (1, "some words", "en"),
    (2, None),
    (3, ""),
    (None, "no id"),
    (4, make_numbered_text("long", 50_000)),
]

# Document IDs each stage returns for EDGE_CASE_ROWS; 0 represents a null ID.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [0, 1, 1, 4],
    "exact_dedup": [1, 3, 4],
    "jaccard_join": [1, 1, 2, 3, 4],
    "substring_dedup": [0, 1, 1, 2, 3, 4],
    "packing": [0, 1, 1, 2, 3, 4],
}


def test_packed_output_reflects_every_stage(spark, tmp_path, byte_pair_model):
    story = make_numbered_text("story", 200)
    passage = make_numbered_text("passage", 60)
    texts = {
        1: "12345 ... 678",
        2: "An exact copy.",
        3: "an EXACT copy.",
        4: story,
        5: story.replace("story100", "edited"),
        6: f"{make_numbered_text('a', 80)} {passage}",
        7: f"{make_numbered_text('b', 40)} {passage} {make_numbered_text('c', 40)}",
        8: passage,
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows)[0],
        get_table_path(str(tmp_path), "documents"),
    )
    tokens_by_doc = defaultdict(list)
    for piece in records(corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")):
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(byte_pair_model)
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        3: texts[3],
        4: story,
        6: texts[6],
        7: f"{make_numbered_text('b', 40)} {make_numbered_text('c', 40)}",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    result = stage(spark, documents(spark, EDGE_CASE_ROWS, clashing=True), data_dir)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.columns == list(DOCUMENT_COLUMNS)
    assert [
        doc_id for (doc_id,) in collect_tuples(result.select("doc_id").fillna(0))
    ] == EXPECTED_IDS_BY_STAGE[name]
    assert stage(spark, documents(spark), data_dir).isEmpty()
