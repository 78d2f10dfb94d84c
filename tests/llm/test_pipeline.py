"""End-to-end tests for the corpus pipeline. The email address in the test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from botsieve.llm.corpus import read_corpus_table
from botsieve.llm.jobs import WORD_TOKENIZER
from botsieve.llm.segments import tokenizer_path
from tests.llm.documents import (
    create_documents,
    make_edge_case_rows,
    prose,
    generate_words,
)
from tests.support import index_by_key


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 60 + doc_id % 40) for doc_id in range(300)}
    texts |= {
        doc_id: " | ".join(generate_words(doc_id, 50)) for doc_id in range(300, 360)
    }
    texts |= {
        400: texts[1],
        401: texts[2] + " More.",
        402: f"{prose(402)} {prose(500, 30)}",
    }
    texts |= {403: f"{prose(403)} Write to ann@example.org."}
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": t, "n_chars": len(t)}
            for doc_id, t in texts.items()
        ],
        "labels": [{"doc_id": doc_id, "quality": 1} for doc_id in range(0, 300, 2)],
        "benchmark": [{"item_id": 1, "text": prose(500, 30)}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    encoded = index_by_key(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), "doc_id"
    )
    expected_ids, columns = (
        set(texts),
        read_corpus_table(spark, str(tmp_path), "documents").columns,
    )
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(300, 360), [400, 401], [402], []]
    ):
        expected_ids -= set(dropped_ids)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (
            stage_df.columns == columns
            and index_by_key(stage_df, "doc_id").keys() == expected_ids
        )

    texts[403] = f"{prose(403)} Write to [EMAIL]."
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert index_by_key(stage_df, "doc_id", "n_chars") == {
        doc_id: len(texts[doc_id]) for doc_id in expected_ids
    }
    assert {doc_id: row.ids for doc_id, row in encoded.items()} == {
        doc_id: reference_tokenizer.encode(texts[doc_id]).ids for doc_id in expected_ids
    }


def test_stages_handle_edge_case_rows_with_broadcast_disabled(
    spark, small_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("botsieve.llm.corpus.BROADCAST_KEYS", -1)
    docs = create_documents(spark, make_edge_case_rows(prose(1))[:-1])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, small_dir).checkpoint()
    assert [row.doc_id for row in docs.filter("n_tokens > 0").collect()] == [904, 904]
