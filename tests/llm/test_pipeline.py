import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from smeltery.llm import queries
from smeltery.llm.corpus import stored
from tests.llm.support import replace_words, generate_text, with_conflicting_columns
from tests.support import create_arrow_table

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(900, 30)
FOOTER = generate_text(901, 50)
CLEAN_DOCS = {doc_id: f"{generate_text(doc_id, 120)}\n{FOOTER}" for doc_id in range(60)}
# Deliberately degraded to exercise the quality classifier.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id).upper().replace(" ", "!! ")
    for doc_id in range(60, 100)
}
INJECTED_DOCS = {
    100: CLEAN_DOCS[1],
    101: replace_words(CLEAN_DOCS[2], 9),
    102: generate_text(3, 120).replace(" ", "\t"),
    103: f"{generate_text(103)} {ITEM}",
    104: None,
    105: "",
}


def write_inputs(data_dir, docs: list[tuple]) -> str:
    labels = [(doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in range(0, 100, 2)] + [
        (None, 1, 0),
        (1, None, None),
    ]
    tables = {
        "documents": create_arrow_table(
            DOCUMENT_COLUMNS,
            [(doc_id, text, None, "web", len(text or "")) for doc_id, text in docs],
        ),
        "labels": create_arrow_table("doc_id long, quality int, toxic int", labels),
        "benchmark": create_arrow_table("item_id long, text string", [(1, ITEM)]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        [
            *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
            (5, CLEAN_DOCS[5]),
            (None, generate_text(200)),
        ],
    )
    docs_df, removed_by_stage = (
        with_conflicting_columns(queries.read_table(spark, data_dir, "documents")),
        {},
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir))
        removed_by_stage[name] = sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.where("n_chars <> length(text)").isEmpty()
        )
    assert removed_by_stage == {
        "quality_classifier": [*LOW_QUALITY_DOCS, 104, 105],
        "line_dedup": [100, 101],
        "simhash_near_dedup": [5, 102],
        "benchmark_decontamination": [103],
    }

    vocabulary = queries.read_vocabulary(spark)
    decode = vocabulary.encoding().decode
    packed = pack(spark, docs_df, data_dir).collect()
    texts = {
        row.doc_id: decode(np.frombuffer(row.tokens, vocabulary.id_type)[:-1].tolist())
        for row in packed
    }
    assert texts == {doc_id: generate_text(doc_id, 120) for doc_id in CLEAN_DOCS} | {
        0: CLEAN_DOCS[0],
        None: generate_text(200),
    }


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).collect() == []
