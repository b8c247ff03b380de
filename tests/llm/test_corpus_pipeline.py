import numpy as np

import corpus_pipeline
from daybook.llm.near_copies import near_copies
from daybook.llm.pieces import encoder, read_model
from daybook.llm.pii import find_pii


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    groups = {r.id: r.component_id for r in near_copies(docs).collect()}
    language = {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, small_dir).select("doc_id").collect()}
    assert len(language) >= 0.98 * docs.count()
    coder = encoder(read_model())
    result = corpus_pipeline.run(spark, small_dir).collect()
    assert {groups[r.doc_id] for r in result} == {groups[i] for i in language}
    assert len(result) == len({groups[i] for i in language})
    masked = {r.doc_id: r.text for r in corpus_pipeline.without_personal_data(spark, docs, small_dir).collect()}
    for r in result:
        ids = np.array(r.token_ids, np.int64)
        assert coder.decode(ids, np.array([0, len(ids)])) == [masked[r.doc_id]]
    left = spark.createDataFrame(list(masked.items()), "doc_id long, text string")
    assert find_pii(left).where("size(pii) > 0").count() == 0


def test_stages_take_empty_tables_and_odd_rows(spark, small_dir):
    odd = small_dir.replace("sf0.001", "odd")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for frame in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            frame_columns = frame.columns
            frame = stage(spark, frame, odd)
            if name != "pieces":
                assert frame.columns == frame_columns
        frame.count()
