from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerlens.llm.tables import PIECE_MODEL_FILE, read_documents, read_vocabulary
from ledgerlens.sources.scratch import materialize
from tests.llm.corpora import generate_edge_case_documents, generate_prose, write_corpus
from tests.support import bag, stopped_at_commit


def run_pipeline_stages(spark, docs, data_dir):
    return [
        docs := materialize(stage(spark, docs, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    clean = [generate_prose(rng, 1500) for _ in range(40)]
    # "wazzock" is a placeholder for abusive language.
    toxic = [f"wazzock {generate_prose(rng, 40)} wazzock" for _ in range(20)]
    texts = [
        *clean,
        *(f"{text} more" for text in clean[:5]),
        *(text.replace("\n", "") for text in clean[5:10]),
        *toxic,
    ]
    documents = [
        (doc_id, text, "en", "web" if doc_id % 8 else "books", len(text))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents,
        [(doc_id, None, int(doc_id >= 50)) for doc_id in range(20, 62)],
    )

    *cleaned_dfs, mixed_df, encoded_df = run_pipeline_stages(
        spark, read_documents(spark, data_dir), data_dir
    )
    assert list(map(bag, cleaned_dfs)) == [
        bag(documents[:size]) for size in (50, 45, 40)
    ]
    copy_counts = bag(mixed_df)
    assert set(copy_counts) <= set(documents[:40]) and max(copy_counts.values()) > 1
    processor = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL_FILE))
    decoded = ((row.doc_id, processor.decode(row.ids)) for row in encoded_df.collect())
    assert bag(decoded) == bag(mixed_df.select("doc_id", "text"))
    assert all(
        row.model_ids == processor.encode(texts[row.doc_id])
        for row in encoded_df.collect()
    )
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(encoded_df)


@pytest.mark.parametrize(
    ("limit", "counts"), [(99, [10, 7, 7]), (0, [0, 0, 0])], ids=["odd rows", "no rows"]
)
def test_stages_preserve_input_schema(spark, tmp_path, limit, counts):
    docs = materialize(generate_edge_case_documents(spark, Random(0)).limit(limit))
    *cleaned_dfs, mixed_df, encoded_df = run_pipeline_stages(
        spark, docs, write_corpus(tmp_path, [])
    )
    assert all(df.dtypes == docs.dtypes for df in [*cleaned_dfs, mixed_df])
    assert [
        df.count() for df in cleaned_dfs
    ] == counts and encoded_df.count() == mixed_df.count()


def test_interrupted_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, output, monkeypatch
):
    executed_stages = []

    def make_drop_stage(doc_id):
        return lambda spark, docs, data_dir: executed_stages.append(
            doc_id
        ) or materialize(docs).filter(f"doc_id != {doc_id}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"without_{doc_id}", make_drop_stage(doc_id)) for doc_id in range(3)],
    )
    data_dir = write_corpus(tmp_path, zip(range(4)))
    with stopped_at_commit(2):
        corpus_pipeline.run(spark, data_dir, output)
    assert corpus_pipeline.run(
        spark, data_dir, output
    ).count() == 1 and executed_stages == [0, 1, 1, 2]
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, zip(range(9))), output
        ).count()
        == 6
    )
