"""Contract tests for all operators: nulls, duplicate rows, long texts, extra columns and empty input."""

from random import Random

import pytest
from pyspark.sql.functions import col, length, lit, octet_length, xxhash64
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm.exact_dedup import TextIndex
from ledgerlens.llm.frames import digest
from ledgerlens.llm.importance import (
    sample_by_score,
    train_importance_model,
    score_importance,
)
from ledgerlens.llm.jaccard import JaccardJoin
from ledgerlens.llm.licenses import learn_licenses, scan_licenses
from ledgerlens.llm.mixing import mix_sources, compute_sampling_rates
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.quality import (
    score_quality,
    train_quality_model,
    compute_rule_stats,
)
from ledgerlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ledgerlens.llm.substring_dedup import (
    count_repeated_words,
    remove_repeated_passages,
)
from ledgerlens.llm.tables import PIECE_MODEL_FILE, read_vocabulary
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import write_token_files
from ledgerlens.llm.toxicity import train_toxicity_model, score_toxicity
from ledgerlens.sources.scratch import materialize
from tests.llm.corpora import (
    LABELS_SCHEMA,
    OUTPUT_COLUMN_NAMES,
    INTERNAL_COLUMN_NAMES,
    create_df,
    generate_edge_case_documents,
    generate_prose,
)
from tests.support import bag


def make_labels(docs):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (4, None, None),
        (6, 1, 1),
        (None, 1, 1),
        (99, 0, 0),
    ]
    return create_df(docs.sparkSession, labels, LABELS_SCHEMA)


def judged(docs):
    stats_df = materialize(compute_rule_stats(docs))
    return score_quality(stats_df, train_quality_model(stats_df, make_labels(docs)))


ANNOTATION_OPERATORS = {
    "pieces": lambda docs: encode_pieces(docs, read_vocabulary(PIECE_MODEL_FILE)),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs))
    ),
    "passages": remove_repeated_passages,
    "quality": judged,
    "token counts": lambda docs: count_tokens(
        docs, read_vocabulary("byte_bpe_50k.json")
    ),
    "licenses": lambda docs: scan_licenses(docs, learn_licenses(docs)),
    "mixing": lambda docs: mix_sources(
        docs, compute_sampling_rates(docs, temperature=1, epochs=12)
    ).filter("copy = 0"),
    "importance": lambda docs: sample_by_score(
        score_importance(docs, train_importance_model(docs, docs.limit(1)))
    ),
}
REPORT_OPERATORS = {
    "exact duplicates": lambda docs: TextIndex(docs.sparkSession).add(docs).report(),
    "near duplicates": near_duplicate_groups,
    "jaccard groups": lambda docs: JaccardJoin(docs).groups(),
    "token files": lambda docs: write_token_files(
        docs, read_vocabulary("word_bpe_49k.json"), 1
    ).documents(packed=True),
}
FILTER_OPERATORS = {
    "exact dedup": lambda docs: TextIndex(docs.sparkSession).add(docs).kept_documents(),
    "near dedup": drop_near_duplicates,
}
OPERATORS = ANNOTATION_OPERATORS | REPORT_OPERATORS | FILTER_OPERATORS


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(generate_edge_case_documents(spark, Random(0)))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_extra_columns_and_empty_input(docs, name):
    result_df, empty_df = OPERATORS[name](docs), OPERATORS[name](docs.limit(0))
    assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )

    result_df = materialize(result_df)
    expected_ids = (
        [1, 2, 2, 4, 6, 7, None]
        if name in FILTER_OPERATORS
        else [row.doc_id for row in docs.select("doc_id").collect()]
    )
    assert bag(result_df.select("doc_id")) == bag(zip(expected_ids))
    if name not in REPORT_OPERATORS:
        passthrough_cols = [
            "doc_id",
            xxhash64("text"),
            "source",
            *(f"`{column}`" for column in INTERNAL_COLUMN_NAMES),
        ]
        passthrough_cols += OUTPUT_COLUMN_NAMES if name in FILTER_OPERATORS else []
        assert bag(result_df.select(*passthrough_cols)) <= bag(
            docs.select(*passthrough_cols)
        )


def test_removes_passages_from_duplicate_rows_but_not_distinct_texts_with_same_id(docs):
    deduped_df = remove_repeated_passages(docs.filter("doc_id IN (1, 2)"))
    assert bag(
        deduped_df.select("doc_id", length("kept_bytes") / octet_length("text"))
    ) == bag([(1, 0.0), (2, 1.0)] * 2)


@pytest.fixture(scope="module")
def long_text():
    """Return a text with more bytes than a task processes in one batch."""
    return generate_prose(Random(5), 450_000)


def test_tokenization_does_not_truncate_long_text(spark, long_text):
    docs = create_df(spark, [(1, long_text)], partitions=1)
    vocab_files = ("byte_bpe_50k.json", "word_bpe_49k.json", PIECE_MODEL_FILE)
    byte_vocab, word_vocab, piece_model = map(read_vocabulary, vocab_files)
    tokenizers = map(Tokenizer.from_buffer, (byte_vocab, word_vocab))
    byte_encoding, word_encoding = (
        tokenizer.encode(long_text, add_special_tokens=False)
        for tokenizer in tokenizers
    )
    assert count_tokens(docs, byte_vocab).select("n_tokens").first()[0] == len(
        byte_encoding.ids
    )
    assert write_token_files(docs, word_vocab, 1).documents().first().ids == [
        *word_encoding.ids,
        1,
    ]
    encoded = encode_pieces(docs, piece_model).first()
    processor = SentencePieceProcessor(model_proto=piece_model)
    assert (
        encoded.model_ids == processor.encode(long_text)
        and processor.decode(encoded.ids) == long_text
    )


def test_deduplication_does_not_truncate_long_texts(spark, long_text):
    suffix_variants_df = create_df(
        spark, enumerate([f"{long_text}a", f"{long_text}b", f"{long_text} a"])
    )
    report_df = TextIndex(spark).add(suffix_variants_df).report()
    assert bag(report_df.select("doc_id", "keep_id")) == bag(enumerate([2, 1, 2]))

    half_matching_text = (
        f"{long_text[: len(long_text) // 2]} {generate_prose(Random(6), 225_000)}"
    )
    groups_df = near_duplicate_groups(
        create_df(
            spark, enumerate([long_text, half_matching_text, f"one more {long_text}"])
        )
    )
    assert bag(groups_df.drop("fingerprint")) == bag(enumerate([0, 1, 0]))

    num_bytes = len(long_text.encode())
    suffix = long_text[-500:]
    deduped_df = remove_repeated_passages(
        create_df(spark, enumerate([long_text, suffix]))
    ).filter("doc_id = 0")
    assert deduped_df.select("removed_spans").first()[0] == [
        (num_bytes - len(suffix.encode()), num_bytes)
    ]


def test_count_repeated_words_handles_duplicate_rows_and_empty_input(docs):
    counts_df = count_repeated_words(docs.filter("doc_id IS DISTINCT FROM 6"))
    assert bag(counts_df) == bag(
        docs.filter("doc_id = 1").select(digest(col("text")), lit(200)).distinct()
    )
    assert not count_repeated_words(docs.limit(0)).collect()
