from hashlib import sha256

import pytest

from ledgerlens.llm.exact_dedup import TextIndex
from ledgerlens.llm.hash_chains import TextEquality
from ledgerlens.llm.hash_directory import Directory, split_buckets
from ledgerlens.llm.jobs import exact_duplicates
from ledgerlens.llm.tables import read_documents
from ledgerlens.plans import get_reference_sql
from ledgerlens.sources.scratch import materialize
from tests.llm.corpora import create_df, write_corpus
from tests.support import assert_matches_sql, bag, stopped_at_commit


@pytest.mark.parametrize("folder", ["corpus_dir", "small_dir"])
def test_job_matches_reference_sql_and_is_idempotent(spark, request, output, folder):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        assert_matches_sql(
            exact_duplicates(spark, data_dir, output),
            get_reference_sql(exact_duplicates),
            data_dir,
        )


@pytest.mark.parametrize("hash_bits", [3, 63], ids=["colliding hashes", "whole hashes"])
def test_incremental_batches_with_small_buckets_match_single_batch(
    spark, corpus_dir, output, hash_bits
):
    docs_df = read_documents(spark, corpus_dir)
    depths = []
    for batch_filter in ("doc_id % 4 = 1", "doc_id % 4 != 1"):
        index = TextIndex(
            spark, output, bucket_bytes=8000, equality=TextEquality(hash_bits=hash_bits)
        )
        depths.append(index.add(docs_df.filter(batch_filter)).directory.depth)
    assert 0 < depths[0] < depths[1] <= hash_bits
    assert_matches_sql(index.report(), get_reference_sql(exact_duplicates), corpus_dir)
    assert bag(index.kept_documents()) == bag(
        docs_df.join(index.report().filter("kept"), "doc_id", "left_semi")
    )


def test_small_batch_rewrites_one_bucket_and_interrupted_batch_rewrites_none(
    spark, output
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)]
    TextIndex(spark, output, bucket_bytes=3000).add(create_df(spark, rows))
    with stopped_at_commit():
        TextIndex(spark, output, bucket_bytes=3000).add(
            create_df(spark, [(500, "lost")])
        )
    index = TextIndex(spark, output, bucket_bytes=3000).add(
        create_df(spark, [(100, "text  0")])
    )

    buckets_per_batch = bag(
        index.directory.slots.dropDuplicates(["bucket"]).select("batch")
    )
    assert buckets_per_batch[2,] == 1 < buckets_per_batch[1,]
    assert bag(index.kept_documents()) == bag([*rows[1:], (100, "text  0")])
    with pytest.raises(ValueError, match="columns"):
        index.add(create_df(spark, [], "doc_id long, text string, extra int"))


def test_keeps_exactly_one_row_among_ties_and_duplicates(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "a\tb"),
        (1, "ab"),
        (None, "é"),
        (None, "é"),
        (3, "a\xa0b"),
    ]
    report_df = (
        TextIndex(spark).add(create_df(spark, rows)).report().drop("text_sha256")
    )
    whitespace_group = [
        (2, 2, 4, True),
        (2, 2, 4, False),
        (None, 2, 4, False),
        (1, 2, 4, False),
    ]
    assert bag(report_df) == bag(
        [
            *whitespace_group,
            (None, None, 2, True),
            (None, None, 2, False),
            (3, 3, 1, True),
        ]
    )


def test_hash_chain_can_span_multiple_slices(spark):
    rows = [(doc_id, "xyz"[doc_id % 3] * 900_000) for doc_id in range(9)]
    report_df = (
        TextIndex(spark, equality=TextEquality(hash_bits=0))
        .add(create_df(spark, rows, partitions=4))
        .report()
    )
    assert bag(report_df.drop("text_sha256")) == bag(
        (doc_id, doc_id % 3, 3, doc_id < 3) for doc_id in range(9)
    )


def test_only_overflowing_buckets_split_and_double_the_directory(spark):
    def grow_directory(directory, loads):
        keys_df = create_df(
            spark,
            [(prefix << 60, load) for prefix, load in enumerate(loads) if load],
            "hash long, load long",
        )
        located_df = directory.locate(keys_df)
        updated = directory.replacing(
            located_df,
            materialize(split_buckets(located_df, capacity=4, bits=3)),
            batch=1,
        )
        return Directory(materialize(updated.slots), updated.depth)

    def collect_buckets(directory):
        return [row.bucket for row in directory.slots.orderBy("slot").collect()]

    directory = grow_directory(Directory.empty(spark), [4, 3, 1, 0, 1, 1, 1, 1])
    assert collect_buckets(directory) == [8, 9, 5, 5, 3, 3, 3, 3]
    assert collect_buckets(grow_directory(directory, [0, 0, 9, 0, 3, 0, 3, 0])) == [
        8,
        9,
        5,
        5,
        6,
        6,
        7,
        7,
    ]


def test_directory_grows_beyond_one_million_slots(spark):
    directory = Directory.empty(spark)
    located_df = directory.locate(
        create_df(spark, [(0, 3), (1 << 42, 3)], "hash long, load long")
    )
    directory = directory.replacing(
        located_df, materialize(split_buckets(located_df, capacity=4, bits=40)), batch=1
    )
    assert (directory.depth, directory.slots.count()) == (21, 1 << 21)
    assert bag(directory.locate(located_df.select("hash")).select("bucket")) == bag(
        [(1 << 21,), ((1 << 21) + 1,)]
    )


def test_rerun_after_append_matches_full_recompute(spark, tmp_path, output, texts):
    for size in (30, len(texts)):
        report_df = exact_duplicates(
            spark, write_corpus(tmp_path, enumerate(texts[:size])), output
        )
    keys = [b"".join(text.encode().split()) for text in texts]
    expected = []
    for doc_id, key in enumerate(keys):
        group = [
            other_id for other_id, other_key in enumerate(keys) if other_key == key
        ]
        keep_id = min(group, key=lambda other_id: -len(texts[other_id]))
        expected.append(
            (doc_id, keep_id, len(group), doc_id == keep_id, sha256(key).hexdigest())
        )
    assert bag(report_df) == bag(expected)
