import zlib
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.huffman import HuffmanCode, compute_code_lengths
from ledgerlens.llm.jobs import token_files
from ledgerlens.llm.tables import read_vocabulary
from ledgerlens.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpora import create_df, generate_prose
from tests.support import bag

WORD_BPE = "word_bpe_49k.json"


def reference_token_ids(texts, end_id):
    encodings = Tokenizer.from_buffer(read_vocabulary(WORD_BPE)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_limit(counts, limit):
    lengths = compute_code_lengths(np.array([0, *counts]), limit).tolist()
    candidates = [
        candidate
        for candidate in product(range(1, limit + 1), repeat=len(counts))
        if sum(2**-bits for bits in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in candidates
    assert np.dot(lengths[1:], counts) == np.dot(candidates, counts).min()


@pytest.mark.parametrize("limit", [2, 25])
def test_rejects_invalid_code_length_limit(limit):
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(5, np.int64), limit)


def test_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), block_size=3
    )
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 6],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 70),
    st.sampled_from([6, 11, 20]),
)
def test_blocks_decode_independently(ids, block_size, limit):
    code = HuffmanCode(
        compute_code_lengths(np.bincount(ids, minlength=40) << np.arange(40), limit)
    )
    payload, checkpoints = code.encode(np.array(ids), block_size)
    blocks = code.decode(
        np.frombuffer(payload, np.uint8), checkpoints[::-1], block_size
    )
    assert blocks[::-1].ravel()[: len(ids)].tolist() == ids


def test_job_matches_reference_tokenizer(spark, corpus_dir, texts):
    encoded = reference_token_ids(texts, end_id=1)
    starts = accumulate(map(len, encoded), initial=0)
    assert bag(token_files(spark, corpus_dir)) == bag(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, (ids, start) in enumerate(zip(encoded, starts))
    )


def test_documents_and_token_ranges_round_trip(spark, output):
    rng = Random(0)
    rows = [
        (-4, "first"),
        *((doc_id, generate_prose(rng, 9000)) for doc_id in range(40)),
        (40, generate_prose(rng, 60_000)),
    ]
    rows += [(41, "twice"), (41, "twice"), (None, "last")]
    write_token_files(
        create_df(spark, rows[::-1]),
        read_vocabulary(WORD_BPE),
        70_000,
        output,
        block_size=100,
    )

    files = TokenFiles(spark, output)
    encoded = reference_token_ids([text for _, text in rows], end_id=70_000)
    stored = files.documents().toArrow().sort_by("start")
    assert (stored["doc_id"].to_pylist(), stored["ids"].to_pylist()) == (
        [doc_id for doc_id, _ in rows],
        encoded,
    )
    stream = np.concatenate(encoded).tolist()
    for start, stop in [
        (0, 1),
        (1234, 200_001),
        (len(stream) - 5, len(stream) + 5),
        (7, 7),
    ]:
        assert [
            id_
            for row in sorted(files.stretch(start, stop).collect())
            for id_ in row.ids
        ] == stream[start:stop]
    assert files.segments().selectExpr("sum(length(payload))").first()[0] < 1.2 * len(
        stream
    )
