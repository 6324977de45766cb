import json
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.jobs import token_counts
from ledgerlens.llm.pre_tokens import CachedEncoder
from ledgerlens.llm.tables import read_vocabulary
from ledgerlens.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    find_frequent_pre_tokens,
)
from tests.llm.corpora import collect_sorted_by_id, create_df
from tests.support import bag, physical_plan

BYTE_BPE = "byte_bpe_50k.json"
WHITESPACE = [
    character
    for character in map(chr, range(sys.maxunicode + 1))
    if character.isspace()
]
FRAGMENTS = [
    *" " * 9,
    *"\n.,'~sS1é×яΣ\u0301\u180e中",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    *WHITESPACE,
]


@pytest.fixture(scope="module", params=[BYTE_BPE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_vocabulary(request.param)
    return CachedEncoder(tokenizer_json, cache_size=20), Tokenizer.from_buffer(
        tokenizer_json
    )


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode_texts(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_rejects_position_dependent_tokenizer():
    config = json.loads(read_vocabulary(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="neighbouring words"):
        CachedEncoder(json.dumps(config).encode())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.binary(min_size=1, max_size=15), st.integers(0, 15)),
    st.lists(st.binary(min_size=1)),
)
def test_token_count_table_matches_dict_lookup(counts, extra_keys):
    table = TokenCountTable(
        pa.array(counts.keys(), pa.binary()), np.array([*counts.values()])
    )
    lookup_keys = [
        *counts,
        *extra_keys,
        *(key + b"\x00" for key in counts),
        *(key * 16 for key in counts),
    ]
    assert table.get(pa.array(lookup_keys, pa.binary())).tolist() == [
        counts.get(key, -1) for key in lookup_keys
    ]


def test_job_matches_reference_tokenizer(spark, corpus_dir, texts):
    counts = enumerate(reference_token_counts(texts))
    expected = (
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts
    )
    assert bag(token_counts(spark, corpus_dir)) == bag(expected)


def test_small_lookup_table_gives_exact_counts_without_shuffle(
    spark, corpus_dir, texts
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    counts_df = count_tokens(docs_df, read_vocabulary(BYTE_BPE), table_entries=8)
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df)
    ] == reference_token_counts(texts)
    assert "Exchange" not in physical_plan(counts_df)


def test_finds_frequent_pre_tokens_within_capacity(spark):
    rows = [
        (doc_id, f"a often{doc_id} often often w{doc_id} x{doc_id}")
        for doc_id in range(300)
    ]
    frequent = find_frequent_pre_tokens(create_df(spark, rows), capacity=6).to_pylist()
    assert {b"a", b" often"} <= set(frequent) and len(frequent) <= 6
