import struct
from random import Random

import pytest
from pyspark.sql.functions import array, array_compact, array_prepend, col
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.jobs import piece_segmentations
from ledgerlens.llm.piece_lattice import PieceModel
from ledgerlens.llm.pieces import decode_pieces, encode_pieces, segmentation
from ledgerlens.llm.tables import PIECE_MODEL_FILE, read_vocabulary
from tests.llm.corpora import collect_sorted_by_id, create_df


@pytest.fixture(scope="module")
def model():
    return read_vocabulary(PIECE_MODEL_FILE)


def build_unigram_model(scores):
    """Build a serialized unigram model from synthetic piece scores, encoding the protobuf fields by hand."""

    def serialize_piece(text, score, piece_type):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return serialize_piece("<unk>", 0, piece_type=2) + b"".join(
        serialize_piece(text, score, piece_type=1) for text, score in scores.items()
    )


def reference_nbest_scores(piece_model, text, n_best):
    """Return the top ``n_best`` segmentation scores of a normalized text, keeping ``n_best`` per prefix."""
    best_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        ids = {
            start: piece_model.ids.get(text[start:end])
            for start in range(max(0, end - 16), end)
        }
        ids[end - 1] = piece_model.ids.get(text[end - 1], piece_model.unknown_id)
        edges = {
            start: piece_model.scores[piece_id]
            for start, piece_id in ids.items()
            if piece_id is not None
        }
        path_scores = [
            prefix_score + score
            for start, score in edges.items()
            for prefix_score in best_scores[start]
        ]
        best_scores.append(sorted(path_scores, reverse=True)[:n_best])
    return best_scores[-1]


def collect_segmentations(encoded_df, n_best):
    scores = array_prepend("alternatives.score", col("score"))
    paths = array_compact(array(*map(segmentation, range(n_best))))
    return collect_sorted_by_id(
        encoded_df.select(
            "doc_id", scores.alias("scores"), paths.alias("paths"), "round_trips"
        )
    )


def test_nbest_segmentations_match_reference_and_round_trip(
    spark, corpus_dir, texts, model
):
    processor = SentencePieceProcessor(model_proto=model)
    piece_model = PieceModel(model)
    for text, row in zip(
        texts,
        collect_segmentations(piece_segmentations(spark, corpus_dir, n_best=6), 6),
        strict=True,
    ):
        assert row.scores == reference_nbest_scores(
            piece_model, processor.normalize(text), 6
        )
        assert len({tuple(path) for path in row.paths}) == len(row.scores)
        assert row.round_trips and all(
            processor.decode(path) == text for path in row.paths
        )
        if text.isascii() and text.isprintable():
            assert [piece_model.scores[path].sum() for path in row.paths] == row.scores


@pytest.mark.parametrize("across_words", [[], ["a▁b"]])
def test_unigram_nbest_matches_sentencepiece(spark, across_words):
    rng = Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "▁a",
        "▁b",
        "ab",
        "ba",
        "aa",
        "▁ab",
        "bab",
        "abba",
        *across_words,
    ]
    model = build_unigram_model({piece: -rng.uniform(1, 6) for piece in pieces})
    texts = ["a", "abba", "ba bba", " aab   b "]
    rows = collect_segmentations(
        encode_pieces(
            create_df(spark, enumerate(texts), partitions=1), model, n_best=3
        ),
        3,
    )
    assert [row.paths for row in rows] == SentencePieceProcessor(
        model_proto=model
    ).nbest_encode_as_ids(texts, 3)


def test_model_ids_match_sentencepiece_encoding(spark, texts, model):
    rng = Random(2)
    # Small alphabets produce many tied merges, and long runs produce words too long for vectorized merging.
    alphabets = ["ab ", "  -", "=*-_.", "ethan", "о ст\n中😀"]
    random_texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in [3, 9, 40, 400] * 10
    ]
    texts = [*texts, *random_texts, "a" * 1001, " " * 777, "ab" * 999, "▁x ▁"]
    encoded = collect_sorted_by_id(
        encode_pieces(create_df(spark, enumerate(texts)), model, n_best=1).select(
            "doc_id", "model_ids"
        )
    )
    assert [row.model_ids for row in encoded] == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_unigram_model_ids_match_best_path(spark):
    model = build_unigram_model({"▁": -1, "a": -2, "b": -2, "ab": -5, "ba": -3})
    texts = ["", "abab", "ab ba"]
    encoded = collect_sorted_by_id(
        encode_pieces(create_df(spark, enumerate(texts), partitions=1), model)
    )
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert (
        [row.model_ids for row in encoded] == [row.ids for row in encoded] == expected
    )


def test_literal_word_boundary_marker_is_reported_as_round_trip_failure(spark, model):
    row = encode_pieces(
        create_df(spark, [(1, "a▁b")], partitions=1), model, n_best=1
    ).first()
    assert (row.round_trips, row.alternatives) == (False, [])


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, texts, model):
    processor = SentencePieceProcessor(model_proto=model)
    id_lists = [
        *processor.encode(texts, add_bos=True, add_eos=True),
        None,
        [None, -5, 10**6],
        [processor["<0xFF>"]],
    ]
    ids_df = create_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>", partitions=1
    )
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(decode_pieces(ids_df, model, col("ids")))
    ]
    assert decoded == [*texts, "", "⁇  ⁇  ⁇ ", "\ufffd"]
