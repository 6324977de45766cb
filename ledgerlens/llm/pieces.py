"""SentencePiece encoding and decoding, with document-level N-best segmentation."""

from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size

from ledgerlens.llm.arrays import Chunks, binary_array, flatten_bytes, list_array
from ledgerlens.llm.frames import sanitized_text, with_struct_fields
from ledgerlens.llm.piece_lattice import Lattice, PieceModel
from ledgerlens.llm.tasks import Columns, WorkerSingleton, apply_batch_udf

_SEGMENTATIONS_SCHEMA = (
    "ids array<int>, score double,"
    " alternatives array<struct<score double, edits array<struct<start int, length int, ids array<int>>>>>,"
    " round_trips boolean, model_ids array<int>"
)


def encode_pieces(docs: DataFrame, model_proto: bytes, n_best: int = 4) -> DataFrame:
    """Add the ``n_best`` most probable segmentations of each text, given a serialized SentencePiece model.

    ``ids`` is the best segmentation and ``score`` is its log probability. ``round_trips`` is true if
    decoding ``ids`` reproduces the text; normalization or a literal U+2581 can prevent that.
    ``alternatives`` lists the next-best segmentations in order, or fewer if the text has no more. They
    differ from the best in only a word or two, so each is stored as a score and a list of edits to
    ``ids``, which ``segmentation`` applies. Tie-breaking depends only on the text. Null or empty text
    gets no ids, a score of 0 and no alternatives. Every row is encoded, including duplicates. Existing
    columns with the output names are overwritten, all others pass through, and empty input returns an
    empty DataFrame.

    For a BPE model, the segmentations are valid encodings suitable for subword regularization, but the
    best one may differ from the greedy BPE encoding. ``model_ids`` holds the greedy encoding, which is
    the input that a model trained on the corpus will receive. It has no special handling for
    user-defined symbols. For a unigram model, ``model_ids`` equals ``ids``.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")
    shared_model = WorkerSingleton(docs.sparkSession, partial(PieceModel, model_proto))
    segmentations = apply_batch_udf(
        lambda texts: _segment(texts, shared_model.get(), n_best),
        _SEGMENTATIONS_SCHEMA,
        sanitized_text(),
    )
    return with_struct_fields(docs, segmentations)


def decode_pieces(df: DataFrame, model_proto: bytes, ids: Column) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null array decodes to an empty string, and null or out-of-vocabulary ids decode as the unknown token.
    """
    shared_model = WorkerSingleton(df.sparkSession, partial(PieceModel, model_proto))
    return with_struct_fields(
        df,
        apply_batch_udf(
            lambda id_lists: [shared_model.get().decode(id_lists)],
            "decoded string",
            ids,
        ),
    )


def segmentation(rank: int) -> Column:
    """Return the segmentation ids at zero-based ``rank`` in ``encode_pieces`` output, or null if out of range."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return (
        aggregate(reverse(get("alternatives", rank - 1)["edits"]), "ids", apply_edit)
        if rank
        else col("ids")
    )


def _segment(texts: pa.Array, model: PieceModel, n_best: int) -> Columns:
    chunks = model.words(texts)
    lattice = Lattice(model, chunks.distinct)
    ids, word_offsets = _expand_to_text_order(*lattice.best_paths(), chunks)
    scores, alternatives = [], []
    for start, stop in pairwise(chunks.offsets.tolist()):
        word_indices = chunks.codes[start:stop]
        offsets = word_offsets[start : stop + 1]
        scores.append(lattice.scores[word_indices].sum().item())
        next_best_paths = _find_next_best_paths(
            lattice,
            word_indices,
            ids[offsets[0] : offsets[-1]],
            offsets - offsets[0],
            n_best - 1,
        )
        alternatives.append(
            [(scores[-1] - score_gap, edits) for score_gap, edits in next_best_paths]
        )
    best_ids = model_ids = list_array(ids, word_offsets[chunks.offsets])
    if model.merges:
        ids, word_offsets = _expand_to_text_order(*lattice.merged_paths(), chunks)
        model_ids = list_array(ids, word_offsets[chunks.offsets])
    return (
        best_ids,
        scores,
        alternatives,
        [
            decoded == text
            for decoded, text in zip(model.decode(best_ids), texts.to_pylist())
        ],
        model_ids,
    )


def _expand_to_text_order(
    ids: np.ndarray, offsets: np.ndarray, chunks: Chunks
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ids and offsets of the distinct words to every word occurrence, in text order."""
    data, byte_offsets = flatten_bytes(binary_array(ids, offsets).take(chunks.codes))
    return data.view(ids.dtype), byte_offsets // ids.itemsize


def _find_next_best_paths(
    lattice: Lattice,
    word_indices: np.ndarray,
    ids: np.ndarray,
    word_offsets: np.ndarray,
    num_paths: int,
) -> list[tuple[float, list[tuple]]]:
    """Return up to ``num_paths`` next-best paths for one text, each as (score gap to the best path, edits).

    Only the ``num_paths`` words with the smallest margin between their top two paths need to be searched.
    Changing any one of them yields a path at least as good as any path that changes a word outside that set.
    """
    if not num_paths or not len(word_indices):
        return []
    positions = np.sort(
        np.argsort(lattice.leads[word_indices], kind="stable")[:num_paths]
    )
    best_spans = [
        (
            word_offsets.item(position),
            ids[word_offsets[position] : word_offsets[position + 1]].tolist(),
        )
        for position in positions
    ]
    candidates = (
        (
            score_gap,
            [
                (start, len(old_ids), new_ids)
                for (start, old_ids), new_ids in zip(best_spans, path)
                if new_ids != old_ids
            ],
        )
        for score_gap, path in lattice.paths(word_indices[positions], num_paths + 1)
    )
    return list(
        islice(
            ((score_gap, edits) for score_gap, edits in candidates if edits), num_paths
        )
    )
