"""Pipeline that turns raw documents into a cleaned, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the input table directory. All stages but the last preserve their input columns, regardless of name.
Texts are never truncated, any column may be null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgerlens.cli import main
from ledgerlens.llm.exact_dedup import TextIndex
from ledgerlens.llm.frames import shuffles_released
from ledgerlens.llm.labels import is_held_out
from ledgerlens.llm.mixing import mix_sources, compute_sampling_rates
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.llm.tables import (
    PIECE_MODEL_FILE,
    files_checksum,
    read_documents,
    read_labels,
    read_vocabulary,
)
from ledgerlens.llm.toxicity import drop_toxic, train_toxicity_model
from ledgerlens.sources.scratch import scratch_area
from ledgerlens.sources.store import StorageFormat, Store

_ZSTD_LAYOUT = StorageFormat(options={"compression": "zstd"})


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fit on the training labels. Null, empty and duplicate texts may remain."""
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_labels(spark, sf_dir).filter(~is_held_out())),
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts are treated as equal."""
    return TextIndex(spark).add(docs).kept_documents()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by the square root of their size, then shuffle. Upsampled rows keep their ``doc_id``."""
    wrapped = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    return mix_sources(wrapped, compute_sampling_rates(docs, temperature=2.0)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``model_ids`` and best SentencePiece segmentations. Null or empty texts get no ids."""
    return encode_pieces(docs, read_vocabulary(PIECE_MODEL_FILE)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each intermediate result to a Parquet table named after its stage.

    A stage's scratch tables are deleted as soon as its result is written. With an ``output`` directory, an
    interrupted run resumes after the last completed stage, unless the input files have changed.
    """
    store = Store(spark, output)
    docs = read_documents(spark, sf_dir)
    checksums = output and [
        files_checksum(spark, sf_dir, table) for table in ("documents", "labels")
    ]
    last_completed = (
        store.properties.get("finished", 0)
        if store.properties.get("inputs") == checksums
        else 0
    )
    for stage_num, (name, stage) in enumerate(STAGES[:-1], 1):
        if stage_num > last_completed:
            with scratch_area(spark), shuffles_released(spark), store.commit(
                inputs=checksums, finished=stage_num
            ) as commit:
                commit.replace(name, stage(spark, docs, sf_dir), _ZSTD_LAYOUT)
        docs = store.read(name)
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
