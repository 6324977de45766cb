"""Ready-to-run jobs over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

``tokenizer`` is the path to a vocabulary file on the submitting machine. Relative paths are resolved
against the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from ledgerlens.llm.exact_dedup import TextIndex
from ledgerlens.llm.filter_audit import audit_cleaning_rules
from ledgerlens.llm.frames import (
    broadcast_if_small,
    digest,
    join_lookup,
    materialize,
    text_bytes,
)
from ledgerlens.llm.importance import (
    sample_by_score,
    train_importance_model,
    score_importance,
)
from ledgerlens.llm.jaccard import JaccardJoin
from ledgerlens.llm.labels import is_held_out
from ledgerlens.llm.licenses import learn_licenses, scan_licenses
from ledgerlens.llm.mixing import mix_sources, compute_sampling_rates
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.quality import (
    STATISTIC_COLUMNS,
    score_quality,
    train_quality_model,
    compute_rule_stats,
)
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.llm.substring_dedup import (
    count_repeated_words,
    remove_repeated_passages,
)
from ledgerlens.llm.tables import (
    PIECE_MODEL_FILE,
    read_benchmark,
    read_documents,
    read_labels,
    read_vocabulary,
)
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.token_files import write_token_files
from ledgerlens.llm.toxicity import train_toxicity_model, score_toxicity
from ledgerlens.sources.store import Store


def source_mix(
    spark: SparkSession,
    data_dir: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample small sources, downsample large ones, and return the corpus in a global random order.

    A source's share of the bytes becomes proportional to its size to the power ``1 / temperature``.
    """
    docs = read_documents(spark, data_dir)
    return mix_sources(
        docs, compute_sampling_rates(docs, temperature=temperature, epochs=epochs), seed
    )


def piece_segmentations(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PIECE_MODEL_FILE,
    n_best: int = 4,
) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations, and whether the best one round-trips.

    ``model_ids`` is the encoding produced by the tokenizer itself.
    """
    encoded = encode_pieces(
        read_documents(spark, data_dir), read_vocabulary(tokenizer), n_best
    )
    n_pieces = size("ids").alias("n_pieces")
    return encoded.select(
        "doc_id", n_pieces, "ids", "score", "alternatives", "round_trips", "model_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labelled documents that aren't ``held_out``."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "matched_terms"
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    window: int = 400,
    passage_words: int = 51,
    output: str | None = None,
) -> DataFrame:
    """Remove all ``window``-byte substrings that are duplicated in the corpus, and report the removals per document.

    ``n_repeated_words`` also reports repeated passages of at least ``passage_words`` words, regardless of
    byte length. If ``output`` is set, the deduplicated texts are written there as the ``remainders`` table.
    """
    docs = read_documents(spark, data_dir)
    n_bytes = length(text_bytes()).cast("long").alias("n_bytes")
    text_key = digest(text_bytes()).alias("text_key")
    deduplicated = remove_repeated_passages(docs, window).select(
        "doc_id", n_bytes, text_key, "removed_spans", "kept_bytes"
    )
    report = (
        Store(spark, output).publish("remainders", deduplicated)
        if output
        else deduplicated
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
        "text_key",
    )
    with_word_counts = join_lookup(
        report,
        col("text_key"),
        broadcast_if_small(count_repeated_words(docs, passage_words)),
    )
    return with_word_counts.drop("text_key").fillna({"n_repeated_words": 0})


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, and whether it passes the rules and a label-calibrated anomaly threshold."""
    stats = materialize(
        compute_rule_stats(read_documents(spark, data_dir)).select(
            "doc_id", *STATISTIC_COLUMNS, "base_failed"
        )
    )
    scored = score_quality(
        stats, train_quality_model(stats, read_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of similar fingerprints."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences.

    New documents are added to the index in ``output``, and the result covers all indexed documents.
    """
    return TextIndex(spark, output).add_new(read_documents(spark, data_dir)).report()


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those with more than ``limit`` tokens."""
    with_counts = count_tokens(
        read_documents(spark, data_dir), read_vocabulary(tokenizer)
    )
    n_bytes = length(text_bytes()).cast("long")
    return with_counts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license families and the paragraphs that declare them."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, learn_licenses(docs)).select(
        "doc_id", "license", "families", "notices"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and list each document with a checksum."""
    files = write_token_files(
        read_documents(spark, data_dir), read_vocabulary(tokenizer), end_id, output
    )
    return files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least ``percent`` percent.
    """
    return JaccardJoin(read_documents(spark, data_dir), shingle_words, percent).groups()


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what each of five cleaning rules removes at each step of every rule ordering.

    The rules drop short (A), repetitive (B), uppercase-heavy (C) and symbol-heavy (D) texts, and exact duplicates (E).
    """
    return audit_cleaning_rules(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def importance_draw(
    spark: SparkSession,
    data_dir: str,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Score each document's similarity to the benchmark, and assign a ``rank`` to those in the sampled ``percent``."""
    docs = read_documents(spark, data_dir)
    scored = score_importance(
        docs, train_importance_model(docs, read_benchmark(spark, data_dir)), seed
    )
    sampled = sample_by_score(
        scored.select("doc_id", "n_features", "weight", "score", "n_words"),
        percent,
        min_words,
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
