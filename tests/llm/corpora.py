"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Column names that the operators use internally or add to their output.
INTERNAL_COLUMN_NAMES = [
    "_FIELDS",
    "__fields",
    "_row_key",
    "_first_copy",
    "hash",
    "row",
    "bucket",
    "text_key",
    "toxic",
    "a.b",
]
INTERNAL_COLUMN_NAMES += ["serial", "place", "_slice", "mask", "size", "row_key"]
OUTPUT_COLUMN_NAMES = [
    "SCORE",
    "ids",
    "kept",
    "n_words",
    "n_tokens",
    "removed_spans",
    "rate",
    "copy",
    "license",
    "Rank",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two words",
    "two\nWORDS ",
    "It's a  test, isn't it?\n\n  We'll see...  ",
    "Ünïcödé ÉÉ ΟΔΟΣ İstanbul ǅ ﬁ é 中文。字 😀👍🏽 𝄞",
    "no\xa0break \xa0 \u3000 \u3000\n\u2003 x\x85 y\x1c z\u200b e\u0301",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>. <s> </s> <unk> <0x41>",
    'nul\x00 byte\x00\x00 ~ til~de a~ ~b 1234567 3.14, (x); "q"',
    "a" * 3000,
    "ab " * 700,
]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences and lines of synthetic words with a skewed frequency distribution."""
    syllables = [
        "an",
        "ble",
        "co",
        "de",
        "é",
        "ing",
        "lu",
        "ma",
        "on",
        "re",
        "st",
        "th",
        "ü",
        "vi",
    ]

    def generate_word() -> str:
        stem = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        forms = [f"{stem} ", f"{stem}, ", f"{stem}. ", f"{stem}.\n", f"{stem.title()} "]
        return rng.choices(forms, [40, 3, 3, 1, 3])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


def generate_mixed_texts(seed: int = 0, count: int = 40) -> list[str | None]:
    """Generate edge cases and prose with exact duplicates, whitespace variants, near-duplicates and shared passages."""
    rng = Random(seed)
    texts = [generate_prose(rng, rng.randint(5, 400)) for _ in range(count)]
    passage = generate_prose(rng, 90)
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        *texts[:3] * 2,
        *(text.replace(" ", "  ") for text in texts[3:6]),
        *(f"{text} more" for text in texts[6:16]),
        *(
            f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
            for _ in range(6)
        ),
    ]


def to_arrow_table(rows, schema: str) -> pa.Table:
    """Convert tuples to an Arrow table, filling missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema="doc_id long, text string", partitions=3):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema).repartition(
        partitions
    )


def write_corpus(data_dir, documents, labels=()) -> str:
    pq.write_table(
        to_arrow_table(documents, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(to_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_edge_case_documents(spark, rng: Random):
    """Generate duplicate rows, duplicate/null IDs, null/empty/very long/malformed texts and colliding column names."""
    duplicate_text, first_text, second_text, null_id_text, long_text = (
        generate_prose(rng, size).encode() for size in (200, 200, 200, 200, 450_000)
    )
    rows = [
        (1, duplicate_text, "a"),
        (1, duplicate_text, "a"),
        (2, first_text),
        (2, second_text),
        (None, null_id_text),
        (None, None, "a"),
    ]
    rows += [(4, b""), (5, None), (6, long_text, "b"), (7, b"cut \xc3 bytes \xff")]
    docs_df = create_df(
        spark, rows, "doc_id long, text binary, source string", partitions=2
    )
    extra_columns = {
        name: lit(f"own {name}") for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    return docs_df.withColumns({"text": docs_df.text.cast("string"), **extra_columns})
