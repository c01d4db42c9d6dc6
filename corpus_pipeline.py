"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input schema, including
extra columns. Null texts are treated as empty, null and duplicate ids are passed through unchanged,
texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, size, struct, when

from tillbook.llm import bpe
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.documents import read_table
from tillbook.llm.quality import co_train
from tillbook.llm.queries import load_tokenizer
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.suffix_dedup import MIN_LENGTH, remove_repeats
from tillbook.llm.tasks import materialize_and_release_shuffles
from tillbook.runtime import repartition_if_small

PASSAGE_WORDS = 50
# Fifty words span this many bytes even at only three letters per word.
PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers flag as low quality or toxic.

    Rows are kept on a tie or when there are no labels.
    """
    docs = repartition_if_small(docs)
    return co_train(docs, read_table(spark, sf_dir, "labels")).keep_accepted(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each duplicated passage, respecting character boundaries.

    A passage is a span of repeated 200-byte substrings with over 50 words or at least 400 bytes.
    Shorter repeats, such as a licence line, are kept.

    Modified rows have ``n_chars`` recomputed and are dropped if only whitespace remains, as happens
    with duplicate rows. Unmodified rows are passed through, including those with null or empty text.
    """
    rows = repartition_if_small(docs).select(struct("*").alias("row"), "doc_id", "text")
    # Blank the text inside the struct so that it is not shuffled twice.
    rows = rows.withColumn("row", col("row").withField("text", lit("")))
    is_unchanged = size("removed_spans") == 0
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    deduped_df = remove_repeats(
        rows, min_length=PASSAGE_BYTES, only_if=_is_long_passage
    )
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def _is_long_passage(repeated: Column) -> Column:
    n_words = regexp_count(repeated.cast("string"), lit(r"\S+"))
    return (length(repeated) >= MIN_LENGTH) | (n_words > PASSAGE_WORDS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, even if it is reordered."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, with digests of the ids and of the decoded text.

    An empty text produces no tokens.
    """
    return bpe.encode_with_digests(repartition_if_small(docs), load_tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs
