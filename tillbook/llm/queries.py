"""Jobs that run the corpus operators over a directory of tables, with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Jobs whose full output
is as large as the corpus report its SHA-256 per document, so that two runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lit, lower, lpad, sha2

from tillbook.llm import bpe
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.documents import read_table, text_bytes
from tillbook.llm.language_model import train_language_model
from tillbook.llm.multi_index import build_multi_index
from tillbook.llm.quality import co_train
from tillbook.llm.sharding import assign_shards, equal_weights, shard_for_key
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substring_dedup import remove_repeated_windows
from tillbook.llm.suffix_dedup import remove_repeats
from tillbook.llm.tasks import materialize_and_release_shuffles
from tillbook.llm.warc import read_warc, write_warc
from tillbook.llm.warc_derivatives import derive_records
from tillbook.runtime import repartition_if_small

TOKENIZER_FILE = "word_bpe_49k.json"


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains at least half of a benchmark item, in any order."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality and toxicity scores, and whether to keep it."""
    docs = _read_documents(spark, data_dir)
    return co_train(docs, read_table(spark, data_dir, "labels")).score(docs)


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows that occur in an earlier document."""
    return remove_repeated_windows(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the approximate top ``k`` by inner product for ids divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_multi_index(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, and its ``grown_shard`` after adding one shard.

    ``size`` is the text's byte length plus one for a separator. ``law`` names the sharding
    strategy: the shard depends only on the key.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(
        materialize_and_release_shuffles(records),
        equal_weights(n_shards),
        then_by=["text_crc32", "size"],
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", equal_weights(n_shards + 1))
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode_with_digests(
        _read_documents(spark, data_dir), load_tokenizer(tokenizer_dir)
    )
    return encoded.drop("token_ids")


def archive_derivatives(
    spark: SparkSession, archive_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Derive a metadata and a plain-text record for every response in a directory of WARC files.

    If ``output_dir`` is set, also write them there as WARC under ``metadata`` and ``conversion``.
    """
    derived = derive_records(read_warc(spark, archive_dir))
    if output_dir:
        derived = materialize_and_release_shuffles(derived)
        for record_type in ("metadata", "conversion"):
            write_warc(
                derived.filter(col("record_type") == record_type),
                f"{output_dir}/{record_type}",
            )
    return derived


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus.

    A document is ``held_out`` if the CRC-32 of its id is divisible by 10, or if its id is null.
    """
    docs = _read_documents(spark, data_dir)
    held_out = expr("coalesce(crc32(string(doc_id)) % 10 = 0, true)")
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
