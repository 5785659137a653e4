"""The text operators applied to the tables of one folder.

Each function takes ``(spark, folder)``; ``folder`` holds the Parquet tables
``documents``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecarbon.llm import bpe, line_dedup, order_minhash, sharding, subword_lm, toxicity
from tracecarbon.llm.decontamination import find_contamination
from tracecarbon.llm.embedding_dedup import link_embeddings
from tracecarbon.llm.nearest_vectors import nearest_vectors
from tracecarbon.llm.token_alignment import TokenizerPair, align_tokens, score_links


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return order_minhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by at most one."""
    dealt = sharding.shuffle_into_shards(_table(spark, folder, "documents"), 8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.9."""
    return link_embeddings(_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document and what stays after dropping those of ten documents or more."""
    kept = line_dedup.drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), "n_dropped",
                       F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the ids."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _id_remainder(5) == 0
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document shares with benchmark items in windows of thirteen."""
    found = find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.json"))
    encoded = bpe.encode_text(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe.decode_ids(encoded.drop("text"), vocabulary)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          bpe.ids_digest("token_ids").alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of the ids."""
    held_out = _id_remainder(7) == 2
    pieces = subword_lm.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    scored = subword_lm.score_documents(_table(spark, folder, "documents").select("doc_id", "text"), pieces, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth id, by inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    pair = TokenizerPair.load(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    aligned = align_tokens(_table(spark, folder, "documents"), pair)
    counted = aligned.select("doc_id", *(F.size(c).cast("long").alias(n) for c, n in (("a_ids", "n_a"), ("b_ids", "n_b"), ("a_sizes", "n_groups"))),
                             "groups_sha256", "links")
    return score_links(counted).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
