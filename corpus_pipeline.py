"""Cleaning a text corpus for language-model training, stage by stage.

Every stage takes ``(spark, docs, folder)``: the documents that the stage
before has kept, and the folder with the further tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecarbon.llm.bpe import Vocabulary, decode_ids, encode_text
from tracecarbon.llm.decontamination import find_contamination
from tracecarbon.llm.line_dedup import drop_common_lines
from tracecarbon.llm.order_minhash import near_duplicates
from tracecarbon.llm.queries import tokenizer_file
from tracecarbon.llm.toxicity import fit_toxicity, score_toxicity
from tracecarbon.sources.files import written_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that ten or more documents share out of the texts."""
    kept = drop_common_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.filter(~F.col("contaminated")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids and whether they decode to the same text."""
    vocabulary = Vocabulary.load(tokenizer_file("byte_bpe_50k.json"))
    # Written in between: encoding and decoding at once would need a Python process each in every running task.
    encoded = written_table(encode_text(docs, vocabulary), "token-ids")
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select(*docs.columns, "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; each result is written before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
