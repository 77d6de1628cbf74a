"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the one before it kept, as
``(spark, docs, source_dir)``, and all but the last return them with the columns they came with.
``run`` applies the steps to the ``documents`` of a folder and stores each result, so a failed
run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm.decontamination import find_benchmark
from larder.llm.near_dedup import near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.quality import fit_labelled, quantile_cut_off, score_quality
from larder.llm.substring_dedup import remove_repeats
from larder.llm.tokens import tokenizer_file
from larder.session import ensure_checkpoint_dir, run_token


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score like the bad ones among ``labels``."""
    model, scores, bad = fit_labelled(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = score_quality(docs, model, name="quality_score")
    return scored.where(F.col("quality_score") >= quantile_cut_off(scores, bad)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    copies = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document has."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    found = find_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), name="benchmark", short_items=False)
    return found.where(F.col("benchmark")["n_hit"] == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results lie in new folders of the shared storage."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{run_token()}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
