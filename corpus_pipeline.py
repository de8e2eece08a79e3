"""From raw documents to training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and returns the
documents it keeps. The last one returns packed sequences. :func:`run` stores each stage's
result as Parquet in the session's shared checkpoint folder and reads it back for the next stage, so a failed
run repeats one stage at most and no plan spans several stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm import decontamination, line_dedup, packing, set_join, toxicity
from issuelens.session import new_workspace, prepare

# Near copies share four fifths of their runs of five words.
SHINGLE, PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely abusive than not."""
    model = toxicity.learn(toxicity.labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return toxicity.scored(docs, model).where(F.col("score") < 0.5).drop("score")


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur in many documents; all documents stay."""
    return line_dedup.stripped(spark, docs).drop("_lines").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    found = set_join.components(spark, docs, shingle=SHINGLE, percent=PERCENT)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = decontamination.leaks(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences."""
    return packing.packed(docs, packing.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_common_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    prepare(spark)
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
