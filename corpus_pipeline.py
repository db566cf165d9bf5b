"""The corpus pipeline: from collected documents to token ids.

Each stage takes all that its predecessor kept, and its result is written
before the next one reads it, so a stage can be repeated on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, language, line_runs, near_duplicates
from touchline.llm.corpus_jobs import documents, held_out, tokenizer_path
from touchline.sources.tables import table_path
from touchline.sources.workspace import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or far from all languages go."""
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out())))
    return found.where("not rejected").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; a document that consists of such copies alone goes."""
    left = line_runs.delete_repeated_runs(docs).where((F.size("deleted_lines") == 0) | F.col("text").rlike(r"\S"))
    changed = F.when(F.size("deleted_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs, words_per_shingle=3, radius=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True, keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{fresh_dir(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
