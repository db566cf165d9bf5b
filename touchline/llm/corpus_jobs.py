"""One function per corpus job over a folder of tables, with the parameters used in production."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import (bpe, decontamination, language, line_runs, near_duplicates, neighbours, repeated_units,
                           source_mixing, surrogates, token_counts, toxicity)
from touchline.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def held_out(id_column: str = "doc_id") -> Column:
    """Every fifth document, by a checksum of its id, is kept from learning."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths."""
    docs = documents(spark, folder)
    model = language.learn_languages(docs.where(~held_out()))
    found = language.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.encode_documents(documents(spark, folder), tokenizer_path("word_bpe_49k.json"), keep=["doc_id"])


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines and sentences that repeat earlier ones, and where its remaining pieces stood."""
    docs = documents(spark, folder).select("doc_id", "text")
    return repeated_units.without_passages(docs, repeated_units.repeated_passages(docs))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return line_runs.delete_repeated_runs(documents(spark, folder)).select("doc_id", "text", "deleted_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return decontamination.benchmark_passages(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four fifths."""
    docs, labels = documents(spark, folder), spark.read.parquet(table_path(folder, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.where(~held_out())), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced; the key comes from SURROGATE_KEY, or is new for each run."""
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return surrogates.replace_personal_data(documents(spark, folder).select("doc_id", "text"), key)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix as large as the corpus takes of every document; sources weigh 1, 2, 3, 1 and so on by name."""
    docs = documents(spark, folder)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().withColumn("weight", (number - 1) % 3 + 1)
    mixed = source_mixing.mix_to_targets(docs, weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish")
