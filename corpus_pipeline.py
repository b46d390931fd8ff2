"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table; all but the
last keep the columns of ``documents``. A stage's result is written to the
session's shared checkpoint folder and read again by the next one, so a lost
executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.llm import bpe, decontaminate, jaccard_join, language, line_dedup
from sitestream.llm.frames import DOCUMENT_COLUMNS, read_documents
from sitestream.plans.workspace import fresh_folder, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any language, and set ``lang`` to the one that was recognised.

    All labelled documents teach the model. If there are none, no language can
    be told: texts with a letter stay as they are.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    labelled = language.label_languages(docs, model)
    return labelled.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs).select(DOCUMENT_COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote benchmark items at length."""
    marked = decontaminate.mark_contamination(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return marked.where(~decontaminate.is_contaminated()).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text that is left."""
    return bpe.encode(docs, bpe.read_vocabulary()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs, root = read_documents(spark, folder), fresh_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
