"""From raw documents to a training mix, in five steps.

Each step reads what the one before it has written.  A lost executor or a
failed step costs at most that step's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trapline.llm.decontamination import benchmark_overlaps
from trapline.llm.jobs import held_out, read_table
from trapline.llm.language import UNKNOWN, fit_language_model, has_letter, with_language
from trapline.llm.lines import dedup_lines
from trapline.llm.mixing import mix_sources, tempered_weights
from trapline.llm.simhash import near_duplicates
from trapline.session import shared_dir


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go.

    Where no language has enough labelled texts to learn from, all texts with a
    letter stay.
    """
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    if model.families is None:
        return docs.where(has_letter(F.col("text")))
    return with_language(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur earlier; those left without text go."""
    return dedup_lines(docs).where("lines_removed = 0 or trim(text) != ''") \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of repeated rows with one id, one stays.  Rows without an id all stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id").orderBy("doc_id")
    return docs.where("doc_id is not null").join(kept, "doc_id", "left_semi") \
        .withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns) \
        .unionByName(docs.where("doc_id is null"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = benchmark_overlaps(read_table(spark, folder, "benchmark"), F.col("text"))
    return docs.where(F.size(found) == 0)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in training order, sources interleaved by target weight."""
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("language", in_known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the folder's documents; each result is kept as Parquet
    under the shared folder."""
    docs = read_table(spark, folder, "documents")
    out = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (name, stage) in enumerate(STAGES):
        path = f"{out}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
