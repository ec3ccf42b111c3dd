"""The operators applied to a folder of landed tables, with production settings.

Each job takes ``(spark, folder)``; the folder holds ``{table}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.centroids import first_centroids, fit_clusters, is_complete, with_cluster
from trapline.llm.decontamination import benchmark_overlaps
from trapline.llm.language import fit_language_model, with_language
from trapline.llm.lines import dedup_lines
from trapline.llm.minhash import similar_documents
from trapline.llm.mixing import mix_sources, tempered_weights
from trapline.llm.quality import fit_quality_model, with_quality
from trapline.llm.simhash import near_duplicates
from trapline.llm.suffixes import without_repeated_passages
from trapline.llm.whitening import fit_whitening, with_components


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on the labelled
    documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, without lines that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents"))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its group of near copies."""
    return near_duplicates(read_table(spark, folder, "documents"))


def leaked_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document shares a passage with."""
    found = benchmark_overlaps(read_table(spark, folder, "benchmark"), F.col("text"))
    return read_table(spark, folder, "documents") \
        .select("doc_id", F.explode(found).alias("o")).select("doc_id", "o.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, interleaved by the square roots of their sources' sizes."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model trained on the labelled
    documents outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_quality(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = without_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, of 40 that are moved for five rounds from
    vectors drawn by a hash of their ids."""
    vectors = read_table(spark, folder, "embeddings")
    drawn = first_centroids(vectors, 40, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
    clusters = fit_clusters(vectors, drawn)

    def told(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return with_cluster(vectors, clusters) \
        .withColumns({"cluster_inertia": told(clusters.inertia).cast("long"), "inertia": F.lit(sum(clusters.inertia)).cast("long"),
                      "centroid_sha256": told(clusters.digests()).cast("string")})


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, rounded to 64ths, with
    its distance from the mean (``deviation``, in units of the n-th part)."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(64 * c) + 1_000_000)
    vectors = read_table(spark, folder, "embeddings").where(is_complete(F.col("embedding"))) \
        .select("vec_id", x.alias("embedding"))
    model, error = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("embedding", sums, lambda c, s: (F.lit(model.n).cast("long") * c - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda t, d: (t + d * d).cast("decimal(38,0)"))
    share = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues])
    return with_components(vectors.withColumn("deviation", deviation.try_cast("long")), model, keep=("vec_id", "deviation")) \
        .select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(share, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their shingles,
    and whether it is the one to keep."""
    return similar_documents(read_table(spark, folder, "documents")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
