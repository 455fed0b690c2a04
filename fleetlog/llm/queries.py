"""Each operator applied with its production parameters to a folder of corpus tables.

Every function takes the session and the folder that holds ``documents``, ``benchmark`` and
``pages`` as ``<name>.parquet`` and returns one row per document or page, with digests in place
of long texts so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm import (
    benchmark_overlap,
    common_lines,
    copied_text,
    filter_audit,
    languages,
    main_text,
    near_duplicates,
    passages,
    personal_data,
    quality,
    secrets,
    tokens,
    vector_clusters,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _listed(spans: str, kind: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', {kind}, s.start, s.end)), ',')")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left after every 20-word passage keeps only its first place in the corpus."""
    out = passages.drop_repeated_passages(_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in each document."""
    out = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS bigint)").alias(f"n_{kind}")
    return out.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed("filter(spans, s -> s.kind <> 'guess')", "s.kind"), 256).alias("base_sha256"),
        _listed("spans", "s.kind").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    out = near_duplicates.near_duplicates(_table(spark, root, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    out = tokens.decode_ids(tokens.encode_texts(_table(spark, root, "documents")))
    return out.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 AS bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document and whether it stays."""
    return quality.judge_quality(_table(spark, root, "documents")).drop("doc", "version")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    out = benchmark_overlap.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return out.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines left after those that three documents or more share keep only their last holder."""
    out = common_lines.drop_common_lines(_table(spark, root, "documents"))
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    out = main_text.extract_main_text(_table(spark, root, "pages"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def copied_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left after every string of 200 bytes that occurs more than once goes."""
    out = copied_text.drop_copied_text(_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in each document."""
    out = personal_data.find_personal_data(_table(spark, root, "documents"))
    kinds = personal_data.KINDS
    names = "element_at(array(" + ", ".join(f"'{k}'" for k in kinds) + "), s.kind + 1)"
    count = lambda k: F.expr(f"cast(size(filter(spans, s -> s.kind = {k})) AS bigint)").alias(f"n_{kinds[k]}")
    return out.select(
        "doc_id", *[count(k) for k in range(4)],
        F.sha2(_listed("filter(spans, s -> s.kind < 4)", names), 256).alias("base_sha256"),
        _listed("spans", names).alias("spans"),
    )


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """The k-means cluster of each embedding, with how tight its cluster and all clusters are."""
    vectors, clusters = vector_clusters.cluster_vectors(_table(spark, root, "embeddings"))
    total = F.try_sum("inertia").over(Window.partitionBy())  # over one row per cluster
    tightness = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return vectors.join(F.broadcast(tightness), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    return languages.identify_languages(_table(spark, root, "documents"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))
