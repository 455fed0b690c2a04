"""From raw documents to a training corpus, in stages that each read what the last one kept.

Order: quality rules, common lines, near duplicates, benchmark leaks, token ids.  Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.config import fresh_dir
from fleetlog.llm.benchmark_overlap import benchmark_overlap
from fleetlog.llm.common_lines import drop_common_lines
from fleetlog.llm.documents import packed
from fleetlog.llm.near_duplicates import near_duplicates
from fleetlog.llm.quality import judge_quality
from fleetlog.llm.tokens import encode_texts


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ``doc`` and ``version`` are among the chosen ones."""
    return packed(docs).join(chosen.select("doc", "version"), ["doc", "version"], "left_semi").select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _only(docs, judge_quality(docs).where("kept"))


def without_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that three or more share; ``n_chars`` follows the text."""
    out = drop_common_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs)
    keepers = groups.where("doc = keeper.doc AND version = keeper.version").select("doc", "version")
    # a repeated row is as near a duplicate as can be: one of its copies stays
    return (
        packed(docs).join(keepers, ["doc", "version"], "left_semi")
        .dropDuplicates(["doc", "version"])
        .select("row.*")
    )


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return _only(docs, benchmark_overlap(docs, benchmark).where("n_hit = 0"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and packed token ids of every document."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_leaks),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
