"""From raw documents to a training mix: grade, deduplicate, decontaminate, pseudonymise, mix.

Run with ``run(spark, folder)``, where the folder holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.llm.decontamination import mark_contamination
from emberlog.llm.mixing import mix
from emberlog.llm.pseudonyms import pseudonymise
from emberlog.llm.queries import graded_documents, is_good, pseudonym_key
from emberlog.llm.simhash import one_per_group
from emberlog.llm.storage import stored
from emberlog.session import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` by name."""
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most likely grade is good."""
    grading = unused(docs, "grading")
    graded = graded_documents(docs, read_table(spark, sf_dir, "labels"), grading)
    return graded.where(is_good(F.col(grading))).select(*columns(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return one_per_group(docs, shingle=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = unused(docs, "contamination")
    marked = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"), into=found)
    return marked.where(F.size(F.col(found)["hits"]) == 0).select(*columns(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    done = pseudonymise(docs, pseudonym_key(spark), into=unused(docs, "pseudonyms"))
    return done.withColumn("n_chars", F.length("text").cast("long")).select(*columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents once per copy that the mix takes, with the number of the copy. Rows that share an id are taken alike."""
    key, times = unused(docs, "mixed_id"), unused(docs, "mixed_copies")
    copies = mix(docs).groupBy(F.col("id").alias(key)).agg(F.max("copies").alias(times)).where(F.col(times) > 0)
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies[key]))
    return taken.select(*columns(docs), F.explode(F.sequence(F.lit(1), F.col(times))).alias(unused(docs, "copy")))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order, each to the written result of the one before; return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
