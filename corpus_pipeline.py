"""From raw documents to a training mix: five stages, each over all that the stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.decontaminate import without_leaks
from nimbus.llm.mixing import mix_sources
from nimbus.llm.passages import remove_repeated_passages
from nimbus.llm.quality import good_documents
from nimbus.llm.similar import similar_components
from nimbus.session import job_folder
from nimbus.sources.tables import read_table


#: The column that tells rows apart within a stage.
ROW = "_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """docs with a number of its own for each row, in the order of doc_id, those without one last: doc_id itself where that is unique.

    Otherwise the rows are sorted, written and numbered from 0, so that every later read sees the same numbers.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    path = f"{job_folder(spark, 'corpus-rows')}/rows"
    # The place in the input spreads the rows of one doc_id over tasks.
    placed = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), ROW)
    placed.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    written = spark.read.parquet(path).withColumn("_part", F.shiftright(ROW, 33))
    before = Window.partitionBy().orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return written.join(starts, "_part").withColumn(ROW, F.col("_start") + F.col(ROW) - F.shiftleft("_part", 33)).drop("_part", "_start")


def _as_documents(numbered: DataFrame) -> DataFrame:
    """The rows with their numbers as doc_id."""
    return numbered.drop("doc_id").withColumnRenamed(ROW, "doc_id")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or noise."""
    return good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: five-word shingles, 80 percent in common.

    Rows with the same doc_id or none are documents of their own; of a repeated row one stays.
    """
    numbered = _numbered(spark, docs)
    first = similar_components(_as_documents(numbered), shingle=5, percent=80).where("doc_id = component_id").select(F.col("doc_id").alias(ROW))
    return numbered.join(first, ROW, "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; a document of which nothing stays goes.

    Rows with the same doc_id or none are documents of their own, those without one last; of a repeated row the first stays.
    """
    numbered = _numbered(spark, docs)
    cut = remove_repeated_passages(_as_documents(numbered), window=50, with_text=True).where("n_removed > 0")
    joined = numbered.join(cut.select(F.col("doc_id").alias(ROW), F.expr("n_removed < n_words as stays"), "kept_text"), ROW, "left").where("coalesce(stays, true)")
    new = {"text": F.coalesce("kept_text", "text"), "n_chars": F.when(F.col("kept_text").isNotNull(), F.length("kept_text")).otherwise(F.col("n_chars"))}
    return joined.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training order: one row per use of a document, with its position. Rows with the same doc_id or none are documents of their own."""
    numbered = _numbered(spark, docs)
    mixed = mix_sources(_as_documents(numbered)).where("taken > 0").select(F.col("doc_id").alias(ROW), "taken", F.explode("positions").alias("position"))
    return numbered.join(mixed, ROW).orderBy("position", ROW).drop(ROW)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
