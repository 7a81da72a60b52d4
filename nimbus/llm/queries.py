"""The operators applied to whole tables of a data folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.archives import mark_revisits, normalize_archives, read_records, write_archives
from nimbus.llm.decontaminate import find_leaks
from nimbus.llm.licenses import scan_licenses
from nimbus.llm.mixing import mix_sources
from nimbus.llm.passages import remove_repeated_passages
from nimbus.llm.phrases import mine_phrases
from nimbus.llm.quality import judge_quality
from nimbus.llm.reputation import filter_urls
from nimbus.llm.similar import similar_components
from nimbus.llm.suffixes import remove_repeated_bytes
from nimbus.llm.toxicity import score_toxicity
from nimbus.session import job_folder
from nimbus.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages of 20 words or more that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and compression of each document, and whether it is good enough to keep."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: three-word shingles, 90 percent in common."""
    return similar_components(read_table(spark, data_dir, "documents"))


#: Decisions on parts of the web that hold whatever their hosts' reputation.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is worth fetching, learnt from the quality labels of the documents that the paths name."""
    document = F.expr(r"try_cast(regexp_extract(url, '^[^?#]*?(\\d+)[^?#/0-9]*/?(?:[?#]|$)', 1) as bigint)")
    # One label for each document, the lower if there are several.
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("document")).agg(F.min("quality").alias("good"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", document.alias("document"))
    return filter_urls(pages.join(labels, "document", "left"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the training mix takes, and when."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is. A third of the documents, by a checksum of their ids, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "flagged")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without strings of 100 bytes or more that occur earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word pairs and triples of each language that stand together far more often than apart."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold, read back record by record. Equal payloads are stored once."""
    folder = job_folder(spark, "archives")
    whole = write_archives(mark_revisits(read_table(spark, data_dir, "pages")), f"{folder}/whole")
    return read_records(normalize_archives(whole, f"{folder}/records")).drop("url", "payload")
