"""From raw documents to encoded training text, in five stages.

1. quality rules drop junk;
2. of each group of near duplicates one document stays;
3. benchmark passages are cut out;
4. personal data becomes pseudonyms;
5. what is left is encoded as vocabulary pieces.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``run`` stores each result as Parquet below
the shared checkpoint folder and hands it to the next stage, so a lost executor
never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm import decontaminate, near_duplicates, pieces, pseudonyms, quality_rules
from placestat.llm.tables import stored, table, unused_name

#: Stands for a missing id, which comes after all others.
LAST = (1 << 63) - 1


def with_sizes(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject; null and empty texts are among it."""
    return quality_rules.good_documents(docs, table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text: rows that share an id stay if their texts
    differ enough, and one of rows that share both stays.  A missing id comes last.
    """
    row = unused_name(docs, "row")
    named = docs.withColumn(row, F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64("text").alias("text")))
    groups = near_duplicates.near_duplicates(named, doc_id=row)
    leaders = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row)).distinct()
    return named.join(leaders, row, "left_semi").dropDuplicates([row]).drop(row)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; every document stays."""
    return with_sizes(decontaminate.without_leaks(docs, table(spark, data_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; every document stays."""
    return with_sizes(pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: the documents' columns and ``piece_ids``."""
    return pieces.encode_documents(docs, pieces.read_vocabulary(pieces.default_model()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark),
    ("personal data", hide_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
