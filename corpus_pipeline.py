"""From stored documents to packed training sequences.

Each stage takes (spark, documents, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.jobs import packing_digest
from gridcast.llm.secrets import redact_secrets
from gridcast.llm.simhash import simhash_components
from gridcast.llm.toxicity import toxicity_scores
from gridcast.session import run_dir, write_and_reload
from gridcast.sources.tables import read_table


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model fitted to the stored labels doesn't call toxic."""
    scored = toxicity_scores(documents, read_table(spark, data_dir, "labels"))
    return scored.where(~F.col("toxic")).select(*documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of SimHash near-duplicates, that with the smallest doc_id (one without an id only if none has any).

    Ids may repeat or be missing, so rows are told apart by their place in the
    files they are read from; documents that don't come straight from files are
    written first.  Texts are only moved to meet the list of rows that go.
    """
    folder = run_dir(spark, "near_duplicates")
    places = ["_metadata.file_path", "_metadata.row_index"]
    try:
        documents.select(*places)
    except AnalysisException:
        documents = write_and_reload(documents, f"{folder}/documents")
    texts = documents.select("doc_id", "text", F.struct(*places).alias("place"))
    groups = simhash_components(texts, words=3, max_bits=2, keep=["place"])
    groups = write_and_reload(groups.select("component", "doc_id", "place"), f"{folder}/groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "place")
    first = groups.groupBy("component").agg(F.min(order)["place"].alias("first"))
    others = groups.join(first, "component").where("place <> first").select("place.*")
    # The list grows with the documents, so it isn't broadcast.
    same = [F.col(f"documents.{place}") == F.col(f"others.{place.split('.')[1]}") for place in places]
    return documents.alias("documents").join(others.hint("merge").alias("others"), same, "left_anti")


def hide_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return redact_secrets(documents).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of 1,024 ids; workers keep memory for the other stages."""
    return packing_digest(documents, cache_chunks=500_000)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's table stays in the shared folder."""
    folder = run_dir(spark, "corpus_pipeline")
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = write_and_reload(stage(spark, documents, data_dir), f"{folder}/{name}")
    return documents
