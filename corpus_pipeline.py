"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it has kept,
and the folder of tables, and returns documents with the same columns; the last
returns packed token sequences.  ``run`` applies them in order and keeps each
result as a table in the shared checkpoint folder, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, packing, passages, quality, set_join
from tidemark.session import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(spark.read.parquet(f"{root}/documents.parquet"),
                                spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group whose five-word n-grams agree to 80%
    or more.  Rows that share an id stay or go together, and rows without an id
    stay."""
    groups = set_join.similar_documents(docs, length=5, percent=80)
    later = stage(groups.where("component_id < doc_id").select("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have.  Texts without
    such passages stay as they are, and documents of which nothing is left go."""
    cut = passages.cut_repeats(docs).where("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    changed = F.col("cut.n_removed") > 0
    new = {"text": F.when(changed, F.col("cut.text")).otherwise(F.col("doc.text")),
           "n_chars": F.when(changed, F.length("cut.text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return cut.select(*(new.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = (mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
              .where("copies > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed token sequences of all documents."""
    return packing.pack_documents(docs, packing.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, root))
    return docs
