"""From raw documents to token ids: filter by quality, drop copies and near copies, mix the sources, encode.

Each stage takes the documents its predecessor kept, in the columns of the documents table, and is written
before the next begins, so a lost executor costs one stage at most. The first stage numbers the rows, and every
stage decides by that number, ``ROW``: rows that repeat an id, or have none, are judged each by its own text. Other columns
of the documents pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.exact_dedup import exact_duplicates
from tickguard.llm.mixing import mix_sources
from tickguard.llm.ngram_join import similar_documents
from tickguard.llm.piece_codec import encode_texts
from tickguard.llm.queries import piece_model, table
from tickguard.llm.quality_classifier import score_quality
from tickguard.session import run_folder


#: Column of row numbers, between the first stage and the mix.
ROW = "corpus_pipeline_row"


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique ``ROW``, written once, so that it stays the same whenever they are read."""
    path = f"{run_folder(spark, 'corpus-rows')}/documents"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(ROW), ROW, "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with their ``ROW``."""
    docs = number_rows(spark, docs)
    scores = score_quality(spark, docs, table(spark, sf_dir, "labels"), row_col=ROW)
    return _without(docs, scores.where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    rows = docs.select(F.struct("doc_id", ROW).alias("row"), "text")
    return _without(docs, exact_duplicates(spark, rows, id_col="row").where("not kept").select(f"row.{ROW}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more over five-word runs: the one with the smallest id."""
    groups = similar_documents(spark, docs, words=5, percent=80, id_col=ROW).select(ROW, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it, without its ``ROW``; texts without words are not taken."""
    copies = mix_sources(spark, docs, row_col=ROW).where("copies > 0").select(F.col(ROW).alias("row"), "copies")
    whole = docs.select(F.col(ROW).alias("row"), F.struct(*docs.drop(ROW).columns).alias("document"))
    taken = whole.join(copies, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_texts(spark, docs, piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_by_weight),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded mix."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
