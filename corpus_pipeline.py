"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame: the documents
it keeps, with the columns of `documents`, and in the end the packed pieces.
`folder` holds the input tables; only the first stage reads another one, the
labels. `run` writes the result of each stage to shared storage before the
next one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm import lines, mixing, packing, similar_texts, toxicity
from creditdrift.llm.storage import written


def _counted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """`docs` with the columns of `like`, and with `n_chars` as it is after a change of the text."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not read like those labelled toxic."""
    return toxicity.without_toxic_texts(docs, toxicity.learn_from(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; of the lines that ten or more of them share, only the first occurrence stays."""
    return _counted(lines.with_first_lines(docs), docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_texts.without_similar_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return _counted(mixing.mixed_documents(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("similar texts", drop_similar),
    ("source mix", mix_sources),
    ("packing", pack),
]


#: Tasks of the next stage share a file by its row groups, so these are small.
ROW_GROUP_BYTES = 16 << 20


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"), **{"parquet.block.size": str(ROW_GROUP_BYTES)})
    return docs
