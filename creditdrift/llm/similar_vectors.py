"""Near copies among embedding vectors of the same label.

Iterative quantisation learns rotations after which the signs of a vector's
components are a balanced binary code that keeps angles well. The codes are
cut into bands, each band is a hash table, and vectors that agree in a band
are compared by their cosine. Vectors of each length have rotations of their
own, fitted on a bounded sample; every vector is coded, looked up and compared
with those of its length. A length with few vectors needs no codes: all of
them are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.links import CHUNK, bucket_links, linked_rows, shared_buckets
from creditdrift.llm.samples import sampled
from creditdrift.llm.storage import written

COSINE = 0.93
#: Vectors of a length that its rotations are fitted on.
SAMPLE = 20_000
#: Bits of a band; 24 bands find 96 % of pairs at a cosine of 0.93 and nearly all from 0.96 on.
BAND_BITS = 16
BANDS = 24


def fit_rotations(sample: np.ndarray, bands: int = BANDS, band_bits: int = BAND_BITS, steps: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The mean of `sample` and projections whose signs are the bits of a code.

    Each rotation starts at random in the principal axes, and then takes turns
    between the signs of the rotated sample and the rotation that comes
    closest to them.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    reduced, random, out = centred @ axes.T, np.random.default_rng(seed), []
    while sum(r.shape[1] for r in out) < bands * band_bits:
        rotation, _ = np.linalg.qr(random.normal(size=(len(axes), len(axes))))
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
            rotation = (u @ v).T
        out.append(axes.T @ rotation)
    return mean, np.hstack(out)[:, : bands * band_bits]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and one that is not 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE, bands: int = BANDS, band_bits: int = BAND_BITS) -> DataFrame:
    """Link `vectors` (vec_id, embedding, label) of equal labels with at least this cosine.

    Returns a row per row: `vec_id`, `n_links` (other vectors linked
    directly), `component_id` (the smallest `vec_id` that links lead to, its
    own included) and `kept` (whether that is its own). Vectors that are null,
    zero or have a null or non-finite component link with nothing, nor do
    those without a label. Only vectors of equal length can be near. Rows that
    share a `vec_id` are separate vectors.
    """
    usable = _usable(F.col("embedding")) & F.col("label").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("id", F.when(usable, F.xxhash64("label", "embedding")))
    sets = written(
        rows.where("id is not null").groupBy("id").agg(F.count("*").alias("weight"), F.first("label").alias("label"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    size = F.size("embedding")
    fits = {}
    for n, count in sets.groupBy(size).count().where(F.col("count") > CHUNK).collect():
        some = sampled(sets.where(size == n).select("id", "embedding"), sample, count, "id").collect()
        fits[n] = fit_rotations(_unit([r["embedding"] for r in some]), bands, band_bits)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(band_bits)
        for batch in batches:
            for n, part in batch.groupby(batch["embedding"].map(len)):
                codes = np.zeros((len(part), 1), dtype=np.int64)  # one bucket for all
                if n in fits:
                    mean, turned = fits[n]
                    bits = (_unit(list(part["embedding"])) - mean) @ turned > 0
                    codes = bits.reshape(len(part), bands, band_bits) @ weights
                yield pd.DataFrame({"id": part["id"], "label": part["label"], "size": n, "codes": list(codes)})

    def alike(group: list) -> np.ndarray:
        units = _unit(group)
        return units @ units.T >= cosine

    label = sets.schema["label"].dataType.simpleString()
    codes = sets.select("id", "label", "embedding").mapInPandas(code, f"id bigint, label {label}, size int, codes array<bigint>")
    keys = codes.select("id", "label", "size", F.posexplode("codes").alias("band", "code"))
    keys = keys.select("id", F.xxhash64("label", "size", "band", "code").alias("bucket"))
    buckets = written(shared_buckets(written(keys, "codes")), "buckets")
    links = bucket_links(buckets, sets.select("id", "weight", "embedding"), "embedding", alike)
    out = linked_rows(rows.select("vec_id", "id"), "vec_id", sets, links)
    return out.select("vec_id", "n_links", F.col("first").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("first")).alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors of `folder`."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
