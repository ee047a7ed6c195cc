"""Idempotent upsert of a batch into a table, and cutting tables to a ticker list.

Parquet has no MERGE, so an upsert is an anti-join and a union written to a
new table version. Only companies present in the batch can change, so rows
of other companies bypass the key join entirely: the touched company ids are
a small set (one per landed document) joined by broadcast, and only the
touched companies' rows are shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditdrift.functions.joins import small_side


def touched_companies(batch: DataFrame, company_col: str = "cik") -> DataFrame:
    """Distinct company ids present in a batch."""
    return batch.select(company_col).where(F.col(company_col).isNotNull()).distinct()


def merge_upsert(target: DataFrame, batch: DataFrame, key: str, company_col: str = "cik") -> DataFrame:
    """Every batch row, plus every target row whose key the batch does not carry.

    The batch must hold one row per key. Nothing is deleted, and applying the
    same batch again gives the same table.
    """
    cols = target.columns
    touched = small_side(touched_companies(batch, company_col))
    untouched_rows = target.join(touched, company_col, "left_anti")
    touched_rows = target.join(touched, company_col, "left_semi").join(
        batch.select(key), key, "left_anti"
    )
    return untouched_rows.select(*cols).unionByName(touched_rows.select(*cols)).unionByName(batch.select(*cols))


def new_keys(before: DataFrame, batch: DataFrame, key: str, company_col: str = "cik") -> DataFrame:
    """Batch keys the table did not hold before the upsert (merge never deletes)."""
    touched = small_side(touched_companies(batch, company_col))
    old = before.join(touched, company_col, "left_semi").select(key)
    return batch.select(key).distinct().join(old, key, "left_anti")


def changed_companies(before: DataFrame, batch: DataFrame, company_col: str = "cik") -> DataFrame:
    """Companies with a batch row that is new or differs from the stored row of its key.

    Rows are compared by a 128-bit digest of all their columns, which is a
    fraction of their size.
    """
    touched = small_side(touched_companies(batch, company_col))
    old = before.join(touched, company_col, "left_semi")

    def digests(df: DataFrame) -> DataFrame:
        return df.select(company_col, F.unhex(F.md5(F.to_json(F.struct(*before.columns)))).alias("digest"))

    return touched_companies(digests(batch).exceptAll(digests(old)), company_col)


def differing_companies(a: DataFrame, b: DataFrame, company_col: str = "cik") -> DataFrame:
    """Companies whose rows are not the same in two versions of a table, repeated rows counted.

    Rows of `a` count up and those of `b` down, and so do the halves of two
    64-bit hashes of each row. The sums of a company are 0 if its rows are the
    same, and only sums are shuffled.
    """
    values = [x for c in a.columns for x in (F.col(c), F.col(c).isNull())]  # a hash leaves out missing values

    def signed(df: DataFrame, sign: int) -> DataFrame:
        hashes = [F.xxhash64(F.lit(n), *values) for n in (1, 2)]
        halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        return df.select(company_col, *[(F.lit(sign) * x).alias(c) for c, x in zip(sums, (F.lit(1), *halves))])

    sums = ("_rows", "_high1", "_low1", "_high2", "_low2")
    summed = signed(a, 1).union(signed(b, -1)).groupBy(company_col).agg(*[F.sum(c).alias(c) for c in sums])
    return summed.where(" or ".join(f"{c} != 0" for c in sums)).select(company_col)


def subset_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker is in a ticker list (exact match)."""
    return df.join(small_side(tickers.select("ticker").distinct()), "ticker", "left_semi")
