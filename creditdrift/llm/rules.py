"""Quality rules as a ledger of bits.

Every rule looks at a document once. The ledger keeps the measurements and
one number whose bits say which rules the document fails. What to keep is a
policy, a named set of rules: applying one, changing one or asking what a
rule alone costs are operations on the bits and never read the texts again.
All of it is built from Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.storage import written

BLANKS = " \t\n\x0b\x0c\r"
#: Words of a repeated passage.
WINDOW = 8

#: The rules in the order of their bits, from the lowest: when a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "exclamations": "10 * n_exclamations > 3 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
}
#: Rules that every policy applies.
BASE = ("few_words", "repeated_words")
#: Policies by version; a version is never changed, a new one is added.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": (*BASE, "symbols", "duplicate_lines", "exclamations", "word_length"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once even where `body` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text without nulls: longest runs without ASCII white space."""
    stripped = F.btrim(text, F.lit(BLANKS))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, "[\\x20\\x09-\\x0D]+"))


def _covered(hashes: Column) -> Column:
    """Number of words in the windows whose hash occurs more than once."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(
        ordered,
        lambda a: F.filter(a, lambda x, k: F.coalesce(F.get(a, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(a, k + 1)["h"] == x["h"], F.lit(False))),
    )
    starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
    return let(
        starts,
        lambda s: F.aggregate(
            F.transform(s, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, n: a + n
        ),
    )


def repeated_words(words: Column) -> Column:
    """Words inside windows of `WINDOW` words that are found at least twice, the first occurrence included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    # Most texts repeat nothing, and are done after one look.
    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each document of `docs` (doc_id, text); a null text has no words and one line."""
    text = F.col("text")
    lines = F.split(text, "\n")
    written_lines = F.filter(lines, lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    of_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")
        ),
    )
    of_lines = let(
        written_lines,
        lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")),
    )
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations"]
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .select(
            "doc_id",
            of_words.alias("w"),
            of_lines.alias("l"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_exclamations"),
        )
        .select("doc_id", "w.*", "l.*", "n_symbols", "n_exclamations")
        .select("doc_id", *(F.col(c).cast("bigint").alias(c) for c in longs))
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of `docs` and `failed`, whose bits are the rules in `RULES` that a document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("bigint"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of `rules`."""
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def apply_policy(rows: DataFrame, version: str = "v1") -> DataFrame:
    """Add `base_failed` and `kept` to a ledger."""
    def fails(rules):
        return F.col("failed").bitwiseAND(F.lit(mask(rules))) != 0

    return rows.withColumn("base_failed", fails(BASE)).withColumn("kept", ~fails((*BASE, *POLICIES[version])))


def ablations(rows: DataFrame, version: str = "v1") -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only this rule removes.

    The ledger is first counted by its bits, so a row per combination of
    failed rules is all that is left to look at.
    """
    rules = POLICIES[version]
    counts = rows.select(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("failed")).groupBy("failed").agg(F.count("*").alias("n"))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules))).alias("r")
    return (
        counts.select("failed", "n", each)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def judged_documents(spark: SparkSession, folder: str, version: str = "v1") -> DataFrame:
    """Write the ledger of all documents of `folder` and apply a policy to it."""
    rows = written(ledger(spark.read.parquet(f"{folder}/documents.parquet")), "ledger")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_policy(rows, version).select(*first, "failed")
