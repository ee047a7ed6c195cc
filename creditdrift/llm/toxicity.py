"""Toxic texts, recognised by how well they compress.

Two zstandard dictionaries are learned from labelled texts: one of ordinary
text, and one that also has the word beginnings and words that mark toxic
texts, whatever their language. A window of text is compressed with each. A
window that the second dictionary makes shorter has something in common with
toxic texts; how much of that a text may have is learned from labelled texts
that the dictionaries have not seen. A window is one word, so that a match
can't be hidden by its neighbours, and each different word is compressed once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from creditdrift.llm.columns import set_aside
from creditdrift.llm.samples import sampled
from creditdrift.llm.tokens import small_batches

#: Labelled texts of each class that a model is learned from, and the longest text among them.
SAMPLE = 3_000
SAMPLE_CHARS = 20_000
THRESHOLD = 0.5

_WORD = re.compile(r"[^\W\d_]+")
#: Stands behind each window and in both dictionaries: the compressor looks for no match in the last bytes of its input.
_TAIL = bytes(range(128, 160))


def _beginnings(word: str) -> list[str]:
    """The beginnings of a word, of two letters at least, and the whole word; each with the space before it."""
    return [f" {word[:k]}" for k in range(2, min(len(word), 12) + 1)] + [f" {word} "]


def _without_copies(texts: list[str]) -> list[str]:
    """One of each group of near copies, which share their longest words; else the words of a large group would look common."""
    seen, kept = set(), []
    for text in texts:
        longest = sorted(set(_WORD.findall(text.lower())), key=lambda w: (-len(w), w))[:3]
        if not seen.intersection(longest):
            kept.append(text)
        seen.update(longest)
    return kept


def marking_parts(toxic: list[str], ordinary: list[str], most: int = 64) -> list[str]:
    """The parts of words that mark toxic texts, the most frequent first.

    A part counts if it is in 1 % of the toxic texts at least, and twenty times
    as common there as in ordinary ones. Each word adds its longest part that
    is nearly as telling as its best.
    """
    def words(text: str) -> set[str]:
        return set(_WORD.findall(text.lower()))

    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    inside, outside = (Counter(p for t in texts for p in {p for w in words(t) for p in _beginnings(w)}) for texts in (toxic, ordinary))
    telling = {}
    for part, n in inside.items():
        share, other = n / len(toxic), (outside[part] + 0.5) / max(1, len(ordinary))
        if n >= max(3, 0.01 * len(toxic)) and share >= 20 * other:
            telling[part] = share * math.log(share / other)
    found: Counter = Counter()
    for text in toxic:
        own = set()
        for word in words(text):
            parts = [p for p in _beginnings(word) if p in telling]
            if parts:
                best = max(telling[p] for p in parts)
                own.add(max((p for p in parts if telling[p] >= 0.7 * best), key=len))
        found.update(own)
    return [p for p, n in found.most_common(most) if n >= max(3, 0.02 * len(toxic))]


@dataclass
class Model:
    """Both dictionaries, and the weights that turn savings into a score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def __post_init__(self):
        self._saved: dict[str, int] = {}
        self._tools = None

    def __getstate__(self):
        return self.ordinary, self.toxic, self.weights

    def __setstate__(self, state):
        self.ordinary, self.toxic, self.weights = state
        self.__post_init__()

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=13, hash_log=12, chain_log=13, search_log=4, min_match=4, target_length=32, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def saving(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on a word."""
        if self._tools is None:
            shared = self.ordinary + _TAIL
            self._tools = self._compressor(shared), self._compressor(self.toxic + shared)
        window = f" {word} ".encode() + _TAIL
        return len(self._tools[0].compress(window)) - len(self._tools[1].compress(window))

    def features(self, text: str) -> list[float]:
        """What the savings on a text's words come to."""
        words = Counter(_WORD.findall(text.lower()))
        if len(self._saved) > 1_000_000:
            self._saved.clear()
        saved = self._saved
        for word in words:
            if word not in saved:
                saved[word] = self.saving(word)
        hits = [(saved[w], n) for w, n in words.items() if saved[w] > 0]
        total = sum(s * n for s, n in hits)
        return [math.log1p(total), max((s for s, _ in hits), default=0), 100 * total / (sum(words.values()) + 20), math.log1p(sum(words.values())), 1.0]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.features(text), self.weights))))))


def learn(texts: list[tuple[str, int]], sizes: dict[int, int] | None = None) -> Model:
    """Learn a model from texts and their labels (1: toxic).

    Every other text goes into the dictionaries, and the rest into the
    weights. Without texts of both classes, the model gives every text the
    score of the only class there is, or 0. `sizes` says how many texts those
    of each class stand for, if `texts` is a sample that changes their shares.
    """
    seen, unseen = texts[::2], texts[1::2]
    toxic, ordinary = ([t for t, y in seen if y == k] for k in (1, 0))
    if not toxic or not ordinary:
        return Model(b"", b"", np.array([0, 0, 0, 0, 30.0 if toxic else -30.0]))
    common = Counter(w for t in ordinary for w in set(_WORD.findall(t.lower())))
    model = Model(
        " ".join(w for w, _ in reversed(common.most_common(400))).encode(), "".join(reversed(marking_parts(toxic, ordinary))).encode()
    )
    x = np.array([model.features(t) for t, _ in unseen])
    y = np.array([label for _, label in unseen], dtype=float)
    given = Counter(label for _, label in texts)
    sizes = sizes or given
    share = {k: sizes[k] / n * len(texts) / sum(sizes.values()) for k, n in given.items()}
    counts = np.array([share[label] for _, label in unseen])
    weights = np.zeros(x.shape[1])
    for _ in range(40):  # Newton's steps for a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - y)) + 0.1 * weights
        weights -= np.linalg.solve((x * (counts * (p * (1 - p) + 1e-9))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    model.weights = weights
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def learn_from(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, longest: int = SAMPLE_CHARS) -> Model:
    """Learn a model from at most `sample` labelled documents of each class that are not held out.

    `labels` has doc_id and toxic (0, 1 or null). Texts over `longest`
    characters are left out here; scoring reads all texts as a whole. Each
    class weighs as much as it has labelled documents, so that the threshold
    means the same however many there are.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    open_docs = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    # Texts stay where they are until it is clear which of them are in the sample.
    lengths = open_docs.select("doc_id", F.length("text").alias("length")).join(known, "doc_id")
    short = F.count_if(F.col("length") <= longest).alias("short")
    sizes = {r["toxic"]: r for r in lengths.groupBy("toxic").agg(F.count("*").alias("all"), short).collect()}
    texts = []
    for label in (1, 0):
        if label in sizes:
            able = lengths.where((F.col("toxic") == label) & (F.col("length") <= longest)).select("doc_id")
            chosen = sampled(able, sample, sizes[label]["short"], "doc_id").distinct()  # `sample` ids at most
            rows = open_docs.where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
            texts += [(r["text"], label) for r in rows.orderBy(F.xxhash64("doc_id"), "text").limit(sample).collect()]
    sizes = {label: r["all"] for label, r in sizes.items()}
    return learn(texts, sizes)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add `score`, from 0 to 1, to `docs` (text, and any other columns but `score`). A null text counts as empty."""
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def score(batches):
        for batch in small_batches(batches):
            scores = [model.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, schema)


def without_toxic_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` whose text scores under the threshold."""
    rows, own = set_aside(docs, "text")
    return score_texts(rows, model).where(F.col("score") < THRESHOLD).select(*own.values())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labels of `folder` and score all its documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_from(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
