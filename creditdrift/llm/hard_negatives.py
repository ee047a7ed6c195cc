"""Hard negatives for vectors: rows of another label that score high, though below the positives.

All rows lie in a tree. Each node has several split points, and a row belongs
to the nearest of them, so the subtrees are parted by hyperplanes. For every
split point the node knows the range of its distances to the rows of each
subtree. A search asks for scores inside a window. For a query vector that is
a ring of distances, and by the triangle inequality a subtree whose range no
ring can meet holds no result. What remains is compared in full, so the tree
saves work but never changes a result.

The tree's split points come from a bounded sample; every row is placed in it
and counts in its ranges. Leaves of any size are cut into chunks, and chunks
meet the queries in blocks, as a stream of Arrow batches, so a task holds one
chunk and one block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditdrift.llm.samples import sampled
from creditdrift.llm.storage import written

#: Rows that the split points are chosen from, split points of a node, and sampled rows that need no further split.
SAMPLE = 4_096
FAN = 8
LEAF = 128
#: Rows of a chunk, queries that meet a chunk in one task, and queries compared at once.
CHUNK_ROWS = 8_192
CHUNK_QUERIES = 65_536
BLOCK = 256


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Tree:
    """Split points and subtrees of each node. A subtree is a node, or, as `~leaf`, a leaf; node 0 is the root.

    Behind its split points each node has the origin, so the range of a
    subtree's distances to it bounds the lengths of its vectors.
    """

    points: list[np.ndarray] = field(default_factory=list)
    subtrees: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    nearest: list[np.ndarray] = field(default_factory=list)
    farthest: list[np.ndarray] = field(default_factory=list)

    def grow(self, rows: np.ndarray, fan: int, leaf: int) -> int:
        """Add a subtree for `rows`, all different, and return its number."""
        if self.points and len(rows) <= max(leaf, fan):
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.points)
        chosen, apart = [0], _distances(rows, rows[:1])[:, 0]
        while len(chosen) < min(fan, len(rows)):  # the row farthest from all points chosen so far
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _distances(rows, rows[chosen[-1:]])[:, 0])
        self.points.append(np.vstack([rows[chosen], np.zeros_like(rows[:1])]))
        self.subtrees.append([])
        near = _distances(rows, rows[chosen]).argmin(axis=1)
        self.subtrees[node] = [self.grow(rows[near == k], fan, leaf) for k in range(len(chosen))]
        return node

    def place(self, rows: np.ndarray, nearest: list[np.ndarray], farthest: list[np.ndarray]) -> np.ndarray:
        """The leaf of each row; widens the given ranges so that they hold the rows' distances."""
        leaf, open_nodes = np.zeros(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            apart = _distances(rows[at], self.points[node])
            near = apart[:, :-1].argmin(axis=1)
            for k, below in enumerate(self.subtrees[node]):
                mine = near == k
                if mine.any():
                    nearest[node][:, k] = np.minimum(nearest[node][:, k], apart[mine].min(axis=0))
                    farthest[node][:, k] = np.maximum(farthest[node][:, k], apart[mine].max(axis=0))
                    if below < 0:
                        leaf[at[mine]] = ~below
                    else:
                        open_nodes.append((below, at[mine]))
        return leaf

    def empty_ranges(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        shapes = [(len(p), len(s)) for p, s in zip(self.points, self.subtrees)]
        return [np.full(s, np.inf) for s in shapes], [np.full(s, -np.inf) for s in shapes]

    def reachable(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query and leaf, whether rows there may score from `low` to `high`."""
        found, open_nodes = np.zeros((len(queries), self.leaves), dtype=bool), [(0, np.arange(len(queries)))]
        lengths = (queries * queries).sum(axis=1)
        while open_nodes:
            node, at = open_nodes.pop()
            apart = _distances(queries[at], self.points[node])
            for k, below in enumerate(self.subtrees[node]):
                near, far = self.nearest[node][:, k], self.farthest[node][:, k]
                if near[-1] > far[-1]:
                    continue  # no row at all
                # |q - x|^2 = |q|^2 + |x|^2 - 2 qx
                outer = lengths[at] + far[-1] ** 2 - 2 * low[at]
                inner = np.sqrt(np.maximum(lengths[at] + near[-1] ** 2 - 2 * high[at], 0))
                slack = 1e-6 * (1 + np.sqrt(lengths[at]) + far[-1])
                alive = outer >= -(slack**2)
                outer = (np.sqrt(np.maximum(outer, 0)) + slack)[:, None]
                inner = (inner - slack)[:, None]
                alive &= ((near <= outer + apart) & (far >= apart - outer) & (far >= inner - apart)).all(axis=1)
                if alive.any():
                    if below < 0:
                        found[at[alive], ~below] = True
                    else:
                        open_nodes.append((below, at[alive]))
        return found


def _matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(batch.num_rows, -1)


def _spread(of: list[Column], parts: Column | int) -> Column:
    return F.pmod(F.xxhash64(*of), parts if isinstance(parts, Column) else F.lit(parts)).cast("int")


class Index:
    """Rows (id, label, vector) in a tree, to be searched for the best scores inside windows."""

    def __init__(self, rows: DataFrame, sample: int = SAMPLE, fan: int = FAN, leaf: int = LEAF, chunk_rows: int = CHUNK_ROWS):
        spark = rows.sparkSession
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        some = sampled(rows.select("id", "vector"), sample, rows.count(), "id").collect()
        tree = Tree()
        tree.grow(np.unique(np.array([r["vector"] for r in some], dtype=np.float64), axis=0), fan, leaf)

        def place(batches):
            ranges = tree.empty_ranges()
            for batch in batches:
                leaves = pa.array(tree.place(_matrix(batch), *ranges))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=[*batch.schema.names, "leaf"])

        def measure(batches):
            ranges = tree.empty_ranges()
            for batch in batches:
                tree.place(_matrix(batch), *ranges)
            flat = [np.concatenate([r.ravel() for r in side]) for side in ranges]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat[0]))), *map(pa.array, flat)], names=["cell", "nearest", "farthest"])

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
        in_leaves = written(rows.mapInArrow(place, f"{fields}, leaf int"), "leaves")
        # A row for each split point and subtree, and one for each leaf: both bounded by the sample.
        cells = in_leaves.select("vector").mapInArrow(measure, "cell bigint, nearest double, farthest double")
        cells = cells.groupBy("cell").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")).orderBy("cell").collect()
        shapes = [(len(p), len(s)) for p, s in zip(tree.points, tree.subtrees)]
        cuts = np.cumsum([a * b for a, b in shapes])[:-1]
        for side in ("nearest", "farthest"):
            setattr(tree, side, [v.reshape(s) for v, s in zip(np.split(np.array([c[side] for c in cells]), cuts), shapes)])
        sizes = {r["leaf"]: r["count"] for r in in_leaves.groupBy("leaf").count().collect()}
        self.tree, self.chunks = tree, np.array([-(-sizes.get(k, 0) // chunk_rows) for k in range(tree.leaves)], dtype=np.int64)
        chunks = F.get(F.array(*(F.lit(max(1, int(n))) for n in self.chunks)), F.col("leaf"))
        self.rows = in_leaves.withColumn("chunk", _spread([F.col("id")], chunks))

    def _visits(self, queries: DataFrame, own_leaf: bool) -> DataFrame:
        """A row for each query and chunk that it has to see; with `own_leaf`, one chunk of the leaf where the query belongs."""
        tree, chunks = self.tree, self.chunks

        def visit(batches):
            for whole in batches:
                for start in range(0, whole.num_rows, BLOCK):
                    batch = whole.slice(start, BLOCK)
                    vectors = _matrix(batch)
                    if own_leaf:
                        at, leaf = np.arange(len(vectors)), tree.place(vectors, *tree.empty_ranges())
                        chunk = np.zeros(len(vectors), dtype=np.int64)
                    else:
                        low, high = (batch.column(c).to_numpy().astype(np.float64) for c in ("low", "high"))
                        at, leaf = np.nonzero(tree.reachable(vectors, low, high))
                        times = chunks[leaf]
                        chunk = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                        at, leaf = np.repeat(at, times), np.repeat(leaf, times)
                    seen = batch.take(pa.array(at))
                    extra = [pa.array(leaf.astype(np.int32)), pa.array(chunk.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays([*seen.columns, *extra], names=[*seen.schema.names, "leaf", "chunk"])

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema.fields)
        return queries.mapInArrow(visit, f"{fields}, leaf int, chunk int")

    def _scan(self, visits: DataFrame, parts: int, best: int, same_label: bool) -> DataFrame:
        """The `best` rows of each visited chunk for each query: (query, positive, id, score)."""
        here = self.rows.select(
            "leaf", "chunk", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(None).cast("bigint").alias("query"),
            F.lit(None).cast("bigint").alias("positive"), "id", "label", "vector", F.lit(0.0).alias("low"), F.lit(0.0).alias("high"),
        )
        asked = visits.select(
            "leaf", "chunk", _spread([F.col("query"), F.col("positive")], parts).alias("part"), "query", "positive",
            F.lit(None).cast("bigint").alias("id"), "label", "vector", "low", "high",
        )
        key = ("leaf", "chunk", "part")
        stream = here.unionByName(asked).repartition(self.partitions, *key).sortWithinPartitions(*key, F.col("query").asc_nulls_first())

        def compare(batches):
            current, pieces, chunk = None, [], None
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy() for c in key] + [batch.column("id").is_null().to_numpy(zero_copy_only=False)], axis=1)
                starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
                for a, b in zip(starts[:-1], starts[1:]):
                    if a == b:
                        continue
                    part, name, is_query = batch.slice(a, b - a), tuple(keys[a, :3]), bool(keys[a, 3])
                    if name != current:
                        current, pieces, chunk = name, [], None
                    if not is_query:
                        pieces.append((_matrix(part), part.column("id").to_numpy(), part.column("label").to_numpy()))
                    elif pieces:
                        chunk = chunk or tuple(np.concatenate(x) for x in zip(*pieces))
                        for k in range(0, part.num_rows, BLOCK):
                            yield _best(part.slice(k, BLOCK), chunk, best, same_label)

        return stream.mapInArrow(compare, "query bigint, positive bigint, id bigint, score double")

    def search(self, queries: DataFrame, best: int, same_label: bool) -> DataFrame:
        """The `best` rows with a score from `low` to `high` for each of `queries`, greatest first, ties by id.

        `queries` has query, positive, label, vector, low, high; (query,
        positive) names a search. A query never finds the row with its own id.
        Returns query, positive, rank (from 1), id and score.
        """
        queries = written(queries, "queries")
        parts = max(1, -(-queries.count() // CHUNK_QUERIES))
        # What a query finds near itself is a lower limit for the scores it has to look for elsewhere.
        seed = self._scan(self._visits(queries, own_leaf=True), parts, best, same_label)
        limits = seed.groupBy("query", "positive").agg(F.min("score").alias("_limit"), F.count("*").alias("_n")).where(F.col("_n") >= best)
        narrowed = (
            queries.withColumnsRenamed({"query": "_query", "positive": "_positive"})
            .join(limits, (F.col("_query") == F.col("query")) & F.col("_positive").eqNullSafe(F.col("positive")), "left")
            .select(F.col("_query").alias("query"), F.col("_positive").alias("positive"), "label", "vector", F.greatest("low", "_limit").alias("low"), "high")
        )
        found = self._scan(self._visits(narrowed, own_leaf=False), parts, best, same_label)
        order = Window.partitionBy("query", "positive").orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("query", "positive", "rank", "id", "score")


def _best(asked: pa.RecordBatch, chunk: tuple[np.ndarray, np.ndarray, np.ndarray], best: int, same_label: bool) -> pa.RecordBatch:
    """The best rows of a chunk for a block of queries."""
    vectors, ids, labels = chunk
    names, label, low, high = (asked.column(c).to_numpy(zero_copy_only=False) for c in ("query", "label", "low", "high"))
    scores = _matrix(asked) @ vectors.T
    fits = ((label[:, None] == labels[None, :]) == same_label) & (names[:, None] != ids[None, :])
    fits &= (scores >= low[:, None]) & (scores <= high[:, None])
    scores = np.where(fits, scores, -np.inf)
    if scores.shape[1] > best:
        least = np.partition(scores, scores.shape[1] - best, axis=1)[:, -best]
        fits &= scores >= least[:, None]
    row, at = np.nonzero(fits)
    order = np.lexsort((ids[at], -scores[row, at], row))
    row, at = row[order], at[order]
    counts = np.bincount(row, minlength=len(names))
    kept = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) < best  # ties at the last place go by id
    row, at = row[kept], at[kept]
    found = [asked.column("query").take(pa.array(row)), asked.column("positive").take(pa.array(row)), pa.array(ids[at]), pa.array(scores[row, at])]
    return pa.RecordBatch.from_arrays(found, names=["query", "positive", "id", "score"])


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
    scale: float = 256.0,
    **index: int,
) -> DataFrame:
    """Hard negatives among `vectors` (vec_id, embedding, label) for the rows that the condition `anchors` picks.

    Components are scaled and rounded down, and a score is the inner product
    of two such vectors, so scores are whole numbers. An anchor's positives are
    its best-scoring rows of the same label. The negatives of an anchor and a
    positive are the best rows of other labels that score between the given
    percentages of the positive. Returns `anchor_id`, `positive_id`, `rank`,
    `negative_id`, `positive_score`, `negative_score`.

    Rows without a label or a vector, or with a null or non-finite component,
    take no part. Shorter vectors count as filled up with zeros. Of rows that
    share a `vec_id`, the one with the smallest label and vector counts. No
    anchor, or an empty table, gives an empty result; other columns are
    ignored. Sums beyond 2 ** 53 lose their last digits.
    """
    spark = vectors.sparkSession
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~odd)
    rows = usable.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.struct("label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("_row"),
        anchors.alias("_anchor"),
    )
    rows = written(rows.groupBy("id").agg(F.min("_row").alias("_row"), F.max("_anchor").alias("anchor")), "scaled")
    length = rows.agg(F.max(F.size("_row.vector"))).first()[0]
    if not length:
        return spark.createDataFrame([], _RESULT)
    padded = F.concat("_row.vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("_row.vector")))
    rows = rows.select("id", F.xxhash64("_row.label").alias("label"), padded.alias("vector"), "anchor")
    found = Index(rows.select("id", "label", "vector"), **index)
    asked = rows.where("anchor").select(F.col("id").alias("query"), "label", "vector")
    nothing = F.lit(None).cast("bigint").alias("positive")
    everything = (F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = written(found.search(asked.select("query", nothing, "label", "vector", *everything), positives, same_label=True), "positives")
    near = near.select("query", F.col("id").alias("positive"), F.col("score").cast("bigint").alias("positive_score"))
    # Whole scores between the percentages: the lower limit is rounded up, the upper one down.
    windows = near.join(asked, "query").select(
        "query", "positive", "label", "vector",
        F.expr(f"(positive_score * {from_percent} + pmod(-positive_score * {from_percent}, 100)) div 100").cast("double").alias("low"),
        F.expr(f"(positive_score * {to_percent} - pmod(positive_score * {to_percent}, 100)) div 100").cast("double").alias("high"),
    )
    hard = found.search(windows, negatives, same_label=False)
    return hard.join(near, ["query", "positive"]).select(
        F.col("query").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").cast("bigint").alias("negative_score"),
    )


_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
