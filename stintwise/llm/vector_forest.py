"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random direction; vectors near
a split go to both sides.  Vectors are compared within leaves only, and the links that the trees
find are verified and united.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import connected_components, share
from stintwise.operators.ordinal import checkpointed
from stintwise.sources.tables import read_table


@dataclass(frozen=True)
class ForestConfig:
    """``fit_rows`` bounds the sample that places the splits; every vector is indexed by them.

    ``spill`` is the share of a node's sample on either side of a split that goes to both
    children, at most ``spills`` times on the way to a leaf.  Leaves with more than
    ``block_rows`` vectors are compared block by block.
    """

    threshold: float = 0.9
    trees: int = 8
    leaf_rows: int = 800
    fit_rows: int = 20_000
    spill: float = 0.05
    spills: int = 2
    block_rows: int = 2_000
    seed: int = 11


class Tree:
    """Splits as arrays: direction, threshold, margin and children of every node; leaves have no children."""

    def __init__(self, sample: np.ndarray, leaf: int, cfg: ForestConfig, draw: np.random.Generator):
        self.nodes: list[tuple[np.ndarray, float, float, int, int] | None] = []
        self._grow(sample, max(leaf, 8), cfg, draw)
        self.spills = cfg.spills

    def _grow(self, rows: np.ndarray, leaf: int, cfg: ForestConfig, draw: np.random.Generator) -> int:
        me = len(self.nodes)
        self.nodes.append(None)
        centre = rows.mean(axis=0) if len(rows) else rows
        # Vectors that all lie close together belong in one leaf: a split would only part them.
        if len(rows) <= leaf or (rows @ centre).min() > cfg.threshold * np.linalg.norm(centre):
            return me
        direction = draw.standard_normal(rows.shape[1])
        at = rows @ (direction / np.linalg.norm(direction))
        low, cut, high = np.quantile(at, [0.5 - cfg.spill, 0.5, 0.5 + cfg.spill])
        if not at.min() < cut <= at.max():
            return me
        left = self._grow(rows[at < cut], leaf, cfg, draw)
        right = self._grow(rows[at >= cut], leaf, cfg, draw)
        self.nodes[me] = (direction / np.linalg.norm(direction), cut, max(high - cut, cut - low), left, right)
        return me

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Leaves of each row, -1 where a row has fewer than 2^spills of them."""
        out = np.full((len(rows), 2**self.spills), -1, dtype=np.int32)
        used = np.zeros(len(rows), dtype=int)
        todo = [(0, np.arange(len(rows)), np.zeros(len(rows), dtype=int))]
        while todo:
            node, own, spilled = todo.pop()
            if not len(own):
                continue
            if self.nodes[node] is None:
                out[own, used[own]] = node
                used[own] += 1
                continue
            direction, cut, margin, left, right = self.nodes[node]
            at = rows[own] @ direction - cut
            both = (np.abs(at) <= margin) & (spilled < self.spills)
            for child, here in ((left, at < 0), (right, at >= 0)):
                go = here | both
                todo.append((child, own[go], spilled[go] + both[go]))
        return out


def unit_rows(values: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in values])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_leaf(rows: pd.DataFrame, cfg: ForestConfig) -> pd.DataFrame:
    """Links within a leaf, or between two blocks of a large one: per vector its new links and a vector it hangs together with.

    A pair that also shares an earlier leaf is counted there.
    """
    vectors, leaves = unit_rows(rows["embedding"]), np.stack(rows["leaves"].to_numpy())
    copies, ids, block = rows["copies"].to_numpy(), rows["rep_id"].to_numpy(), rows["block"].to_numpy()
    here, links, root = int(rows["leaf"].iloc[0]), np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    one, other = int(rows["one"].iloc[0]), int(rows["other"].iloc[0])
    found = []
    for at in range(0, len(rows), 512):
        close = vectors[at : at + 512] @ vectors.T >= cfg.threshold
        i, j = np.nonzero(close)
        i += at
        keep = (i < j) & ((block[i] != block[j]) if one != other else True)
        found.append((i[keep], j[keep]))
    i, j = (np.concatenate(x) for x in zip(*found))
    for k in range(0, len(i), 1 << 18):
        a, b = i[k : k + (1 << 18)], j[k : k + (1 << 18)]
        earlier = np.zeros(len(a), dtype=bool)
        for x in range(leaves.shape[1]):
            mine = leaves[a, x]
            tree = x // 2**cfg.spills * 2**cfg.spills
            for y in range(tree, tree + 2**cfg.spills):
                earlier |= (mine >= 0) & (mine < here) & (mine == leaves[b, y])
        a, b = a[~earlier], b[~earlier]
        links += np.bincount(a, weights=copies[b], minlength=len(rows)).astype(np.int64)
        links += np.bincount(b, weights=copies[a], minlength=len(rows)).astype(np.int64)
    while len(i):
        least = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        root = root[root]
        if (root == before).all():
            break
    out = pd.DataFrame({"rep_id": ids, "root_id": ids[root], "links": links})
    return out[(out["links"] > 0) | (out["rep_id"] != out["root_id"])]


def linked_vectors(vectors: DataFrame, cfg: ForestConfig = ForestConfig(), *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key``, n_links, component_id (its component's smallest key) and kept.

    Two vectors are linked if their cosine, in double precision, is at least the threshold.
    Null and zero vectors, and those with null or non-finite components, link with nothing; vectors
    of different lengths don't link, so each length has a forest of its own.  Equal vectors are compared once and counted as often as
    they occur, so a vector that fills a third of the table costs no more than any other.  Rows
    with a null key are left out; repeated keys are rows of their own that share the smallest id.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("embedding")).filter("id is not null")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150)) & F.exists("embedding", lambda x: F.abs(x) > 1e-150)
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    out = rows.filter("not sound").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for (size,) in sorted(rows.filter("sound").select(F.size("embedding")).distinct().collect()):
        out = out.union(_linked(rows.filter(F.col("sound") & (F.size("embedding") == size)), cfg))
    return out.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _linked(rows: DataFrame, cfg: ForestConfig) -> DataFrame:
    """Links and component of sound vectors of one length."""
    good = rows.select("id", "embedding", F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2"))
    reps = checkpointed(good.groupBy("h1", "h2").agg(F.min("id").alias("rep_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    total = reps.count()

    fraction = min(1.0, cfg.fit_rows / max(total, 1))
    sample = reps.filter(F.pmod(F.xxhash64("h1", F.lit(cfg.seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)).select("embedding").toPandas()
    draw = np.random.default_rng(cfg.seed)
    fit = unit_rows(sample["embedding"]) if len(sample) else np.zeros((0, 1))
    forest = share(reps, [Tree(fit, round(cfg.leaf_rows * fraction), cfg, draw) for _ in range(cfg.trees)])
    step = 1 << 20  # leaves of tree t have numbers from t * step

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = unit_rows(batch["embedding"])
                at = np.concatenate([np.where((x := tree.leaves(unit)) >= 0, x + t * step, -1) for t, tree in enumerate(forest.value)], axis=1)
                yield batch.assign(leaves=list(at))

    placed = checkpointed(reps.select("rep_id", "copies", "embedding").mapInPandas(place, "rep_id long, copies long, embedding array<double>, leaves array<int>"))
    spread = placed.withColumn("leaf", F.explode(F.filter("leaves", lambda x: x >= 0)))
    sizes = placed.select(F.explode(F.filter("leaves", lambda x: x >= 0)).alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / cfg.block_rows).cast("int").alias("blocks"))
    blocks = spread.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("rep_id"), F.col("blocks")).cast("int"))
    # A row of a large leaf meets each block once: as the pair (smaller, larger) of block numbers.
    tasks = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")
    )
    found = tasks.groupBy("leaf", "one", "other").applyInPandas(lambda rows: compare_leaf(rows, cfg), "rep_id long, root_id long, links long")
    found = checkpointed(found)
    links = found.groupBy("rep_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep_id").alias("u"), F.col("root_id").alias("v")))
    classes = (
        reps.select("h1", "h2", "rep_id", "copies")
        .join(links, "rep_id", "left")
        .join(components.withColumnRenamed("node", "rep_id"), "rep_id", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep_id").alias("component_id"))
    )
    return good.select("id", "h1", "h2").join(classes, ["h1", "h2"]).select("id", "n_links", "component_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keep decision of every vector of the embeddings table."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
