"""Exact top-k inner products with norm-bucketed retrieval.

Vectors are sorted by length into buckets. A query walks the buckets from the
longest vectors down; its k-th best score so far, divided by its own length and
the bucket's greatest length, is the cosine a bucket member must reach. A
bucket out of reach is skipped. With a high threshold the query's largest
coordinates rule members out, with a low one their length does; the inner
products of the rest are then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import saved

BUCKET = 4096
# Buckets, and query blocks, that meet in one task. Larger tables make more tasks, not larger ones.
BUCKETS_PER_TASK = 64
BLOCKS_PER_TASK = 16
# From this cosine on, coordinates prune better than lengths.
COORDINATE_FROM = 0.7
FOCUS = 3
SLACK = 1e-9


def scaled_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector``: every component times ``scale``, rounded down. Null or non-finite ones drop the vector."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(x.isNotNull() & ~bad).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("vector")
    )


def _packed(vectors: DataFrame, purpose: str, parts: int) -> DataFrame:
    """Blocks of up to ``BUCKET`` vectors of similar length: ``longest, ids, width, kind, data``."""

    def pack(rows: pd.DataFrame) -> dict:
        width = max(map(len, rows["vector"]))
        data = np.zeros((len(rows), width), np.int64)
        for i, v in enumerate(rows["vector"]):
            data[i, : len(v)] = v
        kind = next(k for k in ("<i2", "<i4", "<i8") if np.array_equal(data.astype(k), data))
        ids = rows["vec_id"].to_numpy(np.int64)
        return {"longest": float(rows["length"].max()), "ids": ids.tobytes(), "width": width, "kind": kind, "data": data.astype(kind).tobytes()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held) >= BUCKET:
                yield pd.DataFrame([pack(held.iloc[:BUCKET])])
                held = held.iloc[BUCKET:]
        if len(held):
            yield pd.DataFrame([pack(held)])

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    order = [F.desc("length"), F.asc("vec_id")]
    ranged = vectors.withColumn("length", length).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return saved(ranged.mapInPandas(run, "longest double, ids binary, width int, kind string, data binary"), purpose)


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.data, row.kind).reshape(-1 if row.width else len(row.ids) // 8, row.width)


def _fit(data: np.ndarray, width: int) -> np.ndarray:
    return np.pad(data, ((0, 0), (0, width - data.shape[1]))) if data.shape[1] < width else data


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """The k best of each query; columns are query number, score, id. Equal scores go by smaller id."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) if len(rows) else np.zeros(0, np.int64)
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    return rows[rank < k]


def _scores(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used while it is exact."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(members).max(initial=0)) * queries.shape[1]
    if top < 2**53:
        return (queries.astype(np.float64) @ members.astype(np.float64).T).astype(np.int64)
    return queries.astype(np.int64) @ members.astype(np.int64).T


def search_bucket(query_ids, queries, lengths, floor, ids, members, k) -> np.ndarray:
    """Members that may be among the k best: rows of query number, score, id.

    ``floor`` is each query's k-th best score so far, or minus infinity.
    """
    sizes = np.sqrt((members.astype(np.float64) ** 2).sum(axis=1))
    longest = sizes[0] if len(sizes) else 0.0
    reach = lengths * longest
    open_ = (floor <= 0) | (reach * (1 + SLACK) >= floor)
    cosine = np.where(floor > 0, floor / np.maximum(reach, SLACK), -1.0)
    by_coordinate = open_ & (cosine >= COORDINATE_FROM)
    found = []
    unit = members / np.maximum(sizes, SLACK)[:, None] if by_coordinate.any() else None
    for i in np.flatnonzero(by_coordinate):
        own = queries[i] / lengths[i]
        # Two unit vectors at most an angle apart differ by no more than it in any coordinate's angle.
        angle = np.arccos(min(1.0, cosine[i] * (1 - SLACK))) + 1e-7
        keep = np.ones(len(members), bool)
        for f in np.argsort(-np.abs(own))[:FOCUS]:
            middle = np.arccos(np.clip(own[f], -1, 1))
            keep &= unit[:, f] <= np.cos(max(0.0, middle - angle)) + SLACK
            keep &= unit[:, f] >= np.cos(min(np.pi, middle + angle)) - SLACK
        at = np.flatnonzero(keep & (ids != query_ids[i]))
        score = _scores(queries[i : i + 1], members[at])[0]
        good = score >= floor[i]
        found.append(np.column_stack((np.full(good.sum(), i), score[good], ids[at][good])))
    rest = np.flatnonzero(open_ & ~by_coordinate)
    if len(rest):
        shortest = np.where(floor[rest] > 0, floor[rest] / np.maximum(lengths[rest], SLACK), 0.0).min()
        upto = int(np.searchsorted(-sizes, -shortest * (1 - SLACK), side="right"))
        score = _scores(queries[rest], members[:upto])
        least = floor[rest]
        if upto > k:
            # One more than k, since a query may meet itself.
            least = np.maximum(least, np.partition(score, upto - k - 1, axis=1)[:, upto - k - 1])
        row, col = np.nonzero((score >= least[:, None]) & (ids[None, :upto] != query_ids[rest][:, None]))
        found.append(np.column_stack((rest[row], score[row, col], ids[col])))
    return np.concatenate(found).astype(np.int64) if found else np.zeros((0, 3), np.int64)


def _search(buckets: pd.DataFrame, blocks: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    for block in blocks.itertuples():
        query_ids, queries = _unpack(block)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        best, floor = np.zeros((0, 3), np.int64), np.full(len(queries), -np.inf)
        for bucket in buckets.sort_values("longest", ascending=False).itertuples():
            ids, members = _unpack(bucket)
            width = max(queries.shape[1], members.shape[1])
            hits = search_bucket(query_ids, _fit(queries, width), lengths, floor, ids, _fit(members, width), k)
            best = _best([best, hits], k)
            count = np.bincount(best[:, 0], minlength=len(queries))
            last = np.cumsum(count) - 1
            full = count == k
            floor[full] = best[last[full], 1]
        yield pd.DataFrame({"query_id": query_ids[best[:, 0]], "vec_id": best[:, 2], "score": best[:, 1]})


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with the other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). A query never
    meets rows of its own id; equal scores go by smaller ``vec_id``. Vectors of
    different widths are compared as if padded with zeros. Rows repeated in
    full count once; rows without id take no part.
    """
    rows = vectors.where("vec_id is not null").distinct()
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = _packed(rows, "norm-buckets", parts)
    blocks = _packed(rows.where(is_query), "query-blocks", max(1, parts // 8))
    across = -(-buckets.count() // BUCKETS_PER_TASK) or 1
    down = -(-blocks.count() // BLOCKS_PER_TASK) or 1
    place = F.xxhash64("ids")
    # Every group of buckets meets every group of query blocks once.
    left = buckets.select("*", F.pmod(place, F.lit(across)).cast("int").alias("column"), F.explode(F.lit(list(range(down)))).alias("row"))
    right = blocks.select("*", F.pmod(place, F.lit(down)).cast("int").alias("row"), F.explode(F.lit(list(range(across)))).alias("column"))

    def meet(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        parts = list(_search(a, b, k)) if len(a) and len(b) else []
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    near = left.groupBy("column", "row").cogroup(right.groupBy("column", "row")).applyInPandas(meet, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
