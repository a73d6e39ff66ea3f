"""Symbols whose daily returns move together, and the market index that each follows.

Each symbol's series is one row.  Series are dealt into blocks, and every pair of blocks is a
group that compares all of its pairs at once, as products of small matrices, and passes on
only what the result needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import materialize

BLOCK_SYMBOLS = 512
_PEERS = "symbol string, peer string, corr double, days long"
MERGED = 16  # sets of links that a task merges


def _series(values: DataFrame, name: str, value: str) -> DataFrame:
    """A row for each ``name`` with its days and its values on them, as many as the calendar has."""
    known = values.filter(F.col(value).isNotNull() & F.col("day").isNotNull())
    packed = known.groupBy(F.col(name).alias("name")).agg(F.collect_list(
        F.struct(F.unix_date("day").alias("day"), F.col(value).cast("double").alias("value"))).alias("series"))
    return materialize(packed.select("name", "series.day", "series.value"), "daily-series")


def _blocks(series: DataFrame) -> int:
    return -(-series.count() // BLOCK_SYMBOLS) or 1


def _dealt(blocks: int):
    return F.pmod(F.xxhash64("name"), F.lit(blocks))


def _each(blocks: int):
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def _by_cell(cells: DataFrame, count: int) -> DataFrame:
    """Groups are small but take long, so they are spread by number, not by size."""
    return cells.repartition(min(count, 8 * cells.sparkSession.sparkContext.defaultParallelism), "cell").groupBy("cell")


def _facing(left: DataFrame, right: DataFrame):
    """Groups of every block of ``left`` with every block of ``right``."""
    n, m = _blocks(left), _blocks(right)
    a = left.select("*", F.lit(True).alias("left"), _dealt(n).alias("own"), _each(m).alias("other"))
    b = right.select("*", F.lit(False).alias("left"), _each(n).alias("own"), _dealt(m).alias("other"))
    return _by_cell(a.unionByName(b).withColumn("cell", F.col("own") * m + F.col("other")), n * m)


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """For each table a matrix of its series by day, NaN where a day has no value."""
    days = np.unique(np.concatenate([pc.list_flatten(t["day"]).to_numpy() for t in tables]))
    out = []
    for t in tables:
        matrix = np.full((len(t), len(days)), np.nan)
        row = np.repeat(np.arange(len(t)), pc.list_value_length(t["day"]).to_numpy())
        matrix[row, np.searchsorted(days, pc.list_flatten(t["day"]).to_numpy())] = pc.list_flatten(t["value"]).to_numpy()
        out.append(matrix)
    return out


def correlations(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over the days on which both
    have a value, how far the row of ``a`` moves for each unit of the other, and those days'
    number.  The correlation is -inf if there are fewer than ``min_days`` of them or a row is
    the same on all."""
    has_a, has_b = (~np.isnan(m) * 1.0 for m in (a, b))
    # Around each row's own mean, so that sums of squares lose no digits.
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (a, b))
    n = has_a @ has_b.T
    safe = np.maximum(n, 1)
    sum_x, sum_y = x @ has_b.T, has_a @ y.T
    squares_x, squares_y = (x * x) @ has_b.T, has_a @ (y * y).T
    var_x, var_y = squares_x - sum_x ** 2 / safe, squares_y - sum_y ** 2 / safe
    both_vary = x @ y.T - sum_x * sum_y / safe
    counts = n >= min_days
    doubtful = counts & ((var_x <= 1e-9 * squares_x) | (var_y <= 1e-9 * squares_y))
    for i in np.flatnonzero(doubtful.any(axis=1)):  # once more, around the means of the common days
        j = np.flatnonzero(doubtful[i])
        common = (has_a[i] * has_b[j]) > 0
        p, q = np.where(common, a[i], np.nan), np.where(common, b[j], np.nan)
        counts[i, j] = (np.nanmin(p, axis=1) < np.nanmax(p, axis=1)) & (np.nanmin(q, axis=1) < np.nanmax(q, axis=1))
        p, q = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (p, q))
        var_x[i, j], var_y[i, j], both_vary[i, j] = (p * p).sum(axis=1), (q * q).sum(axis=1), (p * q).sum(axis=1)
    corr, slope = np.full(n.shape, -np.inf), np.zeros(n.shape)
    np.divide(both_vary, np.sqrt(var_x * var_y, where=counts, out=np.ones(n.shape)), out=corr, where=counts)
    np.divide(both_vary, var_y, out=slope, where=counts)
    return np.clip(corr, -1, 1, where=counts, out=corr), slope, n.astype("int64")


def correlated_peers(returns: DataFrame, k: int = 10, min_days: int = 20) -> DataFrame:
    """For each symbol the ``k`` others whose daily returns correlate most with its own.
    Each pair of symbol blocks passes on only the best ``k`` of each symbol."""
    series = _series(returns.filter(F.col("symbol").isNotNull()), "symbol", "ret")

    def best(rows: pa.Table) -> pa.Table:
        own, others = rows.filter(rows["left"]), rows.filter(pc.invert(rows["left"])).sort_by("name")
        if not len(own) or not len(others):
            return pa.table({"symbol": pa.array([], pa.string()), "peer": pa.array([], pa.string()),
                             "corr": pa.array([], pa.float64()), "days": pa.array([], pa.int64())})
        corr, _, days = correlations(*_matrices(own, others), min_days)
        corr[own["name"].to_numpy()[:, None] == others["name"].to_numpy()] = -np.inf
        nearest = np.argsort(-corr, axis=1, kind="stable")[:, :k]
        i, j = np.nonzero(np.take_along_axis(corr, nearest, axis=1) > -np.inf)
        j = nearest[i, j]
        return pa.table({"symbol": own["name"].take(pa.array(i)), "peer": others["name"].take(pa.array(j)), "corr": corr[i, j], "days": days[i, j]})

    found = _facing(series, series).applyInArrow(best, _PEERS)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("corr"), "peer"))  # k rows a block
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("symbol", "rank", "peer", "corr", "days")


def spanning_links(corr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of a symmetric matrix that join, at every level, what all pairs with
    at least that correlation join (Prim's algorithm).  Pairs of -inf do not count."""
    n = len(corr)
    best, via, left, found = np.full(n, -np.inf), np.full(n, -1), np.ones(n, bool), []
    for _ in range(n):
        at = int(np.argmax(np.where(left, best, -np.inf)))
        if left[at] and best[at] > -np.inf:
            found.append((via[at], at))
        else:  # nothing more is joined to what was visited
            at = int(np.argmax(left))
        left[at] = False
        nearer = corr[at] > best
        best[nearer], via[nearer] = corr[at][nearer], at
    i, j = np.array(found, int).reshape(-1, 2).T
    return i, j


def strongest_links(pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs that no chain of stronger ones joins already, strongest first, with the
    ``size`` of the group that links at least as strong make around each."""
    pairs = pairs.sort_values(["corr", "symbol", "peer"], ascending=[False, True, True])
    ends, names = pd.factorize(pairs[["symbol", "peer"]].to_numpy().ravel())
    above, members = list(range(len(names))), [1] * len(names)

    def top(at: int) -> int:
        while above[at] != at:
            above[at] = at = above[above[at]]
        return at

    corr, kept, sizes = pairs["corr"].tolist(), [], []
    first = ends[::2].tolist()

    def close_level() -> None:  # once all links of one strength are made
        sizes.extend(members[top(first[i])] for i in kept[len(sizes):])

    for i, (a, b) in enumerate(zip(first, ends[1::2].tolist(), strict=True)):
        if kept and corr[i] != corr[kept[-1]]:
            close_level()
        small, large = sorted((top(a), top(b)), key=members.__getitem__)
        if small != large:
            above[small] = large
            members[large] += members[small]
            kept.append(i)
    close_level()
    return pairs.iloc[kept].assign(size=np.array(sizes, "int64"))


def peer_groups(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Groups of symbols at every level of closeness, as the links that make them: a pair of
    symbols is a link unless a chain of pairs with higher correlations joins them already.

    ``size`` is the number of symbols that links with at least this correlation join to the
    two.  Pairs with fewer than ``min_days`` common days, or with a return that never changes,
    do not count.  Each pair of symbol blocks passes on only its own links, fewer than its
    symbols; these are merged a few sets at a time."""
    series = _series(returns.filter(F.col("symbol").isNotNull()), "symbol", "ret")
    blocks = _blocks(series)
    sides = series.withColumn("own", _dealt(blocks)).withColumn("other", _each(blocks))
    if blocks > 1:  # pairs within a block are compared along with those of two blocks
        sides = sides.filter(F.col("own") != F.col("other"))
    cells = sides.select("name", "day", "value", (F.least("own", "other") * blocks + F.greatest("own", "other")).alias("cell"))

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("name")
        matrix, = _matrices(rows)
        corr, _, days = correlations(matrix, matrix, min_days)
        np.fill_diagonal(corr, -np.inf)
        i, j = np.sort(spanning_links(np.maximum(corr, corr.T)), axis=0)
        return pa.table({"symbol": rows["name"].take(pa.array(i)), "peer": rows["name"].take(pa.array(j)),
                         "corr": corr[i, j], "days": days[i, j], "cell": rows["cell"].take(pa.array(np.zeros(len(i), int)))})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        # A pair within a block may come from several pairs of blocks.
        return strongest_links(rows[["symbol", "peer", "corr", "days", "cell"]])

    links, sets = _by_cell(cells, blocks * blocks).applyInArrow(link, f"{_PEERS}, cell long"), blocks * blocks
    while "size" not in links.columns or sets > 1:
        sets = -(-sets // MERGED)
        links = links.withColumn("cell", F.pmod("cell", F.lit(sets))).groupBy("cell").applyInPandas(merge, f"{_PEERS}, cell long, size long")
    return links.drop("cell")


def index_sensitivity(returns: DataFrame, moves: DataFrame, min_days: int = 20) -> DataFrame:
    """For each symbol the market index whose daily ``move`` its returns follow most closely:
    ``corr``, ``beta`` (how far the symbol moves for each unit of the index) and ``days``.

    An index counts if both have a value on at least ``min_days`` days and neither is the
    same on all of them; ties go to the smallest code."""
    def best(rows: pa.Table) -> pa.Table:
        own, indices = rows.filter(rows["left"]), rows.filter(pc.invert(rows["left"])).sort_by("name")
        if not len(own) or not len(indices):
            own, j, beta, corr, days = own.slice(0, 0), [], [], [], []
        else:
            corr, beta, days = correlations(*_matrices(own, indices), min_days)
            closest = np.argmax(np.round(corr, 12), axis=1)  # equal ones differ in their last digits
            i = np.flatnonzero(corr[np.arange(len(own)), closest] > -np.inf)
            j = closest[i]
            own, beta, corr, days = own.take(pa.array(i)), beta[i, j], corr[i, j], days[i, j]
        return pa.table({"symbol": own["name"], "index_code": indices["name"].take(pa.array(j, pa.int64())), "beta": pa.array(beta, pa.float64()),
                         "corr": pa.array(corr, pa.float64()), "days": pa.array(days, pa.int64())})

    series = _series(returns, "symbol", "ret"), _series(moves, "index_code", "move")
    found = _facing(*series).applyInArrow(best, "symbol string, index_code string, beta double, corr double, days long")
    closest = found.groupBy("symbol").agg(  # a row for each block of indices
        F.min(F.struct(F.round(-F.col("corr"), 12).alias("_order"), "index_code", "beta", "corr", "days")).alias("best"))
    return closest.select("symbol", "best.index_code", "best.beta", "best.corr", "best.days")
