"""Exact running totals and ranks without a single-task window.

A window ``partitionBy(keys).orderBy(...)`` runs each key in one task, so a key
holding a third of all rows (or no key at all, for a global order) serialises
the job.  Here the order is cut into buckets that are monotone in the sort
order: each bucket is totalled (a map-side-combined aggregate), the small
table of bucket totals gives each bucket its starting offset, and the running
window then only spans ``(keys, bucket)``.  The result is exact and equal to
the single-window one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.seeded import hash_bucket, seeded_hash

LEAST_PARTS = 64  # over ten million predictions, a part then has about 1.5 million scores


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many parts as the session shuffles to, or ``LEAST_PARTS``.

    The number is given, so adaptive execution does not merge parts: it would judge
    them by their size here, before each prediction becomes a row per class.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, LEAST_PARTS), *keys)


def running_totals(df: DataFrame, keys: Sequence[str], bucket: Column,
                   order: Sequence[Column], sums: dict[str, Column], with_starts: bool = False) -> DataFrame:
    """Add one running-sum column per entry of ``sums`` (name -> value).

    ``bucket`` must be non-decreasing along ``order`` within ``keys``; rows are
    summed from the first row of the key up to and including the current one.
    Rows tied on ``order`` must be unique, or their relative order is arbitrary.
    Rows with a null key are left out.

    ``with_starts`` also adds ``<name>_total``, the key's whole sum, and for every key,
    null or not, a row ahead of its first one, where the sums are 0 and other columns null.
    If ``df`` is :func:`dealt` by ``keys`` and ``bucket``, it is not shuffled again.
    """
    keys = list(keys)
    b = df.withColumn("_bkt", bucket)
    tmp = {name: f"_v_{name}" for name in sums}
    b = b.withColumns({tmp[n]: v for n, v in sums.items()})
    totals = b.groupBy(*keys, "_bkt").agg(*[F.sum(tmp[n]).alias(f"_t_{n}") for n in sums])
    key, within = Window.partitionBy(*keys), Window.partitionBy(*keys, "_bkt")
    before = key.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = {n: F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)) for n in sums}
    columns = [c for c in df.columns if c not in sums]
    if not with_starts:
        joined = b.join(totals.select(*keys, "_bkt", *[o.alias(f"_o_{n}") for n, o in offsets.items()]), [*keys, "_bkt"])
        upto = within.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return joined.withColumns({n: F.col(f"_o_{n}") + F.sum(tmp[n]).over(upto) for n in sums}).select(*columns, *sums)
    # A bucket's offset comes as a row ahead of its own. A join would filter null keys from
    # its two sides in different places of the plan, so each side would shuffle the rows for itself.
    ahead = totals.select(
        *keys, "_bkt", *[o.alias(tmp[n]) for n, o in offsets.items()],
        *[F.sum(f"_t_{n}").over(key).alias(f"{n}_total") for n in sums],
        (F.row_number().over(key.orderBy("_bkt")) == 1).alias("_start"))
    upto = within.orderBy(F.col("_start").isNull(), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.unionByName(dealt(ahead, *keys, "_bkt"), allowMissingColumns=True).withColumns(
        {n: F.sum(tmp[n]).over(upto) for n in sums} | {f"{n}_total": F.first(f"{n}_total").over(upto) for n in sums})
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return out.where(F.coalesce("_start", known)).select(*columns, *sums, *[f"{n}_total" for n in sums])


def seeded_rank(df: DataFrame, keys: Sequence[str], id_col: str, seed: int,
                name: str = "rank") -> DataFrame:
    """Exact ``row_number`` within ``keys`` in seeded-hash order of ``id_col``.

    Equivalent to ``row_number().over(partitionBy(keys).orderBy(h, id))`` but
    spread over ``keys x 4096`` hash buckets.
    """
    h = seeded_hash(seed, id_col)
    ranked = running_totals(
        df.withColumn("_h", h), keys, hash_bucket("_h"),
        [F.col("_h"), F.col(id_col)], {name: F.lit(1).cast("long")})
    return ranked.drop("_h")


def score_bucket_desc(score: Column) -> Column:
    """A bucket that grows as ``score`` falls: log-spaced by the distance from 1
    above one half and by the distance from 0 below, so probabilities crowded at
    either end still spread over many buckets.  Scores of 1 and more share the
    first bucket, non-positive ones the last."""
    return (F.when(score >= 1, F.lit(-(1 << 30)))
            .when(score > 0.5, F.floor(F.log2(F.lit(1.0) - score) * 64))
            .when(score > 0, -F.floor(F.log2(score) * 64))
            .otherwise(F.lit(1 << 30)).cast("long"))


def value_rank(df: DataFrame, keys: Sequence[str], col: str, name: str = "rank",
               buckets: int = 1024) -> DataFrame:
    """Exact ``row_number`` within ``keys`` in ascending order of a numeric ``col``.

    Bucket edges come from one distributed approximate-quantile pass (at most
    ``buckets`` numbers reach the driver); any edges give an exact rank, good
    edges only balance the work.  Values must be unique within ``keys``.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(df.approxQuantile(col, probs, 1.0 / (4 * buckets)) if probs else []))
    splits = [float("-inf"), *edges, float("inf")]
    tmp = df.withColumn("_vd", F.col(col).cast("double"))
    if len(splits) < 3:
        tmp = tmp.withColumn("_vb", F.lit(0.0))
    else:
        tmp = Bucketizer(splits=splits, inputCol="_vd", outputCol="_vb",
                         handleInvalid="keep").transform(tmp)
    ranked = running_totals(tmp, keys, F.col("_vb"), [F.col(col)], {name: F.lit(1).cast("long")})
    return ranked.drop("_vd", "_vb")
