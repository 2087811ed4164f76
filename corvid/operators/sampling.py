"""Exact, repeatable sampling and stratified splitting.

All choices come from the seeded hash of each item id
(:mod:`corvid.functions.seeded`), so a seed gives the same rows whatever the
partitioning, input order or retries.  Per-class sizes are a handful of
numbers (one per class) and are worked out on the driver; the rows
themselves are ranked with the bucketed exact ranking, so a class holding
most of the items is still spread across tasks.
"""

from __future__ import annotations

import hashlib
import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.allocation import ceil_share, largest_remainder
from corvid.functions.running import seeded_rank, value_rank
from corvid.functions.seeded import hash_bucket, seeded_hash


class ClassBiasedWarning(UserWarning):
    """A sample smaller than the number of classes cannot include every class."""


def class_sizes(items: DataFrame, label: str = "label") -> dict[str, int]:
    """Items per class, on the driver (one number per class)."""
    return {r[0]: int(r[1]) for r in items.groupBy(label).count().collect()}


def _quota_col(quota: dict[str, int], label: str = "label"):
    if not quota:
        return F.lit(0)
    return F.coalesce(F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))])
                      [F.col(label)], F.lit(0))


def purpose_seed(seed: int, purpose: str) -> int:
    """An own seed for each use of one seed, so that the orders drawn from it are unrelated."""
    return int(hashlib.md5(f"{purpose}/{seed}".encode()).hexdigest()[:12], 16)


def first_by_hash(items: DataFrame, quota: dict[str, int] | int, seed: int, id_col: str = "item_id",
                  label: str = "label") -> DataFrame:
    """The first rows in seeded order: ``quota`` per class, or in all if it is one number.

    Rows are counted per hash bucket first; buckets beyond the one in which a
    quota is reached are dropped before anything is ranked, so the ranking
    handles little more than the rows that are kept.
    """
    keys = [label] if isinstance(quota, dict) else []
    wanted = _quota_col(quota, label) if keys else F.lit(quota)
    rows = items.withColumn("_b", hash_bucket(seeded_hash(seed, id_col)))
    # At most 4,096 counts per class.
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    due = (rows.groupBy(*keys, "_b").count()
           .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
           .where(F.col("_before") < wanted).select(*keys, "_b"))
    near = rows.join(due, [*keys, "_b"], "left_semi").select(id_col, label)
    return seeded_rank(near, keys, id_col, seed, "_r").where(F.col("_r") <= wanted).drop("_r")


def balanced_sample(items: DataFrame, n: int | None, seed: int = 42,
                    id_col: str = "item_id", label: str = "label") -> DataFrame:
    """Exactly ``min(n, N)`` items with equal class quotas and a pooled top-up.

    ``items`` holds distinct ``(id_col, label)`` rows; rows without a label
    are ignored.  Each class gets ``n div K``; ``n mod K`` classes, in seeded
    order, get one more.  A class short of its quota gives all it has, and
    the shortfall is filled from the leftovers of all classes pooled, so
    large classes fill it.  ``position`` numbers the result 1..size in a
    seeded order.  ``n`` None returns everything; ``n <= 0`` nothing.
    """
    items = items.where(F.col(label).isNotNull()).select(id_col, label)
    if n is not None and n <= 0:
        chosen = items.limit(0)
    else:
        sizes = class_sizes(items, label)
        total, k = sum(sizes.values()), len(sizes)
        if n is None or n >= total:
            chosen = items
        else:
            if n < k:
                warnings.warn(f"sample of {n} from {k} classes is class-biased", ClassBiasedWarning,
                              stacklevel=2)
            q, r = divmod(n, k)
            drawn = purpose_seed(seed, "classes that give one more")
            extra = set(sorted(sizes, key=lambda c: (hashlib.md5(f"{drawn}:{c}".encode()).hexdigest(), c))[:r])
            quota = {c: q + (1 if c in extra else 0) for c in sizes}
            short = n - sum(min(quota[c], s) for c, s in sizes.items())
            chosen = first_by_hash(items, quota, seed, id_col, label)
            if short > 0:
                left = items.join(chosen.select(id_col), id_col, "left_anti").select(id_col, label)
                chosen = chosen.unionByName(first_by_hash(left, short, purpose_seed(seed, "top-up"), id_col, label))
    out = seeded_rank(chosen, [], id_col, purpose_seed(seed, "position"), "position")
    return out.withColumn("position", F.col("position").cast("int"))


def seeded_shuffle(items: DataFrame, seed: int, id_col: str = "item_id") -> DataFrame:
    """A seeded permutation ``position`` 1..N over distinct items."""
    return seeded_rank(items, [], id_col, seed, "position")


def stratified_split(items: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     id_col: str = "item_id", label: str = "label") -> DataFrame:
    """Seeded holdout: ``ceil(f*N)`` test items shared among classes by largest
    remainder, the rest train; adds ``role``."""
    sizes = class_sizes(items, label)
    n_test = ceil_share(test_fraction, sum(sizes.values()))
    return _assign(items, sizes, [("test", largest_remainder(n_test, sizes))], "train",
                   seed, id_col, label)


def stratified_split_counts(items: DataFrame, train_size: int = 400, test_size: int = 100,
                            seed: int = 42, id_col: str = "item_id",
                            label: str = "label") -> DataFrame:
    """Seeded split with absolute sizes; items beyond them stay unassigned (absent)."""
    sizes = class_sizes(items, label)
    total = sum(sizes.values())
    if train_size + test_size > total:
        raise ValueError(f"train {train_size} + test {test_size} exceeds {total} items")
    test = largest_remainder(test_size, sizes)
    rest = {c: sizes[c] - test[c] for c in sizes}
    train = largest_remainder(train_size, rest)
    return _assign(items, sizes, [("test", test), ("train", train)], None, seed, id_col, label)


def three_way_split(items: DataFrame, test_fraction: float = 0.2,
                    validation_fraction: float = 0.2, seed: int = 42,
                    id_col: str = "item_id", label: str = "label") -> DataFrame:
    """Seeded train / validation / test split; test, then validation, by largest remainder."""
    sizes = class_sizes(items, label)
    total = sum(sizes.values())
    n_test = ceil_share(test_fraction, total)
    n_val = ceil_share(validation_fraction, total)
    if n_test + n_val > total:
        raise ValueError(f"test {n_test} + validation {n_val} exceeds {total} items")
    test = largest_remainder(n_test, sizes)
    val = largest_remainder(n_val, {c: sizes[c] - test[c] for c in sizes})
    return _assign(items, sizes, [("test", test), ("validation", val)], "train",
                   seed, id_col, label)


def _assign(items: DataFrame, sizes: dict[str, int], parts: list[tuple[str, dict[str, int]]],
            rest_role: str | None, seed: int, id_col: str, label: str) -> DataFrame:
    """Give each class's seeded ranks consecutive ranges, one range per role."""
    ranked = seeded_rank(items.where(F.col(label).isNotNull()).select(id_col, label),
                         [label], id_col, seed, "_r")
    role = None
    upper = F.lit(0)
    for name, alloc in parts:
        upper = upper + _quota_col(alloc, label)
        cond = F.col("_r") <= upper
        role = F.when(cond, F.lit(name)) if role is None else role.when(cond, F.lit(name))
    if rest_role is not None:
        role = role.otherwise(F.lit(rest_role))
    out = ranked.withColumn("role", role).drop("_r")
    return out.where(F.col("role").isNotNull())


def minibatches(items: DataFrame, batch_size: int = 64, seed: int = 42,
                id_col: str = "item_id", role: str = "role") -> DataFrame:
    """Fixed-size batches per role: training rows in seeded order, others by id.

    Each batch gathers at most ``batch_size`` ids, so no group is unbounded.
    """
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    train = items.where(F.col(role) == "train").select(id_col, role)
    other = items.where(F.col(role) != "train").select(id_col, role)
    ordered = (seeded_rank(train, [role], id_col, seed, "_pos")
               .unionByName(value_rank(other, [role], id_col, "_pos")))
    batched = ordered.withColumn("batch", ((F.col("_pos") - 1) / F.lit(batch_size)).cast("int"))
    return (batched.groupBy(role, "batch")
            .agg(F.array_sort(F.collect_list(F.struct("_pos", id_col))).alias("_s"))
            .select(role, "batch", F.transform("_s", lambda s: s[id_col]).alias("item_ids"),
                    F.size("_s").alias("size")))
