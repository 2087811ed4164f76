"""The feature store: reading, appending and resolving multi-valued features.

One item can hold several values of a feature (labels from several runs,
predictions).  Selectors reduce them to one value per item: by run, by
workflow, newest first, or by a caller's own rule.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.labels import image_classes

FEATURE_COLUMNS = ["item_id", "run_id", "label", "confidence", "created_at"]


def scan_table(features: DataFrame, run_id: int) -> DataFrame:
    """All rows of one run as stored (the filter reaches the Parquet scan)."""
    return features.where(F.col("run_id") == F.lit(run_id).cast("long")).select(*FEATURE_COLUMNS)


def newest_order() -> list[Column]:
    """Newest first: later created_at, higher run_id, label ascending (nulls
    last), higher confidence."""
    return [F.col("created_at").desc(), F.col("run_id").desc(),
            F.col("label").asc_nulls_last(), F.col("confidence").desc()]


def select_newest(features: DataFrame) -> DataFrame:
    """Each item's newest value: later created_at, then higher run_id, then
    label ascending (nulls last), then higher confidence.

    One aggregate over a struct that orders like :func:`newest_order`: its
    partial results combine before the shuffle, so an item with many values
    sends one row per task.
    """
    def last(value: Column) -> list[Column]:
        """Larger values first, nulls last."""
        return [value.isNull(), -value]

    nan = F.coalesce(F.isnan("confidence"), F.lit(False))
    order = [*last(F.unix_micros("created_at")), *last(F.col("run_id")), F.col("label").isNull(), F.col("label"),
             F.col("confidence").isNull(), ~nan, -F.col("confidence")]
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    best = features.groupBy("item_id").agg(F.min_by(F.struct(*FEATURE_COLUMNS[1:]), key).alias("_v"))
    return best.select("item_id", *[F.col(f"_v.{c}").alias(c) for c in FEATURE_COLUMNS[1:]])


def select_by_execution(features: DataFrame, run_id: int) -> DataFrame:
    """Distinct (item_id, label, confidence) one run recorded."""
    return (features.where(F.col("run_id") == F.lit(run_id).cast("long"))
            .select("item_id", "label", "confidence").distinct())


def select_by_workflow(features: DataFrame, runs: DataFrame, workflows: DataFrame,
                       workflow_name: str) -> DataFrame:
    """Newest value per item among runs of every version of one workflow."""
    wf = workflows.where(F.col("name") == workflow_name).select("workflow_id")
    run_ids = runs.join(wf, "workflow_id", "left_semi").select("run_id")
    chosen = select_newest(features.join(run_ids, "run_id", "left_semi"))
    return chosen.select("item_id", "run_id", "label", "confidence")


def _same_group(pdf: pd.DataFrame, keys: list[str], last: pd.Series) -> pd.Series:
    """Rows whose keys equal ``last`` (nulls equal nulls)."""
    mask = pd.Series(True, index=pdf.index)
    for k in keys:
        col = pdf[k]
        mask &= (col.isna() & pd.isna(last[k])) | (col == last[k])
    return mask


def _run_by_group(selector: Callable[[pd.DataFrame], pd.DataFrame], keys: list[str],
                  per_item: bool, combinable: bool):
    """A ``mapInPandas`` body for input clustered and sorted by ``keys``.

    Every call of the selector sees whole groups: the rows of the last group
    in a batch are carried into the next batch.  When the selector is
    combinable, a carried group is reduced to its winners after every batch,
    so memory stays bounded however large a group is.
    """
    drop = [k for k in keys if k.startswith("_")]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns=drop)
        if not per_item:
            return selector(pdf)
        parts = [selector(g) for _, g in pdf.groupby(keys[0], sort=False, dropna=False)]
        return pd.concat(parts, ignore_index=True) if parts else pdf.iloc[0:0]

    def run(frames):
        carry = None
        for pdf in frames:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
                carry = None
            if pdf.empty:
                continue
            tail = _same_group(pdf, keys, pdf[keys].iloc[-1])
            done, carry = pdf[~tail], pdf[tail]
            if len(done):
                yield apply(done)
            if combinable:
                reduced = apply(carry)
                carry = reduced.assign(**{k: carry[k].iloc[0] for k in drop})
        if carry is not None and len(carry):
            yield apply(carry)

    return run


def select_custom(features: DataFrame, selector: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                  order: list[Column] | None = None, combinable: bool = False,
                  per_item: bool = True, salt_buckets: int = 64) -> DataFrame:
    """Resolve each item's values with a caller's rule.

    A rule given as an ordering (``order``, first row wins) stays in the
    JVM.  Opaque Python code (``selector``: rows in, the chosen rows out)
    runs with ``mapInPandas`` over partitions clustered and sorted by item,
    so one Python call covers many items: with ``per_item`` the selector is
    called once per item, otherwise once per batch of whole items (it must
    then choose per item itself, which is far faster).  An item's rows never
    straddle two calls.

    Set ``combinable`` only for a selector that may be applied to any part of an
    item and then again to the winners ("pick the best row" rules, but not a
    majority vote): a first
    round runs per item and salt bucket, so an item holding a large share of
    the rows is split across tasks; the second round sees at most
    ``salt_buckets`` winners per item.  Any other selector sees each item whole,
    in one task.
    """
    if selector is None:
        w = Window.partitionBy("item_id").orderBy(*(order or newest_order()))
        return (features.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .select(*FEATURE_COLUMNS))
    schema = features.schema

    def by_group(df: DataFrame, keys: list[str]) -> DataFrame:
        body = _run_by_group(selector, keys, per_item, combinable)
        return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(body, schema=schema)

    if not combinable:
        return by_group(features, ["item_id"])
    salted = features.withColumn("_salt", F.pmod(F.xxhash64(*features.columns), F.lit(salt_buckets)))
    return by_group(by_group(salted, ["item_id", "_salt"]), ["item_id"])


def highest_confidence(values: pd.DataFrame) -> pd.DataFrame:
    """Example selector: per item, the most confident value, ties to the
    lowest run id.  It chooses per item itself, so it accepts one item or a
    batch of whole items."""
    ranked = values.assign(_c=values["confidence"].fillna(float("-inf")))
    ranked = ranked.sort_values(["item_id", "_c", "run_id"], ascending=[True, False, True],
                                kind="mergesort", na_position="first")
    return ranked.drop(columns="_c").drop_duplicates("item_id", keep="first")


def prediction_values(predictions: DataFrame, run_id: int) -> DataFrame:
    """Distinct (item_id, label, confidence) values of one run's predictions."""
    return (predictions.where(F.col("run_id") == F.lit(run_id).cast("long"))
            .select(F.col("image_rid").alias("item_id"), F.col("predicted_class").alias("label"),
                    F.col("confidence").cast("double").alias("confidence")).distinct())


def check_terms(values: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by exact image-class name."""
    names = image_classes(terms).select(F.col("name").alias("label"))
    return (values.join(names, "label", "left_semi"),
            values.join(names, "label", "left_anti"))
