"""Allow or block pages by URL: fixed rules first, a learned model for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.concat(F.lit("."), F.col("host"))
        return host.endswith(f".{self.host}") & F.col("path").startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty if the URL is null or has no ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return (F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2))


def longest_rule(rules: tuple[UrlRule, ...]) -> Column:
    """Struct of name and verdict of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        chosen = F.when(rule.fits(), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def _features(pages: DataFrame, sizes: tuple[int, ...], buckets: int) -> DataFrame:
    """Hashed character n-grams, those of the host apart from those of the path."""

    def grams(part: str, size: int) -> Column:
        text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(part[0]), text.substr(i, F.lit(size))))

    return HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features").transform(
        pages.withColumn("grams", F.concat(*[grams(part, size) for part in ("host", "path") for size in sizes]))).drop("grams")


def train_url_model(labelled: DataFrame, sizes: tuple[int, ...] = (2, 3, 4), buckets: int = 1 << 14,
                    max_rows: int = 20_000) -> LogisticRegressionModel | None:
    """Fit on ``labelled(host, path, blocked)``, a small table.

    At most ``max_rows`` distinct URLs are used, chosen by hash.  None if only
    one class occurs, since there is nothing to learn then.
    """
    rows = (labelled.where("blocked is not null").select("host", "path", F.col("blocked").cast("double").alias("label"))
            .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows))
    rows = _features(rows, sizes, buckets).repartition(8).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(maxIter=30, regParam=1e-3).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], labelled: DataFrame | None = None, url_col: str = "url",
               id_col: str = "page_id", sizes: tuple[int, ...] = (2, 3, 4), buckets: int = 1 << 14) -> DataFrame:
    """``(id, host, path, rule, verdict, p_block)`` per row of ``pages``.

    ``labelled(host, path, blocked)`` trains the model; without it the URLs that
    the rules decide do.  A URL that no rule decides is blocked if the model
    finds that likelier than not; without a model (one class only) it takes the
    class that occurs, or is allowed if there is none.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fit", longest_rule(rules))
    if labelled is None:
        labelled = parts.where("fit is not null").select("host", "path", (F.col("fit.verdict") == "block").alias("blocked"))
    model = train_url_model(labelled, sizes, buckets)
    if model is None:
        only = labelled.where("blocked is not null").select("blocked").first()
        scored = parts.withColumn("p_block", F.lit(float(bool(only and only[0]))))
    else:
        from pyspark.ml.functions import vector_to_array

        scored = model.transform(_features(parts, sizes, buckets)).withColumn(
            "p_block", vector_to_array("probability")[1])
    verdict = F.coalesce("fit.verdict", F.when(F.col("p_block") > 0.5, "block").otherwise("allow"))
    return scored.select("id", "host", "path", F.col("fit.name").alias("rule"), verdict.alias("verdict"), "p_block")
