"""Corpus jobs over a folder of Parquet tables.

Each job applies one operator to a whole table and returns digest columns that
make two runs easy to compare; the operators themselves return the full results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import (align, decontaminate, language, lm, packing, periods, pii, quality, repeats, secrets, simhash, spans,
                        toxicity, urls)
from corvid.session import checkpoint_root


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _held_out(parts: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fixed part kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(False))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group it belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.find_phrases(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"), F.size("near_items").alias("n_near_items"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    pieces = packing.token_pieces(_table(spark, root, "documents"))
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the certain kinds and all places."""
    found = pii.personal_data(_table(spark, root, "documents"))
    kinds = list(dict.fromkeys(r.kind for r in pii.CERTAIN + pii.POSSIBLE))
    rank = F.create_map(*[x for i, kind in enumerate(kinds) for x in (F.lit(kind), F.lit(i))])

    def placed(found: str) -> Column:
        return F.transform(found, lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"),
                                                     s["end"].alias("end"), s["kind"].alias("kind")))

    return found.select(
        "doc_id", *_counts("certain", [r.kind for r in pii.CERTAIN]),
        F.sha2(spans.digest(F.col("certain")), 256).alias("base_sha256"),
        spans.digest(F.array_sort(F.concat(placed("certain"), placed("possible")))).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, found by scanning each distinct text once."""
    documents, base = _table(spark, root, "documents"), ["assign", "access", "hex"]
    checkpoint_root(spark)
    ledger = secrets.scan_unseen(documents).checkpoint()
    found = secrets.secrets_by_path(documents, ledger)
    certain = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *_counts("secrets", base), F.sha2(spans.digest(certain), 256).alias("base_sha256"),
                        spans.digest(F.col("secrets")).alias("spans"))


def _counts(found: str, kinds: list[str]) -> list[Column]:
    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, and whether it is fit for training."""
    checkpoint_root(spark)
    stats = quality.measure(_table(spark, root, "documents").select("doc_id", "text")).checkpoint()
    labels = _table(spark, root, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = quality.learn_rules(stats.join(labels, "doc_id"), F.col("bad"), "doc_id")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.select("doc_id", *quality.MEASURES[:5], failed.alias("base_failed"),
                        (~failed & quality.first_rule(rules).isNull()).alias("kept"), quality.first_rule(rules).alias("rule"))


# Which parts of the web the page filter allows or blocks outright.
URL_RULES = (
    urls.UrlRule("allow", "org"), urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"), urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the learned model."""
    return urls.judge_urls(_table(spark, root, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a fifth is held out from training."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = toxicity.toxicity(documents, _table(spark, root, "labels"), ~_held_out(5))
    return found.select("doc_id", _held_out(5).alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability; a tenth is held out from training."""
    documents = _table(spark, root, "documents").select("doc_id", "text", (~_held_out(10)).alias("trains"))
    return lm.score_texts(documents, "trains").select(
        F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language; a fifth is held out from training."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(documents.where(~_held_out(5)), "lang")
    return language.identify_languages(documents.select("doc_id", _held_out(5).alias("held_out"), "text"), model).drop("text")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """How many stretches of each document repeat themselves, the one that does so most
    often, and digests of all of them and of the text with each told once."""
    found = periods.periodic_runs(documents)
    # Quotients of numbers below 2**26 are equal as doubles only if they are equal.
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = found.withColumn("most", F.when(F.size("runs") > 0, most))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.concat(lines, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual their links are."""
    checkpoint_root(spark)
    aligned = align.align_tokens(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links").checkpoint()
    return align.rate_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
