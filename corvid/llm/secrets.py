"""Secrets in versioned files, scanned once per distinct content.

The ledger says which contents were searched by which version of which rule.
A file's content is addressed by its SHA-256: copies and unchanged versions are
searched once, a later run searches only new contents and changed rules, and
findings return to every path that ever held the content.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.spans import SPANS, Rule, find_spans
from corvid.session import checkpoint_root

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""

RULES = (
    Rule("assign", _ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, _ASSIGNMENT, 1)) >= 8),
    Rule("access", "AKIA[A-Z0-9]{12,}+", hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}+"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", hint="eyJ"),
    Rule("code_host", r"\bgh[opsur]_[A-Za-z0-9]{36,}+"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", hint="xox"),
    Rule("payment", r"\b[rs]k_live_[A-Za-z0-9]{16,}+", hint="k_live_"),
)

LEDGER = f"blob string, scanned array<string>, found {SPANS}"


def rule_version(rule: Rule) -> str:
    """A rule's name, version and a checksum of its pattern: changes when what it finds does."""
    return f"{rule.kind}@{rule.version}.{zlib.crc32(rule.pattern.encode()):08x}"


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows ``(blob, scanned, found)`` for what ``ledger`` has not seen.

    One row per content for which at least one rule version is new; only those
    rules search it.  Append the rows to the stored ledger.  Null texts count as
    empty; an empty ledger or none means that everything is new.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    current = F.array(*[F.lit(rule_version(r)) for r in rules])
    if ledger is None:
        found = find_spans(blobs.withColumn("scanned", current), "text", rules)
    else:
        seen = ledger.select("blob", F.explode("scanned").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("seen"))
        new = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("scanned", new).where(F.size("scanned") > 0)
        found = find_spans(blobs, "text", rules, lambda r: F.array_contains("scanned", rule_version(r)))
    return found.select("blob", "scanned", F.concat(*[r.kind for r in rules]).alias("found"))


def secrets_by_path(versions: DataFrame, ledger: DataFrame, text_col: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with its findings in a column ``secrets``, ordered by start,
    then by the order of ``rules``.  Findings of rules that are no longer in
    ``rules`` are left out.  Every row stays, repeated ones too."""
    checkpoint_root(versions.sparkSession)
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    version = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, rule_version(r))])
    spans = (ledger.where(F.size("found") > 0)
             .select("blob", "scanned", F.explode("found").alias("s"))
             .where(F.array_contains("scanned", version[F.col("s.kind")]))
             .select("blob", F.struct("s.start", order[F.col("s.kind")].alias("rank"), "s.end", "s.kind", "s.match").alias("s"))
             .distinct().groupBy("blob").agg(F.array_sort(F.collect_list("s")).alias("s")).checkpoint())
    spans = spans.select("blob", F.transform("s", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"))).alias("found"))
    names = [c for c in versions.columns if c != "secrets"]
    rows = versions.select(F.struct(*names).alias("row"), F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256).alias("blob"))
    return rows.join(spans, "blob", "left").select(
        "row.*", F.coalesce("found", F.array().cast(SPANS)).alias("secrets"))
