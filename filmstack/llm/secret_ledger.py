"""Finding secrets in every version of every file, each text only once.

A text is a blob, named by its SHA-256.  The ledger holds one row for each blob
and the rules it was searched with.  A scan looks only at pairs of blob and rule
version that no earlier scan has seen: a new file version costs one search, a
copy or a renamed file none, and a changed rule searches old blobs with that rule
alone.  Findings are joined back to all rows that hold the blob.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstack.llm.common import MOST_SENT, free_name, read_table
from filmstack.session import work_area


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` from left to right, without overlap; those whose
    ``group`` is shorter than ``least`` characters are dropped afterwards."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Values assigned to telling names, cloud access keys, and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
#: Formats that issuers of keys and tokens publish.
FORMAT_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES

_SCANS = "blob string, rules array<string>, spans array<struct<rule:string,start:int,end:int>>, batch string"


def blob_id(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _spans(rule: Rule, text: Column, matches: Column) -> Column:
    """Places of ``matches`` (all matches of the rule in ``text``) in code points.
    The pieces between the matches tell how far apart they are."""
    pieces = F.split(text, rule.pattern, -1)
    steps = F.zip_with(
        pieces,
        matches,
        lambda piece, match: F.struct(
            F.length(piece).alias("before"),
            F.length(match).alias("length"),
            F.length(F.regexp_extract(match, rule.pattern, rule.group)).alias("value"),
        ),
    )
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["before"]
        end = start + F.coalesce(x["length"], F.lit(0))
        span = F.struct(F.lit(rule.name).alias("rule"), start.alias("start"), end.alias("end"))
        found = F.when(x["value"] >= rule.least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    walk = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(F.size(matches) > 0, walk).otherwise(none)


class SecretLedger:
    """The scans of all blobs, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.spark, self.path, self.rules = spark, path.rstrip("/"), tuple(rules)
        spark.createDataFrame([], _SCANS).write.mode("ignore").partitionBy("batch").parquet(self.path)

    def scans(self) -> DataFrame:
        return self.spark.read.schema(_SCANS).parquet(self.path)

    def scan(self, versions: DataFrame, text: str = "text", batch: str | None = None) -> None:
        """Search the blobs of ``versions`` with the rules that they have not
        been searched with.

        Null texts are no blobs.  Each row of the ledger is complete in itself, so
        a scan that breaks off leaves nothing wrong, and one that runs again under
        its ``batch`` replaces itself."""
        batch = batch or uuid.uuid4().hex
        names = F.array(*[F.lit(r.name) for r in self.rules])
        texts = versions.where(F.col(text).isNotNull()).select(blob_id(F.col(text)).alias("blob"), F.col(text).alias("text"))
        seen = self.scans().where(F.col("batch") != batch)
        if seen.isEmpty():
            texts = texts.distinct().withColumn("rules", names)
        else:
            # Blobs are compared by name first, so that no seen text travels.
            seen = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
            left = texts.select("blob").distinct().join(seen, "blob", "left")
            left = left.select("blob", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
            texts = texts.join(left.where(F.size("rules") > 0), "blob").distinct()
        for i, rule in enumerate(self.rules):
            matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
            texts = texts.withColumn(f"matches{i}", F.when(F.array_contains("rules", rule.name), matches))
        spans = F.concat(*[
            _spans(rule, F.col("text"), F.coalesce(f"matches{i}", F.array().cast("array<string>")))
            for i, rule in enumerate(self.rules)
        ])
        texts.select("blob", "rules", spans.alias("spans")).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def findings(self) -> DataFrame:
        """blob, findings: a list of (start, kind, end) by start, then in the
        order of the rules.  Blobs without findings are left out, and so is what
        other versions of the rules found."""
        order = F.create_map(*[F.lit(x) for i, r in enumerate(self.rules) for x in (r.name, i)])
        kinds = F.array(*[F.lit(r.kind) for r in self.rules])
        current = F.filter("spans", lambda s: s["rule"].isin(*[r.name for r in self.rules]))
        sortable = F.transform(current, lambda s: F.struct(s["start"].alias("start"), order[s["rule"]].alias("order"), s["end"].alias("end")))
        found = self.scans().select("blob", sortable.alias("spans")).where(F.size("spans") > 0)
        found = found.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
        named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), kinds[s["order"]].alias("kind"), s["end"].alias("end")))
        return found.select("blob", named.alias("findings"))

    def join_findings(self, versions: DataFrame, text: str = "text") -> DataFrame:
        """``versions`` with a column ``findings`` (or ``findings_`` if that name
        is taken); rows without a text or without secrets have an empty list.
        Repeated rows and copies each get all findings of their text."""
        found = self.findings().select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))
        if (found.agg(F.sum(F.size("_findings"))).first()[0] or 0) <= MOST_SENT:
            found = F.broadcast(found)
        none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
        joined = versions.join(found, blob_id(versions[text]) == found["_blob"], "left")
        return joined.select(*[versions[c] for c in versions.columns], F.coalesce(found["_findings"], none).alias(free_name(versions, "findings")))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts and a checksum of the base rules'
    findings, and the places of all findings."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = SecretLedger(spark, work_area(spark, "secret-ledger"))
    ledger.scan(docs)
    found = ledger.join_findings(docs).drop("text")
    base = F.filter("findings", lambda f: f["kind"].isin(*[r.kind for r in BASE_RULES]))
    return found.select("doc_id", *[_count(r.kind) for r in BASE_RULES], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
