"""Secrets in every version of every document, scanned once per distinct content.

A text is addressed by its SHA-256.  The ledger records which rules have been run
over which content, so a later run scans only new contents and new or changed
rules, and findings are joined back to all documents that hold the content.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cepage.llm.blocks import free_name
from cepage.session import broadcast_if_small, discard, path_exists, store


class Rule(NamedTuple):
    """A kind of secret; change ``version`` with the pattern.

    ``value``, if any, is the group that must have ``least`` characters; shorter
    matches are dropped after matching, so they still use up their text.
    """

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1


# In the order in which findings at one place are listed.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("service_token", 1, r"(gh[opsru]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"),
)
FINDINGS = "array<struct<start:int,end:int,kind:string,version:int>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"
MASK = "[SECRET]"


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def pending_blobs(docs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...],
                  text: str, key: str) -> DataFrame:
    """Return the contents that some rule has not seen yet.

    Each has ``blob``, ``pending`` (those rules) and ``owner``, the document that
    stands for all with this content.
    """
    wanted = F.array(*[F.lit(f"{rule.kind}@{rule.version}") for rule in rules])
    owners = (docs.select(F.col(key).alias("owner"), blob_id(F.col(text)).alias("blob"))
              .groupBy("blob").agg(F.min("owner").alias("owner")))
    if ledger is None:
        return owners.withColumn("pending", wanted)
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    return (owners.join(seen, "blob", "left")
            .withColumn("pending", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("pending") > 0).drop("seen"))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Run the ``pending`` rules over each ``text``; return the findings of each ``blob`` that has any.

    Places come from the lengths of the matches and of the text between them.
    """
    def hit(rule: Rule) -> Column:
        text = F.col("text")
        matches, values = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)) for group in (0, rule.value))
        return F.when(F.array_contains("pending", f"{rule.kind}@{rule.version}") & text.rlike(rule.pattern), F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"),
            F.transform(F.split(text, rule.pattern, -1), F.length).alias("gaps"),
            F.transform(matches, F.length).alias("matches"), F.transform(values, F.length).alias("values")))

    hits = F.filter(F.array(*[hit(rule) for rule in rules]), lambda found: found.isNotNull())
    so_far = Window.partitionBy("blob", "kind").orderBy("place")
    return (blobs.select("blob", F.explode(hits).alias("hit"))
            .select("blob", "hit.kind", "hit.version", "hit.least",
                    F.posexplode(F.arrays_zip("hit.gaps", "hit.matches", "hit.values")).alias("place", "part"))
            .select("*", "part.*").drop("part")
            # Documents may share key and content; their findings are the same.
            .dropDuplicates(["blob", "kind", "place"])
            .withColumn("end", F.sum(F.col("gaps") + F.coalesce("matches", F.lit(0))).over(so_far).cast("int"))
            .where(F.col("values") >= F.col("least"))
            .groupBy("blob").agg(F.collect_list(F.struct(
                (F.col("end") - F.col("matches")).alias("start"), "end", "kind", "version")).alias("findings")))


def scan_history(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date with ``docs`` and return it.

    The new rows are added in one step, so a run that fails leaves the ledger as
    it was.  A null text counts as empty; several rows may share a key.
    """
    spark = docs.sparkSession
    ledger = spark.read.schema(LEDGER).parquet(ledger_path) if path_exists(spark, ledger_path) else None
    pending = store(pending_blobs(docs, ledger, rules, text, key))
    unseen = (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
              .withColumn("address", blob_id(F.col("text")))
              .join(broadcast_if_small(pending),
                    F.col("key").eqNullSafe(F.col("owner")) & (F.col("address") == F.col("blob")))
              .select("blob", "text", "pending"))
    (pending.join(scan_blobs(unseen, rules), "blob", "left")
     .select("blob", F.col("pending").alias("rules"), F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
     .write.mode("append").parquet(ledger_path))
    discard(pending)
    return spark.read.schema(LEDGER).parquet(ledger_path)


def current_findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return ``blob`` and ``spans`` of the contents in which the given rule versions found something.

    ``spans`` is sorted by start, then by the order of the rules.
    """
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    versions = F.array(*[F.lit(f"{rule.kind}@{rule.version}") for rule in rules])
    return (ledger.where(F.size("findings") > 0)
            .groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("findings"))
            .select("blob", F.array_sort(F.transform(
                F.filter("findings", lambda f: F.array_contains(versions, F.concat_ws("@", f["kind"], f["version"]))),
                lambda f: F.struct(f["start"].alias("start"), F.array_position(kinds, f["kind"]).alias("rule"),
                                   f["end"].alias("end"), f["kind"].alias("kind")))).alias("spans"))
            .where(F.size("spans") > 0))


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Scan what is new and return ``key`` and ``spans`` of every document; without secrets an empty array.

    Places are in characters, the end is exclusive.
    """
    found = current_findings(scan_history(docs, ledger_path, rules, text, key), rules)
    return (docs.select(key, blob_id(F.col(text)).alias("_blob"))
            .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left")
            .select(key, F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))


def mask_secrets(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """Replace every secret by ``MASK``, joining those that overlap; all rows and columns stay."""
    blob, spans = free_name(docs, "blob"), free_name(docs, "spans")
    found = store(current_findings(scan_history(docs, ledger_path, rules, text, key), rules)
                  .select(F.col("blob").alias(blob), F.col("spans").alias(spans)))
    original = F.col(text)

    def cut(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        between = F.substring(original, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                         lambda done: F.concat(done["text"], F.substring(original, done["at"] + 1, F.length(original))))
    return (docs.withColumn(blob, blob_id(original)).join(broadcast_if_small(found), blob, "left")
            .withColumn(text, F.when(F.col(spans).isNull(), original).otherwise(masked))
            .select(*docs.columns))
