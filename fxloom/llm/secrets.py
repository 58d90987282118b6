"""Secrets in every version of a text, scanned once per distinct text and rule version."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.tables import read_documents
from fxloom.session import checkpoint_dir, ship_package


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost non-overlapping matches count when one group is long enough."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A key runs to its END line. If that is missing, header fields and base64 lines after
# the BEGIN line belong to it, and one short line after long ones or at the text's end.
# Line breaks may be written as \n, as in JSON.
_BREAK = r"(?:\s|\\[nr])+"
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info): [^\s\\]+)*(?:{_BREAK}[A-Za-z0-9+/]{{32,}}={{0,2}})+(?:{_BREAK}[A-Za-z0-9+/]+={{0,2}}(?=[ \t]*(?:[\r\n]|\\[nr]|\Z)))?"
    rf"|{_BREAK}[A-Za-z0-9+/]+={{0,2}}\s*\Z|)")
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2, flags=re.ASCII | re.IGNORECASE),
    # A run that is too short fails as a whole, so its least length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
)
LEDGER = "blob string, rules array<string>, spans array<struct<kind: string, start: int, end: int>>"


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans in code points, ordered by start and then as the rules are listed."""
    found = []
    for place, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, rule.flags):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), place, {"kind": rule.kind, "start": m.start(), "end": m.end()}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def _scan(rules: tuple[Rule, ...]):
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            due = [set(x) for x in batch.column(2).to_pylist()]
            found = [find_secrets(text.as_py(), tuple(r for r in rules if r.key in keys))
                     for text, keys in zip(batch.column(1), due)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, spans)], ["blob", "rules", "spans"])
    return run


def scan_versions(versions: DataFrame, ledger: str, id_col: str, text_col: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings per row of ``versions``: (id, blob, spans), spans ordered by start, then as the rules are listed.

    ``versions`` holds every version of every file; ``ledger`` is a Parquet folder
    that remembers which text (by SHA-256) was scanned under which rule version.
    Only pairs it lacks are scanned, each text once however many rows have it;
    then the findings are joined back to all rows. Null texts are empty. Null and
    repeated ids are allowed: every row gets the findings of its own text; a row
    repeated as a whole, id and text, is scanned as often as it stands there. Other
    columns play no part. A scan that dies leaves the ledger as it was.
    """
    spark = versions.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = versions.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    wanted = F.array(*[F.lit(r.key) for r in rules])
    seen = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    holders = rows.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left")
    lacking = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    due = holders.select(F.col("blob").alias("due_blob"), F.col("id").alias("due_id"), lacking.alias("rules")).where(F.size("rules") > 0)
    same = (F.col("blob") == F.col("due_blob")) & F.col("id").eqNullSafe(F.col("due_id"))
    fresh = rows.join(due, same).select("blob", "text", "rules")
    fresh.mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)

    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("span.kind"))
    current = F.array_contains(F.col("rules"), F.element_at(F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.key)]), F.col("span.kind")))
    found = (spark.read.schema(LEDGER).parquet(ledger).select("blob", "rules", F.explode("spans").alias("span"))
             .where(current).groupBy("blob")
             .agg(F.array_sort(F.collect_set(F.struct(F.col("span.start").alias("start"), order.alias("place"), "span"))).alias("found")))
    return rows.select("id", "blob").join(found, "blob", "left").select(
        F.col("id").alias(id_col), "blob", F.coalesce(F.col("found.span"), F.array().cast(
            "array<struct<kind: string, start: int, end: int>>")).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def fresh_ledger(spark: SparkSession) -> str:
    """A new ledger folder in the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"


def secrets_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Secrets in every document of the corpus, from a ledger started by this run."""
    found = scan_versions(read_documents(spark, tables_root), fresh_ledger(spark), "doc_id", "text")
    kinds = ("assign", "access", "hex")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[kind]``; other columns stay, a length ``n_chars`` is renewed.

    Scans go through a new ledger. Overlapping findings are replaced as one, under
    the first one's kind. Texts without secrets, null texts among them, stay as
    they are.
    """
    found = (scan_versions(docs, fresh_ledger(docs.sparkSession), id_col, text_col, rules)
             .where(F.size("spans") > 0).select(F.col("blob").alias("found_blob"), F.col("spans").alias("found_spans")).dropDuplicates(["found_blob"]))
    done = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    text = F.col(text_col)

    def replaced(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["end"] + 1, span["start"] - so_far["end"])
        new = F.concat(so_far["text"], before, F.lit("["), span["kind"], F.lit("]"))
        return (F.when(span["start"] >= so_far["end"], F.struct(new.alias("text"), span["end"].alias("end")))
                .otherwise(F.struct(so_far["text"].alias("text"), F.greatest(so_far["end"], span["end"]).alias("end"))))

    clean = F.aggregate("found_spans", done, replaced, lambda r: F.concat(r["text"], F.substring(text, r["end"] + 1, 2 ** 31 - 1)))
    joined_docs = docs.join(found, F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256) == F.col("found_blob"), "left")
    result = joined_docs.withColumn(text_col, F.when(F.col("found_blob").isNotNull(), clean).otherwise(text))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(F.col("found_blob").isNotNull(), F.char_length(text_col).cast(kind)).otherwise(F.col("n_chars")))
    return result.select(*docs.columns)
