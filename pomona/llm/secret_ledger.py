"""Secret scanning with a ledger of content-addressed blobs.

Every version of every file is named by the SHA-256 of its content. The
ledger, a Parquet folder, remembers which rule versions have seen which blob
and what they found. A run scans only pairs of blob and rule version that the
ledger lacks, and joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.frames import free_name, path_exists, read_table
from pomona.session import new_work_folder


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    ``pattern`` is matched leftmost and without overlap; a match counts when
    ``group`` holds ``min_length`` characters or more. A text without any of
    the lower-case ``anchors`` (in any ASCII case) cannot match and is not
    searched. Change ``version`` with the pattern, so that blobs are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int
    min_length: int
    anchors: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        ("passw", "secret", "token", "api"),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

_LEDGER = "blob string, rule string, spans array<struct<start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_spans(rule: Rule, text: str, lowered: str) -> list[tuple[int, int]]:
    """The code-point spans in ``text`` that ``rule`` reports."""
    if rule.anchors and not any(a in lowered for a in rule.anchors):
        return []
    found = re.compile(rule.pattern, re.ASCII).finditer(text)
    return [m.span() for m in found if len(m[rule.group]) >= rule.min_length]


def _scanner(rules: tuple[Rule, ...]):
    by_name = {r.name: r for r in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs, names, spans = [], [], []
            for blob, due, text in zip(*(batch.column(c) for c in ("blob", "due", "text")), strict=True):
                text = text.as_py()
                lowered = text.lower()
                for name in due.as_py():
                    blobs.append(blob.as_py())
                    names.append(name)
                    spans.append([{"start": a, "end": b} for a, b in find_spans(by_name[name], text, lowered)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(blobs, pa.string()), pa.array(names, pa.string()), pa.array(spans, _SPANS)],
                names=["blob", "rule", "spans"],
            )

    return scan


def address(versions: DataFrame, path: str, text: str) -> DataFrame:
    """``(path, blob, text)`` of each version; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), F.sha2(content, 256).alias("blob"), content.alias("text"))


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` has not seen of ``(path, blob, text)`` versions; return the ledger's rows.

    Copies are reduced to one per task before the shuffle, so a blob with
    very many paths costs one text per task. Rows of one run are appended in
    one commit: a failed run leaves the ledger as it was.
    """
    spark = versions.sparkSession
    names = F.array(*(F.lit(r.name) for r in rules))
    due = versions.select("blob", "text").withColumn("due", names)
    if path_exists(spark, ledger):
        seen = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        due = (
            due.join(seen, "blob", "left")
            .withColumn("due", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("due") > 0)
        )
    unseen = due.select("blob", "due", "text").dropDuplicates(["blob"])
    unseen.mapInArrow(_scanner(rules), _LEDGER).write.mode("append").parquet(ledger)
    return spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rule").isin([r.name for r in rules]))


def blob_findings(ledger_rows: DataFrame) -> DataFrame:
    """``(blob, findings)``: each blob's spans with their kind, by start and then rule order; blobs without any are left out.

    A pair recorded twice, by two runs at once, counts once.
    """
    order = F.array(*(F.lit(r.kind) for r in RULES))
    kind = F.substring_index("rule", "@", 1)
    spans = F.explode("spans").alias("span")
    return (
        ledger_rows.select("blob", kind.alias("kind"), spans)
        .groupBy("blob")
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct(
                        F.col("span.start").alias("start"),
                        F.array_position(order, F.col("kind")).alias("rank"),
                        F.col("kind").alias("kind"),
                        F.col("span.end").alias("end"),
                    )
                )
            ).alias("findings")
        )
    )


def scan_versions(
    versions: DataFrame, ledger: str, path: str = "path", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``(path, blob, findings)`` for every version, scanning only what ``ledger`` lacks.

    ``findings`` is an array of (start, rank, kind, end) in code points, empty
    if nothing was found. Repeated rows and null paths are kept as they come;
    other columns of ``versions`` are ignored.
    """
    named = address(versions, path, text)
    found = blob_findings(update_ledger(named, ledger, rules))
    nothing = F.array().cast(found.schema["findings"].dataType)
    return (
        named.select("path", "blob")
        .join(found, "blob", "left")
        .select("path", "blob", F.coalesce("findings", nothing).alias("findings"))
    )


def redact(documents: DataFrame, ledger: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mask``; rows and other columns stay.

    Overlapping findings are masked as one. Only texts that hold a rule's
    anchor or a long hexadecimal run are joined to the findings; no other text
    can have any. A column ``n_chars``, if there is one, follows the new text.
    """
    key, added = free_name(documents, "blob"), free_name(documents, "findings")
    found = blob_findings(update_ledger(address(documents, text, text), ledger)).toDF(key, added)
    anchors = "|".join(a for r in RULES for a in r.anchors)
    may_match = F.coalesce(F.col(text).rlike(f"(?i:{anchors})|[0-9a-f]{{24}}"), F.lit(False))

    @F.pandas_udf("string")
    def masked(texts, findings):
        def one(value, spans):
            if spans is None:
                return value
            out, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    out += [value[at : span["start"]], mask]
                at = max(at, span["end"])
            return "".join(out) + value[at:]

        return texts.combine(findings, one)

    hit = (
        documents.where(may_match)
        .withColumn(key, F.sha2(F.col(text), 256))
        .join(found, key, "left")
        .withColumn(text, masked(F.col(text), added))
    )
    if "n_chars" in documents.columns:
        hit = hit.withColumn("n_chars", F.length(text).cast(documents.schema["n_chars"].dataType))
    return documents.where(~may_match).unionByName(hit.select(documents.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans as text, and their SHA-256."""
    found = scan_versions(read_table(spark, tables_dir, "documents"), new_work_folder(spark, "ledger"), path="doc_id")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        F.col("path").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )
