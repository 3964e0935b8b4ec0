"""Secret scans with a ledger of contents already scanned.

Every text is addressed by the SHA-256 of its UTF-8 bytes.  The ledger holds, for each
content and rule version, the spans found; a scan reads only the contents that the
ledger lacks for that version, once each, and joins the findings back to every row
that has the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.stored import written


class Rule(NamedTuple):
    """Leftmost non-overlapping matches whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"""([A-Za-z0-9+/_.=-]+)""", 2, 12, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("bearer", r"[Bb]earer [A-Za-z0-9_.~+/-]{20,}=*"),
    Rule("prefixed", r"\b(?:ghp|gho|ghs|glpat|xoxb|xoxp|sk_live|rk_live)[_-][A-Za-z0-9_-]{16,}"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{4,128}@"),
]
RULE_VERSION = "1"
LEDGER_SCHEMA = ("content string, rule_version string, "
                 "spans array<struct<kind:string,start:int,end:int>>")


def find_secrets(text: str, rules: list[Rule] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the order of the rules."""
    found = [(m.start(), order, m.end()) for order, rule in enumerate(rules)
             for m in re.finditer(rule.pattern, text, rule.flags)
             if len(m[rule.group]) >= rule.least]
    return [(rules[order].kind, start, end) for start, order, end in sorted(found)]


def scan_texts(docs: DataFrame, ledger: str, text_col: str = "text", rules: list[Rule] = RULES,
               rule_version: str = RULE_VERSION, out: str = "secrets") -> DataFrame:
    """``docs`` with the column ``out``: the spans of secrets in the row's text.

    ``ledger`` is the folder of the ledger table; it need not exist.  Contents new to it
    are scanned and appended, so change ``rule_version`` whenever the rules change.  A
    null text counts as empty.  A scan that fails appends nothing and can be repeated.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    address = F.sha2(text, 256)
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    known = lambda: (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                     .where(F.col("rule_version") == rule_version))
    fresh = (docs.select(address.alias("content"), text.alias("text"))
             .join(known().select("content"), "content", "left_anti")
             .dropDuplicates(["content"]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e}
                      for k, s, e in find_secrets(value.as_py(), rules)] for value in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array([rule_version] * len(spans), pa.string()),
                 pa.array(spans, kind)], ["content", "rule_version", "spans"])

    fresh.mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    # Two scans at the same time may both append a content; one entry of it is enough.
    # As a table of its own, so that the join can split a content that fills many rows.
    findings = written(known().where(F.size("spans") > 0).groupBy("content")
                       .agg(F.first("spans").alias("found")), "findings")
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    key = "content of " + " ".join(docs.columns)
    return (docs.withColumn(key, address)
            .join(findings, F.col(f"`{key}`") == findings["content"], "left")
            .withColumn(key, F.coalesce(findings["found"], empty))
            .select(*[docs[c] for c in docs.columns if c != out], F.col(f"`{key}`").alias(out)))
