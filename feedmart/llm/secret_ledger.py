"""Incremental secret scanning that skips content already scanned with the same rule.

Each version of each path is content-addressed by the SHA-256 of its text, its *blob*. The ledger is an
append-only Parquet table recording which rule versions have scanned a blob and the spans they matched. It never
stores the secrets themselves. Rows are self-contained, so interrupted or repeated scans leave it consistent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.frames import (
    MAX_FILTER_KEYS,
    join_lookup,
    prefilter_by_keys,
    stored,
    text_or_empty,
)
from feedmart.llm.secret_rules import DEFAULT_RULES, Rule
from feedmart.operators.sizing import build_lookup_table
from feedmart.sources import folders

PLACEHOLDER = "<secret>"

_FINDINGS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, rule: string>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "kind": pa.utf8(), "rule": pa.utf8()}
    )
)
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


class SecretLedger:
    """A scan ledger stored in a folder, with findings filtered to the active rules.

    Input rows need a `text` column and may have any others, such as a path and a revision, which can be null or
    duplicated. Null or empty text has no findings. Texts are scanned in full regardless of length.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self._spark, self._folder = spark, folder
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the `rules` that ran and their `findings`."""
        if not folders.exists(self._spark, self._folder):
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and return each row with `text` replaced by `findings`, sorted by start offset."""
        metadata = stored(
            docs.select(
                _content_hash().alias("blob"),
                F.struct("*").withField("text", F.lit("")).alias("path"),
            )
        )
        self._record(docs, metadata.select("blob"))
        joined = metadata.join(self._findings(), "blob", "left")
        passthrough_cols = [
            F.col("path")[name].alias(name)
            for name in docs.drop("text", "findings").columns
        ]
        return joined.select(
            *passthrough_cols,
            F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and replace each secret with PLACEHOLDER, merging overlapping secrets.

        All rows and columns are preserved. Text without secrets, including null, is returned unchanged.
        """
        self._record(docs, docs.select(_content_hash().alias("blob")))
        findings = stored(self._findings())
        if (findings.agg(F.sum(F.size("findings"))).first()[0] or 0) <= MAX_FILTER_KEYS:
            findings = F.broadcast(findings)
        joined = join_lookup(
            docs.select(F.struct("*").alias("version")),
            _content_hash("version.text"),
            findings,
        )
        # Only send texts with findings to the Python UDF.
        text_to_redact = F.when(F.col("findings").isNotNull(), F.col("version.text"))
        redacted_text = F.coalesce(
            _redact_column(self._rules, text_to_redact), "version.text"
        )
        return joined.select(
            F.col("version").withField("text", redacted_text).alias("version")
        ).select("version.*")

    def _record(self, docs: DataFrame, blobs: DataFrame) -> None:
        """Scan and append (blob, rule version) pairs missing from the ledger, deduplicating before the shuffle."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        missing_rules = F.array_except(self._in_force(), F.coalesce("seen", F.array()))
        pending = (
            blobs.distinct()
            .join(scanned, "blob", "left")
            .select("blob", missing_rules.alias("rules"))
        )
        pending = stored(pending.filter(F.size("rules") > 0))
        if pending.isEmpty():
            return
        texts = prefilter_by_keys(
            docs.select(_content_hash().alias("blob"), text_or_empty().alias("text")),
            pending.select("blob"),
        )
        to_scan = texts.dropDuplicates(["blob"]).join(pending, "blob")
        to_scan.mapInArrow(
            partial(_scan_blobs, self._rules), _LEDGER_SCHEMA
        ).write.mode("append").parquet(self._folder)

    def _findings(self) -> DataFrame:
        """Return the findings of the active rules, grouped by blob. Blobs without findings are omitted."""
        exploded = self.entries().select("blob", F.explode("findings").alias("finding"))
        active_findings = exploded.filter(
            F.array_contains(self._in_force(), F.col("finding.rule"))
        )
        return build_lookup_table(
            active_findings,
            ["blob"],
            F.sort_array(F.collect_set("finding")).alias("findings"),
        )

    def _in_force(self) -> Column:
        return F.lit(list(self._rules)).cast("array<string>")


def _content_hash(col_name: str = "text") -> Column:
    return F.unhex(F.sha2(text_or_empty(col_name), 256))


def _scan_blobs(
    rules: dict[str, Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = [
            [
                (*span, rules[version].kind, version)
                for version in rule_versions
                for span in rules[version].spans(text)
            ]
            for text, rule_versions in zip(
                batch["text"].to_pylist(), batch["rules"].to_pylist()
            )
        ]
        yield batch.select(["blob", "rules"]).append_column(
            "findings", pa.array(findings, _FINDINGS_ARROW_TYPE)
        )


def _redact_column(rules: dict[str, Rule], text_col: Column) -> Column:
    def redact_batch(texts: pa.Array, batch_findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), batch_findings.to_pylist())
        return pa.array(
            [
                _redact_text(rules, text, findings) if findings else None
                for text, findings in pairs
            ],
            pa.string(),
        )

    return F.arrow_udf(redact_batch, "string")(text_col, "findings")


def _redact_text(rules: dict[str, Rule], text: str, findings: list[dict]) -> str:
    secret_spans = (
        rules[finding["rule"]].secret_span(text, finding["start"], finding["end"])
        for finding in findings
    )
    parts, cursor = [], 0
    for start, end in sorted(secret_spans):
        if start >= cursor:
            parts += text[cursor:start], PLACEHOLDER
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
