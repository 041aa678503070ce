"""Incremental line deduplication across documents, with support for inserts and deletes.

A line's key is the 128-bit hash (`high`, `low`) of the line after trimming ASCII whitespace and
lowercasing A-Z. A key is shared if it occurs in at least two documents, in which case only its
owner, the smallest `doc_id`, keeps those lines. The index has three tables:

- `references` records exactly which documents contain each key, so ownership can be reassigned;
- `counts` stores each key's document count and owner;
- `filters` stores one cuckoo filter of shared keys per shard, at two or three bytes per key. Most
  lines are unique, so the filter rules them out without a lookup in the exact tables. The counts
  determine when a key is added to or removed from a filter, which makes removal safe.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from daytally.functions.columns import ASCII_WHITESPACE, explode_range
from daytally.llm.cuckoo import CuckooFilter
from daytally.llm.frames import join_results, evaluate_once, row_key, stored
from daytally.llm.lines import array_size_or_zero, split_lines, remove_lines
from daytally.llm.workers import prepare_workers, iter_slices
from daytally.operators.keyed import lookup_join
from daytally.session import scratch_folder
from daytally.sources import folders

MIN_LINE_CHARS = 10
LINES_PER_TASK = 250_000
MAX_SHARDS = 1 << 20
_LINE_HASH_COLUMNS = ["high", "low"]
_WHOLE = "whole"
_TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long, held boolean, version long",
    "counts": "high long, low long, n_docs long, owner long, was_shared boolean, version long",
    "filters": "shard long, tables array<binary>, version long",
}


def dedup_lines(docs: DataFrame, least_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Index `docs` in the shared scratch folder and deduplicate their lines; see `LineIndex.clean`."""
    spark = docs.sparkSession
    lines = _explode_and_hash_lines(docs, least_chars)
    shards = max(lines.count() // LINES_PER_TASK, spark.sparkContext.defaultParallelism)
    folder = scratch_folder(spark, "line-index")
    index = LineIndex.create(spark, folder, min(shards, MAX_SHARDS), least_chars)
    index._record(lines, held=True)
    return index._clean(docs, lines)


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Restore `dropped_lines` into `text`, so the document can be cleaned again or deleted."""
    dropped_lines = col("dropped_lines")
    line_numbers = array_except(
        sequence(lit(0), col("n_lines").cast("int") - 1), dropped_lines.number
    )
    retained_lines = F.slice(
        zip_with(line_numbers, split_lines(col("text")), _numbered_line_struct),
        1,
        size(line_numbers),
    )
    restored_text = array_join(
        sort_array(concat(retained_lines, dropped_lines))["line"], "\n"
    )
    text = when(size(dropped_lines) > 0, restored_text).otherwise(col("text"))
    return cleaned.withColumn("text", text).drop(
        "n_lines", "n_dropped", "dropped_lines"
    )


@dataclass(frozen=True)
class LineIndex:
    """A versioned, single-writer index of the lines in a corpus, stored in a folder.

    Each update writes a version folder with only the affected keys and shards. A version becomes
    visible once it is marked complete, so updates are atomic. They are also idempotent.
    """

    spark: SparkSession
    folder: str
    shards: int
    least_chars: int

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        shards: int,
        least_chars: int = MIN_LINE_CHARS,
    ) -> "LineIndex":
        """Create an empty index. Use one shard for every few million expected shared keys."""
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
        settings = {"shards": lit(shards), "least_chars": lit(least_chars)}
        spark.range(0, 1, 1, 1).withColumns(settings).drop("id").write.parquet(
            f"{folder}/settings"
        )
        return cls(spark, folder, shards, least_chars)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LineIndex":
        return cls(spark, folder, *spark.read.parquet(f"{folder}/settings").first())

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of `docs` (`doc_id`, `text`) to the index."""
        self._record(_explode_and_hash_lines(docs, self.least_chars), held=True)

    def delete(self, docs: DataFrame) -> None:
        """Remove `docs`, which must have their original texts. Unknown documents are ignored."""
        self._record(_explode_and_hash_lines(docs, self.least_chars), held=False)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove shared lines owned by other documents from the `text` of indexed documents.

        Adds `n_lines` (the original count), `n_dropped` and `dropped_lines` (`number`, `line`).
        Lines with fewer than `least_chars` code points after trimming are always kept, as are
        duplicates within the owner. A null or empty text counts as one empty line and is unchanged.
        Rows with the same `doc_id` are one document. Rows with a null id are not indexed, so they
        are unchanged and do not affect other documents. Empty input returns an empty result.
        """
        return self._clean(docs, _explode_and_hash_lines(docs, self.least_chars))

    def compact(self) -> None:
        """Merge all versions into one snapshot, dropping deleted references and rebuilding filters.

        Results are unaffected. Earlier version folders are never read again and can be deleted.
        """
        latest = (
            self._read("references")
            .groupBy(*_LINE_HASH_COLUMNS, "doc_id")
            .agg(_latest_value("held"))
        )
        self._add_version(latest.filter("held"), is_whole=True)

    def _record(self, lines: DataFrame, held: bool) -> None:
        references = lines.select(
            *_LINE_HASH_COLUMNS, col("key.id").cast("long").alias("doc_id")
        ).distinct()
        self._add_version(
            references.withColumn("held", lit(held)), is_whole=not self._versions()
        )

    def _add_version(self, changes: DataFrame, is_whole: bool) -> None:
        """Commit references with their derived counts and filters, as a full snapshot if `is_whole`."""
        version = max(
            (int(name.split("-")[0]) + 1 for name in self._versions()), default=0
        )
        version_type = _WHOLE if is_whole else "change"
        version_path = (
            f"{self.folder}/versions/{version:08}-{uuid.uuid4().hex}-{version_type}"
        )

        def write_table(name: str, df: DataFrame) -> DataFrame:
            path = f"{version_path}/{name}"
            df.withColumn("version", lit(version).cast("long")).write.parquet(path)
            return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(path)

        references = write_table("references", changes)
        counts = write_table(
            "counts", self._counts_after(references, version, is_whole)
        )
        write_table("filters", self._filters_after(counts, is_whole))
        folders.write_new_file(self.spark, f"{version_path}/complete", b"")

    def _counts_after(
        self, changes: DataFrame, version: int, is_whole: bool
    ) -> DataFrame:
        """Recompute the counts of the keys affected by the changed references."""
        states = changes.withColumn("was_held", lit(False))
        if not is_whole:
            affected_keys = changes.select(*_LINE_HASH_COLUMNS).distinct()
            history = lookup_join(
                self._read("references"), affected_keys, _LINE_HASH_COLUMNS, ["doc_id"]
            )
            prior_version = when(col("version") < version, col("version"))
            states = (
                history.unionByName(changes)
                .groupBy(*_LINE_HASH_COLUMNS, "doc_id")
                .agg(
                    _latest_value("held"),
                    max_by("held", prior_version).alias("was_held"),
                )
            )
        return states.groupBy(*_LINE_HASH_COLUMNS).agg(
            count_if("held").alias("n_docs"),
            F.min(when(col("held"), col("doc_id"))).alias("owner"),
            (count_if("was_held") > 1).alias("was_shared"),
        )

    def _filters_after(self, counts: DataFrame, is_whole: bool) -> DataFrame:
        """Return updated filters for the shards in which a key's shared status changed."""
        flips = counts.filter(col("was_shared") != (col("n_docs") > 1))
        by_shard = flips.select(self._shard(), "low", "was_shared").groupBy("shard")
        current = self._filters().filter(lit(not is_whole))
        return by_shard.cogroup(current.groupBy("shard")).applyInArrow(
            _update_filter, "shard long, tables array<binary>"
        )

    def _clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        shared_history = self._read("counts").filter(
            col("was_shared") | (col("n_docs") > 1)
        )
        owners = (
            shared_history.groupBy(*_LINE_HASH_COLUMNS)
            .agg(_latest_value("n_docs"), _latest_value("owner"))
            .filter(col("n_docs") > 1)
        )
        duplicate_lines = (
            lookup_join(
                self._suspects(lines), owners, _LINE_HASH_COLUMNS, ["key", "number"]
            )
            .filter(col("key.id") > col("owner"))
            .groupBy("key")
            .agg(sort_array(collect_set("number")).alias("numbers"))
        )
        return join_results(
            docs,
            row_key(),
            duplicate_lines,
            lambda result: _build_cleaned_columns(result["numbers"]),
        )

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return candidate duplicates that match their shard's filter. Skewed shards are salted."""
        sharded = lines.select("*", self._shard())
        n_salts = ceil(count("*") / LINES_PER_TASK).alias("parts")
        salt_counts = broadcast(sharded.groupBy("shard").agg(n_salts))
        salt = pmod(xxhash64("key", "number"), "parts").alias("part")
        probes = sharded.join(salt_counts, "shard").select(
            "shard", salt, *lines.columns
        )
        all_salts = explode_range(col("parts"))
        filters = (
            self._filters().join(salt_counts, "shard").withColumn("part", all_salts)
        )
        cogrouped = probes.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return stored(
            cogrouped.applyInArrow(_probe_filter, lines.schema), "suspect-lines"
        )

    def _filters(self) -> DataFrame:
        return self._read("filters").groupBy("shard").agg(_latest_value("tables"))

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards)).alias("shard")

    def _read(self, name: str) -> DataFrame:
        paths = [
            f"{self.folder}/versions/{version}/{name}" for version in self._versions()
        ]
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(*paths)

    def _versions(self) -> list[str]:
        """List committed version names, from the newest back to the latest full snapshot."""
        versions_path = f"{self.folder}/versions"
        committed = []
        for name in sorted(folders.list_names(self.spark, versions_path), reverse=True):
            if folders.exists(self.spark, f"{versions_path}/{name}/complete"):
                committed.append(name)
                if name.endswith(_WHOLE):
                    break
        return committed


def _explode_and_hash_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """Return the row `key`, line `number` and hash of each line that meets the minimum length."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            trimmed = pc.ascii_trim(lines.flatten(), ASCII_WHITESPACE)
            line_indices = np.flatnonzero(
                pc.utf8_length(trimmed).to_numpy() >= least_chars
            )
            row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
            line_numbers = (
                line_indices - lines.offsets.to_numpy()[row_indices]
            ).astype(np.int32)
            digests = map(
                xxh3_128_digest,
                trimmed.take(line_indices).cast(pa.large_binary()).to_pylist(),
            )
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            columns = {
                "key": chunk["key"].take(row_indices),
                "number": line_numbers,
                "high": high,
                "low": low,
            }
            yield pa.record_batch(columns)

    prepare_workers(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        row_key().alias("key"), "text"
    )
    key_type = texts.schema["key"].dataType.simpleString()
    return stored(
        texts.mapInArrow(
            hash_lines, f"key {key_type}, number int, high long, low long"
        ),
        "lines",
    )


def _update_filter(flips: pa.Table, current: pa.Table) -> pa.Table:
    cuckoo_filter = _deserialize_filter(current)
    keys = flips["low"].to_numpy()
    remove_mask = flips["was_shared"].to_numpy().astype(bool)
    cuckoo_filter.remove(keys[remove_mask])
    cuckoo_filter.add(keys[~remove_mask])
    changed_shard = flips.select(["shard"]).slice(0, 1)
    tables = pa.array(
        [cuckoo_filter.to_bytes()] * len(changed_shard), pa.list_(pa.binary())
    )
    return changed_shard.append_column("tables", tables)


def _probe_filter(probes: pa.Table, current: pa.Table) -> pa.Table:
    match_mask = _deserialize_filter(current).contains(probes["low"].to_numpy())
    return probes.drop_columns(["shard", "part"]).filter(match_mask)


def _deserialize_filter(filter_rows: pa.Table) -> CuckooFilter:
    return CuckooFilter(filter_rows["tables"][0].as_py() if len(filter_rows) else ())


def _build_cleaned_columns(line_numbers: Column) -> dict[str, Column]:
    def select_dropped_lines(lines: Column) -> Column:
        return transform(
            line_numbers, lambda number: _numbered_line_struct(number, lines[number])
        )

    text = col("text")
    return {
        "text": remove_lines(text, line_numbers),
        "n_lines": array_size_or_zero(split_lines(text)),
        "n_dropped": array_size_or_zero(line_numbers),
        "dropped_lines": when(line_numbers.isNull(), array()).otherwise(
            evaluate_once(split_lines(text), select_dropped_lines)
        ),
    }


def _numbered_line_struct(number: Column, line: Column) -> Column:
    return struct(number.alias("number"), line.alias("line"))


def _latest_value(column: str) -> Column:
    return max_by(column, "version").alias(column)
