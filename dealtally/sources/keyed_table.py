"""A merge-on-read Parquet table whose maintenance cost scales with the size of the changes."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, substring_index

from dealtally.operators.rows import null_safe_join, get_latest_rows
from dealtally.runtime import estimated_bytes
from dealtally.sources.filesystem import Folder, ManagedFolder
from dealtally.sources.stored_tables import create_empty_df

# File in a rewrite's directory that lists the base files retained from earlier commits.
_KEPT = "_kept"


class _Commit(NamedTuple):
    """A merge that wrote a delta (``changes``), compacted deltas (``folded``) or ``base`` files."""

    number: int
    kind: str
    attempt: str
    delivery: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.attempt}-{self.delivery}"


class _Manifest(NamedTuple):
    """Base files and pending delta directories, as paths relative to the table root."""

    base: list[str]
    waiting: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, updated by merging named batches.

    Each merge writes a delta to a new directory and then adds a commit marker, so a failure at any
    point leaves the previous version readable. While pending deltas fit ``max_broadcast_bytes``,
    reads apply them by broadcasting their keys, which avoids shuffling the base, and they are
    compacted into one directory every ``fold_every`` merges. Once they exceed that limit, only the
    base files containing a changed key are rewritten, sorted by key.

    A large batch tends to affect most files, so about ``fold_every`` batches share one rewrite;
    until then, reads shuffle them together with the base. For read-heavy tables, set
    ``max_waiting_bytes`` to force a rewrite as soon as pending deltas exceed that size.

    Rows are deduplicated by key, keeping the highest ``precedence`` values and breaking ties by
    latest commit. This includes tombstones, so a stale row cannot restore a deleted key. Key
    comparison is null-safe. Concurrent writers are not supported.

    Files written by this instance are kept for ``retention`` after it supersedes them, so active
    readers have time to finish. See :meth:`superseded_paths` for files from earlier runs.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    fold_every: int = 8
    max_waiting_bytes: int | None = None
    retention: timedelta = timedelta(hours=1)
    max_broadcast_bytes: int = 16 << 20
    _made: dict[str, ManagedFolder] = field(
        default_factory=dict, init=False, repr=False
    )
    _replaced_at: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def applied(self) -> list[str]:
        """Return the IDs of the batches merged so far, oldest first."""
        return [commit.delivery for commit in self._commits()]

    def read(self) -> DataFrame:
        manifest = self._layout(self._commits())
        base_df, changes_df = map(self._scan, manifest)
        if not manifest.waiting:
            merged_df = base_df
        elif not manifest.base:
            merged_df = self._newest(changes_df)
        elif estimated_bytes(changes_df) > self.max_broadcast_bytes:
            merged_df = self._newest(changes_df.union(base_df))
        else:
            keys_df = broadcast(changes_df.select(*self.key))
            if self.precedence:
                changes_df = changes_df.union(
                    null_safe_join(base_df, keys_df, self.key, "left_semi")
                )
            merged_df = null_safe_join(base_df, keys_df, self.key, "left_anti").union(
                self._newest(changes_df)
            )
        return merged_df.where(~col("_deleted")).drop("_commit", "_deleted")

    def merge(
        self,
        batch_id: str,
        changes_df: DataFrame,
        delete_if: Column | None = None,
        *,
        distinct_keys: bool = False,
    ) -> bool:
        """Upsert rows by key, and delete the keys of rows that match ``delete_if``.

        Set ``distinct_keys`` only if ``changes_df`` has no duplicate keys. The first batch is then
        written directly as the base, and is sorted by key only when it is later rewritten.

        Returns ``False`` without changing the table if ``batch_id`` has already been merged.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(f"{batch_id!r} is not a plain delivery name")
        commits = self._commits()
        if any(commit.delivery == batch_id for commit in commits):
            return False

        manifest, superseded = self._layout(commits), []
        commit = _Commit(len(commits), "changes", uuid.uuid4().hex[:8], batch_id)
        is_deleted = (
            lit(False) if delete_if is None else coalesce(delete_if, lit(False))
        )
        delta_df = changes_df.select(
            *(
                col(f.name).cast(f.dataType)
                for f in create_empty_df(self.spark, self.schema).schema
            ),
            lit(commit.number).alias("_commit"),
            is_deleted.alias("_deleted"),
        )
        if distinct_keys and not commits:
            commit = commit._replace(kind="base")
            self._write(delta_df, commit).write_text(_KEPT, "")
            self._markers().add_marker(commit.folder)
            return True
        if self._needs_fold(manifest.waiting):
            commit, superseded = commit._replace(kind="folded"), manifest.waiting
            delta_df = self._newest(delta_df.union(self._scan(manifest.waiting)))
        self._write(delta_df, commit)

        delta_dirs = [
            commit.folder,
            *(name for name in manifest.waiting if name not in superseded),
        ]
        manifest = manifest._replace(waiting=delta_dirs)
        if self._needs_rewrite(manifest, commit):
            commit = commit._replace(kind="base")
            superseded = [*superseded, *delta_dirs, *self._rewrite(manifest, commit)]
        self._markers().add_marker(commit.folder)

        owned_paths = (
            path for path in superseded if path.partition("/")[0] in self._made
        )
        self._replaced_at.update(dict.fromkeys(owned_paths, time.monotonic()))
        self.expire(self.retention)
        return True

    def expire(self, older_than: timedelta = timedelta(0)) -> None:
        """Delete paths that this instance wrote and then superseded at least ``older_than`` ago."""
        for path, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= older_than.total_seconds():
                folder, _, file = path.partition("/")
                (self._made[folder] if file else self._made.pop(folder)).remove(file)
                del self._replaced_at[path]

    def superseded_paths(self) -> list[str]:
        """List directories and files the table no longer reads, for a retention job to delete."""
        commits = self._commits()
        manifest = self._layout(commits)
        base_dirs = [commit.folder for commit in commits if commit.kind == "base"]
        active_dirs = {path.partition("/")[0] for path in manifest.base} | set(
            base_dirs[-1:]
        )
        entries = Folder(self.spark, self.path).names()
        candidates = {name for name in entries if "0" < name < f"{len(commits):010d}"}
        candidates |= {file for folder in active_dirs for file in self._files(folder)}
        unreferenced = candidates - active_dirs - {*manifest.base, *manifest.waiting}
        return [f"{self.path}/{path}" for path in sorted(unreferenced)]

    def _needs_fold(self, delta_dirs: Sequence[str]) -> bool:
        """Return whether to compact the pending deltas. Large deltas are left for a rewrite."""
        return (
            len(delta_dirs) >= self.fold_every
            and self._bytes(delta_dirs) <= self.max_broadcast_bytes
        )

    def _needs_rewrite(self, manifest: _Manifest, commit: _Commit) -> bool:
        """Return whether the pending deltas, including ``commit``, warrant a base rewrite."""
        delta_bytes = self._bytes(manifest.waiting)
        if self.max_waiting_bytes is not None and delta_bytes > self.max_waiting_bytes:
            return True
        if delta_bytes <= self.max_broadcast_bytes:
            return False
        if (
            not manifest.base
            or commit.kind == "folded"
            or len(manifest.waiting) > self.fold_every
        ):
            return True
        return delta_bytes > self.fold_every * self._bytes([commit.folder])

    def _rewrite(self, manifest: _Manifest, commit: _Commit) -> list[str]:
        """Merge pending deltas with the affected base files and return the replaced file paths."""
        base_df, changes_df = map(self._scan, manifest)
        touched_files = (
            self._touched_files(base_df, changes_df.select(*self.key))
            if manifest.base
            else []
        )
        merged_df = self._newest(changes_df.union(self._scan(touched_files)))
        if not self.precedence:
            merged_df = merged_df.where(~col("_deleted"))
        folder = self._write(merged_df.orderBy(*self.key), commit)
        folder.write_text(
            _KEPT, "\n".join(sorted(set(manifest.base) - set(touched_files)))
        )
        return touched_files

    def _touched_files(self, base_df: DataFrame, keys_df: DataFrame) -> list[str]:
        # Push the min/max bounds down to Parquet to skip files outside the key range.
        leading_key = col(self.key[0])
        min_key, max_key = keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        file_path = substring_index("_metadata.file_path", "/", -2).alias("_file")
        candidates_df = base_df.where(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        ).select(*self.key, file_path)
        files_df = (
            null_safe_join(candidates_df, keys_df, self.key, "left_semi")
            .select("_file")
            .distinct()
        )
        return [name for (name,) in files_df.collect()]

    def _write(self, df: DataFrame, commit: _Commit) -> ManagedFolder:
        folder = self._made[commit.folder] = ManagedFolder(
            self.spark, f"{self.path}/{commit.folder}"
        )
        df.write.parquet(folder.path, mode="append")
        return folder

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_applied")

    def _commits(self) -> list[_Commit]:
        marker_parts = (name.split("-", 3) for name in self._markers().names())
        return [_Commit(int(number), *rest) for number, *rest in marker_parts]

    def _layout(self, commits: Sequence[_Commit]) -> _Manifest:
        last_compaction = max(
            (commit.number for commit in commits if commit.kind != "changes"), default=0
        )
        delta_dirs = [
            commit.folder
            for commit in commits[last_compaction:]
            if commit.kind != "base"
        ]
        base_dirs = [commit.folder for commit in commits if commit.kind == "base"]
        if not base_dirs:
            return _Manifest([], delta_dirs)
        retained_files = (
            Folder(self.spark, f"{self.path}/{base_dirs[-1]}").read_text(_KEPT).split()
        )
        return _Manifest([*retained_files, *self._files(base_dirs[-1])], delta_dirs)

    def _files(self, folder: str) -> list[str]:
        entries = Folder(self.spark, f"{self.path}/{folder}").names()
        return [f"{folder}/{name}" for name in entries if name.endswith(".parquet")]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _commit int, _deleted boolean"
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _bytes(self, paths: Sequence[str]) -> int:
        return estimated_bytes(self._scan(paths))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, [*self.precedence, "_commit", "_deleted"])
