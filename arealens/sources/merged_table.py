"""A merge-on-read Parquet table that supports upserts and exposes one current row per key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arealens.operators.joins import latest_per_key
from arealens.runtime.lookups import split_by_candidate_keys
from arealens.runtime.storage import list_child_names, commit, is_committed

_PART_NAME = re.compile(r"(\d{10})-(base|changes)")


@dataclass(frozen=True)
class MergedTable:
    """A table that keeps the highest-``precedence`` row per key; see ``joins.latest_per_key``.

    Merges are order-independent and idempotent, so an interrupted job can safely be rerun. Each
    merge writes only its own rows to a new numbered part directory, which becomes visible once
    committed. When the live parts exceed ``max_parts``, they are compacted into a new base.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str]
    sticky: Sequence[str] = ()
    max_parts: int = 32

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        """Return the current snapshot. Unchanged rows in the oldest part skip the shuffle."""
        parts = self._live_parts()
        if len(parts) <= 1:
            return self._rows(parts)
        changes_df = self._rows(parts[:-1])
        base_df = self._rows(parts[-1:])
        candidate_df, unchanged_df = split_by_candidate_keys(
            base_df, changes_df, self.keys
        )
        return unchanged_df.union(self._winners(candidate_df.union(changes_df)))

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``: insert new keys and replace rows with lower precedence."""
        self._add_part(self._winners(changes_df.select(*self.schema.names)), "changes")
        if len(self._live_parts()) > self.max_parts:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current snapshot as a single base part that can be read without a shuffle."""
        self._add_part(self.read(), "base")

    def obsolete(self) -> list[str]:
        """List directories that new readers ignore. Delete them once older readers finish."""
        live_parts = self._live_parts()
        return [
            f"{self.path}/{part}" for part in self._parts() if part not in live_parts
        ]

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.precedence, self.sticky)

    def _parts(self) -> list[str]:
        return sorted(
            filter(_PART_NAME.fullmatch, list_child_names(self.spark, self.path))
        )

    def _live_parts(self) -> list[str]:
        live_parts = []
        for part in reversed(self._parts()):
            if is_committed(self.spark, f"{self.path}/{part}"):
                live_parts.append(part)
                if part.endswith("base"):
                    break
        return live_parts

    def _add_part(self, df: DataFrame, part_type: str) -> None:
        version = (
            max((int(_PART_NAME.match(part)[1]) for part in self._parts()), default=0)
            + 1
        )
        part_path = f"{self.path}/{version:010d}-{part_type}"
        df.write.parquet(part_path)
        commit(self.spark, part_path)
