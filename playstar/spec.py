"""Table specifications: one declaration drives DDL, casts, checks and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_bytes: int | None = None  # UTF-8 byte limit for bounded text columns


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and physical layout.

    ``primary_key`` is declared but, as in the warehouse the model comes from, not enforced:
    :func:`playstar.operators.constraints.audit_primary_key` reports repeats instead.
    ``identity`` names a surrogate-key column filled on insert. ``distribution_key`` becomes a
    bucketed write and ``sort_key`` a sort within buckets (or a range-partitioned sort).
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    identity: str | None = None
    distribution_key: str | None = None
    sort_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def byte_limits(self) -> dict[str, int]:
        return {c.name: c.max_bytes for c in self.columns if c.max_bytes is not None}

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in self.columns)
