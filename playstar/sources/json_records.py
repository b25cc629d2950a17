"""Strict JSON records: one JSON object per text value, bound to typed columns.

Two binding modes are supported, as in warehouse bulk loads:

* **by path list** - column *i* takes the value at the *i*-th JSON path (``$['userId']``);
* **by name** - each column takes the top-level key spelled exactly like it.

Missing keys and JSON null give NULL; other keys are ignored. A text value that is not exactly
one JSON object, a value that cannot become its column type, or text longer than its column's
UTF-8 byte limit rejects the record, with the first applicable reason in this order:
``malformed``, ``bad_value``, ``too_long``. White-space-only text is *blank*: neither loaded
nor rejected.

Everything here is built from Spark's own expressions (``try_parse_json``, ``try_variant_get``,
casts and regular expressions), so parsing runs inside whole-stage code generation, one pass,
with no Python on the rows.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.values import typed_json_value

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

BLANK_PATTERN = r"^\s*$"
_OBJECT_START = r"^\s*\{"
_AFTER_OBJECT = r"\}\s*[,\]]"


@dataclass(frozen=True)
class Binding:
    """Where a column's value comes from: a JSON path below the document root."""

    column: str
    dtype: T.DataType
    path: str  # jsonpath such as $['userId'] or $.userId


def bindings_by_name(schema: T.StructType) -> list[Binding]:
    """Match top-level keys to column names exactly (case-sensitive)."""
    return [Binding(f.name, f.dataType, f"$['{f.name}']") for f in schema.fields]


def bindings_by_path_list(schema: T.StructType, paths: list[str]) -> list[Binding]:
    """Bind column *i* to the *i*-th path of a path list."""
    if len(paths) != len(schema.fields):
        raise ValueError(
            f"path list has {len(paths)} paths for {len(schema.fields)} columns"
        )
    for p in paths:
        if not p.startswith("$"):
            raise ValueError(f"JSON path must start with '$': {p!r}")
    return [Binding(f.name, f.dataType, p) for f, p in zip(schema.fields, paths)]


def parse_path_list(body: str) -> list[str]:
    """The ``jsonpaths`` array of a path-list document."""
    doc = json.loads(body)
    paths = doc.get("jsonpaths") if isinstance(doc, dict) else None
    if not isinstance(paths, list) or not all(isinstance(p, str) for p in paths):
        raise ValueError("path list must be an object with a 'jsonpaths' array of strings")
    return paths


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(BLANK_PATTERN)


def take_last_of_repeated_keys(spark: SparkSession) -> None:
    """From now on in this session, an object may repeat a key, and its last value counts.

    The setting stays, as Spark reads it again whenever it makes or copies a plan.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_document(text: Column) -> tuple[Column, Column]:
    """(document, is_one_object) for JSON text.

    The document is ``[text]`` parsed as an array whose element 0 is the record, or NULL. The parser
    stops after the first complete value, so trailing content would otherwise pass unnoticed. It
    can only follow an object if a comma or bracket does. Where one does anywhere in the text, ``{"k":text}``
    must parse as well: no trailing content can continue both an array and an object validly.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closed = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return wrapped, wrapped.isNotNull() & text.rlike(_OBJECT_START) & (~text.rlike(_AFTER_OBJECT) | closed.isNotNull())


def _element_path(path: str) -> str:
    # The record is element 0 of the wrapping array.
    return "$[0]" + path[1:]


def _key(path: str) -> str | None:
    """The key that ``path`` takes from the record itself; None for a deeper path."""
    found = re.fullmatch(r"""\$(?:\['([^'"]+)'\]|\["([^'"]+)"\]|\.([^.\['"]+))""", path)
    return found and (found[1] or found[2] or found[3])


def _texts(document: str, paths: list[str]) -> tuple[Column, list[Column]]:
    """The record's values for ``paths``, as a column ``_record`` and the texts taken from it or,
    for deeper paths, from the document. One pass over a record gives all values of its own keys;
    looking each up by its path would search the record once per column."""
    keys = [_key(path) for path in paths]
    alike = Counter(key.lower() for key in keys if key)  # names of a struct's fields ignore case
    keys = [key if key and alike[key.lower()] == 1 else None for key in keys]
    fields = ",".join("`" + key.replace("`", "``") + "`:string" for key in keys if key)
    record = F.try_variant_get(document, "$[0]", f"struct<{fields}>").alias("_record")
    return record, [F.col("_record").getField(key) if key else F.try_variant_get(document, _element_path(path), "string") for key, path in zip(keys, paths)]


def _one_step(df: DataFrame) -> DataFrame:
    """``df``, kept apart from what follows.

    A later filter or expression would otherwise be merged with this projection, and its work be
    done once per reference. Passing the row through a one-element generator keeps them above it, so
    that it runs once per record.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns])))).toDF(*df.columns)


def parse_records(
    df: DataFrame,
    text_col: str,
    bindings: list[Binding],
    byte_limits: dict[str, int] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse ``text_col`` into typed columns plus ``_blank`` and ``_reason``.

    ``keep`` names input columns carried along (file path, line number, raw text...).
    ``_reason`` is NULL for an accepted record.
    """
    keep = list(keep or [])
    byte_limits = byte_limits or {}
    take_last_of_repeated_keys(df.sparkSession)
    text = F.col(text_col)
    doc, one_object = strict_document(text)
    # Each step does its work once per record. All in one, the generated code would also be too long
    # for the JVM to compile, and run several times slower.
    parsed = _one_step(df.select(*keep, is_blank(text).alias("_blank"), doc.alias("_doc"), one_object.alias("_object")))
    record, raws = _texts("_doc", [b.path for b in bindings])
    taken = _one_step(parsed.select("*", record))
    texts = taken.select(*keep, "_blank", "_object", *[raw.alias(f"_text{i}") for i, raw in enumerate(raws)])
    values = [typed_json_value(F.col(f"_text{i}"), b.dtype)[0].alias(b.column) for i, b in enumerate(bindings)]
    typed = _one_step(texts.select("*", *values))
    bads, longs = [], []
    for i, b in enumerate(bindings):
        raw = F.col(f"_text{i}")
        if not isinstance(b.dtype, T.StringType):
            bads.append((raw != "") & F.col(b.column).isNull())
        if b.column in byte_limits:
            longs.append(F.octet_length(raw) > F.lit(byte_limits[b.column]))
    reason = (
        F.when(F.col("_blank"), F.lit(None).cast("string"))
        .when(~F.col("_object"), F.lit(MALFORMED))
        .when(reduce(or_, bads, F.lit(False)), F.lit(BAD_VALUE))
        .when(reduce(or_, longs, F.lit(False)), F.lit(TOO_LONG))
    )
    return _one_step(typed.select(*keep, "_blank", reason.alias("_reason"), *[b.column for b in bindings]))


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that load: not blank, no reject reason."""
    return parsed.where(~F.col("_blank") & F.col("_reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col("_reason").isNotNull()).select(*keep, F.col("_reason").alias("reason"))


def fail_on_reject(parsed: DataFrame, columns: list[str], where: str) -> DataFrame:
    """Strict mode: every non-blank record must load; the first rejected one fails the job."""
    guard = F.when(
        F.col("_reason").isNotNull(),
        F.raise_error(F.concat(F.lit(f"rejected record in {where}: "), F.col("_reason"))),
    )
    return parsed.where(~F.col("_blank")).select(
        *[F.coalesce(guard.cast(parsed.schema[c].dataType), F.col(c)).alias(c) for c in columns[:1]],
        *[F.col(c) for c in columns[1:]],
    )
