"""Source inventories and previews: file listings, prefix scans, peeks at raw lines, inferred
schemas and schema drift against the path list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.sources.json_records import is_blank, strict_document, take_last_of_repeated_keys


def list_source_files(log_lines: DataFrame, track_files: DataFrame) -> DataFrame:
    """One row per source file: source, path, bytes, lines and (log files only) modified."""
    logs = log_lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("lines"),
        F.max("file_modified").alias("modified"),
    ).select(F.lit("events").alias("source"), F.col("file_path").alias("path"), "bytes", "lines", "modified")
    songs = track_files.select(
        F.lit("songs").alias("source"),
        "path",
        F.octet_length("body").cast("bigint").alias("bytes"),
        (F.size(F.split("body", "\n")).cast("bigint")).alias("lines"),
        F.lit(None).cast("timestamp").alias("modified"),
    )
    return logs.unionByName(songs)


def scan_prefix(log_lines: DataFrame, prefix: str) -> DataFrame:
    """Every line of every log file whose path starts with ``prefix`` (plain text, any
    depth); the predicate is pushed to the Parquet scan."""
    return log_lines.where(F.col("file_path").startswith(prefix)).select("file_path", "line_no", "line")


def limit_rows(log_lines: DataFrame, files: int = 5, lines: int = 3) -> DataFrame:
    """The first ``lines`` lines of the first ``files`` paths in code-point order.

    The distinct paths are ranked with a bounded top-n; only those ``files`` paths are
    broadcast back, so the result depends on the data, never on partitioning.
    """
    first = log_lines.select("file_path").distinct().orderBy("file_path").limit(files)
    return log_lines.where(F.col("line_no") <= lines).join(F.broadcast(first), "file_path").select(
        "file_path", "line_no", "line"
    )


def _object_lines(log_lines: DataFrame) -> DataFrame:
    doc, one_object = strict_document(F.col("line"))
    take_last_of_repeated_keys(log_lines.sparkSession)
    documents = log_lines.where(~is_blank(F.col("line"))).select("file_path", F.when(one_object, doc).alias("_doc"))
    return documents.where(F.col("_doc").isNotNull())


def _kind(v) -> F.Column:
    t = F.schema_of_variant(v)
    return (
        F.when(t == "VOID", F.lit("null"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("frac"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )


def scan_json_inferred(log_lines: DataFrame) -> DataFrame:
    """Every top-level key of the log's JSON objects: inferred type, presence, non-null count."""
    entries = _object_lines(log_lines).select(
        F.explode(F.try_variant_get(F.col("_doc"), "$[0]", "map<string,variant>")).alias("key_name", "v")
    ).select("key_name", _kind(F.col("v")).alias("kind"))
    agg = entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("present_lines"),
        F.count(F.when(F.col("kind") != "null", 1)).alias("non_null_lines"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("_kinds"),
    )
    kinds = F.col("_kinds")
    inferred = (
        F.when(F.size(kinds) == 0, F.lit("null"))
        .when((F.size(kinds) == 1) & F.array_contains(kinds, "int"), F.lit("bigint"))
        .when(F.size(F.array_except(kinds, F.array(F.lit("int"), F.lit("frac")))) == 0, F.lit("double"))
        .when((F.size(kinds) == 1) & F.array_contains(kinds, "boolean"), F.lit("boolean"))
        .when((F.size(kinds) == 1) & F.array_contains(kinds, "object"), F.lit("struct"))
        .when((F.size(kinds) == 1) & F.array_contains(kinds, "array"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    return agg.select("key_name", inferred.alias("inferred_type"), "present_lines", "non_null_lines")


def unexpected_event_keys(log_lines: DataFrame, expected: list[str]) -> DataFrame:
    """Per file and key: lines with a key outside ``expected`` ('extra') or lacking an
    expected key ('missing'). Keys present with a null value count as present."""
    exp = F.array(*[F.lit(k) for k in expected])
    keyed = _object_lines(log_lines).select(
        "file_path",
        F.map_keys(F.try_variant_get(F.col("_doc"), "$[0]", "map<string,variant>")).alias("_keys"),
    )
    extra = keyed.select("file_path", F.explode(F.array_except("_keys", exp)).alias("key_name")).withColumn(
        "kind", F.lit("extra")
    )
    missing = keyed.select("file_path", F.explode(F.array_except(exp, "_keys")).alias("key_name")).withColumn(
        "kind", F.lit("missing")
    )
    return extra.unionByName(missing).groupBy("file_path", "key_name", "kind").agg(
        F.count(F.lit(1)).alias("lines")
    )


def expected_keys(paths: list[str]) -> list[str]:
    """Top-level key names of simple paths such as ``$['userId']`` or ``$.userId``."""
    out = []
    for p in paths:
        if p.startswith("$['") and p.endswith("']"):
            out.append(p[3:-2])
        elif p.startswith("$."):
            out.append(p[2:])
        else:
            raise ValueError(f"not a top-level key path: {p!r}")
    return out
