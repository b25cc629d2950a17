"""Reference SQL, in DuckDB's dialect, stating what each query returns.

Each ``<name>.sql`` file here is a query body over the landing tables (``log_lines``,
``track_files``, ``json_path_files``) registered as views. Bodies may use the shared
definitions ``staging_events``, ``staging_events_src``, ``staging_songs``,
``staging_songs_src`` and ``songplay_pairs``, which :func:`reference_sql` prepends as CTEs.
The test suite runs them with DuckDB and compares with the Spark queries.
"""

from __future__ import annotations

from importlib import resources

# Shared definitions, in dependency order.
SHARED = ["event_lines", "staging_events_src", "staging_events", "song_files",
          "staging_songs_src", "staging_songs", "songplay_pairs", "songplay_rows", "signed_in",
          "song_dim", "build_users", "build_artist", "star_counts", "full_refresh"]


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    shared_only = set(SHARED) - {"build_users", "build_artist", "full_refresh"}
    return sorted(n for n in names if n not in shared_only)


def reference_sql(name: str) -> str:
    return compose(_read(name), name)


def compose(body: str, name: str | None = None) -> str:
    """``body`` with the shared definitions prepended as CTEs."""
    body = body.strip().rstrip(";")
    shared = SHARED[: SHARED.index(name)] if name in SHARED else SHARED
    ctes = ",\n".join(f"{s} AS (\n{_read(s)}\n)" for s in shared)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
