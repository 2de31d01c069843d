"""Text builders for the reference SQL that states what each analysis returns.

The reference SQL is plain, brute-force SQL (DuckDB dialect) over the tables
registered as views under their own names. It is used to test the Spark jobs,
never to run them. Lloyd iterations are unrolled: each step pivots the current
centres into one row, assigns every point by a CASE chain (ties to the lower id),
and averages the points per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence


def is_reading_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


def usable_sql(features: Sequence[str]) -> str:
    return " AND ".join(is_reading_sql(f) for f in features)


def _sqdist(k: int, d: int, c: int, prefix: str = "w") -> str:
    return " + ".join(f"(p.x{i} - {prefix}.c{c}_x{i}) * (p.x{i} - {prefix}.c{c}_x{i})"
                      for i in range(d))


def nearest_case_sql(k: int) -> str:
    """Cluster id of the smallest of d0..d{k-1}, ties to the lower id."""
    if k == 1:
        return "0"
    parts = []
    for c in range(k - 1):
        rest = [f"d{j}" for j in range(c + 1, k)]
        bound = rest[0] if len(rest) == 1 else f"least({', '.join(rest)})"
        parts.append(f"WHEN d{c} <= {bound} THEN {c}")
    return "CASE " + " ".join(parts) + f" ELSE {k - 1} END"


def points_cte(features: Sequence[str], keep: Sequence[str], source: str = "wine_samples",
               where: str | None = None, name: str = "pts", group: str = "0") -> str:
    cols = ["row_number() OVER () AS rid", f"{group} AS grp"] + list(keep)
    cols += [f"CAST({f} AS DOUBLE) AS x{i}" for i, f in enumerate(features)]
    cond = usable_sql(features) + (f" AND ({where})" if where else "")
    return f"{name} AS (SELECT {', '.join(cols)} FROM {source} WHERE {cond})"


def start_row_cte(centre_set: str, features: Sequence[str], k: int, name: str = "cw0") -> str:
    """Per group, one row holding every starting coordinate as c{cluster}_x{i}."""
    cols = [f"max(CASE WHEN cluster = {c} AND feature = '{f}' THEN value END) AS c{c}_x{i}"
            for c in range(k) for i, f in enumerate(features)]
    return (f"{name} AS (SELECT g.grp, s.* FROM (SELECT DISTINCT grp FROM pts) g, "
            f"(SELECT {', '.join(cols)} FROM start_centres "
            f"WHERE centre_set = '{centre_set}') s)")


def assign_cte(k: int, d: int, centres: str, name: str, points: str = "pts") -> str:
    """rid, cluster and squared distance of each point to its nearest centre."""
    dists = ", ".join(f"{_sqdist(k, d, c)} AS d{c}" for c in range(k))
    d2 = "CASE " + " ".join(f"WHEN cluster = {c} THEN d{c}" for c in range(k)) + " END"
    return (f"{name} AS (SELECT rid, grp, cluster, {d2} AS d2 FROM ("
            f"SELECT rid, d.*, {nearest_case_sql(k)} AS cluster FROM ("
            f"SELECT p.rid, p.grp, {dists} FROM {points} p JOIN {centres} w ON p.grp = w.grp) d))")


def update_cte(k: int, d: int, centres: str, assigned: str, name: str,
               points: str = "pts") -> str:
    """Centres moved to their points' means; a centre without points stays."""
    stats = (f"SELECT a.grp, a.cluster, " + ", ".join(f"avg(p.x{i}) AS m{i}" for i in range(d))
             + f" FROM {assigned} a JOIN {points} p USING (rid) GROUP BY a.grp, a.cluster")
    cols = [f"coalesce(max(CASE WHEN s.cluster = {c} THEN s.m{i} END), any_value(w.c{c}_x{i})) "
            f"AS c{c}_x{i}" for c in range(k) for i in range(d)]
    return (f"{name} AS (SELECT w.grp, {', '.join(cols)} FROM {centres} w "
            f"LEFT JOIN ({stats}) s ON s.grp = w.grp GROUP BY w.grp)")


def fixed_start_ctes(features: Sequence[str], centre_set: str, k: int, updates: int = 5,
                     keep: Sequence[str] = ("sample_id", "loaded_at", "quality"),
                     source: str = "wine_samples", where: str | None = None,
                     group: str = "0", pre: Sequence[str] = ()) -> str:
    """CTEs ``pts``, ``cw{updates}`` (final centres) and ``fin`` (final assignment).

    With ``group`` (an SQL expression) a separate k-means runs within each group.
    ``pre`` are CTEs placed first, which ``source`` may read.
    """
    d = len(features)
    ctes = list(pre) + [points_cte(features, keep, source, where, group=group),
            start_row_cte(centre_set, features, k)]
    for t in range(updates):
        ctes.append(assign_cte(k, d, f"cw{t}", f"a{t}"))
        ctes.append(update_cte(k, d, f"cw{t}", f"a{t}", f"cw{t + 1}"))
    ctes.append(assign_cte(k, d, f"cw{updates}", "fin"))
    return "WITH " + ",\n".join(ctes)


def centre_array_sql(c: int, d: int, row: str = "w") -> str:
    return "[" + ", ".join(f"{row}.c{c}_x{i}" for i in range(d)) + "]"


def clusters_values_sql(k: int, d: int, centres: str) -> str:
    """One row per group and cluster: grp, cluster, centre array."""
    parts = [f"SELECT w.grp, {c} AS cluster, {centre_array_sql(c, d)} AS centre FROM {centres} w"
             for c in range(k)]
    return " UNION ALL ".join(parts)
