"""Exact and approximate quantiles of numeric columns.

The p-quantile here is the smallest observed value v such that at least a
fraction p of the values are <= v (no interpolation), over the values that are
neither null nor NaN, widened to double.

``exact_quantiles`` never gathers a column in one place. It brackets each
target rank with ``percentile_approx`` (rank error at most n / accuracy), checks
the bracket with exact counts, and only collects the distinct values inside
brackets once they are proven small (at most ``max_collect`` rows in all per
round). The counts also tell whether the rank falls on a bracket's own end, which
settles it however many rows share that value. Otherwise both ends are left out and a
bracket that is still too large is narrowed again with another approximate pass over
just its rows. Every round leaves out values, so the search always ends.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.predicates import is_reading


def _values(col: str) -> Column:
    return F.when(is_reading(col), F.col(col).cast("double"))


def target_rank(p: float, n: int) -> int:
    """1-based rank of the p-quantile among n sorted values: max(1, ceil(p n))."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """Observed values whose rank is within n / accuracy of each target, one pass."""
    aggs = [F.percentile_approx(_values(c), list(map(float, probs)), accuracy).alias(f"q{i}")
            for i, c in enumerate(cols)]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        vals = row[f"q{i}"]
        out[c] = [None] * len(probs) if vals is None else [float(v) for v in vals]
    return out


@dataclass
class _Task:
    col: int
    rank: int
    lo: float | None = None   # next bracket to count: the answer's supposed ends
    hi: float | None = None
    after: float | None = None    # the answer is known to be above this value
    before: float | None = None   # ... and below this one
    below: int = 0            # values <= after
    upto: int = 0             # values < before
    answer: float | None = None
    done: bool = False


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    accuracy: int = 10_000, max_collect: int = 100_000) -> dict[str, list[float | None]]:
    """Exact quantiles of every column at every probability (see module notes)."""
    vals = [_values(c) for c in cols]
    delta = 2.0 / accuracy
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]
    aggs = []
    for i, v in enumerate(vals):
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.percentile_approx(v, lo_p + hi_p, accuracy).alias(f"a{i}"))
    first = df.agg(*aggs).collect()[0]
    counts = [int(first[f"n{i}"]) for i in range(len(cols))]
    tasks: list[_Task] = []
    for i in range(len(cols)):
        approx = first[f"a{i}"]
        for j, p in enumerate(probs):
            n = counts[i]
            t = _Task(i, target_rank(p, n) if n else 0)
            if n == 0:
                t.done = True
            else:
                t.lo, t.hi, t.upto = float(approx[j]), float(approx[len(probs) + j]), n
            tasks.append(t)

    while open_tasks := [t for t in tasks if not t.done]:
        _count_brackets(df, vals, open_tasks)
        # Collect whole brackets only while their rows together stay within
        # max_collect; the rest are narrowed again and collected in a later round.
        budget, chosen = max_collect, []
        for t in sorted((t for t in open_tasks if not t.done), key=lambda t: t.upto - t.below):
            if t.upto - t.below <= budget:
                chosen.append(t)
                budget -= t.upto - t.below
        _resolve_by_collect(df, vals, chosen)
        _narrow(df, vals, [t for t in open_tasks if not t.done], accuracy)

    out: dict[str, list[float | None]] = {c: [] for c in cols}
    for t in tasks:
        out[cols[t.col]].append(t.answer)
    return out


def _in_bracket(v: Column, t: _Task) -> Column:
    cond = v.isNotNull()
    if t.after is not None:
        cond = cond & (v > F.lit(t.after))
    if t.before is not None:
        cond = cond & (v < F.lit(t.before))
    return cond


def _count_brackets(df: DataFrame, vals: Sequence[Column], tasks: Sequence[_Task]) -> None:
    """Exact counts around both ends of each bracket: settle it there, or leave the ends out."""
    aggs = []
    for k, t in enumerate(tasks):
        v = vals[t.col]
        for name, end in (("lo", t.lo), ("hi", t.hi)):
            aggs += [F.count_if(v < F.lit(end)).alias(f"{name}_below{k}"),
                     F.count_if(v <= F.lit(end)).alias(f"{name}_upto{k}")]
    row = df.agg(*aggs).collect()[0]
    for k, t in enumerate(tasks):
        for name, end in (("lo", t.lo), ("hi", t.hi)):
            below, upto = int(row[f"{name}_below{k}"]), int(row[f"{name}_upto{k}"])
            if below < t.rank <= upto:
                t.answer, t.done = end, True
            elif upto < t.rank and (t.after is None or end > t.after):
                t.after, t.below = end, upto
            elif below >= t.rank and (t.before is None or end < t.before):
                t.before, t.upto = end, below


def _resolve_by_collect(df: DataFrame, vals: Sequence[Column], tasks: Sequence[_Task]) -> None:
    """Walk the sorted distinct values inside small brackets to the target rank."""
    if not tasks:
        return
    tagged = F.array(*[F.when(_in_bracket(vals[t.col], t),
                              F.struct(F.lit(k).alias("t"), vals[t.col].alias("v")))
                       for k, t in enumerate(tasks)])
    picked = (df.select(F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("e"))
              .select("e.t", "e.v").groupBy("t", "v").count())
    by_task: dict[int, list[tuple[float, int]]] = {}
    for r in picked.collect():
        by_task.setdefault(int(r["t"]), []).append((float(r["v"]), int(r["count"])))
    for k, t in enumerate(tasks):
        seen = t.below
        for value, cnt in sorted(by_task.get(k, [])):
            seen += cnt
            if seen >= t.rank:
                t.answer, t.done = value, True
                break


def _narrow(df: DataFrame, vals: Sequence[Column], tasks: Sequence[_Task], accuracy: int) -> None:
    """New approximate bracket computed over the rows inside each wide bracket."""
    if not tasks:
        return
    delta = 2.0 / accuracy
    aggs = []
    for k, t in enumerate(tasks):
        width = t.upto - t.below
        p = (t.rank - t.below) / width
        inside = F.when(_in_bracket(vals[t.col], t), vals[t.col])
        aggs.append(F.percentile_approx(inside, [max(0.0, p - delta), min(1.0, p + delta)],
                                        accuracy).alias(f"a{k}"))
    row = df.agg(*aggs).collect()[0]
    for k, t in enumerate(tasks):
        lo, hi = row[f"a{k}"]
        t.lo, t.hi = float(lo), float(hi)
