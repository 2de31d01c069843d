"""Whitening, line rules and conversation repair against plain Python, on small made-up rows."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cuvee.llm import line_rules, turn_repair, whitening


# ---------------------------------------------------------------------------
# Whitening


def whole(vectors) -> np.ndarray:
    return np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000


def test_whitening_matches_a_direct_computation(spark):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).tolist()
    good += [good[0], [5e3, 0.0, 0.0, 0.0, 0.0, -7e3], [3e6, 0.0, 0.0, 0.0, 0.0, 1.0]]   # a copy, far ones
    odd = [None, [], [1.0, 2.0], [float("nan")] * 6, [float("inf")] * 6, [None] * 6, [1e300] * 6]
    rows = list(enumerate(good + odd))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows],
                                  "vec_id bigint, embedding array<double>, whitened string").repartition(5)
    model = whitening.fit_whitening(table)
    x = whole(good)
    n, centred = len(x), x - x.mean(axis=0)
    cov = centred.T @ centred / n
    values, vectors = np.linalg.eigh(cov)
    assert (model.n, list(model.sums)) == (n, x.sum(axis=0).tolist())
    assert model.eigenvalues == pytest.approx(values[::-1], rel=1e-6)
    want = np.abs(centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    scaled = (n * x.astype(object) - x.sum(axis=0).astype(object))
    got = whitening.whiten(table, model, components=4).collect()
    assert sorted(r.vec_id for r in got) == list(range(n))
    for r in got:
        assert np.abs(r.whitened) == pytest.approx(want[r.vec_id, :4], abs=1e-6)
        assert int(r.deviation) == (scaled[r.vec_id] ** 2).sum()
    assert whitening.identity_error(table, model, components=6) < 1e-6


def test_whitening_without_variance_has_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        assert whitening.fit_whitening(table) is None
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)],
                                 "vec_id bigint, embedding array<double>")
    assert len(whitening.fit_whitening(line).eigenvalues) == 1


# ---------------------------------------------------------------------------
# Line rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOOTER = "All  rights reserved, page 12 of this made-up site."


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    phrases = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, p in enumerate(zip(words, words[1:], words[2:])) if phrases[p] > 1
                for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_document_rules_match_plain_python(spark):
    draw = random.Random(7)

    def prose(n: int) -> str:
        return " ".join("".join(draw.choices("abcdefgh", k=8)) for _ in range(n))

    texts = [None, "", " \n\t\n", "a b c", "a b c a b c", "x x x x x x", "é#*ü |<>\n\n%%\n%%\r\n%%", prose(60),
             "\n".join(["same line here."] * 40), prose(40_000) + " " + "z y x " * 2, *[prose(3)] * 4]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    # One host repeats a footer: whole documents survive it, one that is mostly footer does not.
    site = [f"{prose(60)}\n{FOOTER.replace('12', str(i))}\n{prose(5)}" for i in range(10)]
    site += [prose(50) + f"\n{FOOTER}" * 12, f"{prose(60)}\n{FOOTER}"]
    copied = "\n".join(prose(30) for _ in range(3))
    rows += [(100 + i, t, "site") for i, t in enumerate(site)] + [(200, copied, "site")] * 9
    rows += [(300, f"{prose(60)}\n{FOOTER}", "other"), (300, None, "other"), (None, prose(70), "other")]
    table = spark.createDataFrame([(*r, 1) for r in rows],
                                  "doc_id bigint, text string, source string, version int").repartition(4)
    got = line_rules.judge_documents(table, most=8).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *plain_counts(t)) for i, t, _ in rows)
    by_id = defaultdict(list)
    for r in got:
        by_id[r.doc_id].append(r)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    for i in range(10):
        [r] = by_id[100 + i]
        assert r.kept and r.common_words == 9 and "\n".join(site[i].split("\n")[::2]) == r.left_text
    # A footer repeated within a text also repeats phrases; only the line rule is judged here.
    relaxed = {r.doc_id: r for r in line_rules.judge_documents(table, most=8, most_repeated=1.0).collect()}
    assert not relaxed[110].kept and relaxed[110].common_words == 12 * 9
    assert len(by_id[200]) == 9 and all(r.kept and r.left_text == copied for r in by_id[200])
    assert max(r.common_words for r in by_id[300]) == 0
    assert line_rules.judge_documents(table.where("false")).count() == 0


# ---------------------------------------------------------------------------
# Conversation repair


def cheapest(initials, found) -> tuple[int, str]:
    """Least (cost, edits) by uniform-cost search over all edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(initials) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, wanted))
        if i < len(initials):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
            if found[i] not in ("blank", "duplicate"):
                extra = found[i] == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, wanted))
                if initials[i] == wanted or (last == "" and initials[i] == "s"):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, initials[i]))


@pytest.mark.parametrize("stretch", [2, 64])
def test_edits_are_the_cheapest_and_first_in_order(monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(3000):
        n = draw.randrange(12)
        initials = draw.choices("suauaua x", k=n)
        found = draw.choices(["", "", "", "blank", "duplicate", "truncated"], k=n)
        assert turn_repair.EditSearch(initials, found).cheapest() == cheapest(initials, found)


def test_long_conversations_are_repaired_in_linear_work():
    initials = ["ua"[i % 2] if i % 7 else "u" for i in range(30_000)]
    cost, edits = turn_repair.EditSearch(initials, [""] * len(initials)).cheapest()
    assert len(edits) - edits.count("I") == 30_000 and cost > 0


def test_conversations_with_every_fault(spark):
    # Made-up turns with faults planted for this test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 2, "assistant", "So it"), (2, 5, "user", " \n"),
            (3, None, None, "x."), (3, None, "user", None), (4, 3, "system", "Be kind.")]
    table = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, cost string")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(table).collect()}
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[2])[1:8] == (3, 1, 1, 1, 1, 7, "KDKD")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hi."), ("assistant", "So it")]
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 1, 6, "DD") and got[3].repaired == []
    assert got[4].audit == "D" and got[4].cost == 3
    assert turn_repair.repair_conversations(table.where("false")).count() == 0
