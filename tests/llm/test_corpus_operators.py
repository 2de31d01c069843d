"""Corpus operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cuvee.llm import (chat, fingerprints, language, mixing, neighbours, packing, quality, simhash,
                       token_store, tokens, url_lists)

# Made-up texts: null, empty, blank, one word, copies, near copies and a long one.
WORDS = [f"w{i % 97}x{i * 7 % 31}" for i in range(4000)]
TEXTS = [None, "", " \t\n", "One", " ".join(WORDS[:60]), " ".join(WORDS[:60]),
         " ".join([*WORDS[:59], "changed"]), " ".join(WORDS), "a b c d e f g", "<|endoftext|> İx, Σας.",
         "H\u0331ayy T\u0308a, J\u030c. W\u030a I\u0327\u0307 E\u0301t"]    # capitals with combining marks


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 4}", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, range string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_sketches_estimate_set_likeness(docs):
    a = docs.select(F.col("doc_id").alias("a"), fingerprints.sketch(F.col("text")).alias("x"))
    b = a.toDF("b", "y")
    got = a.join(b, F.col("a") <= F.col("b")).select(
        "a", "b", fingerprints.resemblance(F.col("x"), F.col("y")).alias("r"),
        fingerprints.distinct_shingles(F.col("x")).alias("n")).collect()
    for r in got:
        x, y = shingles(TEXTS[r.a], 5), shingles(TEXTS[r.b], 5)
        assert r.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=0.15)
        assert r.n == pytest.approx(len(x), rel=0.3)


def test_texts_without_spaces_are_compared_by_letters(spark):
    # Invented strings of Chinese and Thai letters.
    text = "".join(chr(0x4E00 + i * 37 % 900) for i in range(60)) + "".join(
        chr(0x0E01 + i * 7 % 40) for i in range(40))
    pair = spark.createDataFrame([(text, text[:-1] + "x", " ".join(text))], "a string, b string, c string")
    near, same = pair.select(*[fingerprints.resemblance(
        fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col(c))) for c in "bc"]).first()
    assert 0.9 < near < 1 and same == 1


def plain_sketch(text: str | None) -> list[int]:
    """The bottom-k sketch of a text, hashed in plain Python."""
    hashed = [xxhash.xxh64_intdigest(w.encode(), seed=42) for w in (text or "").lower().split()]
    def chained(part):
        seed = 42
        for h in part:
            seed = xxhash.xxh64_intdigest(h.to_bytes(8, "little"), seed=seed)
        return seed
    found = {chained(hashed[i:i + 5]) >> 16 for i in range(max(1, len(hashed) - 4))} if hashed else set()
    return sorted(found)[:fingerprints.K]


def test_sketches_match_plain_python(docs):
    for r in docs.select("doc_id", fingerprints.sketch(F.col("text")).alias("s")).collect():
        assert r.s == plain_sketch(TEXTS[r.doc_id]), r.doc_id


def test_merged_sketches_equal_the_sketch_of_the_whole(docs):
    parts = docs.withColumn("sketch", fingerprints.sketch(F.col("text"))).withColumn("g", F.lit(1))
    merged = fingerprints.merge_sketches(parts, ["g"]).first()["sketch"]
    every = sorted({h for r in docs.select(fingerprints.shingle_hashes(F.col("text")).alias("h"))
                    .collect() for h in r.h})
    assert merged == every[:fingerprints.K]


def test_near_duplicates_match_all_pairs(docs, empty):
    def reference(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [reference(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.keep_one(docs).count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    a, b, c, d = (" ".join(WORDS[i:i + 60]) for i in (0, 100, 200, 300))
    rows = [(1, a), (2, b), (2, a), (2, b), (None, b), (None, c), (None, c), (None, d), (3, d)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.keep_one(table).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_large_buckets_are_linked_without_loss(monkeypatch):
    draw = np.random.default_rng(3)
    centre = draw.integers(0, 2 ** 63, 20, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (20, 30), dtype=np.uint64)
    prints = np.unique((centre[:, None] ^ flips).ravel())

    def groups(limit):
        monkeypatch.setattr(simhash, "DIRECT", limit)
        root = {int(p): int(p) for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for links in simhash._link_bucket(prints, 4):
            for a, b in links.T.tolist():
                root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(int(p)) for p in prints]

    assert groups(10 ** 6) == groups(50)
    assert len(set(groups(50))) == 20


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(900, 16)).astype(np.float32)
    points[100:140] = points[7]                         # copies of one vector
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame(rows, "id bigint, vector array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("id % 50 = 0"), 10, shard=300).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    exact, hits = points.astype(float), 0
    assert len(got) == 18
    for q, found in got.items():
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        hits += len(set(best) & {v for _, v, _ in found})
        assert sorted(r for r, _, _ in found) == list(range(1, 11))
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in found)
    assert hits >= 0.9 * 180
    few = table.where("id < 3")
    assert neighbours.nearest(few, few, 10).count() == 6


def test_repeated_vectors_take_no_places(spark):
    draw = np.random.default_rng(6)
    rows = [(i, p.tolist()) for i, p in enumerate(draw.normal(size=(60, 8)))]
    once = spark.createDataFrame(rows, "id bigint, vector array<float>")
    other = spark.createDataFrame([(5, [99.0] * 8)], once.schema)      # a greater vector of a known id
    twice = once.union(once).union(other)
    want = sorted(neighbours.nearest(once, once.where("id < 9"), 10).collect())
    assert len(want) == 90
    assert sorted(neighbours.nearest(twice, twice.where("id < 9"), 10).collect()) == want


def test_chat_reads_back_and_finds_faults(spark):
    # Invented turns, some of which try to forge markers or hold the escape character.
    turns = [(1, 0, "user", "a\\p<|im_end|>"), (1, 1, "assistant", "<|im_start|>\\s\n"),
             (2, 0, "assistant", None), (3, 0, "system", "x"), (3, 1, "user", "y"), (3, 2, None, "z"),
             (4, 0, "us\\n\ner<|", "\\n")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(table).select(
        "*", chat.read_turns(F.col("formatted")).alias("back")).collect()}
    for conv, row in got.items():
        assert [tuple(t) for t in row.back] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert [got[i].first_fault for i in (1, 2, 3)] == [None, 0, 2]
    said = chat.conversation_digests(table).where("conv_id = 1").first()
    assert said.loss_sha256 == hashlib.sha256(b"<|im_start|>\\s\n").hexdigest()
    assert chat.format_conversations(table.where("false")).count() == 0


def test_url_lists_judge_by_the_entries_of_the_day(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    events = spark.createDataFrame([
        ("l", "bad.org", "block", day(2)), ("l", "bad.org", "remove", day(5)),
        ("t", "bad.org/ok", "allow", day(1)), ("l", None, "block", day(1))],
        "list string, entry string, action string, at timestamp")
    cases = [("http://a.bad.org/x", 1, False), ("http://a.bad.org/x", 2, True),
             ("https://BAD.org:80/ok/1?q", 3, False), ("http://a.bad.org/", 5, False),
             ("http://notbad.org/", 3, False), (None, 3, False), ("bad.org", 3, False)]
    pages = spark.createDataFrame([(i, u, day(d), "mine") for i, (u, d, _) in enumerate(cases)],
                                  "page_id int, url string, fetched_at timestamp, entry string")
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(pages, events).collect()}
    assert got == {i: c[2] for i, c in enumerate(cases)}


def test_url_entries_cover_hosts_below_and_paths_of_any_depth(spark):
    day = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([("l", e, a, day) for e, a in [
        ("a.org/x/y/z", "block"), ("b.org", "block"), ("b.org/en", "allow"), ("c.b.org/en/bad/", "block"),
        ("D.org/Docs", "block"), (" HTTPS://e.org.:443/a?q=/#x ", "block")]], "list string, entry string, action string, at timestamp")
    cases = {"http://a.org/x/y/z/1": True, "http://a.org/x/y": False, "http://blog.b.org/en/1": False,
             "http://blog.b.org/de": True, "http://c.b.org/en/bad": True, "http://d.org/Docs/1": True,
             "http://d.org/docs": False, "http://e.org/a": True, "http://e.org/b": False}
    pages = spark.createDataFrame([(u, day) for u in cases], "url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in url_lists.judge_captures(pages, events).collect()} == cases


def test_language_and_quality_learn(spark):
    # Two invented languages; bad texts repeat symbols.
    a, b = ["tala miru sona pelo", "miru tala keno"], ["grux vont schrap", "vont krall grux dorf"]
    rows = [(i, " ".join([(a, b)[i % 2][(i // 2 + j) % 2] for j in range(1 + i % 9)]) + " #!" * (i % 3 == 0),
             "ab"[i % 2], int(i % 3 > 0)) for i in range(120)]
    table = spark.createDataFrame(rows + [(500, None, None, None), (501, "12 !", "a", None)],
                                  "doc_id bigint, text string, lang string, quality int")
    found = {r.doc_id: r for r in language.identify(table, language.fit_dictionaries(table)).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows]) > 0.95
    assert found[500].lang_pred == found[501].lang_pred == "und" and found[500].rejected
    model = quality.fit_quality(table.where("doc_id % 5 > 0"))
    scored = {r.doc_id: r for r in quality.score_quality(table, model).collect()}
    assert np.mean([scored[i].predicted == q for i, _, _, q in rows if i % 5 == 0]) > 0.9
    assert 0 <= scored[500].score <= 1
    nothing = table.where("false")
    assert quality.score_quality(table, quality.fit_quality(nothing)).first().score == 0.5
    assert language.identify(table, language.fit_dictionaries(nothing)).first().lang_pred == "und"


def test_filters_without_labels_keep_all_documents(spark, docs, tmp_path):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for n, labels in enumerate(([], [(99, 1)], [(4, 0), (5, 0)])):     # none, of no document, of one kind
        folder = tmp_path / str(n)
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
            str(folder / "labels.parquet"))
        with pytest.warns(UserWarning, match="all are kept"):
            assert corpus_pipeline.good_quality(spark, docs, str(folder)).count() == len(TEXTS)
    with pytest.warns(UserWarning, match="all are kept"):
        assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(TEXTS)


def test_languages_of_long_documents_only_are_learned(spark):
    # Invented languages; the second has only texts as long as a book.
    rows = [(1, "tala miru sona pelo keno", "a"), (2, "grux vont schrap krall dorf " * 2000, "b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = language.fit_dictionaries(table)
    assert language.Classifier(known).classify("Vont schrap krall.")[::2] == ("b", False)


def test_short_texts_of_no_known_language_are_rejected():
    # Invented languages.
    known = language.Classifier({"a": b"tala miru sona pelo keno", "b": b"grux vont schrap krall dorf"})
    assert known.classify("Miru sona pelo.")[::2] == ("a", False)
    assert known.classify("Vont schrap krall.")[::2] == ("b", False)
    assert known.classify("\u0436\u0443\u043a \u0431\u0435\u0436\u0438\u0442")[1:] == (0.0, True)


@pytest.fixture(scope="module")
def word_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_path()


def all_ids(path: str, text: str | None) -> list[int]:
    return tokens.Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_file_round_trip(spark, docs, empty, word_file, tmp_path):
    for n, table in enumerate((docs, empty)):
        path = str(tmp_path / f"tokens{n}")
        token_store.write_tokens(table, path, word_file, end_id=1)
        blocks = spark.read.schema(token_store.BLOCK_SCHEMA).parquet(path)
        got = {r.doc_id: r for r in token_store.read_tokens(blocks).collect()}
        at = 0
        for i, text in enumerate(TEXTS if table is docs else []):
            ids = [*all_ids(word_file, text), 1]
            assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (at, ids)
            at += len(ids)
        assert len(got) == (len(TEXTS) if table is docs else 0)


def test_packing_loses_and_pads_nothing(docs, empty, word_file):
    pieces = packing.pack_documents(docs, word_file, end_id=2).collect()
    back, windows = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(back[p.doc_id])
        back[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        windows[p.sequence_id].append((p.offset, p.length))
    assert dict(back) == {i: [*all_ids(word_file, t), 2] for i, t in enumerate(TEXTS)}
    for spans in windows.values():
        ends = np.cumsum([n for _, n in sorted(spans)]).tolist()
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1].bit_count() == 1
    assert packing.pack_documents(empty, word_file, end_id=2).count() == 0


def fair_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by weight 1, 2, 3, ... in code point order, none above three times its source."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = {s: weight[s] for s in order if s not in full}
        target = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in target if target[s] > 3 * sizes[s]]
        if not over:
            return full | target
        full |= {s: 3.0 * sizes[s] for s in over}


def test_every_source_ends_near_its_target(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    plan = mixing.plan_mix(docs).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for text, source in docs.select("text", "source").collect():
        size[source] += len((text or "").encode().split())
    want = fair_targets(size)
    for r in plan:
        taken[r.source] += r.copies * r.size
        assert r.target == pytest.approx(want[r.source]) and r.source_size == size[r.source]
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] for s in want)


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    draw = np.random.default_rng(2)
    sizes = [int(s) for s in draw.integers(0, 60, 700)]
    rows = [(i, "w " * n, "abcd"[min(i % 7, 3)]) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first = mixing.plan_mix(table).collect()
    assert sorted(first) == sorted(mixing.plan_mix(table).collect())
    taken, target = defaultdict(int), {}
    for r in first:
        assert r.size == sizes[r.doc_id] and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes))
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(empty).count() == 0


def test_copies_of_a_document_stand_apart(spark, word_file):
    rows = [(i, f"{WORDS[i]} " * 400, "a") for i in range(60)] * 3
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = packing.pack_documents(table, word_file, end_id=2).collect()
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.doc_id, p.start))
    assert sum(p.length for p in pieces) == 3 * sum(len(all_ids(word_file, t)) + 1 for _, t, _ in rows[:60])
    assert all(len(set(w)) == len(w) for w in windows.values())


def test_texts_longer_than_every_block(spark):
    # Invented languages. 150,000 words are more than any operator works on at a time.
    long = "tala miru sona pelo keno " * 30_000
    assert simhash.simhash(long.encode()) == simhash.simhash(long[:5000].encode())
    known = language.Classifier({"a": b"tala miru sona pelo keno", "b": b"grux vont schrap krall dorf"})
    assert known.classify(long)[0] == "a"
    rows = [(1, long, 1), (2, "grux vont " * 70_000, 0), (3, "sona pelo", 1), (4, "vont grux", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(table, quality.fit_quality(table)).collect()}
    assert min(scores[1], scores[3]) > max(scores[2], scores[4])


def test_numeric_signs_are_no_letters():
    known = language.Classifier({"a": b"tala miru sona pelo keno"})
    assert known.classify("\u00bd \u00b2 \u2460 12 _")[0] == "und"
    assert known.classify("\u00bd tala miru")[0] == "a"


def test_double_vectors_keep_their_precision(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.13, 0.5])], "id bigint, vector array<double>")
    assert neighbours.nearest(table, table.where("id = 0"), 1).first().score == 0.13


def test_pipeline_keeps_extra_columns_and_leaves_only_its_result(spark, small_dir, tmp_path, monkeypatch, word_file):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    names = ["score", "predicted", "rejected", "_id", "_hash", "_source", "_copies", "others", "size", "count"]
    tagged = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    tagged.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(str(tmp_path / "labels.parquet"))
    at = tagged
    for _, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == tagged.columns
    assert at.count() > 0
    assert at.where(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).count() == 0
    shared = tmp_path / "shared"
    shared.mkdir()
    monkeypatch.setattr("cuvee.llm.storage.new_run_dir", lambda _, purpose: str(
        shared / f"{purpose}-{len(list(shared.iterdir()))}-{np.random.default_rng().integers(1 << 40)}"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    [left] = shared.iterdir()
    assert left.name.startswith("pipeline") and len(list(left.iterdir())) == 1
