"""Line dedup, fingerprints, near copies and decontamination on small tables; all texts are made up."""

import itertools
import random

from pyspark.sql import functions as F

import corpus_pipeline
from playlog.llm import decontamination, line_dedup, order_minhash, shingle_join

SCHEMA = "doc_id bigint, text string, row string, runs int"
WORDS = [a + b for a, b in itertools.product("bcdfglmnprst", ("a", "eo", "ik", "un", "or"))]


def words(seed, n):
    r = random.Random(seed)
    return [r.choice(WORDS) for _ in range(n)]


def table(spark, rows):
    """Documents with two extra columns that are named like internal ones."""
    return spark.createDataFrame([(i, t, f"r{i}", 3) for i, t in rows], SCHEMA)


def test_repeated_passages_are_cut_and_short_lines_stay(spark):
    passage = [" ".join(words(s, 12)) for s in (1, 2, 3)]
    rows = [
        (1, "\n".join(["first start", *passage, "end"])),
        (2, "\n".join(["other", *passage, "ending"])),
        (3, "first start\nend"),
        (4, None),
        (5, ""),
        (None, "short"),
        (2, "\n".join(["other", *passage, "ending"])),
    ]
    got = line_dedup.drop_repeated_lines(table(spark, rows)).select("row.doc_id", "text", "deleted_lines").collect()
    found = sorted(((r[0] or 0, r[1], r[2]) for r in got), key=str)
    want = [(1, rows[0][1], 0), (2, "other\nending", 3), (2, "other\nending", 3), (3, rows[2][1], 0), (4, None, 0), (5, "", 0), (0, "short", 0)]
    assert found == sorted(want, key=str)
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0


def test_fingerprints_follow_edits_and_order(spark):
    base = words(5, 300)
    texts = {
        1: " ".join(base),
        2: " ".join(base),
        3: " ".join(base[:290] + words(6, 10)),
        4: " ".join(base[150:] + base[:150]),
        5: " ".join(words(7, 300)),
        6: None,
        7: " \n ",
        8: "one two",
        9: "one two " * 400,
    }
    df = order_minhash.with_fingerprint(table(spark, texts.items()), "text", "print")
    prints = df.select(F.col("doc_id").alias("a"), F.col("print").alias("p"))
    other = prints.select(F.col("a").alias("b"), F.col("p").alias("q")).where("b = 1 OR b = 6")
    near = {
        (r.a, r.b): r.near
        for r in prints.join(other, F.col("a") >= 1).select("a", "b", order_minhash.likeness(F.col("p"), F.col("q")).alias("near")).collect()
    }
    assert near[2, 1] == 1 and near[7, 6] == 1 and near[8, 6] == 0
    assert near[3, 1] > near[5, 1] == 0 and 0.6 < near[3, 1] < 1
    assert near[4, 1] < 1


def brute_components(texts, length=3, percent=90):
    sets = {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_components_equal_brute_force(spark):
    r = random.Random(3)
    rows = [(i, None if i == 3 else "" if i == 4 else " ".join(words(i, i % 5))) for i in range(1, 15)]
    for family in range(3):
        base = words(100 + family, 90)
        for k in range(25):  # chains of edits, so that some documents meet only through others
            copy = base[:]
            for _ in range(r.randint(0, 3) if k < 20 else r.randint(4, 12)):  # the last ones are further off
                copy[r.randrange(90)] = r.choice(WORDS)
            rows.append((1000 * (family + 1) + k, " ".join(copy).upper() if k % 7 == 0 else "\n".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(table(spark, rows)).collect()}
    assert got == brute_components(rows)
    wider = shingle_join.shingle_components(table(spark, rows), shingle_words=5, similarity=0.8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in wider} == brute_components(rows, 5, 80)
    assert shingle_join.shingle_components(table(spark, [])).count() == 0


def test_short_documents_find_their_only_copy(spark):
    r = random.Random(8)
    rows = []
    for pair in range(1500):  # so many different words that only the two of a pair share shingles
        text = [r.choice(WORDS) + r.choice(WORDS) for _ in range(r.randint(20, 100))]
        copy = text[:]
        copy[r.randrange(len(text)) if len(text) > 60 else -1] = "replaced"
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(copy))]
    got = {r.doc_id: r.component_id for r in shingle_join.shingle_components(table(spark, rows)).collect()}
    want = {}
    for k in range(0, len(rows), 2):
        want |= {i: top for i, (_, top) in brute_components(rows[k : k + 2]).items()}
    assert got == want and len(set(want.values())) < 1600


def test_pipeline_drops_copies_with_a_few_replaced_words(spark):
    base = words(200, 150)
    copy, far = base[:], base[:]
    for at in (30, 70, 110):  # 131 of 161 five-word shingles stay common, but only 139 of 157 three-word ones
        copy[at] = "replaced"
    for at in range(10, 150, 20):
        far[at] = "replaced"
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(copy)), (3, " ".join(far))])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_copies(spark, docs, "").collect()) == [1, 3]


def test_benchmark_passages_with_replaced_words(spark):
    item = words(50, 40)
    changed = item[:]
    changed[20] = "replaced"
    noise = lambda seed: " ".join(words(seed, 60))
    docs = [
        (1, f"{noise(1)} {' '.join(item)} {noise(2)}"),
        (2, f"{noise(3)}. {', '.join(changed).upper()} {noise(4)}"),
        (3, noise(5)),
        (4, None),
        (5, ""),
        (6, " ".join(item[:6])),
    ]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_overlaps(table(spark, docs), bench).collect()}
    assert set(got) == {1, 2} and {r.item_id for r in got.values()} == {7}
    assert (got[1].first_word, got[1].words, got[1].equal_words) == (60, 40, 40)
    assert (got[2].words, got[2].equal_words) == (40, 39)


def test_short_benchmark_passages_are_found_at_every_place(spark):
    items, docs = [], []
    # Replacements that leave 13 equal words and more in the best overlap.
    for size, places in [(15, [p]) for p in (0, 1, 5, 6, 7, 8, 9, 13, 14)] + [(16, [5, 10])]:
        item = words(300 + len(items), size)
        changed = ["replaced" if k in places else w for k, w in enumerate(item)]
        items.append((len(items), " ".join(item)))
        for before in range(30, 36):
            text = words(before, before) + changed + words(9, 30)
            docs.append((100 * items[-1][0] + before, " ".join(text)))
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table(spark, docs), bench).collect()}
    assert got == {(i, i // 100) for i, _ in docs}


def test_short_items_count_when_all_words_match(spark, monkeypatch):
    item = words(900, 12)
    docs = [(1, " ".join(words(1, 9) + item + words(2, 9))), (2, " ".join(item[:11])), (3, " ".join(words(3, 5) + item[1:])),
            (None, " ".join(item * 300))]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:3]))], "item_id int, text string")
    for broadcast in (500_000, 0):  # the same with and without a broadcast
        monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast)
        monkeypatch.setattr(decontamination, "BROADCAST_IDS", broadcast)
        got = {tuple(r) for r in decontamination.benchmark_overlaps(table(spark, docs), bench).collect()}
        assert got == {(1, 1, 9, 12, 12), (None, 1, 0, 12, 12)}


def brute_deletions(rows, min_words=20):
    """Line numbers that go, by document: every window compared with all earlier ones."""
    first_seen, gone = {}, {i: set() for i, _ in rows}
    for doc_id, text in sorted(rows):
        lines = [(at, line) for at, line in enumerate((text or "").split("\n")) if line.split()]
        size = [len(line.split()) for _, line in lines]
        windows = set()
        for k in range(len(lines)):
            for step in (1, -1):
                end, n = k, size[k]
                while n < min_words and 0 <= end + step < len(lines):
                    end += step
                    n += size[end]
                if n >= min_words:
                    windows.add((min(k, end), max(k, end)))
        for a, b in sorted(windows):
            content = tuple(line for _, line in lines[a : b + 1])
            origin, last = first_seen.setdefault(content, (doc_id, lines[b][0]))
            if origin < doc_id or lines[a][0] > last:
                gone[doc_id].update(range(lines[a][0], lines[b][0] + 1))
    return gone


def test_deleted_lines_equal_brute_force(spark, monkeypatch):
    r = random.Random(12)
    lines = [" ".join(words(k, r.choice([0, 1, 4, 9, 12, 25]))) for k in range(12)]
    rows = [(i, "\n".join(r.choice(lines[:k]) for _ in range(r.randint(1, 14)))) for i, k in enumerate([4, 8, 12] * 40)]
    rows += [(500, "\n".join([" ".join(words(77, 12))] * 4)), (501, "a\n" + "\n" * 23 + "b"), (502, None), (503, "")]
    gone = brute_deletions(rows)
    assert gone[500] == {2, 3} and not gone[501] and sum(map(len, gone.values())) > 200
    want = {
        i: (t if not gone[i] else "\n".join(x for at, x in enumerate(t.split("\n")) if at not in gone[i]), len(gone[i])) for i, t in rows
    }
    for common in (10_000, 5):  # the same whether or not a passage counts as very common
        monkeypatch.setattr(line_dedup, "COMMON_WINDOWS", common)
        out = line_dedup.drop_repeated_lines(table(spark, rows)).select("row.doc_id", "text", "deleted_lines").collect()
        assert {r.doc_id: (r.text, r.deleted_lines) for r in out} == want
