"""Manifest, nearest neighbours and spelling variants against brute force on
small rows made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import manifest, nearest, spelling


def test_manifest_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["b", "a", None, "ü", "a", "a"]), "é" * (i % 5) if i % 4 else None, i % 3) for i in range(700)]
    rows += [(1000, "one", "x", 1), (5, "a", "same place", 1), (5, "a", "same place", 1), (None, "a", "no place", None)]
    docs = spark.createDataFrame(rows, "id long, group string, text string, digest int")
    docs = docs.withColumn("row", manifest.row_digest("id", "group", F.upper("text")))
    proven = manifest.prove_rows(docs, ["id", "group", "text"], "group", "id", keep=("row", "text")).withColumn(
        "folded", manifest.fold(F.col("row.row"), F.col("path"))).withColumn("all", manifest.path_digest(F.col("path")))
    got = proven.collect()

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    leaf = lambda row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    def climb(nodes):
        """Root, and for each leaf the other digests on its way up."""
        paths, own = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for path, at in zip(paths, own):
                start = at // 8 * 8
                path.append((at - start, nodes[start:at] + nodes[at + 1:start + 8]))
            own = [at // 8 for at in own]
            nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        return nodes[0], paths

    groups, trees = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode())), []
    for group in groups:
        own = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    expected = sorted((leaf(r), subroot, [s for _, s in path + top])
                      for (own, subroot, paths), top in zip(trees, upper) for r, path in zip(own, paths))
    found = sorted((r["leaf"].hex(), r["subroot"].hex(), [[s["siblings"][k:k + 32].hex() for k in range(0, len(s["siblings"]), 32)]
                                                        for s in r["path"]]) for r in got)
    assert found == expected and {r["root"].hex() for r in got} == {root}
    for r in got:
        text = r["row"]["text"]
        assert (r["folded"] == r["root"]) == (text is None or text.upper() == text)
        assert r["all"].hex() == sha("".join(s["siblings"].hex() for s in r["path"]))
    assert manifest.prove_rows(docs.limit(0), ["id"], "group", "id").count() == 0


def test_cells_are_visited_in_order_of_their_sums():
    rng = np.random.default_rng(1)
    one, two, counts = rng.normal(size=9), rng.normal(size=7), rng.integers(0, 4, (9, 7))
    found = nearest.visit_cells(one, two, counts.tolist(), 50)
    order = sorted(((i, j) for i in range(9) for j in range(7) if counts[i, j]), key=lambda c: -one[c[0]] - two[c[1]])
    assert found == order[:len(found)]
    held = [counts[c] for c in found]
    assert sum(held) >= 50 > sum(held[:-1])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    x = np.concatenate([centres[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 12)) * 0.3, np.tile(centres[:1], (40, 1))])
    rows = [(i, [float(v) for v in row], "x", 1.0) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12]
    rows += [(2000 + i, v, "x", 1.0) for i, v in enumerate(odd)] + [rows[0], (None, rows[1][1], "x", 1.0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, first string, score double")
    got = nearest.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0 or vec_id is null"), k=7).toPandas()
    asked = np.arange(0, len(x), 10)
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    hits = 0
    assert set(got["query_id"]) == set(asked)
    for i, own in got.sort_values("rank").groupby("query_id"):
        line = scores[i // 10]
        assert own["rank"].tolist() == list(range(1, 8)) and own["vec_id"].is_unique
        assert np.allclose(own["score"], line[own["vec_id"]], rtol=1e-12)
        assert list(zip(-own["score"], own["vec_id"])) == sorted(zip(-own["score"], own["vec_id"]))
        # Equal vectors have equal scores only up to rounding in this comparison.
        hits += (own["score"] >= np.sort(line)[-7] - 1e-9).sum()
    assert hits >= 0.9 * 7 * len(asked)
    few = nearest.nearest_vectors(vectors.where("vec_id < 3"), vectors.where("vec_id < 5"), k=7).toPandas()
    assert few.groupby("query_id").size().tolist() == [2, 2, 2, 3, 3]
    assert nearest.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (len(a) == len(b) and a[i + 1:] == b[i + 1:] or len(a) + 1 == len(b) and a[i:] == b[i + 1:])


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    # Small parts, so that halves which many words share are cut into blocks.
    monkeypatch.setattr(spelling, "PART_LETTERS", 64)
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randrange(3, 8))) for _ in range(1500)] + ["x" * 3000] * 9 + ["x" * 2999] * 3
    words += ["colour"] * 40 + ["color"] * 12 + ["colr"] * 5 + ["colou"] * 6 + ["coler"] * 3 + ["𝒳colour"] * 3 + [None, "", "rare"]
    counts = {w: words.count(w) for w in set(words) if w and len(w) >= 4 and words.count(w) >= 2}
    expected = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        expected[word] = (form, n, len(others), counts.get(form))

    def last(word):
        return last(expected[word][0]) if expected[word][0] else word

    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    got = {r["word"]: r for r in spelling.group_variants(table, least_letters=4, least_count=2).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == expected
    assert all(r["root"] == last(w) for w, r in got.items()) and got["coler"]["root"] == "colour"
    assert spelling.group_variants(table.limit(0)).count() == 0
