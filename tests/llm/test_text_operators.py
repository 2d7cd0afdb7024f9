"""Text operators against brute force on small rows made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, packing, passages, quality, rules, set_join, url_filter, vector_join, warc
from tidemark.llm.components import connected_components
from tidemark.llm.hashing import hash_windows, hash_words

# Names of extra columns that the operators use inside.
EXTRA = "id long, text string, source string, lang string, start int, doc string, size int, label int"


def documents(spark, texts, ids=None):
    rows = [(i, t, f"s{k % 3}" if k % 7 else None, None, 1, "x", 2, 3)
            for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, EXTRA)


def prose(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base, shared = prose(rng, 400), prose(rng, 70)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in range(20, 380, 30)]
    return ([None, "", "  \n", "one", "ONE", "two words", base, base, base.upper(), "é " * 60, "a b c " * 40]
            + near + [prose(rng, 30) + " " + shared + " " + prose(rng, 30) for _ in range(6)]
            + [prose(rng, rng.randrange(5, 300)) for _ in range(30)])


def test_hashes_do_not_depend_on_chunks():
    long = (b"word " * 5 + b"other\t") * 60_000
    (_, whole, _), = hash_words([long])
    (_, part, _), = hash_words([long[:31 * 10]])
    assert len(whole) == 360_000 and (whole[:60] == part[:60]).all()
    assert len(hash_windows(whole[:3], 4)) == 0 and len(hash_windows(whole[:4], 4)) == 1


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    part = list(range(80))
    for _ in part:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    expected = {n: part[n] for a, b in links if a != b for n in (a, b)}
    assert dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect()) == expected


@pytest.mark.parametrize("length,percent,block", [(3, 90, 4000), (5, 80, 4000), (5, 80, 4)])
def test_similar_documents_equal_brute_force(spark, texts, length, percent, block, monkeypatch):
    monkeypatch.setattr(set_join, "_BLOCK_SKETCHES", block)
    monkeypatch.setattr(set_join, "_BLOCK_SETS", min(block, set_join._BLOCK_SETS))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    part = list(range(len(texts)))
    links = [(a, b) for a in part for b in part if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(5):
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    got = set_join.similar_documents(documents(spark, texts), length, percent, id_col="id")
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == \
        {i: (len(sets[i]), part[i]) for i in range(len(texts))}


def test_joined_copies_are_not_compared_again(spark):
    def rows(copies):
        """Rows of a group of joined copies and 50 other sets."""
        met = spark.range(copies + 50).selectExpr("0L as centre", "id", "100L as size", f"if(id < {copies}, 0, id) as part")
        return set_join._open_pairs(met, set_join._text_blocks).count()

    assert rows(40_000) < 2.5 * rows(20_000)
    joined = spark.range(9000).selectExpr("0L as centre", "id", "100L as size", "0L as part")
    assert set_join._open_pairs(joined, set_join._text_blocks).isEmpty()


def test_repeats_are_cut_like_by_brute_force(spark, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                covered[k:k + 50] = [True] * 50
        expected[i] = b" ".join(w for w, c in zip(words, covered) if not c).decode()
    got = passages.cut_repeats(documents(spark, texts), id_col="id").select("doc.id", "doc.start", "cut.*").collect()
    assert {r["id"]: r["text"] for r in got} == expected
    assert all(r["n_removed"] == sum(s["end"] - s["first"] for s in r["spans"]) and r["start"] == 1 for r in got)


def test_packing_round_trip(spark, texts):
    vocabulary = packing.read_vocabulary()
    tokenizer = packing.WordEncoder(vocabulary).tokenizer
    texts = texts + ["it's 42 <|endoftext|>, ÉTÉ Σ\u00a0x\u0301!" * 30]
    pieces = packing.pack_documents(documents(spark, texts), vocabulary, capacity=64, id_col="id").toPandas()
    for i, own in pieces.sort_values("start").groupby("id"):
        ids = np.frombuffer(b"".join(own["tokens"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert set(pieces["id"]) == set(range(len(texts)))


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.array([random.Random(i).randrange(0, 11) for i in range(60)])
    room, expected = [], {}
    for i in np.argsort(-sizes, kind="stable"):
        at = next((k for k, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [10] * (at == len(room))
        expected[i] = at, 10 - room[at]
        room[at] -= sizes[i]
    bins, offsets = packing.first_fit_decreasing(sizes, 10)
    assert {i: (bins[i], offsets[i]) for i in range(60)} == expected


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    # Small archives, so that streams and normalised ones are closed in between.
    monkeypatch.setattr(warc, "STREAM_BYTES", 3000)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    html = ["<p>" + "x" * 200, None, "short", "short", "<p>" + "x" * 200, "é\r\n\r\nWARC/1.1\r\n\r\n" * 20, "<p>" + "x" * 200]
    html += ["y" * 300_000, prose(random.Random(1), 40_000)]
    urls = ["http://a/", None, "http://b/\r\nX: y", "http://c/ d", "http://e/", "http://f/", "http://g/", "http://h/", "http://i/"]
    pages = spark.createDataFrame([(*row, "x", 1) for row in zip(range(1, 10), urls, html)],
                                  "page_id long, url string, html string, digest string, id int").coalesce(2)
    warc.write_streams(warc.archive_records(pages), f"{tmp_path}/streams")
    warc.normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/new")
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/new").collect()}
    for i, text in enumerate(html, 1):
        data, r = (text or "").encode(), got[f"<urn:page:{i}>"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["type"], r["refers_to"]) == (("revisit", "<urn:page:1>") if i in (5, 7) else ("response", None))
        assert r["payload"] == (None if i in (5, 7) else data)
    index = warc.read_index(spark, f"{tmp_path}/new")
    assert index.count() == 9 and index.select("archive").distinct().count() > 2
    some = warc.read_archives(spark, f"{tmp_path}/new", index.where("uri like 'http://_/'"))
    assert {r["record_id"]: r for r in some.collect()} == {k: r for k, r in got.items() if r["uri"] and len(r["uri"]) == 9}
    for file in tmp_path.glob("new/kind=records/*/part-*"):
        data, members = file.read_bytes(), 0
        while data:
            engine = zlib.decompressobj(31)
            assert engine.decompress(data)[:8] in (b"WARC/1.1", b"") and engine.eof
            data, members = engine.unused_data, members + 1
        assert members >= 2


def test_no_pages_give_no_records(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0


def test_urls_are_judged_like_by_brute_force(spark):
    listed = [("org", "/", "allow"), ("b.org", "/x", "block"), ("com", "/f/", "block"), ("com", "/f/g", "allow")]
    urls = [None, "", "org/", "http://org", "http://ORG/", "x://a.b.org/x?/y", "x://a.b.org/y", "x://ab.org/x",
            "x://c.com/f/#g", "x://c.com/f/gh", "x://com?/f/", "x://y://org/", "x://../f/"]
    urls += [f"http://{h}.com/f/{i}" for i in range(200) for h in "ab"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "none"
        rest = url.split("://", 1)[1]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host):].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in listed if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "none")))

    got = url_filter.judge_urls(pages, url_filter.rule_table(spark, listed), default="none").collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == {i: judge(u) for i, u in enumerate(urls)}


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(["a", "b", "b", "b", None])) for i in range(3000)]
    rows += [(-1, None, "a"), (-2, "", "z")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string").repartition(7)).toPandas()
    assert got.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()
    by = got.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "source_size": "first", "size": "sum"})
    assert (by["source_size"] == by["size"]).all() and abs(by["target"].sum() - by["size"].sum()) < 1
    assert ((by["taken"] - by["target"]).abs() <= 80).all() and (got["taken"] <= 3 * got["size"]).all()
    assert by.loc["a", "target"] == pytest.approx(min(3 * by.loc["a", "size"], by.loc["a", "target"]))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(6, 20))
    x = np.concatenate([base, base[0] + rng.normal(size=(40, 20)) * 0.15, base[1:3] * 2, base[1:3], rng.normal(size=(50, 20))])
    rows = [(i, [float(v) for v in row], i % 2 if i > 80 else 1) for i, row in enumerate(x)]
    n = len(rows)
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [1.0, 2.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 10, rows[0][1], None)]
    got = {r["vec_id"]: r for r in vector_join.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:n]])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    assert [got[i]["n_links"] for i in range(n)] == near.sum(axis=1).tolist()
    part = np.arange(n)
    for _ in range(10):
        part = np.minimum(part, np.where(near, part, n).min(axis=1))
    assert [got[i]["component_id"] for i in range(n)] == part.tolist()
    assert all(got[r[0]]["n_links"] == 0 and got[r[0]]["kept"] for r in rows[n:])


def test_rule_statistics_equal_brute_force(spark, texts):
    texts = texts + ["a line\nb\na line\n\n\na line\n#$ é|", "x y z " * 30]
    got = {r["id"]: r for r in rules.judge_texts(documents(spark, texts), id_col="id").collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = text.encode().split()
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        inside = {k + j for k, own in enumerate(windows) if windows.count(own) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert tuple(got[i])[1:6] == (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text),
                                      len(lines) - len(set(lines)), len(inside))
        assert got[i]["base_failed"] == (len(w) < 20 or 100 * len(inside) > 30 * len(w))


def test_language_model_learns_and_rejects(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "oi", "que"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(rng.choices(sorted(sounds), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 300"))
    got = language.identify(docs.where("doc_id >= 300"), model).join(docs, "doc_id")
    assert got.where("lang_pred = lang").count() >= 98
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_quality_model_finds_bad_passages(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, 300).split()
        if i % 3 == 0:
            words[100:180] = ["BUY!!"] * 80
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int").where("doc_id < 400"))
    got = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    assert np.mean([(got[i] >= 0.5) == label for i, label in labels if i >= 400]) > 0.95
    assert got[900] == got[901] and 0 <= got[900] <= 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert set_join.similar_documents(empty).count() == 0
    assert passages.cut_repeats(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert rules.judge_texts(empty).count() == 0
    assert packing.pack_documents(empty, packing.read_vocabulary()).count() == 0
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.CRAWL_RULES)).count() == 0
