"""The corpus operators against plain computations, on small rows with odd cases and on a test table."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from uptake.llm import (
    components,
    decontamination,
    exact_dedup,
    language_id,
    lattice_lm,
    mixing,
    near_dedup,
    postings,
    secret_scan,
    sharding,
    substring_dedup,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def _odd_rows():
    """Invented texts: empty, null, very long, repeated, nearly equal, with rare characters."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeéñ") for _ in range(rnd.randint(1, 6))) for _ in range(300)]
    base = [rnd.choice(vocabulary) for _ in range(120)]
    texts = [None, "", " \t\n", "one", "A  b\tC", "a b c", "é" * 9, " ".join(rnd.choice(vocabulary) for _ in range(60_000)), " ".join(base)]
    for i in range(30):
        words = list(base)
        for _ in range(i % 6):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        texts.append(rnd.choice(["", " "]) + " ".join(words))
    texts += [" ".join(base[10:60]) + " " + " ".join(rnd.choice(vocabulary) for _ in range(40)) for _ in range(5)]
    return [(i, t, "en", ["b", "a", None][i % 3], "x", 1) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, id string, bucket int"


@pytest.fixture(scope="module")
def rows():
    return _odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_copies(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    duckdb.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    expected = duckdb.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.document_copies(spark, str(tmp_path)).collect())) == sorted(expected)


def test_passages_removed(docs, rows):
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert any(x[1] for x in expected.values())
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.without_repeats(docs).collect()} == expected
    # Repeated rows are one document and don't count as repeats of themselves.
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.without_repeats(docs.union(docs)).collect()} == expected


def _sentence(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.mark.parametrize("shared", [None, 7])
def test_passages_of_texts_that_share_an_id(spark, shared):
    # Invented texts: the second one repeats the first 20 words of document -1, the third repeats nothing.
    first, second, third = _sentence("a"), _sentence("a", 20) + " " + _sentence("b"), _sentence("c", 60)
    table = spark.createDataFrame([(-1, first), (shared, second), (shared, third)], "doc_id long, text string")
    got = {r["text"]: r["n_removed"] for r in substring_dedup.without_repeats(table).collect()}
    left = _sentence("a", 0) + " ".join(first.split()[20:])
    # A null id comes before -1, so there the later copy is the one in document -1.
    assert got == ({second: 0, third: 0, left: 20} if shared is None else {first: 0, third: 0, _sentence("b"): 20})


def test_near_duplicates(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        w = WORD.findall(lower(text))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    expected = {doc: (len(sets[doc]), root[doc], root[doc] == doc) for doc in sets}
    assert sum(not x[2] for x in expected.values()) > 10
    assert {r[0]: tuple(r)[1:] for r in near_dedup.group_similar(docs).collect()} == expected


@pytest.mark.parametrize("shared", [None, 7])
def test_near_duplicates_that_share_an_id(spark, shared):
    # Invented texts: two pairs of near copies and one text of its own, all under one id.
    texts = [_sentence("a"), _sentence("a") + " x", _sentence("b"), _sentence("b") + " x", _sentence("c")]
    table = spark.createDataFrame([(shared, t) for t in texts], "doc_id long, text string")
    kept = near_dedup.group_similar(table).filter("kept").collect()
    assert len(kept) == 3 and {r["component_id"] for r in kept} == {shared}


def test_near_duplicates_at_the_threshold(spark):
    # Invented texts with a similarity of exactly 0.75, whose long signatures agree on 254 of 384 values only.
    words = [f"41750-{i}" for i in range(39)]
    texts = [" ".join(words), " ".join([*words[:34], "x", *words[35:]])]
    got = near_dedup.group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


@pytest.mark.parametrize("block", [16, 4096])
def test_long_lists_are_compared_in_blocks(spark, block):
    n = 300
    root = {i: 1000 + i % 3 if i % 50 == 0 else 7 for i in range(n)}
    posted = spark.createDataFrame([(0, 1, i, 50, 1, b"") for i in range(n)], "bucket int, key long, id long, n long, typical long, bits binary")
    same = bytes(8 * near_dedup.PARITY_WORDS), bytes(near_dedup.COMPARED)
    sets = spark.createDataFrame([(i, *same) for i in range(n)], "id long, parity binary, compared binary")
    roots = spark.createDataFrame(list(root.items()), "node long, root long")
    got = near_dedup._between_components(posted, roots, sets, 4, block).collect()
    assert sorted(map(tuple, got)) == [(a, b) for a in range(n) for b in range(a + 1, n) if root[a] != root[b]]


def test_parity_sketches_bound_the_difference_of_sets():
    texts = ["", "a b c d e f g h", "a b c d e f g x", " ".join(map(str, range(3000))), None, " ".join(map(str, range(5, 3005)))]
    text, hashes = near_dedup.shingles(pa.array(texts))
    sketches = near_dedup.parities(text, hashes, len(texts))
    sets = [set(hashes[text == i].tolist()) for i in range(len(texts))]
    assert not sketches[[0, 4]].any()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            flipped = int(np.bitwise_count(sketches[i] ^ sketches[j]).sum())
            assert flipped <= len(a ^ b) and flipped % 2 == len(a ^ b) % 2


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    found = components.components(spark.createDataFrame(chain + star + [(200, 200)], "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_benchmark_hits(spark, docs, rows):
    texts = {r[0]: r[1] for r in rows}
    items = [(1, " ".join(texts[8].split()[20:45])), (1, " ".join(texts[8].split()[20:45])), (2, None), (3, "?!"), (4, "B, c"), (5, "no such words here at all, not in this corpus")]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = ALNUM.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    expected = {}
    for doc, text in texts.items():
        w, hit, found = ALNUM.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        if hit:
            expected[doc] = (hit, found)
    got = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    keys = {r["key"]: r["doc_id"] for r in docs.select("doc_id", postings.row_key("doc_id", "text").alias("key")).collect()}
    assert {keys[r["row_key"]]: ({i for s, n in r["spans"] for i in range(s, s + n)}, set(r["items"])) for r in got} == expected


def test_short_items_only_match_whole(spark, monkeypatch):
    # Invented texts without ids: one holds the one-word item, the others share words with the long one.
    long = _sentence("w", 12)
    texts = ["rare word", "clean words only", " ".join(long.split()[:6]), long + " more"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    items = spark.createDataFrame([(1, "rare"), (2, long)], "item_id long, text string")
    candidates = []
    kept = decontamination.stored
    monkeypatch.setattr(decontamination, "stored", lambda df, purpose: candidates.append((purpose, kept(df, purpose))) or candidates[-1][1])
    got = {tuple(r["items"]) for r in decontamination.benchmark_hits(docs, items).collect()}
    assert got == {("1",), ("2",)}
    assert dict(candidates)["benchmark-candidates"].count() <= 3  # the clean text isn't even looked at


def test_secrets(spark):
    # Invented credentials.
    key = "AKIA" + "Q7" * 8
    texts = [f"é password: hunter22 {key}", "token=abc", "TOKEN = 'abcdef-1'", "0123456789abcdef" * 2, None, "", "secret=password=abcdefgh", "api_key:" + "f" * 30, "pass word akia"]
    got = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for doc, spans in got:
        text, expected = texts[doc] or "", []
        for order, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, text, rule.flags):
                if len(m[rule.group]) >= rule.least:
                    expected.append((m.start(), order, rule.kind, m.end()))
        assert [tuple(s) for s in spans] == [(kind, start, end) for start, _, kind, end in sorted(expected)]
    assert sum(len(r["spans"]) for r in got) == 7
    assert secret_scan.trigram_query(secret_scan.RULES[2]) == []


def test_url_rules(spark, tmp_path):
    urls = ["http://A.Example.org/es/x?q#f", "https://example.org/en/12", "https://notexample.org/en/1", "http://x.com/de/", "http://x.com", "x.org/", None, "ftp://org/", "http://x.net/de/a", "http://x.com:80/fr/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    duckdb.execute(f"CREATE OR REPLACE VIEW pages AS SELECT * FROM '{tmp_path}/pages.parquet/*.parquet'")
    expected = {r[0]: r[1:] for r in duckdb.sql(url_filter.URL_RULES_SQL).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in expected.items()}
    assert all(v[3] == (expected[k][3] or v[3]) and v[3] in ("allow", "block") for k, v in got.items())


def test_url_classifier_learns(spark):
    labelled = [(f"host{i}.net", f"/{'casino' if i % 2 else 'library'}/{i}", "block" if i % 2 else "allow") for i in range(60)]
    pages = [(i, f"http://other{i}.io/{'casino' if i % 2 else 'library'}/z") for i in range(20)]
    got = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), (), spark.createDataFrame(labelled, "host string, path string, verdict string"))
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in got.collect())


def test_url_classifier_counts_an_address_once(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 60)
    labelled = [(f"host{i}.net", f"/{'casino' if i % 2 else 'library'}/{i}", "block" if i % 2 else "allow") for i in range(60)] * 60
    pages = [(i, f"http://other{i}.io/{'casino' if i % 2 else 'library'}/z") for i in range(20)]
    got = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), (), spark.createDataFrame(labelled, "host string, path string, verdict string"))
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in got.collect())


def test_language_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r[0]: r[1] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang").collect()}
    held = [r for r in language_id.document_languages(spark, folder).collect() if r["held_out"]]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 and 0 <= r["score"] <= 1 for r in held)
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in held) > 0.98 * len(held)


def test_language_without_letters(spark):
    texts = spark.createDataFrame([(1, None), (2, "12 ?"), (3, "words"), (4, "éé")], "doc_id long, text string")
    model = language_id.Model(["aa"], language_id.codewords(1), *[language_id.np.zeros(s, "f4") for s in ((language_id.FEATURES, 1), 1)])
    assert {r[0]: r[1] for r in language_id.identify(texts, model).collect()} == {1: "und", 2: "und", 3: "aa", 4: "aa"}
    assert {r[1] for r in language_id.identify(texts, None).collect()} == {"und"}


def test_word_lattice_sums_all_segmentations():
    pieces = ["<unk>", "</s>", *(f"<0x{i:02X}>" for i in range(256)), "▁", "▁a", "a", "b", "ab", "▁ab"]
    counts = lattice_lm.np.arange(len(pieces), dtype=float)
    model = lattice_lm.Lattice(pieces, counts)
    p = {x: (c + 1) / (counts.sum() + len(counts)) for x, c in zip(pieces, counts)}

    def total(text):
        if not text:
            return 1.0
        found = sum(p[x] * total(text[len(x) :]) for x in pieces[258:] if text.startswith(x))
        return found or math.prod(p[f"<0x{b:02X}>"] for b in text[0].encode()) * total(text[1:])

    for word in ("a", "abab", "bab", "aéb"):
        assert model.word(word) == pytest.approx(math.log(total("▁" + word)))


def test_likelihood_base_counts(spark, docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice_lm.VOCABULARY), "rb") as file:
        got = lattice_lm.score_documents(docs, docs["doc_id"] % 3 != 0, file.read()).collect()
    tokens = {r[0]: [*WORD.findall(lower(r[1])), None] for r in rows}
    counts = collections.Counter(t for doc, own in tokens.items() if doc % 3 for t in own)
    n = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own))
        assert r["score"] < 0


def test_last_shard_of_a_large_table(spark):
    # 600 MB of text, and tiny rows whose keys come after all others.
    texts = spark.range(800).select("id", F.repeat(F.concat(F.lit("x"), F.col("id")), 200_000).alias("text"))
    large = texts.filter(F.xxhash64("text") < F.xxhash64(F.lit(""))).select(F.col("id").alias("doc_id"), "text")
    tiny = spark.range(5000).select((F.col("id") + 1000).alias("doc_id"), F.lit("").alias("text"))
    both = large.unionByName(tiny)
    assert {r[0] for r in sharding.place(both).select("shard").distinct().collect()} == set(range(24))
    assert {r[0] for r in sharding.assign(both).select("shard").distinct().collect()} == set(range(24))


def test_shards(docs):
    both = docs.union(docs)  # repeated rows count each
    rows = sharding.place(both, 5).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert len(rows) == both.count()
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    assert all(abs(sum(r["size"] for r in own) - total / 5) <= largest for own in shards.values())
    one = {r["doc_id"]: r["shard"] for r in sharding.place(docs, 5).collect()}
    assert {r["doc_id"]: r["shard"] for r in sharding.assign(docs, 5).collect()} == one


def test_mix(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = mixing.take_copies(table).toPandas()
    source = dict(table.select("doc_id", "source").collect())
    by = got.assign(source=got.doc_id.map(source), taken=got["size"] * got.copies).groupby("source")
    taken, target, size, largest = by.taken.sum(), by.target.first(), by["size"].sum(), by["size"].max()
    assert target.sum() == pytest.approx(1.5 * size.sum())
    weights = dict(zip(sorted(size.index), [3, 1, 2] * len(size)))
    levels = {round(target[s] / weights[s], 6) for s in size.index if target[s] < 2 * size[s] - 1e-6}
    assert len(levels) == 1 and all(2 * size[s] / weights[s] <= max(levels) + 1e-6 for s in size.index if target[s] >= 2 * size[s] - 1e-6)
    assert ((taken - target).abs() <= largest).all() and got.copies.between(0, 2).all()
    again = mixing.take_copies(table.repartition(7)).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))


def test_mix_takes_all_parts_of_the_order_alike(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    rows = mixing.take_copies(docs, weights=[1], share=0.3).select("doc_id", "copies").collect()
    ids, copies = np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows])
    place = mixing.words.mix(ids ^ mixing.words.mix(np.array([1], np.uint64)))
    rates = [copies[part].mean() for part in np.array_split(np.argsort(place), 4)]
    assert abs(copies.mean() - 0.3) < 0.001 and max(rates) - min(rates) < 0.07


def test_mix_rounds_in_a_tree(docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 3)
    got = mixing.take_copies(docs.filter("doc_id <> 7")).toPandas()
    assert len(got) == docs.count() - 1
    assert (got["size"] * got.copies).sum() == pytest.approx(got.drop_duplicates("source_size").target.sum(), abs=3 * int(got["size"].max()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice_lm.VOCABULARY), "rb") as file:
        scores = lattice_lm.score_documents(none, none["doc_id"] > 0, file.read())
    results = [
        exact_dedup.mark_copies(none),
        substring_dedup.without_repeats(none),
        near_dedup.group_similar(none),
        decontamination.benchmark_hits(none, items),
        secret_scan.find_secrets(none),
        url_filter.judge(spark.createDataFrame([], "page_id long, url string"), url_filter.PAGE_RULES),
        language_id.identify(none, language_id.train(none)),
        sharding.assign(none),
        mixing.take_copies(none),
        scores,
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages(spark, docs, tmp_path):
    corpus = pytest.importorskip("corpus_pipeline")
    docs.withColumn("copies", docs["doc_id"]).union(docs.limit(3).withColumn("copies", docs["doc_id"])).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "copies", "shard"]
    left = {r["doc_id"] for r in out.collect()}
    assert not left & {0, 1, 2, 4, 5}  # without letters, or with benchmark text


@pytest.mark.parametrize("shared", [None, 7])
def test_pipeline_judges_texts_that_share_an_id(spark, tmp_path, shared):
    corpus = pytest.importorskip("corpus_pipeline")
    # Invented texts: one without letters, one with benchmark text, two near copies, two clean ones.
    texts = ["1 2 3", "bench mark item", _sentence("a"), _sentence("a") + " x", _sentence("b"), _sentence("c")]
    docs = spark.createDataFrame([(shared, t, "en", "s") for t in texts], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, "bench mark item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = {r["text"] for r in docs.collect()}
    assert len(left) == 3 and left & set(texts[2:4]) and left > set(texts[4:])
    mixed = [r["text"] for r in corpus.mixed_sources(spark, docs, str(tmp_path)).collect()]
    sizes = {r["text"]: len(r["text"].split()) for r in docs.collect()}
    assert abs(sum(sizes[t] for t in mixed) - 1.5 * sum(sizes.values())) <= max(sizes.values())
    assert set(mixed) == left


def test_pipeline_keeps_unlabelled_texts(spark, tmp_path):
    corpus = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(1, "some words", None), (2, "éé", None), (3, "1 2 ?", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus.known_language(spark, docs, str(tmp_path)).collect()} == {1, 2}
