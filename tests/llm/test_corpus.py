"""Corpus operators against brute force, round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loglayers.llm import (
    hnsw, hot_keys, inner_products, jobs, mixing, near_vectors, packing, quality, sharding, similar_text, token_matrix, tokens, url_rules, warc,
)
from loglayers.llm.components import connected_components, join_labels

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int, stock: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(stock, k=5)) for _ in range(count)]


def documents(spark, texts: dict[int | None, str | None]):
    return spark.createDataFrame([(k, v, "en", "web", len(v or "")) for k, v in texts.items()], DOCS)


def test_similar_documents_match_brute_force(spark):
    texts: dict[int | None, str | None] = {None: "row without an id", 900: None, 901: "", 902: " \n", 903: "two words", 904: "two words"}
    for base in range(30):
        own = words(base, 60)
        for version in range(4):
            changed = list(own)
            for k in range(version):
                changed[10 + 15 * k] = f"new{version}{k}"
            texts[base * 4 + version] = "  ".join(changed)
    texts[500] = texts[0]
    sets = {}
    for key, text in texts.items():
        found = (text or "").split()
        sets[key] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found and key is not None else set()
    rows = similar_text.similar_documents(documents(spark, texts), recall=0.99999).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mine = sets[row.doc_id]
        near = [k for k, s in sets.items() if k != row.doc_id and mine and s and len(mine & s) >= 0.8 * len(mine | s)]
        assert row.n_links == len(near), row
        assert row.class_id is None if row.doc_id is None else row.class_id <= min([row.doc_id, *near])
    kept = {r.doc_id for r in similar_text.one_of_each_class(documents(spark, texts)).collect()}
    assert {None, 0, 900, 901, 902, 903} <= kept and not {500, 904} & kept


def test_documents_are_dropped_by_id_and_text(spark):
    first, clean, other = (" ".join(words(seed, 60)) for seed in (1, 2, 3))
    near = first + " end"
    rows = [(1, first), (1, first), (2, near), (2, clean), (3, other), (3, other + " end"), (4, None), (4, None), (None, clean), (None, clean)]
    docs = spark.createDataFrame([(k, text, "en", "web", 1) for k, text in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in similar_text.one_of_each_class(docs).collect()]
    assert kept.count((1, first)) == kept.count((2, clean)) == kept.count((4, None)) == 1
    assert (2, near) not in kept and sum(k == 3 for k, _ in kept) == 1 and kept.count((None, clean)) == 2
    assert len(kept) == 6


def test_quality_rejects_one_text_and_not_the_other_under_its_id(spark):
    good = {k: " ".join(words(k, 50, "abcd")) for k in range(200)}
    poor = {k: " | ".join(words(k, 50, "wxyz")) for k in range(200, 300)}
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 300, 2)], "doc_id long, quality int")
    more = documents(spark, {k: " | ".join(words(k + 500, 50, "wxyz")) for k in range(1, 40, 2)})
    docs = documents(spark, good | poor).union(more)
    drawn = quality.select_by_quality(docs, labels, text_hashes=True).collect()
    kept, rejected = ({(r.doc_id, r.text_hash) for r in drawn if r.kept == side} for side in (True, False))
    assert len({k for k, _ in kept} & {k for k, _ in rejected}) > 10
    stayed = quality.keep_good(docs, labels).select("doc_id", F.xxhash64("text")).collect()
    assert sorted(map(tuple, stayed)) == sorted(kept)


def test_filters_keep_columns_with_clashing_names(spark):
    rows = [(k, " ".join(words(k, 30)), "en", "web", 1, "a", 2, "b") for k in range(4)]
    docs = spark.createDataFrame(rows, DOCS + ", text_hash string, id int, _text_hash string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for kept in (similar_text.one_of_each_class(docs), quality.keep_good(docs, labels)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_large_classes_are_compared_in_blocks(spark):
    own = words(1, 200)
    texts = {k: " ".join(own[:100] + [f"only{k}"] + own[100:]) for k in range(60)}
    rows = similar_text.similar_documents(documents(spark, texts), block_rows=8, recall=0.99999).collect()
    assert {(r.n_links, r.class_id) for r in rows} == {(59, 0)}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert similar_text.similar_documents(none).count() == 0
    assert quality.select_by_quality(none, labels).count() == 0
    assert mixing.mix_documents(none, none, {"en": 1.0, "de": 1.0}).count() == 0
    assert packing.pack_pieces(tokens.token_pieces(none, 64).drop("ids"), 64).count() == 0
    assert token_matrix.token_matrix(none, 64).count() == 0
    assert sharding.shard_documents(none, sharding.even_tree(1, 2, 2)).count() == 0


def test_banding_reaches_its_recall():
    bands, rows = similar_text.banding(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 64


def test_pieces_hold_the_tokenizer_ids_and_pack_without_gaps(spark):
    texts = {1: "Grüße, 你好!\n\n  it's 12", 2: None, 3: "", 4: " ".join(words(4, 90)), None: "no id", 6: "<|endoftext|> x"}
    pieces = tokens.token_pieces(documents(spark, texts), 32)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.piece))
    model = Tokenizer.from_file(tokens.default_vocabulary().replace(".tiktoken", ".json"))
    for key, text in texts.items():
        own = [r for r in rows if r.doc_id == key]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert ids.tolist() == [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
    placed = packing.pack_pieces(pieces.withColumn("crc", F.crc32("ids")).drop("ids"), 32).collect()
    assert sorted(r.crc for r in placed) == sorted(zlib.crc32(r.ids) for r in rows)
    ends: dict[int, int] = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 32 and len(ends) <= -(-sum(ends.values()) // 32) + 1


def test_very_long_white_space_has_the_tokenizer_ids(spark):
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 1_500_000}
    model = Tokenizer.from_file(tokens.default_vocabulary().replace(".tiktoken", ".json"))
    pieces = tokens.token_pieces(documents(spark, texts), 2048).orderBy("doc_id", "piece").collect()
    for key, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == key), "<u4")
        assert ids.tolist() == [*model.encode(text, add_special_tokens=False).ids, 0]
    assert token_matrix.token_matrix(documents(spark, texts), 2048).agg(F.sum(F.element_at("cumulative_lengths", -1))).first()[0] == len(pieces) * 2048 - sum(
        2048 - r.length for r in pieces
    )


def test_token_matrix_round_trip(spark):
    texts = {1: " ".join(words(1, 80)), 2: None, 3: "short", None: "no id"}
    found: dict[int | None, list] = {}
    for row in token_matrix.token_matrix(documents(spark, texts), 64).collect():
        ids, places = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(places) == 64
        for k, key in enumerate(row.doc_ids):
            a, b = row.cumulative_lengths[k : k + 2]
            assert places[a:b].tolist() == list(range(b - a))
            found.setdefault(key, []).append((row.starts[k], ids[a:b].tolist()))
    code = tokens.encoder(tokens.default_vocabulary())
    for key, text in texts.items():
        ids = [x for _, part in sorted(found[key]) for x in part]
        assert ids[-1] == 0 and code.decode(ids[:-1]) == (text or "")


def test_tightest_fit_matches_a_plain_search():
    draw = random.Random(3)
    lengths = [draw.randint(1, 50) for _ in range(400)]
    rooms: list[int] = []
    for size in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= size]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= size
        else:
            rooms.append(50 - size)
    assert len(token_matrix.best_fit_decreasing(lengths, 50)) == len(rooms)


def test_shards_are_numbered_and_grow_into_the_new_one(spark):
    docs = documents(spark, {k: f"é{k}" for k in range(4000)} | {None: None})
    rows = sharding.shard_documents(docs, sharding.even_tree(2, 2, 3), cell_rows=50).collect()
    by: dict[int, list[int]] = {}
    for row in rows:
        by.setdefault(row.shard, []).append(row.slot)
        assert row.grown_shard in (row.shard, 12)
    assert sorted(by) == list(range(12))
    assert all(sorted(slots) == list(range(len(slots))) and 230 < len(slots) < 440 for slots in by.values())
    assert 200 < sum(r.grown_shard == 12 for r in rows) < 420


def test_changed_weights_move_rows_only_into_the_heavier_region(spark):
    rows = spark.range(3000).select(
        sharding.shard_of([[[1, 1]], [[1, 1]]], "id").alias("a"), sharding.shard_of([[[1, 1]], [[1, 3]]], "id").alias("b")
    ).collect()
    assert all(r.b >= 2 for r in rows if r.a != r.b) and any(r.a != r.b for r in rows)


def test_quality_draw_separates_held_out_documents(spark):
    good = {k: " ".join(words(k, 50, "abcd")) for k in range(300)}
    poor = {k: " | ".join(words(k, 50, "wxyz")) for k in range(300, 400)}
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(0, 400, 2)] + [(9999, None)], "doc_id long, quality int")
    docs = documents(spark, good | poor | {None: None})
    kept = {r.doc_id for r in quality.select_by_quality(docs, labels, buckets=512).where("kept").collect()}
    assert len(kept & set(good)) >= 297 and len(kept & set(poor)) <= 2
    unlabelled = quality.select_by_quality(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == 401


def test_kth_largest_is_exact(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=500).round(1)] + [1e300, -1e9]
    df = spark.createDataFrame([(x,) for x in values], "x double")
    for k in (1, 2, 77, 502):
        assert quality.kth_largest(df, "x", k) == sorted(values, reverse=True)[k - 1]


def test_rates_meet_their_targets(spark):
    texts = [(k, " ".join(words(k, 40, "abcd" if k % 4 else "wxyz")), "en" if k % 4 else "de", "web", 1) for k in range(400)]
    docs = spark.createDataFrame([*texts, (None, None, None, None, None)], DOCS)
    mix = mixing.mix_documents(docs, docs, {"en": 0.5, "de": 0.5})
    shares = [mix.agg(F.sum(F.col("rate") * F.col("tokens") * F.col("membership")[k])).first()[0] for k in (0, 1)]
    assert shares[0] / sum(shares) == pytest.approx(0.5, abs=0.01)
    drawn = mixing.draw_mix(docs, mix)
    assert drawn.columns == docs.columns and drawn.select("doc_id").distinct().count() == 401


def test_sources_and_predicted_languages_meet_their_targets_together(spark):
    # A third of the rows come from one source.  Most texts mix the words of both languages.
    draw = random.Random(5)
    rows = []
    for k in range(2000):
        pure = draw.choice([0.0, 1.0, draw.random()])
        text = " ".join("".join(draw.choices("abcd" if draw.random() < pure else "wxyz", k=3)) for _ in range(20))
        rows.append((k, text, "en" if pure > 0.5 else "de", f"src{k % 20 if k % 3 else 0}", 1))
    docs = spark.createDataFrame([*rows, (3000, "no source", "en", None, 1), (3001, "no target", "en", "new", 1), (3002, None, None, "src1", 1)], DOCS)
    languages, sources = {"en": 0.5, "de": 0.5}, mixing.tempered_shares(docs.where("source != 'new'"), "source", 0.8)
    assert sum(sources.values()) == pytest.approx(1) and len(sources) == 20 and sources["src0"] < 0.36
    mix = mixing.mix_documents(docs, docs, languages, sources).cache()
    soft = mix.where("exists(slice(membership, 1, 2), x -> x > 0.001 and x < 0.999)").count()
    assert soft > 60 and mix.count() == 2003
    drawn = F.col("rate") * F.col("tokens")
    totals = mix.agg(*[F.sum(drawn * F.col("membership")[k]) for k in range(22)]).first()
    for reached, share in zip(totals, [*languages.values(), *sources.values()]):
        assert reached / sum(totals[:2]) == pytest.approx(share, abs=0.003)


def test_rates_are_the_least_squares_fit_where_targets_cannot_be_met(spark):
    draw = np.random.default_rng(8)
    members, tokens = draw.dirichlet([0.5] * 3, 60), draw.integers(1, 30, 60)
    targets, total, floor = np.array([0.9, 0.05, 0.05]), float(tokens.sum()), 0.6
    df = spark.createDataFrame([(k, int(n), m.tolist()) for k, (n, m) in enumerate(zip(tokens, members))], "doc_id long, tokens long, membership array<double>").coalesce(1)
    with pytest.warns(UserWarning, match="not met: a .* instead of 0.9"):
        found = np.array([r.rate for r in mixing.fit_rates(df, dict(zip("abc", targets)), floor, total, tolerance=3e-4).orderBy("doc_id").collect()])
    rates, effect = np.ones(60), members * tokens[:, None] / total
    for _ in range(200_000):
        rates = np.maximum(floor, rates - 5 * effect @ (rates @ effect - targets))
    error = lambda r: np.sum((r @ effect - targets) ** 2)
    assert found.min() >= floor and error(found) == pytest.approx(error(rates), rel=0.02)


def test_mixing_keeps_columns_with_clashing_names(spark):
    rows = [(k, f"word {k}", "en", "web", 1, 7, 8) for k in range(5)]
    docs = spark.createDataFrame(rows, DOCS + ", copies int, drawn int")
    mix = spark.createDataFrame([(1, 3), (2, 0), (3, 1)], "doc_id long, copies int")
    drawn = mixing.draw_mix(docs, mix)
    assert drawn.columns == docs.columns and sorted(map(tuple, drawn.collect())) == sorted([rows[0], *[rows[1]] * 3, rows[3], rows[4]])


def unit_rows(seed: int, count: int) -> np.ndarray:
    x = np.random.default_rng(seed).normal(size=(count, 16))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_near_vectors_match_brute_force(spark):
    base = unit_rows(0, 150)
    x = np.concatenate([base, base[:60] + 0.02 * unit_rows(1, 60), np.repeat(base[:1], 5, 0), base[1:2] + 0.05 * unit_rows(2, 80)])
    labels = [k % 2 if k >= 210 else k % 150 % 2 for k in range(len(x))]
    rows = [(k, v.tolist(), g) for k, (v, g) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, x[0].tolist(), None), (1005, [1.0], 1), (None, x[0].tolist(), 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for shard_rows in (1000, 64):
        found = {r.vec_id: r for r in near_vectors.near_vectors(df, shard_rows=shard_rows).collect()}
        unit = near_vectors.unit(x)
        links = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(x), dtype=bool)
        assert [found[k].n_links for k in range(len(x))] == links.sum(1).tolist()
        assert all(found[k].component_id == found[int(j)].component_id for k, j in zip(*np.nonzero(links)))
        assert all(found[k].kept and found[k].n_links == 0 for k in range(1000, 1006))


@pytest.mark.parametrize("size", [20, 2000])
def test_rare_links_are_found_where_the_graph_cannot_lead_to_them(size):
    x = unit_rows(0, size)
    queries = np.concatenate([unit_rows(1, 5000), x[-3:] + 0.02 * unit_rows(2, 3)])
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    graph = hnsw.Graph.stored(x, [np.full((size, 4), -1, np.int32)])  # no vector has neighbours
    ids, query_ids = np.arange(size), size + np.arange(len(queries))
    found = near_vectors.links_between(ids, np.ones(size, int), x, graph, query_ids, queries, 0.98, 0.9999)
    query, node = np.nonzero(queries @ x.T >= 0.98)
    assert len(query) >= 3
    assert found[found["links"] > 0]["id"].tolist() == sorted(set(query_ids[query]))
    assert found["links"].sum() == len(query)


def test_top_products_match_brute_force_with_ties(spark):
    x = np.random.default_rng(5).integers(-3, 4, (300, 6))
    rows = [(int(k), v.tolist()) for k, v in enumerate(x)] + [(400, None), (401, [1, None, 1, 1, 1, 1]), (None, [1] * 6), (402, [7])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found: dict[int, list] = {}
    result = inner_products.top_products(df, df.where("vec_id % 50 = 0"), 7, shard_rows=90, query_rows=2, block_rows=16)
    for row in result.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in range(0, 300, 50):
        best = sorted((-int(v @ x[query]), k) for k, v in enumerate(x) if k != query)[:7]
        assert found[query] == [(k, -s) for s, k in best]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow")], "host string, path string, verdict string"
    )
    urls = {
        "http://A.com/en/x?y": ("a.com", "/en/x", "a.com/en/", "block"),
        "https://w.A.com/en/": ("w.a.com", "/en/", "w.a.com/en/", "allow"),
        "http://xa.com/en/": ("xa.com", "/en/", "com/", "allow"),
        "http://a.com?/en/": ("a.com", "", None, "deny"),
        "http://a.org/#/": ("a.org", "/", None, "deny"),
        "a.com/en/": ("", "", None, "deny"),
        None: ("", "", None, "deny"),
    }
    pages = spark.createDataFrame([(k % 6, url) for k, url in enumerate(urls)], "page_id long, url string")
    rows = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, "deny").collect()}
    assert rows == {(k % 6, *want) for k, want in enumerate(urls.values())}


@pytest.mark.parametrize("few", [256, 3])
def test_urls_match_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(hot_keys, "FEW_ROWS", few)  # with 3, common addresses are broadcast
    draw = random.Random(6)
    rules = {(host, path): draw.choice(["allow", "block"]) for host in ("com", "a.com", "b.a.com", "net") for path in ("/", "/en/", "/en/x") if draw.random() < 0.7}
    urls = [f"http://{draw.choice(['a.com', 'B.a.com', 'c.b.a.com', 'xa.com', 'net', 'org'])}{draw.choice(['', '/', '/en', '/en/', '/en/xy', '/en/?q=/en/x'])}" for _ in range(300)]
    pages = spark.createDataFrame([(k, url) for k, url in enumerate([*urls, *[None] * 200])], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")).collect()
    assert len(found) == 500
    for row in found:
        url = [*urls, *[None] * 200][row.page_id]
        host, _, path = (url or "://").split("://")[1].partition("/")
        host, path = host.lower(), f"/{path}".split("?")[0] if "/" in (url or "")[7:] else ""
        fits = [(len(h + p), len(h), v, h + p) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want = max(fits, default=(0, 0, "allow", None))
        assert (row.host, row.path, row.verdict, row.rule) == (host, path, *want[2:]), url


@pytest.mark.parametrize("few", [256, 3])
def test_components_with_a_hub_match_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(hot_keys, "FEW_ROWS", few)
    draw = random.Random(7)
    edges = [(500, k) for k in range(0, 900, 3)] + [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(250)]
    labels = join_labels(np.arange(1400), *np.array(edges).T)
    rows = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    touched = {k for edge in edges if edge[0] != edge[1] for k in edge}
    assert {(r.node, r.component) for r in rows} == {(k, labels[k]) for k in touched} and len(rows) == len(touched)


@pytest.mark.parametrize("few", [256, 3])
def test_archives_match_brute_force(spark, monkeypatch, tmp_path, few):
    monkeypatch.setattr(hot_keys, "FEW_ROWS", few)
    draw = random.Random(8)
    pages = {k: draw.choice([None, "", "common", "é" * draw.randrange(5), f"own {k}"]) for k in draw.sample(range(1000), 200)}
    df = spark.createDataFrame([(k, f"http://x/{k}", html) for k, html in pages.items()], "page_id long, url string, html string")
    index = warc.write_archives(df, tmp_path.as_uri(), least_bytes=3)
    records = warc.read_records(index, tmp_path.as_uri(), task_bytes=4000)
    assert records.select(F.spark_partition_id()).distinct().count() > 5  # tasks follow the archives' bytes
    first = {html or "": min(k for k, other in pages.items() if (other or "") == (html or "")) for html in pages.values()}
    for row in records.collect():
        payload = (pages[row.page_id] or "").encode()
        target = first[payload.decode()] if len(payload) >= 3 else row.page_id
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if target == row.page_id else ("revisit", target))


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://x/\r\nA: b", "same"), (3, None, "same"), (7, "http://y", None), (8, "http://y", ""), (9, "u", "é\r\n\r\n" * 50)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, tmp_path.as_uri())
    assert index.count() == 5
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(index, tmp_path.as_uri()).collect()}
    assert rows == {5: (4, "revisit", 3), 3: (4, "response", None), 7: (0, "response", None), 8: (0, "revisit", 7), 9: (300, "response", None)}
    some = warc.read_records(index.where("url = 'u'"), tmp_path.as_uri()).collect()
    assert [r.page_id for r in some] == [9]
