"""Repeated lines, Merkle proofs and whitening against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglayers.llm import jobs, merkle, repeated_lines, whitening

WHITE = " \t\n\x0b\f\r"


@contextmanager
def settings(spark, **values):
    """Session settings for a block, with dots written as double underscores."""
    keys = {name.replace("__", "."): value for name, value in values.items()}
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def line_documents() -> list[tuple[int | None, str | None]]:
    draw = random.Random(4)
    stock = [f"line {k}" for k in range(40)] + ["", " ", "ÄRGER", "ärger"]
    docs = []
    for doc_id in range(120):
        lines = [draw.choice(stock[: 4 + doc_id]) for _ in range(draw.randint(0, 12))]
        # One line holds a third of all rows, in several spellings.
        lines += [draw.choice(["Same LINE", " same line\t", "same line\r"]) for _ in range(draw.randint(0, 8))]
        draw.shuffle(lines)
        docs.append((doc_id, "\n".join(lines)))
    return [*docs, docs[3], docs[3], (500, None), (501, ""), (502, "\n\n"), (None, "same line\nonly here"), (None, None), (7, "same line\nother text of the id")]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("least", [1, 2, 9])
def test_repeated_lines_match_brute_force(spark, keep_first, least):
    docs = line_documents()
    where = defaultdict(set)
    for doc_id, text in set(docs):
        for position, line in enumerate((text or "").split("\n")):
            where[key(line)].add((doc_id is not None, doc_id or 0, text or "", position))
    common = {k for k, places in where.items() if k and len({p[:3] for p in places}) >= least}
    firsts = {k: min((p[0], p[1]) for p in where[k]) for k in common}

    rows = spark.createDataFrame([(k, text, "kept", 5) for k, text in docs], "doc_id long, text string, keep string, document int")
    with settings(spark, spark__sql__adaptive__coalescePartitions__enabled="false", spark__sql__execution__arrow__maxRecordsPerBatch="7"):
        found = repeated_lines.drop_lines(rows, repeated_lines.keep_bitmaps(rows, least, keep_first=keep_first)).collect()
    assert len(found) == len(docs) and {(r.keep, r.document) for r in found} == {("kept", 5)}
    kept_firsts = defaultdict(int)
    by_row = defaultdict(list)
    for r in found:
        by_row[r.doc_id].append((r.text, r.n_dropped))
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stays = [line for line in lines if key(line) not in common]
        if not keep_first:
            want = text if len(stays) == len(lines) else "\n".join(stays)
            assert (want, len(lines) - len(stays)) in by_row[doc_id]
    if keep_first:
        for doc_id, text in {(r.doc_id, r.text) for r in found}:
            for line in (text or "").split("\n"):
                if key(line) in common:
                    kept_firsts[key(line)] += 1
                    assert (doc_id is not None, doc_id or 0) == firsts[key(line)]
        assert dict(kept_firsts) == dict.fromkeys(common, 1)


def test_lines_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.drop_lines(none, repeated_lines.keep_bitmaps(none)).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree, and each leaf's siblings to the left and right at every level."""
    paths, nodes, owners = [[] for _ in leaves], leaves, [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                sides = "".join(nodes[k] for k in run if k < at), "".join(nodes[k] for k in run if k > at)
                for leaf in owners[at]:
                    paths[leaf].append(sides)
        owners = [[leaf for at in run for leaf in owners[at]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_match_a_plain_tree(spark, fanout, monkeypatch):
    monkeypatch.setattr(merkle, "MOST_DESCENDANTS", 9)  # far nodes are copied in this small tree too
    sizes = {None: 5, "": 1, "a": 700, "b": 3, "é": 4, "z": 28}
    rows = [(f"{k % 90:02}", group, digest(str(group), str(k % 95))) for group, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*row, "mine") for row in rows], "id string, source string, leaf string, size string")
    with settings(spark, spark__sql__adaptive__coalescePartitions__enabled="false"):
        found = merkle.prove_rows(df, "leaf", "source", ["id"], fanout).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees, want = {}, []
    for group in groups:
        leaves = sorted((row[0], row[2]) for row in rows if row[1] == group)
        trees[group] = leaves, *plain_proofs([leaf for _, leaf in leaves], fanout)
    root, upper = plain_proofs([trees[group][1] for group in groups], fanout)
    for group, above in zip(groups, upper):
        leaves, subroot, paths = trees[group]
        want += [(row_id, group or "", group is None, leaf, subroot, path + above) for (row_id, leaf), path in zip(leaves, paths)]
    got = [(r.id, r.source or "", r.source is None, r.leaf, r.subroot, [tuple(x) for x in r.path]) for r in found]
    assert sorted(got) == sorted(want)
    assert {(r.root, r.folded, r["size"]) for r in found} == {(root, root, "mine")}


def test_manifest_of_odd_rows(spark, tmp_path):
    docs = [(1, "a\nb", "en", "x", 3), (2, None, None, None, None), (3, "", "de", "x", 0), (3, "", "de", "x", 0), (None, "é\n", "de", "x", 2)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_manifest(spark, str(tmp_path)).collect()
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves = {digest(*map(part, (k, source, lang, n, text))) for k, text, lang, source, n in docs}
    assert {r.leaf for r in rows} == leaves and len(rows) == 5 and len({r.root for r in rows}) == 1
    # Only a text with line ends can change, and only where the id's checksum is even.
    assert all(r.verified for r in rows if r.doc_id in (2, 3))


def test_proofs_of_an_empty_table(spark):
    none = spark.createDataFrame([], "id long, source string, leaf string")
    assert merkle.prove_rows(none, "leaf", "source", ["id"]).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 2, 2, 1, 1, 1], [1, 1 + 1e-9, 1 - 1e-7, 0.5, 1e-9], [2, 1, 0, 0], [0, 0], [7], [1] * 6])
def test_singular_values_and_vectors(values):
    draw = np.random.default_rng(len(values))
    turns = [np.linalg.qr(draw.normal(size=(len(values),) * 2))[0] for _ in range(2)]
    r = np.linalg.qr(turns[0] * values @ turns[1])[1]
    squares, vectors = whitening.decompose(r)
    assert squares == pytest.approx(np.sort(np.square(values))[::-1], rel=1e-12, abs=1e-14)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert r.T @ (r @ vectors) == pytest.approx(vectors * squares, abs=1e-12)


@pytest.mark.parametrize("whole", [True, False])
def test_whitening_matches_an_eigendecomposition(spark, whole):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 6)) @ np.diag([9, 7, 5, 3, 2, 1]) @ draw.normal(size=(6, 6)) * 50 + 1_000_000
    x[:130] = x[0]  # a third of the rows are alike
    x = np.floor(x) if whole else x
    kind = "long" if whole else "double"
    rows = [(k, [int(v) if whole else float(v) for v in row], 1) for k, row in enumerate(x)]
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [int(x[0, 0])] * 2 if whole else [1.0, 2.0], 1), (903, [], 1)] + ([] if whole else [(904, [float("nan")] * 6, 1), (905, [float("inf")] * 6, 1)])
    df = spark.createDataFrame(rows + odd, f"vec_id long, vector array<{kind}>, component int").repartition(9)
    usable = whitening.usable_vectors(df, "vector")
    fitted = whitening.fit_whitening(usable, "vector", components=4)
    found = whitening.whiten(usable, "vector", fitted).collect()
    assert len(found) == 4 * len(x) and fitted.count == len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    got = np.zeros((len(x), 4))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    want = ((x - x.mean(0)) @ vectors / np.sqrt(values))[:, :-5:-1]
    signs = np.sign((got * want).sum(0))
    assert got == pytest.approx(want * signs, abs=1e-6)
    assert whitening.identity_error(usable, "vector", fitted) < 1e-9


def test_factors_of_many_tasks_are_merged(spark):
    x = np.random.default_rng(3).normal(size=(300, 3))
    df = spark.createDataFrame([(row.tolist(),) for row in x], "vector array<double>").repartition(40)
    fitted = whitening.Whitening(300, x.sum(0), 0.0, np.zeros(0), np.zeros(0))
    factor = whitening._triangular_factor(df, fitted, merge=3)
    centred = x - x.mean(0)
    assert factor.T @ factor == pytest.approx(centred.T @ centred, abs=1e-9)


def test_whitening_without_variance(spark):
    kind = "vec_id long, vector array<double>"
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        usable = whitening.usable_vectors(spark.createDataFrame(rows, kind), "vector")
        fitted = whitening.fit_whitening(usable, "vector")
        assert whitening.whiten(usable, "vector", fitted).count() == 0 and whitening.identity_error(usable, "vector", fitted) == 0
