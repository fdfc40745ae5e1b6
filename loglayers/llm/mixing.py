"""Mixing documents so that expected tokens per domain meet target weights.

A classifier taught by a labelled table gives each document a probability for
each domain; a column may state further ones, such as its source.  Projected
gradient descent then finds how often each document should be drawn: the
least-squares fit of the expected token totals to the targets, over rates that
may not fall below a floor.  Everything runs as DataFrame operations; the
driver sees only totals per domain.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglayers.session import checkpoint_root


def _words(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), r"\s+")


def _numbers(values: np.ndarray) -> Column:
    """A constant array, written as one literal."""
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def _dot(values: Column, numbers: np.ndarray) -> Column:
    """The sum of products with constant numbers; steps that differ in them alone share their compiled code."""
    products = F.zip_with(values, _numbers(numbers), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def word_evidence(labelled: DataFrame, domains: list[str], text_col: str, domain_col: str, buckets: int) -> np.ndarray:
    """Log probability of each word bucket (column) in each domain (row), from labelled texts."""
    bucket = F.pmod(F.hash("word"), F.lit(buckets)).alias("bucket")
    counted = (
        labelled.select(domain_col, F.explode(_words(text_col)).alias("word"))
        .groupBy(domain_col, bucket)
        .count()
        .toPandas()  # one row a domain and bucket
    )
    counts = np.ones((len(domains), buckets))
    counts[[domains.index(d) for d in counted[domain_col]], counted["bucket"]] += counted["count"]
    return np.log(counts / counts.sum(1, keepdims=True))


def domain_posteriors(
    docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str, text_col: str, domain_col: str,
    keep: tuple[str, ...] = (), buckets: int = 4096, most_labelled: int = 10_000, independent_words: int = 20,
) -> DataFrame:
    """The id, the ``keep`` columns, ``tokens`` (words) and ``posterior``, a probability for each of ``domains``.

    ``labelled`` has ``text_col`` and ``domain_col``; about ``most_labelled``
    of its rows at most, picked by hash, teach a naive Bayes classifier on
    hashed words.  Neighbouring words repeat each other's evidence, so a text
    counts as ``independent_words`` words at most; texts of mixed domains
    thereby get mixed posteriors.  A text without words is in all domains
    alike, and so is every text when nothing is labelled.
    """
    known = labelled.where(F.col(domain_col).isin(domains) & F.col(text_col).isNotNull())
    share = min(1.0, most_labelled / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < share * (1 << 30))
    evidence = word_evidence(known, domains, text_col, domain_col, buckets)

    empty = (F.col("words")[0] == "").cast("int") + (F.element_at("words", -1) == "").cast("int")
    hashed = docs.select(id_col, *keep, _words(text_col).alias("words")).select(
        id_col,
        *keep,
        F.greatest(F.size("words") - empty, F.lit(0)).alias("tokens"),
        F.transform("words", lambda word: F.pmod(F.hash(word), F.lit(buckets))).alias("hashed"),
    )
    weigh = F.least(F.lit(1.0), F.lit(float(independent_words)) / F.size("hashed"))

    def log_likelihood(row: np.ndarray) -> Column:
        table = _numbers(row)
        return F.aggregate("hashed", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)) * weigh

    names = [f"log_{k}" for k in range(len(domains))]
    scored = hashed.select(id_col, *keep, "tokens", *[log_likelihood(row).alias(n) for row, n in zip(evidence, names)])
    likely = [F.exp(F.col(n) - F.greatest(*names)) if len(names) > 1 else F.lit(1.0) for n in names]
    scored = scored.select(id_col, *keep, "tokens", F.array(*likely).alias("likely"))
    total = F.aggregate("likely", F.lit(0.0), lambda a, x: a + x)
    even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
    posterior = F.when(F.col("tokens") > 0, F.transform("likely", lambda x: x / total)).otherwise(even)
    return scored.select(id_col, *keep, "tokens", posterior.alias("posterior"))


def tempered_shares(docs: DataFrame, domain_col: str, power: float, text_col: str = "text") -> dict[str, float]:
    """Target shares for the values of a column: their shares of all text, raised to ``power`` and scaled to sum to 1.

    A power below 1 moves weight from large domains to small ones.  Rows
    without a domain don't count, nor do domains without text.
    """
    sizes = docs.where(F.col(domain_col).isNotNull()).groupBy(domain_col).agg(F.sum(F.octet_length(text_col)).alias("size"))
    raised = {row[0]: row[1] ** power for row in sizes.where("size > 0").collect()}  # one row per domain
    return {domain: size / sum(raised.values()) for domain, size in sorted(raised.items())}


def fit_rates(
    members: DataFrame, targets: dict[str, float], least_rate: float = 0.0, total: float | None = None,
    tolerance: float = 1e-3, most_steps: int = 200, steps_a_write: int = 8,
) -> DataFrame:
    """Add ``rate``: draws per document, so that expected tokens per domain fit ``targets`` best.

    ``members`` has ``tokens`` and ``membership``, a share for each of
    ``targets`` in their order; targets are shares of all drawn tokens.
    ``total`` is the wanted sum of tokens; by default a tenth above the least at
    which no domain has to shrink, which leaves room to meet several sets of
    targets together.  Steps end when no domain misses its share by more
    than ``tolerance``, when the floor on rates allows no better fit, or after
    ``most_steps``; a warning then names the domains that miss theirs.  An
    empty table stays empty.
    """
    names, wanted = list(targets), np.array(list(targets.values()))
    domains = range(len(names))
    share = [F.col("membership")[d] for d in domains]
    tokens = F.col("tokens").cast("double")
    # Second moments of the memberships: the curvature that sets the step lengths.
    moments = members.agg(
        *[F.sum(tokens * share[d]) for d in domains], *[F.sum(tokens * share[d] * share[e]) for d in domains for e in domains]
    ).first()
    start = F.lit(float(max(1.0, least_rate)))
    rated = members.withColumn("rate", start)
    have = np.array([x or 0.0 for x in moments[: len(names)]])
    if not have.sum():
        return rated
    reachable = (have > 0) & (wanted > 0)
    total = total or 1.1 * float((have[reachable] / wanted[reachable]).max())
    curve = np.array([x or 0.0 for x in moments[len(names) :]]).reshape(len(names), -1) / total
    step = 1 / np.linalg.eigvalsh(curve).max()
    floor, rated = F.lit(float(least_rate)), rated.withColumn("stepped", start)
    errors, momentum = [], 1.0
    for k in range(most_steps + 1):
        sums = rated.agg(*[F.sum(F.col("rate") * tokens * share[d]) for d in domains]).first()
        gap = np.array(sums) / total - wanted
        errors.append(float(gap @ gap))
        stalled = k >= 10 and errors[-11] - errors[-1] < tolerance * max(tolerance / 10, errors[-1])
        if np.abs(gap).max() <= tolerance or stalled or k == most_steps:
            break
        # Steps are carried on in their direction, which speeds them up, until the error grows.
        momentum = 1.0 if k and errors[-1] > errors[-2] else momentum
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        carry, momentum = np.array([1.0, (momentum - 1) / following]), following
        rated = rated.withColumn("next", F.greatest(floor, F.col("rate") - _dot(F.col("membership"), step * gap)))
        rated = rated.withColumn("rate", F.greatest(floor, _dot(F.array("next", F.col("next") - F.col("stepped")), carry)))
        rated = rated.drop("stepped").withColumnRenamed("next", "stepped")
        if k % steps_a_write == steps_a_write - 1:
            rated = rated.checkpoint()
    missed = [f"{names[d]} {wanted[d] + gap[d]:.4f} instead of {wanted[d]:.4f}" for d in domains if abs(gap[d]) > tolerance]
    if missed:
        warnings.warn("targets of the mix not met: " + ", ".join(missed), stacklevel=2)
    return rated.drop("stepped")


def mix_documents(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    source_targets: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "lang",
    source_col: str = "source",
    least_rate: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """How often each document goes into the mix: a row per document.

    ``targets`` are wanted shares of the domains that the classifier, taught by
    ``domain_col`` of ``labelled``, predicts from the texts.
    ``source_targets`` are wanted shares of the sources that ``source_col``
    states; one set of rates fits both.  Rows whose source has no target count
    for the predicted domains alone.

    Returns the id and source columns, ``tokens`` (words), ``membership`` (in
    the order of ``targets``, then ``source_targets``), ``rate`` and
    ``copies``, a whole number that is ``rate`` on average.  With the default
    floor of 1 every document appears, and scarce domains are repeated.  A null
    text has no tokens.  Rows that repeat an id are drawn alike.
    """
    checkpoint_root(docs.sparkSession)
    sources = source_targets or {}
    members = domain_posteriors(docs, labelled, list(targets), id_col, text_col, domain_col, keep=(source_col,))
    stated = F.array(*[F.coalesce(F.col(source_col) == name, F.lit(False)).cast("double") for name in sources]).cast("array<double>")
    members = members.select(id_col, source_col, "tokens", F.concat("posterior", stated).alias("membership")).checkpoint()
    wanted = {
        f"{kind} {name}": share / sum(group.values()) for kind, group in ((domain_col, targets), (source_col, sources)) for name, share in group.items()
    }
    rated = fit_rates(members, wanted, least_rate)
    uniform = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + uniform).cast("int"))


def draw_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as ``mix`` says, with all their columns; those without an id appear once."""
    copies = mix.where(F.col("copies") != 1).groupBy(id_col).agg(F.max("copies").alias("copies")).withColumnRenamed(id_col, "drawn")
    rows = docs.select(F.struct("*").alias("doc")).join(copies, F.col(f"doc.`{id_col}`") == F.col("drawn"), "left")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))).select("doc.*")
