"""Companies outside the portfolio that describe themselves like those in it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.functions.text import WS
from stakeflow.plans.portfolio import dedup_org_profiles, portfolio_current_names

LEADS = 10
BLOCK = 2048          # companies of each side that are compared at once
HELD = 1 << 16        # portfolio companies that a task keeps in memory
TASKS = 32            # among which small portfolios are spread
WORDS = 512           # words that are compared at once
# A word is compared as a whole column if it has more pairs in a block than this share of all.
DENSE = 1 / 64


def word_vectors(profiles: DataFrame) -> DataFrame:
    """Word weights of each description, scaled to length 1: (company_name, words, weights).

    A word weighs its count times ln(N / n), with N all profiles and n those that have the word.
    Descriptions without a word that tells them apart have no vector.
    """
    words = F.split(F.lower("description"), f"(?U){WS}+", -1)
    terms = (profiles.select("company_name", F.explode(words).alias("word")).where("word != ''")
             .groupBy("company_name", "word").agg(F.count(F.lit(1)).alias("times")))
    holders = terms.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    total = profiles.select(F.count(F.lit(1))).scalar()
    weight = F.col("times") * F.log(total / F.col("holders"))
    vectors = (terms.join(holders, "word").select("company_name", F.xxhash64("word").alias("word"), weight.alias("weight"))
               .where("weight > 0").groupBy("company_name")
               .agg(F.collect_list(F.struct("word", "weight")).alias("terms"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")))
    return vectors.select("company_name", F.col("terms.word").alias("words"),
                          F.transform("terms.weight", lambda w: w / F.col("length")).alias("weights"))


def _scores(inside: pa.Table, outside: pa.Table) -> np.ndarray:
    """Similarity of each company of one block with each of the other."""
    words = [table["words"].combine_chunks() for table in (inside, outside)]
    weights = [table["weights"].combine_chunks().flatten().to_numpy() for table in (inside, outside)]
    owners = [np.repeat(np.arange(len(w)), np.diff(w.offsets.to_numpy())) for w in words]
    scores = np.zeros((len(inside), len(outside)))
    flat = [w.flatten().to_numpy() for w in words]
    word = np.unique(np.concatenate(flat), return_inverse=True)[1]
    sides = word[:len(flat[0])], word[len(flat[0]):]
    uses = [np.bincount(side, minlength=word.max() + 1) for side in sides]
    # Words found on both sides, the most common first; those with few pairs are added pair by pair.
    pairs = uses[0] * uses[1]
    order = np.argsort(-pairs)
    common = int((pairs > DENSE * scores.size).sum())
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    columns = [rank[side] for side in sides]
    for start in range(0, common, WORDS):
        blocks = []
        for size, owner, column, weight in zip(scores.shape, owners, columns, weights):
            here = np.flatnonzero((column >= start) & (column < min(common, start + WORDS)))
            blocks.append(np.zeros((size, WORDS)))
            blocks[-1][owner[here], column[here] - start] = weight[here]
        scores += blocks[0] @ blocks[1].T
    rare = []
    for owner, column, weight, side in zip(owners, columns, weights, sides):
        here = np.flatnonzero((column >= common) & (pairs[side] > 0))
        here = here[np.argsort(column[here], kind="stable")]
        rare.append([(owner[group], weight[group]) for group in np.split(here, np.flatnonzero(np.diff(column[here])) + 1) if len(group)])
    for (ours, our_weight), (theirs, their_weight) in zip(*rare):
        scores[np.ix_(ours, theirs)] += np.outer(our_weight, their_weight)
    return scores


def _one_sided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each batch, portfolio companies and outside ones in tables of their own."""
    for batch in batches:
        for side in (False, True):
            table = pa.Table.from_batches([batch]).filter(pc.equal(batch["outside"], side))
            if len(table):
                yield table


def _most_similar(block: int):
    """The best outside companies of a task for each of its portfolio companies, which come first.

    Portfolio companies are kept, outside ones are read block by block.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.Table]]:
        for is_outside, group in groupby(_one_sided(batches), lambda table: table["outside"][0].as_py()):
            rows = []
            for table in group:
                rows.append(table)
                if sum(map(len, rows)) >= block:
                    table = pa.concat_tables(rows)
                    full = len(table) // block * block
                    yield from ((is_outside, table.slice(at, block)) for at in range(0, full, block))
                    rows = [table.slice(full)]
            if sum(map(len, rows)):
                yield is_outside, pa.concat_tables(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for is_outside, table in blocks(batches):
            if not is_outside:
                held.append([table, np.zeros((len(table), 0)), np.empty((len(table), 0), object)])
                continue
            names = table["company_name"].to_numpy()
            for kept in held:
                scores = _scores(kept[0], table)
                best = np.argpartition(-scores, min(LEADS, len(names)) - 1, axis=1)[:, :LEADS]
                found = np.hstack([kept[1], np.take_along_axis(scores, best, 1)])
                companies = np.hstack([kept[2], names[best]])
                best = np.argsort(-found, axis=1, kind="stable")[:, :LEADS]
                kept[1:] = np.take_along_axis(found, best, 1), np.take_along_axis(companies, best, 1)
        for table, found, companies in held:
            company, at = np.nonzero(found > 0)
            yield pa.RecordBatch.from_arrays(
                [table["company_name"].combine_chunks().take(pa.array(company)), pa.array(companies[company, at], pa.string()), pa.array(found[company, at])],
                names=["company_name", "outside_company", "similarity"])
    return run


def _parts(inside: int, outside: int) -> tuple[int, int]:
    """Into how many parts both sides are cut; each pair of parts is a task, so a company is sent once per part of the other side."""
    ours = -(-inside // HELD)
    return ours, min(-(-outside // BLOCK), max(-(-TASKS // max(ours, 1)), -(-outside // (8 * HELD))))


def similar_outside_companies(staged_holdings: DataFrame, org_profiles: DataFrame) -> DataFrame:
    """For each current portfolio company, the ten companies never held whose descriptions are most similar.

    Similarity is the cosine of the word vectors.  Both sides are cut into a few large parts, and each
    pair of parts is compared in a task that returns only the best ten per company, so no table of
    pairs arises.  A task holds its portfolio companies and reads the outside ones in blocks.  Returns (company_name, rank, outside_company, similarity); a company without a
    described counterpart has no rows.
    """
    profiles = dedup_org_profiles(org_profiles).where("description is not null").select("company_name", "description")
    vectors = word_vectors(profiles).checkpoint(eager=True)
    held = staged_holdings.select("company_name").distinct()
    inside = vectors.join(portfolio_current_names(staged_holdings), "company_name", "left_semi")
    outside = vectors.join(held, "company_name", "left_anti")
    ours, theirs = _parts(inside.count(), outside.count())
    if not ours * theirs:
        return vectors.sparkSession.createDataFrame([], "company_name string, rank int, outside_company string, similarity double")

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("company_name"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ["company_name", "words", "weights"]
    both = (inside.select(*columns, F.lit(False).alias("outside"), part(ours).alias("i"), every(theirs).alias("j"))
            .unionByName(outside.select(*columns, F.lit(True).alias("outside"), every(ours).alias("i"), part(theirs).alias("j"))))
    tasks = both.repartitionById(ours * theirs, F.col("i") * theirs + F.col("j")).sortWithinPartitions("outside")
    best = tasks.select(*columns, "outside").mapInArrow(_most_similar(BLOCK), "company_name string, outside_company string, similarity double")
    order = Window.partitionBy("company_name").orderBy(F.desc("similarity"), "outside_company")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEADS)
            .select("company_name", "rank", "outside_company", "similarity"))
