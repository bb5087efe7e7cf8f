"""Score texts with a hidden Markov language model.

The model's latent states emit the most frequent words, the end of a text, and
one symbol for all rarer words; which rare word it was follows from the word's
own count.  Probabilities thus sum to one over all words, known or not.

* Word counts cover every training text.  Only the most frequent ones, a fixed
  number, are sent to the executors; the others are joined by a shuffle.
* Training is Baum-Welch.  Each partition runs forward and backward over its
  texts, and Spark sums the expected counts over partitions.  A bounded sample of
  texts gives the starting point, every round then uses all training texts.
* Scoring runs the scaled forward recursion over the whole text, which gives
  the exact likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.storage import stored
from stakeflow.llm.words import find_words, mix, signed, slices

STATES = 8
SYMBOLS = 16_384          # most frequent words with emissions of their own, at most
SENT_WORDS = 262_144      # counts sent to the executors, at most
START_TEXTS = 2_000       # texts, about, that give the starting point of training
ROUNDS = 2
STRETCH = 128             # training cuts texts into stretches of this many tokens

_END = int(signed(mix(np.array([99], np.uint64)))[0])


@dataclass
class Vocabulary:
    """Sorted hashes of frequent words with their counts and symbols (0: end, 1: rare word)."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    size: int


@dataclass
class Model:
    start: np.ndarray       # (states,)
    moves: np.ndarray       # (states, states)
    emits: np.ndarray       # (symbols, states)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [np.full(batch.num_rows, _END)]
        seen += [signed(find_words(part).hashes) for part in slices(batch.column(0))]
        words, counts = np.unique(np.concatenate(seen), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


def _least_count(counts: DataFrame, most: int) -> int:
    """Smallest count such that at most ``most`` words have it or a larger one."""
    total, least = 0, None
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n"))
    for row in by_count.where(F.col("words") <= most).toLocalIterator():
        total += row["words"]
        if total > most:
            break
        least = row["n"]
    return least or (1 << 62)


def _vocabulary(counts: DataFrame, sent: int, symbols: int) -> Vocabulary:
    wanted = (F.col("n") >= _least_count(counts, sent)) | (F.col("word") == _END)
    rows = counts.where(wanted).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    rank = np.cumsum(words != _END)
    own = np.where(words == _END, 0, np.where(rank <= symbols, rank + 1, 1))
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], own[order].astype(np.uint16), int(own.max(initial=1)) + 1)


def _encoder(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = shared.value
        log_counts = np.log10(known.counts + 0.5)
        end_at = int(np.searchsorted(known.hashes, _END))
        has_end = end_at < len(known.hashes) and known.hashes[end_at] == _END
        end_log, end_known = (log_counts[end_at], 1) if has_end else (math.log10(0.5), 0)
        for batch in batches:
            for part in slices(batch.column(2)):
                words = find_words(part)
                h, n = signed(words.hashes), len(part)
                at = np.minimum(np.searchsorted(known.hashes, h), max(0, len(known.hashes) - 1))
                found = known.hashes[at] == h if len(known.hashes) else np.zeros(len(h), bool)
                symbols = np.ones(len(h), np.uint16)
                logs = np.zeros(len(h))
                symbols[found], logs[found] = known.symbols[at[found]], log_counts[at[found]]
                rare = symbols == 1

                def per_text(values):
                    total = np.concatenate(([0], np.cumsum(values)))[words.bounds]
                    return total[1:] - total[:-1]

                ends = words.bounds + np.arange(n + 1)
                data = np.insert(symbols, words.bounds[1:], 0)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(part.first, n) for c in (0, 1)),
                    pa.array(np.diff(ends)), pa.array(per_text(found) + end_known),
                    pa.array(per_text(rare)), pa.array(per_text(logs) + end_log), pa.array(per_text(logs * rare)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(data)]),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(~found)))[words.bounds], pa.int32()), pa.array(h[~found]))],
                    names=["id", "held_out", "n_tokens", "n_known", "n_rare", "all_logs", "rare_logs", "symbols", "unsent"])
    return run


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint16) for s in column.to_pylist()]


def starting_point(texts: list[np.ndarray], size: int, states: int = STATES) -> Model:
    """Group texts by the words they use; each group starts one state."""
    rng = np.random.default_rng(5)
    bags = np.zeros((max(1, len(texts)), size), np.float32)
    for bag, text in zip(bags, texts):
        np.add.at(bag, text, 1)
    common = bags.sum(axis=0) + 1
    common /= common.sum()
    share = rng.dirichlet(np.full(states, 0.3), len(bags)).astype(np.float32)
    for _ in range(20):
        emits = share.T @ bags + 50 * common
        emits /= emits.sum(axis=1, keepdims=True)
        fit = bags @ np.log(emits).T + np.log(share.mean(axis=0) + 1e-6)
        share = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), -60))
        share /= share.sum(axis=1, keepdims=True)
    moves = np.full((states, states), 0.02 / max(1, states - 1))
    np.fill_diagonal(moves, 0.98 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), moves, np.ascontiguousarray(emits.T, np.float64))


def expected_counts(model: Model, stretches: np.ndarray, lengths: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward and backward over rows of symbols: expected starts, moves and emissions.

    ``fresh`` marks rows that begin a text; the others begin in any state.
    """
    rows, width = stretches.shape
    states = len(model.start)
    alpha, scale = np.zeros((width, rows, states)), np.ones((width, rows))
    current = np.where(fresh[:, None], model.start, 1 / states)
    for t in range(width):
        current = (current if t == 0 else current @ model.moves) * model.emits[stretches[:, t]]
        scale[t] = current.sum(axis=1)
        current = current / scale[t][:, None]
        alpha[t] = current
    emits, moves = np.zeros_like(model.emits), np.zeros_like(model.moves)
    beta = np.ones((rows, states))
    posterior = np.zeros((width, rows, states))
    for t in range(width - 1, -1, -1):
        beta = np.where((t == lengths - 1)[:, None], 1.0, beta)
        posterior[t] = alpha[t] * beta * (t < lengths)[:, None]
        if t:
            ahead = beta * model.emits[stretches[:, t]] / scale[t][:, None]
            moves += (alpha[t - 1] * (t < lengths)[:, None]).T @ ahead
            beta = ahead @ model.moves.T
    symbols = stretches.T.ravel()
    for s in range(states):
        emits[:, s] = np.bincount(symbols, posterior[:, :, s].ravel(), len(emits))
    return posterior[0][fresh].sum(axis=0), moves * model.moves, emits


def _trainer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        total = [np.zeros_like(p) for p in (model.start, model.moves, model.emits)]
        for batch in batches:
            data = _sequences(batch.column(0))
            sizes = np.array([len(d) for d in data])
            pieces = -(-sizes // STRETCH)
            text = np.repeat(np.arange(len(data)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + piece * STRETCH
            lengths = np.minimum(STRETCH, sizes[text] - piece * STRETCH)
            flat = np.concatenate([*data, np.zeros(STRETCH, np.uint16)])
            order = np.argsort(lengths)
            for at in np.array_split(order, max(1, len(order) // 2048)):
                if len(at):
                    rows = flat[begin[at][:, None] + np.arange(lengths[at].max())]
                    for t, x in zip(total, expected_counts(model, rows, lengths[at], piece[at] == 0)):
                        t += x
        flat = np.concatenate([t.ravel() for t in total])
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(flat[place])], names=["place", "value"])
    return run


def improved(model: Model, counts: np.ndarray, prior: float = 20.0) -> Model:
    """The model with the highest likelihood for summed expected counts, smoothed."""
    s = len(model.start)
    start, moves, emits = counts[:s] + 1, counts[s:s + s * s].reshape(s, s) + 1, counts[s + s * s:].reshape(-1, s)
    common = emits.sum(axis=1) + 0.5
    emits = emits + prior * (common / common.sum())[:, None]
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each whole sequence by the scaled forward recursion."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    lengths, flat = lengths[order], np.concatenate([*texts, np.zeros(1, np.uint16)])
    begin = (np.cumsum([len(t) for t in texts]) - [len(t) for t in texts])[order]
    out = np.zeros(len(texts))
    current = np.tile(model.start, (len(texts), 1))
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    for t, n in enumerate(alive.tolist()):
        current = (current[:n] if t == 0 else current[:n] @ model.moves) * model.emits[flat[begin[:n] + t]]
        scale = current.sum(axis=1)
        out[:n] += np.log10(scale)
        current /= scale[:, None]
    result = np.empty(len(texts))
    result[order] = out
    return result


def _scorer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = log_likelihoods(shared.value, _sequences(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["facts", "likelihood"])
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = STATES, symbols: int = SYMBOLS, sent_words: int = SENT_WORDS, rounds: int = ROUNDS) -> DataFrame:
    """log10 probability of every text, by a model trained on those not held out.

    A text is its words, with A to Z in lower case, and one end token.  Returns
    one row per input row: id_col, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (by word counts alone) and score (by the
    hidden Markov model).  Null texts are empty, a null ``held_out`` is false,
    null and repeated ids are returned as they are, other columns are ignored.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    counts = stored(rows.where("not held_out").select("text").mapInArrow(_count, "word bigint, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    known = _vocabulary(counts, sent_words, symbols)
    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = stored(rows.mapInArrow(
        _encoder(context.broadcast(known)),
        f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, n_rare bigint, all_logs double, "
        "rare_logs double, symbols binary, unsent array<bigint>").withColumn("row", F.monotonically_increasing_id()))

    training = encoded.where("not held_out").select("symbols")
    texts = max(1, int(known.counts[known.hashes == _END].sum()))
    sample = training.where(F.pmod(F.xxhash64("symbols"), F.lit(texts)) < START_TEXTS)
    model = starting_point([np.frombuffer(r["symbols"], np.uint16) for r in sample.collect()], known.size, states)
    for _ in range(rounds):
        sums = (training.mapInArrow(_trainer(context.broadcast(model)), "place int, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
        flat = np.zeros(states + states * states + known.size * states)
        flat[sums["place"].to_numpy(np.int64)] = sums["value"].to_numpy(np.float64)
        model = improved(model, flat)

    # Words whose counts were not sent: all are rare symbols.
    unsent = (encoded.select("row", F.explode("unsent").alias("word")).join(counts, "word", "left")
              .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"),
                                  F.count("n").alias("more_known")))
    own = known.symbols != 1
    rare_mass = total["n"] - int(known.counts[own].sum()) + 0.5 * (total["words"] - int(own.sum()) + 1)
    facts = F.struct("row", "id", "held_out", "n_tokens", "n_known", "n_rare", "all_logs", "rare_logs")
    scored = encoded.select(facts.alias("facts"), "symbols")
    scored = scored.mapInArrow(_scorer(context.broadcast(model)),
                               f"facts {scored.schema['facts'].dataType.simpleString()}, likelihood double")
    more = F.coalesce("more_logs", F.lit(0.0))
    return (scored.select("facts.*", "likelihood").join(unsent, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("bigint").alias("train_tokens"),
        (F.col("all_logs") + more - F.col("n_tokens") * math.log10(total["n"] + 0.5 * (total["words"] + 1))).alias("base_score"),
        (F.col("likelihood") + F.col("rare_logs") + more - F.col("n_rare") * math.log10(rare_mass)).alias("score")))
