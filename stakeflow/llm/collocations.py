"""Phrases whose words stand together more often than chance would have it.

Frequent phrases are mined in Toivonen's way.  A sample of the texts proposes
phrases.  A pass over all texts then counts these exactly, together with their
negative border: the phrases that aren't proposed themselves but whose parts are.
If one of the border turns out to be frequent, longer phrases around it were not
counted yet, and a further pass counts all of those.  So the result doesn't depend on the sample.

Proposals reach the tasks as a bitmap of fixed size.  A phrase that shares its
bit with another is counted needlessly, which changes no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.llm.bitmaps import bitmap_of, empty_bitmap, has, packed, unpacked
from stakeflow.llm.storage import stored
from stakeflow.llm.words import mix, run_hash, running_hash, signed, slices

SAMPLE_SHARE = 1 / 8      # of the texts, to propose phrases
DESCRIBERS = 4            # tasks that look out for the same phrase
FLUSH = 1 << 20           # phrases that a task gathers before it sums them up
BATCH = 1 << 16           # rows handed to Spark at once

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = _BLANK
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, size int, key bigint, uses bigint"
_PHRASES = "lang string, size int, key bigint, head bigint, tail bigint, phrase string"


def _words(part) -> tuple[np.ndarray, ...]:
    """Starts, ends, hashes and piece numbers of a slice's words; a piece has no break within."""
    data = _LOWER[part.data]
    kinds = _KINDS[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kinds == 0
    edge = np.zeros(len(data) + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    piece = np.cumsum(edge[:-1] | (kinds == _BREAK), dtype=np.int32)[starts]
    return starts, ends, run_hash(running_hash(data), starts, ends), piece


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for lang in pc.unique(batch["lang"]):
        yield lang.as_py(), batch["text"].filter(pc.equal(batch["lang"], lang))


def _same(value: str, n: int) -> pa.Array:
    return pa.array([value], pa.string()).take(pa.array(np.zeros(n, np.int8)))


def _counts(lang: str, size: int, keys: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [_same(lang, len(keys)), pa.array(np.full(len(keys), size, np.int32)), pa.array(signed(keys)), pa.array(uses)],
        names=["lang", "size", "key", "uses"])


def _summed(lang: str, size: int, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys, uses = np.unique(np.concatenate(found), return_counts=True)
    for start in range(0, len(keys), BATCH):
        yield _counts(lang, size, keys[start:start + BATCH], uses[start:start + BATCH])


def _longer(keys: np.ndarray, words: np.ndarray, piece: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Keys of the phrases of ``size`` words from each word on, those of their two parts, and whether they are in one piece."""
    heads, tails = keys[:-1], keys[1:]
    keys = mix(heads * _NEXT + words[size - 1:] + np.uint64(size))
    return keys, heads, tails, piece[size - 1:] == piece[:len(keys)]


def _counted(longest: int, before: bytes | None, now: bytes, follow: bool):
    """Counts phrases whose two parts, without the last and without the first word, are proposed now but were not before.

    Without ``before``, it also counts the single words.  With ``follow``, a part that is counted in this
    very pass will do as well, so that nothing frequent is left uncounted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, proposed = before and unpacked(before), unpacked(now)
        found, held, total = {}, 0, Counter()
        for batch in batches:
            for lang, texts in _by_lang(batch):
                for part in slices(texts):
                    *_, words, piece = _words(part)
                    if not before:
                        total[lang] += len(words)
                        found.setdefault((lang, 1), []).append(words)
                        held += len(words)
                    keys, opened = words, np.zeros(len(words), bool)
                    for size in range(2, min(longest, len(words)) + 1):
                        keys, heads, tails, new = _longer(keys, words, piece, size)
                        new &= (has(proposed, heads) | opened[:-1]) & (has(proposed, tails) | opened[1:])
                        if before:
                            new &= ~(has(done, heads) & has(done, tails))
                        opened = new & follow
                        if new.any():
                            found.setdefault((lang, size), []).append(keys[new])
                            held += int(new.sum())
                    if held > FLUSH:
                        for group in list(found):
                            yield from _summed(*group, found.pop(group))
                        held = 0
        for group in list(found):
            yield from _summed(*group, found.pop(group))
        for lang, n in total.items():
            yield _counts(lang, 0, np.zeros(1, np.uint64), np.array([n]))
    return run


def _described(longest: int, wanted: bytes, share: float):
    """The parts of each wanted phrase and the text of each wanted word, once per task.

    Each task looks out for a ``share`` of the phrases, another one than other tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, seen = unpacked(wanted), {}
        task = mix(np.array([TaskContext.get().partitionId() + 1], np.uint64) * _NEXT)
        for batch in batches:
            for lang, texts in _by_lang(batch):
                for part in slices(texts):
                    starts, ends, words, piece = _words(part)
                    data = _LOWER[part.data].tobytes()
                    keys = heads = tails = words
                    whole = np.ones(len(words), bool)
                    for size in range(1, min(longest, len(words)) + 1):
                        if size > 1:
                            keys, heads, tails, whole = _longer(keys, words, piece, size)
                        at = np.flatnonzero(whole & has(bitmap, keys))
                        found, first = np.unique(keys[at], return_index=True)
                        known = seen.get((lang, size), found[:0])
                        new = ~np.isin(found, known)
                        if share < 1:
                            new &= mix(found ^ task) < np.uint64(share * 2.0 ** 64)
                        if not new.any():
                            continue
                        seen[lang, size] = np.union1d(known, found[new])
                        at = at[first[new]]
                        text = ([data[s:e].decode(errors="replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
                                if size == 1 else [None] * len(at))
                        yield pa.RecordBatch.from_arrays(
                            [_same(lang, len(at)), pa.array(np.full(len(at), size, np.int32)),
                             *(pa.array(signed(x[at])) for x in (keys, heads, tails)), pa.array(text, pa.string())],
                            names=["lang", "size", "key", "head", "tail", "phrase"])
    return run


def _frequent(texts: DataFrame, least: int, longest: int, proposed: np.ndarray, follow: bool) -> DataFrame:
    """All phrases with ``least`` uses: (lang, size, key, uses), counted exactly.

    Rows of size 0 have the number of all words.  Further passes go on with what turned out frequent: one word
    longer each, or with ``follow`` one pass up to the full length, which suits a few phrases.
    """
    before, passes = None, []
    while True:
        counts = texts.mapInArrow(_counted(longest, before, packed(proposed), follow and before is not None), _COUNTS)
        # Tasks have summed up what they could, so rows go to their partitions without another attempt.
        counts = (counts.repartition("key").groupBy("lang", "size", "key").agg(F.sum("uses").alias("uses")))
        passes.append(stored(counts.where(F.col("uses") >= least)))
        frequent = reduce(DataFrame.union, passes)
        wider = proposed | bitmap_of(frequent.where(F.col("size").between(1, longest - 1)))
        if (wider == proposed).all() or follow and before is not None:
            return frequent
        before, proposed = packed(proposed), wider


def _descriptions(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """The frequent phrases with the keys of their parts, words with their text.

    A phrase is first looked for in a few tasks only, since it would come from nearly every one.  Those that
    occur in none of these are then looked for everywhere.
    """
    def found(wanted: DataFrame, share: float) -> DataFrame:
        rows = texts.mapInArrow(_described(longest, packed(bitmap_of(wanted)), share), _PHRASES)
        return stored(rows.dropDuplicates(["lang", "size", "key"]).join(wanted, ["lang", "size", "key"]))
    wanted = frequent.where("size > 0")
    tasks = texts.select(F.spark_partition_id().alias("task")).distinct().count()
    phrases = found(wanted, min(1.0, DESCRIBERS / max(tasks, 1)))
    rest = wanted.join(phrases, ["lang", "size", "key"], "left_anti")
    return phrases if rest.isEmpty() else phrases.unionByName(found(rest, 1.0))


def _with_parts(frequent: DataFrame, longest: int) -> list[DataFrame]:
    """Phrases by size, with their text and the uses of all their first and last parts.

    ``head`` and ``tail`` are the keys of a phrase without its last and its first word.
    """
    none = F.array().cast("array<bigint>")
    level = stored(frequent.where("size = 1").select(
        "lang", "key", "head", "tail", "uses", "phrase", F.col("phrase").alias("last"), none.alias("firsts"), none.alias("rests")))
    levels = [level]
    for size in range(2, longest + 1):
        heads = level.select("lang", F.col("key").alias("head"), "phrase", F.array_append("firsts", F.col("uses")).alias("firsts"))
        tails = level.select("lang", F.col("key").alias("tail"), "last", F.array_prepend("rests", F.col("uses")).alias("rests"))
        level = stored(frequent.where(F.col("size") == size).drop("phrase").join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select(
            "lang", "key", "head", "tail", "uses", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "firsts", "rests"))
        levels.append(level)
    return levels


def _cut_score(first: Column, rest: Column) -> Column:
    """floor(1000 * a * n / (first * rest)) in whole numbers of up to 38 digits."""
    def whole(x: Column, digits: int) -> Column:
        return x.cast(f"decimal({digits},0)")
    product = whole(F.col("a"), 15) * whole(F.col("n"), 17) * F.lit(1000).cast("decimal(4,0)")
    return F.call_function("div", product, whole(first, 15) * whole(rest, 15))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other the most.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs; A to Z are compared in lower case.  Phrases have 2 to ``longest`` words
    of one piece and at least ``least`` uses, overlaps included.  A phrase that is only ever used
    inside one longer phrase is left out.

    Cutting a phrase in two compares its uses ``a`` with what the uses ``l`` and ``r`` of both parts
    would give by chance among ``n`` words: floor(1000 * a * n / (l * r)).  The cut with the
    lowest score counts, the first of equal ones.

    Returns (lang, rank, phrase, a, l, r, n, score).  Ties go by uses, then by phrase.  A null
    language is ``und``, a null text is empty.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    expected = SAMPLE_SHARE * least
    # Low enough for the sample to miss few phrases; those it misses cost a pass.
    proposed = _frequent(texts.sample(SAMPLE_SHARE, seed=11), max(2, int(expected - 2 * expected ** 0.5)), longest - 1, empty_bitmap(), False)
    frequent = _frequent(texts, least, longest, bitmap_of(proposed.where("size > 0")), True)

    levels = _with_parts(_descriptions(texts, frequent, longest), longest)
    phrases = reduce(DataFrame.union, levels[1:])
    longer = reduce(DataFrame.union, (level.select("lang", F.col(part).alias("key"), F.col("uses").alias("within"))
                                      for level in levels[2:] for part in ("head", "tail")))
    longer = longer.groupBy("lang", "key").agg(F.max("within").alias("within"))
    total = frequent.where("size = 0").select("lang", F.col("uses").alias("n"))

    cuts = F.zip_with("firsts", "rests", lambda first, rest: F.struct(
        _cut_score(first, rest).alias("score"), first.alias("l"), rest.alias("r")))
    # The first of the lowest scores: array positions follow the score in the comparison.
    cut = F.array_min(F.transform(cuts, lambda c, i: F.struct(c["score"].alias("score"), i.alias("i"), c["l"].alias("l"), c["r"].alias("r"))))
    scored = (phrases.join(longer, ["lang", "key"], "left").where("within is null or within < uses")
              .join(total, "lang").withColumn("a", F.col("uses")).withColumn("cut", cut)
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
