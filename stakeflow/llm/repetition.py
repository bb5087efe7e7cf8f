"""Quality rules for documents, above all for text that repeats itself.

Repetition is read from a suffix array over the words of each text.  Only
suffixes whose first words occur again in the same text are sorted, by prefix
doubling.  The common prefix of neighbours in that order gives, for each word,
the longest passage from there on that the text holds more than once.  The
union of these passages and the longest of them are limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.words import Slice, Words, find_words, mix, powers, run_hash, running_hash, shingle_hashes, slices

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_WORD_BASE = 0xD6E8FEB86659FD93
_WORD_INVERSE = pow(_WORD_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Rules:
    """A document is rejected when it breaks one of these."""

    min_words: int = 50
    max_window_percent: int = 50     # words in three-word windows that occur again
    passage_words: int = 10          # shortest repeated passage that counts
    max_covered_percent: int = 30    # words inside repeated passages
    max_passage_percent: int = 25    # longest repeated passage, of the text's words
    max_symbols_percent: int = 50    # symbols, of the number of words


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _recurring(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _covered(n: int, starts: np.ndarray, lengths) -> np.ndarray:
    """Which of n places lie in a run [start, start + length)."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


def _suffix_ranks(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of the suffix from every word on, by prefix doubling.

    ``keys`` differ between texts, so only suffixes of one text are ever
    alike.  A suffix whose rank is settled is not sorted again.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    at = np.arange(n)
    new = np.concatenate(([True], keys[order[1:]] != keys[order[:-1]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, at, 0))
    todo, step = order[~(new & np.append(new[1:], True))], 1
    while len(todo):
        ahead = todo + step
        tail = np.where(ahead < ends[todo], rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.argsort(rank[todo] * (n + 1) + tail)
        todo, tail = todo[order], tail[order]
        old = rank[todo]
        new_old = np.concatenate(([True], old[1:] != old[:-1]))
        new = new_old | np.concatenate(([True], tail[1:] != tail[:-1]))
        at = np.arange(len(todo))
        rank[todo] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_old, at, 0))
        todo, step = todo[~(new & np.append(new[1:], True))], 2 * step
    return rank


def repeated_passages(words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a passage of at least ``shortest`` words starts that its text repeats.

    Returns (places, length of the longest such passage from each).
    """
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    ends = words.bounds[1:][text]
    marks = mix(text.astype(np.uint64) + np.uint64(1))
    places = np.flatnonzero(np.arange(n) + shortest <= ends)
    active = places[_recurring(mix(shingle_hashes(words, shortest)[places] ^ marks[places]))]
    if not len(active):
        return active, active
    rank = _suffix_ranks(mix(words.hashes ^ marks), ends)
    suffixes = active[np.argsort(rank[active])]

    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(_WORD_BASE, n), out=prefix[1:])
    inverse = powers(_WORD_INVERSE, n + 1)
    a, b = suffixes[:-1], suffixes[1:]
    limit = np.where(text[a] == text[b], np.minimum(ends[a] - a, ends[b] - b), 0)
    common = np.zeros(len(a), np.int64)
    for bit in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
        longer = common + (1 << bit)
        fits = longer <= limit
        x, y = np.where(fits, a + longer, a), np.where(fits, b + longer, b)
        equal = (prefix[x] - prefix[a]) * inverse[a] == (prefix[y] - prefix[b]) * inverse[b]
        common = np.where(fits & equal, longer, common)
    lengths = np.maximum(np.append(common, 0), np.append(0, common))
    return suffixes, np.maximum(lengths, shortest)


def _duplicate_lines(part: Slice, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
    breaks = np.flatnonzero(part.data == 10)
    line = np.searchsorted(breaks, words.starts)
    first = np.ones(len(line), bool)
    first[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    line, text = line[first], text[first]
    starts = np.maximum(np.concatenate(([0], breaks + 1))[line], part.offsets[text])
    ends = np.minimum(np.append(breaks, len(part.data))[line], part.offsets[text + 1])
    keys = mix(run_hash(running_hash(part.data), starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    again = keys[order[1:]] == keys[order[:-1]]
    return np.bincount(text[order[1:][again]], minlength=len(part))


def measure(part: Slice, rules: Rules) -> dict[str, np.ndarray]:
    """Counts per text of a slice, see ``repetition_quality``."""
    words = find_words(part, lower=False)
    n = len(words.hashes)
    inside = np.zeros(len(part.data) + 1, np.int64)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    points = (np.cumsum(inside[:-1]) > 0) & ((part.data & 0xC0) != 0x80)
    text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
    windows = np.flatnonzero(np.arange(n) + 3 <= words.bounds[1:][text])
    keys = mix(shingle_hashes(words, 3) ^ mix(text.astype(np.uint64) + np.uint64(1)))[windows]
    places, lengths = repeated_passages(words, rules.passage_words)
    longest = np.zeros(len(part), np.int64)
    np.maximum.at(longest, text[places], lengths)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _per_text(points, part.offsets),
        "n_symbols": _per_text(_IS_SYMBOL[part.data], part.offsets),
        "n_dup_lines": _duplicate_lines(part, words),
        "n_repeat_words": _per_text(_covered(n, windows[_recurring(keys)], 3), words.bounds),
        "passage_words": _per_text(_covered(n, places, lengths), words.bounds),
        "longest_passage": longest,
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "passage_words", "longest_passage")


def verdicts(counts: dict[str, np.ndarray], rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Per text: whether it fails on length or recurring windows, and whether it is kept."""
    words = counts["n_words"]
    failed = (words < rules.min_words) | (100 * counts["n_repeat_words"] > rules.max_window_percent * words)
    repeats = ((100 * counts["passage_words"] > rules.max_covered_percent * words)
               | (100 * counts["longest_passage"] > rules.max_passage_percent * words))
    junk = 100 * counts["n_symbols"] > rules.max_symbols_percent * words
    return failed, ~failed & ~repeats & ~junk


def passing_documents(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows whose text passes the rules, with all their columns.

    Rows are filtered where they are read, without a join or a shuffle.  Null
    and empty texts fail.
    """
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [verdicts(measure(part, rules), rules)[1] for part in slices(batch.column(place))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)


def repetition_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       rules: Rules = Rules()) -> DataFrame:
    """Measure each text and say whether it passes the rules.

    Returns one row per input row: id_col, n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in three-word windows that occur again, first included),
    passage_words (words in repeated passages), longest_passage, base_failed
    (too short, or too many words in recurring windows) and kept.  Null and
    empty texts have zero counts and fail.  Other columns are ignored; null
    and repeated ids are returned as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                counts = measure(part, rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                     *map(pa.array, verdicts(counts, rules))], names=["id", *COUNTS, "base_failed", "kept"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean")
    return found.withColumnRenamed("id", id_col)
