"""Find credentials in texts: fixed patterns, and a small network for the rest.

Patterns find assignments to credential names, access keys and long
hexadecimal strings.  Other long runs of key characters, and shorter ones after a
name that suggests a credential, are candidates.  A character convolutional
network judges them together with the text around them.  It looks at all of a
long candidate, part by part, and the highest score counts.

The network is trained here.  Its secrets are what the patterns found, and
generated keys of other formats.  Its harmless runs are those made of plain words
and numbers, found or generated.  Generated runs stand in surroundings taken from the
texts.  Candidates that may be secrets of an unknown format are not trained on.

Scores are calibrated on key formats held back from training.  The threshold is
the highest that still finds ``recall`` of those keys.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
LABELLED_ROWS = 6000     # findings the network learns from, half of them secrets

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_DIGIT = re.compile(r"[0-9]")
_NAMED = re.compile(r"""(?ai:pass|pwd|key|auth|cred|login|private|secret|token)[A-Za-z0-9_-]{0,20}["']?(?:\x20*[:=]\x20*|\x20is\x20)["']?"""
                    r"""([^\s"'<>,;]{6,})""")
_PART = r"(?:[0-9]+|[A-Za-z][a-z]{0,14}[0-9]{0,4}|[A-Z]{1,15}[0-9]{0,4})"
_HARMLESS = re.compile(rf"[+/_-]*{_PART}(?:[+/_-]+{_PART})*[+/_-]*=*[.:!?)]*|[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}")
_WORD = re.compile(r"\b[A-Za-z][a-z]{2,11}\b")

BEFORE, INSIDE, AFTER = 16, 40, 8
STEP = 10      # from one part of a long candidate to the next
_WIDTH = BEFORE + INSIDE + AFTER
_CLASSES = 10


def _classes() -> np.ndarray:
    """Class of each character code below 256: what a reader of keys tells apart."""
    out = np.full(256, 9, np.uint8)
    for group, chars in enumerate(("\0", " \t\r\n", "0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                   "+/_-", "=:", "\"'`")):
        out[[ord(c) for c in chars]] = group
    return out


_CLASS_OF = _classes()

Span = tuple[int, int, int]     # start, end, index in KINDS


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, in order of start and kind."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def apart(spans: list[tuple[int, int]], others: list[tuple]) -> list[tuple[int, int]]:
    """Those spans that overlap none of the others, which are in order of their start."""
    starts, reach = [o[0] for o in others], list(accumulate((o[1] for o in others), max))
    before = [bisect_left(starts, end) for _, end in spans]
    return [s for s, n in zip(spans, before) if not n or reach[n - 1] <= s[0]]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Runs of at least 16 key characters with a digit, and runs of 6 after a name that suggests a credential."""
    named = [m.span(1) for m in _NAMED.finditer(text)]
    runs = [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]
    return sorted(named + apart(runs, named))


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping parts of a candidate that each fit a view; the last one ends with it."""
    last = max(start, end - INSIDE)
    return [(s, min(end, s + INSIDE)) for s in [*range(start, last, STEP), last]]


def view(text: str, start: int, end: int, context: bool = True) -> np.ndarray:
    """Character classes of a candidate and its surroundings, in fixed places."""
    before = text[max(0, start - BEFORE):start] if context else ""
    after = text[end:end + AFTER] if context else ""
    shown = before.rjust(BEFORE, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0") + after.ljust(AFTER, "\0")
    codes = np.frombuffer(shown.encode("utf-32-le"), np.uint32)
    return _CLASS_OF[np.minimum(codes, 255)]


@dataclass
class Network:
    """One convolution over character classes, maximum and mean over places, then a logistic layer."""

    filters: np.ndarray      # (span * classes, filters)
    offsets: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0       # calibration of the score
    shift: float = 0.0
    threshold: float = 0.5
    span: int = 5

    def _layers(self, views: np.ndarray):
        marks = np.eye(_CLASSES, dtype=np.float32)[views]
        n, width, _ = marks.shape
        places = np.lib.stride_tricks.sliding_window_view(marks, self.span, axis=1)
        places = places.transpose(0, 1, 3, 2).reshape(n, width - self.span + 1, -1)
        hidden = np.maximum(places @ self.filters + self.offsets, 0)
        top = hidden.argmax(axis=1)
        pooled = np.concatenate((hidden.max(axis=1), hidden.mean(axis=1)), axis=1)
        return places, hidden, top, pooled

    def score(self, views: np.ndarray) -> np.ndarray:
        return self._layers(views)[3] @ self.weights + self.bias

    def probability(self, views: np.ndarray) -> np.ndarray:
        """Calibrated probability that each view shows a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.score(views) + self.shift, -50, 50)))

    def gradients(self, views: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        places, hidden, top, pooled = self._layers(views)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -50, 50))) - labels) / len(labels)
        f = self.filters.shape[1]
        back = np.repeat((error[:, None] * self.weights[f:])[:, None] / hidden.shape[1], hidden.shape[1], axis=1)
        rows, cols = np.indices(top.shape)
        back[rows, top, cols] += error[:, None] * self.weights[:f]
        back *= hidden > 0
        return [np.einsum("npk,npf->kf", places, back, optimize=True), back.sum(axis=(0, 1)), pooled.T @ error,
                np.array(error.sum())]


def train(views: np.ndarray, labels: np.ndarray, recall: float = 0.98, filters: int = 16, epochs: int = 12,
          held_out: np.ndarray | None = None) -> Network:
    """Fit on some of the rows; calibrate and set the threshold on those ``held_out``, by default a quarter."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(labels))
    held = len(labels) // 4
    if held_out is not None:
        order, held = order[np.argsort(~held_out[order], kind="stable")], int(held_out.sum())
    views, labels = views[order], labels[order].astype(np.float32)
    net = Network(rng.normal(0, 0.2, (5 * _CLASSES, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.2, 2 * filters).astype(np.float32))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.offsets, net.weights, np.zeros(()))]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(held + rng.permutation(len(labels) - held), max(1, (len(labels) - held) // 64)):
            step += 1
            moves = []
            for (mean, square), g in zip(state, net.gradients(views[at], labels[at])):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                moves.append(0.01 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
            net.filters, net.offsets = net.filters - moves[0], net.offsets - moves[1]
            net.weights, net.bias = net.weights - moves[2], net.bias - float(moves[3])
    scores, truth = net.score(views[:held]), labels[:held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(net.slope * scores + net.shift, -50, 50))) - truth
        net.slope -= 0.1 * float((error * scores).mean() + 0.001 * (net.slope - 1))
        net.shift -= 0.1 * float(error.mean())
    secrets = np.sort(net.probability(views[:held])[truth > 0])
    if len(secrets):
        net.threshold = float(secrets[int((1 - recall) * len(secrets))])
    return net


_ALNUM = string.ascii_letters + string.digits
_LOWER, _UPPER = string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits
# What comes before a generated key, inside the run or as a name; its characters; its shortest and longest length.
_FORMATS = (("", "ghp_", _ALNUM, 36, 36), ("", "", _ALNUM + "+/", 24, 44), ("", "", _LOWER, 20, 40), ("", "", _UPPER, 20, 32),
            ("", "com/services/T0000/B0000/", _ALNUM, 20, 28), ("", "xoxb-", _ALNUM, 24, 40),
            ("pwd: ", "", _ALNUM + "!#$%&*", 8, 14), ("auth=", "", _LOWER, 8, 15))
_HELD_OUT_FORMATS = (("", "sk_live_", _ALNUM, 24, 24), ("", "", _ALNUM + "_-", 43, 43), ("", "api/v2/hooks/2024/", _ALNUM, 24, 32),
                     ("login_key = ", "", _ALNUM, 8, 12))


def generated_runs(surroundings: list[str], formats=_FORMATS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A made-up key and a harmless run in each of the surroundings: (views, labels)."""
    rng, views, labels = random.Random(seed), [], []
    for around in surroundings:
        before, after = around[:BEFORE], around[BEFORE:]
        name, lead, chars, shortest, longest = rng.choice(formats)
        key = lead + "".join(rng.choices(chars, k=rng.randint(shortest, longest)))
        words = _WORD.findall(around) or ["part"]
        number = str(rng.randrange(10 ** rng.choice((1, 2, 4))))
        harmless = rng.choice((
            ("", "".join(rng.choices(string.digits, k=rng.randint(16, 20)))),
            ("", rng.choice("-_/").join([*rng.choices(words, k=rng.randint(3, 9)), number])),
            ("", f"20{rng.randrange(10, 30)}/{rng.randrange(10, 13)}/{number}/" + "-".join(rng.choices(words, k=4))),
            (rng.choice(("pwd: ", "auth=", "login_key = ", "key: ")), rng.choice(words).ljust(6, "e"))))
        for label, (name, run) in ((1, (name, key)), (0, harmless)):
            text, start = before + name + run + after, len(before + name)
            shown = parts(start, start + len(run))
            for s, e in shown[-1:] if label else shown:      # a key ends its run
                views.append(view(text, s, e))
                labels.append(label)
    return np.array(views, np.uint8).reshape(-1, _WIDTH), np.array(labels, np.float32)


def labelled_findings(texts: DataFrame, rows: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About ``rows`` findings of all texts, and as many generated runs: (views, labels, held out)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views, labels = [], []
            for text in batch.column(1).to_pylist():
                if not text:
                    continue
                spans, base = candidate_spans(text), pattern_spans(text)
                starts = [s for s, _ in spans]
                for start, end, kind in base:
                    if kind == 0:
                        last = bisect_left(starts, end) - 1
                        if last < 0 or starts[last] < start:
                            continue
                        start = starts[last]
                    views += [view(text, start, end).tobytes(), view(text, start, end, False).tobytes()]
                    labels += [1, 1]
                for start, end in apart(spans, base):
                    if _HARMLESS.fullmatch(text, start, end):
                        for s, e in parts(start, end):
                            views += [view(text, s, e).tobytes(), view(text, s, e, False).tobytes()]
                            labels += [0, 0]
                gap = text.find(" ", len(text) // 2) + 1
                views.append((text[max(0, gap - BEFORE):gap].rjust(BEFORE) + " " + text[gap:gap + AFTER]).encode())
                labels.append(2)
            yield pa.RecordBatch.from_arrays([pa.array(views, pa.binary()), pa.array(labels, pa.int32())],
                                             names=["view", "label"])

    found = texts.mapInArrow(run, "view binary, label int").distinct().checkpoint(eager=True)
    sizes = {r["label"]: r["n"] for r in found.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    size = F.when(F.col("label") == 1, sizes.get(1, 1)).when(F.col("label") == 0, sizes.get(0, 1)).otherwise(sizes.get(2, 1))
    sample = found.where(F.pmod(F.xxhash64("view"), size) < rows // 2).orderBy("view", "label").collect()
    real = [r for r in sample if r["label"] < 2]
    around = [bytes(r["view"]).decode() for r in sample if r["label"] == 2]
    around = random.Random(3).choices(around, k=rows // 2) if around else []
    cut = len(around) // 4
    sets = [(np.frombuffer(b"".join(bytes(r["view"]) for r in real), np.uint8).reshape(-1, _WIDTH),
             np.array([r["label"] for r in real], np.float32)),
            generated_runs(around[cut:]), generated_runs(around[:cut], _HELD_OUT_FORMATS, 6)]
    return (np.concatenate([v for v, _ in sets]), np.concatenate([n for _, n in sets]),
            np.repeat([False, False, True], [len(n) for _, n in sets]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = 0.98,
                 labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Spans of secrets in every text.

    Returns one row per input row: id_col, n_assign, n_access, n_hex, n_model
    (spans by kind), base_sha256 (SHA-256 of the joined pattern spans) and spans
    (all of them, joined).  A joined span reads kind:start:end, in code points
    with the end exclusive, ordered by start and kind.  Null texts are empty.
    Null and repeated ids are returned as they are; other columns are ignored.

    The network learns from about ``labelled_rows`` findings and as many generated runs.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    views, labels, held_out = labelled_findings(texts, labelled_rows)
    net = train(views, labels, recall, held_out=held_out) if 0 < labels.sum() < len(labels) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            rows, places, views, owner = [], [], [], []
            for i, text in enumerate(texts if net else ()):
                for start, end in apart(candidate_spans(text), base[i]):
                    rows.append(i)
                    places.append((start, end, 3))
                    for s, e in parts(start, end):
                        views.append(view(text, s, e))
                        owner.append(len(places) - 1)
            highest = np.zeros(len(places))
            for k in range(0, len(views), 1024):
                np.maximum.at(highest, owner[k:k + 1024], net.probability(np.array(views[k:k + 1024])))
            added: dict[int, list[Span]] = {}
            for i in np.flatnonzero(highest >= net.threshold).tolist() if net else ():
                added.setdefault(rows[i], []).append(places[i])
            spans = [sorted(b + added[i], key=lambda s: (s[0], s[2])) if i in added else b for i, b in enumerate(base)]
            counts = [[sum(k == kind for _, _, k in s) for s in spans] for kind in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([hashlib.sha256(_joined(b).encode()).hexdigest() for b in base], pa.string()),
                 pa.array([_joined(s) for s in spans], pa.string())],
                names=["id", "n_assign", "n_access", "n_hex", "n_model", "base_sha256", "spans"])

    return texts.mapInArrow(run, f"id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, n_model bigint, "
                                 "base_sha256 string, spans string").withColumnRenamed("id", id_col)
