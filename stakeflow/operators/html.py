"""Spark side of HTML table extraction.

``extract_page_rows`` runs the lenient parser over a table of pages with
``mapInArrow``: each task parses its own pages, one Arrow batch at a time,
and emits one row per table row with its cell count and the requested
field texts.  Only (page_id, kind, html) enter Python, so the scan reads
just those columns; every later step (typing, validation, page rejection)
is native column work.

The parser module uses only the standard library and is shipped to the
Python workers by value, so executors need nothing installed.
"""

from __future__ import annotations

from typing import Mapping, Sequence

import pyspark.cloudpickle as cloudpickle
from pyspark.sql import DataFrame

from stakeflow.operators import html_rows

cloudpickle.register_pickle_by_value(html_rows)

OWN_TEXT = html_rows.OWN_TEXT


class RowSpec:
    """How to read one kind of page: row mode and (field, cell, selector) list."""

    def __init__(self, mode: str, fields: Sequence[tuple[str, int, str]]):
        self.mode = mode
        self.fields = list(fields)


def _runner(specs: Mapping[str, RowSpec], field_names: Sequence[str]):
    plan = {kind: (spec.mode, [(f, k, sel) for f, k, sel in spec.fields]) for kind, spec in specs.items()}
    names = list(field_names)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            kinds = batch.column("kind").to_pylist()
            pages = batch.column("html").to_pylist()
            out = {"page_id": [], "kind": [], "row_idx": [], "cells": []}
            for n in names:
                out[n] = []
            for pid, kind, page in zip(ids, kinds, pages):
                if kind not in plan:
                    continue
                mode, fields = plan[kind]
                rows = html_rows.extract_rows(page, mode, [(k, sel) for _, k, sel in fields])
                for idx, cells, texts in rows:
                    out["page_id"].append(pid)
                    out["kind"].append(kind)
                    out["row_idx"].append(idx)
                    out["cells"].append(cells)
                    got = {f: t for (f, _, _), t in zip(fields, texts)}
                    for n in names:
                        out[n].append(got.get(n))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("page_id", pa.int64()), ("kind", pa.string()), ("row_idx", pa.int32()),
                 ("cells", pa.int32())] + [(n, pa.string()) for n in names]))

    return run


def extract_page_rows(pages: DataFrame, specs: Mapping[str, RowSpec]) -> DataFrame:
    """One row per table row of each page: page_id, kind, row_idx, cells, field texts.

    ``pages`` needs page_id, kind and html; ``specs`` maps a kind to its
    row mode ('all_but_first' or 'tbody') and field list.  Field texts are
    raw strings (null when the cell or text node is missing).
    """
    names: list[str] = []
    for spec in specs.values():
        for f, _, _ in spec.fields:
            if f not in names:
                names.append(f)
    schema = "page_id long, kind string, row_idx int, cells int" + "".join(
        f", {n} string" for n in names)
    return pages.select("page_id", "kind", "html").mapInArrow(_runner(specs, names), schema)
