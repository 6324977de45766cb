"""Greedy selection of a few terms, from any number of candidates, that explain a bounded set of examples.

Each step selects the term with the highest *marginal gain*. The candidates stay in a DataFrame. Each round
recomputes all their gains, then a single task takes the top page and keeps selecting from it for as long as
no term outside the page can rank higher. Gains never increase, so this gives the exact greedy order.
Only the selected terms are collected to the driver.
"""

import heapq
import json
import math
from collections.abc import Collection, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrays_overlap,
    col,
    desc,
    from_json,
    length,
    lit,
)

from ledgerlens.llm.lexicon import STEM_WILDCARD
from ledgerlens.llm.tasks import Columns, map_batches

# Number of candidates per page. This affects only the number of rounds.
PAGE_TERMS = 1024
# Minimum gain required to select a term, roughly in units of examples explained.
MIN_GAIN = 0.6


def select_terms(candidates_df: DataFrame, num_examples: int) -> dict[str, float]:
    """Select terms greedily and return a mapping from term to weight.

    Each candidate has ``term``, ``weight``, ``uses`` and ``forms`` columns. An entry in ``uses`` holds an
    ``example`` index and the ``share`` of that example's residual that the term explains. ``forms`` lists the
    term's own pattern, then those of the stems that cover it. A term is never selected along with one that covers it.
    """
    selection = _TermSelection(num_examples)
    specificity_order = col("term").endswith(STEM_WILDCARD), -length("term"), "term"
    while True:
        eligible_df = candidates_df.withColumn("gain", selection.gain()).filter(
            selection.allows() & (col("gain") >= MIN_GAIN)
        )
        page_df = (
            eligible_df.orderBy(desc("gain"), *specificity_order)
            .limit(PAGE_TERMS)
            .coalesce(1)
        )
        selected_rows = (
            map_batches(page_df, selection.picks, page_df.schema)
            .toArrow()
            .to_struct_array()
        )
        if not len(selected_rows):
            return selection.weights
        for row in selected_rows:
            selection.add(_Candidate(row))


class _Candidate:
    def __init__(self, row: pa.StructScalar):
        self.term, self.weight, self.forms = (
            row[name].as_py() for name in ("term", "weight", "forms")
        )
        self.examples, self.shares = (
            field.to_numpy() for field in row["uses"].values.flatten()
        )


class _TermSelection:
    """Tracks the selected terms and the residual (unexplained fraction) of each example."""

    def __init__(self, num_examples: int):
        self.weights = {}
        self._patterns = set()
        self._covering = set()
        self._unexplained = np.ones(num_examples)

    def add(self, candidate: _Candidate) -> None:
        self.weights[candidate.term] = candidate.weight
        self._patterns.add(candidate.forms[0])
        self._covering.update(candidate.forms)
        self._unexplained[candidate.examples] *= 1 - candidate.shares

    def gain(self) -> Column:
        residuals = _array_literal(self._unexplained.tolist(), "double")
        explained = aggregate(
            "uses",
            lit(0.0),
            lambda acc, use: acc + residuals[use["example"]] * use["share"],
        )
        return col("weight") * col("weight") * explained

    def allows(self) -> Column:
        patterns = _array_literal(self._patterns, "string")
        covering = _array_literal(self._covering, "string")
        return ~arrays_overlap("forms", patterns) & ~array_contains(
            covering, col("forms")[0]
        )

    def picks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the rows to select next from a page of candidates, in greedy order."""
        if page_batches := list(batches):
            page = pa.concat_batches(page_batches)
            selected_indices = deepcopy(self)._choose_from(
                list(map(_Candidate, page.to_struct_array()))
            )
            yield page.take(pa.array(selected_indices, pa.int64())).columns

    def _choose_from(self, page: list[_Candidate]) -> Iterator[int]:
        """Yield indices by lazy greedy selection: stale gains are upper bounds, so only the top one is recomputed."""

        def compute_priority(index: int) -> tuple[float, bool, int, str, int]:
            candidate = page[index]
            gain = candidate.weight**2 * math.fsum(
                self._unexplained[candidate.examples] * candidate.shares
            )
            return (
                -gain,
                candidate.term.endswith(STEM_WILDCARD),
                -len(candidate.term),
                candidate.term,
                index,
            )

        heap = sorted(map(compute_priority, range(len(page))))
        cutoff = heap[-1] if len(page) == PAGE_TERMS else (0.0,)
        while heap and heap[0] <= cutoff and -heap[0][0] >= MIN_GAIN:
            index = heap[0][-1]
            if (priority := compute_priority(index)) != heapq.heappop(heap):
                heapq.heappush(heap, priority)
            elif (
                self._patterns.isdisjoint(page[index].forms)
                and page[index].forms[0] not in self._covering
            ):
                self.add(page[index])
                yield index


def _array_literal(values: Collection, kind: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{kind}>")
