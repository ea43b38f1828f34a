"""Sparse 0/1 matrices in compressed rows, with the row-by-row product that links tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quarry.llm.text import ragged


class Rows(NamedTuple):
    """Row i has its ones in the columns ``columns[first[i]:first[i + 1]]``."""

    first: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        """Columns become rows; within a row, ones stand in ascending order."""
        counts = np.bincount(self.columns, minlength=self.width)
        owners = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.concatenate([[0], np.cumsum(counts)]), owners[order], len(self.first) - 1)


def spans(lengths: np.ndarray) -> Rows:
    """One row for each span of a sequence that they cut up without gaps."""
    first = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(first, np.arange(first[-1]), int(first[-1]))


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nonzero cells of a·b as (row, column, value), in ascending order.

    Gustavson's way: row i of the product is the sum of those rows of ``b`` that row i of
    ``a`` names, so only cells that hold something are ever formed.
    """
    sizes = np.diff(b.first)[a.columns]
    columns = b.columns[ragged(b.first[:-1][a.columns], sizes)]
    rows = np.repeat(np.repeat(np.arange(len(a.first) - 1), np.diff(a.first)), sizes)
    cells = rows * b.width + columns
    if len(cells) and (cells[1:] < cells[:-1]).any():
        cells.sort()
    new = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[new] // max(b.width, 1), cells[new] % max(b.width, 1), np.diff(new, append=len(cells))
