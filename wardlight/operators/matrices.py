"""Sparse linear algebra on DataFrames. Matrix columns are *items*, with nullable bigint ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.frames import aggregate
from wardlight.operators.skew import left_join, lookup
from wardlight.sources.scratch import materialize, materialize_and_measure, release

# Approximate number of vector entries multiplied at a time, which bounds task memory.
CHUNK_ENTRIES = 2_000_000
# A system with up to this many unknowns is at most 8 MB, and is solved directly.
MAX_DIRECT_UNKNOWNS = 1_000
# Convergence tolerance of the iterative solver, relative to the initial residual.
RESIDUAL_TOLERANCE = 1e-11
# The solver fails after this many consecutive iterations that do not halve the best error so far.
MAX_STALLED_ITERATIONS = 100


def gram_matrix(vectors_df: DataFrame, chunk_entries: int = CHUNK_ENTRIES) -> DataFrame:
    """Compute ``X'X``, where ``vectors_df`` holds the sparse rows of X.

    Each row holds an array of distinct ``items`` and an array of their ``weights``. With unit
    weights, ``value`` is the co-occurrence count of ``item_a`` and ``item_b``.

    The output size is quadratic in the row length, so callers must bound that length.
    """
    operands_df = vectors_df.selectExpr(
        "items AS leads", "weights AS factors", "items", "weights"
    )
    return sparse_product(operands_df, chunk_entries)


def sparse_product(
    rows: DataFrame, chunk_entries: int = CHUNK_ENTRIES, above_diagonal: bool = False
) -> DataFrame:
    """Compute ``X'Y``, optionally keeping only entries where ``item_a < item_b``.

    Each input row holds a row of X as ``leads`` and ``factors``, and the matching row of Y as
    ``items`` and ``weights``. Its cost is the product of the two lengths. Each task processes one
    column of X at a time and emits only the weighted sums of the matching rows of Y.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def multiply(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x_items, y_items = (
            chunk[column].flatten().dictionary_encode(null_encoding="encode")
            for column in ("leads", "items")
        )
        x_values, y_values = (
            chunk[column].flatten().to_numpy() for column in ("factors", "weights")
        )
        x_row_idx = np.repeat(
            np.arange(len(chunk)), chunk["leads"].value_lengths().to_numpy()
        )
        y_lengths = chunk["items"].value_lengths().to_numpy()
        y_offsets = np.cumsum(y_lengths) - y_lengths
        x_codes = x_items.indices.to_numpy()
        y_codes = y_items.indices.to_numpy()
        x_idx_by_code = np.split(np.argsort(x_codes), np.cumsum(np.bincount(x_codes)))[
            :-1
        ]
        for x_code, x_idx in enumerate(x_idx_by_code):
            row_idx = x_row_idx[x_idx]
            sizes = y_lengths[row_idx]
            y_idx = np.arange(sizes.sum())
            y_idx += np.repeat(y_offsets[row_idx] - (np.cumsum(sizes) - sizes), sizes)
            matched_codes = pa.array(y_codes[y_idx]).dictionary_encode()
            products = y_values[y_idx] * x_values[x_idx].repeat(sizes)
            sums = np.bincount(matched_codes.indices.to_numpy(), products).astype(float)
            result = pa.record_batch(
                {
                    "item_a": x_items.dictionary.take(np.full(len(sums), x_code)),
                    "item_b": y_items.dictionary.take(matched_codes.dictionary),
                    "value": sums,
                }
            )
            yield (
                result.filter(pc.less(*result.columns[:2]))
                if above_diagonal
                else result
            )

    def multiply_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_entries = [], 0
        for batch in batches:
            buffer.append(batch)
            num_entries += len(batch["items"].flatten())
            if num_entries >= chunk_entries:
                yield from multiply(pa.concat_batches(buffer))
                buffer, num_entries = [], 0
        if num_entries:
            yield from multiply(pa.concat_batches(buffer))

    partial_sums_df = rows.select("leads", "factors", "items", "weights").mapInArrow(
        multiply_in_chunks, "item_a bigint, item_b bigint, value double"
    )
    return aggregate(partial_sums_df, ["item_a", "item_b"], {"value": "sum(value)"})


def solve(
    equations_df: DataFrame,
    entries_df: DataFrame,
    max_direct: int = MAX_DIRECT_UNKNOWNS,
) -> DataFrame:
    """Solve the positive definite system ``(D - X'X) x = b``, with one ``solution`` per ``item``.

    ``equations_df`` holds the ``diagonal`` entry of D and the ``constant`` in b for each ``item``.
    ``entries_df`` holds the sparse matrix X as ``row``, ``item`` and ``weight``. Systems with up to
    ``max_direct`` items are solved on the driver. Larger ones use a distributed iterative solver
    that never forms X'X.
    """
    local_equations = (
        equations_df.select("item", "diagonal", "constant")
        .limit(max_direct + 1)
        .toArrow()
    )
    if len(local_equations) > max_direct:
        return _solve_conjugate_gradient(
            equations_df, materialize(entries_df, "entries")
        )
    matrix_rows_df = aggregate(
        entries_df, ["row"], {"cells": "collect_list(struct(item, weight))"}
    )
    vectors_df = matrix_rows_df.selectExpr(
        "cells.item AS items", "cells.weight AS weights"
    )
    gram = gram_matrix(vectors_df).toArrow()
    items = local_equations["item"].combine_chunks()
    indices = tuple(
        pc.index_in(gram[column], items).to_numpy() for column in ("item_a", "item_b")
    )
    system = np.diag(local_equations["diagonal"].to_numpy())
    system[indices] -= gram["value"].to_numpy()
    solution = np.linalg.solve(system, local_equations["constant"].to_numpy())
    return entries_df.sparkSession.createDataFrame(
        pa.table({"item": items, "solution": solution})
    )


def _solve_conjugate_gradient(
    equations_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Solve the system by conjugate gradients, preconditioned with D.

    Each iteration is linear in the size of ``entries_df``. Raises ``ArithmeticError`` if the solver
    does not converge.
    """
    squared_residual = "nvl(sum(residual * residual / diagonal), 0)"
    initial_df = equations_df.selectExpr(
        "item",
        "diagonal",
        "0D AS solution",
        "constant AS residual",
        "constant / diagonal AS direction",
    )
    state_df, error = materialize_and_measure(initial_df, "solver", squared_residual)
    target_error = error * RESIDUAL_TOLERANCE**2
    best_error = error
    num_stalled = 0
    checkpoint_df = state_df
    while not error <= target_error:
        row_sums_df = materialize(_row_sums(state_df, entries_df), "solver")
        state_df, curvature = materialize_and_measure(
            _with_matvec_product(state_df, entries_df, row_sums_df),
            "solver",
            "sum(direction * image)",
        )
        release(checkpoint_df, row_sums_df)
        checkpoint_df = state_df
        best_error, num_stalled = (
            (error, 0) if error < best_error / 2 else (best_error, num_stalled + 1)
        )
        if not curvature > 0 or num_stalled > MAX_STALLED_ITERATIONS:
            raise ArithmeticError(
                f"The solver stalled at error {error:.3g}, short of {target_error:.3g}"
            )
        step_size = error / curvature
        state_df = state_df.withColumns(
            {
                "solution": F.col("solution") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        ).drop("image")
        prev_error = error
        error = state_df.selectExpr(squared_residual).first()[0]
        state_df = state_df.withColumn(
            "direction",
            F.col("residual") / F.col("diagonal")
            + error / prev_error * F.col("direction"),
        )
    return state_df.select("item", "solution")


def _row_sums(state_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Multiply X by the vector ``direction``."""
    joined_df = lookup(
        entries_df,
        state_df.select("item", "direction"),
        ["item"],
        "row",
        match_nulls=True,
    )
    return aggregate(joined_df, ["row"], {"row_sum": "sum(weight * direction)"})


def _with_matvec_product(
    state_df: DataFrame, entries_df: DataFrame, row_sums_df: DataFrame
) -> DataFrame:
    """Add ``image``: the product of ``D - X'X`` and the vector ``direction``."""
    joined_df = lookup(entries_df, row_sums_df, ["row"], "nvl(item, 0)")
    item_sums_df = aggregate(joined_df, ["item"], {"overlap": "sum(weight * row_sum)"})
    return (
        left_join(state_df, item_sums_df, ["item"], match_nulls=True)
        .withColumn("image", F.expr("diagonal * direction - nvl(overlap, 0)"))
        .drop("overlap")
    )
