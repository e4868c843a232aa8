"""Logistic regression on principal components, learnt from the sparse vectors behind them.

A component is a weighted sum of a row's slots, so a model's answers can be had from
the slots with weights that each task multiplies out.  Rows then stay as small as
their text, where 500 components take 4 KB each.  The model is the one that Spark's
``LogisticRegression`` fits on the components: same loss, scaling, penalties and
stopping rule.  Blocks are multiplied in single precision and summed in double.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCAModel, VectorIndexerModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepage.operators.features import sparse_parts
from cepage.session import discard, store

# Rows that are multiplied at a time.
BLOCK_ROWS = 1000
# Components, in bytes a core, that Spark's own fit keeps in memory and goes over faster.
DENSE_BYTES = 128 << 20
# Larger axes would be sent to all tasks at every step, so Spark's own fit reads their components from a table.
AXES_BYTES = 1 << 20
# The size of such a table, in bytes a core, above which sparse vectors take less space and no more time.
TABLE_BYTES = 16 << 20
# Rows that one task goes over.
TASK_ROWS = 500_000
# Steps that the search for a minimum remembers.
MEMORY = 10


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks: labels, folds, the slots in use, and each value with its place in a matrix of these slots.

    Where every row has every slot, values are in the order of their places, which are left out.
    """
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            used, slots = np.unique(part.column(2).flatten().to_numpy(), return_inverse=True)
            rows = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
            places = rows * len(used) + slots if len(slots) < len(part) * len(used) else np.empty(0)
            block = (part.column(0).to_numpy().astype(np.int32), part.column(1).to_numpy().astype(np.int32),
                     used.astype(np.int32), places.astype(np.int32), part.column(3).flatten().to_numpy().astype(np.float32))
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in block],
                                  names=["labels", "folds", "used", "places", "cells"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's labels, folds, slots in use, and matrix of rows by these slots."""
    for batch in batches:
        for block in zip(*batch.columns):
            labels, folds, used, places, cells = (np.frombuffer(x.as_buffer(), kind) for x, kind in
                                                  zip(block, (np.int32, np.int32, np.int32, np.int32, np.float32)))
            matrix = cells
            if len(cells) < len(labels) * len(used):
                matrix = np.zeros(len(labels) * len(used), np.float32)
                matrix[places] = cells
            yield labels, folds, used, matrix.reshape(len(labels), len(used))


def _sums(blocks: DataFrame, add: Callable[..., list[np.ndarray]],
          finish: Callable[[list[np.ndarray]], list[np.ndarray]] = list) -> list[np.ndarray]:
    """Sum what ``add`` makes of each block.  One partial sum of each task, as ``finish`` leaves it, reaches the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            total = add(total, *block)
        if total is not None:
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in finish(total)],
                                  names=[f"sum_{i}" for i in range(3)])

    found = blocks.mapInArrow(partial, "sum_0 binary, sum_1 binary, sum_2 binary").toArrow()
    return [sum(np.frombuffer(x.as_buffer()) for x in column) for column in found.columns]


def _moments(blocks: DataFrame, axes: Broadcast, classes: int, folds: int) -> list[np.ndarray]:
    """By fold: rows of each class, and the components' sums and sums of squares."""
    def add(total, labels, fold, used, matrix):
        width = axes.value.shape[1]
        total = total or [np.zeros((folds, classes)), np.zeros((folds, width)), np.zeros((folds, width))]
        components = matrix @ axes.value[used]
        for i in range(folds):
            own = fold == i
            total[0][i] += np.bincount(labels[own], minlength=classes)
            total[1][i] += components[own].sum(0)
            total[2][i] += np.square(components[own]).sum(0)
        return total

    return [x.reshape(folds, -1) for x in _sums(blocks, add)]


def _chances(matrix: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's score by model and class, from weights by slot, model and class."""
    scores = matrix @ weights.reshape(len(weights), -1)
    return scores.reshape(len(matrix), *offsets.shape) + offsets


def _slopes(blocks: DataFrame, axes: Broadcast, weights: np.ndarray, offsets: np.ndarray,
            held_out: np.ndarray) -> list[np.ndarray]:
    """Each model's log loss over the rows outside its held-out fold, and its slope by weights and by offsets.

    ``weights`` go by component, model and class.
    """
    small, shifts, shape = weights.astype(np.float32), offsets.astype(np.float32), weights.shape

    def add(total, labels, folds, used, matrix):
        if total is None:
            by_slot = (axes.value.astype(np.float32) @ small.reshape(shape[0], -1)).reshape(-1, *shape[1:])
            total = [np.zeros(shape[1]), np.zeros((len(by_slot), shape[1] * shape[2])), np.zeros(shape[1:]), by_slot]
        chances = _chances(matrix, total[3][used], shifts)
        chances -= chances.max(2, keepdims=True)
        rows = np.arange(len(labels))
        own = chances[rows, :, labels]
        np.exp(chances, out=chances)
        sums = chances.sum(2)
        chances /= sums[:, :, None]
        chances[rows, :, labels] -= 1
        learnt = folds[:, None] != held_out
        chances *= learnt[:, :, None]
        total[0] += np.where(learnt, np.log(sums) - own, 0).sum(0, dtype=float)
        total[1][used] += matrix.T @ chances.reshape(len(labels), -1)
        total[2] += chances.sum(0, dtype=float)
        return total

    loss, slope, shift = _sums(blocks, add, lambda total: [total[0], axes.value.T @ total[1], total[2]])
    return [loss, slope.reshape(shape), shift.reshape(shape[1:])]


def _accuracies(blocks: DataFrame, axes: Broadcast, weights: np.ndarray, offsets: np.ndarray,
                held_out: np.ndarray) -> np.ndarray:
    """The share of each model's held-out rows that it names right."""
    def add(total, labels, folds, used, matrix):
        if total is None:
            total = [np.zeros(len(held_out)), np.zeros(len(held_out)), np.zeros(0),
                     (axes.value @ weights.reshape(len(weights), -1)).reshape(-1, *offsets.shape)]
        asked = folds[:, None] == held_out
        total[0] += (asked & (_chances(matrix, total[3][used], offsets).argmax(2) == labels[:, None])).sum(0)
        total[1] += asked.sum(0)
        return total

    right, asked, _ = _sums(blocks, add, lambda total: total[:3])
    return right / asked


def minimum(start: np.ndarray, absolute: np.ndarray, steps: Sequence[int],
            tolerance: float) -> Generator[np.ndarray, tuple[float, np.ndarray], list[np.ndarray]]:
    """Minimise a loss plus ``absolute * |x|`` by L-BFGS, kept to one orthant a step where ``absolute`` is set.

    Yields each place where it needs the loss and its slope, which are to be sent.  Returns the
    places reached after each number of ``steps``.
    """
    def whole(x, found):
        value, slope = found
        return value + absolute @ np.abs(x), slope

    def steepest(x, slope):
        side = np.where(x != 0, np.sign(x), -np.sign(slope))
        return np.where((x == 0) & (np.abs(slope) <= absolute), 0.0, slope + absolute * side)

    x, passed = start, {0: start}
    value, slope = whole(x, (yield x))
    first, values, known = value, [value], []
    for step in range(max(steps)):
        down = steepest(x, slope)
        if np.linalg.norm(down) <= max(tolerance * value, 1e-8):
            break
        way, shares = -down, []
        for moved, turned in reversed(known):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        if known:
            way = way * (known[-1][0] @ known[-1][1] / (known[-1][1] @ known[-1][1]))
        for (moved, turned), share in zip(known, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        way = np.where((absolute > 0) & (way * down >= 0), 0.0, way)
        orthant = np.where(x != 0, np.sign(x), -np.sign(down))
        low, high, size = 0.0, np.inf, 1.0 if known else 1 / np.linalg.norm(way)
        for _ in range(20):
            there = x + size * way
            there = np.where((absolute > 0) & (there * orthant < 0), 0.0, there)
            reached, tilt = whole(there, (yield there))
            if not reached <= value + 1e-4 * (down @ (there - x)):
                high = size
            elif not absolute.any() and tilt @ way < 0.9 * (down @ way):
                low = size
            else:
                break
            size = (low + high) / 2 if high < np.inf else 2 * size
        if not reached < value:
            break
        if (there - x) @ (tilt - slope) > 0:
            known = [*known, (there - x, tilt - slope)][-MEMORY:]
        x, value, slope = there, reached, tilt
        if step + 1 in steps:
            passed[step + 1] = x
        values = [*values, value][-20:]
        if max(values) - value <= tolerance * first:
            break
    return [passed.get(limit, x) for limit in steps]


class ComponentRegression(LogisticRegression):
    """``LogisticRegression`` on the output of ``components``, fitted on that model's input if there are many rows.

    Both columns have to be in the table that it is fitted on.
    """

    components: PCAModel

    def _size(self, dataset: DataFrame) -> tuple[int, int, int]:
        """Number of classes, number of rows, and bytes of components a core."""
        label = F.col(self.getLabelCol())
        last, rows = dataset.agg(F.max(label), F.count(label)).first()
        return int(last) + 1, rows, rows * 8 * self.components.getK() // dataset.sparkSession.sparkContext.defaultParallelism

    def _plain(self) -> bool:
        return self.getStandardization() and self.getFitIntercept()

    def learns_together(self, dataset: DataFrame) -> bool:
        """Whether ``fold_accuracies`` can learn from ``dataset``, and is faster than many fits by Spark."""
        classes, _, size = self._size(dataset)
        return size > min(TABLE_BYTES, DENSE_BYTES) and classes >= 2 and self._plain()

    def _packed(self, dataset: DataFrame, rows: int, fold: Column) -> DataFrame:
        parts = sparse_parts(F.col(self.components.getInputCol()))
        tasks = max(dataset.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
        return (dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"), fold.cast("int").alias("fold"),
                               parts.alias("parts"))
                .select("label", "fold", "parts.indices", "parts.values")
                .mapInArrow(_pack, "labels binary, folds binary, used binary, places binary, cells binary")
                .repartition(tasks).persist())

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        classes, rows, size = self._size(dataset)
        wide = 8 * self.components.getK() * self.components._java_obj.pc().numRows() > AXES_BYTES
        small = size <= (min(TABLE_BYTES, DENSE_BYTES) if wide else DENSE_BYTES)
        if small or classes < 2 or not self._plain():
            if not (wide and small):
                return super()._fit(dataset)
            ready = store(dataset.select(self.getFeaturesCol(), self.getLabelCol()))
            try:
                return super()._fit(ready)
            finally:
                discard(ready)
        blocks = self._packed(dataset, rows, F.lit(0))
        axes = dataset.sparkSession.sparkContext.broadcast(self.components.pc.toArray())
        try:
            (weights, offsets), = _learn(blocks, axes, classes, 1, [([self], -1)])[0]
        finally:
            blocks.unpersist()
            axes.destroy()
        free = slice(0 if classes > 2 else 1, classes)
        weights, offsets = weights[:, free].T, offsets[free]
        model = self._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel", self.uid,
            DenseMatrix(*weights.shape, weights.reshape(-1), True), DenseVector(offsets), classes, classes > 2)
        return self._copyValues(self._create_model(model))

    def fold_accuracies(self, dataset: DataFrame, grid: Sequence[dict], fold: str, folds: int) -> list[float]:
        """The mean accuracy of each grid point over held-out folds.

        All models are learnt together, so that rows are packed once and each pass over
        them serves every model.  Points that differ only in ``maxIter`` are one search.
        """
        searches: dict[tuple, list[int]] = {}
        fits = [self.copy(point) for point in grid]
        for i, fit in enumerate(fits):
            searches.setdefault((fit.getRegParam(), fit.getElasticNetParam(), fit.getTol()), []).append(i)
        classes, rows, _ = self._size(dataset)
        blocks = self._packed(dataset, rows, F.col(fold))
        axes = dataset.sparkSession.sparkContext.broadcast(self.components.pc.toArray())
        try:
            tasks = [(places, held_out) for places in searches.values() for held_out in range(folds)]
            found = _learn(blocks, axes, classes, folds, [([fits[i] for i in places], held_out) for places, held_out in tasks])
            learnt = [(i, held_out, *model) for (places, held_out), models in zip(tasks, found)
                      for i, model in zip(places, models)]
            shares = _accuracies(blocks, axes, np.stack([x[2] for x in learnt], 1), np.stack([x[3] for x in learnt]),
                                 np.array([x[1] for x in learnt]))
        finally:
            blocks.unpersist()
            axes.destroy()
        return [float(np.mean([share for x, share in zip(learnt, shares) if x[0] == i])) for i in range(len(grid))]


def _search(fits: Sequence[LogisticRegression], sizes: np.ndarray, sums: np.ndarray, squares: np.ndarray):
    """Learn fits that differ only in their steps, from the rows that ``sizes``, ``sums`` and ``squares`` describe.

    Yields weights by component and class, and offsets, and is sent their loss and its slope by both.
    Returns both for each fit.
    """
    classes, rows = len(sizes), sizes.sum()
    means = sums / rows
    spread = np.maximum(squares - rows * means ** 2, 0) / max(rows - 1, 1)
    # Components that do not vary, but for rounding, teach nothing.
    varied = spread > 1e-14 * squares / rows
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, spread, 1)), 0)
    free = slice(0 if classes > 2 else 1, classes)
    width = len(range(classes)[free])
    penalty, mix = fits[0].getRegParam(), fits[0].getElasticNetParam()
    ridge = penalty * (1 - mix)
    lasso = np.zeros((len(scale) + 1, width))
    lasso[:-1] = penalty * mix

    def plain(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full = np.zeros((len(scale) + 1, classes))
        full[:, free] = x.reshape(-1, width)
        by_component = full[:-1] * scale[:, None]
        return by_component, full[-1] - means @ by_component

    start = np.zeros((len(scale) + 1, width))
    shares = np.log1p(sizes)
    start[-1] = shares - shares.mean() if classes > 2 else shares[1] - shares[0]
    search = minimum(start.reshape(-1), lasso.reshape(-1), [fit.getMaxIter() for fit in fits], fits[0].getTol())
    x = next(search)
    while True:
        value, slope, shift = yield plain(x)
        scaled = x.reshape(-1, width)[:-1]
        turn = (slope - np.outer(means, shift)) * scale[:, None]
        turn = turn[:, free] / rows + ridge * scaled
        try:
            x = search.send((value / rows + ridge / 2 * np.square(scaled).sum(),
                             np.vstack([turn, shift[free] / rows]).reshape(-1)))
        except StopIteration as end:
            found = end.value
            break
    models = []
    for by_component, offsets in map(plain, found):
        if classes > 2:
            offsets = offsets - offsets.mean()
            if not penalty:
                by_component = by_component - by_component.mean(1, keepdims=True)
        models.append((by_component, offsets))
    return models


def _learn(blocks: DataFrame, axes: Broadcast, classes: int, folds: int,
           tasks: Sequence[tuple[Sequence[LogisticRegression], int]]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Learn each task's fits from the rows outside its held-out fold, all in the same passes over ``blocks``.

    Returns weights by component and class, and offsets, for each fit of each task.
    """
    moments = _moments(blocks, axes, classes, folds)
    searches = [_search(fits, *(np.delete(x, held_out, 0).sum(0) if held_out >= 0 else x.sum(0) for x in moments))
                for fits, held_out in tasks]
    asked = {i: next(search) for i, search in enumerate(searches)}
    found: list = [None] * len(tasks)
    while asked:
        loss, slope, shift = _slopes(blocks, axes, np.stack([weights for weights, _ in asked.values()], 1),
                                     np.stack([offsets for _, offsets in asked.values()]),
                                     np.array([tasks[i][1] for i in asked]))
        for place, i in enumerate(list(asked)):
            try:
                asked[i] = searches[i].send((loss[place], slope[:, place], shift[place]))
            except StopIteration as end:
                found[i] = end.value
                del asked[i]
    return found


def keeps_components(indexer: VectorIndexerModel) -> bool:
    """Whether the indexer passes all values on as they are, such as when no component has few values."""
    return all(value == place for places in indexer.categoryMaps.values() for value, place in places.items())
