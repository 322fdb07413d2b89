"""A small feed-forward classifier trained by Adam on Spark, on all rows at a time or on mini-batches.

Spark ML's perceptron has no activation, penalty or Adam options, so the
network is trained here.  On all rows, every update is one Spark job.  The training rows are
standardised once and cached per partition as numpy blocks (an RDD of
matrices: per-partition iterative work is what RDDs are for, and it spares
every step a row-to-Arrow conversion).  The current weights travel to the
tasks inside the job's closure (a few thousand numbers); each task runs the
forward and backward pass on its block and returns its loss and gradient sums;
the sums are reduced, at most one vector per core reaching the driver, which
applies the penalties, the Adam step (Kingma and Ba, 2015) and the
max-norm cap (Srivastava et al., 2014).  Several variants share each pass.

On mini-batches, every epoch is one Spark job: tasks work through their own batches,
each starting from the same weights, and the weights they end with are averaged
(McMahan et al., 2017).

Network: inputs standardised with training statistics, hidden layers of ReLU
units, one sigmoid output, binary cross-entropy.  Kernel penalties act on the
hidden layers' weights (not biases); activity penalties on the hidden layers'
outputs, averaged over rows.  The max-norm cap rescales each hidden unit's
incoming weight vector to Euclidean norm at most ``max_norm`` after every update.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.models.partials import add_up, sum_partials


@dataclass(frozen=True)
class NetworkSpec:
    hidden: tuple[int, ...] = (10, 10)
    kernel_l1: float = 0.0
    kernel_l2: float = 0.0
    activity_l1: float = 0.0
    activity_l2: float = 0.0
    max_norm: float | None = None


# The five variants compared on passenger survival.
VARIANTS: dict[str, NetworkSpec] = {
    "plain": NetworkSpec(),
    "l1": NetworkSpec(kernel_l1=0.01, activity_l1=0.01),
    "l2": NetworkSpec(kernel_l2=0.01, activity_l2=0.01),
    "max_norm": NetworkSpec(max_norm=2.0),
    "max_norm_l2": NetworkSpec(kernel_l2=0.01, activity_l2=0.01, max_norm=2.0),
}


@dataclass
class NetworkModel:
    spec: NetworkSpec
    weights: list[np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    history: list[float] = field(default_factory=list)

    def kernel_penalty(self) -> float:
        return kernel_penalty(self.spec, self.weights)

    def hidden_norms(self) -> list[np.ndarray]:
        return [np.linalg.norm(w, axis=0) for w in self.weights[0:-2:2]]

    def probability(self, features: str = "features") -> Column:
        """Survival probability as a vectorised (Arrow batch) column expression."""
        weights, mean, scale = self.weights, self.mean, self.scale

        @F.pandas_udf(T.DoubleType())
        def predict(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype="float64")
            matrix = (np.stack(x.to_numpy()).astype(np.float64) - mean) / scale
            return pd.Series(forward(weights, matrix)[-1][:, 0])

        return predict(F.col(features))


def glorot(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def init_weights(d: int, spec: NetworkSpec, seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    sizes = [d, *spec.hidden, 1]
    weights = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        weights.append(glorot(rng, fan_in, fan_out))
        weights.append(np.zeros(fan_out))
    return weights


def forward(weights: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Activations of every layer: hidden ReLU outputs, then the sigmoid output."""
    acts = [x]
    n_layers = len(weights) // 2
    for layer in range(n_layers):
        z = acts[-1] @ weights[2 * layer] + weights[2 * layer + 1]
        if layer < n_layers - 1:
            acts.append(np.maximum(z, 0.0))
        else:
            acts.append(1.0 / (1.0 + np.exp(-np.clip(z, -500, 500))))
    return acts


def batch_gradients(spec: NetworkSpec, weights: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, float, list[np.ndarray]]:
    """Sums over the rows of the data loss, the activity penalty and their gradients."""
    acts = forward(weights, x)
    p = acts[-1][:, 0]
    eps = 1e-7
    q = np.clip(p, eps, 1 - eps)
    loss = float(-np.sum(y * np.log(q) + (1 - y) * np.log(1 - q)))
    n_layers = len(weights) // 2
    activity = 0.0
    grads: list[np.ndarray] = [np.empty(0)] * len(weights)
    delta = (p - y)[:, None]
    for layer in reversed(range(n_layers)):
        inputs = acts[layer]
        grads[2 * layer] = inputs.T @ delta
        grads[2 * layer + 1] = delta.sum(axis=0)
        if layer == 0:
            break
        back = delta @ weights[2 * layer].T
        h = acts[layer]
        if spec.activity_l1:
            activity += spec.activity_l1 * float(np.abs(h).sum())
            back = back + spec.activity_l1 * np.sign(h)
        if spec.activity_l2:
            activity += spec.activity_l2 * float((h * h).sum())
            back = back + 2.0 * spec.activity_l2 * h
        delta = back * (h > 0)
    return loss, activity, grads


def kernel_penalty(spec: NetworkSpec, weights: list[np.ndarray]) -> float:
    hidden = weights[0:-2:2]
    total = 0.0
    if spec.kernel_l1:
        total += spec.kernel_l1 * sum(float(np.abs(w).sum()) for w in hidden)
    if spec.kernel_l2:
        total += spec.kernel_l2 * sum(float((w * w).sum()) for w in hidden)
    return total


def kernel_penalty_gradients(spec: NetworkSpec, weights: list[np.ndarray]) -> list[np.ndarray]:
    out = [np.zeros_like(w) for w in weights]
    for i in range(0, len(weights) - 2, 2):
        if spec.kernel_l1:
            out[i] += spec.kernel_l1 * np.sign(weights[i])
        if spec.kernel_l2:
            out[i] += 2.0 * spec.kernel_l2 * weights[i]
    return out


def cap_norms(spec: NetworkSpec, weights: list[np.ndarray]) -> None:
    if spec.max_norm is None:
        return
    for i in range(0, len(weights) - 2, 2):
        norms = np.linalg.norm(weights[i], axis=0)
        weights[i] *= np.minimum(1.0, spec.max_norm / np.maximum(norms, 1e-12))


@dataclass
class Adam:
    """Adam's running means for one network's weights, and its rates."""

    mean: list[np.ndarray]
    square: list[np.ndarray]
    steps: int = 0
    rate: float = 0.001
    beta_1: float = 0.9
    beta_2: float = 0.999
    epsilon: float = 1e-7

    @classmethod
    def start(cls, weights: list[np.ndarray], **rates: float) -> Adam:
        return cls([np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], **rates)

    def update(self, spec: NetworkSpec, weights: list[np.ndarray], grads: list[np.ndarray]) -> None:
        """Change the weights by one step down the mean data gradients and the weight penalty's, then cap their norms."""
        self.steps += 1
        rate = self.rate * np.sqrt(1 - self.beta_2**self.steps) / (1 - self.beta_1**self.steps)
        for j, (grad, penalty) in enumerate(zip(grads, kernel_penalty_gradients(spec, weights))):
            g = grad + penalty
            self.mean[j] = self.beta_1 * self.mean[j] + (1 - self.beta_1) * g
            self.square[j] = self.beta_2 * self.square[j] + (1 - self.beta_2) * g * g
            weights[j] = weights[j] - rate * self.mean[j] / (np.sqrt(self.square[j]) + self.epsilon)
        cap_norms(spec, weights)


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for a in like:
        out.append(flat[pos : pos + a.size].reshape(a.shape))
        pos += a.size
    return out


BLOCK_ROWS = 16_384


def _blocks(data: DataFrame, mean: np.ndarray, scale: np.ndarray):
    """Standardised (x, y) numpy blocks of at most ``BLOCK_ROWS`` rows, cached.

    Rows that fill fewer blocks than the cluster has cores take a task for each block, since every step
    pays for its tasks; more rows are spread over all cores at least.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    needed = min(cores, -(-data.count() // BLOCK_ROWS))
    if needed < cores or data.rdd.getNumPartitions() < cores:
        data = data.repartition(max(1, needed))

    def to_block(rows):
        while block := list(islice(rows, BLOCK_ROWS)):
            x = np.asarray([r[0] for r in block], dtype=np.float64)
            yield (x - mean) / scale, np.asarray([r[1] for r in block], dtype=np.float64)

    return data.rdd.mapPartitions(to_block).cache()


def _gradient_sums(blocks, specs: list[NetworkSpec], weight_sets: list[list[np.ndarray]]) -> np.ndarray:
    """[rows, then per spec: loss, activity penalty, flattened gradients], summed over all blocks."""

    def partial(block):
        x, y = block
        parts = [np.array([len(y)], dtype=np.float64)]
        for spec, ws in zip(specs, weight_sets):
            loss, activity, grads = batch_gradients(spec, ws, x, y)
            parts.append(np.array([loss, activity]))
            parts.append(_flatten(grads))
        return np.concatenate(parts)

    return add_up(blocks.map(partial), np.add)


def standardisation(rows: DataFrame, features: str) -> tuple[np.ndarray, np.ndarray]:
    """Per-feature mean and deviation of the training rows (deviation 1 where constant)."""
    vec = array_to_vector(F.col(features))
    stats = rows.select(Summarizer.metrics("mean", "std").summary(vec).alias("s")).first()["s"]
    mean = stats["mean"].toArray()
    scale = stats["std"].toArray()
    scale = np.where(scale > 0, scale, 1.0)
    return mean, scale


def train_networks(
    rows: DataFrame,
    specs: Mapping[str, NetworkSpec],
    features: str = "features",
    label: str = "label",
    steps: int = 200,
    learning_rate: float = 0.001,
    seed: int = 0,
) -> dict[str, NetworkModel]:
    """Train each spec by ``steps`` full-batch Adam updates; all specs share every pass over the rows."""
    data = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    d = len(data.first()["x"])
    mean, scale = standardisation(data, "x")
    blocks = _blocks(data, mean, scale)
    names = list(specs)
    spec_list = [specs[n] for n in names]
    weight_sets = [init_weights(d, spec, seed) for spec in spec_list]
    adams = [Adam.start(ws, rate=learning_rate) for ws in weight_sets]
    histories: list[list[float]] = [[] for _ in names]
    for _ in range(steps):
        total = _gradient_sums(blocks, spec_list, weight_sets)
        n = total[0]
        pos = 1
        for i, spec in enumerate(spec_list):
            ws = weight_sets[i]
            size = sum(w.size for w in ws)
            loss, activity = total[pos], total[pos + 1]
            grads = _unflatten(total[pos + 2 : pos + 2 + size] / n, ws)
            pos += 2 + size
            histories[i].append(loss / n + activity / n + kernel_penalty(spec, ws))
            adams[i].update(spec, ws, grads)
    blocks.unpersist()
    return {
        name: NetworkModel(spec_list[i], weight_sets[i], mean, scale, histories[i]) for i, name in enumerate(names)
    }


#: A task trains on at least this many batches between two averages, so few rows take few tasks.
LEAST_BATCHES = 256


def train_on_batches(
    batches: DataFrame,
    specs: Mapping[str, NetworkSpec],
    features: str = "features",
    label: str = "label",
    learning_rate: float = 0.001,
    seed: int = 0,
) -> list[tuple[int, int, dict[str, NetworkModel]]]:
    """Train each spec on mini-batches; return (epoch, batches used, models after it) for every epoch.

    ``batches`` has ``epoch``, ``batch``, ``position``, ``features`` and ``label``.  Every gradient comes from one
    batch, and each batch is used once.  An epoch's batches are dealt to tasks by their number.  Weights and Adam's means
    are averaged after each epoch, weighted by the batches behind them.
    """
    rows = batches.select("epoch", "batch", "position", F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    mean, scale = standardisation(rows, "x")
    whole = rows.groupBy("epoch", "batch").agg(F.array_sort(F.collect_list(F.struct("position", "x", "y"))).alias("rows"))
    whole = whole.select("epoch", "batch", F.col("rows.x").alias("x"), F.col("rows.y").alias("y")).cache()
    counts = {r["epoch"]: r["count"] for r in whole.groupBy("epoch").count().orderBy("epoch").collect()}
    states = {name: (ws := init_weights(len(mean), spec, seed), Adam.start(ws, rate=learning_rate)) for name, spec in specs.items()}
    cores = batches.sparkSession.sparkContext.defaultParallelism
    out = []
    for epoch, count in counts.items():

        def worked(parts: Iterator[pd.DataFrame], states=states) -> Iterator[pd.DataFrame]:
            used = 0
            for part in parts:
                for x, y in zip(part["x"], part["y"]):
                    x, y = (np.stack(x) - mean) / scale, np.asarray(y)
                    for name, (weights, adam) in states.items():
                        grads = batch_gradients(specs[name], weights, x, y)[2]
                        adam.update(specs[name], weights, [g / len(y) for g in grads])
                    used += 1
            if used:
                ends = [_flatten([*weights, *adam.mean, *adam.square]) for weights, adam in states.values()]
                yield pd.DataFrame({"sums": [np.concatenate([[1.0, used], *(used * end for end in ends)])]})

        tasks = max(1, min(cores, count // LEAST_BATCHES))
        dealt = whole.where(F.col("epoch") == epoch).repartition(tasks, "batch").sortWithinPartitions("batch")
        total = sum_partials(dealt.select("x", "y").mapInPandas(worked, "sums array<double>"), "sums")
        averaged, at = total[2:] / total[1], 0
        for name, (weights, adam) in states.items():
            like = [*weights, *adam.mean, *adam.square]
            size = sum(a.size for a in like)
            new, n = _unflatten(averaged[at : at + size], like), len(weights)
            cap_norms(specs[name], new[:n])
            steps = adam.steps + round(total[1] / total[0])
            states[name] = (new[:n], Adam(new[n : 2 * n], new[2 * n :], steps, learning_rate))
            at += size
        models = {name: NetworkModel(specs[name], [w.copy() for w in weights], mean, scale) for name, (weights, _) in states.items()}
        out.append((epoch, count, models))
    whole.unpersist()
    return out
