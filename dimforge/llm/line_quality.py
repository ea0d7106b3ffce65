"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own features, those of the lines next to it and
the label of the line before decide which. Forward-backward gives every line's
probability to be good; weighted by line length they make the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.tokens import text_slices

#: Characters that count together, as bytes of UTF-8; the last two classes are first and later bytes of other letters.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:'\"()-?",
           b"!", b"|", b"#$%&*@^~+=<>/\\_{}[]`", bytes(range(192, 256)), bytes(range(128, 192))]
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _i, _chars in enumerate(CLASSES):
    _CLASS[list(_chars)] = _i
WIDTH = len(CLASSES) + 5  # further: control characters, length, letters per word, repeated words, whether empty


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of each line of all texts, and the number of lines of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    lines = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    kinds, width = _CLASS[data], len(CLASSES) + 1
    line = np.repeat(np.arange(len(ends), dtype=np.int64) * width, size + 1)
    counts = np.bincount(line + kinds, minlength=len(ends) * width).reshape(-1, width)
    counts[:, -1] -= 1  # the newline itself
    long = np.maximum(size, 1)[:, None]
    # Adjacent equal words: the same length and the same first eight bytes.
    gaps = np.flatnonzero((kinds == 3) | (data == 10))
    begin = np.concatenate([[0], gaps[:-1] + 1])
    length = gaps - begin
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    code = np.zeros(len(begin), np.uint64)
    for i in range(8):
        code = code << np.uint64(8) | np.where(length > i, padded[begin + i], 0).astype(np.uint64)
    same = (code[1:] == code[:-1]) & (length[1:] == length[:-1]) & (length[1:] > 0) & (data[gaps[:-1]] != 10)
    of_word = np.searchsorted(ends, begin)
    repeats = np.bincount(of_word[1:][same], minlength=len(ends))
    words = np.bincount(of_word[length > 0], minlength=len(ends))
    features = np.column_stack([counts / long, np.log1p(size) / 4, np.log1p(size / np.maximum(words, 1)),
                                repeats / np.maximum(words, 1), size == 0])
    return features, size, lines


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it in the same text, and a constant."""
    ends = np.cumsum(lines)
    before, after = np.roll(features, 1, 0), np.roll(features, -1, 0)
    before[ends - lines] = 0
    after[ends - 1] = 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def forward_backward(unary: np.ndarray, step: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of label pairs over all texts.

    ``unary`` is the log-odds of good by features, ``step`` the score of each
    pair of following labels. All texts advance one line at a time together.
    """
    order = np.argsort(-lines, kind="stable")
    first, count = (np.cumsum(lines) - lines)[order], lines[order]
    alive = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), "left")  # texts longer than t lines
    good = 1 / (1 + np.exp(-np.clip(unary, -40, 40)))
    local, move = np.column_stack([1 - good, good]), np.exp(step - step.max())
    ahead = np.empty_like(local)
    for t, n in enumerate(alive):
        at = first[:n] + t
        a = local[at] * (ahead[at - 1] @ move if t else 1.0)
        ahead[at] = a / a.sum(1, keepdims=True)
    marginal, pairs, behind = ahead.copy(), np.zeros((2, 2)), np.ones((len(lines), 2))
    for t in range(len(alive) - 1, 0, -1):
        n = alive[t]
        at = first[:n] + t
        later = local[at] * behind[:n]
        joint = ahead[at - 1][:, :, None] * move * later[:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        pairs += joint.sum(0)
        marginal[at - 1] = joint.sum(2)
        b = later @ move.T
        behind[:n] = b / b.sum(1, keepdims=True)
    return marginal[:, 1], pairs


@dataclass
class LineModel:
    """Weights of the features and label steps, and the curve that turns a mean marginal into a score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    step: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def means(self, texts: list[bytes]) -> np.ndarray:
        """The length-weighted mean probability of a text's lines to be good."""
        if not texts:
            return np.zeros(0)
        features, size, lines = line_features(texts)
        inputs = (with_neighbours(features, lines) - self.mean) / self.scale
        good, _ = forward_backward(inputs @ self.weights, self.step, lines)
        weight = np.maximum(size, 1)
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Scores of all texts; the features of about a megabyte of text are held at once."""
        slope, shift = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.sliced_means(texts) + shift, -40, 40)))

    def sliced_means(self, texts: list[bytes]) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.means(texts[part]) for part in text_slices(texts))])


def fit_line_model(texts: list[bytes], labels: np.ndarray, rounds: int = 300, rate: float = 0.1) -> LineModel:
    """Maximum likelihood with every line labelled as its text; gradient steps with running moments."""
    parts = [(with_neighbours(features, lines), lines) for features, _, lines in
             (line_features(texts[part]) for part in text_slices(texts))]
    inputs, lines = (np.concatenate(side) for side in zip(*parts))
    del parts
    mean, scale = inputs.mean(0), inputs.std(0)
    mean[-1], scale = 0, np.where(scale < 1e-6, 1, scale)
    inputs -= mean
    inputs /= scale
    target = np.repeat(labels.astype(float), lines)
    told = np.zeros((2, 2))
    np.add.at(told, (labels, labels), lines - 1)
    known = np.zeros(inputs.shape[1] + 4)
    moments, squares = known.copy(), known.copy()
    for i in range(1, rounds + 1):
        good, pairs = forward_backward(inputs @ known[:-4], known[-4:].reshape(2, 2), lines)
        slope = np.concatenate([inputs.T @ (target - good), (told - pairs).ravel()]) / len(target) - 1e-4 * known
        moments, squares = 0.9 * moments + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
        known = known + rate * (moments / (1 - 0.9**i)) / (np.sqrt(squares / (1 - 0.99**i)) + 1e-8)
    model = LineModel(mean, scale, known[:-4], known[-4:].reshape(2, 2))
    means, curve = model.sliced_means(texts), np.zeros(2)
    basis = np.column_stack([means, np.ones(len(means))])
    for _ in range(30):  # Newton steps of a logistic curve over the texts' means
        p = 1 / (1 + np.exp(-np.clip(basis @ curve, -30, 30)))
        curve += np.linalg.solve(basis.T * (p * (1 - p)) @ basis + 1e-2 * np.eye(2), basis.T @ (labels - p) - 1e-2 * curve)
    model.curve = (float(curve[0]), float(curve[1]))
    return model


def held_out(column: str = "doc_id", folds: int = 5, fold: int = 0) -> F.Column:
    """Whether a row belongs to the fold that no model learns from, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def train_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 6000) -> LineModel:
    """Fit on at most ``max_documents`` labelled documents outside the held-out fold, chosen by a hash of the id.

    Rows without a label or text are skipped; without any labelled document the
    model gives every text the same score.
    """
    known = (labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
            .join(F.broadcast(known), "doc_id").orderBy("doc_id", "text").limit(2 * max_documents).collect())
    if not rows:
        width = 3 * WIDTH + 1
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    return fit_line_model([bytes(r.text) for r in rows], np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row; a null text counts as an empty one."""

    def score(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(texts), pa.float64())],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""

    def choose(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(model.score(texts) >= least, pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)


def document_quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train_line_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
