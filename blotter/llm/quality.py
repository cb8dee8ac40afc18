"""A text-quality classifier: logistic regression on hashed word n-grams.

Words, and runs of other marks, are hashed by Spark; single ones and neighbouring
pairs index one weight vector. Training follows the regularised leader (FTRL),
which keeps rare and useless weights at exactly zero. A score is a sparse dot
product: the mean weight of a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.shared import word_codes

TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
#: Weights in the vector, as a power of two; the last one is the bias.
BITS = 20
#: Factor on n-gram shares, so that single weights needn't grow large.
SCALE = 16.0
#: Learning rate, its damping, and the L1 and L2 penalties of FTRL.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 4


def _ngrams(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of words and of word pairs; the pair at a text's last word is its word and the end."""
    a = codes.astype(np.int64)
    follows = np.append(a[1:], 0)
    ends = starts[1:][starts[1:] > starts[:-1]] - 1
    follows[ends] = 0
    size = np.int64((1 << BITS) - 1)
    mix = lambda x: ((x * np.int64(0x2545F4914F6CDD1D)) >> np.int64(40)) % size
    return mix(a), mix(a * np.int64(31) + follows + np.int64(7))


def train(labelled: DataFrame, label: str = "label") -> np.ndarray:
    """The weights learnt from ``text`` and the 0/1 column ``label``.

    One task reads all rows in a fixed order, so bound them; it keeps 8 bytes for
    each word. No rows at all give weights of zero, and so scores of one half.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            codes = batch.column(0)
            starts = codes.offsets.to_numpy() - codes.offsets[0].as_py()
            one, two = _ngrams(codes.flatten().to_numpy(), starts) if len(codes.flatten()) else ([], [])
            for i, y in enumerate(batch.column(1).to_pylist()):
                at, n = np.unique(np.concatenate([one[starts[i] : starts[i + 1]], two[starts[i] : starts[i + 1]]]), return_counts=True)
                examples.append((at.astype(np.int32), (n * (SCALE / max(1, n.sum()))).astype(np.float32), y))
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

        for _ in range(EPOCHS):
            for at, x, y in examples:
                at, x = np.append(at, (1 << BITS) - 1), np.append(x, 1)
                w = weights(z[at], n[at])
                g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
                n[at] += g * g
        yield pa.RecordBatch.from_pydict({"weights": [weights(z, n).astype("<f4").tobytes()]})

    rows = labelled.select(word_codes(F.col("text"), TOKEN).alias("codes"), F.col(label).cast("int"), F.xxhash64("text").alias("o"))
    # A shuffle, so that many tasks still find the rows.
    row = rows.where(F.col(label).isNotNull()).repartition(1).sortWithinPartitions("o", label).mapInArrow(fit, "weights binary").first()
    return np.frombuffer(row[0], "<f4") if row else np.zeros(1 << BITS, np.float32)


def score(text: Column, weights: Broadcast) -> Column:
    """The chance, 0 to 1, that a text has label 1. A null or empty text gets the bias alone."""

    @F.arrow_udf("double")
    def dot(codes: pa.Array) -> pa.Array:
        w, starts = weights.value, codes.offsets.to_numpy() - codes.offsets[0].as_py()
        flat = codes.flatten().to_numpy()
        sums = np.zeros(len(flat) + 1)
        if len(flat):
            one, two = _ngrams(flat, starts)
            np.cumsum(w[one].astype(float) + w[two], out=sums[1:])
        mean = (sums[starts[1:]] - sums[starts[:-1]]) * SCALE / np.maximum(1, 2 * np.diff(starts))
        return pa.array(1 / (1 + np.exp(-np.clip(mean + w[-1], -30, 30))))

    return dot(word_codes(text, TOKEN))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label serves for testing only: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``score``: the chance that ``labels.quality`` is 1 for a text like this.

    Learns from at most ``max_training_rows`` labelled documents (a fixed
    selection by hash, small enough to broadcast), none of them held out, and
    from their texts alone. Needs ``doc_id`` and ``text``; other columns pass
    through, a ``score`` is replaced. Null and empty texts get a score too. Null
    labels and labels of unknown documents are left out.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = usable.select(F.col("doc_id").alias("_of"), F.col("quality").alias("_label")).orderBy(F.xxhash64("_of"), "_of").limit(max_training_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_of")).select("text", "_label")
    weights = docs.sparkSession.sparkContext.broadcast(train(found, "_label"))
    return docs.withColumn("score", score(F.col("text"), weights))
