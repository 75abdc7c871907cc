"""Score toxicity with bags of subword embeddings under a linear softmax.

A passage is the mean of the vectors of its words' character n-grams, as in Joulin et al., "Bag of Tricks for
Efficient Text Classification" (2016), with the subwords of Bojanowski et al. (2016). A misspelt or invented
insult shares most of its n-grams, and so its vectors, with those seen in training.

One insult would vanish in the mean over a long text, and a hostile tone in that over a few words. So each
text is read as overlapping passages, the softmax sees a passage's mean together with the whole text's, and
the text's odds of being toxic are the sum of its worst passages'. Vectors and softmax are trained jointly,
on labels of whole texts.
"""

import math
import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.expressions import deterministic_rand
from queuelens.llm.pieces import map_texts, sizes_to_offsets, text_bytes
from queuelens.sinks.workspace import materialize

NGRAM_SIZES = (4, 5, 6)
BUCKET_BITS = 20
DIMENSIONS = 8
# A passage is two strides of this many characters, and the next one begins a stride later.
STRIDE = 32
# The whole text's mean counts this many times. It includes some blank vectors, which damp it for a short text.
TEXT_WEIGHT = 10
BLANK_NGRAMS = 500
# Every passage is scored, and the highest add up. If all did, any text would turn toxic by its length alone.
WORST_PASSAGES = 512

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 12 * 1024**2
EPOCHS = 3
MIN_STEPS = 150
BATCH_TEXTS = 32
BATCH_NGRAMS = 500_000
# An n-gram is one of hundreds in a mean, so its vector needs far larger steps than the softmax does.
EMBEDDING_LEARNING_RATE = 150.0
SOFTMAX_LEARNING_RATE = 0.05
# AdaGrad starts as if it had seen one gradient of this size, so that much smaller ones give small steps.
INITIAL_GRADIENT = 0.05
INITIAL_LOG_ODDS = -8.0
_SEGMENT = 4096 * STRIDE


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint32(32 - BUCKET_BITS)).view(np.int32)


class NgramBags(NamedTuple):
    """The hashes of a text's n-grams, in order, and how many of them begin in each stride."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def buckets(self) -> np.ndarray:
        return _hash_to_bucket(self.hashes)


class ToxicityModel(NamedTuple):
    """For each bucket a vector and the hash of the n-gram that owns it, and the softmax layer for the labels 0 and 1.

    Any other n-gram has a blank vector. If it shared its bucket's, unfamiliar text would hit insults by chance.
    """

    embeddings: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def folded(self) -> tuple[np.ndarray, float, np.ndarray]:
        """Each bucket's log odds, the bias and the owners. The softmax is linear, so log odds can be averaged."""
        table = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return table, float(self.biases[1] - self.biases[0]), self.owners


@cache
def _word_char_mask() -> np.ndarray:
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def subword_bags(text: bytes) -> NgramBags:
    """N-grams lie within one word of letters and digits, in lower case, and may include its two boundaries."""
    codes = np.frombuffer(
        f" {text.decode(errors='replace').lower()}".encode("utf-32-le"), np.uint32
    )
    ngrams, counts = [], []
    for start in range(0, len(codes), _SEGMENT):
        ahead = codes[start : start + _SEGMENT + NGRAM_SIZES[-1]]
        length = max(-(-min(len(ahead), _SEGMENT) // STRIDE), 2) * STRIDE
        letters = np.zeros(length + NGRAM_SIZES[-1], np.uint32)
        letters[: len(ahead)] = ahead * _word_char_mask()[ahead]
        found = np.empty((length, len(NGRAM_SIZES)), np.uint32)
        whole = np.empty((length, len(NGRAM_SIZES)), bool)
        hashes = np.zeros(length, np.uint32)
        unbroken = np.ones(length, bool)
        for size in range(1, NGRAM_SIZES[-1] + 1):
            hashes = (
                hashes + letters[size - 1 : size - 1 + length] + np.uint32(size)
            ) * np.uint32(0x9E3779B1)
            if size > 2:
                unbroken &= letters[size - 2 : size - 2 + length] > 0
            if size in NGRAM_SIZES:
                found[:, NGRAM_SIZES.index(size)], whole[:, NGRAM_SIZES.index(size)] = (
                    hashes,
                    unbroken,
                )
        ngrams.append(found[whole])
        counts.append(whole.reshape(length // STRIDE, -1).sum(axis=1))
    return NgramBags(np.concatenate(ngrams), np.concatenate(counts))


class ForwardPass:
    """The `log_odds` of some texts under a folded model, and the way back from those to the buckets."""

    def __init__(
        self,
        texts: Sequence[NgramBags],
        table: np.ndarray,
        bias: float,
        owners: np.ndarray,
    ):
        hashes, self._counts = (np.concatenate(parts) for parts in zip(*texts))
        self._buckets = _hash_to_bucket(hashes)
        self._known = owners[self._buckets] == hashes
        self._strides = np.array([len(text.counts) for text in texts])
        stride_starts = sizes_to_offsets(self._counts)
        text_starts = sizes_to_offsets(self._strides)
        ngram_odds = table[self._buckets] * self._known
        sums = np.add.reduceat(np.append(ngram_odds, 0), stride_starts[:-1]) * (
            self._counts > 0
        )

        self._openings = np.delete(np.arange(len(sums)), text_starts[1:] - 1)
        self._passage_sizes = np.maximum(
            self._counts[self._openings] + self._counts[self._openings + 1], 1
        )
        passages = (
            sums[self._openings] + sums[self._openings + 1]
        ) / self._passage_sizes
        passage_starts = sizes_to_offsets(self._strides - 1)
        for long in np.flatnonzero(self._strides - 1 > WORST_PASSAGES):
            own = passages[passage_starts[long] : passage_starts[long + 1]]
            own[np.argpartition(own, -WORST_PASSAGES)[:-WORST_PASSAGES]] = -np.inf
        pooled = np.logaddexp.reduceat(passages, passage_starts[:-1])
        self._passage_shares = np.exp(passages - np.repeat(pooled, self._strides - 1))

        self._text_factors = TEXT_WEIGHT / (
            np.diff(stride_starts[text_starts]) + BLANK_NGRAMS
        )
        self.log_odds = (
            pooled + self._text_factors * np.add.reduceat(sums, text_starts[:-1]) + bias
        )

    def scores(self) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.log_odds))

    def bucket_slopes(self, slopes: np.ndarray) -> np.ndarray:
        """The gradient for each bucket's log odds, given that for each text's."""
        passages = (
            np.repeat(slopes, self._strides - 1)
            * self._passage_shares
            / self._passage_sizes
        )
        strides = np.repeat(slopes * self._text_factors, self._strides)
        strides[self._openings] += passages
        strides[self._openings + 1] += passages
        return np.bincount(
            self._buckets,
            np.repeat(strides, self._counts) * self._known,
            2**BUCKET_BITS,
        )


def find_dominant_ngrams(texts: Sequence[NgramBags]) -> np.ndarray:
    """Of the n-grams in each bucket, the one that most texts hold."""
    owners = np.zeros(2**BUCKET_BITS, np.uint32)
    if texts:
        hashes, holders = np.unique(
            np.concatenate([np.unique(text.hashes) for text in texts]),
            return_counts=True,
        )
        commonest_last = hashes[np.argsort(holders, kind="stable")]
        owners[_hash_to_bucket(commonest_last)] = commonest_last
    return owners


def _compute_step_sizes(texts: Sequence[NgramBags], labels: np.ndarray) -> np.ndarray:
    """A factor for each bucket's steps, large where toxic texts hold it significantly more often than others.

    With equal steps, a small sample would be learnt by heart from the rare n-grams of its harmless words.
    """
    holders = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for text, label in zip(texts, labels):
        holders[label, text.buckets] += 1
    clean, toxic = holders
    usual = (toxic.sum() + 1) / (holders.sum() + 2)
    prior = 4
    log_ratio = np.log((toxic / usual + prior) / (clean / (1 - usual) + prior))
    z_score = (toxic - usual * (toxic + clean)) / np.sqrt(
        (toxic + clean + prior) * usual * (1 - usual)
    )
    return 0.02 + np.maximum(log_ratio, 0) * (np.clip(z_score, 0, 6) / 3) ** 2


def _build_training_batches(
    texts: Sequence[NgramBags], random: np.random.Generator
) -> list[np.ndarray]:
    """The texts of each step. A small sample gets more epochs, and long texts make for smaller batches."""
    ngrams = sum(len(text.hashes) for text in texts)
    per_epoch = min(
        math.ceil(max(len(texts) / BATCH_TEXTS, ngrams / BATCH_NGRAMS)), len(texts)
    )
    epochs = max(EPOCHS, math.ceil(MIN_STEPS / per_epoch))
    return [
        batch
        for _ in range(epochs)
        for batch in np.array_split(random.permutation(len(texts)), per_epoch)
    ]


def fit(texts: Sequence[NgramBags], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Minimise the cross-entropy by AdaGrad. Unless both labels occur, all scores are alike."""
    random = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    owners = find_dominant_ngrams(texts)
    weights = random.normal(size=(DIMENSIONS, 2)).astype(np.float32)
    weights /= np.linalg.norm(weights[:, 1] - weights[:, 0])
    sides = np.array([-1, 1], np.float32)
    if len(set(labels)) < 2:
        return ToxicityModel(
            embeddings, owners, weights, sides * (50 if any(labels) else -50)
        )

    biases = sides * INITIAL_LOG_ODDS / 2
    step_sizes = _compute_step_sizes(texts, labels)
    model = ToxicityModel(embeddings, owners, weights, biases)
    bucket_squares = np.full(len(embeddings), INITIAL_GRADIENT**2)
    weight_squares = INITIAL_GRADIENT**2
    batches = _build_training_batches(texts, random)
    for step, batch in enumerate(batches):
        pace = 1 - step / len(batches)
        reading = ForwardPass([texts[one] for one in batch], *model.folded())
        errors = reading.scores() - labels[batch]
        slopes = reading.bucket_slopes(errors)
        seen = np.flatnonzero(slopes)
        weight_slopes = np.outer(slopes[seen] @ embeddings[seen], sides)
        bucket_squares[seen] += slopes[seen] ** 2
        weight_squares += (weight_slopes**2).sum()
        steps = step_sizes[seen] * slopes[seen] / np.sqrt(bucket_squares[seen])
        embeddings[seen] -= np.outer(
            pace * EMBEDDING_LEARNING_RATE * steps, weights @ sides
        )
        weights -= (
            pace * SOFTMAX_LEARNING_RATE * weight_slopes / math.sqrt(weight_squares)
        )
        biases -= pace * errors.mean() * sides / 2
    return model


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    shares: list[float],
    rows: int,
    size: int,
    seed: int,
) -> pa.Table:
    """The given share of each `label`'s texts, as far as they are distinct and within `rows` and `size` bytes."""
    draw = deterministic_rand(F.lit(seed), "doc_id")
    chosen = F.broadcast(
        labels.filter(draw < F.lit(shares)[F.col("label")]).orderBy(draw).limit(rows)
    )
    texts = (
        docs.select("doc_id", text_bytes())
        .join(chosen, "doc_id")
        .select("text", "label")
        .distinct()
    )
    texts = materialize(
        texts.withColumn("draw", deterministic_rand(F.lit(seed), "text", "label"))
    )

    fitting, left = [], size
    for draw, length in (
        texts.select("draw", F.length("text")).orderBy("draw").limit(rows).collect()
    ):
        if length <= min(left, size / 10):
            fitting.append(draw)
            left -= length
    draws = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(fitting, pa.float64())})
    )
    return texts.join(F.broadcast(draws), "draw", "left_semi").toArrow().sort_by("draw")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from the documents that `labels` marks by `doc_id` as `toxic` (1) or not (0).

    The model is fitted in one process, on a seeded sample of at most `sample_rows` whole texts and
    `sample_bytes`, of which no text takes more than a tenth. Copies of a text count once, and rows with a null
    id or label not at all. If no sampled text is toxic, every score will be near 0; if all are, near 1.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    totals = dict(labels.groupBy("label").count().collect())
    shares = [min(sample_rows / 2 / totals.get(label, 1), 1.0) for label in (0, 1)]
    sample = _sample_training_data(
        docs, labels, shares, sample_rows, sample_bytes, seed
    )
    model = fit(
        [subword_bags(text.as_py()) for text in sample["text"]],
        sample["label"].to_numpy(),
        seed,
    )
    # The sample favours the rarer label, and the biases make up for that.
    return model._replace(biases=model.biases - np.log(shares))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each row, `doc_id` and a `score` from 0 to 1 that depends on nothing but its whole text.

    A null or empty text has the score of the model's bias. Repeated rows and rows without an id are scored
    like any other, and so is a text of any length. Other columns are ignored; no rows give no rows. What is
    broadcast is two numbers for each of the 2 ** `BUCKET_BITS` buckets.
    """
    folded = docs.sparkSession.sparkContext.broadcast(model.folded())

    def score(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        reading = ForwardPass(
            [subword_bags(text) for text in piece["text"].to_pylist()], *folded.value
        )
        return {"doc_id": piece["doc_id"], "score": pa.array(reading.scores())}

    return map_texts(
        docs.select(F.col("doc_id").cast("bigint"), text_bytes()),
        score,
        "doc_id bigint, score double",
    )
