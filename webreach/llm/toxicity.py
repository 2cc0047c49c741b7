"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

Every run of three to five UTF-8 bytes of the lower-cased text falls into one of
``BUCKETS`` features. A feature's value is its share of the document's n-grams,
times the feature's naive Bayes log-count ratio between toxic and clean training
texts, and a logistic regression is fitted on these scaled values. The fitted
model is one weight per bucket, so scoring a document is a mean of looked-up
weights, however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webreach.llm.texts import map_rows, mix
from webreach.session import shared_dir, table_path

BUCKETS = 1 << 18
SIZES = (3, 4, 5)
FOLDS = 5
#: Texts that a step of the fit takes at once, and parts in which their features are fetched. Both only bound memory.
TEXTS_AT_ONCE, FETCHES = 512, 16


def ngrams(text: str | None) -> np.ndarray:
    """The bucket of every character n-gram of a text, which is padded with one blank on each side."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint64)
    found = []
    for size in SIZES:
        n = len(raw) - size + 1
        if n > 0:
            code = np.full(n, size, dtype=np.uint64)
            for j in range(size):
                code = (code << np.uint64(8)) | raw[j : j + n]
            found.append(mix(code) & np.uint64(BUCKETS - 1))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, dtype=np.int64)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and each one's share of its n-grams."""
    buckets, counts = np.unique(ngrams(text), return_counts=True)
    return buckets, counts / max(1, counts.sum())


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty text gets the score of its lack of evidence."""
        found = ngrams(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + (self.weights[found].mean() if len(found) else 0.0), -30, 30))))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    toxic: np.ndarray,
    used: np.ndarray,
    ratio: np.ndarray,
    steps: int = 300,
    decay: float = 1e-5,
    emphasis: float = 3.0,
) -> Model:
    """Fit the scaled logistic regression by full-gradient steps with per-weight rates.

    ``rows`` hold positions in ``used``, the buckets that take part, and the
    shares of these buckets. ``ratio`` has the log-count ratio of each.
    ``emphasis`` is the weight of a toxic text against a clean one. Without
    texts of both classes there is nothing to tell apart, and the model gives
    every text the share of toxic rows. Each step goes through the rows in small
    groups, so that it needs little room besides them.
    """
    toxic = np.asarray(toxic, dtype=np.float64)
    share = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weight, first, second = (np.zeros(len(used) + 1) for _ in range(3))
    weight[-1] = np.log(share / (1 - share))
    if len(set(toxic.tolist())) < 2:
        return Model(weights, float(weight[-1]))
    each = np.where(toxic == 1, emphasis, 1.0) / len(rows)
    groups = [slice(start, start + TEXTS_AT_ONCE) for start in range(0, len(rows), TEXTS_AT_ONCE)]
    error = np.empty(len(rows))
    for step in range(1, steps + 1):
        slope = np.zeros(len(used))
        for group in groups:
            part = rows[group]
            owner = np.repeat(np.arange(len(part)), [len(b) for b, _ in part])
            column = np.concatenate([b for b, _ in part]).astype(np.int64)
            scaled = np.concatenate([v for _, v in part]) * ratio[column] * 100
            margin = np.bincount(owner, scaled * weight[column], len(part)) + weight[-1]
            error[group] = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[group]) * each[group]
            np.add.at(slope, column, scaled * error[group][owner])
        slope = np.append(slope + decay * weight[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        rate = 0.1 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weight -= rate * first / (np.sqrt(second) + 1e-10)
    weights[used] = weight[:-1] * ratio * 100
    return Model(weights, float(weight[-1]))


def fold(doc_id: str = "doc_id") -> Column:
    """The cross-validation fold of a row, 0 to ``FOLDS`` - 1, from its id alone; a null id falls into fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS, F.lit(0))


def telling_buckets(found: DataFrame, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``kept`` buckets that tell toxic from clean texts most clearly, and their log-count ratios."""
    texts, bad = found.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = found.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    ratio = F.log((F.col("bad") + 1) / (bad + 2)) - F.log((F.col("n") - F.col("bad") + 1) / (texts - bad + 2))
    rows = counts.withColumn("ratio", ratio).orderBy((-F.abs("ratio") * F.sqrt("n")), "bucket").select("bucket", "ratio").limit(kept).collect()
    rows.sort()
    return np.array([r.bucket for r in rows], dtype=np.int64), np.array([r.ratio for r in rows])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 8000, kept: int = 1 << 13) -> Model:
    """Fit the classifier on labelled documents outside fold 0.

    At most ``sample`` labelled rows take part, drawn by a hash of their ids.
    Executors turn each text into features, count them by class and select the
    ``kept`` buckets. Only the selected features of each text reach the fit. Rows with a
    null label are not used.
    """
    shared_dir(docs.sparkSession)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold() != 0))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # ``sample`` bounds the labels, so they go to the texts and the texts stay in place.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    found = map_rows(
        texts,
        lambda doc_id, text, toxic: (doc_id, *features(text), toxic),
        "doc_id bigint, buckets array<int>, shares array<float>, toxic int",
    ).checkpoint()
    used, ratio = telling_buckets(found, kept)

    def select(doc_id: int, buckets: np.ndarray, shares: np.ndarray, toxic: int) -> tuple:
        _, at, place = np.intersect1d(buckets, used, assume_unique=True, return_indices=True)
        return doc_id, place.astype("<i4").tobytes(), np.asarray(shares)[at].astype("<f4").tobytes(), toxic

    # One part after the other, so that this process never holds all of them in Spark's form as well.
    fetched = map_rows(found, select, "doc_id bigint, places binary, shares binary, toxic int").repartition(FETCHES).toLocalIterator()
    rows = sorted((r.doc_id, bytes(r.places), bytes(r.shares), r.toxic) for r in fetched)
    pairs = [(np.frombuffer(places, dtype="<i4"), np.frombuffer(shares, dtype="<f4")) for _, places, shares, _ in rows]
    return fit(pairs, np.array([toxic for *_, toxic in rows]), used, ratio)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Each document's ``doc_id`` and toxicity ``score`` from 0 to 1, from its whole text.

    Every row gets a score: a null or empty text has the n-grams of a blank.
    """
    return map_rows(docs.select("doc_id", "text"), lambda doc_id, text: (doc_id, model.score(text)), "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a model learnt from the labels; fold 0 is held out of the learning."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    model = learn(docs, spark.read.parquet(table_path(tables, "labels")))
    return score_documents(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose text scores below ``threshold``.

    ``labelled`` holds the texts that the labels belong to, if they are not in ``docs``.
    """
    model = learn(docs if labelled is None else labelled, labels)
    score = F.pandas_udf(lambda texts: texts.map(model.score).astype("float64"), "double")
    return docs.where(score("text") < threshold)
