"""Language identification by error-correcting output codes.

Each language has a codeword. For each bit, a logistic classifier over hashed byte n-grams learns
to tell the languages that have a 1 there from the others. A text gets the codeword of least loss,
where a bit counts for a language as much as it proved reliable on it (loss-weighted decoding,
Escalera and others, 2008). Codewords differ in half their bits, so a few wrong ones do no harm.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number, xxhash64

from paystar.llm.arrays import iter_rows
from paystar.llm.frames import json_literal, prepare_for_arrow, utf8_bytes
from paystar.sources.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (1, 2, 3, 4)
_FEATURE_BITS = 16
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
_FEATURE_DTYPE = np.dtype([("index", "<u2"), ("value", "<f2")])
_LETTER_PATTERN = r"\p{L}"
_MAX_EXHAUSTIVE_LANGUAGES = 6
_EPOCHS = 4
_LEARNING_RATE = 2.0
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """The classifiers of the bits, and what decodes their answers.

    Attributes:
        languages: The learned labels, sorted.
        codewords: For each language, -1 or 1 for each bit.
        weights: For each n-gram feature, its weight in the classifier of each bit.
        reliability: For each language, how much each bit counts. A row sums to 1.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """The log odds of a 1 in each bit."""
        return features["value"].astype(np.float32) @ self.weights.take(
            features["index"], axis=0
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """A share of 1 for each language, which falls exponentially with its weighted loss."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        odds = np.exp(len(margins) * (losses.min() - losses))
        return odds / odds.sum()


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 4_000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit the classifiers on at most ``max_examples`` whole texts, shared equally by the languages.

    The examples are chosen by the hashes of their texts, so neither order nor partitioning
    matters, and copies count once. Rows without a label or without a letter teach nothing; with no
    other rows, the model knows no language. The examples' sparse features meet in one task.

    Raises:
        ValueError: There are more labels than ``MAX_LANGUAGES`` or ``max_examples``.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        col(text_col).cast("string").alias("text"),
    ).filter(col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    labelled = labelled.withColumn("draw", xxhash64("text"))
    sample = labelled.join(
        _sample_by_hash(labelled, max_examples), ["label", "draw"], "left_semi"
    )
    sample = sample.dropDuplicates(["label", "draw"]).withColumn(
        "text", utf8_bytes("text")
    )
    examples = sample.mapInArrow(_featurize, "draw long, label string, features binary")
    in_one_task = examples.repartition(1).sortWithinPartitions("draw", "label")
    fitted = in_one_task.mapInArrow(_fit_examples, "model binary").collect()
    return LanguageModel(**pickle.loads(fitted[0].model)) if fitted else _fit({})


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Every row with ``lang_pred``, ``score`` and ``ambiguous``, which replace such columns.

    Only the whole text is looked at. The score, from 0 to 1, is the best language's share, and the
    row is ambiguous if the runner-up is less than ``min_lead`` behind; a tie goes to the label that
    sorts first. A text that is null or has no letter is ``und`` with score 0 and ambiguous, and so
    is every text if the model knows no language.
    """
    # The model's size is fixed by the number of features and by MAX_LANGUAGES.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        own = LanguageModel(**shared.value)
        return pa.array(
            [_predict(own, text.as_py(), min_lead) for text in texts], _PREDICTION_TYPE
        )

    # Marked so, the function is not run a second time inside a later filter on its result.
    prediction = predict.asNondeterministic()(utf8_bytes(text_col))
    fields = {name: col("lang_pred")[name] for name in _PREDICTION_TYPE.names}
    return (
        prepare_for_arrow(docs).withColumn("lang_pred", prediction).withColumns(fields)
    )


def design_codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1, any two of which differ in at least half their bits.

    A few languages get every way to split them in two. More get rows of a Hadamard matrix.
    """
    if languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [split for split in product((1, -1), repeat=languages) if -1 in split]
        splits = [split for split in splits if split[0] == 1]
        return np.array(splits, np.float32).reshape(len(splits), languages).T
    rows, columns = np.ogrid[:languages, 1 : 1 << (languages - 1).bit_length()]
    return np.where(np.bitwise_count(rows & columns) % 2, -1, 1).astype(np.float32)


def ngram_features(text: bytes) -> np.ndarray:
    """The square roots of the shares of a text's hashed n-grams, a sparse vector of length 1."""
    padded = b" " + text.lower() + b" " + bytes(3)
    words = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    grams = np.concatenate(
        [words[: len(words) - n + 1] & (1 << 8 * n) - 1 for n in _NGRAM_ORDERS]
    )
    hashed = grams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
    indices, counts = np.unique(hashed, return_counts=True)
    features = np.empty(len(indices), _FEATURE_DTYPE)
    features["index"], features["value"] = indices, np.sqrt(
        counts / len(grams), dtype=np.float32
    )
    return features


def _sample_by_hash(labelled: DataFrame, max_examples: int) -> DataFrame:
    """The label and hash of each example. There are at most ``max_examples`` to broadcast.

    Hashes are uniform, so a label's count tells about where each stands. Only those that may be
    within the quota are ranked, however many rows the label has.
    """
    draws = materialize(labelled.select("label", "draw").distinct())
    most = min(MAX_LANGUAGES, max_examples)
    counts = dict(draws.groupBy("label").count().take(most + 1))
    if len(counts) > most:
        raise ValueError(f"cannot learn more than {most} languages")
    quota = max_examples // max(len(counts), 1)
    count = json_literal(counts, "map<string, long>")[col("label")]
    early = draws.filter((col("draw") / 2.0**64 + 0.5) * count <= 2 * quota + 20)
    place = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return broadcast(early.withColumn("place", place).filter(col("place") <= quota))


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [ngram_features(text.as_py()).tobytes() for text in batch["text"]]
        yield batch.select(["draw", "label"]).append_column(
            "features", pa.array(features)
        )


def _fit_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = defaultdict(list)
    for row in iter_rows(batches):
        examples[row["label"]].append(np.frombuffer(row["features"], _FEATURE_DTYPE))
    yield pa.record_batch({"model": [pickle.dumps(vars(_fit(examples)))]})


def _fit(examples: dict[str, list[np.ndarray]]) -> LanguageModel:
    """Stochastic gradient descent on all bits at once, with every language seen equally often.

    A bit's reliability is how often it was right on an example before first learning from it.
    """
    languages = sorted(examples)
    codewords = design_codewords(len(languages))
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    by_language = [examples[name] for name in languages]
    turns = max(map(len, by_language), default=0)
    for turn in range(_EPOCHS * turns):
        rate = _LEARNING_RATE / (1 + turn / turns)
        for language, own in enumerate(by_language):
            features = own[turn % len(own)]
            codeword = codewords[language]
            agreement = codeword * model.margins(features)
            if turn < len(own):
                model.reliability[language] += agreement > 0
            push = rate * codeword * np.exp(-np.logaddexp(0, agreement))
            weights[features["index"]] += features["value"][:, None] * push
    model.reliability[:] /= model.reliability.sum(axis=1, keepdims=True)
    return model


def _predict(
    model: LanguageModel, text: bytes, min_lead: float
) -> tuple[str, float, bool]:
    if not model.languages or not regex.search(
        _LETTER_PATTERN, text.decode(errors="replace")
    ):
        return UNDETERMINED, 0.0, True
    shares = model.decode(model.margins(ngram_features(text)))
    runner_up, best = sorted([0.0, *shares.tolist()])[-2:]
    return model.languages[shares.argmax()], best, best - runner_up < min_lead
