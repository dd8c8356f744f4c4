"""Identify each document's language by running a byte-level CNN over its full text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    explode,
    length,
    lit,
    sequence,
    substring,
)

from tillbook.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    NetworkSettings,
    extract_windows,
    fit_network,
)
from tillbook.llm.sampling import uniform
from tillbook.llm.workers import flatten_bytes, concat_ranges
from tillbook.shipping import ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score from its size-weighted window probabilities."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(False)
        )
        data, offsets = flatten_bytes(texts)
        window_counts = np.where(has_letter, -(-np.diff(offsets) // WINDOW_BYTES), 0)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        sizes = np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)

        weighted_probs = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            log_probs = self.network.log_probabilities(
                extract_windows(data, starts[batch], sizes[batch])
            )
            np.add.at(
                weighted_probs, text_idx[batch], np.exp(log_probs) * sizes[batch, None]
            )
        predictions = np.array(self.languages)[weighted_probs.argmax(axis=1)]
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        return np.where(has_letter, predictions, UNDETERMINED), scores


def train_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_windows: int = 64_000,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train on the output of `sample_labelled_windows`. If it is empty, all predictions are `und`."""
    sample = sample_labelled_windows(docs, max_rows, max_windows).collect()
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    network = fit_network(
        [row.window for row in sample], labels, len(languages), settings
    )
    return LanguageModel(tuple(languages.tolist()), network)


def sample_labelled_windows(
    docs: DataFrame, max_rows: int, max_windows: int
) -> DataFrame:
    """Sample at most `max_windows` rows of `lang` and `window` from about `max_rows` documents.

    The sample is stratified, with roughly the same number of documents per language. Executors
    split each full text into windows and sample roughly the same number per text, from any
    position. Rows with a null `lang` or no letters are skipped. Raises `ValueError` if `lang` has
    more than `MAX_LANGUAGES` distinct values, which suggests it is the wrong column.
    """
    languages = docs.select("lang").dropna().groupBy("lang").count()
    lang_counts = dict(languages.limit(MAX_LANGUAGES + 1).collect()) or {"": 1}
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    docs_per_lang = max_rows / len(lang_counts)
    windows_per_doc = max_windows / sum(
        min(lang_count, docs_per_lang) for lang_count in lang_counts.values()
    )

    lang_count = create_map(
        *(lit(part) for entry in lang_counts.items() for part in entry)
    )[col("lang")]
    is_sampled = uniform(lit("sample"), "doc_id") * lang_count < docs_per_lang
    sample_key = uniform("doc_id", "start") * ceil(length("data") / WINDOW_BYTES)
    return (
        docs.filter(is_sampled & col("text").rlike(_LETTER_PATTERN))
        .select("doc_id", "lang", col("text").cast("binary").alias("data"))
        .withColumn(
            "start", explode(sequence(lit(1), length("data"), lit(WINDOW_BYTES)))
        )
        .select(
            sample_key.alias("turn"),
            "lang",
            substring("data", "start", WINDOW_BYTES).alias("window"),
        )
        .filter(col("turn") < windows_per_doc)
        .orderBy("turn", "lang", "window")
        .limit(max_windows)
        .drop("turn")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's mean probability over the full text.

    A text that is null or has no letters gets `und` with score 0. Ties go to the language that sorts
    first. Rows are scored independently, so duplicates get the same result and empty input gives
    empty output. A long text needs little memory beyond its own size. Existing `lang_pred` and
    `score` columns are overwritten, so rename another operator's `score` first.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts)
        columns = [pa.array(languages.tolist(), pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predictions = docs.withColumn("score", predict("text"))
    return predictions.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )
