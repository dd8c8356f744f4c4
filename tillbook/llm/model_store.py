"""Persist trained language models and codebooks in a lake for reuse on new data.

Each save creates a release, so it is atomic, and a job that has loaded the previous model can keep
using it until that release expires.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa

from tillbook.llm.lm_scoring import CorpusModel, Lexicon
from tillbook.llm.recurrent_network import RecurrentNetwork, RecurrentSettings
from tillbook.llm.vector_codes import Codebooks
from tillbook.llm.workers import to_list_array
from tillbook.sources.lake import Lake

MODELS_DIR = "models"


def save_corpus_model(lake: Lake, name: str, model: CorpusModel) -> None:
    """Save the model under `name` in a new release. The executors write its counts as a table."""
    with lake.release() as draft:
        draft.overwrite(model.counts, MODELS_DIR, f"{name}.counts")
        _write_row(
            draft,
            f"{name}.network",
            settings=asdict(model.network.settings),
            weights=model.network.weights,
            masses=model.masses,
            words=model.lexicon.words,
            counts=model.lexicon.counts,
            ends=model.lexicon.ends,
            tokens=model.tokens,
            distinct=model.distinct,
        )


def load_corpus_model(lake: Lake, name: str) -> CorpusModel:
    """Load the latest model saved under `name`. Its scores are identical to the original's."""
    release = lake.at()
    row = _read_row(release, f"{name}.network")
    settings = RecurrentSettings(**row["settings"])
    return CorpusModel(
        release.read(MODELS_DIR, f"{name}.counts"),
        row["tokens"],
        row["distinct"],
        Lexicon(row["words"], row["counts"].to_numpy(), row["ends"], settings.symbols),
        row["masses"].to_numpy(),
        RecurrentNetwork(settings, row["weights"].to_numpy()),
    )


def save_codebooks(lake: Lake, name: str, codebooks: Codebooks) -> None:
    """Save the codebooks under `name` in a new release. They are needed to decode stored codes."""
    with lake.release() as draft:
        _write_row(
            draft,
            f"{name}.codebooks",
            shape=np.array(codebooks.entries.shape),
            components=codebooks.entries.ravel(),
            scale=codebooks.scale,
        )


def load_codebooks(lake: Lake, name: str) -> Codebooks:
    """Load the latest codebooks saved under `name`."""
    row = _read_row(lake, f"{name}.codebooks")
    return Codebooks(
        row["components"].to_numpy().reshape(row["shape"].to_pylist()), row["scale"]
    )


def _write_row(draft: Lake, table: str, **values) -> None:
    """Write scalars, settings and flat arrays as one row. The model's settings bound its size."""

    def to_column(value) -> pa.Array:
        if isinstance(value, (np.ndarray, pa.Array)):
            return to_list_array(value, np.array([0, len(value)]))
        return pa.array([value])

    row = pa.table({column: to_column(value) for column, value in values.items()})
    draft.overwrite(draft.spark.createDataFrame(row), MODELS_DIR, table)


def _read_row(lake: Lake, table: str) -> dict:
    row = lake.read(MODELS_DIR, table).toArrow()
    return {
        column: scalar.values if isinstance(scalar, pa.ListScalar) else scalar.as_py()
        for column, [scalar] in zip(row.column_names, row.columns)
    }
