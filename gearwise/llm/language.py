"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the bytes of a window, the strongest response
of each is kept, and a softmax over those gives the language.  The network is
trained in numpy on labelled texts; a text's languages are averaged over all of its
windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.llm.samples import labelled_sample

WINDOW = 512
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 16, 8
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def windows(text: str) -> np.ndarray:
    """The bytes of a whole text in rows of WINDOW; the last row is filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


class ByteNetwork:
    """Byte embedding, filters of each width, largest responses, softmax."""

    def __init__(self, languages: list[str], seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": draw.normal(0, 0.5, (256, DEPTH))}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = draw.normal(0, (width * DEPTH) ** -0.5, (width * DEPTH, FILTERS))
        self.weights["out"] = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))
        self.weights["bias"] = np.zeros(len(languages))
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over windows x with the languages y."""
        w = self.weights
        embedded = w["bytes"][x]
        pooled, patches = [], []
        for width in WIDTHS:
            view = sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2)
            view = view.reshape(len(x), -1, width * DEPTH)
            response = view @ w[f"filter{width}"]
            at = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            patches.append((at, view[np.arange(len(x))[:, None], at]))
        features = np.maximum(np.concatenate(pooled, 1), 0)
        wrong = softmax(features @ w["out"] + w["bias"])
        wrong[np.arange(len(y)), y] -= 1
        wrong /= len(y)
        found = {"out": features.T @ wrong, "bias": wrong.sum(0), "bytes": np.zeros_like(w["bytes"])}
        back = (wrong @ w["out"].T) * (features > 0)
        for k, width in enumerate(WIDTHS):
            at, patch = patches[k]
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            found[f"filter{width}"] = np.einsum("bf,bfd->df", part, patch)
            to_bytes = (part[:, :, None] * w[f"filter{width}"].T).reshape(-1, width, DEPTH)
            places = x[np.arange(len(x))[:, None, None], at[:, :, None] + np.arange(width)]
            np.add.at(found["bytes"], places.reshape(-1, width), to_bytes)
        return found

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 500, size: int = 48, rate: float = 0.01) -> None:
        """Adam over batches in which every language is as frequent as any other."""
        draw = np.random.default_rng(2)
        chance = (1 / np.bincount(y, minlength=len(self.languages)).clip(1))[y]
        chance /= chance.sum()
        first, second = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = draw.choice(len(x), size, p=chance)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for name, g in self.gradients(x[rows], y[rows]).items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                self.weights[name] -= pace * (first[name] / (1 - 0.9**step)) / (
                    np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to each pair of bytes: where a filter starts, and two bytes further on."""
        parts = {(width, i): self.weights["bytes"] @ self.weights[f"filter{width}"][i * DEPTH:(i + 1) * DEPTH]
                 for width in WIDTHS for i in range(width)}

        def pair(width: int, i: int) -> np.ndarray:
            second = parts.get((width, i + 1), np.zeros((256, FILTERS), np.float32))
            return (parts[width, i][:, None] + second[None]).reshape(-1, FILTERS)

        return (np.concatenate([pair(width, 0) for width in WIDTHS], 1),
                np.concatenate([pair(width, 2) for width in WIDTHS[1:]], 1))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def probabilities(network: ByteNetwork, tables: tuple, x: np.ndarray, block: int = 16) -> np.ndarray:
    """Of each language for each window.  Filters only add up what single bytes give, so tables replace products."""
    start, further = tables
    pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
    out = np.empty((len(x), start.shape[1]), np.float32)
    for i in range(0, len(x), block):
        p = pairs[i:i + block]
        response = start[p]
        response[:, :-2, FILTERS:] += further[p[:, 2:]]
        out[i:i + block, :FILTERS] = response[:, :, :FILTERS].max(axis=1)
        middle = response[:, :-2, FILTERS:].max(axis=1)
        out[i:i + block, FILTERS:] = middle
    return softmax(np.maximum(out, 0) @ network.weights["out"] + network.weights["bias"])


def train_network(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows: int = 1500) -> ByteNetwork | None:
    """Fit a network to one window of at most ``rows`` texts of each language; None without labelled texts."""
    table = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = [(t, label) for t, label in labelled_sample(table, rows, WINDOW) if _LETTER.search(t)]
    if not sample:
        return None
    languages = sorted({label for _, label in sample})
    network = ByteNetwork(languages)
    x = np.concatenate([windows(text)[:1] for text, _ in sample])
    network.train(x, np.array([languages.index(label) for _, label in sample]))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (its probability, from 0 to 1) to each row of ``docs``.

    All windows of a text count, each by the bytes that it holds.  A text that is
    null or has no letter is ``und`` with score 0, as is every text where there is
    no network.  Columns of these names are replaced; the others stay as they are.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = network.tables() if network else None
        for texts in batches:
            found = [_language(network, tables, text) for text in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    keep = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*keep, predict(F.col(text_col)).alias("found_language")).select(*keep, "found_language.*")


def _language(network: ByteNetwork | None, tables: tuple, text: str | None) -> tuple[str, float]:
    if network is None or not text or not _LETTER.search(text):
        return UNKNOWN, 0.0
    x = windows(text)
    each = probabilities(network, tables, x)
    size = np.full(len(x), WINDOW)
    size[-1] -= WINDOW * len(x) - len(text.encode("utf-8", "surrogatepass"))
    mean = size @ each / size.sum()
    best = int(mean.argmax())
    return network.languages[best], min(1.0, float(mean[best]))
