"""The main text of web pages, by a recurrent labeller of text blocks.

A page is read as a sequence of leaf blocks.  Hashed features of a block's tag path
and words go into a bidirectional LSTM, so that each block is judged in the context
of the whole page.  The network is trained in numpy on made-up pages, whose layouts
vary and whose blocks are known to be article or surroundings.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS, HIDDEN = 192, 12

#: What a tag, comment or declaration begins with, and the rest of a tag, whose quoted values can hold ``>``.
_OPENING = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][\w:-]*))")
_TAG_REST = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
#: Elements whose content is no text of the page, with what ends them.
_SKIPPED = {name: re.compile(rf"</{name}\s*>", re.I) for name in "script style noscript template svg textarea select".split()}
#: Elements nested deeper than this count as neighbours.
NESTED = 100
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Markup of a page in order: start, end, ``/`` of a closing tag, name and attributes.

    Comments, declarations and skipped elements have no name.  However broken a page is, no character is read more than a
    few times: after one tag whose quotes never close, tags end at the next ``>``, and after the last ``>`` there are none.
    """
    at, quotes = 0, True
    while found := _OPENING.search(page, at):
        name = (found[3] or "").lower()
        if found[1]:
            end = page.find("-->", found.end())
            at = end + 3 if end >= 0 else len(page)
            yield found.start(), at, "", "", ""
            continue
        rest = _TAG_REST.match(page, found.end()) if quotes and name and (found[2] or name not in _SKIPPED) else None
        quotes = quotes and (rest is not None or not name or name in _SKIPPED)
        at = rest.end() if rest else page.find(">", found.end()) + 1
        if not at:
            comment = page.find("<!--", found.end())
            if comment >= 0:
                yield comment, len(page), "", "", ""
            return
        attributes = page[found.end():at - 1]
        if name in _SKIPPED and not found[2]:
            closed = _SKIPPED[name].search(page, at)
            at, name = closed.end() if closed else len(page), ""
        yield found.start(), at, found[2] or "", name, attributes


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, with character references decoded and white space made single.

    A path has the names of open elements and the words of their class, id and role.
    Inline elements don't end a block.  Scripts, styles, comments, the head and the
    lists of forms have no blocks.
    """
    found: list[Block] = []
    #: open elements: name, words of the whole path, whether their text is no part of the page
    path: list[tuple[str, tuple[str, ...], bool]] = []
    text: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        if not text:
            return
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        _, words, hidden = path[-1] if path else ("", (), False)
        if joined and not hidden:
            found.append(Block(words, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    def read(part: str) -> None:
        nonlocal linked
        if part:
            text.append(part)
        if links:
            linked += len(part.strip())

    for start, end, closing, name, attributes in tags(page):
        read(page[at:start])
        at = end
        if not name:
            continue
        if name == "br":
            text.append(" ")
        elif name in INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
        else:
            close()
            links = 0
            if closing:
                for i in range(len(path) - 1, -1, -1):
                    if path[i][0] == name:
                        del path[i:]
                        break
            elif name not in EMPTY:
                if name in ("p", "li", "td", "tr", "option", "dt", "dd") and path and path[-1][0] == name:
                    path.pop()
                named = " ".join("".join(m) for m in _NAMED.findall(attributes)) if attributes else ""
                if len(path) == NESTED:
                    path.pop()
                _, words, hidden = path[-1] if path else ("", (), False)
                path.append((name, (*words, name, *_PARTS.findall(named.lower())), hidden or name in ("head", "title")))
    read(page[at:])
    close()
    return found


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: hashed path and words, then its length, links and place."""
    out = np.zeros((len(page), BUCKETS + 6), np.float32)
    for i, block in enumerate(page):
        for depth, word in enumerate(reversed(block.path)):
            out[i, crc32(word.encode()) % (BUCKETS // 2)] += 1.0 if depth < 3 else 0.5
        words = block.text.lower().split()
        for word in words:
            out[i, BUCKETS // 2 + crc32(word.strip(".,:;!?©|·").encode()) % (BUCKETS // 2)] += 1 / len(words)
        n = len(block.text)
        out[i, BUCKETS:] = (min(n, 2000) ** 0.5 / 20, block.linked, block.text[-1] in ".!?…\"”", i == 0,
                            min(i, 20) / 20, min(len(page) - i, 20) / 20)
    return out


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with one logit for each block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            draw, width = np.random.default_rng(3), BUCKETS + 6
            for way in ("on", "back"):
                self.weights[f"in_{way}"] = draw.normal(0, 0.2, (width, 4 * HIDDEN))
                self.weights[f"state_{way}"] = draw.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
                self.weights[f"bias_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
            self.weights["out"] = draw.normal(0, 0.3, 2 * HIDDEN)
            self.weights["bias"] = np.zeros(1)

    def _pass(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        w = self.weights
        given = x @ w[f"in_{way}"] + w[f"bias_{way}"]
        state = cell = np.zeros((x.shape[1], HIDDEN))
        states, kept = np.empty((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)):
            z = given[t] + state @ w[f"state_{way}"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            new = np.tanh(z[:, 3 * HIDDEN:])
            before, cell = cell, f * cell + i * new
            kept.append((i, f, o, new, before, np.tanh(cell), state))
            states[t] = state = o * kept[-1][5]
        return states, kept

    def logits(self, x: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """For pages x (step, page, feature) with ``sizes`` blocks each; the way back starts at each page's end."""
        turned = reverse(x, sizes)
        on, kept_on = self._pass(x, "on")
        back, kept_back = self._pass(turned, "back")
        both = np.concatenate([on, reverse(back, sizes)], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (x, turned, both, kept_on, kept_back)

    def gradients(self, x: np.ndarray, sizes: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        z, (x, turned, both, kept_on, kept_back) = self.logits(x, sizes)
        real = np.arange(len(x))[:, None] < sizes
        wrong = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * real / real.sum()
        found = {"out": np.einsum("tb,tbh->h", wrong, both), "bias": wrong.sum(keepdims=True)[0]}
        to_states = wrong[:, :, None] * self.weights["out"]
        for way, given, kept, error in (("on", x, kept_on, to_states[:, :, :HIDDEN]),
                                        ("back", turned, kept_back, reverse(to_states[:, :, HIDDEN:], sizes))):
            recurrent = self.weights[f"state_{way}"]
            steps = np.empty((*x.shape[:2], 4 * HIDDEN))
            later_state = later_cell = np.zeros((x.shape[1], HIDDEN))
            found[f"state_{way}"] = np.zeros_like(recurrent)
            for t in range(len(x) - 1, -1, -1):
                i, f, o, new, before, squashed, state = kept[t]
                d = error[t] + later_state
                cell = d * o * (1 - squashed**2) + later_cell
                steps[t] = np.concatenate([cell * new * i * (1 - i), cell * before * f * (1 - f),
                                           d * squashed * o * (1 - o), cell * i * (1 - new**2)], axis=1)
                later_cell, later_state = cell * f, steps[t] @ recurrent.T
                found[f"state_{way}"] += state.T @ steps[t]
            found[f"in_{way}"] = np.tensordot(given, steps, ((0, 1), (0, 1)))
            found[f"bias_{way}"] = steps.sum((0, 1))
        return found


def reverse(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turn the first ``sizes`` steps of each page around; the rest stays."""
    steps = np.arange(len(x))[:, None]
    return x[np.where(steps < sizes, sizes - 1 - steps, steps), np.arange(x.shape[1])]


def stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(page) for page in pages])
    out = np.zeros((sizes.max(), len(pages), BUCKETS + 6), np.float32)
    for k, page in enumerate(pages):
        out[:len(page), k] = page
    return out, sizes


def train_labeller(pages: list[tuple[str, list[bool]]], epochs: int = 4, size: int = 32) -> BlockLabeller:
    """Fit a labeller to pages with a label (article or not) for each of their blocks."""
    rows = sorted(((features(blocks(page)), np.array(labels, float)) for page, labels in pages),
                  key=lambda row: len(row[0]))
    model, draw = BlockLabeller(), np.random.default_rng(4)
    first, second = ({k: np.zeros_like(w) for k, w in model.weights.items()} for _ in range(2))
    batches = [rows[i:i + size] for i in range(0, len(rows), size)]
    total, step = epochs * len(batches), 0
    for _ in range(epochs):
        for b in draw.permutation(len(batches)):
            x, sizes = stack([row for row, _ in batches[b]])
            y = np.zeros(x.shape[:2])
            for k, (_, labels) in enumerate(batches[b]):
                y[:len(labels), k] = labels
            step += 1
            for name, g in model.gradients(x, sizes, y).items():
                g = np.clip(g, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                model.weights[name] -= 0.02 * (1 - 0.9 * step / total) * (first[name] / (1 - 0.9**step)) / (
                    np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(model: BlockLabeller, page: Column) -> Column:
    """Blocks that belong to a page's article, joined by newlines; empty for a null page or one without any."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(extract_all(model, list(pages)), dtype=object)

    return extract(page)


def extract_all(model: BlockLabeller, pages: list[str | None], cells: int = 20_000) -> list[str]:
    """Pages of similar length are labelled together, as many at a time as keep a batch within ``cells`` blocks."""
    out = [""] * len(pages)
    read = {k: found for k, page in enumerate(pages) if page and (found := blocks(page))}
    order = sorted(read, key=lambda k: len(read[k]))
    while order:
        most = max(1, cells // len(read[order[-1]]))
        batch, order = order[-most:], order[:-most]
        z, _ = model.logits(*stack([features(read[k]) for k in batch]))
        for column, k in enumerate(batch):
            out[k] = "\n".join(b.text for b, article in zip(read[k], z[:, column] > 0) if article)
    return out
