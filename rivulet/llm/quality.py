"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages and only the bag is labelled. Every passage is
encoded; a gated attention layer, learned from the labels of whole texts, says
how much each passage counts; the weighted mean of the encodings is scored. A
bad passage between good ones is thus found without passage labels.
"""

from __future__ import annotations

import codecs
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import labelled_sample, per_text

PASSAGE_CHARS = 400
# Characters counted apart, each as its share of a passage; the rest are counted
# as letters, capitals, digits, white space or other.
MARKS = "|*#$%&!.,"


def _kinds() -> np.ndarray:
    table = np.full(256, len(MARKS) + 4)
    for code in range(256):
        char = chr(code)
        if char in MARKS:
            table[code] = MARKS.index(char)
        elif char.isupper():
            table[code] = len(MARKS)
        elif char.isalpha():
            table[code] = len(MARKS) + 1
        elif char.isdigit():
            table[code] = len(MARKS) + 2
        elif char.isspace():
            table[code] = len(MARKS) + 3
    return table


KINDS = _kinds()
# Words are counted by a hash into so many groups.
WORD_GROUPS = 64
FEATURES = len(MARKS) + 5 + 3 + WORD_GROUPS
# Characters outside Latin-1 count as letters.
codecs.register_error("as_letters", lambda error: ("a" * (error.end - error.start), error.end))


class _WordGroups(dict):
    """The group of each word, remembered for frequent ones."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        # Lone surrogates can't be encoded otherwise.
        self[word] = zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % WORD_GROUPS
        return self[word]


_GROUPS = _WordGroups()


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of ``text``: character shares, how words repeat, and which there are.

    An empty text is one passage of zeros.
    """
    text = text or ""
    codes = np.frombuffer(text.encode("latin-1", "as_letters"), np.uint8)
    rows = max(1, -(-len(codes) // PASSAGE_CHARS))
    out = np.zeros((rows, FEATURES))
    at = np.arange(len(codes)) // PASSAGE_CHARS
    kinds = len(MARKS) + 5
    counts = np.bincount(at * kinds + KINDS[codes], minlength=rows * kinds).reshape(rows, kinds)
    sizes = np.maximum(1, counts.sum(axis=1))
    # Roots spread out the small shares, in which most marks lie.
    out[:, :kinds] = np.sqrt(counts / sizes[:, None])
    for i in range(rows):
        words = text[i * PASSAGE_CHARS:(i + 1) * PASSAGE_CHARS].split()
        if words:
            out[i, kinds:kinds + 3] = len(set(words)) / len(words), min(1.0, len(words) / 80), words[0] == words[-1]
            # Halved, so that the many groups don't outweigh the rest.
            groups = np.fromiter(map(_GROUPS.__getitem__, words), np.int64, len(words))
            out[i, kinds + 3:] = np.sqrt(np.bincount(groups, minlength=WORD_GROUPS) / len(words)) / 2
    return out


@dataclass(frozen=True)
class Model:
    """Weights of the encoder (w, c), the gated attention (v, u, a) and the scorer (s, t)."""

    w: np.ndarray
    c: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    s: np.ndarray
    t: np.ndarray

    def forward(self, x: np.ndarray, starts: np.ndarray):
        """Scores of bags whose passages lie from ``starts`` on in ``x``, with all middle results."""
        bag = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        h = np.tanh(x @ self.w + self.c)
        tanh, gate = np.tanh(h @ self.v), 1 / (1 + np.exp(-(h @ self.u)))
        # Logits are bounded by the weights, so no maximum has to be taken off.
        e = np.exp(np.clip((tanh * gate) @ self.a, -30, 30))
        attention = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(attention[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ self.s + self.t[0], -30, 30)))
        return p, (bag, h, tanh, gate, attention, z)

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list:
        """Gradients of the weighted log loss, in the order of the fields."""
        p, (bag, h, tanh, gate, attention, z) = self.forward(x, starts)
        d = weight * (p - y) / len(y)
        dz = d[:, None] * self.s
        pull = (h * dz[bag]).sum(axis=1)
        dlogit = attention * (pull - np.add.reduceat(attention * pull, starts)[bag])
        dtanh = dlogit[:, None] * self.a * gate * (1 - tanh**2)
        dgate = dlogit[:, None] * self.a * tanh * gate * (1 - gate)
        dh = attention[:, None] * dz[bag] + dtanh @ self.v.T + dgate @ self.u.T
        dx = dh * (1 - h**2)
        return [x.T @ dx, dx.sum(axis=0), h.T @ dtanh, h.T @ dgate, (tanh * gate).T @ dlogit,
                z.T @ d, np.array([d.sum()])]


def train(bags: list[np.ndarray], y: np.ndarray, weight: np.ndarray, hidden: int = 16,
          attention: int = 8, epochs: int = 60, seed: int = 7) -> Model:
    """Fits the model to labelled bags with Adam, in mini-batches."""
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES, hidden), (hidden,), (hidden, attention), (hidden, attention), (attention,),
              (hidden,), (1,)]
    values = [rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or s[0] > 1 else np.zeros(s) for s in shapes]
    first, second, step = [0.0] * 7, [0.0] * 7, 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 1e-4
        order = rng.permutation(len(bags))
        for part in np.array_split(order, max(1, len(order) // 64)):
            x = np.concatenate([bags[i] for i in part])
            starts = np.r_[0, np.cumsum([len(bags[i]) for i in part])[:-1]]
            step += 1
            for k, g in enumerate(Model(*values).gradients(x, starts, y[part], weight[part])):
                g = g + 1e-4 * values[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                values[k] = values[k] - rate * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Model(*values)


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", texts_per_class: int = 2000, max_chars: int = 20_000,
) -> Model | None:
    """A model from labelled texts (1 good, 0 bad), at most about ``texts_per_class`` of each.

    None without any label.
    """
    rows, weights = labelled_sample(docs, labels, id_col, label_col, text_col, texts_per_class, max_chars)
    if not rows:
        return None
    bags = [passages(r["text"]) for r in rows]
    y = np.array([r["label"] for r in rows], float)
    return train(bags, y, np.array(weights) / np.mean(weights))


def score(df: DataFrame, model: Model | None, text_col: str = "text", into: str = "quality") -> DataFrame:
    """``df`` with the probability (0 to 1) that a text is good in the column ``into``.

    Null texts score as empty ones; without a model every text scores 0.5. A
    column of that name is replaced.
    """
    if model is None:
        return df.withColumn(into, F.lit(0.5))
    start = np.zeros(1, int)

    def prepare():
        return lambda text: float(model.forward(passages(text), start)[0][0])

    return df.withColumn(into, per_text(prepare, "double")(F.col(text_col)))
