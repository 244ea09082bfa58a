"""A small causal self-attention model over subword symbols, trained and applied in numpy.

Texts are cut into blocks.  Each block attends to itself and the block before
it, so the windows overlap by half and every symbol is scored once, with at
least one block of context.

Every subword of the vocabulary is a symbol.  Symbols that keep similar company
form a class.  Attention predicts the class of the next symbol, starting from
the counts of classes after the last symbol; the choice within the class follows
the pair counts of the whole corpus.  There are too many pairs for a table, so
the model holds what an unseen pair gets, and the caller adds the ``gain`` of
each pair that the corpus has.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BLOCK = 16
WIDTH = 16
CLASSES = 32
#: Groups of preceding symbols by which symbols are compared to form classes.
COMPANIONS = 128
#: Pairs that a symbol is taken to have besides those counted, dealt by the frequency of what follows.
SMOOTHING = 5
#: Added to the attention that places pay to later ones, and symbols to padding.
AHEAD = np.where(np.arange(2 * BLOCK)[None] > np.arange(BLOCK)[:, None] + BLOCK, -40, 0).astype(np.float32)
#: Blocks that are scored at once; their arrays fit a processor's cache.
BLOCKS_AT_ONCE = 256


def marks(subwords: int) -> tuple[int, int, int]:
    """The symbols after those of the subwords: end and start of a text, and padding."""
    return subwords, subwords + 1, subwords + 2


def pairs_of(texts: list[np.ndarray], subwords: int) -> np.ndarray:
    """Key of each symbol with the one before it, text after text, each followed by its end."""
    end, start, _ = marks(subwords)
    parts = [part for text in texts for part in ([start], text, [end])]
    symbols = np.concatenate([*parts, np.zeros(0, np.uint32)]).astype(np.uint32)
    return (symbols[:-1] << 16 | symbols[1:])[symbols[:-1] != end]


def blocks_of(texts: list[np.ndarray], subwords: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, inputs of the block before and targets (-1: none) of each block."""
    end, begin, pad = marks(subwords)
    lengths = np.array([len(t) + 1 for t in texts])
    counts = -(-lengths // BLOCK)
    first = np.r_[0, np.cumsum(counts)]
    inputs = np.full(first[-1] * BLOCK, pad, np.int32)
    targets = np.full(first[-1] * BLOCK, -1, np.int32)
    for text, start in zip(texts, first * BLOCK):
        inputs[start] = begin
        inputs[start + 1:start + len(text) + 1] = text
        targets[start:start + len(text)] = text
        targets[start + len(text)] = end
    inputs = inputs.reshape(-1, BLOCK)
    before = np.roll(inputs, 1, axis=0)
    before[first[:-1]] = pad
    return inputs, before, targets.reshape(-1, BLOCK)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; for short rows this is several times as fast as ``sum``."""
    return np.einsum("bsi->bs", rows)[..., None]


@dataclass
class AttentionModel:
    """Query, key and value of each symbol in one row, key and query of each place, output weights, and what pair counts tell.

    ``company`` has the log-probability of each class after each input, ``total``
    the log of each input's pairs, and ``rarity`` the log of the pairs that each
    symbol is taken to have after any other.
    """

    symbols: np.ndarray
    query_place: np.ndarray
    key_place: np.ndarray
    output: np.ndarray
    classes: np.ndarray
    company: np.ndarray
    total: np.ndarray
    rarity: np.ndarray

    @property
    def subwords(self) -> int:
        return len(self.symbols) - 3

    def forward(self, inputs: np.ndarray, before: np.ndarray):
        seen = np.concatenate([before, inputs], 1)
        found = self.symbols.take(seen, 0)
        query = found[:, BLOCK:, :WIDTH] + self.query_place
        key = found[..., WIDTH:-WIDTH] + self.key_place
        value = found[..., -WIDTH:]
        score = query @ key.transpose(0, 2, 1)
        score *= np.float32(WIDTH ** -0.5)
        # A symbol sees itself and what stands before it, but no padding.
        score += AHEAD
        score += np.where(seen == marks(self.subwords)[2], np.float32(-40), np.float32(0))[:, None]
        np.exp(score, out=score)
        total = _row_sums(score)
        found = score @ value
        found /= total
        logits = (found.reshape(-1, WIDTH) @ self.output.T).reshape(*inputs.shape, CLASSES)
        logits += self.company.take(inputs, 0)
        return seen, query, key, value, (score, total), found, logits

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of every symbol without the gain of its pair, in the order of ``pairs_of``."""
        inputs, before, targets = blocks_of(texts, self.subwords)
        found = np.empty(targets.shape, np.float32)
        for start in range(0, len(inputs), BLOCKS_AT_ONCE):
            some = slice(start, start + BLOCKS_AT_ONCE)
            logits = self.forward(inputs[some], before[some])[-1]
            target = np.maximum(targets[some], 0)
            group = self.classes[target]
            chosen = np.take_along_axis(logits, group[..., None], 2)[..., 0]
            chosen += self.rarity[target] - self.total[inputs[some]] - self.company[inputs[some], group]
            # The logits stay small: company holds logs of probabilities and the rest is trained from zero.
            found[some] = chosen - np.log(_row_sums(np.exp(logits, out=logits)))[..., 0]
        return found[targets >= 0].astype(np.float64)


    def rows(self) -> np.ndarray:
        """All that training changes, as rows of one width."""
        return np.concatenate([getattr(self, n).reshape(-1, WIDTH) for n in TRAINED])

    def with_rows(self, rows: np.ndarray) -> AttentionModel:
        ends = np.cumsum([getattr(self, n).size // WIDTH for n in TRAINED])[:-1]
        parts = zip(TRAINED, np.split(rows.astype(np.float32), ends))
        return replace(self, **{n: part.reshape(getattr(self, n).shape) for n, part in parts})


#: The first has a row for each symbol.
TRAINED = ("symbols", "query_place", "key_place", "output")


def companions(counts: np.ndarray) -> np.ndarray:
    """Group of each symbol as a predecessor; the commonest symbols are spread over all groups."""
    groups = np.empty(len(counts), np.int64)
    groups[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) % COMPANIONS
    return groups


def symbol_classes(counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Class of each symbol, by k-means on the directions of what stands before it (symbols by ``companions``)."""
    often = counts.sum(1)
    shares = np.sqrt(counts / (often[:, None] + 1))
    points = shares @ np.linalg.eigh(shares.T @ shares)[1][:, -24:]
    weights = np.sqrt(often)[:, None]
    centres = points[np.random.default_rng(seed).permutation(np.argsort(-often, kind="stable")[:32 * CLASSES])[:CLASSES]]
    for _ in range(15):
        classes = (np.square(centres).sum(1) - 2 * points @ centres.T).argmin(1)
        filled = np.bincount(classes, weights[:, 0], len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, classes, points * weights)
        centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1e-9)[:, None], centres)
    return classes


def expected_pairs(counts: np.ndarray) -> np.ndarray:
    """Pairs that each symbol is taken to have after any other, from the symbols' own counts."""
    return SMOOTHING * (counts + 0.5) / (counts.sum() + 0.5 * len(counts))


def gain(count, expected):
    """What a pair's count adds to the log-probability of its second symbol."""
    return np.log1p(count / expected)


def new_model(expected: np.ndarray, classes: np.ndarray, followed: np.ndarray, seed: int = 5) -> AttentionModel:
    """A model that knows the pair counts only; ``followed`` counts each class after each symbol."""
    draw = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) * 0.3).astype(np.float32)

    total = followed.sum(1) + SMOOTHING
    company = (followed + np.bincount(classes, expected, CLASSES)) / total[:, None]
    symbols = len(followed)
    return AttentionModel(np.concatenate([small(symbols, WIDTH) for _ in range(3)], 1), small(BLOCK, WIDTH),
                          small(2 * BLOCK, WIDTH), np.zeros((CLASSES, WIDTH), np.float32), classes,
                          np.log(company + 1e-12).astype(np.float32), np.log(total).astype(np.float32),
                          np.log(expected).astype(np.float32))


def train(model: AttentionModel, texts: list[np.ndarray], steps: int | None = None, rate: float = 0.02,
          batch: int = 256, seed: int = 5) -> AttentionModel:
    """Fit the attention by Adam on random blocks of the texts, by default on as many as there are."""
    if not texts:
        return model
    draw = np.random.default_rng(seed)
    model = replace(model, **{n: getattr(model, n).copy() for n in TRAINED})
    inputs, before, targets = blocks_of(texts, model.subwords)
    steps = steps or -(-len(inputs) // batch)
    means = {n: np.zeros_like(getattr(model, n)) for n in TRAINED}
    squares = {n: np.zeros_like(getattr(model, n)) for n in TRAINED}
    for step in range(1, steps + 1):
        some = draw.integers(0, len(inputs), batch)
        x, target = inputs[some], targets[some]
        seen, query, key, value, (score, total), found, logits = model.forward(x, before[some])
        score /= total
        slope = np.exp(logits, out=logits)
        slope /= _row_sums(slope)
        real = target >= 0
        slope[np.nonzero(real) + (model.classes[target[real]],)] -= 1
        slope *= (real / max(real.sum(), 1)).astype(np.float32)[..., None]
        to_found = (slope.reshape(-1, CLASSES) @ model.output).reshape(found.shape)
        to_score = to_found @ value.transpose(0, 2, 1)
        to_score -= np.einsum("bst,bst->bs", to_score, score)[..., None]
        to_score *= score
        to_score *= np.float32(WIDTH ** -0.5)
        to_query, to_key, to_value = to_score @ key, to_score.transpose(0, 2, 1) @ query, score.transpose(0, 2, 1) @ to_found
        # Only the symbols of these blocks change; their places are sorted, so that each symbol's slopes are added in one go.
        order = np.argsort(seen.astype(np.uint16), axis=None, kind="stable")
        sorted_symbols = seen.ravel()[order]
        first = np.flatnonzero(np.r_[True, sorted_symbols[1:] != sorted_symbols[:-1]])
        symbols = sorted_symbols[first]
        by_place = np.zeros((*seen.shape, 3 * WIDTH), np.float32)
        by_place[:, BLOCK:, :WIDTH], by_place[..., WIDTH:-WIDTH], by_place[..., -WIDTH:] = to_query, to_key, to_value
        slopes = {"symbols": np.add.reduceat(by_place.reshape(-1, 3 * WIDTH).take(order, 0), first),
                  "query_place": to_query.sum(0), "key_place": to_key.sum(0),
                  "output": slope.reshape(-1, CLASSES).T @ found.reshape(-1, WIDTH)}
        now = rate * (1 - step / (steps + 1))
        for n in TRAINED:
            rows = symbols if n == "symbols" else np.arange(len(means[n]))
            means[n][rows] = mean = 0.9 * means[n].take(rows, 0) + 0.1 * slopes[n]
            squares[n][rows] = square = 0.99 * squares[n].take(rows, 0) + 0.01 * slopes[n] ** 2
            change = now / (1 - 0.9 ** step) * mean / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            getattr(model, n)[rows] = getattr(model, n).take(rows, 0) - change
    return model
