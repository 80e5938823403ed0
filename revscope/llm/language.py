"""Languages of words in documents that may switch between them, by a linear-chain conditional random field.

The features of a word are its n-grams of 3 and 4 bytes, with both ends marked
so that they include its affixes, and the word itself as an entry of a lexicon.
Weights of features and of transitions between neighbouring words are learned
together. The forward-backward algorithm gives each word's probabilities. A
chain is a run of up to CHAIN words; all words of a text lie in some chain.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.text_bytes import Texts, Words, find_words, folding, id_and, text_slices, word_hashes
from revscope.llm.training import SEED, Adam

UNKNOWN = "und"
FOLD = folding(bytes(b for b in range(128) if not chr(b).isalpha()))
CHAIN, BITS = 64, 15
ROUNDS, BATCH = 4, 256
SLICE = 1 << 18


def _slots(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Feature slots of 3-grams and 4-grams by letter and of the lexicon by word, and the words.

    Only bytes of words are kept, so words follow each other without gaps. What
    lies beyond the ends of a word, or of its text, counts as 0.
    """
    folded = FOLD[texts.data]
    accented = np.zeros(len(folded), bool)
    accented[1:] = (folded[:-1] == 0xC3) & (folded[1:] < 0x9F) & (folded[1:] >= 0x80)
    folded = folded + accented * np.uint8(32)
    words = find_words(texts, folded)
    entry = (word_hashes(folded, words) >> np.uint64(64 - BITS)).astype(np.int64)
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes)
    starts = ends - sizes
    here = folded[folded != 0].astype(np.uint32)
    before, after = np.zeros_like(here), np.zeros_like(here)
    before[1:], after[:-1] = here[:-1], here[1:]
    before[starts], after[ends - 1] = 0, 0
    second = np.append(after[1:], np.uint32(0))[:len(here)]
    second[ends - 1] = 0
    three = (before * np.uint32(257) + here) * np.uint32(257) + after
    four = (three * np.uint32(257) + second) ^ np.uint32(0x5BD1E995)
    shift = np.uint32(32 - BITS)
    three, four = ((x * np.uint32(0x9E3779B1)) >> shift for x in (three, four))
    return three, four, entry, Words(starts, ends, words.bounds)


class LanguageModel:
    """Weights by feature slot and language, and moves[i, j] for a word of language i before one of j."""

    def __init__(self, languages: Sequence[str]):
        self.languages = list(languages)
        count = len(self.languages)
        self.grams, self.lexicon = (np.zeros((1 << BITS, count), np.float32) for _ in range(2))
        self.moves = np.eye(count, dtype=np.float32)

    def evidence(self, three: np.ndarray, four: np.ndarray, entry: np.ndarray, words: Words) -> np.ndarray:
        """What the features of each word say for each language."""
        if not len(entry):
            return np.zeros((0, len(self.languages)), np.float32)
        letter = self.grams.take(three, 0)
        letter += self.grams.take(four, 0)
        return np.add.reduceat(letter, words.starts) + self.lexicon[entry]

    def marginals(self, evidence: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities by forward-backward in chains, and the expected number of each move."""
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        alive = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), "left")
        local = np.exp(evidence - evidence.max(1, keepdims=True)) + 1e-12
        move = np.exp(self.moves - self.moves.max())
        ahead, back = np.empty_like(local), np.ones_like(local)
        for step, n in enumerate(alive):
            at = first[:n] + step
            now = local[at] if step == 0 else (ahead[at - 1] @ move) * local[at]
            ahead[at] = now / now.sum(1, keepdims=True)
        moved = np.zeros_like(move)
        for step in range(len(alive) - 2, -1, -1):
            at = first[:alive[step + 1]] + step
            after = local[at + 1] * back[at + 1]
            now = after @ move.T
            scale = (ahead[at] * now).sum(1, keepdims=True)
            moved += move * (ahead[at].T @ (after / scale))
            back[at] = now / now.sum(1, keepdims=True)
        both = ahead * back
        return both / both.sum(1, keepdims=True), moved


def _chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, words) of the chains that cover all rows."""
    sizes = np.diff(bounds)
    count = -(-sizes // CHAIN)
    first = np.repeat(bounds[:-1], count) + CHAIN * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    return first, np.minimum(np.repeat(bounds[1:], count) - first, CHAIN)


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on (text, label) rows, which the driver holds: give it a bounded sample. Null labels are left out.

    Every word takes its document's label. Each step chains pieces of different
    documents, so that switches between languages occur in the chains learned.
    """
    table = labelled.where("label is not null").select("text", "label").toArrow()
    languages, of_doc = np.unique(np.array(table.column("label").to_pylist(), dtype=object).astype(str), return_inverse=True)
    model = LanguageModel(languages.tolist() or [UNKNOWN])
    random, pieces = np.random.default_rng(SEED), []
    for texts in text_slices(table.column("text"), SLICE):
        three, four, entry, words = _slots(texts)
        first, size = _chains(words.bounds)
        label = of_doc[texts.first + np.searchsorted(words.bounds, first, "right") - 1]
        pieces += [(three[words.starts[a]:words.ends[a + n - 1]], four[words.starts[a]:words.ends[a + n - 1]], entry[a:a + n],
                    words.starts[a:a + n] - words.starts[a], words.ends[a:a + n] - words.starts[a], y)
                   for a, n, y in zip(first.tolist(), size.tolist(), label.tolist())]
    if not pieces:
        return model
    count = len(model.languages)
    adam = Adam(model.grams, model.lexicon, model.moves, rate=0.05)
    for _ in range(ROUNDS):
        for some in np.array_split(random.permutation(len(pieces)), -(-len(pieces) // BATCH)):
            three, four, entry, starts, ends, labels = zip(*(pieces[i] for i in some))
            base = np.repeat(np.cumsum([0, *map(len, three[:-1])]), list(map(len, entry)))
            size = np.array(list(map(len, entry)))
            truth = np.repeat(labels, size)
            three, four, entry = map(np.concatenate, (three, four, entry))
            words = Words(np.concatenate(starts) + base, np.concatenate(ends) + base, None)
            joined = np.add.reduceat(size, np.arange(0, len(size), 2))
            evidence = model.evidence(three, four, entry, words)
            found, moved = model.marginals(evidence, np.cumsum(joined) - joined, joined)
            error = found
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            inside = np.ones(len(truth), bool)
            inside[np.cumsum(joined) - joined] = False
            pairs = truth[:-1][inside[1:]] * count + truth[1:][inside[1:]]
            moved = (moved - np.bincount(pairs, minlength=count * count).reshape(count, count)) / len(truth)
            of = np.repeat(np.arange(len(truth)), words.ends - words.starts)
            byte = np.concatenate([np.arange(a, b) for a, b in zip(words.starts.tolist(), words.ends.tolist())])
            grams = np.stack([sum(np.bincount(slot[byte], error[of, k], 1 << BITS) for slot in (three, four)) for k in range(count)], 1)
            lexicon = np.stack([np.bincount(entry, error[:, k], 1 << BITS) for k in range(count)], 1)
            adam.step(grams, lexicon, moved)
    return model


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score, shares): each document's language and how much of its words' probability it has.

    `shares` holds that part for every language, which shows texts that switch.
    A text that is null or has no letter is `und` with score 0 and no shares.
    Repeated rows are each identified. Other columns are not read.
    """
    text = F.col(text_column)
    docs = docs.select(F.col(id_column).alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    given = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = pa.array(given.value.languages)
        count = len(names)
        for batch in batches:
            for texts in text_slices(batch.column("text"), SLICE):
                *slots, words = _slots(texts)
                found, _ = given.value.marginals(given.value.evidence(*slots, words), *_chains(words.bounds))
                upto = np.concatenate([np.zeros((1, count)), np.cumsum(found, 0, dtype=np.float64)])[words.bounds]
                total = np.diff(words.bounds)
                shares = np.diff(upto, axis=0) / np.maximum(total, 1)[:, None]
                best, rows = shares.argmax(1), len(total)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(texts.first, rows),
                     pa.array(np.where(total > 0, np.array(given.value.languages, object)[best], UNKNOWN), pa.string()),
                     pa.array(np.clip(shares.max(1), 0, 1)),
                     pa.MapArray.from_arrays(np.concatenate([[0], np.cumsum((total > 0) * count)]).astype(np.int32),
                                             names.take(pa.array(np.tile(np.arange(count), int((total > 0).sum())))),
                                             pa.array(shares[total > 0].ravel()))], ["id", "lang_pred", "score", "shares"])

    found = docs.mapInArrow(run, id_and(docs, "lang_pred string, score double, shares map<string, double>"))
    return found.withColumnRenamed("id", id_column)
