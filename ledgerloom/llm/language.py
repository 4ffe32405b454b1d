"""Labels the words of a text with languages by a linear-chain conditional random field.

A word's evidence is the sum of learned weights for the word itself (lexicon), its first and last
letters (affixes) and its letter n-grams, all hashed into one table. Learned transitions connect
neighbouring words, and the forward-backward algorithm gives each word's probabilities, so a text
that switches languages gets a label for each passage. The model learns from labelled documents
whose passages are joined at random, to see switches as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, annotate, mix, words_of

BUCKETS = 1 << 17
#: Words here are runs of ASCII letters and of everything outside ASCII.
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
#: Longer texts are labelled in stretches of so many words, which pass on what they say of each other.
STRETCH = 512
UNKNOWN = "und"


def _bucket(values: np.ndarray, kind: int) -> np.ndarray:
    return (mix(values.astype(np.uint64) * np.uint64(8) + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int64)


def features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the features and how many each word has; a word's features lie together."""
    data = np.where((found.data >= 65) & (found.data <= 90), found.data + 32, found.data).astype(np.int64)
    padded = np.concatenate([[0, 0, 0], data, [0, 0, 0]])
    sizes = found.end - found.start
    number = sizes + 3
    first = np.cumsum(number) - number
    out = np.zeros(number.sum(), np.int64)
    byte = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(found.start, sizes) + byte + 3
    before = np.where(byte > 0, padded[at - 1], 32)
    after = np.where(byte + 1 < np.repeat(sizes, sizes), padded[at + 1], 32)
    out[np.repeat(first, sizes) + byte] = _bucket(before << 16 | padded[at] << 8 | after, 0)
    begin, end = found.start + 3, found.end + 3
    inside = lambda k: sizes > k
    head = sum(np.where(inside(k), padded[begin + k], 0) << (8 * k) for k in range(3))
    tail = sum(np.where(inside(k), padded[end - 1 - k], 0) << (8 * k) for k in range(3))
    for k, feature in enumerate((_bucket(found.hash >> np.uint64(3), 1), _bucket(head, 2), _bucket(tail, 3))):
        out[first + sizes + k] = feature
    return out, number


class LanguageTagger:
    """Weights of the features and transitions of a chain over ``languages``."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.weights = np.zeros((BUCKETS, n), np.float32)
        self.moves = np.zeros((n, n))

    def evidence(self, buckets: np.ndarray, number: np.ndarray) -> np.ndarray:
        if not len(number):
            return np.zeros((0, len(self.languages)))
        return np.add.reduceat(self.weights[buckets], np.cumsum(number) - number, axis=0) / np.sqrt(number)[:, None]

    def potentials(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How well each language fits each word, and follows each language, up to a common factor."""
        return np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-30, np.exp(self.moves - self.moves.max())

    def messages(self, evidence: np.ndarray, first: np.ndarray, length: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the rest of its text says about the first word and about the last word of each stretch.

        A matrix for each stretch carries any message through it. So the stretches' words advance
        together, and only whole stretches follow one another.
        """
        before, after = np.ones((2, len(first), len(self.languages)))
        split = np.flatnonzero(np.bincount(text)[text] > 1) if len(text) else text
        if not len(split):
            return before, after
        local, move = self.potentials(evidence)
        through = np.tile(np.eye(len(move)), (len(split), 1, 1))
        for t in range(int(length[split].max())):
            on = np.flatnonzero(length[split] > t)
            value = (through[on] @ move if t else through[on]) * local[first[split[on]] + t][:, None, :]
            through[on] = value / value.sum(axis=(1, 2), keepdims=True)
        for k in range(1, len(split)):
            if text[split[k]] == text[split[k - 1]]:
                message = before[split[k - 1]] @ through[k - 1] @ move
                before[split[k]] = message / message.sum()
        for k in range(len(split) - 1, 0, -1):
            if text[split[k]] == text[split[k - 1]]:
                message = move @ (through[k] @ after[split[k]])
                after[split[k - 1]] = message / message.sum()
        return before, after

    def marginals(
        self, evidence: np.ndarray, first: np.ndarray, length: np.ndarray, around: tuple[np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities, and the expected transitions summed over all chains.

        The chains start at ``first`` and have ``length`` words. They advance together. ``around``:
        what the words before and after each chain say, see ``messages``; by default nothing.
        """
        order = np.argsort(-length, kind="stable")
        before, backward = np.ones((2, len(length), len(self.languages))) if around is None else (side[order] for side in around)
        first, length = first[order], length[order]
        local, move = self.potentials(evidence)
        forward, expected = np.empty_like(local), np.zeros_like(move)
        steps = int(length[0]) if len(length) else 0
        active = [int(np.searchsorted(-length, -t, side="left")) for t in range(steps + 1)]
        for t in range(steps):
            at = first[: active[t]] + t
            value = local[at] * (forward[at - 1] @ move if t else before)
            forward[at] = value / value.sum(axis=1, keepdims=True)
        out = np.empty_like(local)
        for t in range(steps - 1, -1, -1):
            at = first[: active[t]] + t
            value = forward[at] * backward[: active[t]]
            out[at] = value / value.sum(axis=1, keepdims=True)
            ahead = local[at] * backward[: active[t]]
            if t:
                pair = forward[at - 1] @ move
                expected += move * ((forward[at - 1] / (pair * ahead).sum(axis=1, keepdims=True)).T @ ahead)
            ahead = ahead @ move.T
            backward[: active[t]] = ahead / ahead.sum(axis=1, keepdims=True)
        return out, expected

    def learn(self, texts: list[str], labels: list[str], rounds: int = 6, chain: int = 64, seed: int = 7) -> None:
        """Maximises the likelihood of the labels by gradient steps of a size that adapts."""
        counts, buckets, number = [], [], []
        for start in range(0, len(texts), 64):  # the intermediate arrays are many times the texts' size
            found = words_of(pa.array(texts[start : start + 64], pa.string()), LETTERS)
            own, sizes = features(found)
            counts.append(found.counts)
            buckets.append(own.astype(np.int32))
            number.append(sizes)
        counts, buckets, number = (np.concatenate(parts or [np.zeros(0, np.int64)]) for parts in (counts, buckets, number))
        truth = np.repeat(np.array([self.languages.index(x) for x in labels], np.int64), counts)
        begin = np.cumsum(number) - number
        random = np.random.default_rng(seed)
        pieces, at = [], 0
        for end in np.cumsum(counts):
            while at < end:
                stop = min(end, at + int(random.integers(8, 48)))
                pieces.append((at, stop))
                at = stop
        squares, move_squares = np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1e-2)
        for _ in range(rounds if pieces else 0):
            words = np.concatenate([np.arange(*pieces[k]) for k in random.permutation(len(pieces))])
            for start in range(0, len(words), 128 * chain):
                batch = words[start : start + 128 * chain]
                sizes = number[batch]
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                own = buckets[np.repeat(begin[batch], sizes) + inner]
                heads = np.arange(0, len(batch), chain)
                lengths = np.minimum(chain, len(batch) - heads)
                found_p, expected = self.marginals(self.evidence(own, sizes), heads, lengths)
                target = truth[batch]
                slope = -found_p
                slope[np.arange(len(batch)), target] += 1
                slope /= np.sqrt(sizes)[:, None]
                each = np.repeat(slope, sizes, axis=0)
                grown = np.stack([np.bincount(own, each[:, k], BUCKETS) for k in range(len(self.languages))], axis=1)
                squares += grown**2
                self.weights += (0.5 * grown / np.sqrt(squares)).astype(np.float32)
                inside = np.ones(len(batch), bool)
                inside[heads] = False
                seen = np.zeros_like(self.moves)
                np.add.at(seen, (target[np.flatnonzero(inside) - 1], target[inside]), 1)
                move_squares += (seen - expected) ** 2
                self.moves += 0.2 * (seen - expected) / np.sqrt(move_squares)

    def label(self, texts: pa.Array, stretch: int = STRETCH) -> dict:
        """The language with the most probability over a text's words, that mean, and the passages."""
        found = words_of(texts, LETTERS)
        counts, first = found.counts, found.first
        number = -(-counts // stretch)
        nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        begin = np.repeat(first[:-1], number) + nth * stretch
        length = np.minimum(stretch, np.repeat(first[1:], number) - begin)
        evidence = self.evidence(*features(found))
        around = self.messages(evidence, begin, length, np.repeat(np.arange(found.rows), number))
        p, _ = self.marginals(evidence, begin, length, around)
        sums = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0)])
        mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(counts, 1)[:, None]
        best = mean.argmax(axis=1)
        label = p.argmax(axis=1)
        new = np.ones(len(label), bool)
        new[1:] = (label[1:] != label[:-1]) | (found.row[1:] != found.row[:-1])
        starts = np.flatnonzero(new)
        names = pa.array(self.languages, pa.string())
        passages = pa.StructArray.from_arrays([names.take(pa.array(label[starts])), pa.array(np.diff(np.append(starts, len(label))))], ["lang", "words"])
        return {
            "lang_pred": names.take(pa.array(best)),
            "score": pa.array(np.clip(mean[np.arange(len(best)), best], 0, 1)),
            "passages": pa.ListArray.from_arrays(pa.array(np.searchsorted(found.row[starts], np.arange(found.rows + 1)).astype(np.int32)), passages),
        }


def excerpts(text: Column, chars: int, pieces: int = 8) -> Column:
    """The text, or if it is longer than ``chars``, so much of it in pieces spread from its start to its end."""
    size, length = max(1, chars // pieces), F.length(text)
    start = lambda k: (F.lit(1) + F.floor((length - size) * k / (pieces - 1))).cast("int")
    return F.when(length <= chars, text).otherwise(F.concat_ws(" ", *[F.substring(text, start(k), F.lit(size)) for k in range(pieces)]))


def learn_languages(labelled: DataFrame, texts_per_language: int = 250, chars_per_text: int = 4000) -> LanguageTagger:
    """Fits a tagger on ``labelled`` (text, lang), rows with a null left out.

    It sees ``texts_per_language`` different texts of each language at most, chosen by a hash of the
    text, and excerpts of ``chars_per_text`` characters from all over a longer text. That bounds what
    the driver holds. Copies of a text count once.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = known.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= texts_per_language)
    sample = known.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"])
    rows = sample.groupBy("lang", "key").agg(F.min(excerpts(F.col("text"), chars_per_text)).alias("text")).collect()
    rows = sorted((r.lang, r.text) for r in rows)
    tagger = LanguageTagger(sorted({lang for lang, _ in rows}))
    tagger.learn([text for _, text in rows], [lang for lang, _ in rows])
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger, keep: list[str], text_col: str = "text") -> DataFrame:
    """Returns ``row`` (the columns ``keep``), lang_pred, score and passages for each document.

    score: the mean probability of lang_pred over the text's words. passages: runs of words with
    the same label, as (lang, words). A null text, one without a letter, or a tagger that learned
    no language gives ``und`` with score 0 and no passages. Texts are read whole.
    """
    fields = "lang_pred string, score double, passages array<struct<lang: string, words: long>>"
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")
    lettered = F.coalesce(F.regexp_like(text_col, F.lit(r"\p{L}")), F.lit(False)).alias("lettered")
    nothing = F.expr("cast(array() as array<struct<lang: string, words: bigint>>)")
    if not tagger.languages:
        return docs.select(kept.alias("row"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("passages"))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    found = annotate(docs.select(kept, lettered, F.col(text_col).alias("text")), lambda texts: shared.value.label(texts), fields, ["kept", "lettered"])
    known = F.col("row.lettered")
    return found.select(
        F.col("row.kept").alias("row"),
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        F.when(known, F.col("passages")).otherwise(nothing).alias("passages"),
    )
