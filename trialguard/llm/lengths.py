"""Exact token counts of every prefix of a text.

A byte-level BPE encoding is the only one whose neighbouring tokens would each
stay apart if they were encoded as a pair. So the encoding of a word's prefix
is that of a shorter prefix and one more token, and one pass over a word gives
the counts of all its prefixes. Stored beside the text, they say where to cut
it, what a cut text costs and how much of it a budget buys, without encoding
anything again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.llm.bpe import PATTERN, Vocabulary, merge_words, ragged, word_spans
from trialguard.llm.words import SortedHash

#: Token pairs that a task remembers. Longer words than this are counted one by one.
REMEMBERED, LONGEST = 1 << 18, 64

_SPLIT = regex.compile(PATTERN)
_BLANK = regex.compile(r"\s+")
_MAYBE_BLANK = (np.arange(256) <= 32) | (np.arange(256) >= 128)
#: Endings of English contractions are words of their own only when complete.
_CONTRACTIONS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Token counts of words' prefixes under a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer: str):
        self.vocabulary = Vocabulary(tokenizer)
        text, ends = self.vocabulary.text.tobytes(), self.vocabulary.ends.tolist()
        special = set(self.vocabulary.special.values())
        #: Tokens, and with -1 their other prefixes.
        self.ids = {text[a:b]: i for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b and i not in special}
        for token in list(self.ids):
            for end in range(len(token) - 1, 0, -1):
                if self.ids.setdefault(token[:end], -1) >= 0:
                    break
        states = {b"": 0} | {prefix: k for k, prefix in enumerate(self.ids, 1)}
        self.arcs = SortedHash(np.array([states[p[:-1]] << 8 | p[-1] for p in self.ids], np.uint64))
        self.token = np.array(list(self.ids.values()), np.int64)
        self.apart: dict[int, bool] = {}

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether neighbouring tokens are what their bytes encode to; the first
        token of a word has -1 to its left."""
        pairs, at = np.unique((left + 1) << 32 | right, return_inverse=True)
        known = [self.apart.get(p) for p in pairs.tolist()]
        new = np.flatnonzero([k is None for k in known])
        if len(new):
            both = np.stack(((pairs[new] >> 32) - 1, pairs[new] & 0xFFFFFFFF), 1)
            size = np.where(both < 0, 0, np.diff(self.vocabulary.ends)[both])
            data = ragged(self.vocabulary.text, self.vocabulary.ends[both].ravel(), size.ravel())
            lengths = size.sum(1)
            ids, number = merge_words(self.vocabulary, data, np.cumsum(lengths) - lengths, lengths)
            last = np.cumsum(number) - 1
            same = (number == (both >= 0).sum(1)) & (ids[last] == both[:, 1])
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            self.apart.update(zip(pairs[new].tolist(), same.tolist()))
            for k, one in zip(new.tolist(), same.tolist()):
                known[k] = one
        return np.array(known, bool)[at]

    def counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Word after word, the token counts of its first 1, 2, ... bytes. All
        words take the tokens that start at their first byte, then at their second
        and so on."""
        data, ends = ragged(data, starts, lengths), np.cumsum(lengths)
        count, last = np.zeros(len(data) + 1, np.int64), np.full(len(data) + 1, -1, np.int64)
        for k in np.flatnonzero(lengths > LONGEST):
            count[ends[k] - lengths[k]:ends[k]] = self.long_word(data[ends[k] - lengths[k]:ends[k]].tobytes())
        ends, lengths = ends[lengths <= LONGEST], lengths[lengths <= LONGEST]
        for start in range(lengths.max(initial=0)):
            stop = ends[lengths > start]
            at = stop - lengths[lengths > start] + start
            before, more = (last[at - 1], count[at - 1] + 1) if start else (np.full(len(at), -1), np.ones(len(at), int))
            word, state, found = np.arange(len(at)), np.zeros(len(at), np.int64), []
            while len(at):
                arc = self.arcs.rows((state << 8 | data[at]).astype(np.uint64))
                word, at, arc = word[arc >= 0], at[arc >= 0], arc[arc >= 0]
                new = (self.token[arc] >= 0) & (count[at] == 0)
                found.append((word[new], at[new], self.token[arc[new]]))
                inside = at + 1 < stop[word]
                word, at, state = word[inside], at[inside] + 1, arc[inside] + 1
            word, at, token = (np.concatenate(x) for x in zip(*found))
            apart = self.stay_apart(before[word], token)
            count[at[apart]], last[at[apart]] = more[word[apart]], token[apart]
        return count[:-1]

    def long_word(self, word: bytes) -> list[int]:
        """The same for one long word: all pairs of tokens that meet in it are
        tried at once, then it is gone through byte by byte."""
        ends: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        begins: list[list[int]] = [[] for _ in range(len(word) + 1)]
        ends[0].append((0, -1))
        for start in range(len(word)):
            for end in range(start + 1, len(word) + 1):
                token = self.ids.get(word[start:end])
                if token is None:
                    break
                if token >= 0:
                    ends[end].append((start, token))
                    begins[start].append(token)
        meet = {(left, right) for x, y in zip(ends, begins) for _, left in x for right in y}
        left, right = np.array(list(meet), np.int64).T
        apart = set(itertools.compress(meet, self.stay_apart(left, right)))
        count, last = [0] * (len(word) + 1), [-1] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            start, last[end] = next(x for x in ends[end] if (last[x[0]], x[1]) in apart)
            count[end] = count[start] + 1
        return count[1:]

    def total(self, text: str) -> int:
        """Tokens of a short text without special tokens."""
        words = [w.encode() for w in _SPLIT.findall(text)]
        lengths = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(lengths)
        return int(self.counts(np.frombuffer(b"".join(words), np.uint8), ends - lengths, lengths)[ends - 1].sum())

    def prefixes(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Per piece of the column: first and last row, the token counts of all
        prefixes that end with a character, and the number of those per text."""
        for i, j, data, starts, lengths, named, sizes, one, of in word_spans(column, self.vocabulary.special):
            counts, size = self.counts(data, starts[one], lengths[one]), lengths[one]
            last = np.append(np.append(data, 0)[1:] & 0xC0 != 0x80, True)[:len(data)]
            last = ragged(last, starts[one], size)
            flat, stops = counts[last], np.append(0, np.cumsum(last))[np.cumsum(size)]
            number = np.diff(stops, prepend=0)
            first, second = data[starts[one]], np.append(data, 0)[starts[one] + 1]

            def word(k: int) -> str:
                return data[starts[one[k]]:starts[one[k]] + size[k]].tobytes().decode()

            for k in np.flatnonzero((first == ord("'")) & (size == 3)).tolist():
                if word(k) in _CONTRACTIONS:
                    flat[stops[k] - 2] = 2
            # 1 for words that start with white space, 2 for those that are nothing else
            blank = (first == ord(" ")).astype(np.int8)
            for k in np.flatnonzero(_MAYBE_BLANK[first] & (_MAYBE_BLANK[second] | (size == 1) | (blank == 0))).tolist():
                found = _BLANK.match(word(k))
                blank[k] = 0 if found is None else 1 + (found.end() == len(found.string))
            blank = blank[of]
            characters = number[of]
            out = ragged(flat, (stops - number)[of], characters).astype(np.int64)
            tokens = np.where(named >= 0, 1, flat[stops - 1][of] if len(of) else 0)
            text = np.repeat(np.arange(j - i), sizes)
            before = np.cumsum(tokens) - tokens
            first = np.searchsorted(text, np.arange(j - i))
            before -= np.append(before, 0)[first][text]
            out += np.repeat(before, characters)
            last = np.cumsum(characters)
            # A prefix that ends with a run of white space has it as one word, but
            # in a longer text its last character belongs to what follows.
            together = np.append(text[1:] == text[:-1], False)[:len(text)] & (blank == 2) & (named < 0)
            at = np.flatnonzero(together)
            at = at[(blank[at + 1] > 0) & (named[at + 1] < 0)]
            pairs, which = np.unique(of[at] * len(one) + of[at + 1], return_inverse=True)
            runs = [self.total(word(p // len(one)) + word(p % len(one))[0]) for p in pairs.tolist()]
            out[last[at]] = before[at] + np.array(runs, np.int64)[which]
            # Part of a special token is ordinary text, and may join the word before it.
            for k in np.flatnonzero(named >= 0).tolist():
                join = k > 0 and text[k - 1] == text[k] and named[k - 1] < 0
                tail, token = word(of[k - 1]) if join else "", word(of[k])
                out[last[k] - len(token):last[k]] = before[k - join] + np.array(
                    [*(self.total(tail + token[:n]) for n in range(1, len(token))), tokens[k - join] * join + 1])
            yield i, j, out, np.bincount(text, characters, j - i).astype(np.int64)


def with_prefix_tokens(texts: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with ``prefix_tokens`` (array of int): how many tokens the
    first 0, 1, 2, ... characters of ``text`` have under the tokenizer file,
    without added special tokens. A null text counts as empty. A column of
    that name is replaced; all others stay."""
    shared = texts.sparkSession.sparkContext.broadcast(PrefixCounter(tokenizer))
    rest = texts.drop("prefix_tokens")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, counts, sizes in shared.value.prefixes(batch.column(batch.schema.get_field_index("text"))):
                begins = np.cumsum(sizes) - sizes
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes + 1)).astype(np.int32)),
                                                 pa.array(np.insert(counts, begins, 0).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*[c[i:j] for c in batch.columns], lists],
                                                 [*batch.schema.names, "prefix_tokens"])

    return rest.mapInArrow(add, f"{kinds}, prefix_tokens array<int>")


def tokens_of(characters: Column | int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Tokens of the text cut after so many characters (or of all, if it has fewer)."""
    stored = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    wanted = characters if isinstance(characters, Column) else F.lit(characters)
    return F.element_at(stored, F.least(wanted + 1, F.size(stored)).cast("int"))


def characters_within(budget: Column | int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    stored = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fits = F.transform(stored, lambda n, at: F.when(n <= budget, at))
    return F.coalesce(F.array_max(fits), F.lit(0))


def token_counts(texts: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, n_characters_kept) per row
    (doc_id, text): the whole text's size in UTF-8 and in tokens, whether that
    is above ``limit``, and the characters of its longest prefix that isn't.

    A null text is empty. The prefixes' counts are read where they are made,
    so only these figures leave the task."""
    shared = texts.sparkSession.sparkContext.broadcast(PrefixCounter(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, counts, sizes in shared.value.prefixes(batch.column(1)):
                ends = np.cumsum(sizes)
                fits = np.append(0, np.flatnonzero(counts <= limit) + 1)
                kept = fits[np.searchsorted(fits, ends, side="right") - 1] - (ends - sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], batch.column(2)[i:j],
                     pa.array(np.where(sizes > 0, np.append(counts, 0)[ends - 1], 0)), pa.array(np.maximum(kept, 0))],
                    ["doc_id", "n_bytes", "n_tokens", "n_characters_kept"])

    sized = texts.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, n_characters_kept long").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "n_characters_kept")
