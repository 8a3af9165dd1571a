"""Byte-level BPE encoding and decoding with a compiled lexicon.

Frequent words and their token ids are compiled into a minimal acyclic
transducer that shares prefixes and suffixes. Tasks map it into memory and run
whole batches of words through it at once; words it doesn't hold are merged by
the tokenizer's rules. Both give exactly the tokenizer's ids.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.storage import keep, shared_folder
from trialguard.llm.words import PIECE_BYTES, SortedHash, Spans, constants, flat_text, pieces

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words compiled at most, and their length in bytes.
LEXICON, LONGEST = 1 << 16, 48

_BYTES = constants(256, 7)
_NONE = np.iinfo(np.int64).max


class Vocabulary:
    """A byte-level BPE tokenizer file (JSON): tokens, merges, special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        other = [b for b in range(256) if b not in plain]
        letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ids = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(letter[c] for c in token) if token not in self.special else b""
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.single = np.zeros(256, np.int64)
        for c, b in letter.items():
            self.single[b] = ids[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.pairs = SortedHash(np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.uint64))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(starts - ends + lengths, lengths)]


def merge_words(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray,
                lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of non-empty words by merging, and each word's number of ids.

    All words are merged side by side: in each round every word joins all its
    pairs of lowest rank, until it has none."""
    ids = vocabulary.single[ragged(data, starts, lengths)]
    word = np.repeat(np.arange(len(starts)), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(ids):
        pair = np.full(len(ids), -1, np.int64)
        same = word[1:] == word[:-1]
        pair[:-1][same] = vocabulary.pairs.rows((ids[:-1][same] << 32 | ids[1:][same]).astype(np.uint64))
        rank = np.where(pair < 0, _NONE, pair)
        begin = np.flatnonzero(np.append(True, ~same))
        size = np.diff(np.append(begin, len(ids)))
        best = np.repeat(np.minimum.reduceat(rank, begin), size)
        open_ = best < _NONE
        if not open_.all():
            done.append((word[~open_], ids[~open_]))
            ids, word, rank, best = ids[open_], word[open_], rank[open_], best[open_]
        hit = rank == best
        at = np.arange(len(ids))
        run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), at, 0)) if len(at) else at
        hit &= (at - run) % 2 == 0
        ids = np.where(hit, vocabulary.merged[np.where(hit, rank, 0)], ids)
        left = ~np.append(False, hit[:-1]) if len(at) else hit
        ids, word = ids[left], word[left]
    if not done:
        return ids, np.zeros(len(starts), np.int64)
    word, ids = (np.concatenate(x) for x in zip(*done))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))


def compile_lexicon(vocabulary: Vocabulary, words: list[bytes]) -> np.ndarray:
    """The minimal acyclic transducer of ``words`` as one array.

    Equal suffixes share states. Each arc adds the number of words that sort
    before those through it, so a word's sum is its place in the list, where
    its ids start."""
    words = sorted(set(words))
    states: dict[tuple, int] = {}
    count: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        final = len(words[low]) == depth
        at, arcs = low + final, []
        while at < high:
            byte, end = words[at][depth], at
            while end < high and words[end][depth] == byte:
                end += 1
            arcs.append((byte, state(at, end, depth + 1)))
            at = end
        key = (final, *arcs)
        if key not in states:
            states[key] = len(states)
            count.append(high - low)
        return states[key]

    root = state(0, len(words), 0) if words else 0
    keys, to, add, final = [], [], [], np.zeros(len(states), np.int64)
    for (ends, *arcs), number in states.items():
        final[number], passed = ends, int(ends)
        for byte, target in arcs:
            keys.append(number << 8 | byte)
            to.append(target)
            add.append(passed)
            passed += count[target]
    lengths = np.array([len(w) for w in words], np.int64)
    ids, sizes = merge_words(vocabulary, np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
    arcs = SortedHash(np.array(keys, np.uint64))
    parts = [np.array([root]), arcs.hashes.view(np.int64), arcs.order, arcs.starts, np.array([int(arcs.shift)]),
             np.array(to, np.int64), np.array(add, np.int64), final, np.append(0, np.cumsum(sizes)), ids]
    return np.concatenate([np.array([len(p) for p in parts]), *parts]).astype(np.int64)


class Lexicon:
    """A compiled lexicon over any array, such as a mapped file."""

    def __init__(self, stored: np.ndarray):
        ends = np.cumsum(stored[:10]) + 10
        part = [stored[end - size:end] for end, size in zip(ends, stored[:10])]
        self.root = int(part[0][0])
        self.arcs = SortedHash.__new__(SortedHash)
        self.arcs.hashes, self.arcs.order, self.arcs.starts = part[1].view(np.uint64), part[2], part[3]
        self.arcs.shift = np.uint64(part[4][0])
        self.to, self.add, self.final, self.ends, self.ids = part[5:]

    def places(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon, or -1."""
        out, place = np.full(len(starts), -1, np.int64), np.zeros(len(starts), np.int64)
        if len(self.final) == 0:
            return out
        state, live, depth = np.full(len(starts), self.root), np.arange(len(starts)), 0
        while len(live):
            ended = lengths[live] == depth
            stop = live[ended]
            out[stop] = np.where(self.final[state[stop]] > 0, place[stop], -1)
            live = live[~ended]
            arc = self.arcs.rows((state[live] << 8 | data[starts[live] + depth]).astype(np.uint64))
            live, arc = live[arc >= 0], arc[arc >= 0]
            place[live] += self.add[arc]
            state[live] = self.to[arc]
            depth += 1
        return out


def split_words(texts: list[str], special: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths of all pieces in characters, special ids (or -1), and pieces per text."""
    find, cut = regex.compile(PATTERN).findall, regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
    lengths, ids, sizes = [], [], []
    for text in texts:
        before = len(lengths)
        if special and any(s in text for s in special):
            for k, part in enumerate(cut.split(text)):
                found = [len(part)] if k % 2 else list(map(len, find(part)))
                ids += [(len(lengths) + i, special[part]) for i in range(k % 2)]
                lengths += found
        else:
            lengths += map(len, find(text))
        sizes.append(len(lengths) - before)
    named = np.full(len(lengths), -1, np.int64)
    for at, i in ids:
        named[at] = i
    return np.array(lengths, np.int64), named, np.array(sizes, np.int64)


def word_spans(column: pa.Array, special: dict[str, int]) -> Iterator[tuple]:
    """Per piece of the column: rows, bytes, words' starts and lengths, special
    ids, words per text, and one representative and class per distinct word."""
    data, offsets = flat_text(column)
    for i, j in pieces(offsets, PIECE_BYTES):
        part = data[offsets[i]:offsets[j]]
        chars, named, sizes = split_words([t or "" for t in column[i:j].to_pylist()], special)
        begins = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
        stops = begins[np.cumsum(chars)]
        starts = np.append(0, stops[:-1])[:len(stops)]
        _, one, of = np.unique(Spans(part, _BYTES).hashes(starts, stops), return_index=True, return_inverse=True)
        yield i, j, part, starts, stops - starts, named, sizes, one, of


def encode(vocabulary: Vocabulary, lexicon: Lexicon, column: pa.Array) -> Iterator[tuple]:
    """Per piece of the column: first and last row, all ids, and ids per text."""
    for i, j, data, starts, lengths, named, sizes, one, of in word_spans(column, vocabulary.special):
        begin, size = starts[one], lengths[one]
        place = lexicon.places(data, begin, size)
        new = np.flatnonzero(place < 0)
        ids, counts = merge_words(vocabulary, data, begin[new], size[new])
        flat = np.concatenate((lexicon.ids, ids, np.arange(named.max(initial=-1) + 1)))
        first, number = lexicon.ends[place], lexicon.ends[place + 1] - lexicon.ends[place]
        first[new], number[new] = len(lexicon.ids) + np.cumsum(counts) - counts, counts
        first, number = first[of], number[of]
        marked = named >= 0
        first[marked], number[marked] = len(lexicon.ids) + len(ids) + named[marked], 1
        text = np.repeat(np.arange(j - i), sizes)
        yield i, j, ragged(flat, first, number), np.bincount(text, number, j - i).astype(np.int64)


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for."""
    return ragged(vocabulary.text, vocabulary.ends[ids], np.diff(vocabulary.ends)[ids]).tobytes()


def frequent_words(texts: DataFrame, special: dict[str, int]) -> list[bytes]:
    """The most frequent words of all texts. Tasks count those that make up one
    part in ``LEXICON`` of some piece of text: a word with that share overall
    has it in some piece."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        total = 0
        for batch in batches:
            for _, _, data, starts, lengths, _, _, one, of in word_spans(batch.column(0), special):
                total += len(starts)
                many = np.bincount(of)
                for k in np.flatnonzero((many * LEXICON >= len(starts)) & (lengths[one] <= LONGEST)):
                    word = data[starts[one[k]]:starts[one[k]] + lengths[one[k]]].tobytes()
                    counts[word] = counts.get(word, 0) + int(many[k])
                if len(counts) > 4 * LEXICON:
                    counts = {w: n for w, n in counts.items() if n * LEXICON >= total}
        counts = {w: n for w, n in counts.items() if n * LEXICON >= total}
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = texts.select("text").mapInArrow(named, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r[0]) for r in rows.orderBy(F.desc("n"), "word").limit(LEXICON).select("word").collect()]


def publish_lexicon(texts: DataFrame, vocabulary: Vocabulary) -> str:
    """Compiles the texts' frequent words and gives every executor the file; returns its name."""
    spark = texts.sparkSession
    stored = compile_lexicon(vocabulary, frequent_words(texts, vocabulary.special))
    folder, name = shared_folder(spark, "lexicon"), f"lexicon-{uuid.uuid4().hex}.bin"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(stored.tobytes())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


@lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))


def with_token_ids(texts: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with ``token_ids`` (array of int), the ids of their whole
    ``text`` under the tokenizer file, without added special tokens. A null
    text has no ids. A column of that name is replaced."""
    vocabulary = Vocabulary(tokenizer)
    name = publish_lexicon(texts, vocabulary)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    rest = texts.drop("token_ids")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            for i, j, ids, sizes in encode(shared.value, mapped_lexicon(name), column):
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                                 pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*[c[i:j] for c in batch.columns], lists],
                                                 [*batch.schema.names, "token_ids"])

    return rest.mapInArrow(add, f"{kinds}, token_ids array<int>")


def with_token_digests(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row: digests of the
    whole text's ids, as little-endian unsigned 32-bit integers, and of the
    text that the ids decode to. One pass encodes and decodes, so neither ids
    nor texts leave the task."""
    vocabulary = Vocabulary(tokenizer)
    name = publish_lexicon(texts, vocabulary)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def digests(data: bytes, ends: np.ndarray, clean: bool = False) -> pa.Array:
        view = memoryview(data)
        parts = (view[a:b] for a, b in zip(ends[:-1], ends[1:]))
        return pa.array([sha256(str(p, "utf-8", "replace").encode() if clean else p).hexdigest() for p in parts],
                        pa.string())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.diff(shared.value.ends)
        for batch in batches:
            for i, j, ids, sizes in encode(shared.value, mapped_lexicon(name), batch.column(1)):
                ends = np.append(0, np.cumsum(sizes))
                texts = np.append(0, np.cumsum(size[ids]))[ends]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(sizes), digests(ids.astype("<u4").tobytes(), 4 * ends),
                     digests(decode(shared.value, ids), texts, clean=True)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts.select("doc_id", "text").mapInArrow(
        add, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def with_decoded_text(rows: DataFrame, tokenizer: str) -> DataFrame:
    """The rows (with ``token_ids``) and ``decoded``, the text of those ids."""
    shared = rows.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))
    rest = rows.drop("decoded")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("token_ids"))
            texts = [decode(shared.value, x.values.to_numpy(zero_copy_only=False)).decode("utf-8", "replace")
                     if x.is_valid else None for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return rest.mapInArrow(add, f"{kinds}, decoded string")
