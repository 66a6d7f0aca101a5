"""Packing documents into training sequences of a fixed length.

Every partition packs its documents as they come, with a fixed number of open
windows: a document goes where it fits best; if it fits nowhere, the fullest
window is topped up with the head of the document and closed. So memory doesn't
grow with the partition and closed windows have next to no padding. What is
left open at the end of the partitions is merged in a second, small pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerbook.llm.common import staged, text_or_empty

#: Tokens of a sequence, open windows of a partition, and the shortest head that is worth a cut.
LENGTH, WINDOWS, LEAST_CUT = 4096, 16, 32
#: The id that ends every document.
END = 2
#: Words whose ids a task remembers, and partitions whose open windows are merged together.
REMEMBERED, MERGED = 1_000_000, 64
#: Texts that are split into words at once.
TOGETHER = 800
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open boolean"

#: Part of a document: id, first token, tokens of the document, and the ids as unsigned 32-bit little-endian numbers.
Piece = tuple[object, int, int, bytes]


class Memory:
    """Remembers up to ``size`` entries. Between tasks only those stay that were asked for again,
    a quarter of ``size`` at most, so that an idle worker leaves its memory to others."""

    def __init__(self, size: int):
        self.size, self.known, self.again = size, {}, set()

    def unknown(self, keys: set) -> set:
        """The keys that aren't remembered; the others are in ``known`` until the next call."""
        new = keys.difference(self.known)
        if len(self.known) + len(new) > self.size:
            self.settle()
            new = keys.difference(self.known)
        self.again.update(keys.difference(new))
        return new

    def settle(self) -> None:
        self.known = {k: self.known[k] for k in islice(self.again, self.size // 4)}
        self.again = set()


class WordTokenizer:
    """Token ids of whole texts from those of their words.

    ``path`` is a tokenizer that lower-cases, splits words into runs of letters,
    single digits and runs of other signs, and marks the last token of each such
    part. Then parts never influence each other, and as words and parts return,
    few of them need the tokenizer. The ids of the texts are put together from
    those of the words by position."""

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    MARK = "</w>"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(self.MARK)]] = True
        self.words, self.parts = Memory(REMEMBERED), Memory(REMEMBERED)

    def encoded(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4")

    def split(self, word: str) -> list[str]:
        text = normalize("NFC", word)
        return [text] if text.isalpha() else self.PARTS.findall(text)

    def learn(self, words: set[str]) -> None:
        split = {w: self.split(w) for w in words}
        if new := list(self.parts.unknown(set(chain.from_iterable(split.values())))):
            ids = self.encoded(" ".join(new))
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(new):
                raw, cuts = ids.tobytes(), (4 * ends).tolist()
                self.parts.known.update(zip(new, map(raw.__getitem__, map(slice, [0, *cuts], cuts))))
            else:  # lower case has made several parts of one
                self.parts.known.update((x, self.encoded(x).tobytes()) for x in new)
        known = self.parts.known
        self.words.known.update((w, b"".join([known[x] for x in parts])) for w, parts in split.items())

    def settle(self) -> None:
        """Keep only what returned; the worker lives on, and later stages need its memory."""
        self.words.settle()
        self.parts.settle()

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, as unsigned 32-bit little-endian numbers."""
        # what may be a special token keeps its case, so such a text goes to the tokenizer whole
        whole = {i: self.encoded(text.decode()).tobytes() for i, text in enumerate(texts) if b"<|" in text}
        lists = pc.ascii_split_whitespace(pa.array([b"" if i in whole else t.lower() for i, t in enumerate(texts)]).cast(pa.string()))
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self.learn(self.words.unknown(set(words)))
        ids = list(map(self.words.known.__getitem__, words))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        every, word = np.frombuffer(b"".join(ids), dtype="<u4"), coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[word]))  # of every word of the texts
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        raw = every[np.repeat(shift, sizes[word]) + np.arange(ends[-1])].tobytes()
        cuts = (4 * ends[lists.offsets.to_numpy()]).tolist()
        return [whole.get(i, raw[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for all tasks of a Python worker."""
    return WordTokenizer(path)


def packed(documents: Iterable[tuple[object, bytes]], length: int = LENGTH, windows: int = WINDOWS) -> Iterator[tuple[bool, list[Piece]]]:
    """Windows of pieces, as (still open, pieces), from (id, ids) of documents.

    Every id lies in exactly one piece. A closed window lacks less than
    ``LEAST_CUT`` tokens; at most ``windows`` are still open, and come last."""
    open_windows: list[tuple[int, list[Piece]]] = []  # free tokens, pieces
    for name, ids in documents:
        total, at = len(ids) // 4, 0
        while at < total:
            rest = total - at
            if rest >= length:
                yield False, [(name, at, total, ids[4 * at : 4 * (at + length)])]
                at += length
                continue
            fits = [(free, k) for k, (free, _) in enumerate(open_windows) if free >= rest]
            if fits:
                free, k = min(fits)
            elif len(open_windows) < windows:
                free, k = length, len(open_windows)
                open_windows.append((length, []))
            else:  # the fullest takes what it can and makes room for a new one
                free, k = min((free, k) for k, (free, _) in enumerate(open_windows))
            pieces = open_windows[k][1]
            take = min(rest, free)
            if take == rest or take >= LEAST_CUT:
                pieces.append((name, at, total, ids[4 * at : 4 * (at + take)]))
                at, free = at + take, free - take
                open_windows[k] = free, pieces
            if free == 0 or take < rest:
                yield False, pieces
                open_windows.pop(k)
    for _, pieces in open_windows:
        yield True, pieces


def joined(pieces: Iterable[Piece], length: int = LENGTH) -> Iterator[list[Piece]]:
    """The pieces one after the other, cut where a window is full; only the last may be short."""
    window, free = [], length
    for name, at, total, ids in pieces:
        while ids:
            take = min(free, len(ids) // 4)
            window.append((name, at, total, ids[: 4 * take]))
            at, ids, free = at + take, ids[4 * take :], free - take
            if not free:
                yield window
                window, free = [], length
    if window:
        yield window


def rows(windows: Iterable[tuple[bool, list[Piece]]], first: int, batch: int = 2000) -> Iterator[pd.DataFrame]:
    """Rows of :data:`PIECE`; sequences are numbered from ``first``."""
    found, names = [], [c.split()[0] for c in PIECE.split(", ")]
    for number, (still_open, pieces) in enumerate(windows, first):
        offset = 0
        for name, at, total, ids in pieces:
            found.append((name, at, len(ids) // 4, total, number, offset, ids, still_open))
            offset += len(ids) // 4
        if len(found) >= batch:
            yield pd.DataFrame(found, columns=names)
            found = []
    if found:
        yield pd.DataFrame(found, columns=names)


def pack_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens,
    sequence_id, offset and ids (unsigned 32-bit little-endian).

    ``tokenizer`` is a tokenizer file that every executor can read, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. A null or
    empty text is one end token. Rows that repeat a doc_id are packed each for
    itself. An empty table gives an empty result."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = END.to_bytes(4, "little")
        documents = (
            (None if pd.isna(name) else int(name), ids + end)
            for frame in frames
            for at in range(0, len(frame), TOGETHER)
            for name, ids in zip(frame["key"][at : at + TOGETHER], words.ids(frame["body"][at : at + TOGETHER].tolist()))
        )
        for frame in rows(packed(documents), TaskContext.get().partitionId() << 32):
            yield frame.astype({"doc_id": "Int64"})
        words.settle()

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["sequence_id", "offset"])
        first = (1 << 62) + (int(frame["sequence_id"].iloc[0] >> 32) // MERGED << 32)
        names = [None if pd.isna(x) else int(x) for x in frame["doc_id"]]
        pieces = zip(names, frame["start"], frame["doc_tokens"], frame["ids"])
        return pd.concat(rows(((False, w) for w in joined(pieces)), first)).astype({"doc_id": "Int64"})

    texts = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).cast("binary").alias("body"))
    found = staged(texts.mapInPandas(pack, PIECE))
    group = F.floor(F.shiftright("sequence_id", 32) / MERGED)
    merged = found.where("open").groupBy(group).applyInPandas(merge, PIECE)
    return found.where("not open").unionByName(merged).drop("open")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
