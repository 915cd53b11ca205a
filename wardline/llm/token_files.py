"""Tokenized text in files of range-coded blocks, in ascending document order.

Documents are dealt to tasks by ranges of their id, so reading the files in
order gives the corpus in order. A file row is a segment: the ids of several
whole documents in coded blocks, with the documents' ids and lengths beside
them. Segments are cells of Parquet files, since only Spark's writers reach
every store and survive a lost executor.

Null texts are empty and keep their end id. Null document ids come first, and
repeated ids stay separate documents next to each other.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.range_coder import BLOCK, decode, encode

SEGMENT = 4096 * BLOCK
TOGETHER = 4_000_000  # bytes of texts that are encoded at once
END_ID = 2
_BETWEEN = 0xFF  # a byte that no text has


_LETTER, _NUMBER, _SPACE, _OTHER, _EDGE = range(5)  # classes of characters; the last ends a text


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, re.Pattern]:
    """The class of each character, and a pattern of those that tokenizers may class otherwise.

    Cuts between words depend on which characters are letters, numbers or
    spaces. Only those are trusted that had the same class in an early Unicode
    version and in Python's, so the tokenizer's own version can't matter.
    """

    def kind(char: str, version) -> int:
        first = version.category(char)[0]
        return _LETTER if first == "L" else _NUMBER if first == "N" else _SPACE if char.isspace() and char not in "\x1c\x1d\x1e\x1f" else _OTHER

    classes, trusted = np.full(0x110000, _OTHER, np.uint8), []
    for point in (*range(0xD800), *range(0xE000, 0x10000), *range(0x1F000, 0x1FB00)):
        char = chr(point)
        if unicodedata.category(char) != "Cn" and kind(char, unicodedata) == kind(char, unicodedata.ucd_3_2_0):
            classes[point] = kind(char, unicodedata)
            trusted.append(re.escape(char))
    return classes, re.compile(f"[^{''.join(trusted)}]")


def _words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts as byte-level tokenizers cut them, and where each text's closing line break is among them.

    A word is a run of letters, of numbers or of other characters with the
    blank before it, the white space before such a run, or an English ending
    like ``'ll`` where a run of other characters would begin.
    """
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    edges = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kinds = _characters()[0][points]
    kinds[edges] = _EDGE
    space, starts = kinds == _SPACE, np.ones(len(points), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    starts[1:] &= points[:-1] != 32
    starts[1:] |= space[1:] & ~space[:-1]
    starts[:-1] |= space[:-1] & (kinds[1:] < _EDGE) & ~space[1:]
    starts[edges] = True
    quotes = np.flatnonzero((points == 39) & starts)
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        at = quotes[quotes + len(ending) < len(points)]
        for k, char in enumerate(ending, 1):
            at = at[points[at + k] == ord(char)]
        starts[at + 1] = False
        starts[at + len(ending) + 1] = True
    data, begins = joined.encode(), np.flatnonzero(starts)
    offsets = begins
    if len(data) > len(points):
        offsets = np.flatnonzero(np.frombuffer(data, np.int8) >= -64)[begins]  # bytes that begin a character
    offsets = np.append(offsets, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(begins, edges)


def _visible_bytes() -> str:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return "".join(chr(b if b in plain else 256 + others.index(b)) for b in range(256))


class Encoder:
    """Encodes texts; with a byte-level tokenizer each distinct word once.

    Such a tokenizer encodes every word on its own, so the ids of a word are
    remembered. Texts with special tokens or with characters of uncertain class
    are encoded whole. The result is the same.
    """

    def __init__(self, definition: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self.by_word = (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True), parts["normalizer"]) == ("ByteLevel", False, True, None)
        self.tokenizer, self.remembered, self.known = Tokenizer.from_str(definition), remembered, {}
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.by_word:
            self.visible = _visible_bytes()
            self.of_words = Tokenizer.from_str(json.dumps(parts | {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}))
            self.of_words.pre_tokenizer = pre_tokenizers.Split(self.visible[_BETWEEN], "isolated")
            self.between = self.of_words.token_to_id(self.visible[_BETWEEN])
            self.by_word = self.between is not None

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u2") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, some dozens in one text: a call for each would cost more than its work."""
        between = bytes([_BETWEEN])
        groups = [between.join([*map(str.encode, words[i : i + 64]), b""]) for i in range(0, len(words), 64)]
        ids = np.concatenate(self._ids(self.of_words, [codecs.charmap_decode(g, "strict", self.visible)[0] for g in groups]))
        ends, data = np.flatnonzero(ids == self.between), ids.tobytes()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *(2 * ends[:-1] + 2).tolist()], (2 * ends).tolist()))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as 16-bit integers."""
        if not self.by_word:
            return self._ids(self.tokenizer, texts)
        uncertain = _characters()[1]
        whole = [i for i, t in enumerate(texts) if uncertain.search(t) or any(s in t for s in self.specials)]
        cut = texts.copy()
        for i in whole:
            cut[i] = ""
        words, edges = _words(cut)
        coded = words.dictionary_encode()
        distinct, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        if len(self.known) > self.remembered:
            self.known = {w: self.known[w] for w in distinct if w in self.known}  # common words stay
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        codes[edges] = len(distinct)  # no ids
        of_word = [*map(self.known.__getitem__, distinct), b""]
        lengths = np.fromiter(map(len, of_word), np.int32, len(of_word)) // 2
        ends = np.cumsum(lengths[codes])
        first = (np.cumsum(lengths) - lengths)[codes] - ends + lengths[codes]
        ids = np.frombuffer(b"".join(of_word), "<u2")[np.repeat(first, lengths[codes]) + np.arange(ends[-1])]
        found = np.split(ids, ends[edges[:-1]])
        for i, own in zip(whole, self._ids(self.tokenizer, [texts[i] for i in whole])):
            found[i] = own
        return found


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a worker process, which go on with the words it knows."""
    return Encoder(definition)


_SEGMENT_ROW = "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"


def _segments(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(definition), TaskContext.get().partitionId(), 0
        end, docs, lengths, held, size = np.array([end_id], "<u2"), [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = [[part], [before], [size], [docs], [lengths], [encode(np.concatenate(held))]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))], ["part", "before", "n_ids", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            volume = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(volume)) + 1).tolist(), batch.num_rows]
            for rows in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:])):
                texts = [t or "" for t in rows.column(1).to_pylist()]
                for doc, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts) if texts else []):
                    docs.append(doc)
                    lengths.append(len(ids) + 1)
                    held += ids, end
                    size += lengths[-1]
                    if size >= SEGMENT:
                        yield segment()
                        before, docs, lengths, held, size = before + size, [], [], [], 0
        if docs:
            yield segment()

    return run


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encodes every text, appends the end id and writes the segments under ``path``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(definition, end_id), _SEGMENT_ROW).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, before, _, docs, lengths, blocks in zip(*(batch.column(k) for k in range(6))):
            ids, ends = decode(blocks.as_py()), np.cumsum(lengths.values.to_numpy())
            starts = ends - lengths.values.to_numpy()
            wide = ids.astype("<u4")
            crcs = [zlib.crc32(wide[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(ends), pa.int32()), docs.values, pa.array(starts + before.as_py()), lengths.values, pa.array(crcs, pa.int64())], ["part", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decodes the files: per document its ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.schema(_SEGMENT_ROW).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each file
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    found = files.mapInArrow(_documents, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
