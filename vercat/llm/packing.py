"""Packing tokenised documents into training sequences, neighbours in content next to each other."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.llm.order import hilbert_index, laid_out, quantised
from vercat.session import materialize

END = 1
SEQUENCE = 2048
FEATURES = 256
DIMENSIONS = 3
#: So many new words are encoded in one call.
PIECE = 1 << 14
#: Texts are taken together up to so many letters.
LETTERS = 1 << 22
#: Python and Arrow part words at these, but they are no white space to the tokenizer.
SEPARATORS = "[\x1c-\x1f]"
#: Beyond these letters and signs, lower case can depend on neighbours or on how accents are written.
CONTEXTUAL = re.compile("[^\0-\u012f\u0131-\u017f\u2010-\u203a\u20ac]")
#: Marks that close a word, but for the apostrophe, which can begin a token with letters.
CLOSING = re.compile(r"([!-&(-/:-@\[-`{-~](?<=[a-zß-öø-ÿ].)[!-&(-/:-@\[-`{-~]*)(?!\S)")


class WordIds(dict):
    """Token ids of a text's white-space-separated words, as little-endian 16- or 32-bit numbers.

    The tokenizer never joins text across white space, so a word has the same
    ids everywhere and is encoded once per process, together with other new words.
    Case makes no difference to it, and letters and closing marks are apart, so
    only lower-case words without these marks are kept.

    A process outlives its task, and with it this memory. So words met since it
    last held ``most`` are kept, and those that were in use before that; older ones go.
    """

    def __init__(self, path: str, most: int = 1 << 18):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer, self.most, self.before = Tokenizer.from_file(path), most, {}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.whole = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def _keep(self, word: str, ids: bytes) -> None:
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        self[word] = ids

    def _encoded_together(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, told apart by where their tokens begin in the joined text."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, begins = np.array(found.ids, self.dtype).tobytes(), np.array([begin for begin, _ in found.offsets], np.int64)
        ends = np.cumsum([len(word) + 1 for word in words])
        at = 0
        for upto in (np.searchsorted(np.maximum.accumulate(begins), ends) * self.dtype.itemsize).tolist():
            yield ids[at:upto]
            at = upto

    def _parted(self, text: str) -> str:
        """``text`` in lower case with closing marks apart, where that leaves its ids as they are."""
        low = text.lower()
        if (text.isascii() or not CONTEXTUAL.search(text)) and not any(token in low for token in self.whole):
            return CLOSING.sub(r" \1", low)
        return text

    def _of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of some distinct words."""
        found = list(map(self.get, words))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in gaps:
            found[i] = self.before.get(words[i])
            if found[i] is None:
                new.append(i)
        for i in range(0, len(new), PIECE):
            part = new[i:i + PIECE]
            own = [words[at] for at in part]
            # Up to two are as fast one by one.
            for at, ids in zip(part, self._encoded_together(own) if len(own) > 2 else map(self._encoded, own)):
                found[at] = ids
        for i in gaps:
            self._keep(words[i], found[i])
        return found

    def _of_few(self, texts: list[str]) -> list[bytes]:
        parted = pa.array([self._parted(text) for text in texts], pa.large_string())
        words, odd = pc.utf8_split_whitespace(parted), pc.match_substring_regex(parted, SEPARATORS)
        if pc.any(odd).as_py():
            words = pc.if_else(odd, pc.split_pattern(parted, " "), words)
        places = words.flatten().dictionary_encode()
        ids = pa.array(self._of_words(places.dictionary.to_pylist()), pa.large_binary()).take(places.indices)
        data, ends = ids.buffers()[2], np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        return [data[begin:end].to_pybytes() if end > begin else b"" for begin, end in zip(ends, ends[1:])]

    def of_all(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text. A word is looked up once for all texts that are taken together."""
        found, few, letters = [], [], 0
        for text in texts:
            if few and letters + len(text) > LETTERS:
                found += self._of_few(few)
                few, letters = [], 0
            few.append(text)
            letters += len(text)
        return found + self._of_few(few) if few else found

    def of(self, text: str) -> bytes:
        return self.of_all([text])[0]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    """Fixed random directions that take hashed token counts to a few dimensions."""
    return np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))


def _tokenised(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, directions = word_ids(path), _projection()
        end = np.array([END], words.dtype).tobytes()
        for batch in batches:
            found, places = words.of_all(text or "" for text in batch["text"]), np.zeros((len(batch), DIMENSIONS))
            for i, own in enumerate(found):
                if own:
                    # A token's feature is its id times an odd number, cut to the feature count.
                    counts = np.bincount((np.frombuffer(own, words.dtype).astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(24),
                                         minlength=FEATURES)
                    vector = np.sqrt(counts)
                    places[i] = vector @ directions / np.linalg.norm(vector)
            ids = [own + end for own in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "n": [len(x) // words.dtype.itemsize for x in ids],
                                **{f"p{d}": places[:, d] for d in range(DIMENSIONS)}})
    return run


def _starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row's first token in the whole order: the partition's offset plus the rows before it."""
    before = 0
    for b in batches:
        upto = b["n"].to_numpy().cumsum()
        yield pd.DataFrame({"row": b["row"], "at": b["_before"] + before + upto - b["n"]})
        before += int(upto[-1]) if len(upto) else 0


def _pieces(length: int, width: int):
    dtype = np.dtype("<u2" if width == 2 else "<u4")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc, raw, n, at in zip(b["doc_id"], b["ids"], b["n"], b["at"]):
                ids, start = np.frombuffer(raw, dtype).astype("<u4"), 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(n - start, length - offset)
                    out.append((doc, start, size, zlib.crc32(ids[start:start + size]), n, sequence, offset))
                    start += size
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def packed(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, bits: int = 6) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``: a
    piece holds its document's tokens from ``start`` on and lies at ``offset`` in
    its sequence. Documents are tokenised once. Their hashed token counts are
    projected to three dimensions, and the documents sorted along a Hilbert
    curve through these, so a sequence holds texts that are alike. They are
    laid end to end and cut at every ``length`` tokens: all sequences but the
    last are full.

    Null and empty texts are one end token. Repeated rows are packed one by
    one. An empty table gives no rows. Extra columns are ignored. Token ids
    move through one shuffle, in tasks of any number of rows.
    """
    width = word_ids(tokenizer).dtype.itemsize
    fields = ", ".join(f"p{d} double" for d in range(DIMENSIONS))
    # Ids travel as text: pandas turns whole numbers beside a null into floats, which can't hold them all.
    text = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = materialize(text.mapInPandas(_tokenised(tokenizer), f"doc_id string, ids binary, n long, {fields}"))
    tokens = tokens.withColumn("row", F.monotonically_increasing_id())
    cells = quantised(tokens, {f"p{d}": F.col(f"p{d}") for d in range(DIMENSIONS)}, bits)
    order = tokens.select("row", "n", hilbert_index(cells, bits).alias("curve"), *[f"p{d}" for d in range(DIMENSIONS)])
    fixed, offsets = laid_out(order, ["curve", "p0", "row"], F.col("n"))
    starts = fixed.join(F.broadcast(offsets), "_part").select("row", "n", "_before").mapInPandas(_starts, "row long, at long")
    placed = tokens.select("row", "doc_id", "ids", "n").join(starts, "row").select("doc_id", "ids", "n", "at")
    pieces = placed.mapInPandas(_pieces(length, width), "doc_id string, start long, length long, ids_crc32 long, "
                                "doc_tokens long, sequence_id long, offset long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
