"""Tokenised documents in ORC files, in ascending id order.

A row is a document: its id, how many tokens its file holds before it, their
own number, and the token ids, which ORC stores as run-length encoded integers.  Files are cut into
stripes that tasks read side by side.  Row indexes and Bloom filters on the
document id let a lookup skip all stripes and row groups without it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.textbytes import text_chunks, word_lists

STRIPE_BYTES = 32 << 20
# Documents in a row group, the least that a lookup reads.
GROUP_ROWS = 1_000
# Distinct words whose ids a Python worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 700_000
# New words encoded together, and bytes of text whose words are looked up together.
ENCODED_TOGETHER, TEXT_BYTES = 1_000, 8 << 20
# Text is cut at white space, after a letter before any other ASCII sign or digit,
# and before a letter after such a sign, unless that is an apostrophe.
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_CUTS = (rf"([{_LETTER}])([!-@\[-`{{-~])", rf"([!-&(-@\[-`{{-~])([{_LETTER}])")
_PLAIN = re.compile(f"[{_LETTER}]+")
# Capitals with an accent that makes one character with the small letter only.
_UNEVEN = "[HJTWY][\u0300-\u036f]"
# Letters that stand for the invisible ones among their bytes in byte-level vocabularies.
BYTE_LETTERS = {"\x9f": "\u0141", "\xa0": "\u0142", "\xad": "\u0143"}
# Bytes of token ids handed to the writer at a time.
BATCH_BYTES = 4 << 20


class WordIds:
    """Token ids (little-endian 32-bit) of texts, encoding each distinct word once.

    Texts are cut where the tokenizer cuts them in any case, for tokenizers that
    ignore case and white space; others get whole texts.  Plain words skip its
    normalisation and meet its vocabulary in the byte alphabet right away.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads only take memory
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.by_word = self._ids("Ab, c's \n 12  D") == b"".join(map(self._ids, ("ab", ",", "c", "'s", "12", "d")))
        if self.by_word:
            self.bare = Tokenizer(self.tokenizer.model)
            self.bare.pre_tokenizer = WhitespaceSplit()
            suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "\0"
            vocabulary = self.bare.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [word for word in words if word and word not in self.known]
        plain = [word for word in new if _PLAIN.fullmatch(word)]
        for at in range(0, len(plain), ENCODED_TOGETHER):
            some = plain[at:at + ENCODED_TOGETHER]
            text = " ".join(some).lower().encode().decode("latin-1")
            for byte, letter in BYTE_LETTERS.items():
                text = text.replace(byte, letter)
            ids = np.array(self.bare.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):  # else the vocabulary doesn't tell where words end
                raw = ids.tobytes()
                self.known.update((word, raw[a:b]) for word, a, b in zip(some, [0, *ends], ends))
        self.known.update((word, self._ids(word)) for word in new if word not in self.known)

    def _looked_up(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, put together from those of its words."""
        for cut in _CUTS:
            texts = pc.replace_substring_regex(texts, cut, r"\1 \2")
        if not pc.any(pc.match_substring_regex(texts, _UNEVEN)).as_py():
            texts = pc.ascii_lower(texts)  # fewer distinct words
        lists = pc.ascii_split_whitespace(texts)  # white space at either end leaves an empty word
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        coded = pa.array([self.known[word] if word else b"" for word in distinct], pa.binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, coded), b"").to_pylist()

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column, in order; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        for first, end, data, _ in text_chunks(texts, TEXT_BYTES):
            some = texts.slice(first, end - first)
            whole = np.zeros(len(some), bool)
            for special in self.special:
                whole |= pc.match_substring(some, special, ignore_case=True).to_numpy(zero_copy_only=False)
            if len(data) > TEXT_BYTES and not whole[0]:
                pieces = word_lists(data.tobytes(), TEXT_BYTES)
                yield b"".join(self._looked_up(pa.array([b" ".join(words).decode()]))[0] for words in pieces)
                continue
            coded = self._looked_up(some)
            for row in np.flatnonzero(whole).tolist():
                coded[row] = self._ids(some[row].as_py())
            yield from coded


def shared_words(spark: SparkSession, tokenizer_file: str) -> Callable[[], WordIds]:
    """A function that gives tasks their :class:`WordIds`.

    A Python worker keeps a broadcast value from task to task, and with it the
    words that it has learned.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        kept = spark.sparkContext.broadcast({"definition": f.read()})

    def words() -> WordIds:
        if "words" not in kept.value:
            kept.value["words"] = WordIds(kept.value["definition"])
        return kept.value["words"]

    return words


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document's token ids, then ``end_id``, to ORC files in ``folder``.

    Files follow each other in ascending id order, and so do the documents in
    them; a null id comes first, and repeated ids stand together, ordered by
    text.  Null and empty texts have the end id alone.
    """
    tokenizer = shared_words(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before = tokenizer(), 0

        def rows(ids: pa.Array, coded: list[bytes]) -> pa.RecordBatch:
            nonlocal before
            ends = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])])
            values = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            first, before = before + ends[:-1], before + int(ends[-1])
            columns = [ids, pa.array(first.astype(np.int64)), pa.array(np.diff(ends)), lists]
            return pa.RecordBatch.from_arrays(columns, names=[id_col, "tokens_before", "tokens", "ids"])

        for batch in batches:
            at, size, coded = 0, 0, []
            for row, ids in enumerate(words.encode_column(batch.column(1)), 1):
                coded.append(ids + end)
                size += len(coded[-1])
                if size >= BATCH_BYTES or row == len(batch):
                    yield rows(batch.column(0)[at:row], coded)
                    at, size, coded = row, 0, []

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, tokens_before long, tokens long, ids array<int>"
    writer = ordered.mapInArrow(encode, schema).write.option("orc.bloom.filter.columns", id_col)
    writer.option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", GROUP_ROWS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, ids) of each document; ``start`` counts the ids of all documents before it.

    A condition on the id reaches the files' indexes.
    """
    stored = spark.read.orc(folder)
    id_col = stored.columns[0]
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    lengths = stored.groupBy(number.alias("file")).agg(F.max(F.col("tokens_before") + F.col("tokens")).alias("tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    offsets = F.broadcast(lengths.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start")))
    return stored.withColumn("file", number).join(offsets, "file").select(
        id_col, (F.col("file_start") + F.col("tokens_before")).alias("start"), "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of documents read by :func:`read_token_files`;
    the checksum is that of the ids as little-endian 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "start", "n_tokens", "ids_crc32"])

    id_type = tokens.schema[0].dataType.simpleString()
    return tokens.mapInArrow(checksums, f"`{tokens.columns[0]}` {id_type}, start long, n_tokens long, ids_crc32 long")
