"""Byte-level BPE: texts to token ids and back.

Frequent words of the corpus are compiled into a lexicon (see ``lexicon``)
that executors map into memory; only other words are merged, by the tokenizers
library.  Ids and texts are exactly those that the library gives.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duowiki.llm.lexicon import Lexicon, compile_lexicon
from duowiki.llm.saved import saved
from duowiki.llm.tokens import encoder
from duowiki.session import fresh_dir

LEXICON_WORDS, WORD_BYTES = 1 << 16, 64  # a few MB at most
BLOCK_CHARS = 1 << 21  # text that is split into words at a time
COUNTED_WORDS = 1 << 19  # words that a task counts before it passes them on
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(categories: str) -> str:
    """The characters up to U+FFFF of some Unicode categories, for a regex.
    Version 3.2 of Unicode is taken, on which all libraries agree."""
    codes = [c for c in range(0x10000) if unicodedata.ucd_3_2_0.category(chr(c))[0] in categories]
    runs = [[c for _, c in run] for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0])]
    return "".join(rf"\u{run[0]:04x}-\u{run[-1]:04x}" for run in runs)


def word_splitter(specials: list[str]):
    """A function that splits a text where the byte-level vocabulary does.
    Stretches with characters that libraries may class differently stay whole."""
    letter, number, odd = _ranges("L"), _ranges("N"), rf"{_ranges('C')}\U00010000-\U0010ffff"
    odd = re.sub(r"\\u0000-\\u001f|\\u007f-\\u009f", "", odd)  # control characters are no letters anywhere
    words = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{SPACE}{letter}{number}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall
    has_odd = re.compile(f"[{odd}]").search
    stretches = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
    special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)")

    def plain(text: str) -> list[str]:
        if not has_odd(text):
            return words(text)
        return list(chain.from_iterable([s] if has_odd(s) else words(s) for s in stretches(text)))

    def split(text: str) -> list[str]:
        found, at = [], 0
        for match in special.finditer(text):
            found += [*plain(text[at:match.start()]), match[0]]
            at = match.end()
        return found + plain(text[at:] if at else text)

    return split


def _parts(text: str | None) -> Iterator[str]:
    """A text in parts of about ``BLOCK_CHARS``, cut before white space that
    follows other characters, where no word goes on."""
    text, at = text or "", 0
    while len(text) - at > BLOCK_CHARS:
        cut = re.compile(f"[^{SPACE}](?=[{SPACE}])").search(text, at + BLOCK_CHARS)
        if not cut:
            break
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


def _byte_of() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for: printable ones
    are written as themselves, others as the letters from U+0100 on, in order."""
    unprintable = [*range(33), *range(127, 161), 173]
    return {chr(b): b for b in range(256) if b not in unprintable} | {chr(256 + i): b for i, b in enumerate(unprintable)}


def _check(tokenizer: str) -> None:
    with open(tokenizer, encoding="utf-8") as file:
        rules = json.load(file)
    split = rules["pre_tokenizer"] or {}
    plain = all(not t[k] for t in rules["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True) or rules["normalizer"] or not plain:
        raise ValueError(f"{tokenizer} is no plain byte-level vocabulary")


def _worker_tools(tokenizer: str):
    """The library's tokenizer and the word splitter, kept by each worker."""
    kept = encoder(tokenizer)
    if not hasattr(kept, "split_words"):
        kept.split_words = word_splitter([t.content for t in kept.tokenizer.get_added_tokens_decoder().values()])
    return kept.tokenizer, kept.split_words


def frequent_words(docs: DataFrame, tokenizer: str, size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts: ``size`` at most, of ``WORD_BYTES``
    at most.  A histogram of the counts tells which of them to fetch, so no more
    than those reach the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, split = _worker_tools(tokenizer)
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for part in _parts(text.as_py()):
                    counts.update(split(part))
                    if len(counts) > COUNTED_WORDS:
                        yield rows()
                        counts.clear()
        yield rows()

    words = docs.select("text").mapInArrow(counted, "word string, n bigint").filter(F.octet_length("word") <= WORD_BYTES)
    total = saved(words.groupBy("word").agg(F.floor(16 * F.log2(F.sum("n"))).alias("step")), "word-counts")
    steps = sorted(total.groupBy("step").count().collect(), reverse=True)
    fit = sum(held <= size for held in accumulate(count for _, count in steps))
    return [r.word for r in total.filter(F.col("step") >= steps[fit - 1].step).collect()] if fit else []


def save_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile the ids of ``words``, write them to the shared folder and have
    every executor fetch the file.  Returns its name."""
    _check(tokenizer)
    library = encoder(tokenizer).tokenizer
    found = library.encode_batch_fast(words, add_special_tokens=False)
    compiled = compile_lexicon({word.encode(): ids.ids for word, ids in zip(words, found)})
    target = fresh_dir(spark, "lexicon")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(compiled)
    out.close()
    spark.sparkContext.addFile(target)
    return target.rsplit("/", 1)[-1]


def encode(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """The token ids of every whole text: doc_id and ids, an array.

    A null or empty text has no ids.  Strings of special tokens in a text
    become those tokens, as in the library.  Every row gives one row, also
    those that repeat a doc_id or have none.
    """
    name = save_lexicon(docs.sparkSession, frequent_words(docs, tokenizer, lexicon_words), tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, split = _worker_tools(tokenizer)
        lexicon = Lexicon.mapped(SparkFiles.get(name))
        known_ids, starts = lexicon.ids.tobytes(), (4 * lexicon.starts).tolist()

        def ids_of(words: set[str]) -> dict[str, bytes]:
            words = list(words)
            numbers = lexicon.find([w.encode() for w in words])
            known = {w: known_ids[starts[n]:starts[n + 1]] for w, n in zip(words, numbers.tolist()) if n >= 0}
            unseen = [words[i] for i in np.flatnonzero(numbers < 0)]
            if unseen:
                merged = library.encode(unseen, is_pretokenized=True, add_special_tokens=False)
                ends = np.searchsorted(np.array(merged.word_ids, np.int64), np.arange(len(unseen)), side="right") * 4
                ids = np.array(merged.ids, "<i4").tobytes()
                known |= {w: ids[start:end] for w, start, end in zip(unseen, [0, *ends.tolist()], ends.tolist())}
            return known

        for batch in batches:
            found: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            block, size = [], 0

            def finish() -> None:
                ids = ids_of(set().union(*[words for _, words in block]))
                for row, words in block:
                    found[row].append(b"".join([ids[w] for w in words]))

            for row, text in enumerate(batch["text"]):
                for part in _parts(text.as_py()):
                    block.append((row, split(part)))
                    size += len(part)
                    if size >= BLOCK_CHARS:
                        finish()
                        block, size = [], 0
            finish()
            ids = [b"".join(parts) for parts in found]
            offsets = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encoded, "doc_id bigint, ids array<int>")


def decode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to rows of doc_id and ids: the text that the ids stand for,
    special tokens included.  Bytes that are no UTF-8 become U+FFFD, and null
    or empty ids an empty text; ids that the vocabulary lacks stand for nothing."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, _ = _worker_tools(tokenizer)
        byte_of = _byte_of()
        table = {i: bytes(map(byte_of.get, token)) if set(token) <= byte_of.keys() else token.encode()
                 for token, i in library.get_vocab(with_added_tokens=True).items()}
        for batch in batches:
            texts = [b"".join([table.get(i, b"") for i in ids.values.to_numpy().tolist()] if ids.is_valid else []).decode("utf-8", "replace")
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids array<int>, text string")
