"""Byte-level BPE encoding and decoding of whole texts.

Spark splits texts into words.  Each Arrow batch encodes its distinct words
once: a fold applies ranked merges to the byte arrays of all of them together,
looking pairs up in a table of ranks.  Decoding concatenates the byte strings
of the ids.  No text is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from tideline.llm.jobs import lean, prepare_texts
from tideline.session import table

#: The split pattern of the byte-level vocabularies, with Unicode white space.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The rank of a pair that no merge joins.
_NONE = np.int64(2**40)


class Vocabulary:
    """Ranked byte strings, as read from a file of base64 strings and numbers."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((first << 32 | second, rank) for piece, rank in ranks.items() for cut in range(1, len(piece))
                       if (first := ranks.get(piece[:cut])) is not None
                       and (second := ranks.get(piece[cut:])) is not None)
        self.keys, self.merged = np.array(pairs, np.int64).T.copy()
        # Pieces that take part in a merge ranked before their own.
        self.early = np.zeros(len(self.pieces), bool)
        for part in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.early[part[self.merged < part]] = True

    def _rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        key = first << 32 | second
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)

    def encode_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as one byte array and sizes; returns ids and their counts.

        Each step merges, in every word, the pair of the lowest rank.  All its
        places are merged at once, unless the new piece may join a neighbour at
        a lower rank still; then only the first is.
        """
        counts = sizes.copy()
        word = np.repeat(np.arange(len(sizes)), sizes)
        ids = self.bytes[data]
        done_word, done_ids = [], []
        ranks = np.full(len(ids), _NONE)  # of each id with the next
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._rank(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(starts, len(ids)))
            lowest = np.minimum.reduceat(ranks, starts)
            going = np.repeat(lowest < _NONE, lengths)
            if not going.all():
                done_word.append(word[~going])
                done_ids.append(ids[~going])
                word, ids, ranks = word[going], ids[going], ranks[going]
                lengths, lowest = lengths[lowest < _NONE], lowest[lowest < _NONE]
                if not len(ids):
                    break
            own = np.repeat(lowest, lengths)
            at = np.flatnonzero(ranks == own)
            # In a run of places such as "aaaa", every second one is merged.
            fresh = np.concatenate(([True], (at[1:] != at[:-1] + 1) | (word[at[1:]] != word[at[:-1]])))
            run = np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            first = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            at = at[first | (run % 2 == 0) & ~self.early[own[at]]]
            ids[at] = own[at]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            np.subtract.at(counts, word[at], 1)
            places = np.cumsum(stay)[at] - 1
            word, ids, ranks = word[stay], ids[stay], ranks[stay]
            touched = np.unique(np.concatenate((places, np.maximum(places - 1, 0))))
            ends = (touched + 1 == len(ids)) | (word[np.minimum(touched + 1, len(ids) - 1)] != word[touched])
            ranks[touched[ends]] = _NONE
            inner = touched[~ends]
            ranks[inner] = self._rank(ids[inner], ids[inner + 1])
        if not done_word:
            return ids, counts
        order = np.argsort(np.concatenate(done_word), kind="stable")
        return np.concatenate(done_ids)[order], counts


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of its whole ``text``.

    A null text counts as empty and has no ids.  With ``decoded``, the bytes
    that the ids stand for are added as well.  Columns of ``docs`` that are
    called like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = docs.drop("token_ids", "_words", *["decoded"] * decoded)
    kept = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value.pieces, pa.binary())
        for batch in batches:
            added = {"token_ids": _encode_lists(batch.column("_words"), shared.value)}
            if decoded:
                added["decoded"] = _decode_lists(added["token_ids"], pieces)
            yield _with_columns(batch, kept, **added)

    fields = {"token_ids": ArrayType(IntegerType())} | ({"decoded": BinaryType()} if decoded else {})
    return rest.withColumn("_words", split_words(F.col("text"))).mapInArrow(lean(run), _with_fields(rest, **fields))


def _encode_lists(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Ids for lists of words; every distinct word is encoded once."""
    coded = pc.dictionary_encode(lists.flatten())
    words = coded.dictionary.cast(pa.binary())
    edges = np.concatenate(([0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False)))).astype(np.int64)
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    ids, counts = vocabulary.encode_words(data, np.diff(edges))
    starts = np.cumsum(counts) - counts
    uses = coded.indices.to_numpy(zero_copy_only=False)
    lengths = counts[uses]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    values = ids[np.repeat(starts[uses] - ends[:-1], lengths) + np.arange(ends[-1])]
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(values, pa.int32()))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that its ``token_ids`` stand for.

    Null ids decode to no bytes.  A column ``decoded`` of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.pieces)
    rest = docs.drop("decoded")
    kept = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            yield _with_columns(batch, kept, decoded=_decode_lists(batch.column("token_ids"), pieces))

    return docs.mapInArrow(run, _with_fields(rest, decoded=BinaryType()))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``token_ids`` as by :func:`encode` and ``decoded`` as by :func:`decode`.

    One pass does both, which spares sending the ids to Python a second time.
    """
    return encode(docs, vocabulary, decoded=True)


def _decode_lists(ids: pa.ListArray, pieces: pa.BinaryArray) -> pa.BinaryArray:
    """The pieces of all ids lie one after the other; texts are cut out of that."""
    joined = pieces.take(ids.flatten())
    edges = np.concatenate(([0], np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False))))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    offsets = pa.array(edges[np.concatenate(([0], ends))].astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, offsets.buffers()[1], joined.buffers()[2]])


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def _with_fields(docs: DataFrame, **kinds: DataType) -> StructType:
    return StructType([*docs.schema, *(StructField(name, kind) for name, kind in kinds.items())])


def _with_columns(batch: pa.RecordBatch, kept: list[str], **added: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added.values()], names=[*kept, *added])


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document, and of the bytes they decode to."""
    prepare_texts(spark)
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
