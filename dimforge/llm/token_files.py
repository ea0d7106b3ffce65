"""Token-id files: independent blocks coded with a range asymmetric numeral system.

A file starts with a directory: the shared frequency table and, for each block,
its place, size and checksum. A reader fetches any block by itself. A block's
tokens are dealt over interleaved lanes, each with a coder state of its own, so
that encoding and decoding step through all lanes at once.
"""

from __future__ import annotations

import json
import uuid
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.packing import tokenizer_file
from dimforge.llm.scratch import Scratch, open_store
from dimforge.llm.tokens import piece_encoder

MAGIC = b"TOKANS1\n"
LOW = np.uint64(1 << 31)  # coder states stay in [2**31, 2**63)
WORD = np.uint64(32)
MANIFEST = "part int, number int, path string, documents long, tokens long, bytes long"


class FrequencyTable:
    """Symbol shares in units of ``2**-bits``, at least one unit for each symbol that occurs."""

    def __init__(self, symbols: np.ndarray, share: np.ndarray, bits: int):
        self.symbols, self.share, self.bits = symbols, share.astype(np.uint64), bits
        self.first = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(np.uint64)

    @cached_property
    def rank(self) -> np.ndarray:
        """Each id's number among the symbols."""
        rank = np.zeros(int(self.symbols[-1]) + 1, np.int32)
        rank[self.symbols] = np.arange(len(self.symbols))
        return rank

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each value of a state's low bits: the symbol, its share and the distance from its first value."""
        ranks = np.repeat(np.arange(len(self.symbols)), self.share.astype(np.int64))
        return self.symbols[ranks], self.share[ranks], np.arange(len(ranks), dtype=np.uint64) - self.first[ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        bits = max(16, len(symbols).bit_length() + 2)
        share = np.maximum(1, counts * (1 << bits) // counts.sum())
        over = int(share.sum()) - (1 << bits)
        for i in np.argsort(-share):  # the most frequent symbols bear the rounding
            if not over:
                break
            change = min(over, int(share[i]) // 2) if over > 0 else over
            share[i] -= change
            over -= change
        return cls(symbols, share, bits)


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int) -> bytes:
    """Final lane states, then the 32-bit words in the order a decoder reads them."""
    steps = -(-len(ids) // lanes)
    rank = np.zeros(steps * lanes, np.int64)
    rank[:len(ids)] = table.rank[ids]
    share, first = (a[rank].reshape(steps, lanes) for a in (table.share, table.first))
    state, words, bits = np.full(lanes, LOW), [], np.uint64(table.bits)
    for step in range(steps - 1, -1, -1):
        full = state >= share[step] << (np.uint64(63) - bits)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        whole = state // share[step]
        state = (whole << bits) + (state - whole * share[step]) + first[step]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, table: FrequencyTable, lanes: int, size: int) -> np.ndarray:
    steps, bits = -(-size // lanes), np.uint64(table.bits)
    symbols, share, base = table.slots
    state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
    words, at = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64), 0
    found, mask = np.empty((steps, lanes), np.int64), np.uint64((1 << table.bits) - 1)
    for step in range(steps):
        slot = (state & mask).astype(np.int64)
        found[step] = slot
        state = share[slot] * (state >> bits) + base[slot]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << WORD | words[at:at + len(low)]
        at += len(low)
    return symbols[found.ravel()[:size]]


def encode_file(docs: list[int | None], lengths: list[int], ids: bytes, block_tokens: int) -> bytes:
    """The bytes of one file; each document lies whole in one block."""
    tokens = np.frombuffer(ids, "<u4")
    table = FrequencyTable.of(tokens)
    ends = np.cumsum(lengths)
    directory, body, done, at = [], [], 0, 0
    shared = np.concatenate([table.symbols, table.share]).astype("<u4").tobytes()
    while done < len(docs):
        upto = max(done + 1, int(np.searchsorted(ends, at + block_tokens, "right")))
        own = tokens[at:int(ends[upto - 1])]
        lanes = max(1, min(4096, len(own) // 64))
        names = json.dumps([docs[done:upto], lengths[done:upto]]).encode()
        parts = zlib.compress(names, 6), encode_block(own, table, lanes)
        directory.append({"bytes": [len(p) for p in parts], "lanes": lanes, "tokens": len(own),
                          "crc32": zlib.crc32(own.tobytes())})
        body += parts
        done, at = upto, at + len(own)
    head = json.dumps({"bits": table.bits, "symbols": len(table.symbols), "blocks": directory}).encode()
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, shared, *body])


def read_blocks(stream):
    """(documents, lengths, ids) of each block of an open file; fails if a checksum differs."""
    if stream.read(8) != MAGIC:
        raise ValueError("not a token file")
    head = json.loads(stream.read(int.from_bytes(stream.read(8), "little")))
    symbols, share = np.frombuffer(stream.read(8 * head["symbols"]), "<u4").reshape(2, -1)
    table = FrequencyTable(symbols, share, head["bits"])
    for block in head["blocks"]:
        names, coded = (stream.read(n) for n in block["bytes"])
        ids = decode_block(coded, table, block["lanes"], block["tokens"])
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("damaged block")
        docs, lengths = json.loads(zlib.decompress(names))
        yield docs, lengths, ids


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2,
                      file_tokens: int = 1 << 23, block_tokens: int = 1 << 20) -> DataFrame:
    """Write all documents' ids below ``folder`` in ascending doc_id order; returns the list of files.

    Null and empty texts are written as the end id alone, null ids come first,
    rows with equal ids stand side by side. A repeated task writes new files,
    and only those of the attempt that counted are in the list.
    """

    def write(batches):
        encoder, end = piece_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, number, names, lengths, ids = TaskContext.get().partitionId(), 0, [], [], bytearray()
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)

        def flush():
            name = f"part-{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokans"
            data = encode_file(names, lengths, bytes(ids), block_tokens)
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(data)
            row = {"part": part, "number": number, "path": f"{folder}/{name}", "documents": len(names),
                   "tokens": len(ids) // 4, "bytes": len(data)}
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("documents", pa.int64()),
                 ("tokens", pa.int64()), ("bytes", pa.int64())]))

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = encoder.encode(text) + end
                names.append(doc)
                lengths.append(len(own) // 4)
                ids += own
                if len(ids) >= 4 * file_tokens:
                    yield flush()
                    number, names, lengths, ids = number + 1, [], [], bytearray()
        if names:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(write, MANIFEST)


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Decode the listed files: doc_id, start, n_tokens and ids_crc32 of each document (and its ids)."""
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                store, path = open_store(file["path"])
                start = file["start"]
                with store.open_input_stream(path) as stream:
                    for docs, lengths, ids in read_blocks(stream):
                        ends = np.cumsum(lengths)
                        own = [i.tobytes() for i in np.split(ids, ends[:-1])]
                        columns = [docs, start + ends - lengths, lengths, [zlib.crc32(i) for i in own], own]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t, _ in zip(columns, types, names)], names)
                        start += int(ends[-1])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return starts.repartition(max(1, files.count())).mapInArrow(read, schema)


def token_files_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place and checksum."""
    run = Scratch(spark, "token-files")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    files = run.save(write_token_files(docs, tokenizer_file(), f"{run.path}/files"), "list")
    return read_token_files(files)
