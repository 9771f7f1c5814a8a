"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are encoded in ascending order of doc_id, each followed by an end id, and
joined into one stream of ids. The stream is cut into shards, and each shard is two
Arrow files. ``<shard>.arrow`` holds batches of two fixed-size-list columns, ``ids`` and
``mask``; a memory-mapped file gives sequence i without copying or decoding anything.
Only the last sequence of a shard is padded, and the mask marks that. ``<shard>.index.arrow``
says where each document lies: doc_id, start (ids of the shard before it), n_tokens.
"""

from __future__ import annotations

import os
import posixpath
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import scratch_path
from shelfwise.llm.tables import saved
from shelfwise.llm.word_cache import WordCache, runs
from shelfwise.llm.words import Words, slices, split_words

_SEQUENCES = 256  # in a batch
_caches: dict[str, WordCache] = {}


def word_cache(definition: str) -> WordCache:
    """Token ids by word, from a definition in the tokenizers library's JSON.

    Holds for tokenizers that lower-case and drop white space, such as the default one: no
    token spans two words, so a text's ids are those of its words joined. Most words are
    ASCII letters only, and those go to the vocabulary's model directly, since there is
    nothing to normalise or split.
    """
    if definition not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        model = tokenizer.model

        def compute(words: Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            texts = [words.text(i) for i in index]
            other = [i for i, text in enumerate(texts) if not (text.isascii() and text.isalpha())]
            found = tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False)
            whole = {i: x.ids for i, x in zip(other, found)}
            ids = [whole[i] if i in whole else [t.id for t in model.tokenize(text.lower())]
                   for i, text in enumerate(texts)]
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter((i for x in ids for i in x), np.uint32, length.sum()), length

        _caches[definition] = WordCache(compute)
    return _caches[definition]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
        else (fs.LocalFileSystem(), folder)


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system. Where a path names none, Spark takes the cluster's
    default, but Arrow each machine's own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _schema(length: int, width: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(width, length)), ("mask", pa.list_(pa.bool_(), length))])


def write_shard(folder: str, name: str, pieces, length: int, width: pa.DataType) -> int:
    """Writes one shard from an iterator of (doc_ids, ids joined, ids per document) and
    returns its number of ids. Files appear under their names only when complete, so a
    repeated or lost task leaves no half-written shard."""
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    own = posixpath.join(path, f".{uuid.uuid4().hex}")
    schema, dtype = _schema(length, width), width.to_pandas_dtype()
    total, rest, index = 0, np.zeros(0, dtype), []
    with store.open_output_stream(own) as sink, pa.ipc.new_file(sink, schema) as writer:
        def put(ids: np.ndarray, filled: int) -> None:
            mask = pa.array(np.arange(len(ids)) < filled)
            writer.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                 pa.FixedSizeListArray.from_arrays(mask, length)], schema=schema))

        block = length * _SEQUENCES
        for doc_ids, ids, counts in pieces:
            index.append((doc_ids, total + np.cumsum(counts) - counts, counts))
            total += len(ids)
            rest = np.concatenate([rest, ids.astype(dtype)])
            for at in range(0, len(rest) - block + 1, block):
                put(rest[at:at + block], block)
            rest = rest[len(rest) // block * block:]
        if len(rest):
            put(np.pad(rest, (0, -len(rest) % length)), len(rest))
    columns = [np.concatenate([np.asarray(part[i], np.int64) for part in index] or [np.zeros(0, np.int64)])
               for i in range(3)]
    with store.open_output_stream(own + ".index") as sink:
        table = pa.table(columns, names=["doc_id", "start", "n_tokens"])
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
    store.move(own + ".index", posixpath.join(path, f"{name}.index.arrow"))
    store.move(own, posixpath.join(path, f"{name}.arrow"))
    return total


def read_shard(folder: str, name: str) -> tuple[pa.Table, pa.ipc.RecordBatchFileReader]:
    """A shard's document index, and a reader of its batches of sequences."""
    store, path = _open(folder)

    def source(file: str):
        file = posixpath.join(path, file)
        return pa.memory_map(file) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(file)

    index = pa.ipc.open_file(source(f"{name}.index.arrow")).read_all()
    return index, pa.ipc.open_file(source(f"{name}.arrow"))


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None,
                      end_id: int = 2, length: int = 2048) -> DataFrame:
    """Writes the token files of ``docs`` and returns their shards in stream order:
    folder, shard, length, n_tokens and start, the ids in all shards before.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts have
    the end id only. Repeated rows are written each; rows without a doc_id come first. An
    empty table gives no shards. ``folder`` must be one that all executors share, by default
    a new one under the checkpoint folder. ``tokenizer`` is a file of the tokenizers library,
    by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    folder = _qualified(spark, folder or scratch_path(spark, "tokens"))
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    largest = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id)
    width = pa.uint16() if largest < 1 << 16 else pa.uint32()
    shared = spark.sparkContext.broadcast(definition)

    def run(batches):
        cache = word_cache(shared.value)

        def pieces():
            for batch in slices(batches, most_bytes=1 << 20):
                words = split_words(batch.column("text"))
                ids, counts = cache(words)
                edges = np.concatenate([[0], np.cumsum(counts)])[words.first]
                doc_ids = batch.column("doc_id").cast(pa.int64()).fill_null(-1 << 63).to_numpy()
                yield doc_ids, np.insert(ids, edges[1:], end_id), np.diff(edges) + 1

        number = TaskContext.get().partitionId()
        name = f"shard-{number:06d}"
        total = write_shard(folder, name, pieces(), length, width)
        yield pa.RecordBatch.from_pydict({"number": [number], "shard": [name], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = saved(ordered.mapInArrow(run, "number long, shard string, n_tokens long"), "shards") \
        .filter("n_tokens > 0")
    # one row per shard: few enough for one task, whatever the size of the corpus
    return shards.selectExpr(f"'{folder}' as folder", "shard", f"{length} as length", "n_tokens",
                             "sum(n_tokens) over (order by number) - n_tokens as start")


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document of the given shards, read back from the files: doc_id, start
    (ids of all documents before it), n_tokens, and ids_crc32, the checksum of its ids
    as little-endian unsigned 32-bit integers."""
    import zlib

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                index, sequences = read_shard(row["folder"], row["shard"])
                doc_ids, starts, counts = (index.column(i).to_numpy() for i in range(3))
                sums, done, rest, at = np.zeros(len(doc_ids), np.int64), 0, np.zeros(0, np.uint32), 0
                for i in range(sequences.num_record_batches):
                    ids = sequences.get_batch(i).column("ids").flatten().to_numpy()
                    rest = np.concatenate([rest, ids.astype("<u4")])
                    while done < len(starts) and starts[done] + counts[done] <= at + len(rest):
                        low = starts[done] - at
                        sums[done] = zlib.crc32(rest[low:low + counts[done]])
                        done += 1
                    keep = (starts[done] if done < len(starts) else at + len(rest)) - at
                    rest, at = rest[keep:], at + keep
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == -1 << 63), pa.array(starts + row["start"]),
                     pa.array(counts), pa.array(sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(max(shards.sparkSession.sparkContext.defaultParallelism * 4, 1))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
