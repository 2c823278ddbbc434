"""Write documents as flat files of token ids, and read them back.

Documents are put in the order of their ids and split into shards, one per task.  A
shard is three flat little-endian files:

- ``.tokens``: unsigned token ids, each document closed by an end id; they have 16 bits if
  the vocabulary and the end id fit, else 32;
- ``.offsets``: unsigned 64-bit positions at which its documents start, and its length;
- ``.docs``: signed 64-bit document ids (the smallest value stands for a null id).

A shard's base, the number of tokens before it, is the prefix sum of the shards'
lengths, so that every document has one position in the whole corpus.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.storage import fresh_folder, keep, portions

NULL_ID = np.iinfo("<i8").min
#: White space of Unicode, and letters that a fast path below knows.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: No token of a byte-level vocabulary goes on from a letter to a sign, or from anything else to
#: white space, so a text may be encoded piece by piece.
PIECE = re.compile(rf"[{SPACE}]*+[{LATIN}]++(?![ªµºɐ-\U0010ffff])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = re.compile(f" ?[{LATIN}]+")
#: Most pieces whose ids a worker remembers.
MOST_KNOWN = 400_000


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)).difference(prints))
    return dict(zip(prints, prints, strict=True)) | {b: 256 + i for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts with a byte-level BPE file of ``tokenizers``, each different piece only once."""

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), {}
        self.code = "H" if max(end_id + 1, self.tokenizer.get_vocab_size()) <= 1 << 16 else "I"
        self.end = array(self.code, [end_id]).tobytes()
        self.model, self.letters = self.tokenizer.model, _byte_letters()

    def _learn(self, pieces: list[str]) -> None:
        """Single words go straight to the vocabulary's merges; the tokenizer takes other pieces apart first."""
        others = []
        for piece in pieces:
            if WORD.fullmatch(piece):
                tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
                self.known[piece] = array(self.code, [t.id for t in tokens]).tobytes()
            else:
                others.append(piece)
        for piece, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[piece] = array(self.code, coded.ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes, with the end id; a null text has only that."""
        out = []
        for text in texts:
            pieces = PIECE.findall(text or "")
            if new := set(pieces).difference(self.known):
                if len(self.known) > MOST_KNOWN:
                    # Frequent pieces come early, and so stay; most later ones are not seen again.
                    self.known = dict(islice(self.known.items(), MOST_KNOWN // 2))
                    new = set(pieces).difference(self.known)
                self._learn(list(new))
            out.append(b"".join(map(self.known.__getitem__, pieces)) + self.end)
        return out


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, end_id: int) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(tokenizer_file, end_id)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, as seen from any machine, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _write(folder: str, shard: int, encoder: Encoder, batches: Iterator[pd.DataFrame]) -> tuple[int, int]:
    """Write a shard under temporary names, then rename it, so that a repeated task replaces it whole."""
    store, path = _store(folder)
    mark, names = uuid.uuid4().hex, {kind: f"{path}/{shard:06d}.{kind}" for kind in ("tokens", "offsets", "docs")}
    files = {kind: store.open_output_stream(f"{name}.{mark}") for kind, name in names.items()}
    at = 0
    for batch in portions(batches):
        files["docs"].write(batch["id"].to_numpy("<i8").tobytes())
        starts = []
        for ids in encoder.encode(batch["text"].tolist()):
            starts.append(at)
            files["tokens"].write(ids)
            at += len(ids) // array(encoder.code).itemsize
        files["offsets"].write(np.array(starts, "<u8").tobytes())
    files["offsets"].write(np.array([at], "<u8").tobytes())
    for kind, name in names.items():
        files[kind].close()
        store.move(f"{name}.{mark}", name)
    return at, array(encoder.code).itemsize


@dataclass(frozen=True)
class TokenFiles:
    """A written corpus: its folder, and bytes per token, and number and base of each shard."""

    folder: str
    width: int
    shards: list[tuple[int, int]]

    def read(self, spark: SparkSession) -> DataFrame:
        """Per document, from the files: ``id``, ``start`` in the corpus, ``n_tokens``, ``ids_crc32``."""
        folder, kinds = self.folder, (("docs", "<i8"), ("offsets", "<u8"), ("tokens", f"<u{self.width}"))

        def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for shard, base in (row for batch in batches for row in batch.itertuples(index=False)):
                docs, offsets, tokens = (mapped(folder, shard, *kind) for kind in kinds)
                for a in range(0, len(docs), 10_000):
                    ids, spans = pd.Series(docs[a : a + 10_000]), offsets[a : a + 10_001].astype("i8")
                    yield pd.DataFrame({
                        "id": ids.astype("Int64").mask(ids == NULL_ID),
                        "start": spans[:-1] + base,
                        "n_tokens": np.diff(spans),
                        "ids_crc32": [zlib.crc32(tokens[i:j].astype("<u4")) for i, j in zip(spans, spans[1:], strict=False)],
                    })

        schema = "id long, start long, n_tokens long, ids_crc32 long"
        if not self.shards:
            return spark.createDataFrame([], schema)
        shards = spark.createDataFrame(self.shards, "shard long, base long")
        return shards.repartition(len(self.shards)).mapInPandas(documents, schema)


def mapped(folder: str, shard: int, kind: str, dtype: str) -> np.ndarray:
    """One file of a shard as an array: memory-mapped if it is on a mounted disk, else read."""
    store, path = _store(folder)
    name = f"{path}/{shard:06d}.{kind}"
    if not store.get_file_info(name).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype, "r")
    with store.open_input_file(name) as f:
        return np.frombuffer(f.readall(), dtype)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> TokenFiles:
    """Write all rows of ``docs`` in ascending order of their ids (nulls first, ties by text).

    ``folder`` must be new and seen by the whole cluster; by default it is one below the
    session's checkpoint folder.  A null or empty text becomes just the end id, repeated rows
    are written repeatedly, and an empty table has no shards.
    """
    spark = docs.sparkSession
    folder = folder or fresh_folder(spark, "tokens")
    store, path = _store(folder)
    store.create_dir(path, recursive=True)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is not None:
            shard = TaskContext.get().partitionId()
            n_tokens, width = _write(folder, shard, encoder(tokenizer_file, end_id), (b for part in ([first], batches) for b in part))
            yield pd.DataFrame({"shard": [shard], "n_tokens": [n_tokens], "width": [width]})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NULL_ID))).alias("id"), F.col(text_col).alias("text"))
    shards = (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInPandas(written, "shard long, n_tokens long, width long")
    )
    done = sorted(map(tuple, keep(shards, "token-shards").collect()))  # one row per task
    bases = accumulate((n for _, n, _ in done), initial=0)
    return TokenFiles(folder, max((width for *_, width in done), default=4), [(shard, base) for (shard, *_), base in zip(done, bases, strict=False)])
