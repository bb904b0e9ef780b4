"""Write a corpus as flat arrays of token ids with Elias-Fano document boundaries, and read it back.

A folder holds shards in ascending ``doc_id`` order, and a Parquet table ``manifest`` that lists them.

``<shard>.bin``
    The concatenated token ids of the shard's documents, as little-endian integers of 2 or 4 bytes.
    There is no header, so a training job can memory-map the file.
``<shard>.idx``
    A header (``_INDEX_HEADER_FORMAT``), then two Elias-Fano sequences: the document offsets followed by
    the shard's end offset, and each ``doc_id`` as a delta from the first. Documents with a null
    ``doc_id`` come last and are omitted from the second sequence.

Each task attempt writes to unique file names, and the manifest is committed last. Orphaned files from a
lost executor are therefore never listed, and a folder without a manifest is incomplete.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from walletlake.llm.documents import pack_documents
from walletlake.llm.elias_fano import EliasFano
from walletlake.llm.tasks import Rows, map_partitions
from walletlake.llm.tokenizing import Vocabulary
from walletlake.runtime import get_shuffle_partitions
from walletlake.sources.folders import Folder

_MAGIC = b"EFTOKEN1"
# Magic number, bytes per token id, first doc_id.
_INDEX_HEADER_FORMAT = "<8sBq"
_MAX_SHARD_DOCUMENTS = 1 << 20
_DOCUMENT_BATCH_SIZE = 256


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, mapping the ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


@dataclass(frozen=True)
class Shard:
    """Random-access reader for one shard, given its URI without the extension. Needs no Spark session."""

    uri: str
    id_bytes: int
    first_doc_id: int
    offsets: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, uri: str) -> Shard:
        filesystem, path = _open(uri)
        with filesystem.open_input_file(f"{path}.idx") as file:
            index = file.read()
        magic, id_bytes, first_doc_id = struct.unpack_from(_INDEX_HEADER_FORMAT, index)
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not an index of token ids.")
        offsets, end = EliasFano.from_bytes(
            index, struct.calcsize(_INDEX_HEADER_FORMAT)
        )
        return cls(
            uri, id_bytes, first_doc_id, offsets, EliasFano.from_bytes(index, end)[0]
        )

    def __len__(self) -> int:
        return self.offsets.count - 1

    def documents(
        self, start: int, end: int
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield the ``doc_id``, offset and token ids of each document in the index range ``[start, end)``."""
        filesystem, path = _open(self.uri)
        num_doc_ids = self.doc_id_steps.count
        with filesystem.open_input_file(f"{path}.bin") as file:
            for batch_start in range(start, end, _DOCUMENT_BATCH_SIZE):
                batch_end = min(batch_start + _DOCUMENT_BATCH_SIZE, end)
                offsets = self.offsets.select(batch_start, batch_end + 1).tolist()
                deltas = self.doc_id_steps.select(
                    min(batch_start, num_doc_ids), min(batch_end, num_doc_ids)
                ).tolist()
                doc_ids = [self.first_doc_id + delta for delta in deltas] + [None] * (
                    batch_end - batch_start
                )
                file.seek(offsets[0] * self.id_bytes)
                for doc_id, offset, next_offset in zip(doc_ids, offsets, offsets[1:]):
                    data = file.read((next_offset - offset) * self.id_bytes)
                    yield doc_id, offset, np.frombuffer(
                        data, f"<u{self.id_bytes}", next_offset - offset
                    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder`` on shared storage.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split.
    A null or empty text produces only ``end_id``. Rows are not deduplicated. Rows with the same ``doc_id``
    are ordered by a hash of their text, and null ids sort last. Other columns are ignored. Empty input
    produces an empty manifest. If the folder exists, it is left unchanged and an error is raised.
    """
    target = Folder(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    packed_df = pack_documents(docs).select(
        doc_id, "digest", spark_partition_id().alias("split"), "data"
    )
    # Including the input partition id lets range partitioning spread out a heavily duplicated row.
    sort_keys = [asc_nulls_last("doc_id"), "digest", "split"]
    sorted_df = packed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = map_partitions(
        sorted_df.select(monotonically_increasing_id(), "doc_id", "data"),
        partial(
            _write_shards,
            target.uri(),
            Vocabulary.load(tokenizer_path),
            end_id,
            shard_tokens,
        ),
        "place bigint, first_doc_id bigint, n_documents bigint, n_tokens bigint, shard string",
    )
    # This unpartitioned window only processes one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("place"))
    manifest = shards.withColumn(
        "first_token", cumulative_tokens - col("n_tokens")
    ).drop("place")
    manifest.write.parquet((target / "manifest").path)


def _write_shards(
    folder: str, vocabulary: Vocabulary, end_id: int, shard_tokens: int, rows: Rows
) -> Iterator[tuple]:
    filesystem, root = _open(folder)
    id_bytes = 2 if max(vocabulary.size - 1, end_id) < 1 << 16 else 4
    end_marker = end_id.to_bytes(id_bytes, "little")
    encode = None
    for first_row in rows:
        encode = encode or vocabulary.encoder(id_bytes)
        row_id, first_doc_id, _ = first_row
        shard_name = f"{row_id:016x}-{uuid.uuid4().hex[:12]}"
        offsets = [0]
        deltas = []
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            f"{root}/{shard_name}.bin", buffer_size=1 << 20
        ) as file:
            for _, doc_id, data in chain([first_row], rows):
                offsets.append(
                    offsets[-1] + file.write(encode(data) + end_marker) // id_bytes
                )
                if doc_id is not None:
                    deltas.append(doc_id - first_doc_id)
                if offsets[-1] >= shard_tokens or len(offsets) > _MAX_SHARD_DOCUMENTS:
                    break
        with filesystem.open_output_stream(f"{root}/{shard_name}.idx") as file:
            file.write(
                struct.pack(_INDEX_HEADER_FORMAT, _MAGIC, id_bytes, first_doc_id or 0)
            )
            file.write(
                EliasFano.encode(offsets).to_bytes()
                + EliasFano.encode(deltas).to_bytes()
            )
        yield row_id, first_doc_id, len(offsets) - 1, offsets[-1], [shard_name]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens``, ``shard`` and ``ids``.

    ``shard`` is a URI for ``Shard.open``. ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    source = Folder(spark, folder)
    uri = concat(lit(f"{source.uri()}/"), "shard")
    manifest = spark.read.parquet((source / "manifest").path).select(uri, "first_token")
    return map_partitions(
        manifest.repartition(get_shuffle_partitions(spark)),
        _read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, shard string, ids binary",
    )


def _read_shards(rows: Rows) -> Iterator[tuple]:
    for uri, first_token in rows:
        shard = Shard.open(uri)
        for doc_id, offset, ids in shard.documents(0, len(shard)):
            yield doc_id, first_token + offset, len(ids), uri, [
                ids.astype("<u4").tobytes()
            ]
