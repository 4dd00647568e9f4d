"""User row writers for the ``foreach`` sink.

Spark opens a writer once per partition and micro-batch (``epoch``).  If
``open`` returns false the partition's rows are skipped; otherwise ``process``
receives each row and ``close`` receives the error, if any.  A batch may be
delivered again after a failure, so writers should be idempotent per
(epoch, partition).
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid


class RowWriter:
    """Base class: override :meth:`process`, and :meth:`open` / :meth:`close`
    as needed."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition_id = partition_id
        self.epoch_id = epoch_id
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error) -> None:
        pass


def _local_fs(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem, inner
    return fs.LocalFileSystem(), path


def _json_value(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(_dt.timezone.utc).isoformat().replace("+00:00", "Z")
    if isinstance(v, (bytes, bytearray)):
        return v.decode("utf-8", errors="replace")
    return v


class JsonLinesRowWriter(RowWriter):
    """Writes every processed row, with its ``epoch_id`` and ``partition_id``,
    as one JSON line to ``<folder>/epoch=<e>/part-<p>.jsonl``.

    Lines go to a hidden temporary file that is moved into place on a clean
    close, so readers never see a partial file and a redelivered batch
    replaces its own earlier file instead of adding a copy.  Give a full path:
    one without a scheme is on each executor's own disk (see
    :func:`tidemark.settings.open_path`).
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        super().open(partition_id, epoch_id)
        self._fs, base = _local_fs(self.folder)
        self._dir = f"{base}/epoch={epoch_id}"
        self._fs.create_dir(self._dir, recursive=True)
        self._final = f"{self._dir}/part-{partition_id:05d}.jsonl"
        self._tmp = f"{self._dir}/_tmp-{partition_id:05d}-{uuid.uuid4().hex}"
        self._out = self._fs.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        record = {"epoch_id": self.epoch_id, "partition_id": self.partition_id}
        record.update({k: _json_value(v) for k, v in row.asDict().items()})
        self._out.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        out = getattr(self, "_out", None)
        if out is None:
            return
        out.close()
        if error is None:
            self._fs.move(self._tmp, self._final)
        else:
            self._fs.delete_file(self._tmp)
