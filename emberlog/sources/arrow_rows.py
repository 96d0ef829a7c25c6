"""Arrow record batches from Python rows, for Arrow-batched Spark tasks.

Building batches with an explicit Arrow schema keeps column types fixed even
when a batch holds only nulls in a column (for example only error rows).
"""

from __future__ import annotations

ARROW_TYPES = {"string": "string", "bigint": "int64", "int": "int32", "boolean": "bool_", "binary": "binary"}


def arrow_schema(ddl: str):
    """Arrow schema of a flat ``"name type, ..."`` DDL string (string, bigint, int, boolean, binary)."""
    import pyarrow as pa

    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(pa.field(name, getattr(pa, ARROW_TYPES[typ])()))
    return pa.schema(fields)


def to_batch(rows: list[dict], schema):
    """One Arrow record batch from row dictionaries."""
    import pyarrow as pa

    return pa.RecordBatch.from_pylist(rows, schema=schema)


MAX_OUTPUT_BATCH_BYTES = 32 << 20  # payload bytes per output batch of a decoding task


class BatchWriter:
    """Collects rows and hands out Arrow batches of at most about ``max_bytes`` of payload.

    Decoders that emit large payloads (extracted files, leaves) flush through
    this so an output batch never holds a whole input batch's bytes.
    """

    def __init__(self, schema, max_bytes: int = MAX_OUTPUT_BATCH_BYTES):
        self.schema = schema
        self.max_bytes = max_bytes
        self.rows: list[dict] = []
        self.size = 0

    def add(self, row: dict, nbytes: int = 0):
        """Add a row; returns a full batch to yield, or None."""
        self.rows.append(row)
        self.size += nbytes
        if self.size >= self.max_bytes:
            return self.flush()
        return None

    def flush(self):
        """The pending rows as one batch (None when there are none)."""
        if not self.rows:
            return None
        batch = to_batch(self.rows, self.schema)
        self.rows, self.size = [], 0
        return batch
