"""Typed tables written by Spark tasks, each with columns of its own.

Spark writes one schema per job. Here a single job writes any number of tables: every task adds
its own parts to the folders of the tables whose records it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from math import isfinite

from emberlog.sources.files import open_store


def _csv_cell(value) -> str:
    """A value in CSV, quoted only where needed. Null is nothing, an empty text is a pair of quotes."""
    if value is None:
        return ""
    if isinstance(value, float) and not isfinite(value):
        return "NaN" if value != value else "Infinity" if value > 0 else "-Infinity"
    text = str(value)
    quoted = text == "" or text != text.strip() or any(c in text for c in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if quoted else text


class TablePart:
    """One task's part of a table, in Parquet and CSV. Both files get their names when they are complete."""

    def __init__(self, target: str, part: str, schema):
        from pyarrow import parquet

        self.store, base = open_store(target)
        self.files = []
        for folder, ending in ((base, "parquet"), (f"{base}.csv", "csv")):
            self.store.create_dir(folder, recursive=True)
            self.files.append((f"{folder}/.{uuid.uuid4().hex}.partial", f"{folder}/{part}.{ending}"))
        self.streams = [self.store.open_output_stream(partial) for partial, _ in self.files]
        self.rows = parquet.ParquetWriter(self.streams[0], schema)
        self._write_lines([schema.names])

    def _write_lines(self, lines) -> None:
        self.streams[1].write("".join(",".join(map(_csv_cell, line)) + "\n" for line in lines).encode())

    def write(self, table) -> None:
        self.rows.write_table(table)
        self._write_lines(zip(*[column.to_pylist() for column in table.columns]))

    def publish(self) -> None:
        self.rows.close()
        for stream, (partial, path) in zip(self.streams, self.files):
            stream.close()
            self.store.move(partial, path)


def typed_table(records):
    """Records of one parameter file as a table: id, row_name (if the file has any) and a column per field."""
    import pyarrow as pa

    cells = records["fields"].combine_chunks().flatten()
    width = len(cells) // len(records)
    columns = {"id": records["id"]} | ({"row_name": records["row_name"]} if records["named"][0].as_py() else {})
    taken = set(columns) | {"row_name"}
    for i in range(width):
        field = cells.take(pa.array(range(i, len(cells), width)))
        first = field[0].as_py()
        kind = next((k for k in ("int_value", "hex_value") if first[k] is not None), "float_value")
        name = first["name"] if first["name"].lower() not in taken else f"{first['name']}_{i}"
        taken.add(name.lower())
        columns[name] = field.field(kind)
    return pa.table(columns)


def write_record_tables(batches: Iterator, out_dir: str, task: int) -> Iterator:
    """Write decoded records to ``<out_dir>/<table>-<version>``, a part per run of records of the same file.

    Parts are named by ``task`` and their place in it, so a task that runs again replaces what it wrote before.
    Yields each part's path and number of records.
    """
    import pyarrow as pa

    written, part, current, size = 0, None, None, 0
    done = lambda: pa.RecordBatch.from_pydict({"path": [current], "n_rows": [size]})
    for batch in batches:
        records, start = pa.Table.from_batches([batch]), 0
        keys = zip(records["table_name"].to_pylist(), records["version"].to_pylist())
        for (name, version), run in groupby(keys):
            length = sum(1 for _ in run)
            table, start = typed_table(records.slice(start, length)), start + length
            target = f"{out_dir}/{name}-{version}"
            if target != current:
                if part:
                    part.publish()
                    yield done()
                part, current, size, written = TablePart(target, f"part-{task:05d}-{written:05d}", table.schema), target, 0, written + 1
            part.write(table)
            size += length
    if part:
        part.publish()
        yield done()
