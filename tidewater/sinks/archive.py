"""Chunked, zipped CSV archives written in parallel.

Records are numbered in a global order without gathering them into one
partition (see ``number_rows``); record ``r`` goes to chunk
``(r - 1) // max_rows + 1``.  Each chunk has a task of its own, which encodes the
already formatted CSV lines as they arrive in order and writes one ZIP file holding
one entry.  A task holds one batch of lines at a time, however large the chunk.

Entry names follow the chunk number: ``name.csv``, ``name_2.csv``, ... and
each ZIP file is named after its entry.  Files are written under a temporary
name and renamed, so a retried task never leaves a partial archive.  The
output folder must be shared storage visible to all executors.
"""

from __future__ import annotations

import codecs
import contextlib
import csv
import io
import os
import time
import zipfile
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ordering import number_rows, sum_before
from tidewater.session import session_conf, stage
from tidewater.storage import locate, make_folder, new_file

#: Bytes of a part file that are read at a time.
BLOCK = 8 << 20
MANIFEST_SCHEMA = "entry string, first_record bigint, records bigint"

# CSV formatting of one record: standard quoting with doubled quotes, spaces kept.
CSV_LINE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def entry_name(name: str, chunk: int) -> str:
    return f"{name}.csv" if chunk == 1 else f"{name}_{chunk}.csv"


def _csv_header(labels: Sequence[str], quote: str = '"') -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="", quotechar=quote).writerow(list(labels))
    return buf.getvalue()


def _zip_writer(out_dir: str, name: str, header: str, encoding: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Write the one chunk of a task, batch by batch."""
        encode = codecs.getincrementalencoder(encoding)("replace").encode
        body, records = None, 0
        with contextlib.ExitStack() as files:
            for pdf in batches:
                if body is None:
                    entry, first = entry_name(name, int(pdf["_chunk"].iloc[0])), pdf["_rec"].iloc[0]
                    out = files.enter_context(new_file(f"{out_dir}/{entry[: -len('.csv')]}.zip"))
                    zf = files.enter_context(zipfile.ZipFile(out, "w"))
                    info = zipfile.ZipInfo(entry, time.localtime()[:6])
                    info.compress_type = zipfile.ZIP_DEFLATED
                    body = files.enter_context(zf.open(info, "w", force_zip64=True))
                    body.write(encode(header + "\n"))
                lines = pdf["_line"].dropna().tolist()
                body.write(encode("".join(f"{line}\n" for line in lines)))
                records += len(lines)
        if body is not None:
            yield pd.DataFrame({"entry": [entry], "first_record": [int(first) if records else 1], "records": [records]})

    return write


def export_zip_csv(
    df: DataFrame,
    out_dir: str,
    name: str,
    order: Sequence[Column],
    max_rows: int = 500_000,
    encoding: str = "GBK",
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as zipped CSV chunks of at most ``max_rows`` records and return
    the manifest ``entry, first_record, records`` (one row per chunk).

    Each entry starts with the header (``labels``, or the column names).  Text
    is encoded with ``encoding``; characters it lacks become ``?``.  A record
    holding a line break is quoted and never split across chunks.  Empty input
    gives one header-only entry.
    """
    spark = df.sparkSession
    make_folder(out_dir)
    header = _csv_header(labels or df.columns)
    line = F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]), CSV_LINE_OPTIONS)
    numbered = number_rows(df, order, "_rec")
    chunks = numbered.select(
        (F.floor((F.col("_rec") - 1) / F.lit(max_rows)) + 1).cast("long").alias("_chunk"),
        "_rec",
        line.alias("_line"),
    )
    total = numbered.count()
    if not total:
        chunks = spark.createDataFrame([(1, None, None)], "_chunk long, _rec long, _line string")
    dealt = chunks.repartitionById(max(1, -(-total // max_rows)), F.col("_chunk").cast("int") - 1).sortWithinPartitions("_rec")
    return stage(dealt.mapInPandas(_zip_writer(out_dir, name, header, encoding), MANIFEST_SCHEMA))


def _zip_reader(encoding: str, columns: Sequence[str]):
    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = []
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        text = zf.read(info).decode(encoding, errors="replace")
                        reader = csv.reader(io.StringIO(text, newline=""))
                        next(reader, None)
                        rows.extend(r + [None] * (len(columns) - len(r)) for r in reader)
                yield pd.DataFrame(rows, columns=list(columns)).assign(_archive=os.path.basename(path))

    return read


def read_zip_csv(
    spark: SparkSession, path_glob: str, schema: T.StructType | str, encoding: str = "GBK"
) -> DataFrame:
    """Read zipped, headered CSV entries back (one archive per task), typed by ``schema``.

    Empty fields become null.
    """
    st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    cols = st.fieldNames()
    text_fields = [T.StructField(c, T.StringType()) for c in cols] + [T.StructField("_archive", T.StringType())]
    text_schema = T.StructType(text_fields)
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    raw = files.mapInPandas(_zip_reader(encoding, cols), text_schema)
    return raw.select(
        *[F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in st.fields]
    )


def _record_ends(data: bytes, quote: str, quoted: bool, last: bool) -> np.ndarray:
    """Places right after each record that ends in a block of CSV text.

    A line break ends a record unless it is quoted; ``quoted`` tells whether the
    block starts inside quotes.  The end of a file ends its last record too.
    """
    text = np.frombuffer(data, np.uint8)
    inside = (np.cumsum(text == ord(quote), dtype=np.uint8) & 1).astype(bool) ^ quoted
    ends = np.flatnonzero((text == ord("\n")) & ~inside) + 1
    return np.append(ends, len(text)) if last and (not len(ends) or ends[-1] < len(text)) else ends


def _read_range(path: str, offset: int, size: int) -> bytes:
    system, inner = locate(path)
    with system.open_input_file(inner) as source:
        return source.read_at(size, offset)


def _scan_blocks(spark: SparkSession, src_dir: str, quote: str) -> DataFrame:
    """Each block of the part files with the number of records that end before it and in it.

    Whether a block starts inside quotes shows only once the quotes before it are
    counted, so its records are counted for both cases.
    """
    files = spark.read.format("binaryFile").load(src_dir).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(BLOCK).cast("long")))
    blocks = stage(files.select("path", "length", starts.alias("offset")))

    def scan(batches):
        for pdf in batches:
            rows = []
            for path, length, offset in zip(pdf["path"], pdf["length"], pdf["offset"]):
                data, last = _read_range(path, offset, BLOCK), offset + BLOCK >= length
                found = [len(_record_ends(data, quote, quoted, last)) for quoted in (False, True)]
                rows.append((path, offset, last, data.count(quote.encode()), *found))
            yield pd.DataFrame(rows, columns=["path", "offset", "last", "quotes", "outside", "inside"])

    schema = "path string, offset bigint, last boolean, quotes bigint, outside bigint, inside bigint"
    scanned = stage(blocks.repartition(max(1, min(blocks.count(), 10_000))).mapInPandas(scan, schema))
    before = F.sum("quotes").over(Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1))
    quoted = F.coalesce(before % 2 == 1, F.lit(False))
    known = scanned.select("path", "offset", "last", quoted.alias("quoted"), F.when(quoted, F.col("inside")).otherwise(F.col("outside")).alias("ends"))
    return stage(sum_before(known, [F.col("path").asc(), F.col("offset").asc()], "ends", "first"))


def repack_csv_parts(
    spark: SparkSession,
    src_dir: str,
    out_dir: str,
    name: str,
    header: Sequence[str],
    encoding: str = "GBK",
    quote: str = '"',
    max_rows: int = 500_000,
) -> DataFrame:
    """Repack headerless CSV part files, in file-name order, into headered, transcoded ZIP archives.

    Each archive holds one entry of at most ``max_rows`` records and is written by a
    task of its own.  A first pass counts the records in every block of the parts, so
    that the task reads only the blocks that hold its records, wherever they begin or
    end.  Records are copied as they are; quotes inside them must be doubled.  Hidden
    files such as the ``_SUCCESS`` marker and empty parts add nothing, and the source
    is only read.  Returns the manifest, as ``export_zip_csv`` does.
    """
    make_folder(out_dir)
    blocks = _scan_blocks(spark, src_dir, quote)
    total = blocks.agg(F.sum("ends")).first()[0] or 0
    # What follows a block's last end belongs to the next record, unless the file ends there.
    latest = F.col("first") + F.col("ends") - F.col("last").cast("int")
    number = lambda record: F.floor(record / max_rows).cast("int")
    placed = blocks.select("*", F.explode(F.sequence(number(F.col("first")), number(latest))).alias("number"))
    if not total:
        placed = spark.createDataFrame([(None, 0, True, False, 0, 0, 0)], placed.schema)
    entries = max(1, -(-total // max_rows))
    first_line = (_csv_header(header, quote) + "\n").encode(encoding, errors="replace")

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        number, records = int(pdf["number"].iloc[0]), 0
        start, stop = number * max_rows, (number + 1) * max_rows
        entry = entry_name(name, number + 1)
        decode = codecs.getincrementaldecoder("utf-8")("replace")
        with new_file(f"{out_dir}/{entry[: -len('.csv')]}.zip") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            with zf.open(entry, "w", force_zip64=True) as body:
                body.write(first_line)
                for row in pdf.dropna(subset="path").sort_values(["path", "offset"]).itertuples():
                    data = _read_range(row.path, row.offset, BLOCK)
                    ends = _record_ends(data, quote, row.quoted, row.last)
                    since = ends[start - row.first - 1] if row.first < start else 0
                    until = ends[stop - row.first - 1] if row.first + len(ends) >= stop else len(data)
                    body.write(decode.decode(data[since:until]).encode(encoding, errors="replace"))
                    if row.last and until == len(data) and data[-1:] != b"\n":
                        body.write(b"\n")
                    records += int(((ends > since) & (ends <= until)).sum())
        return pd.DataFrame({"entry": [entry], "first_record": [start + 1], "records": [records]})

    return stage(placed.repartitionById(entries, "number").groupBy("number").applyInPandas(write, MANIFEST_SCHEMA))


def read_zip_parts(spark: SparkSession, path_glob: str, schema: T.StructType | str, encoding: str = "GBK", quote: str = '"') -> DataFrame:
    """Read repacked archives back, typed by ``schema``; an unquoted empty field is null, a quoted one is empty text."""
    st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    cols = st.fieldNames()

    def read(batches):
        text = pacsv.ConvertOptions(
            column_types={c: pa.string() for c in cols}, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
        )
        parse = pacsv.ParseOptions(quote_char=quote, double_quote=True, newlines_in_values=True, ignore_empty_lines=False)
        options = pacsv.ReadOptions(column_names=cols, skip_rows=1, encoding=encoding, block_size=BLOCK)
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                    for info in zf.infolist():
                        with zf.open(info) as source:
                            yield from pacsv.open_csv(source, options, parse, text)

    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        rows = spark.read.format("binaryFile").load(path_glob).select("content").mapInArrow(read, T.StructType([T.StructField(c, T.StringType()) for c in cols]))
        return stage(rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in st.fields]))
