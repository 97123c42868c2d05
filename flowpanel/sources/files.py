"""Readers of the study's original file formats, as Spark jobs.

- Matrix workbooks (``.xlsx``): each workbook is a zip archive of XML parts.
  ``binaryFile`` lists and loads the workbooks, and ``mapInPandas`` decodes
  every cell of the first sheet on the executors, streaming the sheet XML
  and emitting cells in long form in bounded batches. Spark then attaches
  each cell's header and sender with joins, so the result has the layout of
  ``matrix_cells`` whatever the set of countries.
- Indicator tables packed as CSV in zip archives: decoded the same way into
  the ``indicator_rows`` layout, with one ``yr_<year>`` column per year.
- The price survey's CSV files: each file is read on its own, in splits
  (the files may order their columns differently), columns are
  matched by name and stacked, and every row gets a position key that
  follows its order in the file.

Neither workbooks nor zip archives can be split, so their parallelism is one
task per file; a workbook is held in memory while it is decoded (Spark's
``binaryFile`` limit is 2 GB per file).
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpanel.functions.columns import parse_decimal
from flowpanel.session import storage_root

# Cells emitted per Arrow batch while decoding.
BATCH_ROWS = 50_000

SHEET_CELL_SCHEMA = "file_name string, sheet_row bigint, sheet_col int, cell_text string"
MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number (A=1, Z=26, AA=27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _first_sheet_part(archive: zipfile.ZipFile) -> str:
    """Path of the workbook's first sheet, in the workbook's sheet order."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    rel_id = first.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]


def workbook_cells(name: str, content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Every non-empty cell of the first sheet as (file, row, column, text).

    Shared and inline strings give their text, numbers and cached formula
    results their value as written, booleans ``TRUE``/``FALSE``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        with archive.open(_first_sheet_part(archive)) as sheet:
            for _, node in ElementTree.iterparse(sheet, events=("end",)):
                if node.tag != f"{MAIN_NS}c":
                    continue
                match = CELL_REF.match(node.get("r", ""))
                if match is None:
                    node.clear()
                    continue
                kind = node.get("t")
                value = node.find(f"{MAIN_NS}v")
                if kind == "inlineStr":
                    text = _text_of(node)
                elif value is None or value.text is None:
                    text = None
                elif kind == "s":
                    text = strings[int(value.text)]
                elif kind == "b":
                    text = "TRUE" if value.text == "1" else "FALSE"
                else:
                    text = value.text
                if text is not None:
                    yield name, int(match.group(2)), column_number(match.group(1)), text
                node.clear()


def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            chunk: list[tuple] = []
            for cell in workbook_cells(name, content):
                chunk.append(cell)
                if len(chunk) >= BATCH_ROWS:
                    yield pd.DataFrame(chunk, columns=["file_name", "sheet_row", "sheet_col", "cell_text"])
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=["file_name", "sheet_row", "sheet_col", "cell_text"])


def read_sheet_cells(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Non-empty cells of each workbook's first sheet, one row per cell."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", "content").mapInPandas(_decode_workbooks, SHEET_CELL_SCHEMA)


def read_workbooks(
    spark: SparkSession,
    paths: str | Sequence[str],
    skip_rows: int = 1,
    name_col: int = 1,
    code_col: int = 2,
) -> DataFrame:
    """Bilateral matrix workbooks in the ``matrix_cells`` layout.

    The first ``skip_rows`` rows are skipped and the next row holds the
    receivers' names; every later row is one sending area with its name and
    code in columns ``name_col`` and ``code_col``. Each row yields one cell
    per receiver column, with NULL text where the workbook left the cell
    empty.

    The decoded cells are checkpointed once (in ``spark.checkpoint.dir``),
    since headers, senders and values all read them. Headers are one row per
    receiver column (a sheet has at most 16,384 columns), so adaptive
    execution measures them small and broadcasts them; sending rows and
    their cells join on (file, row, column), a key with as many values as
    cells.
    """
    storage_root(spark)
    cells = read_sheet_cells(spark, paths).checkpoint(eager=True)
    header_row = skip_rows + 1
    first_receiver = max(name_col, code_col) + 1
    headers = cells.where(
        (F.col("sheet_row") == header_row) & (F.col("sheet_col") >= first_receiver)
    ).select(
        F.col("file_name").alias("__h_file"),
        F.col("sheet_col").alias("__h_col"),
        F.col("cell_text").alias("receiver_header"),
    )
    body = cells.where(F.col("sheet_row") > header_row)
    senders = body.groupBy("file_name", "sheet_row").agg(
        F.max(F.when(F.col("sheet_col") == name_col, F.col("cell_text"))).alias("sender_name"),
        F.max(F.when(F.col("sheet_col") == code_col, F.col("cell_text"))).alias("sender_code"),
    )
    grid = senders.join(headers, senders["file_name"] == headers["__h_file"], "inner").select(
        "file_name", "sheet_row", F.col("__h_col").alias("sheet_col"),
        "sender_name", "sender_code", "receiver_header",
    )
    values = body.where(F.col("sheet_col") >= first_receiver).select(
        F.col("file_name").alias("__v_file"),
        F.col("sheet_row").alias("__v_row"),
        F.col("sheet_col").alias("__v_col"),
        "cell_text",
    )
    joined = grid.join(
        values,
        (grid["file_name"] == values["__v_file"])
        & (grid["sheet_row"] == values["__v_row"])
        & (grid["sheet_col"] == values["__v_col"]),
        "left",
    )
    return joined.select(
        "file_name", "sheet_row", "sheet_col", "sender_name", "sender_code", "receiver_header", "cell_text"
    )


# --- CSV in zip archives ----------------------------------------------------

ARCHIVE_ROW_SCHEMA = "file_name string, line_no bigint, column_index int, header string, value string"


def archive_rows(name: str, content: bytes) -> Iterator[tuple[str, int, int, str, str | None]]:
    """Cells of the first CSV member of a zip archive in long form:
    (archive, line number, column position, header, text). Empty fields
    give NULL."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        member = next(m for m in archive.namelist() if not m.endswith("/"))
        with archive.open(member) as raw:
            reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
            header = next(reader, [])
            for line_no, fields in enumerate(reader, start=2):
                for i, h in enumerate(header):
                    text = fields[i].strip() if i < len(fields) else ""
                    yield name, line_no, i + 1, h.strip(), (text if text not in ("", "NA") else None)


def _decode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_name", "line_no", "column_index", "header", "value"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            chunk: list[tuple] = []
            for row in archive_rows(name, content):
                chunk.append(row)
                if len(chunk) >= BATCH_ROWS:
                    yield pd.DataFrame(chunk, columns=columns)
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=columns)


def read_zipped_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Fields of the CSV table in each zip archive, in long form."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", "content").mapInPandas(_decode_archives, ARCHIVE_ROW_SCHEMA)


# Indicator table headers and the study's names for them.
INDICATOR_KEY_HEADERS = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Indicator Name": "indicator_name",
    "Indicator Code": "indicator_code",
}


def read_indicator_archives(
    spark: SparkSession,
    paths: str | Sequence[str],
    first_year: int = 1960,
    last_year: int = 2019,
) -> DataFrame:
    """Indicator tables from zipped CSV files in the ``indicator_rows``
    layout: the four key columns, ``yr_<year>`` doubles and the trailing
    unnamed column (``trailing_blank``).

    The long-form fields are pivoted back with one conditional aggregate per
    column, grouped by archive and line, so one shuffle with partial
    aggregation rebuilds the rows.
    """
    fields = read_zipped_csv(spark, paths)
    header, value = F.col("header"), F.col("value")
    keys = [F.max(F.when(header == h, value)).alias(c) for h, c in INDICATOR_KEY_HEADERS.items()]
    years = [
        F.max(F.when(header == str(y), value)).alias(f"yr_{y}") for y in range(first_year, last_year + 1)
    ]
    blank = F.max(F.when(header == "", value)).alias("trailing_blank")
    rows = fields.groupBy("file_name", "line_no").agg(*keys, *years, blank)
    return rows.select(
        *INDICATOR_KEY_HEADERS.values(),
        *[parse_decimal(f"yr_{y}").alias(f"yr_{y}") for y in range(first_year, last_year + 1)],
        "trailing_blank",
    )


# --- price survey CSV files -------------------------------------------------

SURVEY_TEXT_COLUMNS = (
    "period", "source_code", "source_name", "destination_code", "destination_name", "firm_name",
    "firm_type", "payment_instrument", "access_point", "speed_actual", "cc2_lcu_code",
    "transparent", "receiving_network_coverage", "pickup_method", "corridor",
)
SURVEY_NUMBER_COLUMNS = (
    "cc2_lcu_amount", "cc2_denomination_amount", "cc2_lcu_fee", "cc2_lcu_fx_rate",
    "cc2_fx_margin", "cc2_total_cost_pct", "inter_lcu_bank_fx",
)
# Positions that one file may use: more than a file of 16 TiB has bytes.
FILE_POSITIONS = 1 << 44


def snake_case(header: str) -> str:
    """``'cc2 total cost %'`` -> ``'cc2_total_cost_pct'``."""
    text = header.strip().lower().replace("%", " pct ")
    return re.sub(r"[^0-9a-z]+", "_", text).strip("_")


def _missing_to_null(name: str):
    """The field without outer spaces and tabs; empty and ``NA`` fields are missing."""
    text = F.trim(F.col(f"`{name}`"), F.lit(" \t"))
    return F.when(~text.isin("", "NA"), text)


CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_PART_SCHEMA = "file_path string, file_name string, place long, opens boolean, closes boolean, text string"


def _row_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of text files, split by split, to the parts of CSV rows in them.

    A part ``opens`` its row, ``closes`` it, or both. ``place`` is the byte at
    which the split starts plus the number of lines before the part.
    """
    names = ["file_path", "file_name", "place", "opens", "closes", "text"]
    split, quoted, lines_before = None, False, 0
    held: list[str] = []  # lines of a row that goes on
    held_place, held_opens = 0, False

    def part(closes: bool) -> tuple:
        return *split[:2], held_place, held_opens, closes, "\n".join(held)

    for batch in batches:
        path, start = batch.column("file_path"), batch.column("start").to_numpy()
        changed = pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False) | (start[1:] != start[:-1])
        limits = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for begin, end in zip(limits[:-1], limits[1:], strict=True):
            if begin == end:
                continue
            parts = []
            own = (path[begin].as_py(), batch.column("file_name")[begin].as_py(), int(start[begin]))
            if own != split:
                if held:
                    parts.append(part(False))
                split, quoted, lines_before = own, batch.column("quoted")[begin].as_py(), 0
                held, held_place, held_opens = [], own[2], False
            text = batch.column("value")[begin:end]
            if own[2] + lines_before == 0:
                # Empty lines before the header do not count, so that its place is 0.
                blank = pc.is_in(text, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
                lines_before = -int(np.argmin(blank))
            after = (np.cumsum(pc.count_substring(text, '"').to_numpy()) + quoted) % 2 == 1
            before = np.append(quoted, after[:-1])
            whole = ~before & ~after
            for i in np.flatnonzero(~whole).tolist():
                if not before[i]:
                    held, held_place, held_opens = [], own[2] + lines_before + i, True
                held.append(text[i].as_py())
                if not after[i]:
                    parts.append(part(True))
                    held = []
            n = int(whole.sum())
            always = pa.array(np.ones(n, bool))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([own[0]] * n, pa.string()), pa.array([own[1]] * n, pa.string()),
                    pa.array(own[2] + lines_before + np.flatnonzero(whole)), always, always,
                    text.filter(pa.array(whole)),
                ],
                names,
            )
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], names)
            quoted = bool(after[-1])
            lines_before += end - begin
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(part(False), strict=True)], names)


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of CSV files as ``text``, without headers, where quoted fields may hold line breaks.

    Files are read in splits, as plain text is. A line starts a row if an even
    number of quotes stands before it in its file, so the quotes of every split
    are counted first. Rows that go on in the next split are put together from
    their parts. Lines end with a line feed, with or without a carriage return.
    ``place`` increases with the row's place in its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), "value",
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file_path").orderBy("start")
    splits = lines.groupBy("file_path", "start").agg(F.sum(quotes).alias("quotes"))
    splits = splits.withColumn("through", F.sum("quotes").over(in_file) % 2 == 1)
    splits = splits.withColumn("quoted", F.lag("through", 1, False).over(in_file)).drop("quotes")

    def parts(of: DataFrame) -> DataFrame:
        marked = lines.join(F.broadcast(of.select("file_path", "start", "quoted")), ["file_path", "start"])
        return marked.select("file_path", "file_name", "start", "quoted", "value").mapInArrow(_row_parts, CSV_PART_SCHEMA)

    whole = parts(splits).where("opens and closes").select("file_name", "place", "text")
    # At most two parts a split.
    crossing = parts(splits.where("quoted or through")).where("not (opens and closes)")
    row = F.last(F.when(F.col("opens"), F.col("place")), ignorenulls=True).over(
        Window.partitionBy("file_path").orderBy("place", "opens")
    )
    joined = crossing.withColumn("row", row).groupBy("file_path", "file_name", "row").agg(
        F.array_sort(F.collect_list(F.struct("place", "opens", "text"))).alias("parts")
    )
    joined = joined.select("file_name", F.col("row").alias("place"), F.array_join("parts.text", "\n").alias("text"))
    rows = whole.unionAll(joined).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    return rows.where("place > 0 and text <> ''")


def read_survey_csv(spark: SparkSession, paths: Sequence[str], line_breaks: bool = False) -> DataFrame:
    """Price survey CSV files in the ``price_quotes`` layout.

    Each file is read on its own, since files may order their columns
    differently, then the files are stacked by column name. Quoted fields may
    hold commas and doubled quotes, and line breaks too if ``line_breaks`` is
    set; then no field may have a quote without being quoted. A path may also be
    a folder with the parts of one file, each with the header. A file's own ``line_no`` and ``file_name`` columns are kept.
    Files without them get both from where their rows lie. ``line_no`` is then
    unique over all files and increases with the file's place in ``paths`` and
    the row's place in its file: a row's place in its split is added to the
    byte at which the split starts, and since every row has a byte or more,
    no later split can reach the same position. Quotes sort in file order by
    it without any shuffle.
    """
    parts = []
    for ordinal, path in enumerate(paths):
        raw = spark.read.options(header=True, inferSchema=False, multiLine=line_breaks, **CSV_OPTIONS).csv(path)
        if line_breaks:
            schema = ", ".join("`" + c.replace("`", "``") + "` string" for c in raw.columns)
            rows = read_csv_rows(spark, path)
            parsed = F.from_csv("text", schema, {"multiLine": "true", **CSV_OPTIONS})
            raw = rows.select(F.col("file_name").alias("__file"), F.col("place").alias("__place"), parsed.alias("__row"))
            raw = raw.select("__file", "__place", "__row.*")
            places = {"file_name": F.col("__file"), "line_no": F.lit(ordinal * FILE_POSITIONS) + F.col("__place")}
        else:
            places = {
                "file_name": F.col("_metadata.file_name"),
                "line_no": (
                    F.lit(ordinal * FILE_POSITIONS)
                    + F.col("_metadata.file_block_start")
                    # The row's place in its partition, which is one split of the file.
                    + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
                ),
            }
        fields = {snake_case(c): _missing_to_null(c) for c in raw.columns if c not in ("__file", "__place")}
        if "line_no" in fields:
            fields["line_no"] = fields["line_no"].cast("long")
        renamed = raw.select(*[value.alias(name) for name, value in (places | fields).items()])
        parts.append(renamed)
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    present = set(stacked.columns)

    def text(c):
        return F.col(c) if c in present else F.lit(None).cast("string")

    return stacked.select(
        "line_no",
        "file_name",
        *[text(c).alias(c) for c in SURVEY_TEXT_COLUMNS[:10]],
        *[(parse_decimal(c) if c in present else F.lit(None).cast("double")).alias(c)
          for c in SURVEY_NUMBER_COLUMNS[:2]],
        text("cc2_lcu_code").alias("cc2_lcu_code"),
        *[(parse_decimal(c) if c in present else F.lit(None).cast("double")).alias(c)
          for c in SURVEY_NUMBER_COLUMNS[2:]],
        *[text(c).alias(c) for c in SURVEY_TEXT_COLUMNS[11:]],
    )
