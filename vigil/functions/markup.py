"""Markup repair and field extraction from XML text columns.

Spark's ``xpath`` functions parse the text on every call and fail on
malformed input, so text is repaired first (bare ampersands escaped,
namespace prefixes and declarations removed, control characters dropped)
and then checked: a field of text that is still not well formed is NULL
rather than an error.
"""

from __future__ import annotations

from collections.abc import Mapping
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from vigil.functions.dates import parse_first

# An ampersand that does not start an entity or character reference.
BARE_AMPERSAND = r"&(?![A-Za-z][A-Za-z0-9]*;|#[0-9]+;|#x[0-9A-Fa-f]+;)"
# Characters XML 1.0 does not allow (C0 controls other than tab, newline, return).
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def repair_markup(text: Column) -> Column:
    """Escape bare ``&``, drop namespace declarations and prefixes, and
    remove characters XML does not allow."""
    t = F.regexp_replace(text, CONTROL_CHARS, "")
    t = F.regexp_replace(t, BARE_AMPERSAND, "&amp;")
    t = F.regexp_replace(t, r"\s+xmlns(:\w+)?=\"[^\"]*\"", "")
    t = F.regexp_replace(t, r"<(/?)[A-Za-z_][\w.-]*:", "<$1")
    return t


def well_formed(text: Column) -> Column:
    """True when the text parses as XML (checked through ``from_xml`` with a
    corrupt-record column, which never fails the job)."""
    parsed = F.from_xml(text, "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt",
                                                  "mode": "PERMISSIVE", "rowTag": "x"})
    return text.isNotNull() & parsed.getField("_corrupt").isNull()


def extract_xml_fields(df: DataFrame, col: str, fields: Mapping[str, str],
                       lists: Mapping[str, str] | None = None) -> DataFrame:
    """Add one column per ``name -> xpath`` (first text value, NULL when absent)
    and one array column per ``name -> xpath`` in ``lists`` (all values),
    read from the repaired text of ``col``."""
    fixed = repair_markup(F.col(col))
    ok = well_formed(fixed)
    out = df.withColumn("_xml", fixed).withColumn("_ok", ok)
    for name, path in fields.items():
        v = F.xpath_string(F.col("_xml"), F.lit(path))
        out = out.withColumn(name, F.when(F.col("_ok") & (v != ""), v))
    for name, path in (lists or {}).items():
        out = out.withColumn(name, F.when(F.col("_ok"), F.xpath(F.col("_xml"), F.lit(path))))
    return out.drop("_xml", "_ok")


class DetailTable(HTMLParser):
    """Reads the rows of a page's tables as pairs of a header cell and the cell behind it.

    A cell's text is all text inside it, with tags and line breaks as spaces. Cells and rows
    end where the next one starts, closed or not. The first value of a repeated header counts.
    """

    def __init__(self, html: str):
        super().__init__()
        self.fields: dict[str, str] = {}
        self.tables: list[dict[str, list[str]]] = [{}]  # cells of the open row of each open table
        self.open: list[list[str] | None] = [None]
        self.feed(html)
        self.close()
        while self.tables:
            self._end_row()
            self.tables.pop()
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table":
            self.tables.append({})
            self.open.append(None)
        elif tag == "tr":
            self._end_row()
        elif tag in ("th", "td"):
            cell: list[str] = []
            self.tables[-1].setdefault(tag, cell)
            self.open[-1] = cell
        self._space()

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and len(self.tables) > 1:
            self._end_row()
            self.tables.pop()
            self.open.pop()
        elif tag == "tr":
            self._end_row()
        elif tag in ("th", "td"):
            self.open[-1] = None
        self._space()

    def handle_data(self, data: str) -> None:
        for cell in self.open:  # a cell also holds the text of tables inside it
            if cell is not None:
                cell.append(data)

    def _space(self) -> None:
        self.handle_data(" ")

    def _end_row(self) -> None:
        row = self.tables[-1]
        if len(row) == 2:
            head, value = (" ".join("".join(row[tag]).split()) for tag in ("th", "td"))
            self.fields.setdefault(head, value)
        self.tables[-1], self.open[-1] = {}, None


@F.arrow_udf(MapType(StringType(), StringType()))
def page_fields(html: pa.Array) -> pa.Array:
    """A stored detail page's header and cell texts as a map (``Recall Number -> Z-1234-2020``)."""
    return pa.array([None if page is None else list(DetailTable(page).fields.items()) for page in html.to_pylist()],
                    pa.map_(pa.string(), pa.string()))


def terminated_date(status: Column) -> Column:
    """The date of a ``Terminated on <date>`` status, in digits or with the month's name, else NULL."""
    return parse_first(F.regexp_extract(status, r"Terminated on\s+(\d{1,2}/\d{1,2}/\d{4}|\w+ \d{1,2}, \d{4})", 1),
                       ["MM/dd/yyyy", "MMMM d, yyyy"])


def first_scanned_barcode(df: DataFrame, col: str = "xml", kind: str = "EAN-13") -> DataFrame:
    """From stored barcode scanner reports, the first symbol of ``kind`` per
    scanned image: ``(label_id, barcode, quality)``. The label id is the
    image file name without its extension."""
    fixed = repair_markup(F.col(col))
    ok = well_formed(fixed)
    href = F.xpath_string(fixed, F.lit("//source/@href"))
    types = F.xpath(fixed, F.lit("//symbol/@type"))
    data = F.xpath(fixed, F.lit("//symbol/data/text()"))
    quality = F.xpath(fixed, F.lit("//symbol/@quality"))
    pick = F.array_position(types, F.lit(kind))
    out = df.select(
        F.when(ok, F.regexp_extract(href, r"([^/]+?)(\.[^./]*)?$", 1)).alias("label_id"),
        F.when(ok & (pick > 0), F.element_at(data, pick.cast("int"))).alias("barcode"),
        F.when(ok & (pick > 0), F.element_at(quality, pick.cast("int")).cast("int")).alias("quality"))
    return out.where(F.col("barcode").isNotNull())
