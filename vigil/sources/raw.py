"""Readers for raw regulatory extracts.

Every reader declares string columns instead of inferring types, since codes
and dates are text whose leading zeros matter. Readers are plain
``spark.read`` calls plus column expressions, so splitting files, pruning
columns and pushing filters stay with Spark. Where a file must be seen whole
(a JSON document, an archive, a report with a preamble) one file is one task,
and the work inside it is bounded by that file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from every raw text value: NUL and the byte order mark.
STRIP_CHARS = "\u0000\ufeff"


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def strip_control(col: Column) -> Column:
    """Remove NUL and byte order marks."""
    return F.translate(col, STRIP_CHARS, "")


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = ",",
                   names: Sequence[str] | None = None, header: bool = True,
                   quote: str | None = '"', escape: str = '"', multiline: bool = False,
                   encoding: str = "UTF-8") -> DataFrame:
    """Comma, pipe or tab separated text as string columns.

    ``quote=None`` turns quoting off (pipe files whose text holds stray
    quotes); ``escape='"'`` reads doubled quotes inside quoted values.
    ``names`` gives the columns when the file has no header, or renames the
    header's columns in order. NUL characters and byte order marks are removed.
    """
    reader = (spark.read.option("sep", sep).option("header", header).option("escape", escape)
              .option("multiLine", multiline).option("encoding", encoding)
              .option("inferSchema", False).option("mode", "PERMISSIVE"))
    reader = reader.option("quote", "" if quote is None else quote)
    if names is not None and not header:
        reader = reader.schema(string_schema(names))
    df = reader.csv(paths)
    if names is not None and header:
        df = df.toDF(*names)
    return df.select(*[strip_control(F.col(f"`{c}`")).alias(c.lstrip(STRIP_CHARS)) for c in df.columns])


def read_lines(spark: SparkSession, paths: str | list[str], with_file: bool = False) -> DataFrame:
    """One right-trimmed row per line (``line``), optionally with the file path."""
    df = spark.read.text(paths)
    cols = [F.regexp_replace(strip_control(F.col("value")), r"\s+$", "").alias("line")]
    if with_file:
        cols.insert(0, F.col("_metadata.file_path").alias("file_path"))
    return df.select(*cols)


def read_json_lines(spark: SparkSession, paths: str | list[str], schema: T.StructType | str
                    ) -> DataFrame:
    """One document per line with a declared schema.

    The last column, ``malformed_line``, is NULL or the text of a line that is
    no document of this schema.
    """
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    checked = T.StructType([*fields.fields, T.StructField("malformed_line", T.StringType())])
    return (spark.read.schema(checked).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "malformed_line").json(paths))


def read_json_entries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A JSON object (key -> value) or a JSON list (position -> value) per
    file, as ``(file_path, key, value)`` rows with the value as JSON text."""
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.trim("value").alias("doc"))
    as_map = F.from_json(F.col("doc"), "map<string,string>")
    as_list = F.from_json(F.col("doc"), "array<string>")
    entries = F.when(F.col("doc").startswith("["),
                     F.map_from_arrays(F.transform(as_list, lambda value, i: i.cast("string")), as_list)
                     ).otherwise(as_map)
    return files.select("file_path", F.explode(entries).alias("key", "value"))


def read_xml_records(spark: SparkSession, paths: str | list[str], row_tag: str,
                     schema: T.StructType | str | None = None) -> DataFrame:
    """Each ``row_tag`` element becomes a record. With a schema, repeated
    children declared as arrays are always lists; without one, every value
    is read as text."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.load(paths)


def read_files(spark: SparkSession, folder: str, glob: str = "*", kind_pattern: str | None = None,
               skip_pattern: str | None = None) -> DataFrame:
    """One row per non-empty file: path, size, modification time and, when
    ``kind_pattern`` is given, its first group matched on the path (a table
    kind or a quarter). Files whose name matches ``skip_pattern`` are left
    out. File contents are not read unless ``content`` is selected."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
          .option("recursiveFileLookup", True).load(folder).where(F.col("length") > 0))
    if skip_pattern:
        df = df.where(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(skip_pattern))
    if kind_pattern:
        df = df.withColumn("kind", F.regexp_extract("path", kind_pattern, 1))
    return df


ARCHIVE_MEMBERS = T.StructType([T.StructField("archive", T.StringType()),
                                T.StructField("member", T.StringType()),
                                T.StructField("content", T.BinaryType())])


def expand_archives(files: DataFrame, member_glob: str = "*") -> DataFrame:
    """Zip archives (also zips inside zips, at any depth, and gzip files) as member
    rows ``(archive, member, content)``. Each archive is opened inside one task,
    which passes its members on one at a time."""
    def expand(batches):
        import fnmatch
        import gzip
        import io
        import zipfile

        import pyarrow as pa

        def members(name, data):
            if data[:2] == b"PK":
                with zipfile.ZipFile(io.BytesIO(data)) as z:
                    for info in z.infolist():
                        if not info.is_dir():
                            yield from members(info.filename, z.read(info))
            elif data[:2] == b"\x1f\x8b":
                yield name, gzip.decompress(data)
            else:
                yield name, data

        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for name, data in members(path, content):
                    if fnmatch.fnmatch(name.rsplit("/", 1)[-1], member_glob):
                        yield pa.record_batch({"archive": pa.array([path], pa.string()),
                                               "member": pa.array([name], pa.string()),
                                               "content": pa.array([data], pa.binary())})

    return files.select("path", "content").mapInArrow(expand, ARCHIVE_MEMBERS)


def decode_text(col: Column, charset: str = "ISO-8859-1") -> Column:
    """Bytes in a legacy charset as text; undecodable bytes are dropped."""
    if charset.upper() in ("UTF-8", "UTF8"):
        return F.regexp_replace(F.make_valid_utf8(col.cast("string")), "\uFFFD", "")
    return F.regexp_replace(F.decode(col, charset), "\uFFFD", "")


def read_reports(spark: SparkSession, paths: str | list[str], skip_rows: int,
                 aliases: dict[str, str], columns: Sequence[str]) -> DataFrame:
    """Yearly comma separated reports with ``skip_rows`` preamble lines and
    header names that drift between years, as one table of ``columns``.

    Each file's header is read from the file itself; ``aliases`` maps every
    known header spelling (compared upper-cased and trimmed) to a column.
    Where several headers of a file map to one column, the first counts.
    Values are parsed with Spark's CSV parser, so quoted commas stay inside.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.split(F.regexp_replace(strip_control(F.col("value")), "\r\n", "\n"), "\n").alias("lines"))
    header = F.get(F.col("lines"), skip_rows)
    # No header has more columns than the one with most commas.
    width = files.select(F.max(F.size(F.split(header, ",")))).first()[0] or 1
    wide = ", ".join(f"_c{i} string" for i in range(width))
    alias_map = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k.strip().upper()), F.lit(v))])
    header_cols = F.from_csv(header, wide)
    header_names = F.array(*[F.coalesce(alias_map[F.upper(F.trim(header_cols.getField(f"_c{i}")))],
                                        F.lit(f"_unknown{i}")) for i in range(width)])
    body = files.select("file_path", header_names.alias("_names"),
                        F.posexplode(F.slice("lines", skip_rows + 2, 1 << 30)).alias("_pos", "_line"))
    body = body.where(F.trim("_line") != "")
    parsed = F.from_csv(F.col("_line"), wide)
    values = F.array(*[parsed.getField(f"_c{i}") for i in range(width)])
    return body.select("file_path", (F.col("_pos") + skip_rows + 2).alias("line_no"),
                       *[F.get(values, F.array_position("_names", c).cast("int") - 1).alias(c) for c in columns])


# Object store access log line: owner bucket [time] ip requester id operation key
# "request-uri" status error bytes object-size total turnaround "referer" "user-agent" ...
OBJECT_LOG_PATTERN = (r'^\S+ \S+ \[(\d{2}/\w{3}/\d{4}):(\d{2}:\d{2}:\d{2}) [^\]]*\] \S+ \S+ \S+ \S+ \S+ '
                      r'"(\S+) (\S+)[^"]*" (\d{3}) \S+ (\S+) \S+ \S+ \S+ "[^"]*" "([^"]*)"')


def read_access_logs(spark: SparkSession, paths: str | list[str], kind: str) -> DataFrame:
    """Download logs as ``date, time, method, path, status, bytes, user_agent``.

    ``kind='cdn'``: tab separated with ``#`` header lines (date, time, edge,
    bytes, ip, method, host, uri, status, referer, user agent, ...).
    ``kind='object_store'``: space separated server access log lines; one of
    another form has only ``malformed_line``, which is NULL for all others.
    """
    if kind == "cdn":
        df = (spark.read.option("sep", "\t").option("comment", "#").option("header", False)
              .option("inferSchema", False).csv(paths))
        return df.select(F.col("_c0").alias("date"), F.col("_c1").alias("time"),
                         F.col("_c5").alias("method"), F.col("_c7").alias("path"),
                         F.col("_c8").alias("status"), F.col("_c3").alias("bytes"),
                         F.url_decode(F.col("_c10")).alias("user_agent"),
                         F.lit(None).cast("string").alias("malformed_line"))
    if kind == "object_store":
        lines = spark.read.text(paths).select(F.col("value").alias("l"))
        matches = F.col("l").rlike(OBJECT_LOG_PATTERN)
        parts = [F.when(matches, F.regexp_extract("l", OBJECT_LOG_PATTERN, i)) for i in range(1, 8)]
        day = F.date_format(F.to_date(parts[0], "dd/MMM/yyyy"), "yyyy-MM-dd")
        return lines.select(
            day.alias("date"), parts[1].alias("time"), parts[2].alias("method"),
            parts[3].alias("path"), parts[4].alias("status"),
            F.when(parts[5] != "-", parts[5]).alias("bytes"), parts[6].alias("user_agent"),
            F.when(~matches, F.col("l")).alias("malformed_line"))
    raise ValueError("kind must be 'cdn' or 'object_store'")


def harvest_links(pages: DataFrame, html_col: str, pattern: str, exclude: str | None = None
                  ) -> DataFrame:
    """Distinct values matched by ``pattern`` (its first group) in stored
    pages, such as archive links or record ids; ``exclude`` drops matches."""
    found = pages.select(F.explode(F.regexp_extract_all(F.col(html_col), F.lit(pattern), 1)).alias("link"))
    if exclude:
        found = found.where(~F.col("link").rlike(exclude))
    return found.where(F.col("link") != "").distinct()
