"""Sales files received as text: parsing by format into records and typed sales lines.

Each row of a feed table holds one whole file (``body``) and its ``format``.  The
parsing stays inside the JVM with Spark's own parsers:

* csv  - records are cut out with one regular expression that keeps quoted fields
  (with commas, doubled quotes and line breaks) intact, then ``from_csv`` splits
  fields with RFC 4180 quoting; the header names say which field is which.
* tsv  - non-empty lines, split by ``from_csv`` with tabs and quoting off.
* json - ``from_json`` of the whole array.
* jsonl- ``from_json`` per non-empty line; a line that does not parse is kept as an
  unreadable record.
* xml  - ``from_xml`` of the ``SalesBatch`` root into its list of ``SalesItem``.

Files are independent, so the work spreads over tasks file by file; the only shuffle
is the one that drops repeated deliveries of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["OrderID", "ProductID", "ProductName", "UnitPrice", "Quantity", "Discount"]
ITEM_TYPE = "struct<" + ",".join(f"{f}:string" for f in FIELDS) + ">"
# Tokens that mean "no value" in delimited and JSON files.
MISSING_TOKENS = ["NA", "N/A", "null", "NaN", ""]

# One CSV record: runs of unquoted characters (no line break) or quoted fields, where a
# quoted field may hold anything except a lone quote ("" is an escaped quote) and ends its
# field.  A quote that no such field begins with belongs to a damaged record, which ends with its line.
CSV_RECORD = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+"(?=[,\r\n]|$)|"[^"\r\n]*+)++'
TSV_RECORD = r"[^\r\n]+"

_POSITIONAL = ", ".join(f"_c{i} string" for i in range(len(FIELDS))) + ", _bad string"
_JSON_ITEM = ", ".join(f"{f} string" for f in FIELDS)


def first_delivery_ids(feeds: DataFrame) -> DataFrame:
    """(file_name, _digest, feed_id, received_at) of the earliest delivery (lowest
    received_at, then lowest feed_id) of each distinct (file_name, body).

    Bodies are compared through a SHA-256 digest, so only narrow columns are grouped
    and shuffled."""
    narrow = feeds.select("feed_id", "file_name", "received_at", F.sha2(F.col("body"), 256).alias("_digest"))
    return narrow.groupBy("file_name", "_digest").agg(
        F.min_by(F.struct("feed_id", "received_at"), F.struct("received_at", "feed_id")).alias("_first")) \
        .select("file_name", "_digest", "_first.feed_id", "_first.received_at")


def first_deliveries(feeds: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The feed rows of the first deliveries (or of the given ``ids`` rows).

    A semi-join on feed_id: when the id list turns out small at run time, adaptive
    execution broadcasts it and the bodies are never shuffled."""
    keep = (ids if ids is not None else first_delivery_ids(feeds)).select("feed_id")
    return feeds.join(keep, "feed_id", "left_semi")


def _positional(record: Column, sep: str, quoted: bool) -> Column:
    opts = {"sep": sep, "columnNameOfCorruptRecord": "_bad", "mode": "PERMISSIVE"}
    if quoted:
        opts.update({"quote": '"', "escape": '"'})
    else:
        opts.update({"quote": "\u0000"})
    return F.from_csv(record, _POSITIONAL, opts)


RECORD_COLUMNS = ["feed_id", "file_name", "format", "record_no", "_ok", *FIELDS, "raw"]


def _delimited(feeds: DataFrame, sep: str, quoted: bool) -> DataFrame:
    pattern = CSV_RECORD if quoted else TSV_RECORD
    recs = feeds.select("feed_id", "file_name", "format",
                        F.regexp_extract_all("body", F.lit(pattern), 0).alias("_recs"))
    header = _positional(F.col("_recs")[0], sep, quoted)
    names = F.array(*[header[f"_c{i}"] for i in range(len(FIELDS))])
    rows = recs.select("feed_id", "file_name", "format", names.alias("_names"),
                       F.posexplode(F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))))
                       .alias("_pos", "_text"))
    parsed = rows.withColumn("_p", _positional(F.col("_text"), sep, quoted))
    values = F.array(*[F.col(f"_p._c{i}") for i in range(len(FIELDS))])
    balanced = (F.length("_text") - F.length(F.replace("_text", F.lit('"'), F.lit("")))) % 2 == 0
    return parsed.select(
        "feed_id", "file_name", "format", (F.col("_pos") + 1).cast("int").alias("record_no"),
        (F.col("_p._bad").isNull() & (balanced if quoted else F.lit(True))).alias("_ok"),
        *[F.element_at(values, F.array_position(F.col("_names"), F.lit(f)).cast("int")).alias(f) for f in FIELDS],
        F.col("_text").alias("raw"))


def _unreadable(feeds: DataFrame, raw: Column) -> DataFrame:
    """One unreadable record standing for a whole file."""
    return feeds.select("feed_id", "file_name", "format", F.lit(1).cast("int").alias("record_no"), F.lit(False).alias("_ok"),
                        *[F.lit(None).cast("string").alias(f) for f in FIELDS], raw.alias("raw"))


def _json_array(feeds: DataFrame) -> DataFrame:
    """Elements are taken as text first, so a bad one doesn't spoil the others."""
    parsed = feeds.select("feed_id", "file_name", "format", F.from_json("body", "array<string>").alias("_items"))
    good = parsed.filter(F.col("_items").isNotNull()).select(
        "feed_id", "file_name", "format", F.posexplode("_items").alias("_pos", "_text"))
    good = good.withColumn("_p", F.from_json("_text", f"{_JSON_ITEM}, _bad string", {"columnNameOfCorruptRecord": "_bad"}))
    good = good.select("feed_id", "file_name", "format", (F.col("_pos") + 1).cast("int").alias("record_no"),
                       (F.col("_text").startswith("{") & F.col("_p._bad").isNull()).alias("_ok"),
                       *[F.col(f"_p.{f}").alias(f) for f in FIELDS], F.col("_text").alias("raw"))
    good = good.withColumn("_ok", F.coalesce("_ok", F.lit(False)))
    return good.unionByName(_unreadable(parsed.filter(F.col("_items").isNull()), F.lit(None).cast("string")))


def _json_lines(feeds: DataFrame) -> DataFrame:
    lines = F.filter(F.split(F.col("body"), r"\r?\n"), lambda s: F.trim(s) != F.lit(""))
    rows = feeds.select("feed_id", "file_name", "format", F.posexplode(lines).alias("_pos", "_text"))
    parsed = rows.withColumn("_p", F.from_json("_text", f"{_JSON_ITEM}, _bad string",
                                               {"columnNameOfCorruptRecord": "_bad"}))
    return parsed.select("feed_id", "file_name", "format", (F.col("_pos") + 1).cast("int").alias("record_no"),
                         (F.col("_p").isNotNull() & F.col("_p._bad").isNull()).alias("_ok"),
                         *[F.col(f"_p.{f}").alias(f) for f in FIELDS], F.col("_text").alias("raw"))


def xml_items(body: Column | str = "body") -> Column:
    """The SalesItem records under SalesBatch, in document order; text exactly as
    written with entities decoded; an empty list when there are none."""
    parsed = F.from_xml(F.col(body) if isinstance(body, str) else body,
                        f"SalesItem array<{ITEM_TYPE}>", {"ignoreSurroundingSpaces": "false"})
    return F.coalesce(parsed["SalesItem"], F.array().cast(f"array<{ITEM_TYPE}>"))


def _xml(feeds: DataFrame) -> DataFrame:
    """A damaged file gives one unreadable record instead of none."""
    whole = F.from_xml("body", f"SalesItem array<{ITEM_TYPE}>, _bad string",
                       {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_bad"})
    checked = feeds.withColumn("_damaged", whole.isNull() | whole["_bad"].isNotNull())
    rows = checked.filter(~F.col("_damaged")).select(
        "feed_id", "file_name", "format", F.posexplode(xml_items()).alias("_pos", "item"))
    good = rows.select("feed_id", "file_name", "format", (F.col("_pos") + 1).cast("int").alias("record_no"),
                       F.col("item").isNotNull().alias("_ok"), *[F.col(f"item.{f}").alias(f) for f in FIELDS],
                       F.to_json("item").alias("raw"))
    return good.unionByName(_unreadable(checked.filter("_damaged"), F.col("body")))


def parse_records(feeds: DataFrame) -> DataFrame:
    """(feed_id, file_name, format, record_no, _ok, six fields as text, raw) for every
    record of every file; ``_ok`` is false for an unreadable record."""
    fmt = F.lower(F.col("format"))
    parts = [
        _delimited(feeds.filter(fmt == "csv"), ",", True),
        _delimited(feeds.filter(fmt == "tsv"), "\t", False),
        _json_array(feeds.filter(fmt == "json")),
        _json_lines(feeds.filter(fmt == "jsonl")),
        _xml(feeds.filter(fmt == "xml")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing_to_null(c: Column) -> Column:
    return F.when(~c.isin(*MISSING_TOKENS), c)


def _integral(text: Column, to: str) -> tuple[Column, Column]:
    """(value, ok): an integer written as digits (or as a whole decimal) that fits the type."""
    dec = text.try_cast("decimal(38,6)")
    value = F.when(dec == F.floor(dec), dec.try_cast(to))
    return value, text.isNull() | value.isNotNull()


def _real(text: Column) -> tuple[Column, Column]:
    val = text.try_cast("double")
    return val, text.isNull() | val.isNotNull()


def typed_lines(records: DataFrame) -> DataFrame:
    """Typed sales lines plus a ``reject_reason`` (``unreadable`` or ``not_a_number``)."""
    t = {f: _missing_to_null(F.col(f)) for f in FIELDS}
    order_id, ok1 = _integral(t["OrderID"], "bigint")
    product_id, ok2 = _integral(t["ProductID"], "bigint")
    unit_price, ok3 = _real(t["UnitPrice"])
    quantity, ok4 = _integral(t["Quantity"], "int")
    discount, ok5 = _real(t["Discount"])
    numbers_ok = ok1 & ok2 & ok3 & ok4 & ok5
    reason = (F.when(~F.col("_ok"), F.lit("unreadable"))
              .when(~numbers_ok, F.lit("not_a_number")))
    return records.select(
        "feed_id", "file_name", "format", "record_no",
        order_id.alias("order_id"), product_id.alias("product_id"),
        t["ProductName"].alias("product_name"), unit_price.alias("unit_price"),
        quantity.alias("quantity"), discount.alias("discount"),
        reason.alias("reject_reason"), "raw")


LINE_COLUMNS = ["feed_id", "file_name", "format", "record_no", "order_id", "product_id",
                "product_name", "unit_price", "quantity", "discount"]


QUARANTINE_COLUMNS = ["feed_id", "file_name", "format", "record_no", "reject_reason", "raw"]
STATUS = "status"


def sales_records(feeds: DataFrame, already_first: bool = False) -> DataFrame:
    """Every record of the first delivery of every file, typed, with ``status`` = ``ok``
    or ``quarantined`` (and the reason and raw text of quarantined ones).

    Writing this once, partitioned by status, splits good lines from quarantined records
    in a single pass; filtering on the reason instead would push the whole parse into
    each filter and run it again.
    """
    typed = typed_lines(parse_records(feeds if already_first else first_deliveries(feeds)))
    return typed.withColumn(STATUS, F.when(F.col("reject_reason").isNull(), F.lit("ok"))
                            .otherwise(F.lit("quarantined")))


def write_sales_records(feeds: DataFrame, path: str, already_first: bool = False) -> None:
    sales_records(feeds, already_first).write.mode("overwrite").partitionBy(STATUS).parquet(path)


def read_lines(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(STATUS) == "ok").select(*LINE_COLUMNS)


def read_quarantine(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(STATUS) == "quarantined").select(*QUARANTINE_COLUMNS)


def csv_text_records(feeds: DataFrame) -> DataFrame:
    """Every record of every csv file as text (quotes removed, missing tokens NULL),
    under the header's field names; repeated deliveries are all read."""
    recs = _delimited(feeds.filter(F.lower(F.col("format")) == "csv"), ",", True)
    return recs.select("feed_id", "record_no", *[_missing_to_null(F.col(f)).alias(f) for f in FIELDS])


def xml_nested(feeds: DataFrame) -> DataFrame:
    """Each xml file as one row holding its list of sales items."""
    return feeds.filter(F.lower(F.col("format")) == "xml") \
        .select("feed_id", xml_items().alias("items"))


def xml_second_order_id(feeds: DataFrame) -> DataFrame:
    """OrderID text of the second SalesItem of each xml file (NULL when absent)."""
    return feeds.filter(F.lower(F.col("format")) == "xml") \
        .select("feed_id", F.get(xml_items(), 1)["OrderID"].alias("order_id"))


REJECT_REASONS = ["not_a_number", "unreadable"]


def quarantine_summary(feeds: DataFrame) -> DataFrame:
    """Quarantined records of the first deliveries per format and reason, with the
    number of files they came from.

    Counted with conditional aggregates rather than a filter: a filter on the reason
    would be pushed below the projection and repeat the whole parse inside it.
    """
    recs = sales_records(feeds)
    per_file = recs.groupBy("format", "feed_id").agg(
        *[F.count(F.when(F.col("reject_reason") == F.lit(r), 1)).alias(r) for r in REJECT_REASONS])
    aggs = []
    for r in REJECT_REASONS:
        aggs += [F.sum(r).alias(f"{r}__records"), F.count(F.when(F.col(r) > 0, 1)).alias(f"{r}__files")]
    per_format = per_file.groupBy("format").agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(r).alias("reject_reason"),
                                       F.col(f"{r}__records").cast("long").alias("records"),
                                       F.col(f"{r}__files").alias("files")) for r in REJECT_REASONS]))
    return (per_format.select("format", rows).filter(F.col("records") > 0)
            .orderBy("format", "reject_reason"))
