"""Typed, lazily read source tables.

``Sources`` reads each of the ten tables on first use, casts every column to its
declared type (unparseable values become null) and removes re-exported copies of
fact rows.  Reading is lazy: a query touching three tables reads three files, and
only the columns it uses reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import ROW_KEYS, SCHEMAS, USED_COLUMNS


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast each declared column with ``try_cast``
    (a bad value becomes null instead of failing).  Fails if a column is missing."""
    if missing := [f.name for f in schema.fields if f.name not in df.columns]:
        raise ValueError(f"source table lacks the columns {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        source = df.schema[field.name].dataType
        col = F.col(field.name)
        if source == field.dataType:
            cols.append(col)
        elif isinstance(source, T.StringType):
            cols.append(F.trim(col).try_cast(field.dataType).alias(field.name)
                        if not isinstance(field.dataType, T.StringType) else col)
        else:
            cols.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def csv_options(name: str) -> dict[str, object]:
    """Reader options of a table's CSV files.  Only reviews have free text with line
    breaks; the files of all other tables can be split over tasks."""
    return {"header": True, "encoding": "UTF-8", "escape": '"', "multiLine": name == "reviews"}


def named_by_header(df: DataFrame) -> DataFrame:
    """Clean column names: a byte-order mark at the start of a file sticks to the first."""
    return df.toDF(*[c.lstrip("\ufeff").strip() for c in df.columns])


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table (``<source_dir>/<name>.<fmt>``, a file or a folder) with
    its declared schema.  CSV is read with a header and every field as text, then
    parsed; Parquet keeps its own types where they already match."""
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        raw = named_by_header(spark.read.options(**csv_options(name)).csv(path))
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported source format: {fmt!r}")
    return typed(raw, SCHEMAS[name])


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """Keep one row of each group of copies of a fact table, over the columns the
    analytics use (see ``USED_COLUMNS``).  Other tables are returned as is."""
    cols = USED_COLUMNS.get(name)
    return df.select(*cols).distinct() if cols else df


class Sources:
    """The ten source tables of one folder, typed and free of copied rows.

    Fact tables expose the columns the analytics use; ``raw`` gives every column.

    ``deduplicated=True`` states that the folder already holds clean typed tables
    (as written by ``load_sources``), so copies are not searched for again.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 deduplicated: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.deduplicated = deduplicated

    def raw(self, name: str) -> DataFrame:
        """The table as stored, typed, copies included."""
        return read_table(self.spark, self.source_dir, name, self.fmt)

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTRS[name])

    def with_columns(self, name: str, extra: tuple[str, ...]) -> DataFrame:
        """A fact table free of copies, with ``extra`` columns beyond the usual ones."""
        return self.only(name, *dict.fromkeys([*USED_COLUMNS[name], *extra]))

    def only(self, name: str, *columns: str) -> DataFrame:
        """A fact table free of copies, with its row key and ``columns`` alone: no other
        column is read or shuffled."""
        df = self.raw(name).select(*dict.fromkeys([*ROW_KEYS[name], *columns]))
        return df if self.deduplicated else df.distinct()

    def _clean(self, name: str) -> DataFrame:
        df = self.raw(name)
        if self.deduplicated:
            cols = USED_COLUMNS.get(name)
            return df.select(*cols) if cols else df
        return drop_copies(df, name)

    @cached_property
    def states(self) -> DataFrame:
        return self._clean("state_codes")

    @cached_property
    def categories(self) -> DataFrame:
        return self._clean("category_names")

    @cached_property
    def shoppers(self) -> DataFrame:
        return self._clean("shoppers")

    @cached_property
    def merchants(self) -> DataFrame:
        return self._clean("merchants")

    @cached_property
    def products(self) -> DataFrame:
        return self._clean("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self._clean("shop_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self._clean("order_lines")

    @cached_property
    def payments(self) -> DataFrame:
        return self._clean("payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._clean("reviews")

    @cached_property
    def geo_points(self) -> DataFrame:
        return self._clean("geo_points")


_ATTRS = {
    "state_codes": "states", "category_names": "categories", "shoppers": "shoppers",
    "merchants": "merchants", "products": "products", "shop_orders": "orders",
    "order_lines": "lines", "payments": "payments", "reviews": "reviews",
    "geo_points": "geo_points",
}


def load_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                deduplicated: bool = False) -> Sources:
    """The ten source tables of ``source_dir`` (CSV with a header, or Parquet), typed
    and free of copied rows; each is read lazily on first use."""
    return Sources(spark, source_dir, fmt, deduplicated)
