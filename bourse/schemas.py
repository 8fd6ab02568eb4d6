"""Declared schemas of the landed inputs and of the typed tables."""

from pyspark.sql import types as T

# The eight positional CSV fields of a price line, in file order.
PRICE_FIELDS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]

# Numeric price fields, in the order that parse errors are reported.
PRICE_NUMBERS = ["open", "high", "low", "close", "adj_close", "volume"]

# The header line every price file starts with, field by field.
PRICE_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume", "Stock"]

# Series order within a ticker: date, then the values, NaN above numbers.
SERIES_ORDER = ["date", "open", "high", "low", "close", "adj_close", "volume"]

RAW_PRICE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in PRICE_FIELDS])

BAR_COLUMNS = ["ticker", "date", *PRICE_NUMBERS]

# One asset-metadata record as documented: text fields, three numbers and an
# integer head count. Declared so that one odd value nulls only itself.
ASSET_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("ceo", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("extraction_date", T.StringType()),
        T.StructField("figi", T.StringType()),
        T.StructField("growth", T.DoubleType()),
        T.StructField("industry", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("num_employees", T.LongType()),
        T.StructField("original_type", T.StringType()),
        T.StructField("phone_no", T.StringType()),
        T.StructField("price_earning_ratio", T.DoubleType()),
        T.StructField("sector", T.StringType()),
        T.StructField("style", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("yield", T.DoubleType()),
    ]
)

ASSET_FILE_SCHEMA = T.ArrayType(ASSET_RECORD_SCHEMA)

# Output order of a scanned record.
ASSET_RECORD_COLUMNS = [
    "symbol", "isin", "figi", "name", "description", "industry", "sector",
    "price_earning_ratio", "growth", "address", "ceo", "extraction_date",
    "original_type", "phone_no", "style", "website", "num_employees", "yield",
]

# The nine fields the screen uses.
ASSET_PROJECTED_COLUMNS = [
    "symbol", "isin", "figi", "name", "description", "industry", "sector",
    "price_earning_ratio", "growth",
]

RANKING_COLUMNS = [
    "rank", "ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio",
]

# A landed price line as stored: landing id, source file, landing time, then
# the eight CSV fields as text.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        *[T.StructField(f, T.StringType()) for f in PRICE_FIELDS],
    ]
)
