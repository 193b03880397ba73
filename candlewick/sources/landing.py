"""Landing feeds: the four landed JSON feeds as stored record tables, and their typed reads.

A landing table holds one row per record of a landed response with src_file, src_pos
and landed_at. The readers here give each feed its warehouse names and types; every
reader counts a record delivered twice once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.numbers import read_double, read_int, round_half_even_long
from candlewick.functions.text import split_exchanges
from candlewick.functions.time import batch_date_of, parse_published, request_window
from candlewick.operators.cleaning import distinct_records
from candlewick.session import path_exists, use_utc


@dataclass(frozen=True)
class Feeds:
    """The four landing tables of one load."""

    market_hours: DataFrame
    company_listings: DataFrame
    ohlc_feed: DataFrame
    news_feed: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.market_hours.sparkSession


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scans one landing table with its declared schema."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(path)


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The four landing tables stored as NAME.parquet in one folder."""
    use_utc(spark)
    folder = folder.rstrip("/")
    return Feeds(**{name: read_feed(spark, f"{folder}/{name}.parquet", name) for name in schemas.FEEDS})


def load_landed_json(spark: SparkSession, folder: str, manifest: DataFrame | None = None) -> Feeds:
    """The four feeds from the JSON responses they landed as: folder holds markets/,
    companies/, ohlc/ and news/, each with yyyy_MM_dd/SHARD/NAME.json, or any folders that a
    manifest names (see read_landed_json). A feed whose folder is missing has no rows."""
    use_utc(spark)

    def feed(name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{schemas.LAKE_DATASETS[name]}"
        return read_landed_json(spark, path, name, manifest) if path_exists(spark, path) else spark.createDataFrame([], schemas.FEEDS[name])

    return Feeds(**{name: feed(name) for name in schemas.FEEDS})


# Streams take files however long ago they landed: a restart after a long stop, or a file
# delivered weeks late, must still be loaded.
MAX_FILE_AGE = "36500d"

# The key holding the record array in each feed's response; the company response is a
# bare array, and a bare array is accepted for every feed.
RESPONSE_KEYS = {
    "market_hours": "markets",
    "company_listings": None,
    "ohlc_feed": "results",
    "news_feed": "feed",
}

# Short keys of a daily candle record and the landing columns they fill. "T" (ticker)
# and "t" (time) differ only by case, so records are read as maps with exact keys.
CANDLE_KEYS = {
    "T": ("ticker", "string"),
    "t": ("session_ms", "long"),
    "o": ("open_price", "double"),
    "h": ("high_price", "double"),
    "l": ("low_price", "double"),
    "c": ("close_price", "double"),
    "v": ("volume", "double"),
    "vw": ("vwap", "double"),
    "n": ("trade_count", "long"),
    "otc": ("otc", "boolean"),
}

# News request windows by landed file name: the times of day of time_from and time_to, for records
# that don't say so themselves.
NEWS_FILE_WINDOWS = {"full": ("0000", "2359"), "am": ("0000", "1200"), "pm": ("1201", "2359")}


def _payload_fields(feed: str) -> list:
    landing_cols = {"src_file", "src_pos", "landed_at"}
    return [f for f in schemas.FEEDS[feed].fields if f.name not in landing_cols]


def read_landed_json(
    spark: SparkSession,
    path: str,
    feed: str,
    manifest: DataFrame | None = None,
    stream: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed JSON responses as a landing table: one row per record, with src_file (the
    file), src_pos (the record's position in its array) and landed_at (the file's
    modification time). A response is a bare array or an object holding the array under
    the feed's key; a response without that key gives no rows. Each file is one
    response, read whole by one task and bounded by the request cap.

    Responses that were moved or copied have lost their names and times. A manifest keeps them: one
    row per response with `folder`, the name of the folder that holds it alone, and its
    src_file and landed_at. Responses that the manifest doesn't name are left out.

    As a stream, each trigger takes every response that no earlier one took, or with
    files_per_trigger only so many, in the order they landed."""
    use_utc(spark)
    reader = spark.read
    if stream:
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        reader = reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader
    files = reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.trim(F.col("value")).alias("text"),
    )
    if manifest is not None:
        holder = F.element_at(F.split("src_file", "/"), -2)
        files = files.select(holder.alias("folder"), "text").join(manifest.select("folder", "src_file", "landed_at"), "folder")
    key = RESPONSE_KEYS[feed]
    records = F.when(F.col("text").startswith("["), F.from_json("text", "array<string>"))
    if key is not None:
        records = records.otherwise(F.from_json("text", f"struct<{key}: array<string>>")[key])
    rows = files.select("src_file", "landed_at", F.posexplode(records).alias("src_pos", "record"))
    if feed == "ohlc_feed":
        record = F.from_json("record", "map<string,string>")
        payload = [record[k].try_cast(t).alias(name) for k, (name, t) in CANDLE_KEYS.items()]
    else:
        fields = _payload_fields(feed)
        parsed = F.from_json("record", schemas.StructType(fields))
        payload = [parsed[f.name].alias(f.name) for f in fields if f.name not in ("time_from", "time_to")]
        if feed == "news_feed":
            name = F.regexp_extract("src_file", r"/([a-z]+)\.json$", 1)
            day = F.date_format(batch_date_of(F.col("src_file")), "yyyyMMdd")
            start, end = F.lit(None).cast("string"), F.lit(None).cast("string")
            for window, (a, b) in NEWS_FILE_WINDOWS.items():
                start = F.when(name == window, F.concat(day, F.lit("T" + a))).otherwise(start)
                end = F.when(name == window, F.concat(day, F.lit("T" + b))).otherwise(end)
            window = [F.coalesce(parsed["time_from"], start).alias("time_from"), F.coalesce(parsed["time_to"], end).alias("time_to")]
            payload = [*window, *payload]
    out = rows.select("src_file", F.col("src_pos").cast("int").alias("src_pos"), "landed_at", *payload)
    return out.select(*schemas.FEEDS[feed].fieldNames())


def latest_landed_file(spark: SparkSession, folder: str, name_glob: str = "*.json") -> DataFrame:
    """The most recently modified landed file under folder whose name matches name_glob
    (ties: the greatest path), as one row (path, modificationTime); no row when none
    matches. Only file metadata is read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime")
    )
    return files.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(1)


def read_latest_landed_json(spark: SparkSession, folder: str, feed: str, name_glob: str = "*.json") -> DataFrame:
    """The records of the most recently landed response under folder, as a landing table;
    no rows when the folder holds no matching file."""
    latest = latest_landed_file(spark, folder, name_glob).collect()
    if not latest:
        return spark.createDataFrame([], schemas.FEEDS[feed])
    return read_landed_json(spark, latest[0].path, feed)


def fingerprint(spark: SparkSession, folder: str) -> tuple:
    """(path, size, modification time) of every file of the four landing tables, from a
    listing of file metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in schemas.FEEDS:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


def read_markets(market_hours: DataFrame) -> DataFrame:
    """Market-status records with the exchange list split on comma-space."""
    return distinct_records(market_hours).select(
        "src_file",
        "src_pos",
        batch_date_of(F.col("src_file")).alias("batch_date"),
        "market_type",
        "region",
        split_exchanges(F.col("primary_exchanges")).alias("exchanges"),
        "local_open",
        "local_close",
        "current_status",
        "notes",
    )


def read_companies(company_listings: DataFrame) -> DataFrame:
    """Company records of every pull as one table; the same listing in two request files
    gives two rows. Text is copied as given; sic_code is sic read as an integer."""
    return distinct_records(company_listings).select(
        "src_file",
        "src_pos",
        batch_date_of(F.col("src_file")).alias("batch_date"),
        "name",
        "ticker",
        "exchange",
        "category",
        "currency",
        F.col("isDelisted").alias("is_delisted"),
        "sector",
        "industry",
        F.col("sicSector").alias("sic_sector"),
        F.col("sicIndustry").alias("sic_industry"),
        read_int(F.col("sic")).alias("sic_code"),
        "location",
    )


def ohlc_columns() -> list:
    """The candle columns in warehouse names and types."""
    return [
        F.col("ticker"),
        F.timestamp_millis(F.col("session_ms")).alias("time_stamp"),
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        F.col("vwap"),
        round_half_even_long(F.col("volume")).alias("volume"),
        F.col("trade_count").alias("trades"),
        F.coalesce(F.col("otc"), F.lit(False)).alias("is_otc"),
    ]


def read_ohlc(ohlc_feed: DataFrame) -> DataFrame:
    """Candle records with the warehouse's names and types: epoch milliseconds as a UTC
    timestamp, volume rounded half to even to a long, a missing OTC flag as false."""
    return distinct_records(ohlc_feed).select(
        "src_file",
        "src_pos",
        batch_date_of(F.col("src_file")).alias("batch_date"),
        *ohlc_columns(),
    )


def typed_topics(c):
    return F.transform(
        c,
        lambda t: F.struct(
            t["topic"].alias("topic"),
            read_double(t["relevance_score"]).alias("relevance_score"),
        ),
    )


def typed_ticker_sentiment(c):
    return F.transform(
        c,
        lambda t: F.struct(
            t["ticker"].alias("ticker"),
            read_double(t["relevance_score"]).alias("relevance_score"),
            read_double(t["ticker_sentiment_score"]).alias("ticker_sentiment_score"),
            t["ticker_sentiment_label"].alias("ticker_sentiment_label"),
        ),
    )


def news_columns() -> list:
    """The article columns with their window tag, publication time and numeric scores."""
    return [
        request_window(F.col("time_from"), F.col("time_to")).alias("request_window"),
        "title",
        "url",
        parse_published(F.col("time_published")).alias("published_at"),
        "authors",
        "summary",
        "source",
        "overall_sentiment_score",
        "overall_sentiment_label",
        typed_topics(F.col("topics")).alias("topics"),
        typed_ticker_sentiment(F.col("ticker_sentiment")).alias("ticker_sentiment"),
    ]


def read_news(news_feed: DataFrame) -> DataFrame:
    """Article records: request window tag, UTC publication time (null unless the text is
    exactly yyyyMMdd'T'HHmmss), and topic and ticker scores as doubles."""
    return distinct_records(news_feed).select(
        "src_file",
        "src_pos",
        batch_date_of(F.col("src_file")).alias("batch_date"),
        *news_columns(),
    )
