"""Reports over the warehouse: company counts, market activity, volume rankings, news
counts, table row counts, previews and constraint checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import round_half_up_long
from candlewick.functions.text import country_from_location
from candlewick.functions.time import batch_date_of, period_start
from candlewick.operators.joins import lookup_join
from candlewick.operators.quality import fk_violations, rule_counts, unique_violations

# Warehouse tables in the order the row-count report lists them.
WAREHOUSE_TABLE_NAMES = (
    "dim_time",
    "dim_companies",
    "dim_topics",
    "dim_news",
    "fact_candles",
    "fact_news_topics",
    "fact_news_companies",
)


def count_per(df: DataFrame, key: Column, name: str, count_name: str) -> DataFrame:
    """Rows per value of key (null is its own group)."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def most_first(counts: DataFrame, name: str, count_name: str) -> DataFrame:
    """A count report in presentation order: largest count first, ties by value, null last.
    The sort runs over one row per group."""
    return counts.orderBy(F.col(count_name).desc(), F.col(name).asc_nulls_last())


def companies_by_exchange(current: DataFrame) -> DataFrame:
    return count_per(current, F.col("company_exchange_name"), "exchange_name", "companies")


def companies_by_delisted(current: DataFrame) -> DataFrame:
    return count_per(current, F.col("company_is_delisted"), "is_delisted", "companies")


def companies_by_country(current: DataFrame) -> DataFrame:
    counts = count_per(current, country_from_location(F.col("company_location")), "country", "companies")
    return most_first(counts, "country", "companies")


def companies_by_sector(current: DataFrame) -> DataFrame:
    return most_first(count_per(current, F.col("company_industry_sector"), "sector", "companies"), "sector", "companies")


def companies_by_sic_sector(current: DataFrame) -> DataFrame:
    counts = count_per(current, F.col("company_sic_sector"), "sic_sector", "companies")
    return most_first(counts, "sic_sector", "companies")


def companies_by_category(current: DataFrame) -> DataFrame:
    return most_first(count_per(current, F.col("company_category"), "category", "companies"), "category", "companies")


def daily_market_activity(fact_candles: DataFrame) -> DataFrame:
    """Per UTC trading date: total volume, total trades and the number of OTC rows."""
    totals = fact_candles.groupBy(F.to_date("time_stamp").alias("trade_date")).agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.sum("trades").cast("long").alias("total_trades"),
        F.count_if(F.col("is_otc")).cast("long").alias("otc_rows"),
    )
    return totals.orderBy("trade_date")


def candles_with_current_company(fact_candles: DataFrame, current: DataFrame) -> DataFrame:
    """Candles of current company versions with their labels; candles that point to a
    superseded version drop out."""
    labels = current.select("company_id", "company_name", "company_industry_sector", "company_sic_sector")
    return lookup_join(fact_candles, labels, "company_id").select(
        "ticker",
        F.to_date("time_stamp").alias("trade_date"),
        "volume",
        "trades",
        "company_name",
        "company_industry_sector",
        "company_sic_sector",
    )


def candles_with_ticker_history(fact_candles: DataFrame, current: DataFrame) -> DataFrame:
    """Every candle with the labels of its ticker's current version, whatever version its
    company_id names; candles of tickers without a current version drop out."""
    labels = current.select(
        F.col("company_ticket").alias("ticker"), "company_name", "company_industry_sector", "company_sic_sector"
    )
    return lookup_join(fact_candles, labels, "ticker").select(
        "ticker",
        F.to_date("time_stamp").alias("trade_date"),
        "volume",
        "trades",
        "company_name",
        "company_industry_sector",
        "company_sic_sector",
    )


def ranked_average_volume(candles: DataFrame, group_col: str, name: str) -> DataFrame:
    """Mean volume per candle for each group, rounded half up, ranked from the largest;
    ties go to the smaller group value, null last. The ranking window runs over one row
    per group, never over candles."""
    means = candles.groupBy(F.col(group_col).alias(name)).agg(
        round_half_up_long(F.avg("volume")).alias("avg_volume")
    )
    order = Window.orderBy(F.col("avg_volume").desc(), F.col(name).asc_nulls_last())
    return means.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def avg_volume_by_sector(candles: DataFrame) -> DataFrame:
    return ranked_average_volume(candles, "company_industry_sector", "sector")


def avg_volume_by_sic_sector(candles: DataFrame) -> DataFrame:
    return ranked_average_volume(candles, "company_sic_sector", "sic_sector")


def top_companies_by_volume(candles: DataFrame, k: int = 10) -> DataFrame:
    """The k company names with the most volume (tickers sharing a name merge); ties go to
    the smaller name."""
    totals = candles.groupBy("company_name").agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.sum("trades").cast("long").alias("total_trades"),
    )
    order = [F.col("total_volume").desc(), F.col("company_name").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "company_name",
        "total_volume",
        "total_trades",
    ).orderBy("rank")


def news_by_source(dim_news: DataFrame) -> DataFrame:
    return most_first(count_per(dim_news, F.col("source"), "source", "articles"), "source", "articles")


def news_by_hour(dim_news: DataFrame) -> DataFrame:
    return count_per(dim_news, F.hour("published_at"), "hour", "articles").orderBy("hour")


def distinct_topics(topic_entries: DataFrame) -> DataFrame:
    """Per batch date, each topic name its articles list, with how many articles list it."""
    named = topic_entries.where(F.col("topic_name").isNotNull())
    return named.groupBy("batch_date", "topic_name").agg(F.count_distinct("news_id").alias("articles"))


def preview_rows(dim_companies: DataFrame, n: int = 10) -> DataFrame:
    """The n versions with the smallest company_id."""
    return (
        dim_companies.orderBy("company_id")
        .limit(n)
        .select("company_id", "batch_date", "company_ticket", "company_name", "company_is_delisted")
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per warehouse table with its row count."""
    out = None
    for name in WAREHOUSE_TABLE_NAMES:
        row = tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        row = row.select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def check_constraints(master: Mapping[str, DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts violations of key uniqueness and foreign keys across the built tables."""
    regions, exchanges = master["regions"], master["exchanges"]
    companies, sic = master["companies"], master["sicindustries"]
    dim_companies, dim_time = tables["dim_companies"], tables["dim_time"]
    dim_news, dim_topics = tables["dim_news"], tables["dim_topics"]
    return rule_counts(
        [
            ("regions_name_unique", unique_violations(regions, ["region_name"])),
            ("exchanges_region_fk", fk_violations(exchanges, [(["exchange_region_id"], regions, ["region_id"])])),
            ("companies_key_unique", unique_violations(companies, ["company_ticket", "company_is_delisted"])),
            ("companies_sic_fk", fk_violations(companies, [(["company_sic_id"], sic, ["sic_id"])])),
            ("dim_companies_id_unique", unique_violations(dim_companies, ["company_id"])),
            ("dim_time_date_unique", unique_violations(dim_time, ["date"])),
            (
                "fact_candles_company_fk",
                fk_violations(tables["fact_candles"], [(["company_id"], dim_companies, ["company_id"])]),
            ),
            ("fact_candles_time_fk", fk_violations(tables["fact_candles"], [(["time_id"], dim_time, ["time_id"])])),
            (
                "fact_news_topics_fk",
                fk_violations(
                    tables["fact_news_topics"],
                    [(["news_id"], dim_news, ["news_id"]), (["topic_id"], dim_topics, ["topic_id"])],
                ),
            ),
            (
                "fact_news_companies_fk",
                fk_violations(
                    tables["fact_news_companies"],
                    [(["news_id"], dim_news, ["news_id"]), (["company_id"], dim_companies, ["company_id"])],
                ),
            ),
        ]
    )


def late_files(feeds: Mapping[str, DataFrame], datasets: Mapping[str, str]) -> DataFrame:
    """Landed files that arrived after the day following their batch date, per feed:
    dataset, src_file, batch_date, landed_date, days_late (landed date minus batch date)
    and records (distinct records in the file)."""
    out = None
    for feed, dataset in datasets.items():
        files = feeds[feed].groupBy("src_file").agg(
            F.max("landed_at").alias("landed_at"), F.count_distinct("src_pos").alias("records")
        )
        batch = batch_date_of(F.col("src_file"))
        rows = files.select(
            F.lit(dataset).alias("dataset"),
            "src_file",
            batch.alias("batch_date"),
            F.to_date("landed_at").alias("landed_date"),
            F.datediff(F.to_date("landed_at"), batch).alias("days_late"),
            "records",
        ).where(F.col("days_late") > 1)
        out = rows if out is None else out.unionByName(rows)
    return out


def ticker_session_gaps(fact_candles: DataFrame) -> DataFrame:
    """Per ticker, the trading sessions it misses between its first and last candle.

    The session calendar is every date with a candle of any ticker, numbered in order;
    a ticker's span is the difference of the calendar numbers of its first and last
    dates, so no ticker is ever paired with the calendar's dates. Columns: ticker,
    first_date, last_date, sessions (dates with a candle), span (calendar sessions from
    first to last date) and missing = span - sessions."""
    dates = fact_candles.select(F.to_date("time_stamp").alias("trade_date"))
    calendar = dates.distinct().select(
        "trade_date", F.row_number().over(Window.orderBy("trade_date")).alias("session_no")
    )
    per_ticker = fact_candles.groupBy("ticker").agg(
        F.min(F.to_date("time_stamp")).alias("first_date"),
        F.max(F.to_date("time_stamp")).alias("last_date"),
        F.count_distinct(F.to_date("time_stamp")).alias("sessions"),
    )
    first = calendar.select(F.col("trade_date").alias("first_date"), F.col("session_no").alias("_first_no"))
    last = calendar.select(F.col("trade_date").alias("last_date"), F.col("session_no").alias("_last_no"))
    spanned = lookup_join(lookup_join(per_ticker, first, "first_date"), last, "last_date")
    span = (F.col("_last_no") - F.col("_first_no") + 1).cast("long")
    return spanned.select(
        "ticker", "first_date", "last_date", "sessions", span.alias("span"), (span - F.col("sessions")).alias("missing")
    )


LISTING_CHANGES = ("appeared", "vanished", "renamed", "delisted", "relisted")


def company_pull_changes(companies: DataFrame) -> DataFrame:
    """How each pull's listing differs from the pull before it, per ticker.

    companies are read_companies rows. A ticker's state in a pull is its name (from its
    first record in file order) and whether any of its records is listed (not
    delisted). Changes against the previous pull: appeared, vanished (in the previous
    pull, not in this one), renamed, delisted (listed before, only delisted now) and
    relisted. Each ticker's pulls are compared with a window over that ticker's pulls
    and the pull calendar (one row per pull), never across tickers."""
    firsts = companies.groupBy("batch_date", "ticker").agg(
        F.min(F.struct("src_file", "src_pos", "name"))["name"].alias("name"),
        F.max(F.coalesce(~F.col("is_delisted"), F.lit(False))).alias("listed"),
    )
    firsts = firsts.where(F.col("ticker").isNotNull() & F.col("batch_date").isNotNull())
    pulls = companies.select("batch_date").where(F.col("batch_date").isNotNull()).distinct()
    pulls = pulls.select(
        "batch_date",
        F.lag("batch_date").over(Window.orderBy("batch_date")).alias("previous_pull"),
        F.lead("batch_date").over(Window.orderBy("batch_date")).alias("next_pull"),
    )
    w = Window.partitionBy("ticker").orderBy("batch_date")
    seen = lookup_join(firsts, pulls, "batch_date").select(
        "ticker",
        "batch_date",
        "name",
        "listed",
        "previous_pull",
        "next_pull",
        F.lag("batch_date").over(w).alias("_prev_seen"),
        F.lag("name").over(w).alias("_prev_name"),
        F.lag("listed").over(w).alias("_prev_listed"),
        F.lead("batch_date").over(w).alias("_next_seen"),
    )
    continued = F.col("_prev_seen").isNotNull() & (F.col("_prev_seen") == F.col("previous_pull"))
    change_rows = [
        seen.where(F.col("previous_pull").isNotNull() & ~F.coalesce(continued, F.lit(False))).select(
            "batch_date", "ticker", F.lit("appeared").alias("change"), F.lit(None).cast("string").alias("old_name"),
            F.col("name").alias("new_name"),
        ),
        seen.where(continued & ~F.col("_prev_name").eqNullSafe(F.col("name"))).select(
            "batch_date", "ticker", F.lit("renamed").alias("change"), F.col("_prev_name").alias("old_name"),
            F.col("name").alias("new_name"),
        ),
        seen.where(continued & F.col("_prev_listed") & ~F.col("listed")).select(
            "batch_date", "ticker", F.lit("delisted").alias("change"), F.col("_prev_name").alias("old_name"),
            F.col("name").alias("new_name"),
        ),
        seen.where(continued & ~F.col("_prev_listed") & F.col("listed")).select(
            "batch_date", "ticker", F.lit("relisted").alias("change"), F.col("_prev_name").alias("old_name"),
            F.col("name").alias("new_name"),
        ),
        seen.where(
            F.col("next_pull").isNotNull()
            & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("next_pull")))
        ).select(
            F.col("next_pull").alias("batch_date"), "ticker", F.lit("vanished").alias("change"),
            F.col("name").alias("old_name"), F.lit(None).cast("string").alias("new_name"),
        ),
    ]
    out = change_rows[0]
    for rows in change_rows[1:]:
        out = out.unionByName(rows)
    return out


def sector_volume_share(candles: DataFrame, period: str = "month") -> DataFrame:
    """Per period and industry sector of the current company versions: the sector's
    traded volume and its share of the period's volume. candles are
    candles_with_current_company rows; a null sector is its own group. The period total
    comes from a window over one row per sector and period, partitioned by period."""
    totals = candles.groupBy(
        period_start(F.col("trade_date"), period).alias("period_start"),
        F.col("company_industry_sector").alias("sector"),
    ).agg(F.sum("volume").cast("long").alias("total_volume"))
    period_volume = F.sum("total_volume").over(Window.partitionBy("period_start"))
    share = F.when(period_volume != 0, F.col("total_volume") / period_volume)
    return totals.withColumn("share", share).orderBy("period_start", F.col("total_volume").desc(), "sector")


def repeated_titles(dim_news: DataFrame) -> DataFrame:
    """Titles that more than one loaded article record carries, such as recurring
    columns: title, records, distinct sources and batch dates, and the first and last
    batch date. One row per title, counted with map-side partial aggregation, so a title
    repeated across a large share of the feed still costs one row per task."""
    per_title = dim_news.groupBy("title").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("batch_date").alias("batch_dates"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
    )
    return per_title.where(F.col("records") > 1).orderBy(F.col("records").desc(), "title")


# The overall sentiment labels of the news feed, from most bearish to most bullish, and
# the report column that counts each.
SENTIMENT_LABELS = {
    "Bearish": "bearish",
    "Somewhat-Bearish": "somewhat_bearish",
    "Neutral": "neutral",
    "Somewhat-Bullish": "somewhat_bullish",
    "Bullish": "bullish",
}


def news_source_sentiment(dim_news: DataFrame) -> DataFrame:
    """Per publishing source: articles, their mean overall sentiment score, and how many
    carry each sentiment label (labels outside the five known ones count in none).
    One aggregation with map-side partial results, so a source holding a large share
    of the feed costs one row per task before the shuffle."""
    label = F.col("overall_sentiment_label")
    per_source = dim_news.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("overall_sentiment_score").alias("mean_score"),
        *[F.count_if(label == value).alias(name) for value, name in SENTIMENT_LABELS.items()],
    )
    return per_source.orderBy(F.col("articles").desc(), F.col("source").asc_nulls_last())
