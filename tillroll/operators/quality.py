"""Data-quality checks on the delivered feed.

These read the feed exactly as delivered (copies, re-sent keys and NULLs
included), because their job is to show what arrived. None of them repairs
anything; the current panel (``tillroll.sources.panel``) does that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import broadcast_if_small
from tillroll.sources.panel import CURRENT_PANEL_CTE
from tillroll.sources.tables import REQUIRED_COLUMNS

KEY = ["store", "date"]


def row_count(days: DataFrame) -> DataFrame:
    """Number of delivered rows, copies and NULL rows included."""
    return days.agg(F.count(F.lit(1)).alias("total_rows"))


def duplicate_keys(days: DataFrame) -> DataFrame:
    """(store, date) keys delivered more than once; NULL keys group together."""
    return (
        days.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def null_key_rows(days: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Rows with a NULL in any required column; holiday and district columns are not checked."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return days.filter(cond)


def date_range(days: DataFrame) -> DataFrame:
    """Least and greatest non-NULL business date, implausible dates included."""
    return days.agg(F.min("date").alias("earliest_date"), F.max("date").alias("latest_date"))


def calendar_gaps(days: DataFrame) -> DataFrame:
    """Breaks in the chain-wide calendar of distinct dates.

    One row per distinct date whose predecessor exists and is not the day
    before. The distinct dates are bounded by the calendar, so the ordered
    window runs on a few thousand rows at most.
    """
    dates = days.select("date").filter(F.col("date").isNotNull()).distinct()
    prev = F.lag("date").over(Window.orderBy("date"))
    return (
        dates.withColumn("prev_date", prev)
        .filter(F.col("prev_date").isNotNull() & (F.col("prev_date") != F.date_sub("date", 1)))
        .select("date", "prev_date")
    )


def zero_sales_by_open(days: DataFrame) -> DataFrame:
    """Rows and zero-sales rows per value of ``open`` (NULL is its own group)."""
    return days.groupBy("open").agg(
        F.count(F.lit(1)).alias("rows_cnt"),
        F.count_if(F.col("sales") == 0).alias("zero_sales_rows"),
    )


def open_zero_sales_rows(days: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows with zero sales while ``open`` is set; NULL open or sales never qualify."""
    out = days.filter((F.col("sales") == 0) & F.col("open").isNotNull() & (F.col("open") != 0))
    if limit is not None:
        out = out.orderBy(*KEY, "batch_id").limit(limit)
    return out


def store_coverage(days: DataFrame, limit: int | None = 20) -> DataFrame:
    """Stores with the fewest delivered rows, with their first and last date.

    Counts rows, not distinct days, so copies count. Ties go to the smaller
    store, NULL first.
    """
    out = days.groupBy("store").agg(
        F.count(F.lit(1)).alias("days_present"),
        F.min("date").alias("store_start_date"),
        F.max("date").alias("store_end_date"),
    )
    ordered = out.orderBy(F.col("days_present").asc(), F.col("store").asc_nulls_first())
    return ordered.limit(limit) if limit is not None else ordered


def store_gap_counts(days: DataFrame, limit: int | None = 20) -> DataFrame:
    """Breaks in each store's daily sequence, most first.

    In a store's rows sorted by date, every step other than exactly one day is
    a gap, so a repeated date counts and a long hole counts once. With ``n``
    rows there are ``n - 1`` steps, and a one-day step occurs exactly once for
    every distinct date whose previous day is also present. Hence

        gap_count = n - 1 - #{distinct d : d - 1 also present}

    The dates of a store are kept as bits, 64 days to a number. The feed is read
    once and reduced to one row for each store and 64 days before any shuffle,
    so neither a task nor a store holds more than a few numbers for a year.
    """
    day = F.unix_date("date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)).cast("int"))
    spans = (
        days.filter(F.col("store").isNotNull() & F.col("date").isNotNull())
        .groupBy("store", F.shiftright(day, 6).alias("span"))
        .agg(F.bit_or(bit).alias("present"), F.count(F.lit(1)).alias("rows"))
    )
    # The last day of a span comes right before the first day of the next one.
    before = Window.partitionBy("store").orderBy("span")
    follows = (F.lag("span").over(before) == F.col("span") - 1) & (F.lag("present").over(before) < 0)
    joined = F.when(follows, F.col("present").bitwiseAND(1)).otherwise(0)
    inside = F.bit_count(F.col("present").bitwiseAND(F.shiftleft("present", 1)))
    out = spans.select("store", "rows", (inside + joined).alias("steps")).groupBy("store").agg(
        (F.sum("rows") - 1 - F.sum("steps")).cast("bigint").alias("gap_count")
    )
    ordered = out.orderBy(F.col("gap_count").desc(), F.col("store").asc())
    return ordered.limit(limit) if limit is not None else ordered


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row per (district, date) with the public holiday code and a school flag."""
    cal = holidays.select(
        F.upper(F.trim("district")).alias("district"),
        F.col("holiday_date").alias("date"),
        F.lower(F.trim("kind")).alias("kind"),
        F.lower(F.trim("holiday_code")).alias("holiday_code"),
    )
    return cal.groupBy("district", "date").agg(
        F.max(F.when(F.col("kind") == "public", F.col("holiday_code"))).alias("public_code"),
        F.max(F.when(F.col("kind") == "public", 1).otherwise(0)).alias("public_day"),
        F.max(F.when(F.col("kind") == "school", 1).otherwise(0)).alias("school_day"),
    )


def holiday_flag_mismatch(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Feed store days whose holiday flags disagree with the district calendar.

    The expected code is ``'0'`` only on days without a public holiday. A public holiday
    whose code the calendar lacks has a NULL expected code, which no flag agrees with.

    The calendar has one row per district and day, bounded by districts times
    the calendar, so it is broadcast once its row count is checked.
    """
    tuples = (
        days.filter(
            F.col("store").isNotNull() & F.col("date").isNotNull() & F.col("district").isNotNull()
        )
        .select(
            "store",
            "date",
            F.upper(F.trim("district")).alias("district"),
            F.lower(F.trim("state_holiday")).alias("state_holiday"),
            "school_holiday",
        )
        .distinct()
    )
    cal = broadcast_if_small(holiday_calendar(holidays))
    joined = tuples.join(cal, ["district", "date"], "left").select(
        "store",
        "date",
        "district",
        "state_holiday",
        F.when(F.col("public_day") == 1, F.col("public_code")).otherwise("0").alias("expected_code"),
        "school_holiday",
        F.coalesce(F.col("school_day"), F.lit(0)).cast("int").alias("expected_school"),
    )
    return joined.filter(
        ~F.coalesce(F.col("state_holiday") == F.col("expected_code"), F.lit(False))
        | ~F.col("school_holiday").eqNullSafe(F.col("expected_school"))
    )


def batch_reconciliation(batches: DataFrame, days: DataFrame) -> DataFrame:
    """Declared against arrived row counts per delivery."""
    arrived = days.groupBy("batch_id").agg(F.count(F.lit(1)).alias("arrived_rows"))
    declared = batches.select("batch_id", "status", "declared_rows")
    j = declared.join(arrived, "batch_id", "full")
    arrived_rows = F.coalesce(F.col("arrived_rows"), F.lit(0)).cast("bigint")
    missing = F.col("declared_rows") - arrived_rows
    return j.select(
        "batch_id",
        "status",
        "declared_rows",
        arrived_rows.alias("arrived_rows"),
        missing.alias("missing_rows"),
        (missing.isNull() | (missing != 0)).alias("mismatch"),
    )


def late_arrival_report(days: DataFrame) -> DataFrame:
    """Per load day: rows, rows 2+ days late, rows dated after their load, largest lag."""
    load_date = F.to_date("loaded_at")
    lag = F.datediff(load_date, F.col("date"))
    return (
        days.select(load_date.alias("load_date"), lag.alias("lag_days"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_days") >= 2).alias("late_rows"),
            F.count_if(F.col("lag_days") < 0).alias("early_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def store_master_conformance(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Panel stores missing from the master or placed there in another district.

    A store's panel district is its most frequent non-NULL district (ties: the
    smallest code); NULL when all its districts are NULL. Rows are counted per
    (store, district) in one aggregate, NULL district included, so every panel
    store comes out of it without a second pass over the panel.
    """
    counts = panel.groupBy("store", "district").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.when(
        F.col("district").isNotNull(),
        F.struct((-F.col("n")).alias("neg_n"), F.col("district")),
    )
    stores = counts.groupBy("store").agg(F.min_by("district", rank_key).alias("panel_district"))
    ref = master.select(
        "store", F.upper(F.trim("district")).alias("master_district"), F.lit(True).alias("_known")
    )
    j = stores.join(ref, "store", "left")
    issue = F.when(F.col("_known").isNull(), F.lit("missing")).when(
        F.col("master_district").isNull()
        | ~F.col("panel_district").eqNullSafe(F.col("master_district")),
        F.lit("district"),
    )
    return (
        j.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("store", "issue", "panel_district", "master_district")
    )


# Reference SQL (DuckDB, tables registered as views under their own names),
# used by the tests to check the Spark operators above.
ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM store_days"

DUPLICATE_KEYS_SQL = """
SELECT store, date, count(*) AS cnt FROM store_days GROUP BY store, date HAVING count(*) > 1
"""

NULL_KEY_ROWS_SQL = """
SELECT * FROM store_days
WHERE date IS NULL OR store IS NULL OR sales IS NULL OR customers IS NULL
   OR open IS NULL OR promo IS NULL
"""

DATE_RANGE_SQL = "SELECT min(date) AS earliest_date, max(date) AS latest_date FROM store_days"

CALENDAR_GAPS_SQL = """
WITH d AS (SELECT DISTINCT date FROM store_days WHERE date IS NOT NULL),
p AS (SELECT a.date, (SELECT max(b.date) FROM d b WHERE b.date < a.date) AS prev_date FROM d a)
SELECT date, prev_date FROM p WHERE prev_date IS NOT NULL AND prev_date <> date - 1
"""

ZERO_SALES_BY_OPEN_SQL = """
SELECT open, count(*) AS rows_cnt, count(*) FILTER (WHERE sales = 0) AS zero_sales_rows
FROM store_days GROUP BY open
"""

OPEN_ZERO_SALES_ROWS_SQL = """
SELECT * FROM store_days WHERE sales = 0 AND open IS NOT NULL AND open <> 0
"""

STORE_COVERAGE_SQL = """
SELECT store, count(*) AS days_present, min(date) AS store_start_date, max(date) AS store_end_date
FROM store_days GROUP BY store ORDER BY days_present, store NULLS FIRST LIMIT 20
"""

STORE_GAP_COUNTS_SQL = """
WITH s AS (
  SELECT store, date, lag(date) OVER (PARTITION BY store ORDER BY date) AS prev
  FROM store_days WHERE store IS NOT NULL AND date IS NOT NULL)
SELECT store, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> date - 1) AS gap_count
FROM s GROUP BY store ORDER BY gap_count DESC, store LIMIT 20
"""

HOLIDAY_FLAG_MISMATCH_SQL = """
WITH t AS (
  SELECT DISTINCT store, date, upper(trim(district)) AS district,
         lower(trim(state_holiday)) AS state_holiday, school_holiday
  FROM store_days WHERE store IS NOT NULL AND date IS NOT NULL AND district IS NOT NULL),
pub AS (
  SELECT upper(trim(district)) AS d, holiday_date, max(lower(trim(holiday_code))) AS code
  FROM region_holidays WHERE lower(trim(kind)) = 'public' GROUP BY 1, 2),
sch AS (
  SELECT DISTINCT upper(trim(district)) AS d, holiday_date
  FROM region_holidays WHERE lower(trim(kind)) = 'school'),
j AS (
  SELECT t.*, CASE WHEN pub.d IS NULL THEN '0' ELSE pub.code END AS expected_code,
         CASE WHEN sch.d IS NULL THEN 0 ELSE 1 END AS expected_school
  FROM t LEFT JOIN pub ON pub.d = t.district AND pub.holiday_date = t.date
         LEFT JOIN sch ON sch.d = t.district AND sch.holiday_date = t.date)
SELECT store, date, district, state_holiday, expected_code, school_holiday, expected_school
FROM j
WHERE coalesce(state_holiday <> expected_code, true) OR school_holiday IS DISTINCT FROM expected_school
"""

BATCH_RECONCILIATION_SQL = """
WITH a AS (SELECT batch_id, count(*) AS arrived_rows FROM store_days GROUP BY batch_id),
j AS (
  SELECT coalesce(b.batch_id, a.batch_id) AS batch_id, b.status, b.declared_rows,
         coalesce(a.arrived_rows, 0) AS arrived_rows
  FROM feed_batches b FULL OUTER JOIN a ON a.batch_id = b.batch_id)
SELECT batch_id, status, declared_rows, arrived_rows, declared_rows - arrived_rows AS missing_rows,
       declared_rows IS NULL OR declared_rows <> arrived_rows AS mismatch
FROM j
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT CAST(loaded_at AS DATE) AS load_date,
                  datediff('day', date, CAST(loaded_at AS DATE)) AS lag_days FROM store_days)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE lag_days >= 2) AS late_rows,
       count(*) FILTER (WHERE lag_days < 0) AS early_rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM r GROUP BY load_date
"""

STORE_MASTER_CONFORMANCE_SQL = f"""
WITH {CURRENT_PANEL_CTE},
c AS (SELECT store, district, count(*) AS n FROM panel WHERE district IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT store, district AS panel_district FROM (
    SELECT *, row_number() OVER (PARTITION BY store ORDER BY n DESC, district) AS r FROM c)
  WHERE r = 1),
s AS (SELECT DISTINCT store FROM panel),
m AS (SELECT store AS m_store, upper(trim(district)) AS master_district FROM store_master)
SELECT s.store, CASE WHEN m.m_store IS NULL THEN 'missing' ELSE 'district' END AS issue,
       top.panel_district, m.master_district
FROM s LEFT JOIN top ON top.store = s.store LEFT JOIN m ON m.m_store = s.store
WHERE m.m_store IS NULL OR m.master_district IS NULL
   OR top.panel_district IS DISTINCT FROM m.master_district
"""
