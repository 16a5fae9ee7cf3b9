"""Reports over cleaned requests: counts, rates, top-k, shares and gap-free series.

Every report aggregates first and only then joins, ranks or fills gaps, so windows and joins run on a few
aggregated rows per key rather than on request rows. Counting uses Spark's partial (map-side) aggregation,
which also absorbs a hot key: a borough or type holding a third of all rows is combined inside each task
before the shuffle. Fixed axes (months, hours, years, boroughs) come from generators (``sequence`` +
``explode``), never from a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicreq.functions.boroughs import BOROUGH_POPULATION, BOROUGHS
from civicreq.functions.timestamps import hour_start

CREATED = "created_date"
TYPE = "complaint_type"

# Optional weight column: a pre-aggregated frame (see ``request_cube``) carries the number of request rows
# each of its rows stands for, and every count below becomes a sum of that weight.
WEIGHT = "n_requests"


def _n(df: DataFrame) -> Column:
    """Number of request rows in a group: ``count(*)``, or the sum of ``WEIGHT`` on a pre-aggregated frame."""
    if WEIGHT in df.columns:
        return F.sum(WEIGHT).cast("bigint")
    return F.count(F.lit(1))


def _n_if(df: DataFrame, predicate: Column) -> Column:
    """Number of request rows in a group matching ``predicate`` (weighted on a pre-aggregated frame)."""
    if WEIGHT in df.columns:
        return F.coalesce(F.sum(F.when(predicate, F.col(WEIGHT))), F.lit(0)).cast("bigint")
    return F.count_if(predicate)


def request_cube(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows counted per borough, creation hour, complaint type and status.

    Every count report gives the same result on the cube as on the rows it came from, because each cube row
    carries its row count in ``WEIGHT``. Building it is one scan with map-side combining; the reports then
    read a table far smaller than the requests.
    """
    hour = hour_start(CREATED).alias(CREATED)
    return cleaned.groupBy("borough", hour, TYPE, "status").agg(F.count(F.lit(1)).alias(WEIGHT))

# Complaint-type filters of the seasonal and daily-rhythm charts.
HEAT_TYPES: tuple[str, ...] = ("HEATING", "HEAT/WATER")
NOISE_TYPE = "Noise Complaint"
STREET_PREFIX = "STREET"
STREET_TYPE = "Street Complaint"


def heat_filter() -> Column:
    """Upper-cased type is exactly HEATING or HEAT/WATER."""
    return F.upper(F.col(TYPE)).isin(*HEAT_TYPES)


def noise_filter() -> Column:
    """Type is exactly ``Noise Complaint``."""
    return F.col(TYPE) == NOISE_TYPE


def street_prefix_filter() -> Column:
    """Upper-cased type starts with STREET (the monthly street series)."""
    return F.upper(F.col(TYPE)).startswith(STREET_PREFIX)


def street_exact_filter() -> Column:
    """Type is exactly ``Street Complaint`` (the hourly street series, narrower than the monthly one)."""
    return F.col(TYPE) == STREET_TYPE


def five_boroughs(df: DataFrame, boroughs: tuple[str, ...] = BOROUGHS) -> DataFrame:
    """Rows whose borough is exactly one of the five names (other spellings count nowhere)."""
    return df.where(F.col("borough").isin(*boroughs))


def year_range(year: int) -> Column:
    """Half-open creation range of one calendar year; a range (unlike ``year(created) = y``) reaches Parquet."""
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (F.col(CREATED) >= lo) & (F.col(CREATED) < hi)


def population_frame(spark, population: dict[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """The fixed population lookup as a five-row DataFrame ``borough, population``."""
    return spark.createDataFrame(sorted(population.items()), "borough string, population bigint")


def _year() -> Column:
    return F.year(F.col(CREATED)).alias("year")


def per_capita(cleaned: DataFrame, year: int | None = 2016, population: dict[str, int] = BOROUGH_POPULATION) -> DataFrame:
    """``borough, n, per_citizen``: requests per resident, for one creation year or all years (``None``).

    Always one row per borough of ``population``; ``per_citizen = n / population``, unrounded.
    """
    rows = cleaned.where(F.col("borough").isin(*population.keys()))
    if year is not None:
        rows = rows.where(year_range(year))
    counts = rows.groupBy("borough").agg(_n(rows).alias("n"))
    pop = population_frame(cleaned.sparkSession, population)
    return (
        pop.join(counts, "borough", "left")
        .select(
            "borough",
            F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
            (F.coalesce(F.col("n"), F.lit(0)).cast("double") / F.col("population")).alias("per_citizen"),
        )
    )


def yearly_borough_counts(cleaned: DataFrame) -> DataFrame:
    """``borough, year, n`` for the five boroughs; a NULL creation gives a NULL year bucket."""
    return (
        five_boroughs(cleaned)
        .groupBy("borough", _year())
        .agg(_n(cleaned).alias("n"))
        .orderBy("borough", F.desc_nulls_last("year"))
    )


def status_counts(cleaned: DataFrame) -> DataFrame:
    """``status, n`` with ``n = count(status)``, so a NULL status group counts 0."""
    return cleaned.groupBy("status").agg(_n_if(cleaned, F.col("status").isNotNull()).alias("n"))


def yearly_counts(cleaned: DataFrame) -> DataFrame:
    """``year, n`` over all cleaned rows, newest first, NULL year last."""
    return cleaned.groupBy(_year()).agg(_n(cleaned).alias("n")).orderBy(F.desc_nulls_last("year"))


def cyclic_counts(cleaned: DataFrame, unit: str, predicate: Column) -> DataFrame:
    """``<unit>, n`` for ``unit`` in ``month`` or ``hour`` of creation, over rows matching ``predicate``.

    Buckets with no rows are absent; a NULL creation forms a NULL bucket. Ordered by bucket ascending.
    """
    bucket = {"month": F.month, "hour": F.hour}[unit](F.col(CREATED)).alias(unit)
    return (
        cleaned.where(predicate)
        .groupBy(bucket)
        .agg(_n(cleaned).alias("n"))
        .orderBy(F.asc_nulls_last(unit))
    )


def daily_type_counts(cleaned: DataFrame) -> DataFrame:
    """``date, complaint_type, n`` for non-NULL types, newest day first."""
    return (
        cleaned.where(F.col(TYPE).isNotNull())
        .groupBy(F.to_date(F.col(CREATED)).alias("date"), TYPE)
        .agg(_n(cleaned).alias("n"))
        .orderBy(F.desc_nulls_last("date"), TYPE)
    )


def _type_counts_by(cleaned: DataFrame, keys: list) -> DataFrame:
    return cleaned.groupBy(*keys).agg(_n(cleaned).alias("n"))


def top_types_by_group(cleaned: DataFrame, by: tuple[str, ...] = ("borough",), k: int = 5) -> DataFrame:
    """Leading ``(year, complaint_type)`` groups per borough: latest year first, then most requests.

    Groups are ranked by year descending (NULL last), count descending, type ascending (NULL last); the
    first ``k`` per ``by`` are kept with ``rank`` 1..k. With ``by=('borough', 'year')`` this is a per-year
    top-k. Ranking runs on the aggregated counts, where Spark plans a per-group limit.
    """
    counts = _type_counts_by(five_boroughs(cleaned), ["borough", _year(), TYPE])
    order = [F.desc_nulls_last("year"), F.desc("n"), F.asc_nulls_last(TYPE)]
    if "year" in by:
        order = order[1:]
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    if "year" in by:
        return ranked.select("borough", "year", "rank", TYPE, "n")
    return ranked.select("borough", "rank", "year", TYPE, "n")


def top_types(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """``rank, complaint_type, n``: the ``k`` most frequent types (NULL a group), ties by type ascending.

    The limit is taken on aggregated counts (a per-task top-k merged once), then ranked on ``k`` rows.
    """
    top = (
        cleaned.groupBy(TYPE)
        .agg(_n(cleaned).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last(TYPE))
        .limit(k)
    )
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last(TYPE))
    return top.select(F.row_number().over(w).alias("rank"), TYPE, "n")


def status_share(cleaned: DataFrame) -> DataFrame:
    """``status, n, pct``: each non-NULL status as a percentage of all such rows."""
    counts = cleaned.where(F.col("status").isNotNull()).groupBy("status").agg(_n(cleaned).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("status", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def monthly_series_table(cleaned: DataFrame) -> DataFrame:
    """``month, label, noise, street, heat`` on a full 1-12 axis with English month names, zero-filled.

    One aggregate with a ``count_if`` per series replaces three separate queries.
    """
    counts = (
        cleaned.where(F.col(CREATED).isNotNull())
        .groupBy(F.month(F.col(CREATED)).alias("month"))
        .agg(
            _n_if(cleaned, noise_filter()).alias("noise"),
            _n_if(cleaned, street_prefix_filter()).alias("street"),
            _n_if(cleaned, heat_filter()).alias("heat"),
        )
    )
    axis = cleaned.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    label = F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM")
    zero = F.lit(0).cast("bigint")
    return (
        axis.join(F.broadcast(counts), "month", "left")
        .select(
            "month",
            label.alias("label"),
            F.coalesce("noise", zero).alias("noise"),
            F.coalesce("street", zero).alias("street"),
            F.coalesce("heat", zero).alias("heat"),
        )
        .orderBy("month")
    )


def hourly_series_table(cleaned: DataFrame) -> DataFrame:
    """``hour, label, noise, street`` on a full 0-23 axis with two-digit labels, zero-filled."""
    counts = (
        cleaned.where(F.col(CREATED).isNotNull())
        .groupBy(F.hour(F.col(CREATED)).alias("hour"))
        .agg(_n_if(cleaned, noise_filter()).alias("noise"), _n_if(cleaned, street_exact_filter()).alias("street"))
    )
    axis = cleaned.sparkSession.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    zero = F.lit(0).cast("bigint")
    return (
        axis.join(F.broadcast(counts), "hour", "left")
        .select(
            "hour",
            F.lpad(F.col("hour").cast("string"), 2, "0").alias("label"),
            F.coalesce("noise", zero).alias("noise"),
            F.coalesce("street", zero).alias("street"),
        )
        .orderBy("hour")
    )


def _borough_year_grid(spark, first_year: int, last_year: int, population: dict[str, int]) -> DataFrame:
    return population_frame(spark, population).select(
        "borough", "population", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )


def borough_year_counts(
    cleaned: DataFrame, first_year: int = 2010, last_year: int = 2017, population: dict[str, int] = BOROUGH_POPULATION
) -> DataFrame:
    """``borough, year, n, population`` on the full borough x year grid, zero-filled."""
    counts = (
        five_boroughs(cleaned, tuple(population))
        .where(F.col(CREATED).isNotNull())
        .groupBy("borough", _year())
        .agg(_n(cleaned).alias("n"))
    )
    grid = _borough_year_grid(cleaned.sparkSession, first_year, last_year, population)
    return grid.join(counts, ["borough", "year"], "left").select(
        "borough", "year", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "population"
    )


def borough_year_per_capita(cleaned: DataFrame, first_year: int = 2010, last_year: int = 2017) -> DataFrame:
    """``borough, year, n, per_citizen`` for every borough and year of the span, zero-filled."""
    return borough_year_counts(cleaned, first_year, last_year).select(
        "borough", "year", "n", (F.col("n").cast("double") / F.col("population")).alias("per_citizen")
    )


def year_over_year_change(cleaned: DataFrame, first_year: int = 2010, last_year: int = 2017) -> DataFrame:
    """``borough, year, n, prev_n, change_pct``: change against the previous year, NULL when undefined."""
    grid = borough_year_counts(cleaned, first_year, last_year)
    prev = F.lag("n").over(Window.partitionBy("borough").orderBy("year"))
    with_prev = grid.select("borough", "year", "n", prev.alias("prev_n"))
    change = F.when(F.col("prev_n") != 0, F.lit(100.0) * (F.col("n") - F.col("prev_n")) / F.col("prev_n"))
    return with_prev.select("borough", "year", "n", "prev_n", change.alias("change_pct"))


def yearly_trend_fit(cleaned: DataFrame, first_year: int = 2010, last_year: int = 2016) -> DataFrame:
    """``borough, slope, intercept_<first_year>``: least-squares line of yearly counts over full years.

    With ``x = year - first_year`` the normal equations give slope and intercept as ratios of integer sums, so
    each is computed exactly and rounded once.
    """
    grid = borough_year_counts(cleaned, first_year, last_year)
    x = (F.col("year") - F.lit(first_year)).cast("bigint")
    sums = grid.groupBy("borough").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(x).alias("sx"),
        F.sum(F.col("n")).alias("sy"),
        F.sum(x * F.col("n")).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    k, sx, sy, sxy, sxx = (F.col(c) for c in ("k", "sx", "sy", "sxy", "sxx"))
    denominator = (k * sxx - sx * sx).cast("double")
    return sums.select(
        "borough",
        ((k * sxy - sx * sy).cast("double") / denominator).alias("slope"),
        ((sy * sxx - sx * sxy).cast("double") / denominator).alias(f"intercept_{first_year}"),
    )


def monthly_borough_series(cleaned: DataFrame, first: str = "2010-01-01", last: str = "2017-01-01") -> DataFrame:
    """``borough, month_start, n``: every borough and calendar month of the span, zero-filled."""
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    month = F.trunc(F.to_date(F.col(CREATED)), "month").alias("month_start")
    counts = (
        five_boroughs(cleaned)
        .where(F.col(CREATED).isNotNull())
        .groupBy("borough", month)
        .agg(_n(cleaned).alias("n"))
    )
    grid = population_frame(cleaned.sparkSession).select(
        "borough", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return grid.join(counts, ["borough", "month_start"], "left").select(
        "borough", "month_start", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


def rolling_7day_counts(cleaned: DataFrame, days: int = 7) -> DataFrame:
    """``borough, day, n, n_7d``: daily counts from each borough's first to last day, with a trailing sum.

    Each day is followed by the days without requests up to the borough's next one, so the rows frame of the window
    spans exactly ``days`` calendar days and the requests are read once.
    """
    day = F.to_date(F.col(CREATED)).alias("day")
    daily = (
        five_boroughs(cleaned)
        .where(F.col(CREATED).isNotNull())
        .groupBy("borough", day)
        .agg(_n(cleaned).alias("n"))
    )
    in_order = Window.partitionBy("borough").orderBy("day")
    last = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), "day")
    filled = daily.withColumn("last", last).select(
        "borough", F.posexplode(F.sequence("day", "last")).alias("gap", "day"), "n"
    ).select("borough", "day", F.when(F.col("gap") == 0, F.col("n")).otherwise(0).alias("n"))
    return filled.withColumn("n_7d", F.sum("n").over(in_order.rowsBetween(-(days - 1), 0)))


def type_share_by_borough(cleaned: DataFrame) -> DataFrame:
    """``borough, complaint_type, n, share``: each type's share of its borough's requests."""
    counts = _type_counts_by(five_boroughs(cleaned), ["borough", TYPE])
    total = F.sum("n").over(Window.partitionBy("borough"))
    return counts.select("borough", TYPE, "n", (F.col("n") / total).alias("share"))


def type_hour_counts(cleaned: DataFrame) -> DataFrame:
    """``complaint_type, hour, n`` over rows with a creation time."""
    return _type_counts_by(
        cleaned.where(F.col(CREATED).isNotNull()), [TYPE, F.hour(F.col(CREATED)).alias("hour")]
    )


def seasonal_index_by_type(cleaned: DataFrame) -> DataFrame:
    """``complaint_type, month, n, index``: month counts per type on a full 1-12 axis, over the mean month."""
    rows = cleaned.where(F.col(CREATED).isNotNull() & F.col(TYPE).isNotNull())
    months = [_n_if(rows, F.month(F.col(CREATED)) == month) for month in range(1, 13)]
    counts = rows.groupBy(TYPE).agg(_n(rows).alias("total"), F.array(*months).alias("months"))
    filled = counts.select(TYPE, "total", F.posexplode("months").alias("place", "n"))
    return filled.select(
        TYPE, (F.col("place") + 1).alias("month"), "n", (F.col("n") / (F.col("total") / F.lit(12.0))).alias("index"))
