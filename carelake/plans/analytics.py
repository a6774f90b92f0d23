"""Staffing analytics over standardized latest-load staffing rows.

Facilities may send several rows for one day (a large campus reports by
unit), so day-level measures first sum a facility's rows per day.  That
aggregate is partial before the shuffle, and every later window is
partitioned by facility over at most one row per day, so no window ever sees
more than a facility's calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import (
    census_default,
    hours_or_zero,
    month_bucket,
    quarter_label,
    ratio_when_positive,
)
from carelake.operators.joins import join_checked

# Default staffing floor in hours per resident day for low-staffing streaks.
LOW_STAFFING_FLOOR = 3.48

# Federal minimum nurse staffing for long-term care facilities (2024 rule), in
# hours per resident day: total nurse staffing, registered nurses, nurse aides.
MINIMUM_TOTAL_HPRD = 3.48
MINIMUM_RN_HPRD = 0.55
MINIMUM_AIDE_HPRD = 2.45

# Staffing roles counted in each minimum: registered nurses include the
# director of nursing and nurses with administrative duties; practical nurses
# include those with administrative duties; aides include aides in training
# and medication aides.
RN_ROLES = ("hrs_rndon", "hrs_rnadmin", "hrs_rn")
LPN_ROLES = ("hrs_lpnadmin", "hrs_lpn")
AIDE_ROLES = ("hrs_cna", "hrs_natrn", "hrs_medaide")

# Staffing bands of hours per resident day used to relate staffing to quality.
HPRD_BANDS = ((3.0, "under 3"), (4.0, "3 to 4"))
TOP_BAND = "4 and over"


def _keyed(std: DataFrame) -> DataFrame:
    return std.filter(F.col("ccn").isNotNull() & F.col("work_date").isNotNull())


def _day_number(c: str = "work_date"):
    return F.unix_date(F.col(c))


def daily_totals(std: DataFrame) -> DataFrame:
    """One row per (facility, day): summed nurse hours and census."""
    return _keyed(std).groupBy("ccn", "work_date").agg(
        F.sum("total_nurse_hours").alias("hours"),
        F.sum("mds_census").alias("census"))


def facility_quarter_hprd(std: DataFrame) -> DataFrame:
    """Hours per resident day per facility and calendar quarter, as total
    hours over total resident days (not a mean of daily ratios)."""
    agg = (_keyed(std).withColumn("quarter", quarter_label("work_date"))
           .groupBy("ccn", "quarter").agg(
               F.sum("total_nurse_hours").alias("nurse_hours"),
               F.sum(hours_or_zero("hrs_rn")).alias("rn_hours"),
               F.sum("mds_census").alias("resident_days")))
    return agg.select(
        "ccn", "quarter", "nurse_hours", "rn_hours", "resident_days",
        ratio_when_positive("nurse_hours", "resident_days").alias("hprd"),
        ratio_when_positive("rn_hours", "resident_days").alias("rn_hprd"))


def contract_staff_share(std: DataFrame) -> DataFrame:
    """Share of nurse hours worked by contract staff per facility and month."""
    keyed = std.filter(F.col("ccn").isNotNull() & F.col("year_month").isNotNull())
    contract = (hours_or_zero("hrs_rn_ctr") + hours_or_zero("hrs_lpn_ctr")
                + hours_or_zero("hrs_cna_ctr"))
    agg = keyed.groupBy("ccn", "year_month").agg(
        F.sum(contract).alias("contract_hours"),
        F.sum("total_nurse_hours").alias("total_hours"))
    return agg.withColumn(
        "contract_share",
        F.when(F.col("total_hours") != 0, F.col("contract_hours") / F.col("total_hours")))


def weekend_staffing_gap(std: DataFrame) -> DataFrame:
    """Weekday versus weekend hours per resident day for each facility."""
    daily = daily_totals(std)
    weekend = F.dayofweek("work_date").isin(1, 7)
    agg = daily.groupBy("ccn").agg(
        F.sum(F.when(~weekend, F.col("hours"))).alias("wd_hours"),
        F.sum(F.when(~weekend, F.col("census"))).alias("wd_census"),
        F.sum(F.when(weekend, F.col("hours"))).alias("we_hours"),
        F.sum(F.when(weekend, F.col("census"))).alias("we_census"))
    out = agg.select(
        "ccn",
        ratio_when_positive("wd_hours", "wd_census").alias("weekday_hprd"),
        ratio_when_positive("we_hours", "we_census").alias("weekend_hprd"))
    return out.withColumn("gap", F.col("weekday_hprd") - F.col("weekend_hprd"))


def rolling_7day_hprd(std: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling hours, census and hours per resident day,
    for every reported facility day (missing days add nothing)."""
    daily = daily_totals(std).withColumn("day", _day_number())
    w = Window.partitionBy("ccn").orderBy("day").rangeBetween(-6, 0)
    rolled = daily.select(
        "ccn", "work_date",
        F.sum("hours").over(w).alias("hours_7d"),
        F.sum("census").over(w).alias("census_7d"))
    return rolled.withColumn("hprd_7d", ratio_when_positive("hours_7d", "census_7d"))


def low_staffing_streaks(std: DataFrame, floor: float = LOW_STAFFING_FLOOR) -> DataFrame:
    """Longest run of consecutive low-staffing days per facility.

    A day is low when its census is above zero and hours per resident fall
    below ``floor``.  Consecutive low days share ``day - row_number``
    (gaps-and-islands), so streaks are found with one window per facility and
    one aggregate; the longest streak (earliest on ties) is a ``min`` over a
    (negated length, start) struct.
    """
    daily = daily_totals(std)
    low = daily.filter(ratio_when_positive("hours", "census") < F.lit(floor))
    w = Window.partitionBy("ccn").orderBy("work_date")
    islands = low.withColumn("island", _day_number() - F.row_number().over(w))
    streaks = islands.groupBy("ccn", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("work_date").alias("start"))
    best = streaks.groupBy("ccn").agg(
        F.sum("length").alias("low_days"),
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("start")))
        .alias("best"))
    return best.select(
        "ccn", F.col("low_days").cast("bigint").alias("low_days"),
        (-F.col("best.neg")).cast("bigint").alias("longest_streak"),
        F.col("best.start").alias("streak_start"))


def _month_index(c: str = "year_month"):
    d = F.to_date(F.concat(F.col(c), F.lit("-01")))
    return F.year(d) * 12 + F.month(d)


def monthly_census(std: DataFrame) -> DataFrame:
    """Average daily census per facility and month (mean of day sums)."""
    daily = daily_totals(std).withColumn("year_month", month_bucket("work_date"))
    return daily.groupBy("ccn", "year_month").agg(
        F.avg("census").cast("double").alias("avg_daily_census"))


def census_month_over_month(std: DataFrame) -> DataFrame:
    """Each facility's average daily census per month and its change from the
    calendar month before (NULL when that month has no reported day)."""
    monthly = monthly_census(std).withColumn("m", _month_index())
    w = Window.partitionBy("ccn").orderBy("m")
    prev_m = F.lag("m").over(w)
    prev_v = F.lag("avg_daily_census").over(w)
    out = monthly.select(
        "ccn", "year_month", "avg_daily_census",
        F.when(prev_m == F.col("m") - 1, prev_v).alias("prev_avg_daily_census"))
    return out.withColumn("change", F.col("avg_daily_census") - F.col("prev_avg_daily_census"))


def days_without_rn(std: DataFrame) -> DataFrame:
    """Per facility and month: reported days and days with residents but no
    registered nurse hours."""
    day = _keyed(std).groupBy("ccn", "work_date").agg(
        F.sum(hours_or_zero("hrs_rn")).alias("rn"),
        F.sum(census_default("mdscensus")).alias("census"))
    return (day.withColumn("year_month", month_bucket("work_date"))
            .groupBy("ccn", "year_month").agg(
                F.count(F.lit(1)).alias("reported_days"),
                F.count(F.when((F.col("census") > 0) & (F.col("rn") == 0), 1))
                .alias("days_without_rn")))


def reporting_coverage_gaps(std: DataFrame) -> DataFrame:
    """First and last reported day per facility and the calendar days between
    them with no report."""
    agg = _keyed(std).groupBy("ccn").agg(
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        F.countDistinct("work_date").alias("reported_days"))
    span = F.datediff("last_date", "first_date") + 1
    return agg.withColumn("missing_days", (span - F.col("reported_days")).cast("bigint"))


def facility_hprd_for_year(std: DataFrame, year: int) -> DataFrame:
    """Per facility: total hours over total census for work dates in ``year``,
    kept when the census sum is above zero."""
    in_year = _keyed(std).filter(F.year("work_date") == year)
    agg = in_year.groupBy("ccn").agg(
        F.sum("total_nurse_hours").alias("hours"), F.sum("mds_census").alias("census"))
    return (agg.filter(F.col("census") > 0)
            .select("ccn", ratio_when_positive("hours", "census").alias("hprd")))


def hprd_band(c: str = "hprd"):
    band = F.when(F.col(c) < HPRD_BANDS[0][0], HPRD_BANDS[0][1])
    for limit, label in HPRD_BANDS[1:]:
        band = band.when(F.col(c) < limit, label)
    return band.otherwise(TOP_BAND)


def state_hprd_percentile_rank(hprd: DataFrame, states: DataFrame) -> DataFrame:
    """Rank each facility's hours per resident day within its state.

    ``states`` has one row per facility (``ccn``, ``facility_state``);
    facilities without a state are left out.  Rank 1 is the highest; ties
    share the lowest rank.  The window is per state over one row per facility.
    """
    stated = hprd.join(states.filter(F.col("facility_state").isNotNull()), "ccn", "inner")
    w = Window.partitionBy("facility_state").orderBy(F.desc("hprd"))
    sizes = stated.groupBy("facility_state").agg(F.count(F.lit(1)).alias("state_facilities"))
    ranked = (stated.withColumn("state_rank", F.rank().over(w).cast("bigint"))
              .join(sizes, "facility_state")
              .select("ccn", "facility_state", "hprd", "state_rank", "state_facilities"))
    pct = F.when(F.col("state_facilities") == 1, F.lit(1.0)).otherwise(
        (F.col("state_facilities") - F.col("state_rank"))
        / (F.col("state_facilities") - 1).cast("double"))
    return ranked.withColumn("percentile", pct)


def staffing_vs_quality(hprd: DataFrame, quality: DataFrame) -> DataFrame:
    """Quality scores by measure and staffing band.

    ``quality`` holds distinct latest-load rows with a padded ``ccn``.  Per
    (measure, band): facilities with a score and the unweighted mean score.
    """
    banded = hprd.withColumn("band", hprd_band())
    joined = quality.join(banded.select("ccn", "band"), "ccn", "inner")
    scored = F.when(F.col("adjusted_score").isNotNull(), F.col("ccn"))
    return (joined.groupBy("measure_code", "band")
            .agg(F.countDistinct(scored).alias("facilities"),
                 F.avg("adjusted_score").alias("avg_adjusted_score"))
            .filter(F.col("facilities") > 0))


def quality_measure_summary(quality: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Latest quality load by measure and state: facilities, suppressed
    scores and the mean, least and greatest adjusted score."""
    states = snapshot.select("ccn", "facility_state")
    joined = quality.join(states, "ccn", "left")
    return joined.groupBy("measure_code", "facility_state").agg(
        F.countDistinct("ccn").alias("facilities"),
        F.count(F.when(F.col("adjusted_score").isNull(), 1)).alias("suppressed"),
        F.avg("adjusted_score").alias("avg_adjusted_score"),
        F.min("adjusted_score").alias("min_adjusted_score"),
        F.max("adjusted_score").alias("max_adjusted_score"))


def census_forecast(std: DataFrame) -> DataFrame:
    """Forecast next month's average daily census per facility.

    A least-squares line through all of the facility's monthly averages (``regr_slope``/``regr_intercept``), evaluated at the
    month after the last reported one and floored at zero.  A facility with
    one month of history forecasts that month's value.
    """
    monthly = monthly_census(std).withColumn("m", _month_index())
    fit = monthly.groupBy("ccn").agg(
        F.max("m").alias("last_m"),
        F.count(F.lit(1)).alias("months_used"),
        F.regr_slope("avg_daily_census", "m").alias("slope"),
        F.regr_intercept("avg_daily_census", "m").alias("intercept"),
        F.max_by("avg_daily_census", "m").alias("last_value"))
    nxt = F.col("last_m") + 1
    line = F.col("intercept") + F.col("slope") * nxt
    forecast = F.greatest(F.coalesce(line, F.col("last_value")), F.lit(0.0))

    def label(m):
        year = F.floor((m - 1) / 12).cast("int")
        month = ((m - 1) % 12 + 1).cast("int")
        return F.format_string("%04d-%02d", year, month)

    return fit.select(
        "ccn", label(F.col("last_m")).alias("last_month"),
        label(nxt).alias("forecast_month"),
        F.col("months_used").cast("bigint").alias("months_used"),
        F.col("last_value").alias("last_avg_daily_census"),
        forecast.alias("forecast_avg_daily_census"))


def staffing_anomalies(std: DataFrame, threshold: float = 5.0,
                       fold: float = 5.0) -> DataFrame:
    """Flag facility days whose hours or census stand out from the facility's
    own history.

    Per facility, the median and the median absolute deviation (MAD) of daily
    hours and census come from quantile sketches evaluated over a window per
    facility (one row per reported day, so a window holds one facility's
    calendar).  A day is flagged when its robust z-score exceeds
    ``threshold`` or when it is at least ``fold`` times the facility's median
    (typed-in tenfold values).  Without any spread, or with a median of zero,
    the respective rule does not apply.
    """
    w = Window.partitionBy("ccn")
    daily = daily_totals(std).withColumns({
        "median_hours": F.percentile_approx("hours", 0.5).over(w),
        "median_census": F.percentile_approx("census", 0.5).over(w).cast("double")})
    dev = daily.withColumns({
        "dh": F.abs(F.col("hours") - F.col("median_hours")),
        "dc": F.abs(F.col("census") - F.col("median_census"))})
    scored = dev.withColumns({
        "mad_hours": F.percentile_approx("dh", 0.5).over(w),
        "mad_census": F.percentile_approx("dc", 0.5).over(w).cast("double")})

    def z(d, m):
        return F.when(F.col(m) > 0, 0.6745 * F.col(d) / F.col(m))

    def folded(v, m):
        return (F.col(m) > 0) & (F.col(v) >= F.col(m) * fold)

    scored = scored.withColumns({
        "hours_score": z("dh", "mad_hours"),
        "census_score": z("dc", "mad_census")})
    hours_flag = (F.col("hours_score") > threshold) | folded("hours", "median_hours")
    census_flag = (F.col("census_score") > threshold) | folded("census", "median_census")
    reason = (F.when(hours_flag & census_flag, "hours_and_census")
              .when(hours_flag, "hours").when(census_flag, "census"))
    return (scored.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("ccn", "work_date", "hours", "census", "median_hours", "median_census",
                    "hours_score", "census_score", "reason"))


def _role_sum(roles) -> F.Column:
    total = hours_or_zero(roles[0])
    for r in roles[1:]:
        total = total + hours_or_zero(r)
    return total


def minimum_staffing_compliance(std: DataFrame) -> DataFrame:
    """Per facility and quarter: total, registered-nurse and aide hours per
    resident day (all roles of each group, over summed resident days) and
    whether each meets the federal minimum.  Quarters without resident days
    have NULL rates and do not meet any minimum."""
    rn, lpn, aide = _role_sum(RN_ROLES), _role_sum(LPN_ROLES), _role_sum(AIDE_ROLES)
    agg = (_keyed(std).withColumn("quarter", quarter_label("work_date"))
           .groupBy("ccn", "quarter").agg(
               F.sum("mds_census").alias("resident_days"),
               F.sum(rn).alias("rn_hours"), F.sum(lpn).alias("lpn_hours"),
               F.sum(aide).alias("aide_hours")))
    total = F.col("rn_hours") + F.col("lpn_hours") + F.col("aide_hours")
    out = agg.select(
        "ccn", "quarter", "resident_days",
        ratio_when_positive(total, "resident_days").alias("total_hprd"),
        ratio_when_positive("rn_hours", "resident_days").alias("rn_hprd"),
        ratio_when_positive("aide_hours", "resident_days").alias("aide_hprd"))
    meets = {
        "meets_total": F.coalesce(F.col("total_hprd") >= MINIMUM_TOTAL_HPRD, F.lit(False)),
        "meets_rn": F.coalesce(F.col("rn_hprd") >= MINIMUM_RN_HPRD, F.lit(False)),
        "meets_aide": F.coalesce(F.col("aide_hprd") >= MINIMUM_AIDE_HPRD, F.lit(False))}
    out = out.withColumns(meets)
    return out.withColumn("meets_all", F.col("meets_total") & F.col("meets_rn") & F.col("meets_aide"))


def staffing_by_attribute(std: DataFrame, attributes: DataFrame, attribute: str,
                          attribute_rows: int | None = None) -> DataFrame:
    """Per value of a facility attribute and month: reporting facilities,
    hours per resident day (total hours over total census) and the contract
    share of hours.

    ``attributes`` has one row per facility (``ccn`` and the attribute);
    facilities it does not list form the NULL group.  It is joined after a
    size check, and every measure is a partial aggregate.
    """
    keyed = std.filter(F.col("ccn").isNotNull() & F.col("year_month").isNotNull())
    joined = join_checked(keyed, attributes.select("ccn", attribute), "ccn", "left",
                          known_rows=attribute_rows)
    contract = (hours_or_zero("hrs_rn_ctr") + hours_or_zero("hrs_lpn_ctr")
                + hours_or_zero("hrs_cna_ctr"))
    agg = joined.groupBy(attribute, "year_month").agg(
        F.countDistinct("ccn").alias("facilities"),
        F.sum("total_nurse_hours").alias("nurse_hours"),
        F.sum("mds_census").alias("resident_days"),
        F.sum(contract).alias("contract_hours"))
    return agg.select(
        attribute, "year_month", "facilities", "nurse_hours", "resident_days",
        ratio_when_positive("nurse_hours", "resident_days").alias("hprd"),
        F.when(F.col("nurse_hours") != 0, F.col("contract_hours") / F.col("nurse_hours"))
        .alias("contract_share"))


def staffing_by_ownership(std: DataFrame, ownership: DataFrame,
                          ownership_rows: int | None = None) -> DataFrame:
    """Staffing level and contract share by ownership type and month."""
    return staffing_by_attribute(std, ownership, "ownership_type", ownership_rows)


def staffing_by_star_rating(std: DataFrame, ratings: DataFrame,
                            rating_rows: int | None = None) -> DataFrame:
    """Staffing level and contract share by overall star rating and month."""
    return staffing_by_attribute(std, ratings, "overall_rating", rating_rows)


def state_hprd_change_drivers(staffing: DataFrame, snapshot: DataFrame, before: int = 2023,
                              after: int = 2024) -> DataFrame:
    """Why each state's hours per resident day differ between two years.

    The difference is split into changed staffing within facilities, residents
    moving between better and worse staffed ones, and facilities that appeared
    or disappeared.  Everything after the first aggregate has one row per
    facility.
    """
    years = {str(before): "0", str(after): "1"}
    sums = [F.sum(F.when(F.year("work_date") == int(year), F.col(column))).alias(f"{name}{i}")
            for year, i in years.items() for column, name in (("total_nurse_hours", "h"), ("mds_census", "c"))]
    facilities = (staffing.where(F.year("work_date").isin(before, after) & F.col("ccn").isNotNull())
                  .groupBy("ccn").agg(*sums))
    placed = join_checked(facilities, snapshot.select("ccn", "facility_state")
                          .where("facility_state is not null"), "ccn", "inner")
    kept = placed.select("facility_state", *[
        F.when(F.col(f"c{i}") > 0, F.col(f"{x}{i}")).alias(f"{x}{i}") for i in "01" for x in "hc"])
    states = kept.groupBy("facility_state").agg(*[F.sum(f"{x}{i}").alias(f"{x}{i}_all") for i in "01" for x in "hc"])
    states = states.where("c0_all > 0 and c1_all > 0").select(
        "facility_state", "c0_all", "c1_all", (F.col("h0_all") / F.col("c0_all")).alias("rate0"),
        (F.col("h1_all") / F.col("c1_all")).alias("rate1"))
    rows = join_checked(kept, states, "facility_state", "inner")
    r0, r1 = (F.when(F.col(f"c{i}") > 0, F.col(f"h{i}") / F.col(f"c{i}")) for i in "01")
    w0, w1 = (F.col(f"c{i}") / F.col(f"c{i}_all") for i in "01")
    middle = (F.col("rate0") + F.col("rate1")) / 2
    parts = {"staffing_change": (w0 + w1) / 2 * (r1 - r0),
             "mix_change": (w1 - w0) * ((r0 + r1) / 2 - middle),
             "entry_change": F.when(F.col("c0").isNull(), w1 * (r1 - middle)),
             "exit_change": F.when(F.col("c1").isNull(), -w0 * (r0 - middle))}
    return rows.groupBy("facility_state", F.col("rate0").alias(f"hprd_{before}"),
                        F.col("rate1").alias(f"hprd_{after}")).agg(
        *[F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()])
